"""Test writing, deduplicating and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, sorted_tuples
from tests.support import NOW
from tidemark.llm.warc import (
    deduplicate_archives,
    list_archives,
    read_pages,
    write_archives,
)
from tidemark.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID_HEADER,
    Record,
    read_archive,
    write_archive,
)

WARC_LIKE_PAYLOAD = "<p>é😀</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 5


def make_pages_df(spark, rows):
    return frame(spark, rows, page_id="int64", url="string", html="string").withColumn(
        "payload", F.lit(1)
    )


def archive(spark, output_dir, rows, **options):
    raw_archives_df = write_archives(
        make_pages_df(spark, rows), f"{output_dir}/raw", NOW, **options
    )
    return deduplicate_archives(
        raw_archives_df, f"file:{output_dir}/de duplicated", NOW
    )


def test_payloads_round_trip_and_large_duplicates_refer_to_smallest_id(spark, tmp_path):
    cases = [
        *[
            (9, WARC_LIKE_PAYLOAD, 4),
            (4, WARC_LIKE_PAYLOAD, None),
            (None, WARC_LIKE_PAYLOAD, 4),
        ],
        *[
            (10, "x" * 99, None),
            (11, "x" * 99, None),
            (13, "é" * 50, 12),
            (12, "é" * 50, None),
        ],
        *[
            (14, None, None),
            (15, "", None),
            (16, "long " * 700_000, None),
            (16, "long " * 700_000, 16),
        ],
    ]
    urls = [
        "https://example.org/a b\r\nWARC-Type: forged",
        None,
        "",
        "https://example.org/ü?x=1",
    ]
    rows = [(page_id, urls[n % 4], html) for n, (page_id, html, _) in enumerate(cases)]
    archives_df = archive(spark, tmp_path, rows, archive_bytes=500)
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        F.sha2("payload", 256),
    ]
    expected = []
    for page_id, html, original_id in cases:
        digest = hashlib.sha256(payload := (html or "").encode()).hexdigest()
        expected.append(
            (
                page_id,
                "revisit" if original_id else "response",
                original_id,
                len(payload),
                digest,
                digest,
            )
        )
    assert sorted_tuples(
        read_pages(archives_df, payloads=True).select(*columns).collect()
    ) == sorted_tuples(expected)
    assert list_archives(spark, f"{tmp_path}/de duplicated").count() > 2


def test_revisit_has_new_headers_no_payload_and_separate_gzip_member(spark, tmp_path):
    rows = [(n, f"https://example.org/{n}", "same " * 30) for n in range(4)]
    paths = [row.archive for row in archive(spark, tmp_path, rows).collect()]
    records = [record for path in paths for record in read_archive(path)]
    (response,) = [
        record for record in records if record.get("WARC-Type") == "response"
    ]
    revisits = [record for record in records if record.get("WARC-Type") == "revisit"]
    assert len(revisits) == 3 and len(
        {record.get("WARC-Record-ID") for record in records}
    ) == len(records)
    for revisit in revisits:
        assert revisit.get("WARC-Refers-To") == response.get("WARC-Record-ID")
        assert revisit.get("WARC-Refers-To-Target-URI") == "https://example.org/0"
        assert revisit.get("WARC-Payload-Digest") == response.get("WARC-Payload-Digest")
        assert revisit.get("WARC-Profile") == IDENTICAL_PAYLOAD_PROFILE
        assert revisit.split_block() == (response.split_block()[0], b"")
    first_member = zlib.decompressobj(31).decompress(
        Path(paths[0].removeprefix("file:")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and first_member.count(b"WARC-Type") == 1
    )


def test_existing_revisits_are_repointed_to_new_original(spark, tmp_path):
    existing_df = archive(
        spark, tmp_path / "a", [(5, None, "same " * 30), (6, None, "same " * 30)]
    )
    new_df = write_archives(
        make_pages_df(spark, [(1, None, "same " * 30)]), str(tmp_path / "b"), NOW
    )
    merged_df = deduplicate_archives(
        existing_df.union(new_df), str(tmp_path / "c"), NOW
    )
    pages_df = read_pages(merged_df).select("page_id", "refers_to", "payload_bytes")
    assert sorted(pages_df.collect()) == [(1, None, 150), (5, 1, 150), (6, 1, 150)]


def test_revisits_with_missing_or_unknown_target_are_resolved_by_digest(
    spark, tmp_path
):
    payload = b"made-up page"
    date = "2024-01-31T00:00:00Z"
    sha1 = hashlib.sha1(payload)
    md5 = f"md5:{hashlib.md5(payload).hexdigest()}"
    revisits = [
        (f"sha1:{base64.b32encode(sha1.digest()).decode()}", None),
        (f"SHA-1:{sha1.hexdigest().upper()}", "<urn:uuid:unknown>"),
        (f"sha256:{base64.b32encode(hashlib.sha256(payload).digest()).decode()}", None),
        (md5, None),
        *(
            (digest, None)
            for digest in ("sha1:" + "0" * 40, "sha1:?", "nonsense", None)
        ),
    ]
    records = [
        Record.fresh(
            "response", date, {PAGE_ID_HEADER: n, "WARC-Payload-Digest": md5}, payload
        )
        for n in ("-1", "-2")
    ]
    for n, (digest, refers_to) in enumerate(revisits):
        headers = {
            PAGE_ID_HEADER: str(n),
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": refers_to,
        }
        records.append(Record.fresh("revisit", date, headers, b""))
    archives_df = frame(
        spark, [(write_archive(str(tmp_path), date, records),)], archive="string"
    )
    revisits_df = read_pages(archives_df, payloads=True).filter(
        "record_type = 'revisit'"
    )
    actual = sorted(revisits_df.select("page_id", "refers_to", "payload").collect())
    assert actual == [(n, -2, payload) if n < 4 else (n, None, None) for n in range(8)]


def test_deduplication_matches_brute_force_on_random_pages(spark, tmp_path):
    rng = random.Random(2)
    sizes = [0, 49, 50, 99, 100, 400]
    rows = [
        (n, None, rng.choice("abé") * rng.choice(sizes))
        for n in rng.sample(range(999), 200)
    ]
    expected = []
    for page_id, _, html in rows:
        original_id = min(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        size = len(html.encode())
        expected.append(
            (
                page_id,
                size,
                original_id if size >= 100 and original_id != page_id else None,
            )
        )
    pages_df = read_pages(archive(spark, tmp_path, rows, archive_bytes=20_000))
    assert sorted_tuples(
        pages_df.select("page_id", "payload_bytes", "refers_to").collect()
    ) == sorted_tuples(expected)


def test_reads_third_party_archives_and_rejects_corrupt_ones(tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    actual = [
        (r.get("WARC-Type"), r.get("Note"), r.block)
        for r in read_archive(str(tmp_path / "plain.warc"))
    ]
    assert actual == [("resource", "one two", b"hi")] * 2
    for name, content in {
        "cut.warc": record[:-5],
        "cut.warc.gz": gzip.compress(record)[:-9],
        "x.warc": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
        with pytest.raises(ValueError, match="is damaged"):
            list(read_archive(str(tmp_path / name)))


def test_empty_input_returns_no_archives(spark, tmp_path):
    archives_df = archive(spark, tmp_path, [])
    assert archives_df.collect() == [] and read_pages(archives_df).collect() == []
