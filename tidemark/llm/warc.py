"""Write pages to WARC files, deduplicate payloads using revisit records, and read the archives back.

A set of archives is a DataFrame with one row per `archive` path. Writers save it as a manifest in the `listing`
subfolder once all files are complete; files missing from the manifest are orphans from failed tasks. Executors open
archives through `pyarrow.fs`, so the file system must be one it also supports, such as a shared mount, HDFS, S3 or GCS.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import BATCH_BYTES, map_partitions
from tidemark.llm.columns import null_to_empty
from tidemark.llm.rows import materialize_and_free_shuffle
from tidemark.llm.warc_records import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID_HEADER,
    Record,
    normalize_digest,
    compute_labelled_digest,
    read_archive,
    write_archive,
)
from tidemark.operators.relational.skew import join_skewed_lookup
from tidemark.operators.relational.top import top_n_per_key
from tidemark.sources.files import HadoopFileSystem

_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_FIELD_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "page_id": PAGE_ID_HEADER,
}


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _paths_to_record_batch(paths: Iterable[str]) -> pa.RecordBatch:
    return pa.record_batch({"archive": pa.array(list(paths), pa.string())})


def _publish_archives(archives: DataFrame, folder: str) -> DataFrame:
    archives.write.parquet(f"{folder}/listing")
    return list_archives(archives.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive paths that `write_archives` or `deduplicate_archives` wrote to `folder`."""
    return spark.read.schema("archive string").parquet(f"{folder}/listing")


def _repartition_by_archive_count(df: DataFrame, archives: DataFrame) -> DataFrame:
    """Repartition to about one task per archive. The rows are so small that they would otherwise all go to one task."""
    return df.repartition(max(1, archives.count()), "archive")


def _build_response_record(page: dict, date: str) -> Record:
    fields = {
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": compute_labelled_digest(page["payload"]),
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    return Record.fresh(
        "response", date, fields, _HTTP_HEADERS % len(page["payload"]) + page["payload"]
    )


def _take_until_size_limit(
    records: Iterator[Record], remaining_bytes: int
) -> Iterator[Record]:
    for record in records:
        yield record
        if (remaining_bytes := remaining_bytes - len(record.block)) <= 0:
            return


def write_archives(
    pages: DataFrame, folder: str, fetched_at: datetime, archive_bytes: int = 1 << 28
) -> DataFrame:
    """Write each (`page_id`, `url`, `html`) row as a response record and return the archive paths.

    An archive is closed once it holds `archive_bytes` of content. Null html becomes an empty payload, a null url becomes
    `about:blank`, invalid URI characters are percent-encoded, and a null id is omitted. Duplicate rows each get a
    record. Other columns are ignored, and empty input produces no archives. `folder` must not already contain a manifest.
    """
    folder, date = HadoopFileSystem(pages.sparkSession).qualified(
        folder
    ), _format_warc_date(fetched_at)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_response_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        chunks = (
            _take_until_size_limit(chain([first], records), archive_bytes)
            for first in records
        )
        yield _paths_to_record_batch(
            write_archive(folder, date, chunk) for chunk in chunks
        )

    page_payloads = pages.select(
        F.col("page_id").cast("string"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    return _publish_archives(
        map_partitions(page_payloads, write_partition, "archive string"), folder
    )


def _iter_archive_rows(archive: str) -> Iterator[dict]:
    for record_no, record in enumerate(read_archive(archive)):
        if (record_type := record.get("WARC-Type")) in ("response", "revisit"):
            row = {
                column: record.get(field) for column, field in _FIELD_COLUMNS.items()
            }
            row["stated_digest"] = normalize_digest(record.get("WARC-Payload-Digest"))
            if record_type == "revisit":
                row["original_id"] = record.get("WARC-Refers-To")
            else:
                _, payload = record.split_block()
                row.update(
                    payload=payload,
                    payload_bytes=len(payload),
                    digest=hashlib.sha256(payload).hexdigest(),
                )
                row["sha1"] = hashlib.sha1(payload).hexdigest()
            yield row | {"archive": archive, "record_no": record_no}


def read_records(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Read response and revisit records as stored, without resolving revisits. A corrupt archive raises an error.

    Responses have `payload_bytes`, a computed `digest` (SHA-256) and `sha1`, and the `payload` if `payloads` is true.
    Revisits may instead have the `original_id` of the record they refer to. Both may have a `stated_digest`.
    """
    column_types = dict.fromkeys(
        ["archive", *_FIELD_COLUMNS, "original_id", "stated_digest", "digest", "sha1"],
        "string",
    )
    column_types |= {"record_no": "long", "payload_bytes": "long"} | (
        {"payload": "binary"} if payloads else {}
    )
    schema = pa.schema(
        {name: dtype.replace("long", "int64") for name, dtype in column_types.items()}
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for row in _iter_archive_rows(archive):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes
                    + row.get("payload_bytes", 0)
                    + len(archive)
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = _repartition_by_archive_count(
        archives.select("archive"), archives
    ).distinct()
    records = map_partitions(
        paths,
        read_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def _build_revisit_record(record: Record, original: dict) -> Record:
    fields = {
        **{
            name: record.get(name)
            for name in ("WARC-Target-URI", PAGE_ID_HEADER, "Content-Type")
        },
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": f"sha256:{original['digest']}",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return Record.fresh(
        "revisit", record.get("WARC-Date"), fields, record.split_block()[0]
    )


def _first_response_per_digest(responses: DataFrame, digest_col: str) -> DataFrame:
    return top_n_per_key(
        responses,
        [digest_col],
        [F.asc_nulls_last("page_id"), "date", "url", "archive", "record_no"],
        1,
    )


def _resolve_original_ids(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each revisit's `original_id`. If it is missing or unknown, use the first response with the same digest."""
    digests_expr = "array_compact(array_distinct(array('sha256:' || digest, 'sha1:' || sha1, stated_digest)))"
    response_digests = responses.drop("payload").withColumn(
        "stated_digest", F.explode(F.expr(digests_expr))
    )
    digest_lookup = _first_response_per_digest(
        response_digests, "stated_digest"
    ).selectExpr("stated_digest", "record_id AS by_digest")
    id_lookup = responses.selectExpr(
        "record_id AS original_id", "record_id AS by_id"
    ).distinct()
    joined = join_skewed_lookup(
        join_skewed_lookup(revisits, id_lookup, ["original_id"], "left"),
        digest_lookup,
        ["stated_digest"],
        "left",
    )
    return joined.withColumn("original_id", F.coalesce("by_id", "by_digest"))


def _plan_revisits(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the location and new `original` of each duplicate response and of each revisit that refers to one."""
    eligible_responses = headers.filter(
        f"record_type = 'response' AND payload_bytes >= {min_bytes}"
    )
    first_responses = _first_response_per_digest(eligible_responses, "digest")
    originals = first_responses.select(
        "digest", F.struct("record_id", "url", "date", "digest").alias("original")
    )
    duplicates = join_skewed_lookup(
        eligible_responses.select("digest", "record_id"), originals, ["digest"]
    )
    duplicates = duplicates.filter("record_id != original.record_id").selectExpr(
        "record_id AS target", "original"
    )
    locations = headers.selectExpr(
        "archive", "record_no", "coalesce(original_id, record_id) AS target"
    )
    return locations.join(duplicates, "target").drop("target")


def deduplicate_archives(
    archives: DataFrame, folder: str, written_at: datetime, min_bytes: int = 100
) -> DataFrame:
    """Copy archives to `folder`, deduplicating payloads of at least `min_bytes`, and return the new archive paths.

    The response with the smallest page id is kept; null ids sort last, and ties are broken by date and url. Duplicates
    become revisit records with new headers, and existing revisits of them are redirected to the kept response. Only
    headers are shuffled: each archive is rewritten by one task, which receives the revisit plan for that archive.
    """
    folder, date = HadoopFileSystem(archives.sparkSession).qualified(
        folder
    ), _format_warc_date(written_at)

    def rewrite_archive(archive_plan: pa.Table) -> pa.Table:
        originals = dict(
            zip(
                archive_plan["record_no"].to_pylist(),
                archive_plan["original"].to_pylist(),
            )
        )
        records = (
            (
                _build_revisit_record(record, originals[record_no])
                if record_no in originals
                else record
            )
            for record_no, record in enumerate(
                read_archive(archive_plan["archive"][0].as_py())
            )
            if record.get("WARC-Type") != "warcinfo"
        )
        return pa.table(_paths_to_record_batch([write_archive(folder, date, records)]))

    revisits = _plan_revisits(
        materialize_and_free_shuffle(read_records(archives)), min_bytes
    )
    rewrite_plan = _repartition_by_archive_count(
        archives.select("archive").unionByName(revisits, allowMissingColumns=True),
        archives,
    )
    return _publish_archives(
        rewrite_plan.groupBy("archive").applyInArrow(rewrite_archive, "archive string"),
        folder,
    )


def read_pages(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Return one row per response or revisit, with the size, digest and optionally the content of its full payload.

    A revisit takes these from the response it refers to, whose page id is given in `refers_to`. If that response is not
    in the archives, the first one with the same payload digest is used. If neither exists, these columns are null.
    """
    records = materialize_and_free_shuffle(read_records(archives, payloads))
    payload_cols = [
        "payload_bytes",
        "digest AS payload_digest",
        *(["payload"] if payloads else []),
    ]
    header_cols = ["page_id", "url", "date", "record_id", "record_type"]
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id", *payload_cols, "page_id AS refers_to"
    )
    revisits = _resolve_original_ids(
        records.filter("record_type = 'revisit'"), responses
    ).select(*header_cols, "original_id")
    resolved = revisits.join(originals, "original_id", "left").drop("original_id")
    return responses.selectExpr(*header_cols, *payload_cols).unionByName(
        resolved, allowMissingColumns=True
    )
