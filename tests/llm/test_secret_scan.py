"""Test secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, frame, sorted_tuples, generate_prose
from tidemark.llm import jobs
from tidemark.llm.secret_scan import scan_secrets

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def run_scan(spark, rows):
    docs_df = frame(
        spark, rows, doc_id="int64", text="string", account="string", project="string"
    )
    docs_df = docs_df.withColumns(
        {"owner": F.lit("unrelated"), "found": F.lit(1), "findings": F.lit(2)}
    )
    return scan_secrets(docs_df, F.col("account"), F.col("project")).collect()


def reference_spans(text: str | None, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "to\u212aen",
        "AKIA",
        "TESTONLY",
        "abcdef012345",
        ": ",
        *'==" 😀\n',
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "secret=" + "ab" * 12,
        generate_prose(1, 40_000) + " token=abcdef" * 2000,
    ]
    findings_by_doc = {
        row.doc_id: row.findings
        for row in run_scan(
            spark, [(n, text, "me", "a") for n, text in enumerate(texts)]
        )
    }
    for doc_id, text in enumerate(texts):
        assert [
            (f.kind, f.start, f.end)
            for f in findings_by_doc[doc_id]
            if f.kind != "opaque"
        ] == reference_spans(text)
    assert {f.kind for findings in findings_by_doc.values() for f in findings} == {
        *REFERENCE_PATTERNS,
        "opaque",
    }


def test_verdict_depends_on_distinct_owners_not_occurrence_count(spark):
    rows = [(n, "password = changeme", f"owner{n}", "docs") for n in range(3)]
    rows += [
        (10 + n, "token: only-mine", "owner0", f"service{n % 4}") for n in range(9)
    ]
    rows += [
        (20, "secret=between-us", "owner1", None),
        (21, "secret='between-us'", None, None),
    ]
    actual = {
        (f.sha256, f.n_repositories, f.n_owners, f.verdict)
        for row in run_scan(spark, rows)
        for f in row.findings
    }
    expected = [
        (b"changeme", 3, 3, "example"),
        (b"only-mine", 4, 1, "live"),
        (b"between-us", 2, 2, "shared"),
    ]
    assert actual == {
        (hashlib.sha256(value).hexdigest(), *rest) for value, *rest in expected
    }


def test_opaque_tokens_are_reported_only_for_single_owner(spark):
    shared_token = "MadeUp0Sample0Token0ForAll"
    private_token = "MadeUp1Token1OfOneOwner1"
    rows = [(n, f"see {shared_token}", f"owner{n}", "a") for n in range(2)]
    rows += [
        (2, f"see {private_token}", "owner0", "a"),
        (3, f"token={private_token}", "owner0", "b"),
    ]
    spans_by_doc = {
        row.doc_id: [(f.kind, f.start, f.end) for f in row.findings]
        for row in run_scan(spark, rows)
    }
    assert spans_by_doc == {
        0: [],
        1: [],
        2: [("opaque", 4, 28)],
        3: [("assign", 6, 30), ("opaque", 6, 30)],
    }


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (None, "token=abcdef", "me", "a"),
        (None, "nothing", "me", "a"),
        *[(1, "token=abcdef", "me", "a")] * 2,
    ]
    repository_counts = [
        (row.doc_id, [f.n_repositories for f in row.findings])
        for row in run_scan(spark, rows)
    ]
    assert sorted_tuples(repository_counts) == sorted_tuples(
        [(None, [1]), (None, []), (1, [1]), (1, [1])]
    )
    assert run_scan(spark, []) == []


def test_job_counts_serializes_and_hashes_spans(spark, tmp_path):
    texts = [
        None,
        "nothing",
        f"😀 token: '{'ab' * 12}' AKIA{'TESTONLY' * 2} PASSWD=madeup",
        "secret=short",
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)]
    frame(spark, rows, doc_id="int64", text="string", source="string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for n, spans in enumerate(reference_spans(text, whole=True) for text in texts):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [span[0] for span in spans]
        expected.append(
            (
                n,
                *map(kinds.count, REFERENCE_PATTERNS),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert (
        sorted(row[:6] for row in jobs.secret_findings(spark, str(tmp_path)).collect())
        == expected
    )
    assert expected[2][1:4] == (2, 1, 1)


def test_assignment_span_starts_at_key_and_owners_are_counted_by_value(spark, tmp_path):
    value = "ab" * 12
    rows = [(0, f"😀 token = '{value}'", "one"), (1, f"passwd:{value}", "other")]
    frame(spark, rows, doc_id="int64", text="string", source="string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    first, second = sorted(jobs.secret_findings(spark, str(tmp_path)).collect())
    assert (first.spans, second.spans) == (
        "assign:2:35,hex:11:35",
        "assign:0:31,hex:7:31",
    )
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert [(f.match_start, f.start, f.verdict) for f in first.findings] == [
        (2, 11, "shared"),
        (11, 11, "shared"),
    ]
