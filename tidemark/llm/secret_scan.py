"""Detect credentials and classify them as live or copied examples by ownership, using native Spark expressions only.

A value found under many unrelated owners is treated as an example from documentation. A value found under a single
owner, in any number of repositories, may well be a real secret.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import let, matches, null_to_empty, running_sum
from tidemark.llm.rows import materialize_and_free_shuffle
from tidemark.operators.relational.skew import join_skewed_lookup


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of secret. The candidate is the trailing capture `group`, if at least `min_chars` long.

    A `speculative` detector has many false positives, so its findings are reported only if they have a single owner.
    """

    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    speculative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", 20),
    Detector("hex", r"[0-9a-f]{24,}", 24),
    # A long token that mixes digits, lowercase and uppercase letters, as is typical of generated keys.
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        20,
        0,
        True,
    ),
)


def _find_candidates(text: Column, detector: Detector, rank: int) -> Column:
    """Return a detector's candidate secrets in `text`.

    Spark does not return offsets with regex matches, so they are computed as a running sum of match and gap lengths.
    """

    def locate_matches(full_matches: Column) -> Column:
        segment_lengths = F.zip_with(
            full_matches,
            F.split(text, detector.pattern),
            lambda match, gap: F.length(gap) + F.length(match),
        )
        values = (
            matches(text, detector.pattern, detector.group)
            if detector.group
            else full_matches
        )
        match_structs = F.zip_with(
            full_matches,
            values,
            lambda match, value: F.struct(match.alias("whole"), value.alias("value")),
        )
        return F.when(
            F.size(full_matches) > 0,
            F.array_compact(
                F.zip_with(match_structs, running_sum(segment_lengths), build_candidate)
            ),
        )

    def build_candidate(match: Column, end: Column) -> Column:
        value = match["value"]
        fields = F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            (end - F.length(match["whole"])).alias("match_start"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.speculative).alias("speculative"),
            F.sha2(value, 256).alias("sha256"),
        )
        return F.when(F.length(value) >= detector.min_chars, fields)

    return F.coalesce(let(matches(text, detector.pattern), locate_matches), F.array())


def classify_by_ownership(occurrences: DataFrame, min_example_owners: int) -> DataFrame:
    """Return `n_repositories`, `n_owners` and a `verdict` (live, shared or example) for each `sha256`."""
    repos_per_owner = (
        occurrences.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
    )
    ownership_counts = repos_per_owner.groupBy("sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    n_owners = F.col("n_owners")
    verdict = (
        F.when(n_owners >= min_example_owners, "example")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    return ownership_counts.withColumn("verdict", verdict)


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    min_example_owners: int = 3,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each row's `doc_id` and its `findings`, sorted by start offset and then by detector order.

    A finding contains its `kind`, its `start` and `end` in code points, the `sha256` of the secret (never the secret
    itself), and the columns from `classify_by_ownership`. The `verdict` is `live` for a single owner, `example` for at
    least `min_example_owners` owners, and `shared` otherwise. Findings of different kinds may overlap. `start` is the
    offset of the secret and `match_start` is that of the full match, which for an assignment begins at the name.

    Null or empty text has no findings. Null counts as one owner, and as one repository per owner. Duplicate rows are
    each returned but do not affect the ownership counts. Text is never truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    text = null_to_empty("text")
    candidates = F.concat(
        *(
            _find_candidates(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    source_cols = [owner.alias("owner"), repository.alias("repository")]
    scanned = materialize_and_free_shuffle(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            *source_cols,
            candidates.alias("found")
        )
    )
    doc_key = F.struct("doc_id", "text_hash").alias("row")
    occurrences = scanned.select(doc_key, "owner", "repository", F.inline("found"))
    distinct_candidates = occurrences.drop("owner", "repository").distinct()
    classified = join_skewed_lookup(
        distinct_candidates,
        classify_by_ownership(occurrences, min_example_owners),
        ["sha256"],
    )
    ownership_cols = "n_repositories", "n_owners", "verdict"
    finding = F.struct(
        "start", "rank", "end", "kind", "sha256", *ownership_cols, "match_start"
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("rank")
    )
    findings_by_doc = (
        classified.filter("NOT speculative OR verdict = 'live'")
        .groupBy("row")
        .agg(sorted_findings.alias("findings"))
    )
    result = scanned.select(doc_key).join(findings_by_doc, "row", "left")
    return result.select(
        "row.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )
