"""Test SimHash near-duplicate groups and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    sorted_tuples,
    generate_prose,
    split_words,
)
from tidemark.llm import jobs, simhash
from tidemark.llm.components import connected_components
from tidemark.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tidemark.settings import BROADCAST_BYTES


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def close(a: int, b: int, max_distance: int = 4) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_groups_match_brute_force(spark):
    base_words = generate_prose(1, 400).split(" ")
    variants = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 380, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "a b c d e",
        *variants,
        *variants[:3],
        *(generate_prose(n, 60) for n in range(2, 20)),
    ]
    fingerprints = dict(
        enumerate(map(reference_fingerprint, [*texts, generate_prose(99, 40_000)]))
    )
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b])
    ]
    expected = [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_components(fingerprints, edges).items()
    ]
    docs_df = documents(
        spark,
        list(enumerate([*texts, generate_prose(99, 40_000)])),
        "fingerprint",
        "text_hash",
    )
    assert sorted_tuples(
        near_duplicate_groups(docs_df).drop("text_hash").collect()
    ) == sorted_tuples(expected)
    assert sum(fingerprints[a] != fingerprints[b] for a, b in edges) > 10


@pytest.mark.parametrize(
    ("bits", "block_size"), [(4, 512), (4, 8), (0, 8), (2, 8), (6, 16), (7, 64)]
)
def test_linked_components_match_brute_force_regardless_of_sharding(
    spark, bits, block_size
):
    rng, fingerprints = random.Random(bits), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))):
        for _ in range(40):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.randint(2, bits + 3))
                )
            )
    # Add a pair for each combination of differing bytes, since only one shard may find it, plus pairs just over the Hamming threshold.
    for distance in (bits, bits + 1):
        for byte_positions in combinations(range(8), distance):
            fingerprints |= {
                (base := rng.getrandbits(64)),
                base ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_positions),
            }
    fingerprints = sorted(map(to_signed_int64, fingerprints))
    actual_edges = link_fingerprints(
        frame(spark, [(v,) for v in fingerprints], fingerprint="int64"),
        bits,
        block_size,
    ).collect()
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if close(*pair, bits)
    ]
    assert reference_components(fingerprints, actual_edges) == reference_components(
        fingerprints, expected_edges
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 140)),
        (70, 71),
        (71, 72),
        (72, 70),
        (80, 80),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        frame(spark, [*edges, (None, 90), (71, 70)], a="int64", b="int64")
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, "0"])
def test_keeps_one_document_per_group_and_preserves_columns(
    spark, request, broadcast_bytes
):
    spark.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_BYTES.key))
    a, b, c = (generate_prose(seed, 80) for seed in range(3))
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (9, a),
        (9, a),
        (None, a),
        (None, b),
        (7, c),
        (11, None),
        (12, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "text_hash", "component_id")
    )
    expected = [(3, a), (3, a), (None, b), (7, c), (11, None)]
    assert sorted_tuples(deduplicated_df.collect()) == sorted_tuples(
        (*row, "unrelated", "unrelated") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_three_byte_shard_keys_preserve_connectivity(spark, monkeypatch):
    rng, fingerprints = random.Random(3), set()
    for byte_positions in (*combinations(range(8), 4), *combinations(range(8), 5)):
        fingerprints |= {
            (base := rng.getrandbits(64)),
            base ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_positions),
        }
    fingerprints, original_tiles, key_widths = (
        sorted(map(to_signed_int64, fingerprints)),
        simhash._tiles,
        [],
    )
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], fingerprint="int64"
    )
    monkeypatch.setattr(fingerprints_df, "count", lambda: 10**8)
    monkeypatch.setattr(
        simhash,
        "_tiles",
        lambda rows, key_width, *args: key_widths.append(key_width)
        or original_tiles(rows, key_width, *args),
    )
    actual_edges = link_fingerprints(fingerprints_df).collect()
    expected_edges = [pair for pair in combinations(fingerprints, 2) if close(*pair)]
    assert key_widths == [3] and reference_components(
        fingerprints, actual_edges
    ) == reference_components(fingerprints, expected_edges)


def test_job_formats_fingerprints_as_sixteen_hex_digits(spark, tmp_path):
    rows = list(enumerate([None, "", *(generate_prose(n, 30) for n in range(40))]))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (n, f"{reference_fingerprint(text) % 2**64:016x}", n if text else 0)
        for n, text in rows
    ]
    assert sorted(jobs.near_duplicates(spark, str(tmp_path)).collect()) == expected
