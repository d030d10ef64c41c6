"""Test sequence packing against a reference best fit, including capacity limits and round trips."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    sorted_tuples,
    generate_fuzz_texts,
    model_path,
    generate_prose,
)
from tests.support import sample_data_dir
from tidemark.llm import jobs
from tidemark.llm.packing import (
    Capacity,
    best_fit,
    tokenize_and_chunk,
    pack_documents,
    pack_pieces,
)

TOKENIZER = "word_bpe_49k.json"
CAPACITIES = [
    Capacity(100),
    Capacity(100, documents=3),
    Capacity(100, attention=3700),
    Capacity(128, 8, 4096, "norm", (1.0, 0.5, 2.0)),
    Capacity(128, 8, 4096, "dot", (1.0, 0.5, 2.0)),
]


def reference_pieces(rows: list[tuple], chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(model_path(TOKENIZER)))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [
            (start, ids[start : start + chunk_size])
            for start in range(0, len(ids), chunk_size)
        ]
        pieces += [
            (doc_id, start // chunk_size, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    return pieces


def validate_sequences(placements, capacity: Capacity) -> list[list[int]]:
    """Assert that each sequence is contiguous and within capacity, and return the piece lengths per sequence."""
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in placements:
        pieces_by_sequence[sequence_id].append((offset, length))
    sequences = []
    for pieces in pieces_by_sequence.values():
        starts, lengths = zip(*sorted(pieces))
        assert list(starts) == list(accumulate(lengths, initial=0))[:-1]
        assert all(
            np.array([sum(lengths), len(lengths), sum(n * n for n in lengths)])
            <= capacity.limits
        )
        sequences.append(list(lengths))
    return sorted(sequences)


def fit_cost(sequence: list[int], length: int, capacity: Capacity) -> float:
    """Return the cost of adding a piece to a sequence, or infinity if it does not fit."""
    usage = (
        sum(sequence) + length,
        len(sequence) + 1,
        sum(n * n for n in sequence) + length * length,
    )
    scales = [
        weight / limit for weight, limit in zip(capacity.weights, capacity.limits)
    ]
    residual = [
        (limit - used) * scale
        for limit, used, scale in zip(capacity.limits, usage, scales)
    ]
    demand = [
        amount * scale for amount, scale in zip((length, 1, length * length), scales)
    ]
    return (
        math.inf
        if min(residual) < 0
        else math.sumprod(residual, residual if capacity.fit == "norm" else demand)
    )


@pytest.mark.parametrize("capacity", CAPACITIES)
def test_best_fit_assigns_each_piece_to_lowest_cost_sequence(capacity):
    lengths = random.Random(1).choices([0, *range(1, 61), *range(1, 12)], k=400)
    sequence_ids, offsets = best_fit(np.array(lengths), capacity)
    validate_sequences(zip(sequence_ids, offsets, lengths), capacity)
    sequences: dict[int, list[int]] = {}
    for piece in sorted(range(len(lengths)), key=lambda n: -lengths[n]):
        min_cost = min(
            (
                fit_cost(sequence, lengths[piece], capacity)
                for sequence in sequences.values()
            ),
            default=math.inf,
        )
        actual_cost = (
            fit_cost(sequences[sequence_ids[piece]], lengths[piece], capacity)
            if sequence_ids[piece] != piece
            else math.inf
        )
        assert actual_cost == pytest.approx(min_cost, abs=1e-15)
        sequences.setdefault(sequence_ids[piece], []).append(lengths[piece])


def test_pieces_match_reference_tokenizer_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "x" * 20_000,
        generate_prose(3, 3000),
        *generate_fuzz_texts(300),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "again"), (3, "again")]
    pieces_df = tokenize_and_chunk(
        documents(spark, rows, "piece", "ids"),
        model_path(TOKENIZER).read_bytes(),
        1,
        16,
    )
    assert sorted_tuples(pieces_df.collect()) == sorted_tuples(
        reference_pieces(rows, 16)
    )


def test_duplicate_rows_are_distributed_across_shards_and_preserve_columns(spark):
    rows = [(7, 10, "kept", -1)] * 900 + [
        (None, None, None, None),
        (8, 100, "full", -1),
    ]
    pieces_df = frame(
        spark, rows, doc_id="int64", length="int64", serial="string", offset="int64"
    )
    packed_df = pack_pieces(pieces_df, Capacity(100), shard_pieces=100)
    assert packed_df.columns == ["doc_id", "length", "serial", "sequence_id", "offset"]
    placements = packed_df.collect()
    assert sorted_tuples(row[:3] for row in placements) == sorted_tuples(
        row[:3] for row in rows
    )
    sequences = validate_sequences(
        [(row.sequence_id, row.offset, row.length or 0) for row in placements],
        Capacity(100),
    )
    assert 91 < len(sequences) <= 91 + 10


def test_oversized_piece_raises(spark):
    with pytest.raises(ValueError, match="none over 50"):
        pack_pieces(
            frame(spark, [(51,)], length="int64"), Capacity(100, attention=2500)
        )


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = [(n, generate_prose(n, 3 * n)) for n in range(40)]
    capacity = Capacity(256, 4, attention=128**2)
    packed = pack_documents(
        documents(spark, rows), model_path(TOKENIZER).read_bytes(), 1, capacity
    ).collect()
    validate_sequences(
        [
            (row.sequence_id, piece.offset, piece.length)
            for row in packed
            for piece in row.pieces
        ],
        capacity,
    )
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            piece.start,
            piece.length,
            row.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for row in packed
        for piece in row.pieces
    ]
    assert sorted_tuples(unpacked) == sorted_tuples(reference_pieces(rows, 128))


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            documents(spark, []), model_path(TOKENIZER).read_bytes(), 1
        ).collect()
        == []
    )


def test_job_packs_sample_data_within_one_percent_of_lower_bound(standard_session):
    data_dir = sample_data_dir("sf0.01")
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    placements = jobs.packed_pieces(standard_session, data_dir).collect()
    expected = reference_pieces(rows, 4096)
    assert sorted_tuples(row[:5] for row in placements) == sorted_tuples(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    sequences = validate_sequences(
        [(row.sequence_id, row.offset, row.length) for row in placements], Capacity()
    )
    assert len(sequences) <= 1.01 * math.ceil(sum(map(sum, sequences)) / 4096)
