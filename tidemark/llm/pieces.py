"""SentencePiece n-best encoding and decoding.

Texts are pre-tokenized into words at boundaries that no piece can span, such as before a space or between digits. A
text's lattice is then the concatenation of its word lattices, so each distinct word is scored once per batch. Only the
n - 1 words with the smallest gap to their second-best segmentation can vary among a text's n best, so the backward
search is restricted to those words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import list_lengths, map_batches, offsets
from tidemark.llm.lattice import SPACE_MARK, Lattice, Vocabulary

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = """doc_id bigint, ids array<int>, score double,
    alternatives array<struct<score double, edits array<struct<start int, end int, ids array<int>>>>>,
    round_trips boolean"""


def load_vocabulary(spark: SparkSession, model_path: str) -> Vocabulary:
    """Load a SentencePiece `.model` file from any path that Spark can read."""
    return Vocabulary(
        bytes(spark.read.format("binaryFile").load(model_path).first().content)
    )


def _pretokenize(
    texts: list[bytes], vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words. Returns the dictionary-encoded words and each text's offset into them."""
    data = b"".join(texts)
    bounds = offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.separable(np.frombuffer(data, np.uint8))
    is_boundary[bounds] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), np.searchsorted(splits, bounds)


def _find_alternatives(
    lattice: Lattice,
    word_indices: np.ndarray,
    starts: np.ndarray,
    best_score: float,
    n: int,
) -> list[dict]:
    """Return up to `n` next-best segmentations of one text. `starts` holds each word's offset in the best one's ids."""
    if not n or not len(word_indices):
        return []
    gaps = lattice.gap[word_indices]
    candidate_idx = np.flatnonzero(
        gaps <= np.partition(gaps, min(n, len(gaps)) - 1)[:n].max()
    )
    ambiguous_idx = np.sort(
        candidate_idx[np.argsort(gaps[candidate_idx], kind="stable")[:n]]
    )
    (_, best_ids), *alternatives = lattice.best_segmentations(
        word_indices[ambiguous_idx], n + 1
    )
    positions = starts[ambiguous_idx].tolist()

    def compute_edits(segmentation: list[list[int]]) -> list[dict]:
        changes = zip(positions, best_ids, segmentation)
        return [
            {"start": pos, "end": pos + len(old), "ids": new}
            for pos, old, new in changes
            if old != new
        ]

    return [
        {"score": best_score - loss, "edits": compute_edits(segmentation)}
        for loss, segmentation in alternatives
    ]


def _decode_to_bytes(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of ids to bytes, skipping control ids and null ids."""
    pieces = vocabulary.surfaces.take(ids.flatten()).fill_null(b"")
    piece_lists = pa.LargeListArray.from_arrays(offsets(list_lengths(ids)), pieces)
    return pc.binary_join(piece_lists, pa.scalar(b"", pa.large_binary()))


def _encode_with_model(texts: list[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text with the model's native encoder, which also treats a literal `SPACE_MARK` as a space."""
    words, bounds = _pretokenize(
        [text.replace(SPACE_MARK.encode(), b" ") for text in texts], vocabulary
    )
    ids_per_word = vocabulary.model_ids(words.dictionary.to_pylist()).take(
        words.indices
    )
    return pa.ListArray.from_arrays(
        offsets(list_lengths(ids_per_word))[bounds].astype(np.int32),
        ids_per_word.flatten(),
    )


def _encode_batch(
    docs: pa.RecordBatch, vocabulary: Vocabulary, n_best: int, with_model_ids: bool
) -> pa.RecordBatch:
    prefix = vocabulary.prefix.encode()
    texts = [
        prefix + text if text else b""
        for text in docs["text"].cast(pa.large_binary()).to_pylist()
    ]
    words, bounds = _pretokenize(texts, vocabulary)
    lattice = Lattice(vocabulary, words.dictionary.to_numpy(zero_copy_only=False))
    word_indices = words.indices.to_numpy()
    ids_per_word = lattice.ids.take(word_indices)
    starts = offsets(list_lengths(ids_per_word))
    ids = pa.ListArray.from_arrays(
        starts[bounds].astype(np.int32), ids_per_word.flatten()
    )
    scores = np.diff(np.append(0, np.cumsum(lattice.score[word_indices]))[bounds])
    alternatives = [
        _find_alternatives(
            lattice,
            word_indices[low:high],
            starts[low:high] - starts[low],
            score,
            n_best - 1,
        )
        for low, high, score in zip(
            bounds.tolist(), bounds[1:].tolist(), scores.tolist()
        )
    ]
    encoded = pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "ids": ids,
            "score": scores,
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
            "round_trips": pc.equal(
                _decode_to_bytes(vocabulary, ids), pa.array(texts, pa.large_binary())
            ),
        }
    )
    return (
        encoded.append_column("model_ids", _encode_with_model(texts, vocabulary))
        if with_model_ids
        else encoded
    )


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_best: int = 4,
    with_model_ids: bool = False,
) -> DataFrame:
    """Encode each row's full text into up to `n_best` top-scoring segmentations. Returns `doc_id` and:

    - `ids` and `score`: the best segmentation, without BOS or EOS ids, and its log-probability.
    - `alternatives`: the other segmentations, best first, each with its `score` and its `edits` relative to the best.
      An edit replaces the ids from `start` up to but excluding `end`; `list_segmentations` applies the edits.
    - `round_trips`: whether the ids decode to exactly the original text.
    - `model_ids`, if `with_model_ids`: the output of the model's native encoder. BPE merges greedily, so this may not
      be among the n best. Train on these ids if the native encoder will tokenize prompts at inference time.

    A null or empty text has no ids, a score of 0 and no alternatives. Control token strings are treated as plain text.
    Ties are broken the same way wherever a text occurs. Other columns are ignored; empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("At least the best segmentation must be asked for.")
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    encode = partial(
        _encode_batch,
        vocabulary=vocabulary,
        n_best=n_best,
        with_model_ids=with_model_ids,
    )
    return map_batches(
        texts_df,
        encode,
        (
            f"{_ENCODED_SCHEMA}, model_ids array<int>"
            if with_model_ids
            else _ENCODED_SCHEMA
        ),
    )


def list_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode `encode_pieces` output to one row per segmentation: `doc_id`, zero-based `rank`, `score`, full `ids`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.end + 1, F.size(ids) - edit.end)
        return F.concat(F.slice(ids, 1, edit.start), edit.ids, suffix)

    def expand_alternative(alt: Column) -> Column:
        return F.struct(
            alt.score.alias("score"),
            F.aggregate(F.reverse(alt.edits), "ids", apply_edit).alias("ids"),
        )

    segmentations = F.array_prepend(
        F.transform("alternatives", expand_alternative), F.struct("score", "ids")
    )
    return encoded_df.select(
        "doc_id", F.posexplode(segmentations).alias("rank", "own")
    ).select("doc_id", "rank", "own.*")


def decode_pieces(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null and control ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    An id outside the vocabulary raises an error.
    """

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw_texts = _decode_to_bytes(vocabulary, batch["ids"]).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(vocabulary.prefix)
            for text in raw_texts
        ]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
        )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_batches(ids_df, decode_batch, "doc_id bigint, text string")
