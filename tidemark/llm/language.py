"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches
from tidemark.llm.columns import matches
from tidemark.llm.rows import materialize_and_free_shuffle
from tidemark.operators.relational.top import top_n_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 512
PASSAGE_CHARS = 256
# Compress in blocks of this size. Otherwise a long text would back-reference itself instead of the dictionary.
BLOCK_BYTES = 4096
# Set explicitly, because a compression level derives these from each dictionary's size, which favours some languages.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 17,
    "window_log": 20,
}

# Without padding, very short texts gain too little from compression and are stored raw regardless of the dictionary.
_PADDING_TEMPLATE = b"\0 %b " + bytes(64)
_LETTER_PATTERN = r"\p{L}"
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, remove ASCII digits and punctuation, and collapse whitespace."""
    return b" ".join(
        text.lower().encode().translate(None, _PUNCTUATION_AND_DIGITS).split()
    )


def fit_dictionaries(
    labelled_df: DataFrame, sample_docs: int = 1000, passages: int = 512
) -> dict[str, bytes]:
    """Build a raw-content zstandard dictionary for each language from the `text` and `lang` columns.

    Each language's texts are hashed into `sample_docs` buckets, and one text is sampled per bucket. These are split
    into passages of `PASSAGE_CHARS`, of which `passages` are sampled, also by hash. The result is therefore bounded in
    size and independent of row order and duplicate rows. Rows with a null language or no letters are ignored.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.select("lang", "text", F.xxhash64("text").alias("draw"))
    min_hashes_df = valid_df.groupBy("lang", F.pmod("draw", F.lit(sample_docs))).agg(
        F.min("draw").alias("draw")
    )
    sample_keys_df = materialize_and_free_shuffle(min_hashes_df.select("lang", "draw"))
    if sample_keys_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    sample_df = valid_df.join(
        F.broadcast(sample_keys_df), ["lang", "draw"], "left_semi"
    )
    passages_df = sample_df.select(
        "lang",
        F.explode(matches("text", f"(?s).{{1,{PASSAGE_CHARS}}}")).alias("passage"),
    ).distinct()
    top_df = top_n_per_key(
        passages_df, ["lang"], [F.xxhash64("passage"), "passage"], passages
    )
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("rank_no", "passage"))
    ).passage
    return {
        lang: _normalize_text(" ".join(texts))
        for lang, texts in top_df.groupBy("lang").agg(sorted_passages).collect()
    }


def _compressed_sizes(texts: list[bytes], dict_content: bytes) -> list[int]:
    """Return the size in bytes of each text when compressed with the given dictionary."""
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(6, **COMPRESSION_PARAMS)
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    blocks_per_text = (
        (text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES))
        for text in texts
    )
    return [
        sum(len(compress(_PADDING_TEMPLATE % block)) for block in blocks)
        for blocks in blocks_per_text
    ]


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify each text's language by compressing it with every dictionary. Returns one row per row of `docs`:

    - `best_lang`: the language with the smallest compressed size, with ties broken alphabetically.
    - `margin`: the fraction of bytes saved relative to the runner-up, or 1 if there is only one language.
    - `score`: its normalized weight, from 0 to 1, where each byte saved doubles a language's weight.
    - `lang`: same as `best_lang`, or `und` if the margin is below `min_margin`.

    Texts that are null or contain no letters get `und` in both columns with score and margin 0, as do all texts if
    `dictionaries` is empty. Long texts are compressed block by block without truncation. Duplicate rows are classified
    independently, only `doc_id` is passed through, and empty input produces empty output.
    """
    languages = sorted(dictionaries)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    def classify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [_normalize_text(text or "") for text in batch["text"].to_pylist()]
        sentinel = np.full(len(texts), np.inf)
        sizes = np.array(
            [
                *(
                    _compressed_sizes(texts, content)
                    for content in broadcast_dicts.value
                ),
                sentinel,
                sentinel,
            ]
        )
        best_size, second_size = np.sort(sizes, axis=0)[:2]
        valid_idx = np.flatnonzero((best_size > 0) & (best_size < np.inf))
        lang_idx = np.full(len(texts), len(languages))
        margin = np.zeros(len(texts))
        score = np.zeros(len(texts))
        lang_idx[valid_idx] = sizes[:, valid_idx].argmin(axis=0)
        margin[valid_idx] = 1 - best_size[valid_idx] / second_size[valid_idx]
        score[valid_idx] = 1 / np.exp2(best_size[valid_idx] - sizes[:, valid_idx]).sum(
            axis=0
        )
        best_langs = pa.array([*languages, UNDETERMINED]).take(lang_idx)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "best_lang": best_langs,
                "margin": margin,
                "score": score,
            }
        )

    valid_text = F.when(F.col("text").rlike(_LETTER_PATTERN), F.make_valid_utf8("text"))
    texts_df = docs.select(F.col("doc_id").cast("bigint"), valid_text.alias("text"))
    scored_df = map_batches(
        texts_df,
        classify_batch,
        "doc_id bigint, best_lang string, margin double, score double",
    )
    return scored_df.withColumn(
        "lang",
        F.when(F.col("margin") >= min_margin, F.col("best_lang")).otherwise(
            UNDETERMINED
        ),
    )
