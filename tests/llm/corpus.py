"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\n",
    "Été ÉTÉ \U0001f600 \x1c \x00 \x85 İ",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_prose(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate deterministic text from random pseudo-words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        parts.append(word.capitalize() if i % 11 == 0 else word)
        parts.append(".\n" if i % 33 == 32 else ". " if i % 11 == 10 else " ")
    return "".join(parts).rstrip(". \n") + "."


def frame(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    """Create a DataFrame with the given Arrow column types, coalesced to two partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).coalesce(2)


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, plus extra columns that operators must ignore."""
    docs = frame(spark, rows, doc_id="int64", text="string")
    return docs.withColumns({name: F.lit("unrelated") for name in extra_columns})


def sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def model_path(name: str = "piece_bpe_32k.model") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def generate_fuzz_texts(n_texts: int) -> list[str]:
    """Generate short random texts from characters that tokenizers split differently."""
    characters = "    \n\n\t\r.,;:!?'aAsZ09-é\u0301\xa0\u2003\x85\x1cΣİ中\U0001f600«"
    rng = random.Random(n_texts)
    fragments = [*characters, "'ll", "the", "<s>", "<|endoftext|>"]
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(n_texts)
    ]
