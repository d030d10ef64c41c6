"""Load tokenizers from serialised bytes and map their token ids to byte strings."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.batches import offsets
from tidemark.llm.word_cache import Encode, split_words, supports_wordwise_encoding

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def json_encoder(model_bytes: bytes, special_as_text: bool) -> Encode:
    """Build an encoder from a `tokenizers` JSON file that adds no special tokens and never pads or truncates."""
    # Each task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model_bytes)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = special_as_text
    return lambda texts: [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def flatten_ids(encoded: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    bounds = offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    return np.fromiter(chain.from_iterable(encoded), np.int32, bounds[-1]), bounds


@dataclass(frozen=True)
class Speller:
    """A tokenizer that adds no prefix or special tokens to its input.

    `spells` holds the bytes of each token id, and `by_word` indicates whether texts can be encoded word by word.
    """

    encode: Encode
    spells: pa.Array
    by_word: bool

    @classmethod
    def of(cls, model_bytes: bytes) -> "Speller":
        """Load a byte-level `tokenizers` file or a SentencePiece model. Special token strings encode as plain text."""
        return (
            cls._byte_level(model_bytes)
            if model_bytes.lstrip(b" \t\r").startswith(b"{")
            else cls._sentencepiece(model_bytes)
        )

    @classmethod
    def _byte_level(cls, model_bytes: bytes) -> "Speller":
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        id_to_token = {
            token_id: token
            for token, token_id in Tokenizer.from_buffer(model_bytes)
            .get_vocab()
            .items()
        }
        token_bytes = [
            bytes(char_to_byte.get(char, 0) for char in id_to_token.get(n, ""))
            for n in range(max(id_to_token) + 1)
        ]
        encode = json_encoder(model_bytes, special_as_text=True)
        return cls(
            encode,
            pa.array(token_bytes, pa.large_binary()),
            supports_wordwise_encoding(encode),
        )

    @classmethod
    def _sentencepiece(cls, model_bytes: bytes) -> "Speller":
        model = SentencePieceProcessor(model_proto=model_bytes)
        prefix_len = len(model.encode("\n"))

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        def encode(texts: list[str]) -> list[list[int]]:
            """Encode texts, compensating for the dummy prefix space that SentencePiece adds.

            The prefix replaces a text's leading space. Otherwise, a newline is prepended and stripped with the prefix.
            """
            has_leading_space = [len(text) > 1 and text[0] == " " for text in texts]
            inputs = [
                text[1:] if has_space else "\n" + text
                for text, has_space in zip(texts, has_leading_space)
            ]
            return [
                ids if has_space else ids[prefix_len:]
                for ids, has_space in zip(
                    model.encode(inputs, num_threads=1), has_leading_space
                )
            ]

        token_bytes = list(map(id_to_bytes, range(model.get_piece_size())))
        probes = [piece + b"a" for piece in token_bytes if len(piece) > 1]
        no_piece_spans_words = len(
            split_words(pa.array(probes, pa.binary()))[0]
        ) == len(probes)
        return cls(
            encode,
            pa.array(token_bytes, pa.large_binary()),
            no_piece_spans_words and supports_wordwise_encoding(encode),
        )
