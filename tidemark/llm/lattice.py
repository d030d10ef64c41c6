"""SentencePiece vocabulary and the segmentation lattice over the distinct words of a batch."""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tidemark.llm.batches import offsets

SPACE_MARK = "\u2581"
# Scores are rounded to multiples of this, so that sums are exact and ties do not depend on summation order.
SCORE_STEP = 2.0**-16
# Log-probability penalty for a byte relative to the rarest piece, matching SentencePiece's unknown-character penalty.
BYTE_PENALTY = 10.0

_INVALID_UTF8_BYTE = 0xFF
# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides only that field.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Vocabulary:
    """A model's pieces, their log-probability `scores`, and a byte-level trie for matching them.

    Unigram models provide the scores directly. BPE models only have ranks, which are converted to probabilities using
    Zipf's law. The model must have byte fallback and must not normalize text, because decoding has to be lossless.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = processor.normalize("\ufb01  A").replace(SPACE_MARK, " ")
        if len(set(self.byte_ids)) < 256 or probe.lstrip() != "\ufb01  A":
            raise ValueError(
                "The model must have byte fallback and must leave texts and their spaces as they are."
            )
        self.prefix = " " * probe.startswith(" ")
        self._model = model

        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        surfaces = {
            i: processor.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in normal_ids
        }
        self._build_trie(surfaces)
        self._inseparable = np.arange(1 << 16) & 0xC0 == 0x80
        self._inseparable[
            [a << 8 | b for surface in surfaces.values() for a, b in pairwise(surface)]
        ] = True
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary())

        model_scores = np.array([processor.get_score(i) for i in normal_ids])
        if np.all(model_scores == np.round(model_scores)):
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            model_scores = np.log(zipf / zipf.sum())
        # The last entry is the score of the sentinel id -1, which means no piece.
        self.scores = np.append(
            np.full(len(ids), model_scores.min() - BYTE_PENALTY), -np.inf
        )
        self.scores[normal_ids] = model_scores
        self.scores = np.round(self.scores / SCORE_STEP) * SCORE_STEP

    def _build_trie(self, surfaces: dict[int, bytes]) -> None:
        edges, piece_by_node = {}, {}
        for piece_id, surface in surfaces.items():
            node = -1
            for byte in surface:
                node = edges.setdefault(node * 256 + byte, len(edges))
            piece_by_node[node] = piece_id
        self._edges = pd.Index(list(edges))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(edges))]
        )

    def separable(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that cannot occur inside a character or a piece."""
        return ~self._inseparable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    @cached_property
    def _word_encoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._model + _NO_DUMMY_PREFIX
        )

    def model_ids(self, words: list[bytes]) -> pa.ListArray:
        """Encode each word with the model's native encoder. Assumes that no piece spans a word boundary."""
        return pa.array(
            self._word_encoder.encode(words, num_threads=1), pa.list_(pa.int32())
        )

    def find_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix with the id of the piece of `row + 1` bytes that ends just before each position, or -1.

        `data` must end with a byte that is not part of any piece. Out-of-vocabulary characters use byte fallback.
        """
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(data))
        rows = []
        positions = char_starts
        nodes = np.full(len(char_starts), -1)
        while len(positions) or len(rows) < 4:
            nodes = self._edges.get_indexer(nodes * 256 + data[positions])
            matched_idx = np.flatnonzero(nodes >= 0)
            positions = positions[matched_idx] + 1
            nodes = nodes[matched_idx]
            rows.append(
                np.full(len(data) + 1, -1, np.min_scalar_type(-len(self.scores)))
            )
            rows[-1][positions] = self._piece_at[nodes]
        piece_ids = np.stack(rows)
        unknown_idx = np.flatnonzero(
            np.repeat(
                piece_ids[char_widths - 1, char_starts + char_widths] < 0, char_widths
            )
        )
        piece_ids[0, unknown_idx + 1] = self.byte_ids[data[unknown_idx]]
        return piece_ids


class Lattice:
    """Segmentation lattices for non-empty words, with the forward Viterbi score of every node.

    For each word, `ids` is the best segmentation, `score` is its score, and `gap` is the margin over the second best
    (infinite if there is none). Ties are broken in favour of the longer last piece.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(bytes([_INVALID_UTF8_BYTE]).join([*words, b""]), np.uint8)
        self._first = offsets(lengths + 1)[:-1]
        self._last = self._first + lengths
        self._piece_scores = vocabulary.scores
        self._pieces = vocabulary.find_pieces(data)
        self._forward = np.zeros(len(data))
        gaps, best_sizes = self._viterbi(lengths)
        self.score, self.gap, self.ids = (
            self._forward[self._last],
            gaps[self._last],
            self._backtrack(best_sizes),
        )

    def _viterbi(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, vectorized over words. Returns each node's gap and the size of its best last piece."""
        gaps = np.full(len(self._forward), np.inf)
        best_sizes = np.zeros(len(self._forward), np.int64)
        nodes = self._first
        for depth in range(1, lengths.max(initial=0) + 1):
            nodes = nodes[lengths >= depth] + 1
            lengths = lengths[lengths >= depth]
            sizes = np.arange(min(depth, len(self._pieces)), 0, -1)
            piece_ids = self._pieces[: len(sizes)].take(nodes, axis=1)[::-1]
            path_scores = self._forward.take(
                nodes - sizes[:, None]
            ) + self._piece_scores.take(piece_ids)
            best_idx = path_scores.argmax(axis=0), np.arange(len(nodes))
            self._forward[nodes], best_sizes[nodes] = (
                path_scores[best_idx],
                sizes[best_idx[0]],
            )
            path_scores[best_idx] = -np.inf
            # Nodes inside an in-vocabulary character are unreachable, so their gap is undefined.
            with np.errstate(invalid="ignore"):
                gaps[nodes] = np.fmin(
                    gaps[nodes - best_sizes[nodes]],
                    self._forward[nodes] - path_scores.max(axis=0),
                )
        return gaps, best_sizes

    def _backtrack(self, best_sizes: np.ndarray) -> pa.ListArray:
        on_path = np.zeros(len(best_sizes), bool)
        nodes = self._last
        while len(nodes := nodes[best_sizes[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - best_sizes[nodes]
        ends = np.flatnonzero(on_path)
        bounds = np.append(np.searchsorted(ends, self._first), len(ends))
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32),
            self._pieces[best_sizes[ends] - 1, ends].astype(np.int32),
        )

    def best_segmentations(
        self, word_indices: Sequence[int], n: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the `n` best segmentations of a word sequence as (score loss relative to the best, ids per word).

        Uses backward A* search. The forward Viterbi score is an exact heuristic, so each hypothesis's final loss is
        known in advance. No expansion is wasted, and the queue can safely be pruned to the best `n` hypotheses.
        """
        starts = self._first[word_indices].tolist()
        ends = self._last[word_indices].tolist()
        tiebreaker = count()
        queue = [(0.0, len(word_indices) - 1, ends[-1], next(tiebreaker), None)]
        results = []
        while queue and len(results) < n:
            if len(queue) > 64 * n:
                queue = heapq.nsmallest(n, queue)
            loss, word_pos, node, _, path = heapq.heappop(queue)
            if node > starts[word_pos]:
                base_loss = loss + self._forward.item(node)
                for size, piece_id in enumerate(
                    self._pieces[: node - starts[word_pos], node].tolist(), 1
                ):
                    if piece_id >= 0:
                        new_loss = (
                            base_loss
                            - self._forward.item(node - size)
                            - self._piece_scores.item(piece_id)
                        )
                        heapq.heappush(
                            queue,
                            (
                                new_loss,
                                word_pos,
                                node - size,
                                next(tiebreaker),
                                (word_pos, piece_id, path),
                            ),
                        )
            elif word_pos:
                heapq.heappush(
                    queue,
                    (loss, word_pos - 1, ends[word_pos - 1], next(tiebreaker), path),
                )
            else:
                ids = [[] for _ in word_indices]
                while path:
                    word_pos, piece_id, path = path
                    ids[word_pos].append(piece_id)
                results.append((loss, ids))
        return results
