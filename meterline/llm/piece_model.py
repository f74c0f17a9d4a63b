"""Represent a SentencePiece model as a piece table, and pretokenize text at boundaries that no piece can span."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from meterline.llm.batches import to_list_array, lengths_to_offsets
from meterline.llm.words import TokenizedTexts, as_bytes

# SentencePiece's whitespace marker. Pieces and words in this module use a literal space instead.
SPACE_SYMBOL = "\u2581"
# Sentinel rank for a merge that never happens.
NO_MERGE_RANK = 2**31 - 1


class PieceModel:
    """A unigram or BPE model with byte fallback and no normalization other than a leading space (dummy prefix)."""

    def __init__(self, definition: bytes):
        self.definition = definition
        self.processor = processor = SentencePieceProcessor(model_proto=definition)
        self.first_byte_id = processor.piece_to_id("<0x00>")
        probe = " A\ufb01  \t\n"
        if not processor.is_byte(self.first_byte_id) or processor.normalize(
            probe
        ) != _escape_spaces(f" {probe}"):
            raise ValueError(
                "The model must have byte fallback and a dummy prefix, and must not normalize text"
            )

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        return cls(Path(model_file).read_bytes())

    @cached_property
    def ids(self) -> dict[str, int]:
        """Mapping from piece to id, excluding byte, control, unknown and unused pieces."""
        processor = self.processor
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            processor.id_to_piece(piece_id).replace(SPACE_SYMBOL, " "): piece_id
            for piece_id in regular_ids
        }

    def table(self) -> pa.Table:
        """Return one row per piece, in the schema expected by :func:`meterline.llm.piece_lattice.segment_words`."""
        scores = {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        return build_piece_table(self.ids, scores, self._is_bpe())

    def spellings(self) -> pa.Array:
        """Return the decoded bytes for each id. Control ids map to empty bytes."""
        id_to_bytes = [b""] * len(self.processor)
        id_to_bytes[self.first_byte_id : self.first_byte_id + 256] = [
            bytes([byte]) for byte in range(256)
        ]
        for piece, piece_id in self.ids.items():
            id_to_bytes[piece_id] = piece.encode()
        return pa.array(id_to_bytes, pa.large_binary())

    def separable_bytes(self) -> np.ndarray:
        """Return a mask of byte pairs that never occur within a piece or character, indexed as little-endian uint16."""
        separable = np.ones((256, 256), bool)
        separable[0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        separable[piece_bytes[1:], piece_bytes[:-1]] = False
        return separable.ravel()

    def encode_word(self, word: str) -> list[int]:
        """Encode one word with SentencePiece. An out-of-vocabulary sentinel separates it from the dummy prefix."""
        sentinel = "\U0010ffff"
        return self.processor.encode(sentinel + word)[
            len(self.processor.encode(sentinel)) :
        ]

    def _is_bpe(self) -> bool:
        try:
            return not self.processor.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True


class PieceBoundaryFinder:
    """Finds the candidate piece boundaries in a word, which roughly halves the size of a BPE lattice.

    A boundary is pruned if its two characters merge before either could merge with its other neighbor.
    """

    def __init__(self, pieces: pa.Table):
        direct_ranks, min_ranks = {}, {}
        columns = pieces.to_pydict()
        for piece, boundary_ranks in zip(columns["piece"], columns.get("gaps", [])):
            for left_char, right_char, rank in zip(
                piece, piece[1:], boundary_ranks[1:]
            ):
                pair = ord(left_char) << 32 | ord(right_char)
                min_ranks[pair] = min(rank, min_ranks.get(pair, NO_MERGE_RANK))
                if len(piece) == 2:
                    direct_ranks[pair] = rank
        self._pairs = pd.Index(list(min_ranks), dtype=np.int64)
        self._earliest = np.array([*min_ranks.values(), NO_MERGE_RANK])
        self._direct = np.array(
            [
                *(direct_ranks.get(pair, NO_MERGE_RANK) for pair in min_ranks),
                NO_MERGE_RANK,
            ]
        )

    def of(self, words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        starts = lengths_to_offsets(list(map(len, texts)))
        code_points = np.insert(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64),
            starts,
            -1,
        )
        pair_rows = self._pairs.get_indexer(code_points[:-1] << 32 | code_points[1:])
        neighbor_ranks = np.minimum(
            np.roll(self._earliest[pair_rows], 1),
            np.roll(self._earliest[pair_rows], -1),
        )
        boundaries = np.flatnonzero(self._direct[pair_rows] >= neighbor_ranks)
        padded_starts = starts + np.arange(len(starts))
        offsets = np.searchsorted(boundaries, padded_starts)
        return to_list_array(
            (boundaries - np.repeat(padded_starts[:-1], np.diff(offsets))).astype(
                np.int32
            ),
            offsets,
        )


def build_piece_table(
    ids: dict[str, int], scores: dict[str, float], is_bpe: bool
) -> pa.Table:
    """Build the piece table. Unigram scores are log probabilities; BPE scores only order merges and become ranks."""
    columns = {
        "piece": pa.array(ids, pa.string()),
        "id": pa.array(ids.values(), pa.int32()),
    }
    if not is_bpe:
        return pa.table(columns | {"score": [scores[piece] for piece in ids]})
    score_to_rank = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: score_to_rank[scores[piece]] for piece in ids}
    boundary_ranks = pa.array(
        [_boundary_merge_ranks(piece, ranks) for piece in ids], pa.list_(pa.int32())
    )
    return pa.table(
        columns | {"rank": pa.array(ranks.values(), pa.int32()), "gaps": boundary_ranks}
    )


def pretokenize(texts: pa.Array, separable_bytes: np.ndarray) -> TokenizedTexts:
    """Prefix each non-empty text with a space and split it at every boundary that no piece can span."""
    encoded = [
        text and b" " + text.replace(SPACE_SYMBOL.encode(), b" ")
        for text in as_bytes(texts)
    ]
    data = b"".join(encoded)
    byte_pairs = np.ndarray(len(data), "<u2", b"\0" + data + b"\0", strides=(1,))
    return TokenizedTexts.cut_where(
        data,
        separable_bytes.take(byte_pairs),
        lengths_to_offsets(list(map(len, encoded))),
    )


def _boundary_merge_ranks(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the rank of the merge that removes each character boundary in ``piece``, with NO_MERGE_RANK at the ends."""
    boundary_ranks = [NO_MERGE_RANK] * (len(piece) + 1)
    boundaries = list(range(len(piece) + 1))
    last_rank = 0
    while len(boundaries) > 2:
        candidates = zip(boundaries, boundaries[1:], boundaries[2:])
        rank, boundary = min(
            (ranks.get(piece[start:end], NO_MERGE_RANK), boundary)
            for start, boundary, end in candidates
        )
        if not last_rank <= rank < NO_MERGE_RANK:
            raise ValueError(
                f"The piece {piece!r} doesn't form by merges in the order of their ranks"
            )
        boundary_ranks[boundary] = last_rank = rank
        boundaries.remove(boundary)
    return boundary_ranks


def _escape_spaces(text: str) -> str:
    return text.replace(" ", SPACE_SYMBOL)
