"""Vectorized tokenization of texts into dictionary-encoded words, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from meterline.llm.batches import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` are ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: bytes, byte_offsets: np.ndarray, offsets: np.ndarray
    ) -> TokenizedTexts:
        """Split ``data`` into words at ``byte_offsets`` and dictionary-encode them."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(byte_offsets, np.int64)),
            pa.py_buffer(data),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def cut_where(
        cls, data: bytes, is_start: np.ndarray, text_offsets: np.ndarray
    ) -> TokenizedTexts:
        """Split the texts in ``data`` before each byte flagged by ``is_start``, without dropping any bytes."""
        is_boundary = np.append(is_start, True)
        is_boundary[text_offsets] = True
        byte_offsets = np.flatnonzero(is_boundary)
        return cls.cut(data, byte_offsets, np.searchsorted(byte_offsets, text_offsets))

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``ids`` to the index of the text that contains it."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each vocabulary word, deterministic across tasks."""
        return hash_words(self.vocabulary)

    def joined(self, replacements: pa.Array) -> pa.Array:
        """Rebuild each text, replacing every word with the bytes at its vocabulary index in ``replacements``."""
        return concat_segments(replacements.take(self.ids), self.offsets)


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``values`` between each pair of consecutive ``offsets``, without copying the data."""
    _, offsets_buffer, data = values.cast(pa.large_binary()).buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset + offsets]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), data],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts into words on ``separators`` and lowercase ASCII letters. ``separators`` must include a space."""
    encoded = as_bytes(texts)
    data = b" ".join([b"", *encoded, b""])
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return TokenizedTexts.cut(
        data.translate(bytes(range(256)).lower(), separators),
        lengths_to_offsets(ends - starts),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values, so every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
