"""Byte-pair encoding with the ``tokenizers`` library, cached so that frequent words are tokenized only once."""

from __future__ import annotations

import string
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from meterline.llm.batches import lengths_to_offsets
from meterline.llm.words import WHITE_SPACE, TokenizedTexts, as_bytes, concat_segments

WORD_CACHE_SIZE = 2**19
_WORDS_PER_CALL = 256


class BytePairEncoder:
    """Produces the same ids as the tokenizer with ``add_special_tokens=False``, packed as little-endian ``id_type``."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        # A byte-level vocabulary represents each byte as one character.
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _can_split_at_word_starts(self.tokenizer)
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Nulls are treated as empty strings."""
        text_bytes = as_bytes(texts)
        if not self._by_word:
            return [self._ids(text.decode()).tobytes() for text in text_bytes]
        data = b"".join(text_bytes)
        offsets = lengths_to_offsets(list(map(len, text_bytes)))
        words = TokenizedTexts.cut_where(data, _word_starts(data), offsets)
        if len(self._cache) > WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be seen first.
            self._cache = dict(islice(self._cache.items(), WORD_CACHE_SIZE * 3 // 4))
        packed = pa.array(
            list(map(self._cache.get, as_bytes(words.vocabulary))), pa.large_binary()
        )
        if packed.null_count:
            is_cache_miss = packed.is_null()
            packed = pc.replace_with_mask(
                packed,
                is_cache_miss,
                self._learn(words.vocabulary.filter(is_cache_miss)),
            )
        return words.joined(packed).to_pylist()

    def _learn(self, vocabulary: pa.Array) -> pa.Array:
        """Cache and return the packed token ids of each word.

        The tokenizer has a fixed overhead per input, so words are concatenated where it is guaranteed to re-split them.
        """
        words = as_bytes(vocabulary)
        data = b"".join(words)
        offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy())
        boundaries = offsets[1:-1]
        forced_splits = boundaries[~_word_starts(data)[boundaries]]
        id_chunks = []
        for start, end in pairwise([*offsets[:-1:_WORDS_PER_CALL].tolist(), len(data)]):
            splits = forced_splits[
                slice(*np.searchsorted(forced_splits, [start + 1, end]))
            ].tolist()
            id_chunks.append(
                self._ids(
                    [data[lo:hi].decode() for lo, hi in pairwise([start, *splits, end])]
                )
            )
        ids = np.concatenate(id_chunks)
        token_offsets = np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), offsets)
        packed = concat_segments(
            pa.array(ids).view(pa.binary(ids.itemsize)), token_offsets
        )
        self._cache.update(zip(words, as_bytes(packed)))
        return packed

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


def _word_starts(data: bytes) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are whitespace after a non-whitespace character, and sentence punctuation after an ASCII letter.
    """

    def byte_in(byte_values: bytes | range, lag: int = 0) -> np.ndarray:
        flags = data.translate(bytes(code in byte_values for code in range(256)))
        return np.frombuffer(bytes(lag) + flags, bool, len(data))

    # No two- or three-byte UTF-8 sequence with these lead bytes encodes whitespace.
    after_non_space = (
        byte_in(range(0x21, 0x7F), 1)
        | byte_in(range(0xC3, 0xE0), 2)
        | byte_in(range(0xE4, 0xF0), 3)
    )
    return byte_in(WHITE_SPACE) & after_non_space | byte_in(b".,;:!?") & byte_in(
        string.ascii_letters.encode(), 1
    )


def _can_split_at_word_starts(tokenizer: Tokenizer) -> bool:
    """Return whether splitting a text at :func:`_word_starts` is guaranteed to preserve its token ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.isascii() and not _word_starts(token.content.encode()).any()
            for token in added_tokens
        )
    )
