"""Reader and writer for token id files in the Zstandard seekable format, with random access by document.

    one Zstandard frame per document    token ids as little-endian unsigned integers
    index (skippable frame)             bytes per token id (1 byte), then each document id (8 bytes), ascending
    seek table (skippable frame)        per preceding frame: compressed size, raw size, checksum (4 bytes each),
                                        then the entry count (4), a descriptor (1) and a magic number (4)

Checksums are the low 32 bits of the XXH64 of a frame's uncompressed content. Documents with a null id come last and are
omitted from the index. Any Zstandard decoder reads the whole file as the concatenated token ids of all documents.
"""

from __future__ import annotations

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from meterline.llm.batches import lengths_to_offsets, segment_indices

# Magic numbers for the two skippable frames and the footer, and the descriptor's checksum flag.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptTokenFile(ValueError):
    """Raised when a file is truncated or a frame fails decompression or checksum validation."""


class TokenFileWriter:
    """Token file writer. Add documents in ascending id order, then call :meth:`finish` to make the file readable."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._index = bytearray([id_bytes])
        self._entries: list[bytes] = []

    def add(self, doc_id: int | None, packed_ids: bytes) -> None:
        if doc_id is not None:
            self._index += struct.pack("<q", doc_id)
        self._write(self._compressor.compress(packed_ids), packed_ids)

    def finish(self) -> None:
        self._write(_pack_skippable_frame(INDEX_MAGIC, self._index), b"")
        footer = struct.pack(_FOOTER, len(self._entries), WITH_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, b"".join([*self._entries, footer]))
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class TokenFile:
    """Token file reader. Loads the seek table and index on open, then reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        header_size, entry_size, footer_size = map(
            struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
        )
        footer_start = stream.seek(0, io.SEEK_END) - footer_size
        n_entries, descriptor, magic = struct.unpack(
            _FOOTER, self._read(footer_start, footer_size)
        )
        if (descriptor, magic) != (WITH_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptTokenFile("The file doesn't end in a seek table")
        table_start = footer_start - n_entries * entry_size
        entries = np.frombuffer(
            self._read(table_start, n_entries * entry_size), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._offsets[-1] != table_start - header_size:
            raise CorruptTokenFile("The seek table doesn't match the size of the file")
        index = self._frame(n_entries - 1)[header_size:]
        self._id_type = np.dtype(f"<u{index[0]}")
        self._doc_ids = np.frombuffer(index[1:], "<i8")
        self.token_offsets = lengths_to_offsets(entries[:-1, 1] // index[0])

    def __len__(self) -> int:
        return len(self.token_offsets) - 1

    def frames_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the frames that contain the given documents."""
        starts, ends = (
            np.searchsorted(self._doc_ids, doc_ids, side) for side in ("left", "right")
        )
        return segment_indices(starts, ends - starts)

    def doc_id(self, frame_index: int) -> int | None:
        return (
            int(self._doc_ids[frame_index])
            if frame_index < len(self._doc_ids)
            else None
        )

    def ids(self, frame_index: int) -> np.ndarray:
        try:
            content = zstandard.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} can't be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptTokenFile(f"Frame {frame_index} doesn't match its checksum")
        return np.frombuffer(content, self._id_type)

    def _frame(self, index: int) -> bytes:
        return self._read(
            self._offsets[index], self._offsets[index + 1] - self._offsets[index]
        )

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("The file is too short")
        self._stream.seek(start)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
