"""Decoders for encodings that can obfuscate a secret, applied one layer at a time.

Decoded bytes are stored as Latin-1 text, one character per byte. Secrets are ASCII, so this is enough to detect them.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import zstandard

Span = tuple[int, int]

URL_ESCAPE = "%[0-9A-Fa-f]{2}"
# Escaped code points, then characters that obfuscate ASCII: invisible characters, UTF-16 null bytes, fullwidth forms.
UNICODE_ESCAPE = (
    r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"""|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});|\\(?P<quoted>["'/])"""
    "|[\\x00\u00ad\u200b-\u200d\u2060\ufeff]|(?P<wide>[\uff01-\uff5e])"
)
# The shortest secret is 14 bytes including its key, which is 19 base64 characters or 28 hex digits.
BASE64_DIGIT = "[A-Za-z0-9+/_-]"
BASE64_RUN = BASE64_DIGIT + "{19,}"
HEX_RUN = "[0-9A-Fa-f]{28,}"
LINE_BREAK = r"[ \t]*(?:\r\n?|\n)[ \t]*"
# Header bytes that identify each compression format.
MAGIC_NUMBERS = {
    "gzip": r"\x1f\x8b\x08",
    "zlib": r"\x78[\x01\x5e\x9c\xda]",
    "zstd": r"\x28\xb5\x2f\xfd",
    "bzip2": r"BZh[1-9]1AY&SY",
    "xz": r"\xfd7zXZ\x00",
}
# Prefilter: text that doesn't match this pattern has nothing to decode.
ENCODING_HINT_PATTERN = "|".join(
    [
        URL_ESCAPE,
        UNICODE_ESCAPE,
        f"(?:{BASE64_DIGIT}(?:{LINE_BREAK})?){{19}}",
        *MAGIC_NUMBERS.values(),
    ]
)

_COMPRESSED = re.compile("|".join(MAGIC_NUMBERS.values()))
_CANDIDATE_PAYLOAD = re.compile(
    "|".join([r"(?:[\t\n\r -~]\x00?){14}", *MAGIC_NUMBERS.values()])
)
_WRAPPED_RUN = re.compile(
    f"(?<!{BASE64_DIGIT}){BASE64_DIGIT}++(?:{LINE_BREAK}{BASE64_DIGIT}++)+"
)
# Line breaks where a plaintext secret wraps: after a full line, or if the next line is a single run that isn't a word.
# Joining at other line breaks would redact the ordinary text that follows a secret.
_BREAK_IN_VALUE = (
    r"\n(?<=[A-Za-z0-9+/]{60}\n)(?![ \t])|\r\n(?<=[A-Za-z0-9+/]{60}\r\n)(?![ \t])"
    rf"|(?:\n(?<={BASE64_DIGIT}{{19}}\n)|\r\n(?<={BASE64_DIGIT}{{19}}\r\n))[ \t]*+"
    rf"""(?![A-Z]?[a-z]++(?:\s|\Z)|-++(?:\s|\Z))(?={BASE64_DIGIT}++=*+(?:["'][,;]?)?[ \t]*+(?:[\r\n]|\Z))"""
)
_UNICODE_HINT_PATTERN = "[\\\\%&\\x00\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
_DECOMPRESS_CHUNK_BYTES = 256


@dataclass(frozen=True)
class Layer:
    """The original text, or the result of decoding part of ``parent`` with one ``encoding``."""

    text: str
    parent: Layer | None = None
    encoding: str | None = None
    in_parent: Callable[[int, int], Span] | None = None

    def in_original(self, start: int, end: int) -> Span:
        """Map a span in this layer back to its source span in the original text."""
        for layer in self._outwards():
            start, end = layer.in_parent(start, end)
        return start, end

    def encodings(self) -> list[str]:
        return [layer.encoding for layer in self._outwards() if layer.encoding][::-1]

    def _outwards(self) -> Iterator[Layer]:
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent


def unwrap(layer: Layer, get_byte_budget: Callable[[], int]) -> Iterator[Layer]:
    """Yield each single-step decoding of ``layer``. Decompression stops once output exceeds ``get_byte_budget()``."""
    yield from _decode_escapes(
        layer, "url", URL_ESCAPE, lambda match: chr(int(match[0][1:], 16))
    )
    if re.search(_UNICODE_HINT_PATTERN, layer.text):
        yield from _decode_escapes(
            layer, "unicode", UNICODE_ESCAPE, _decode_unicode_escape
        )
    yield from _decode_escapes(layer, "lines", _BREAK_IN_VALUE, lambda match: "")
    for source in chain([layer], _unwrap_runs(layer)):
        for run in re.finditer(BASE64_RUN, source.text):
            yield from (
                child
                for child in _decode_base64_and_hex(source, run)
                if _CANDIDATE_PAYLOAD.search(child.text)
            )
    for magic in _COMPRESSED.finditer(layer.text):
        yield from _decompress_stream(layer, magic, get_byte_budget())


def _decode_escapes(
    layer: Layer, encoding: str, pattern: str, decode: Callable[[re.Match], str]
) -> Iterator[Layer]:
    """Yield the whole layer with each escape decoded to at most one character, so partly escaped secrets match."""
    decoded_starts, source_spans, chars_removed = [], [], 0

    def replace(match: re.Match) -> str:
        nonlocal chars_removed
        decoded = decode(match)
        decoded_starts.append(match.start() - chars_removed)
        source_spans.append((*match.span(), len(decoded)))
        chars_removed += len(match[0]) - len(decoded)
        return decoded

    def get_source_span(position: int) -> Span:
        if (index := bisect_right(decoded_starts, position) - 1) >= 0:
            start, end, length = source_spans[index]
            if position < decoded_starts[index] + length:
                return start, end
            position += end - decoded_starts[index] - length
        return position, position + 1

    text = re.sub(pattern, replace, layer.text)
    if text and text != layer.text:
        yield Layer(
            text,
            layer,
            encoding,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _decode_unicode_escape(match: re.Match) -> str:
    if match.lastindex is None:
        return ""
    if match.lastgroup in ("quoted", "wide"):
        return unicodedata.normalize("NFKC", match[match.lastindex])
    return chr(
        min(
            int(match[match.lastindex], 10 if match.lastgroup == "decimal" else 16),
            sys.maxunicode,
        )
    )


def _unwrap_runs(layer: Layer) -> Iterator[Layer]:
    """Join each line-wrapped base64 or hex run into one line for decoding, regardless of line width or indentation."""
    for run in _WRAPPED_RUN.finditer(layer.text):
        run_layer = Layer(run[0], layer, None, partial(_encoded_span, run.start(), 8))
        yield from _decode_escapes(run_layer, "lines", LINE_BREAK, lambda match: "")


def _decode_base64_and_hex(layer: Layer, run: re.Match) -> Iterator[Layer]:
    """Decode a run as base64 and as hex at every alignment, since unrelated characters may precede the payload."""
    for offset in range(4):
        digits = run[0][offset:]
        data = base64.urlsafe_b64decode(
            digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
        )
        yield Layer(
            data.decode("latin-1"),
            layer,
            "base64",
            partial(_encoded_span, run.start() + offset, 6),
        )
    for digits in re.finditer(HEX_RUN, run[0]):
        for first in (digits.start(), digits.start() + 1):
            data = bytes.fromhex(
                run[0][first : digits.end() - (digits.end() - first) % 2]
            )
            yield Layer(
                data.decode("latin-1"),
                layer,
                "hex",
                partial(_encoded_span, run.start() + first, 4),
            )


def _encoded_span(first: int, bits: int, start: int, end: int) -> Span:
    return first + 8 * start // bits, first - (-8 * end // bits)


def _decompress_stream(
    layer: Layer, magic: re.Match, byte_budget: int
) -> Iterator[Layer]:
    """Decompress the intact prefix of the stream starting at ``magic``. Every output span maps to the whole stream."""
    encoding = next(
        name for name, pattern in MAGIC_NUMBERS.items() if re.match(pattern, magic[0])
    )
    stream = _create_decompressor(encoding)
    data = bytearray()
    end = magic.start()
    try:
        while end < len(layer.text) and not stream.eof and len(data) <= byte_budget:
            chunk = layer.text[end : end + _DECOMPRESS_CHUNK_BYTES].encode(
                "latin-1", "replace"
            )
            end += len(chunk)
            # Zstandard has no output limit argument, but one chunk can't expand to more than 8 MiB.
            data += (
                stream.decompress(chunk)
                if encoding == "zstd"
                else stream.decompress(chunk, byte_budget + 1 - len(data))
            )
    except (OSError, lzma.LZMAError, zlib.error, zstandard.ZstdError):
        pass
    if data:
        span = magic.start(), (
            len(layer.text)
            if len(data) > byte_budget
            else end - len(stream.unused_data)
        )
        yield Layer(data.decode("latin-1"), layer, encoding, lambda start, end: span)


def _create_decompressor(encoding: str):
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj()
    if encoding == "bzip2":
        return bz2.BZ2Decompressor()
    return (
        lzma.LZMADecompressor()
        if encoding == "xz"
        else zlib.decompressobj(wbits=32 + zlib.MAX_WBITS)
    )
