"""Detect credentials in text, including those under any number of nested encodings.

Each text seeds a worklist of layers. Every layer is scanned with all rules, and each possible decoding of a substring
adds a new layer, until no new layers are found. Layers map their offsets back to their parent, so every finding is
reported as a span of the original text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from meterline.llm.encodings import ENCODING_HINT_PATTERN, Layer, unwrap

# Secret kind -> (regex whose capture group is the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Kind reported for a span whose decoded content is too large to scan.
OPAQUE = "opaque"
KINDS = [*RULES, OPAQUE]

MAX_DECODED_CHARS = 64 * 2**20
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"
)

_COMPILED_RULES = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
]
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in RULES.values()), ENCODING_HINT_PATTERN]
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secret_spans(
    text: Column | str,
    max_decoded_chars: int = MAX_DECODED_CHARS,
    with_keys: bool = False,
) -> Column:
    """Return the secret spans in ``text``, sorted by start, kind and end. Null or empty text gives an empty array.

    ``start`` and ``end`` are code point offsets, with ``end`` exclusive. ``encodings`` lists the secret's encodings
    from outermost to innermost, and is empty for a plaintext secret. Texts of any length are scanned in full. If the
    decoded layers exceed the budget (``max_decoded_chars`` plus 16 times the text length), as with a decompression
    bomb, the unscanned content is reported with kind ``opaque`` so it is never treated as clean.

    An assignment's span covers its value, or the full match including the key if ``with_keys`` is set.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
        scanned = _scan_all(texts, max_decoded_chars, with_keys)
        return pa.array(
            [findings for _, findings in scanned], pa.list_(pa.struct(fields))
        )

    return arrow_udf(scan_batch, SPANS_TYPE)(make_valid_utf8(text))


def without_secrets(
    text: Column | str,
    replacement: str = "[REDACTED]",
    max_decoded_chars: int = MAX_DECODED_CHARS,
) -> Column:
    """Redact the spans that :func:`find_secret_spans` finds in ``text``, merging overlaps. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = _scan_all(texts, max_decoded_chars)
        return pa.array(
            [
                _redact_findings(text, findings, replacement) if findings else text
                for text, findings in scanned
            ],
            pa.string(),
        )

    return arrow_udf(redact_batch, "string")(make_valid_utf8(text))


def scan_text(
    text: str, max_decoded_chars: int = MAX_DECODED_CHARS, with_keys: bool = False
) -> list[Finding]:
    """Scan a text and its decoded layers breadth-first. For duplicate spans, keep the one with the fewest encodings."""
    span_to_layer: dict[tuple[str, int, int], Layer] = {}
    worklist, seen = deque([Layer(text)]), set()
    char_budget = max_decoded_chars + 16 * len(text)
    while worklist:
        layer = worklist.popleft()
        for kind, pattern, min_length in _COMPILED_RULES:
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    span_to_layer.setdefault(
                        (kind, *layer.in_original(*match.span(0 if with_keys else 1))),
                        layer,
                    )
        for decoded_layer in unwrap(layer, lambda: char_budget):
            source_span = decoded_layer.in_original(0, len(decoded_layer.text))
            # Same content from the same span means a cycle, or the same decodings applied in a different order.
            if (source_span, decoded_layer.text) in seen:
                continue
            if len(decoded_layer.text) > char_budget:
                span_to_layer.setdefault((OPAQUE, *source_span), decoded_layer)
                char_budget //= 2
                continue
            char_budget -= len(decoded_layer.text)
            seen.add((source_span, decoded_layer.text))
            worklist.append(decoded_layer)
    findings = (
        Finding(*span, layer.encodings()) for span, layer in span_to_layer.items()
    )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _scan_all(
    texts: pa.Array, max_decoded_chars: int, with_keys: bool = False
) -> Iterator[tuple[str | None, list[Finding]]]:
    """Yield each text with its findings. An Arrow regex prefilter skips texts that no rule or decoder can match."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    for value, is_candidate in zip(texts, candidate_mask):
        text = value.as_py()
        yield text, (
            scan_text(text, max_decoded_chars, with_keys) if is_candidate else []
        )


def _redact_findings(text: str, findings: list[Finding], replacement: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], replacement]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
