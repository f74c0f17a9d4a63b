"""Tests for secret scanning through nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote_from_bytes

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import secret_scan
from meterline.llm.encodings import Layer
from meterline.llm.queries import document_secrets
from meterline.llm.secret_scan import scan_text, find_secret_spans, without_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows

SECRET = b"password = 'made-up-value'"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    "Token",
    "api_KEY",
    "to\u212aen",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "AB12CD",
    "0a" * 8,
    "😀",
]


def make_compressing_encoder(compress):
    return lambda data: base64.b64encode(compress(data))


ENCODERS = {
    "url": lambda data: quote_from_bytes(data, safe="").encode(),
    "escapes": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "references": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "url-safe base64": base64.urlsafe_b64encode,
    "base64 in lines": base64.encodebytes,
    "base64 of UTF-16": lambda data: base64.b64encode(data.decode().encode("utf-16")),
    "hex": lambda data: data.hex().encode(),
    "gzip": make_compressing_encoder(gzip.compress),
    "zlib": make_compressing_encoder(zlib.compress),
    "zstd": make_compressing_encoder(zstandard.compress),
    "bzip2": make_compressing_encoder(bz2.compress),
    "xz": make_compressing_encoder(lambda data: lzma.compress(data, preset=0)),
}


def find_reference_spans(text, group=1):
    """Return expected spans by applying the regex rules directly, then dropping matches below the minimum length."""
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (kind, *m.span(group))
        for kind, pattern, min_len in rules
        for m in re.finditer(pattern, text)
        if len(m[1]) >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_plaintext_findings_match_reference(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in scan_text(text) if not finding.encodings
    ] == find_reference_spans(text)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_detects_secret_in_nested_encodings_and_maps_span_to_source(encoder_names):
    data = SECRET
    for name in encoder_names:
        data = ENCODERS[name](data)
    prefix = "Größe 😀 5%20 "
    findings = [
        finding
        for finding in scan_text(f"{prefix}{data.decode()} after")
        if finding.kind == "assign"
    ]
    assert findings
    assert all(
        len(prefix) <= finding.start < finding.end <= len(prefix) + len(data)
        for finding in findings
    )


@pytest.mark.parametrize(
    ("before", "secret", "after", "encodings"),
    [
        ("é token%3D", "made%2Dup%2Dvalue", "%20x", ["url"]),
        ("token%25253D", "madeup123", "", ["url"] * 3),
        ("ｔｏｋｅｎ＝", "made\u200bup123", "\u200b!", ["unicode"]),
        ('{\\"secret\\": \\"', "madeup123", '\\"}', ["unicode"]),
        ("path/dG9rZW49", "bWFkZXVwMTIz", "IG9r", ["base64"]),
    ],
)
def test_span_covers_only_encoded_secret(before, secret, after, encodings):
    assert scan_text(before + secret + after) == [
        ("assign", len(before), len(before + secret), encodings)
    ]


def wrap_lines(data, width, line_break):
    return line_break.join(
        data[start : start + width].decode() for start in range(0, len(data), width)
    )


@pytest.mark.parametrize("name", ["base64", "url-safe base64", "hex", "gzip"])
@pytest.mark.parametrize(
    ("width", "line_break"),
    [(40, "\n"), (7, "\n"), (64, "\n"), (64, "\n    "), (64, " \r\n\t")],
)
def test_detects_entire_line_wrapped_secret(name, width, line_break):
    data = ENCODERS[name](b"???>>>" * 4 + b" " + SECRET)
    [(_, start, end, _)] = (
        finding for finding in scan_text(data.decode()) if finding.kind == "assign"
    )
    text = f"see here{line_break}{wrap_lines(data, width, line_break)}{line_break}and so on"
    matches = [
        "".join(text[finding.start : finding.end].split())
        for finding in scan_text(text)
        if finding.kind == "assign"
    ]
    assert data[start:end].decode() in matches


def test_redacts_line_wrapped_secrets_and_preserves_next_line(spark):
    expected = {
        wrap_lines(
            base64.b64encode(b"token=madeup123"), 8, "\n  "
        ): "dG9rZW49\n  [REDACTED]",
        "token: "
        + wrap_lines(b"made_UP-0" * 10, 40, "\n  ")
        + "\n  name: x": "token: [REDACTED]\n  name: x",
        f"token={'made-up-' * 4}\nThanks": "token=[REDACTED]\nThanks",
        "token: not\navailable": "token: not\navailable",
    }
    assert (
        dict(
            make_documents_df(spark, enumerate(expected))
            .select("text", without_secrets("text"))
            .collect()
        )
        == expected
    )


def test_benign_encoded_text_has_no_findings():
    for encode in (encode for name, encode in ENCODERS.items() if name != "hex"):
        assert scan_text(encode(b"nothing but an ordinary sentence").decode()) == []


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse_layer(layer, budget):
        yield Layer(
            layer.text[::-1], layer, "mirror", lambda start, end: (0, len(layer.text))
        )

    monkeypatch.setattr(secret_scan, "unwrap", reverse_layer)
    assert scan_text(ACCESS_KEY[::-1]) == [("access", 0, 20, ["mirror"])]


@pytest.mark.parametrize("name", ["gzip", "zstd", "bzip2", "xz"])
def test_reports_decompression_bomb_and_tolerates_truncated_stream(name):
    bomb = ENCODERS[name](b" " * 20_000_000).decode()
    assert [finding.kind for finding in scan_text(bomb, max_decoded_chars=100_000)] == [
        "opaque"
    ]
    assert scan_text(ENCODERS[name](b"ordinary words").decode()[:24]) == []


def test_column_functions_detect_and_redact_in_edge_case_and_long_texts(spark):
    filler = "word " * 600_000
    encoded_secret = ENCODERS["gzip"](SECRET).decode().rstrip("=")
    expected = {
        **{text: text for text in EDGE_CASE_TEXTS},
        f"😀 token: {'0f' * 20}, {ACCESS_KEY}.": "😀 token: [REDACTED], [REDACTED].",
        "ｔｏｋｅｎ＝madeup123": "ｔｏｋｅｎ＝[REDACTED]",
        f"{filler}{encoded_secret} end": f"{filler}[REDACTED] end",
    }
    rows = (
        make_documents_df(spark, enumerate(expected))
        .select("text", without_secrets("text"), find_secret_spans("text"))
        .collect()
    )
    assert {text: redacted for text, redacted, _ in rows} == expected
    assert [len(spans) for *_, spans in rows] == [0] * len(EDGE_CASE_TEXTS) + [3, 1, 1]
    assert (
        make_documents_df(spark, []).select(find_secret_spans("text")).collect() == []
    )


def test_reported_assignment_span_starts_at_key(spark, tmp_path):
    expected_spans = {
        None: "",
        "token=short": "",
        f"😀 API_KEY' : '{ACCESS_KEY}'": "assign:2:34,access:14:34",
        f"my_token={'0f' * 16}": "assign:3:41,hex:9:41",
    }
    make_documents_df(spark, enumerate(expected_spans)).select(
        "doc_id", "text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        document_secrets(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("base_sha256", "spans")
        .collect()
    )
    assert rows == [
        (hashlib.sha256(spans.encode()).hexdigest(), spans)
        for spans in expected_spans.values()
    ]


def test_document_secrets_on_sample_data(spark, sample_dir):
    rows = document_secrets(spark, sample_dir).orderBy("doc_id").collect()
    assert any(row.spans for row in rows)
    for row, (text,) in zip(
        rows, read_sample_rows(sample_dir, "documents", "text"), strict=True
    ):
        spans = find_reference_spans(text, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
