"""Tests that token files store the tokenizer's IDs and support random access to individual documents."""

import io
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm.byte_pairs import BytePairEncoder
from meterline.llm.queries import BYTE_PAIR_FILE, token_file_index
from meterline.llm.seekable import CorruptTokenFile, TokenFile, TokenFileWriter
from meterline.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    read_sample_rows,
    with_edge_case_rows,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000.,!'sé日😀7",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[BYTE_PAIR_FILE, "word_bpe_49k.json"])
def encoder(request, tokenizer_dir):
    return BytePairEncoder((tokenizer_dir / request.param).read_text(encoding="utf-8"))


def make_small_token_file():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4)
    for doc_id in (3, 5, 8):
        writer.add(doc_id, np.array([doc_id, 70_000], "<u4").tobytes())
    writer.finish()
    return stream.getvalue()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=3)
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts))
    ] == expected


def test_encoder_batches_new_words_and_reuses_cached_words(tokenizer_file, ids_of):
    encoder = BytePairEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    text = " ".join(f"w{n}" for n in range(2000))
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    for _ in range(2):
        [ids] = encoder.encode(pa.array([text]))
        assert [*np.frombuffer(ids, encoder.id_type), 0] == ids_of(text)
        assert (
            sum(
                len(call.args[0][0])
                for call in encoder.tokenizer.encode_batch_fast.call_args_list
            )
            == 8
        )


def test_standard_zstd_decoder_reads_all_ids_sequentially():
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_small_token_file(), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(content, "<u4").tolist() == [3, 70_000, 5, 70_000, 8, 70_000]


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Deliberately corrupt one token ID in the middle document, then test truncated files.
    corrupt_file = TokenFile(
        io.BytesIO(
            make_small_token_file().replace(b"\x05\0\0\0\x70", b"\x06\0\0\0\x70")
        )
    )
    assert [
        corrupt_file.ids(frame)[0]
        for frame in corrupt_file.frames_of(np.array([3, 4, 8]))
    ] == [3, 8]
    with pytest.raises(CorruptTokenFile, match="checksum"):
        corrupt_file.ids(1)
    for truncated in (make_small_token_file()[:-1], make_small_token_file()[1:], b""):
        with pytest.raises(CorruptTokenFile):
            TokenFile(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, tokenizer_file, ids_of
):
    rng = Random(1)
    output_dir = str(tmp_path / "token files")
    rows = with_edge_case_rows(
        [" ".join(random_words(rng, n_words)) for n_words in (*range(1, 40), 600_000)]
    )
    rows += [(-(2**63), "first"), (4, "another text under the same id")]
    manifest_df = write_token_files(
        make_documents_df(spark, rows[::-1]),
        output_dir,
        tokenizer_file,
        file_tokens=200,
    )
    assert manifest_df.count() > 6
    Path(output_dir, "tokens-of-a-lost-task.zst").write_bytes(b"half a file")

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    ids = [ids_of(text) for _, text in sorted_rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in sorted_rows),
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )
    assert (
        read_token_files(spark, output_dir).drop("ids_crc32").orderBy("start").collect()
        == expected
    )
    filtered_rows = (
        read_token_files(spark, output_dir, [30, 4, 4, 999])
        .drop("ids_crc32")
        .orderBy("start")
        .collect()
    )
    assert filtered_rows == [row for row in expected if row[0] in (4, 30)]
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            make_documents_df(spark, rows[:1]), output_dir, tokenizer_file
        )


def test_empty_input_returns_no_rows(spark, out, tokenizer_file):
    write_token_files(make_documents_df(spark, []), out, tokenizer_file)
    assert read_token_files(spark, out).collect() == []


def test_token_file_index_on_sample_data(spark, small_dir, ids_of):
    ids = [ids_of(text) for (text,) in read_sample_rows(small_dir, "documents", "text")]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = zip(
        range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert token_file_index(spark, small_dir).orderBy("doc_id").collect() == list(
        expected
    )
