"""End-to-end pipeline tests on a corpus with a test case for each stage. The texts and the credential are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from meterline.llm.piece_model import PieceModel
from meterline.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpus import with_colliding_columns

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def generate_prose(seed, n_words=120):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(["ta", "ri", "mon", "el", "sku"], k=4))
        for _ in range(n_words)
    )


def write_corpus(data_dir, rows, benchmark_texts):
    schema = pa.schema(
        zip(COLUMNS, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()])
    )
    docs = [
        dict(zip(COLUMNS, (doc_id, text, "xx", None, len(text or ""))))
        for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(docs, schema), data_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_cleans_its_cases_and_preserves_clean_documents(
    spark, tmp_path, out, tokenizer_dir
):
    benchmark_text = generate_prose("item", 30)
    clean_docs = {
        1: generate_prose(1),
        2: f"{generate_prose(2, 50_000)} {benchmark_text}",
    }
    input_docs = {
        **clean_docs,
        3: f"{generate_prose(3)} password=made-up-value",
        4: f"{generate_prose(4)} {benchmark_text}",
        5: generate_prose(1),
        6: f"{generate_prose(1)} tari",
        7: "12345 ?!",
        8: None,
        9: "",
    }
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, input_docs.items(), [benchmark_text]), out
    ).collect()

    stage_outputs = [
        pq.read_table(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == COLUMNS for table in stage_outputs)
    assert [sorted(table["doc_id"].to_pylist()) for table in stage_outputs] == [
        list(range(1, n + 1)) for n in (6, 4, 3, 3)
    ]
    expected_texts = clean_docs | {3: f"{generate_prose(3)} password=[REDACTED]"}
    assert sorted(stage_outputs[-1]["n_chars"].to_pylist()) == sorted(
        map(len, expected_texts.values())
    )
    encode = PieceModel.load(tokenizer_dir / PIECE_MODEL_FILE).processor.encode
    assert {row.doc_id: row.ids for row in result if row.round_trip} == {
        doc_id: encode(text) for doc_id, text in expected_texts.items()
    }


def test_stages_preserve_extra_columns_and_handle_duplicates_and_null_ids(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path,
        [(1, generate_prose(1)), (1, generate_prose(1)), (None, generate_prose(2))],
        [None, ""],
    )
    docs = with_colliding_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, data_dir)
        assert output_df.columns == docs.columns
        docs = output_df.checkpoint()
    encoded_df = corpus_pipeline.encode_pieces(spark, docs, data_dir)
    assert [row.doc_id for row in encoded_df.orderBy("doc_id").collect()] == [None, 1]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
