"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last return
the columns of ``documents``. See each stage's operator for how it handles nulls, duplicates and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterline.llm.decontamination import decontaminate
from meterline.llm.frames import ensure_parallelism, read_table
from meterline.llm.jaccard_join import drop_near_duplicates
from meterline.llm.language_id import LanguageIdentifier
from meterline.llm.queries import encode_with_round_trip_check
from meterline.llm.secret_scan import without_secrets
from meterline.sources.output import OutputStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unidentified texts, e.g. those without letters."""
    docs = ensure_parallelism(docs)
    return LanguageIdentifier.train(docs).keep_identified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and recompute ``n_chars``. No document is dropped."""
    return docs.withColumn("text", without_secrets("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read.

    Tables are written to ``output_dir`` and must not already exist. The default is a new directory under the shared
    output root.
    """
    output = OutputStore(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(output.path(name))
        docs = output.read(name, result.schema)
    return docs
