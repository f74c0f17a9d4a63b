"""Queries that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from meterline.llm.chat_format import format_conversations
from meterline.llm.decontamination import measure_contamination
from meterline.llm.frames import ensure_parallelism, read_table
from meterline.llm.html_text import extract_main_text
from meterline.llm.jaccard_join import cluster_near_duplicates
from meterline.llm.language_id import LanguageIdentifier
from meterline.llm.lm_scoring import score_documents
from meterline.llm.piece_coding import encode_documents
from meterline.llm.piece_model import PieceModel
from meterline.llm.secret_scan import RULES, find_secret_spans
from meterline.llm.spot_signatures import (
    find_duplicate_classes,
    fingerprint,
    likeness,
    spot_signatures,
)
from meterline.llm.token_files import read_token_files, write_token_files
from meterline.sources.output import OutputStore

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report its longest exact match."""
    return measure_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _n_elements("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce("longest_match.n_words", lit(0)).alias("match_words"),
        col("longest_match.start").alias("match_start"),
        col("longest_match.item_id").alias("match_item_id"),
        col("longest_match.item_start").alias("match_item_start"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Counts and digest cover plaintext secrets; ``spans`` also includes encoded ones.

    Each span covers the full rule match, so an assignment's span starts at its key.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plaintext(kind: str) -> Column:
        return _n_elements(
            F.filter(plaintext_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    scanned = _read_documents(spark, data_dir).select(
        "doc_id", find_secret_spans("text", with_keys=True).alias("found")
    )
    plaintext_spans = F.filter("found", lambda span: size(span.encodings) == 0)
    digest = sha2(format_spans(plaintext_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_plaintext, RULES),
        digest,
        format_spans(col("found")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 0.9 Jaccard similarity on three-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans used to compute the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, excluding the 25% marked ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(4) == 2
    model = LanguageIdentifier.train(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    spans = transform(
        "found.spans", lambda span: concat_ws(":", span.lang, span.start, span.end)
    )
    lang = col("found.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", "held_out", lang, "found.score", array_join(spans, ",").alias("spans")
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_with_round_trip_check(_read_documents(spark, data_dir), tokenizer_dir)


def encode_with_round_trip_check(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode ``docs``, returning ``doc_id``, ``n_pieces``, ``ids`` and ``round_trip``."""
    encoded = encode_documents(
        docs, PieceModel.load(_tokenizer_file(tokenizer_dir, PIECE_MODEL_FILE))
    )
    return encoded.select(
        "doc_id", _n_elements("ids").alias("n_pieces"), "ids", "round_trip"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and the CRC-32 of its 32-bit ids."""
    tokens_dir = OutputStore(spark, output_dir).path("tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        _tokenizer_file(tokenizer_dir, BYTE_PAIR_FILE),
    )
    tokenized_docs = read_token_files(spark, tokens_dir)
    return tokenized_docs.select(
        "doc_id", "start", _n_elements("ids").alias("n_tokens"), "ids_crc32"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a corpus language model, excluding the 10% marked ``held_out`` from training."""
    return score_documents(_read_documents(spark, data_dir), _fold_id(10) != 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"), "page_id")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def compare_fingerprints(versions: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited_text``, and score how similar ``text`` is to ``edited_text`` and ``next_text``."""
    signatures = versions.select(
        "doc_id",
        length(coalesce("text", lit(""))).cast("bigint").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        spot_signatures("text").alias("own"),
        spot_signatures("edited_text").alias("edited"),
        spot_signatures("next_text").alias("next"),
    )
    return signatures.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint("own").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose spot signatures are at least 80% similar."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _n_elements(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
