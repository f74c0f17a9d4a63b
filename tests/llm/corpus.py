"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! ... ???",
    "x",
    "ÀÉ İß ǅ",
    "日本語のテキスト 😀",
    "a\x00b\u00a0c\u2028d",
    "7 " * 40,
]
# Column names that the operators also use internally.
COLLIDING_COLUMNS = "n key row label tile ids word text_hash section spans digest count kept component_id a.b".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of IDs and texts in up to three partitions, with extra columns to expose name collisions."""
    rows = list(rows)
    columns = {
        id_col: pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return with_colliding_columns(spark.createDataFrame(pa.table(columns)).coalesce(3))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return ``(id, text)`` rows for ``texts``, followed by edge-case texts, a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[0])]


def random_words(rng: Random, n_words: int, vocab_size: int = 500) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return words


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def brute_force_components(doc_sets: list[tuple], threshold_percent: int) -> dict:
    """Map each ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    sets_with_ids = [
        (doc_id, members) for doc_id, members in doc_sets if doc_id is not None
    ]
    labels = {doc_id: doc_id for doc_id, _ in doc_sets}
    for index, (left_id, left_set) in enumerate(sets_with_ids):
        for right_id, right_set in sets_with_ids[:index]:
            intersection_size = len(left_set & right_set)
            if intersection_size and 100 * intersection_size >= threshold_percent * (
                len(left_set) + len(right_set) - intersection_size
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return labels
