"""Write a corpus as token id files for training, and read back all or selected documents.

The output directory contains the token files (see :mod:`meterline.llm.seekable` for the format) and a Parquet table,
``manifest``, that lists them. Each task attempt uses unique file names, and a file only becomes part of the corpus when
Spark commits the manifest. At worst, a failed or retried task leaves orphan files that are never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8

from meterline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_shards,
    run_start_mask,
)
from meterline.llm.byte_pairs import BytePairEncoder
from meterline.llm.frames import limit_arrow_batch_size
from meterline.llm.seekable import TokenFile, TokenFileWriter
from meterline.operators.partitioning import get_num_shuffle_partitions
from meterline.sources import files

FILE_TOKENS = 2**27

_MANIFEST_COLUMNS = ("number", "first_doc_id", "last_doc_id", "n_docs", "n_tokens")
_MANIFEST_SCHEMA = ", ".join(
    ["file string", *(f"{name} bigint" for name in _MANIFEST_COLUMNS)]
)
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_file: str,
    eos_id: int = 0,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write the token ids in ``doc_id`` order and return the manifest.

    ``tokenizer_file`` is read on the driver. ``directory`` must be accessible to Spark and PyArrow on every executor,
    and the write fails if it already contains a manifest. Output rolls over to a new file after the document that
    brings the token count to ``file_tokens``.

    Null text is treated as empty and produces only ``eos_id``. Rows with duplicate ids are all written, ordered by
    text, and null ids sort last. Empty input produces no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers cache broadcast values across tasks, so the encoder and its word cache are reused.
    tokenizer = spark.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )
    uri = files.qualify_path(spark, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.value.encoder = tokenizer.value.encoder or BytePairEncoder(
            tokenizer.value.definition
        )
        eos_bytes = np.array([eos_id], encoder.id_type).tobytes()
        encoded = (
            zip(shard["doc_id"].to_pylist(), encoder.encode(shard["text"]))
            for shard in iter_shards(batches)
        )
        documents = (
            (doc_id, packed_ids + eos_bytes)
            for doc_id, packed_ids in chain.from_iterable(encoded)
        )
        schema = pa.schema(
            {"file": pa.string()} | dict.fromkeys(_MANIFEST_COLUMNS, pa.int64())
        )
        for file_index, first_doc in enumerate(documents):
            entry = _write_file(
                uri,
                chain([first_doc], documents),
                encoder.id_type.itemsize,
                file_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [entry | {"number": file_index, "first_doc_id": first_doc[0]}], schema
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    by_id = asc_nulls_last("doc_id")
    ordered = texts.repartitionByRange(
        get_num_shuffle_partitions(spark), by_id
    ).sortWithinPartitions(by_id, "text")
    manifest = ordered.withColumn("text", make_valid_utf8("text")).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{directory}/manifest")
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per token file, with ``start`` as the file's token offset in the corpus."""
    window = Window.orderBy(asc_nulls_last("first_doc_id"), "number")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    return manifest.withColumn(
        "start", F.sum("n_tokens").over(window) - col("n_tokens")
    )


def read_token_files(
    spark: SparkSession, directory: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and ``start`` (its token offset in the corpus).

    ``ids_crc32`` is the CRC-32 of the token ids as little-endian 32-bit integers, regardless of their stored width.

    If ``doc_ids`` is given, files are pruned by id range and only the matching frames are decompressed. Ids that
    aren't in the corpus are ignored. A frame checksum mismatch fails the job.
    """
    uri = files.qualify_path(spark, directory)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_any(entry, requested_ids):
                yield from _read_file(uri, entry, requested_ids)

    manifest = read_manifest(spark, directory)
    one_file_per_task = manifest.repartition(max(1, manifest.count()))
    return one_file_per_task.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"
    )


def _write_file(
    uri: str,
    documents: Iterator[tuple[int | None, bytes]],
    id_bytes: int,
    max_tokens: int,
) -> dict:
    """Write documents to one file until it reaches the token or document limit, and return its manifest entry."""
    file_system, directory = _resolve_filesystem(uri)
    file_system.create_dir(directory)
    entry = {"file": f"tokens-{uuid.uuid4().hex}.zst", "n_docs": 0, "n_tokens": 0}
    with file_system.open_output_stream(
        f"{directory}/{entry['file']}", compression=None, buffer_size=2**20
    ) as stream:
        writer = TokenFileWriter(stream, id_bytes)
        for doc_id, packed_ids in documents:
            writer.add(doc_id, packed_ids)
            entry["n_docs"] += 1
            entry["n_tokens"] += len(packed_ids) // id_bytes
            if doc_id is not None:
                entry["last_doc_id"] = doc_id
            if entry["n_tokens"] >= max_tokens or entry["n_docs"] >= 2**20:
                break
        writer.finish()
    return entry


def _read_file(
    uri: str, entry: dict, doc_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    file_system, directory = _resolve_filesystem(uri)
    with file_system.open_input_file(f"{directory}/{entry['file']}") as stream:
        reader = TokenFile(stream)
        frames = (
            np.arange(len(reader)) if doc_ids is None else reader.frames_of(doc_ids)
        )
        starts = reader.token_offsets[frames]
        for batch_frames in np.split(
            frames, np.flatnonzero(run_start_mask(starts // _TOKENS_PER_BATCH))
        )[1:]:
            token_ids = [reader.ids(frame).astype("<i4") for frame in batch_frames]
            columns = {
                "doc_id": pa.array(map(reader.doc_id, batch_frames), pa.int64()),
                "start": entry["start"] + reader.token_offsets[batch_frames],
                "ids": to_list_array(
                    np.concatenate(token_ids),
                    lengths_to_offsets(list(map(len, token_ids))),
                ),
                "ids_crc32": pa.array(map(zlib.crc32, token_ids), pa.int64()),
            }
            yield pa.record_batch(columns)


def _may_contain_any(entry: dict, doc_ids: np.ndarray) -> bool:
    min_id = entry["first_doc_id"]
    max_id = entry["last_doc_id"]
    return min_id is not None and np.searchsorted(doc_ids, min_id) < np.searchsorted(
        doc_ids, max_id, "right"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
