"""Read and write a corpus as compact binary files of token ids.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, so that most fit
in a single byte (see :mod:`shelfcast.llm.token_blocks`). A dataset is a folder containing:

- ``shards-<random>/tokens-<start>.svb``: the shard files, whose names sort in document order;
- ``dataset.json``: the manifest, with the tokenizer, rank-to-id mapping and shard folder name.

The manifest is written last, so an interrupted write leaves no visible dataset. Each file is
published atomically, and task retries are idempotent: they write the same bytes to the same name.
Executors write through Arrow's file systems: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.expressions import text_bytes
from shelfcast.llm.ordering import add_partition_offsets
from shelfcast.llm.scratch import ScratchTable, shuffle_partitions
from shelfcast.llm.task_files import write_atomically
from shelfcast.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    as_list,
    map_batches,
    split_batches_by_bytes,
)
from shelfcast.llm.token_blocks import Block, read_blocks
from shelfcast.llm.tokenizing import SharedTokenizer
from shelfcast.llm.words import binary_array
from shelfcast.operators.frames import create_literal_df
from shelfcast.sources.filesystem import Location

_MANIFEST_FILE = "dataset.json"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Each row holds either a batch of consecutive documents or its task's token id ``counts``.
_ENCODED_SCHEMA = (
    "part int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "ids binary, counts binary"
)
_COUNTS_PER_TASK = 256


def write_token_files(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    order: Sequence[Column] | None = None,
    file_bytes: int = 32 << 20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the documents sorted by ``order``.

    The default order is integer ``doc_id`` ascending, nulls last. Ties are broken by a hash of id
    and text, and duplicate rows are preserved. Null or empty text is encoded as just ``end_id``.
    Documents are never split across files, so a file may exceed ``file_bytes``. Empty input gives
    a dataset with no shard files. Raises ``FileExistsError`` if ``path`` already holds a dataset.
    """
    spark = documents_df.sparkSession
    if is_dataset_complete(spark, path):
        raise FileExistsError(f"{path} holds a token dataset already")
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    n_ids = max(tokenizer.vocabulary_size, end_id + 1)
    shard_dir = Location(spark, path).new_folder("shards-")

    encode_partition = partial(_encode_in_order, tokenizer, end_id, n_ids)
    with ScratchTable(
        map_batches(
            _sort_documents(documents_df, order), encode_partition, _ENCODED_SCHEMA
        )
    ) as encoded_df:
        counts = _tree_sum_counts(
            encoded_df.filter("n_ids is null").select("counts"), n_ids
        )
        id_of_rank = np.argsort(-counts, kind="stable")
        rank_of_id = spark.sparkContext.broadcast(
            np.argsort(id_of_rank).astype(np.uint32)
        )
        blocks_df = add_partition_offsets(
            encoded_df.filter("n_ids is not null"), start=F.col("n_ids")
        )
        write_partition = partial(_write_files, shard_dir.uri(), rank_of_id, file_bytes)
        input_df = blocks_df.select("start", "doc_ids", "lengths", "ids")
        n_files = map_batches(input_df, write_partition, "file string").count()

    manifest = {
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "n_tokens": int(counts.sum()),
        "n_files": n_files,
        "shards": shard_dir.name,
        "id_of_rank": id_of_rank[: np.count_nonzero(counts)].tolist(),
    }
    _manifest_location(spark, path).publish_text(json.dumps(manifest))


def is_dataset_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully written token dataset."""
    return _manifest_location(spark, path).exists()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds the original token ids as
    little-endian unsigned 32-bit integers. A missing or corrupt file raises an error.
    """
    if not is_dataset_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete token dataset")
    manifest = json.loads(_manifest_location(spark, path).read_text())
    if not manifest["n_files"]:
        return create_literal_df(spark, [], _DOCUMENTS_SCHEMA)
    files_df = spark.read.format("binaryFile").load(f"{path}/{manifest['shards']}")
    if (n_found := len(files_df.inputFiles())) != manifest["n_files"]:
        raise FileNotFoundError(
            f"{path} should have {manifest['n_files']} files, but has {n_found}"
        )
    id_of_rank = spark.sparkContext.broadcast(np.array(manifest["id_of_rank"], "<u4"))
    return map_batches(
        files_df.select("content"),
        partial(_decode_files, id_of_rank),
        _DOCUMENTS_SCHEMA,
    )


def _manifest_location(spark: SparkSession, path: str) -> Location:
    return Location(spark, path) / _MANIFEST_FILE


def _sort_documents(
    documents_df: DataFrame, order: Sequence[Column] | None
) -> DataFrame:
    order_cols = [F.col("doc_id").isNull(), F.col("doc_id")] if order is None else order
    sort_keys = {
        f"key_{i}": key
        for i, key in enumerate([*order_cols, F.xxhash64("doc_id", "text")])
    }
    keyed_df = documents_df.select(
        text_bytes().alias("text"),
        F.col("doc_id").cast("long"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    return (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("text", "doc_id")
    )


def _encode_in_order(
    tokenizer: SharedTokenizer, end_id: int, n_ids: int, batches: Batches
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    start = 0
    counts = np.zeros(n_ids, np.int64)
    for batch in split_batches_by_bytes(batches, BATCH_BYTES // 2):
        ids, offsets = tokenizer.encoder().encode(as_list(batch["text"]))
        ids = np.insert(ids.astype(np.min_scalar_type(n_ids)), offsets[1:], end_id)
        counts += np.bincount(ids, minlength=n_ids)
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        yield [partition_id], [start], [len(ids)], doc_ids, [np.diff(offsets) + 1], [
            ids.tobytes()
        ], [None]
        start += len(ids)
    yield [partition_id], [None], [None], [None], [None], [None], [
        zlib.compress(counts, 1)
    ]


def _tree_sum_counts(counts_df: DataFrame, n_ids: int) -> np.ndarray:
    """Sum per-task counts with a tree aggregation, so the driver collects a single array."""

    def sum_counts(arrays: Iterable[bytes]) -> np.ndarray:
        decompressed = (
            np.frombuffer(zlib.decompress(array), np.int64) for array in arrays
        )
        return sum(decompressed, np.zeros(n_ids, np.int64))

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        arrays = (array for batch in batches for array in as_list(batch["counts"]))
        yield [[zlib.compress(sum_counts(arrays), 1)]]

    n_tasks = shuffle_partitions(counts_df.sparkSession)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _COUNTS_PER_TASK)
        counts_df = map_batches(
            counts_df.repartition(n_tasks), sum_partition, "counts binary"
        )
    return sum_counts(row.counts for row in counts_df.collect())


def _write_files(
    uri: str, ranks: Broadcast, file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Write contiguous blocks to files, rolling over at an offset gap or at ``file_bytes``."""
    buffer, file_start, file_end = bytearray(), 0, 0

    def flush() -> Columns:
        file_name = f"tokens-{file_start:016d}.svb"
        write_atomically(f"{uri}/{file_name}", buffer)
        return [[file_name]]

    for block in _rank_encode_blocks(ranks.value, batches):
        if buffer and (block.start != file_end or len(buffer) >= file_bytes):
            yield flush()
            buffer = bytearray()
        file_start, file_end = file_start if buffer else block.start, block.start + len(
            block.values
        )
        buffer += block.to_bytes()
    if buffer:
        yield flush()


def _rank_encode_blocks(rank_of_id: np.ndarray, batches: Batches) -> Iterator[Block]:
    id_dtype = np.min_scalar_type(len(rank_of_id))
    for batch in batches:
        for start, doc_ids, lengths, ids in zip(*batch.columns):
            yield Block(
                start.as_py(),
                doc_ids.values.fill_null(0).to_numpy(),
                doc_ids.values.is_valid().to_numpy(zero_copy_only=False),
                lengths.values.to_numpy(),
                rank_of_id.take(np.frombuffer(ids.as_buffer(), id_dtype)),
            )


def _decode_files(id_of_rank: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for content in batch["content"]:
            for block in read_blocks(memoryview(content.as_buffer())):
                offsets = lengths_to_offsets(block.lengths)
                ids = binary_array(id_of_rank.value.take(block.values), 4 * offsets)
                doc_ids = pa.array(block.doc_ids, mask=~block.has_id)
                yield doc_ids, block.start + offsets[:-1], np.diff(offsets), ids
