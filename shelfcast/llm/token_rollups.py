"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Totals are additive, so each corpus change is a signed delta row and a batch reads only the
documents it affects. Batches can be applied in any order, and replaying one is idempotent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.expressions import text_bytes
from shelfcast.llm.tasks import BATCH_BYTES, Columns, annotate, as_list
from shelfcast.llm.tokenizing import SharedTokenizer
from shelfcast.operators.frames import add_up, create_literal_df, union_by_name
from shelfcast.sources.stored import StoredTable

KEYS = ("source", "lang", "tokenizer_version")
TOTALS = ("n_documents", "n_tokens", "n_bytes")

# Each state row holds either the totals for one group or the id of a committed batch.
_STATE_SCHEMA = (
    "source string, lang string, tokenizer_version string, "
    "n_documents bigint, n_tokens bigint, n_bytes bigint, batch_id string"
)


def count_tokens(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens and bytes in each document.

    Returns ``doc_id``, ``source``, ``lang``, ``n_tokens``, ``n_bytes`` and ``tokenizer_version``;
    other columns are dropped. Texts are encoded in full, without special tokens. Null or empty text
    counts as a document with zero tokens. Duplicate rows and null ids are counted like any other.
    """
    tokenizer = SharedTokenizer.load(documents_df.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> Columns:
        _, offsets = tokenizer.encoder().encode(as_list(texts))
        return np.diff(offsets), pc.binary_length(texts)

    counts_schema = "n_tokens bigint, n_bytes bigint"
    passthrough_names = ["doc_id", "source", "lang"]
    counts_df = annotate(
        documents_df,
        [text_bytes()],
        count_batch,
        counts_schema,
        keep=passthrough_names,
        batch_bytes=BATCH_BYTES // 2,
    )
    return counts_df.withColumn("tokenizer_version", F.lit(tokenizer.version))


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Null counts are treated as 0."""
    return _to_signed_deltas(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace ``before`` with ``after``. Documents may also change groups."""
    return deleted(before).unionByName(inserted(after))


class TokenRollup:
    """Persisted totals. A null source or language forms its own group. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = StoredTable(spark, path)
        self._table.create_if_missing(StructType.fromDDL(_STATE_SCHEMA))

    def commit(self, batch_id: str, deltas_df: DataFrame) -> bool:
        """Apply a batch unless its id is already committed. Return whether this call applied it.

        The new totals and the batch id are committed atomically, so a failure leaves either both
        or neither. Deltas are partially aggregated before the shuffle, so a skewed source costs
        only one row per task. Groups whose totals are all 0 are dropped. An out-of-order delete
        leaves negative totals until the matching insert arrives.
        """
        if not isinstance(batch_id, str):
            raise TypeError(f"expected a text as batch id, got {batch_id!r}")
        if not self.batches().filter(F.col("batch_id") == batch_id).isEmpty():
            return False
        aggregated_df = add_up(
            union_by_name([self.totals(), deltas_df.select(*KEYS, *TOTALS)]),
            KEYS,
            TOTALS,
        )
        totals_df = aggregated_df.filter(" or ".join(f"{name} != 0" for name in TOTALS))
        batch_id_df = create_literal_df(self._spark, [[batch_id]], "batch_id string")
        self._table.replace(
            union_by_name(
                [totals_df, union_by_name([self.batches(), batch_id_df]).coalesce(1)]
            )
        )
        return True

    def totals(self) -> DataFrame:
        """Return one row of totals per source, language and tokenizer version."""
        return self._table.read().filter("batch_id is null").select(*KEYS, *TOTALS)

    def batches(self) -> DataFrame:
        """Return the ``batch_id`` of every committed batch."""
        return self._table.read().filter("batch_id is not null").select("batch_id")


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = [F.lit(1), *(F.coalesce(name, F.lit(0)) for name in TOTALS[1:])]
    return counts.select(
        *(F.col(key).cast("string") for key in KEYS),
        *(
            (sign * measure.cast("long")).alias(name)
            for name, measure in zip(TOTALS, measures)
        ),
    )
