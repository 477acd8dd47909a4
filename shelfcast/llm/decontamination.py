"""Detect benchmark contamination in a training corpus, using one FM-index per shard.

Each task splits its documents into shards and indexes the words of each shard. Benchmark n-grams
are matched by backward search and located through the sampled suffix array. Overlapping matches
are then merged into spans to remove. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    merge_intervals,
    concat_ranges,
)
from shelfcast.llm.expressions import remove_spans, text_bytes
from shelfcast.llm.fm_index import NO_SYMBOL, FMIndex
from shelfcast.llm.ordering import add_running_totals
from shelfcast.llm.scratch import ScratchTable
from shelfcast.llm.tasks import (
    BATCH_BYTES,
    Columns,
    annotate,
    as_list,
    build_struct_lists,
)
from shelfcast.llm.words import PUNCTUATION_SPLIT_TABLE, Words

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, hit_spans {_SPANS_TYPE}, hit_items array<string>"

# This symbol never appears in a benchmark n-gram. It represents both the document separator and
# every out-of-vocabulary word, which keeps the wavelet tree shallow.
_OOV_SYMBOL = NO_SYMBOL + 1
_FIRST_WORD_SYMBOL = _OOV_SYMBOL + 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = 8 << 20,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Find the spans where ``text`` matches ``window`` consecutive words of a benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. Shorter items must match in full, and
    items without words never match. Words are runs of ASCII letters, digits and non-ASCII
    characters; only A to Z are lowercased. The output has the ``keep`` columns, followed by:

    - ``n_words``: the word count, which is 0 for null or empty text (such rows have no hits);
    - ``hit_spans``: the maximal runs of matched words, as half-open word and byte ranges;
    - ``hit_items``: the distinct ids of the matched items, sorted as strings. An item with a null
      id contributes to the spans but is not listed.

    Rows are processed independently, so duplicate rows and null ids need no special handling. A
    text larger than ``shard_bytes`` gets its own shard. The benchmark is broadcast in blocks of
    about ``block_bytes``, and each additional block costs another pass over the corpus.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    sc = documents.sparkSession.sparkContext
    earlier_hits = [F.array().cast(_SPANS_TYPE), F.array().cast("array<string>")]

    def search_block(
        df: DataFrame, block: DataFrame, keep_cols: Sequence[str] | None
    ) -> DataFrame:
        search_fn = partial(
            _search_shard, sc.broadcast(_BenchmarkNgrams.of(block.toArrow(), window))
        )
        inputs = [text_bytes(), *earlier_hits]
        return annotate(
            df,
            inputs,
            search_fn,
            _FINDINGS_SCHEMA,
            keep=keep_cols,
            batch_bytes=shard_bytes,
        )

    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    if not remaining_blocks:
        return search_block(documents, first_block, keep)
    scratch_table = ScratchTable(search_block(documents, first_block, None))
    earlier_hits = [F.col("hit_spans"), F.col("hit_items")]
    for block in remaining_blocks[:-1]:
        with scratch_table as df:
            scratch_table = ScratchTable(search_block(df, block, None))
    return search_block(scratch_table.rows, remaining_blocks[-1], keep)


def remove_contaminated_spans(findings: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` of :func:`find_contamination` from ``text``, preserving nulls."""
    cleaned_text = remove_spans(text_bytes(), F.col("hit_spans")).cast("string")
    return findings.withColumn("text", F.when(F.col("text").isNotNull(), cleaned_text))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, keeping the original columns."""
    columns = documents.columns
    renamed_df = documents.toDF(
        *(c if c.lower() == "text" else f"c{i}" for i, c in enumerate(columns))
    )
    findings = find_contamination(renamed_df, benchmark, window=window)
    return (
        findings.filter(F.size("hit_spans") == 0)
        .select(*renamed_df.columns)
        .toDF(*columns)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into blocks, which may exceed ``block_bytes`` by less than one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    items = items.filter(F.length("text") > 0)
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items
        return
    items_with_offsets = add_running_totals(items, ["item_id", "text"], item_bytes)
    for start in range(0, total_bytes, block_bytes):
        yield items_with_offsets.filter(
            F.col("size_before").between(start, start + block_bytes - 1)
        )


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """Distinct benchmark n-grams, encoded as rows of symbols, with an inverted index to items."""

    vocabulary: pa.Array
    symbols: np.ndarray
    item_ids: list[str | None]
    holders: np.ndarray
    holder_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkNgrams:
        words = Words.split(items["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
        encoded = words.values.dictionary_encode()
        sequence = encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL
        lengths = np.minimum(words.counts, window)
        n_ngrams = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), n_ngrams)
        positions = concat_ranges(words.bounds[:-1] + lengths, n_ngrams)[
            :, None
        ] + np.arange(-window, 0)
        in_item = positions >= words.bounds[item_idx, None]
        ngrams = np.where(in_item, sequence[np.maximum(positions, 0)], NO_SYMBOL)
        symbols, ngram_idx, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        ids = items["item_id"].to_pylist()
        return cls(
            encoded.dictionary,
            symbols,
            ids,
            item_idx[np.argsort(ngram_idx)],
            lengths_to_offsets(counts),
        )

    def items_by_text(
        self, texts: np.ndarray, ngrams: np.ndarray
    ) -> Iterator[tuple[int, str]]:
        """Yield distinct (text index, item id) pairs for the n-grams matched in each text."""
        pairs = distinct(texts << 32 | ngrams)
        texts, ngrams = pairs >> 32, pairs & 0xFFFFFFFF
        n_postings = self.holder_bounds[ngrams + 1] - self.holder_bounds[ngrams]
        items = self.holders[concat_ranges(self.holder_bounds[ngrams], n_postings)]
        for pair in distinct(np.repeat(texts, n_postings) << 32 | items).tolist():
            if (item_id := self.item_ids[pair & 0xFFFFFFFF]) is not None:
                yield pair >> 32, item_id


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array
) -> Columns:
    """Index a shard, search it for one block of n-grams, and merge in earlier blocks' hits."""
    ngrams: _BenchmarkNgrams = block.value
    words = Words.split(as_list(texts), PUNCTUATION_SPLIT_TABLE)
    vocab_idx = pc.index_in(words.values, ngrams.vocabulary).fill_null(
        _OOV_SYMBOL - _FIRST_WORD_SYMBOL
    )
    sequence = np.insert(
        vocab_idx.to_numpy() + _FIRST_WORD_SYMBOL, words.bounds[1:], _OOV_SYMBOL
    )
    index = FMIndex(sequence, _FIRST_WORD_SYMBOL + len(ngrams.vocabulary))
    ngram_idx, hit_starts = index.find(ngrams.symbols)
    ends = hit_starts + np.count_nonzero(ngrams.symbols[ngram_idx] != NO_SYMBOL, axis=1)

    # The separator after each text prevents spans of adjacent texts from being merged.
    text_starts = words.bounds + np.arange(len(words.bounds))
    flat_spans = earlier_spans.flatten()
    shift = np.repeat(text_starts[:-1], earlier_spans.value_lengths().to_numpy())
    starts, ends = merge_intervals(
        np.concatenate((hit_starts, shift + flat_spans.field("first_word").to_numpy())),
        np.concatenate((ends, shift + flat_spans.field("end_word").to_numpy())),
    )
    text_idx, n_separators = (
        np.searchsorted(text_starts, pos, "right") - 1 for pos in (hit_starts, starts)
    )
    starts, ends, word_offsets = (
        starts - n_separators,
        ends - n_separators,
        words.bounds[n_separators],
    )
    byte_starts, byte_ends = words.byte_spans(starts, ends)
    spans = build_struct_lists(
        np.searchsorted(starts, words.bounds),
        first_word=starts - word_offsets,
        end_word=ends - word_offsets,
        start=byte_starts,
        end=byte_ends,
    )

    hit_items = [set(ids) for ids in earlier_items.to_pylist()]
    for row_idx, item_id in ngrams.items_by_text(text_idx, ngram_idx):
        hit_items[row_idx].add(item_id)
    return words.counts, spans, [sorted(ids) for ids in hit_items]
