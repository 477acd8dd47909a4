"""Exact substring deduplication against earlier documents, using a distributed suffix sort.

Sorting the suffix at every byte would shuffle fifty times the corpus size. Three exact steps prune
most suffixes; hashes only select candidates and never decide that two texts match.

1. Equal windows have equal anchors (see :mod:`shelfcast.llm.anchors`). Counting anchor hashes
   prunes every segment (or "stretch") whose anchor occurs in no other document.
2. The suffixes at the remaining anchors are sorted. A segment identical to one in an earlier
   document is removed entirely, which covers the interior of every long duplicate.
3. Any other window can only match if it ends within the common prefix of its segment and a
   neighbour in sort order. The suffixes at those windows are sorted too, to resolve the boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.anchors import anchor_length, find_anchored_segments
from shelfcast.llm.arrays import (
    distinct,
    merge_intervals,
    concat_ranges,
    mark_run_starts,
)
from shelfcast.llm.blocks import ROUTED_BLOCK_SCHEMA, Exchange, pack, take
from shelfcast.llm.expressions import (
    pack_row_struct,
    remove_spans,
    let,
    text_bytes,
    unpack_row_struct,
)
from shelfcast.llm.scratch import (
    ScratchTable,
    choose_partition_count,
    materialize_to_scratch,
)
from shelfcast.llm.suffix_sort import SortedBucket, sort_suffixes, suffix_dtype
from shelfcast.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    as_list,
    map_batches,
    build_struct_lists,
    split_batches_by_bytes,
)

# One occurrence of an anchor. ``owner`` is a hash of the row's id and text.
_ANCHOR_USE_DTYPE = np.dtype([("anchor", "<u8"), ("owner", "<i8"), ("kind", "u1")])
# Kinds: unique in its batch; placeholder for several uses; known shared use, routed to its owner.
_SINGLE, _STAND_IN, _SHARED = range(3)

_SPAN_DTYPE = np.dtype(
    [("doc", "<u8"), ("owner", "<i8"), ("start", "<u4"), ("end", "<u4")]
)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Anchor counting packs 48 hash bits and a 16-bit row index into one sort key.
_ROW_BITS = np.uint64(16)
_MAX_ROWS = 1 << 16

# Flipping this bit preserves the order of signed ids when they are compared as unsigned.
_SIGN_BIT = np.uint64(1 << 63)

# Each length is stored in a single byte.
_MAX_WINDOW = 255


def remove_repeated_passages(
    documents: DataFrame, *, window: int = 50, bucket_suffixes: int = 400_000
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the bytes of ``text`` outside those spans.

    A byte is removed if it is in a ``window``-byte substring that also occurs in a document with a
    smaller integer ``doc_id``. Spans are maximal half-open ranges of removed UTF-8 bytes, so they
    may split a character. Matches are found on the original input and never cross documents.

    Null text is treated as empty, and text shorter than ``window`` bytes is unchanged. Rows with
    equal ids are not deduplicated against each other. A row with a null id keeps its text and
    causes no removals elsewhere. Each task sorts about ``bucket_suffixes`` suffixes at a time.
    """
    if not 1 <= window <= _MAX_WINDOW:
        raise ValueError(f"window must be from 1 to {_MAX_WINDOW}, got {window}")
    join_keys = {
        "doc_id": F.col("doc_id").cast("long"),
        "owner": F.xxhash64("doc_id", "text"),
    }
    texts = documents.select(
        text_bytes().alias("text"), *(c.alias(n) for n, c in join_keys.items())
    )
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= window))
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = choose_partition_count(
        texts.sparkSession, n_bytes, 4 * bucket_suffixes, 64 * bucket_suffixes
    )
    search = _DuplicateSearch(window, n_buckets, bucket_suffixes)

    with ScratchTable(search.shared_anchors(texts)) as anchors:
        segments = ScratchTable(search.stretch_suffixes(texts.join(anchors, "owner")))
    with segments as blocks:
        compared = ScratchTable(search.compare_stretches(blocks))
    with compared as results:
        boundary_spans = search.compare_windows(results.filter("n_suffixes > 0"))
        interior_spans = results.filter("n_suffixes = 0").select(
            *boundary_spans.columns
        )
        spans = materialize_to_scratch(
            search.merged_spans(interior_spans.unionByName(boundary_spans))
        )

    joined = pack_row_struct(documents, **join_keys).join(
        spans, list(join_keys), "left"
    )
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    kept_bytes = remove_spans(text_bytes("row.text"), removed_spans)
    return unpack_row_struct(joined, removed_spans=removed_spans, kept_bytes=kept_bytes)


def drop_repeated_passages(documents: DataFrame, *, window: int = 50) -> DataFrame:
    """Strip the spans found by :func:`remove_repeated_passages`, keeping all rows and columns.

    Characters only partly covered by a span are kept, so valid UTF-8 remains valid. Null text
    stays null, and fully duplicated text becomes empty.
    """
    rows = pack_row_struct(documents, doc_id=F.col("doc_id"), text=F.col("text"))
    annotated = remove_repeated_passages(
        rows.withColumn("row", _with_text(None)), window=window
    )
    spans = let(
        text_bytes(), lambda data: _align_spans_to_utf8(data, F.col("removed_spans"))
    )
    text = F.when(F.col("text").isNotNull(), remove_spans(text_bytes(), F.col("spans")))
    return unpack_row_struct(
        annotated.withColumn("spans", spans).select(_with_text(text).alias("row"))
    )


def _with_text(text: Column | None) -> Column:
    return F.col("row").withField("text", F.lit(text).cast("string"))


def _align_spans_to_utf8(data: Column, spans: Column) -> Column:
    """Shrink spans to UTF-8 character boundaries, dropping any that become empty."""

    def find_boundary(position: Column, direction: int) -> Column:
        def is_continuation_byte(pos: Column) -> Column:
            return F.substring(data, (pos + 1).cast("int"), 1).between(b"\x80", b"\xbf")

        candidates = (position + direction * distance for distance in range(4))
        return F.coalesce(
            *(F.when(~is_continuation_byte(pos), pos) for pos in candidates), position
        )

    def shrink_span(span: Column) -> Column:
        start = find_boundary(span["start"], 1)
        end = find_boundary(span["end"], -1)
        return F.struct(start.alias("start"), end.alias("end"))

    return F.filter(
        F.transform(spans, shrink_span), lambda span: span["start"] < span["end"]
    )


class _DuplicateSearch:
    """Stages of the duplicate search. ``n_buckets`` applies to shuffles by anchor or by owner.

    A segment's sort key is its bytes from the anchor onward, then the bytes before the anchor (both
    zero-padded), then the two lengths. Equal keys therefore imply equal segments.
    """

    def __init__(self, window: int, n_buckets: int, bucket_suffixes: int) -> None:
        self.window = window
        self.bucket_suffixes = bucket_suffixes
        self._max_before = window - anchor_length(window)
        self._stretch_type = suffix_dtype(window + self._max_before + 2)
        self._uses = Exchange(_ANCHOR_USE_DTYPE, n_buckets)
        self._removals = Exchange(_SPAN_DTYPE, n_buckets)

    def shared_anchors(self, texts: DataFrame) -> DataFrame:
        """Return, per ``owner``, the hashes of its ``anchors`` that also occur in another row."""
        uses = map_batches(texts, self._list_uses, ROUTED_BLOCK_SCHEMA)
        shared = self._uses.reduce(uses, self._keep_shared, ROUTED_BLOCK_SCHEMA)
        schema = "owner bigint, anchors array<int>"
        return self._uses.reduce(shared, _anchors_by_owner, schema)

    def stretch_suffixes(self, texts: DataFrame) -> DataFrame:
        inputs = texts.select("text", "doc_id", "owner", "anchors")
        return map_batches(inputs, self._cut_stretches, "n_suffixes int, block binary")

    def compare_stretches(self, blocks: DataFrame) -> DataFrame:
        """Return routed duplicate spans (``n_suffixes`` = 0) and blocks of unresolved windows."""
        schema = f"n_suffixes int, {ROUTED_BLOCK_SCHEMA}"
        visit = self._visit_stretches
        return sort_suffixes(
            blocks, self._stretch_type, visit, schema, self.bucket_suffixes
        )

    def compare_windows(self, blocks: DataFrame) -> DataFrame:
        dtype = suffix_dtype(self.window)
        return sort_suffixes(
            blocks,
            dtype,
            self._visit_windows,
            ROUTED_BLOCK_SCHEMA,
            self.bucket_suffixes,
        )

    def merged_spans(self, routed: DataFrame) -> DataFrame:
        schema = f"doc_id bigint, owner bigint, spans {_SPANS_TYPE}"
        return self._removals.reduce(routed, _spans_by_row, schema)

    def _list_uses(self, batches: Batches) -> Iterator[Columns]:
        """Emit anchor uses, combined map-side so each anchor reaches its bucket once per batch."""
        for chunk in split_batches_by_bytes(batches, BATCH_BYTES):
            for batch in (
                chunk.slice(i, _MAX_ROWS) for i in range(0, len(chunk), _MAX_ROWS)
            ):
                segments = find_anchored_segments(as_list(batch["text"]), self.window)
                keys = distinct(
                    segments.anchor_hash << _ROW_BITS | segments.text.view(np.uint64)
                )
                uses = np.empty(len(keys), _ANCHOR_USE_DTYPE)
                uses["anchor"] = keys >> _ROW_BITS
                uses["owner"] = batch["owner"].to_numpy()[keys.astype(np.uint16)]
                is_run_start = mark_run_starts(uses["anchor"])
                is_unique = is_run_start & np.roll(is_run_start, -1)
                uses["kind"] = np.where(is_unique, _SINGLE, _SHARED)
                placeholders = take(uses, np.flatnonzero(is_run_start & ~is_unique))
                placeholders["kind"] = _STAND_IN
                uses = np.concatenate((uses, placeholders))
                anchors = uses["anchor"].view(np.int64)
                partition_keys = np.where(
                    uses["kind"] == _SHARED, uses["owner"], anchors
                )
                yield self._uses.route(uses, partition_keys)

    def _keep_shared(self, bucket: int, uses: np.ndarray) -> Iterator[Columns]:
        anchors = np.sort(uses["anchor"])
        duplicates = distinct(anchors[~mark_run_starts(anchors)])
        is_shared = _is_in(uses["anchor"], duplicates) & (uses["kind"] == _SINGLE)
        shared = take(uses, np.flatnonzero(is_shared | (uses["kind"] == _SHARED)))
        yield self._uses.route(shared, shared["owner"])

    def _cut_stretches(self, batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES // 2):
            segments = find_anchored_segments(as_list(batch["text"]), self.window)
            shared_hashes = batch["anchors"].flatten().to_numpy()
            selected = np.flatnonzero(
                _is_in(segments.anchor_hash.astype(np.int32), shared_hashes)
            )
            text_idx = segments.text[selected]
            start = segments.start[selected]
            anchor = segments.anchor[selected]
            n_before = anchor - start
            n_after = segments.end[selected] - anchor

            suffixes = np.zeros(len(selected), self._stretch_type)
            after, before, lengths = self._key_parts(suffixes)
            after[:] = _padded_slices(segments.data, anchor, n_after, self.window)
            before[:] = _padded_slices(segments.data, start, n_before, self._max_before)
            lengths[:] = np.column_stack((n_before, n_after))
            suffixes["doc"] = (
                batch["doc_id"].to_numpy().view(np.uint64)[text_idx] ^ _SIGN_BIT
            )
            suffixes["owner"] = batch["owner"].to_numpy()[text_idx]
            suffixes["position"] = start - segments.text_starts[text_idx]
            yield [len(suffixes)], [pack(suffixes)]

    def _visit_stretches(self, bucket: SortedBucket) -> Iterator[Columns]:
        after, _, lengths = self._key_parts(bucket.suffixes)
        n_before, n_after = lengths.astype(np.int64).T
        is_duplicate = bucket.has_earlier_copy()
        duplicates = np.flatnonzero(is_duplicate & bucket.is_own)
        buckets, blocks = self._spans(
            take(bucket.suffixes, duplicates), (n_before + n_after)[duplicates]
        )
        yield [0] * len(blocks), buckets, blocks

        # The last key's successor is in the next bucket, so assume a full-length common prefix.
        keys = after[bucket.heads]
        differs = keys[1:] != keys[:-1]
        next_lcp = np.append(
            np.where(differs.any(1), differs.argmax(1), self.window), self.window
        )
        max_lcp = np.maximum(next_lcp, np.append(0, next_lcp[:-1]))[
            np.cumsum(bucket.heads) - 1
        ]
        n_candidates = n_before + np.minimum(max_lcp, n_after) - self.window + 1
        unresolved = np.flatnonzero((n_candidates > 0) & ~is_duplicate & bucket.is_own)
        chunk_size = max(self.bucket_suffixes // self.window, 1)
        for chunk in (
            unresolved[i : i + chunk_size]
            for i in range(0, len(unresolved), chunk_size)
        ):
            windows = self._leading_windows(
                take(bucket.suffixes, chunk), n_candidates[chunk]
            )
            yield [len(windows)], [None], [pack(windows)]

    def _leading_windows(self, segments: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the first ``counts[i]`` windows of each segment as separate suffix records."""
        after, before, lengths = self._key_parts(segments)
        rows = np.arange(len(segments))
        segment_bytes = np.pad(before, ((0, 0), (0, self.window)))
        segment_bytes[rows[:, None], lengths[:, :1] + np.arange(self.window)] = after
        source = np.repeat(rows, counts)
        offset = concat_ranges(np.zeros_like(counts), counts)
        windows = np.zeros(len(source), suffix_dtype(self.window))
        all_windows = sliding_window_view(segment_bytes, self.window, axis=1)
        windows["key"][:, : self.window] = all_windows[source, offset]
        windows["doc"], windows["owner"] = (
            segments["doc"][source],
            segments["owner"][source],
        )
        windows["position"] = segments["position"][source] + offset
        return windows

    def _visit_windows(self, bucket: SortedBucket) -> Iterator[Columns]:
        duplicates = np.flatnonzero(bucket.has_earlier_copy() & bucket.is_own)
        yield self._spans(take(bucket.suffixes, duplicates), self.window)

    def _spans(self, suffixes: np.ndarray, lengths: np.ndarray | int) -> Columns:
        spans = np.empty(len(suffixes), _SPAN_DTYPE)
        spans["doc"], spans["owner"] = suffixes["doc"], suffixes["owner"]
        spans["start"], spans["end"] = (
            suffixes["position"],
            suffixes["position"] + lengths,
        )
        return self._removals.route(spans, spans["owner"])

    def _key_parts(self, segments: np.ndarray) -> list[np.ndarray]:
        split_points = np.cumsum([self.window, self._max_before, 2])
        return np.split(segments["key"], split_points, axis=1)[:3]


def _anchors_by_owner(bucket: int, uses: np.ndarray) -> Iterator[Columns]:
    """Group anchor hashes by owner, truncated to 32 bits, which is enough within one batch."""
    uses = take(uses, np.argsort(uses["owner"]))
    run_starts = np.flatnonzero(mark_run_starts(uses["owner"]))
    offsets = np.append(run_starts, len(uses)).astype(np.int32)
    yield uses["owner"][run_starts], pa.ListArray.from_arrays(
        offsets, uses["anchor"].astype(np.int32)
    )


def _spans_by_row(bucket: int, spans: np.ndarray) -> Iterator[Columns]:
    spans = take(spans, np.lexsort((spans["owner"], spans["doc"])))
    is_run_start = mark_run_starts(spans["doc"], spans["owner"])
    run_starts = np.flatnonzero(is_run_start)
    row_base = (np.cumsum(is_run_start) - 1) << 32
    start, end = merge_intervals(row_base + spans["start"], row_base + spans["end"])
    offsets = np.searchsorted(start >> 32, np.arange(len(run_starts) + 1))
    merged = build_struct_lists(offsets, start=start & 0xFFFFFFFF, end=end & 0xFFFFFFFF)
    yield (spans["doc"][run_starts] ^ _SIGN_BIT).view(np.int64), spans["owner"][
        run_starts
    ], merged


def _padded_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return slices of ``data`` as rows zero-padded to ``width``."""
    mask = np.tri(width + 1, width, -1, np.uint8)[lengths]
    return sliding_window_view(data, width)[starts] * mask


def _is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(members)).to_numpy(zero_copy_only=False)
