"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that
occur on many pages. These form the host's template: matching text is removed and unique text is
kept. Menus and ads that vary between pages do not repeat, so they are removed based on markup.

A large host is split into sections, each with its own suffix array. Each section reports substrings
whose document frequency reaches half the required share. Unreported occurrences sum to less than
half the threshold, so a template substring reaches the other half on reported counts alone. Only
these candidates are then counted across all pages. The result is independent of section boundaries,
and the number of candidates per host scales with mean page length rather than page count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import text_bytes
from shelfcast.llm.host_streams import HostStream
from shelfcast.llm.page_layout import Line, extract_layout
from shelfcast.llm.scratch import (
    choose_partition_count,
    shuffle_partitions,
    materialize_to_scratch,
)
from shelfcast.llm.tasks import (
    Batches,
    Columns,
    annotate,
    as_list,
    map_batches,
    build_struct_lists,
)
from shelfcast.operators.lookups import Lookup

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)

# Salting for skewed hosts: target pages per salt, and a host's maximum salts per partition.
_PAGES_PER_SALT = 100
_SALTS_PER_PARTITION = 4

# Target minimum and maximum number of pages that each task groups into sections.
_PAGES_PER_TASK = (10_000, 100_000)

_HOST_KEYS = ("host", "n_salts")
_SECTIONS_SCHEMA = (
    "host string, n_salts int, salt int, page_ids array<bigint>, urls array<string>, "
    "pages binary, repeats array<struct<substring: bigint, n: bigint>>"
)
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string, n_template_words bigint"


def extract_main_text(
    pages: DataFrame,
    *,
    min_tokens: int = 6,
    min_share: float = 0.3,
    article_share: float = 0.7,
    section_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and the main ``text`` of its ``html``.

    Blocks are joined with newlines, and whitespace within a block is collapsed. A sequence of
    ``min_tokens`` words is template text if it occurs on at least ``min_share`` of the host's
    pages, not counting the occurrence on the page itself. Because articles quote each other,
    ``article_share`` applies instead inside elements marked as articles. A page that would lose
    almost all its text is treated as a duplicate, and only its markup-based boilerplate is removed.
    ``n_template_words`` counts the words matched by the template, including that boilerplate.

    Null or empty HTML produces empty text. A page whose URL is null or has no host is not compared
    with other pages. Duplicate rows and rows with a null id each count as a page and are preserved.
    Other columns are ignored. A page larger than ``section_bytes`` is not split.
    """
    if min_tokens < 1 or not 0 < min_share <= article_share:
        raise ValueError("expected min_tokens >= 1 and 0 < min_share <= article_share")
    processor = _SectionProcessor(min_tokens, min_share, section_bytes)
    sections = materialize_to_scratch(
        map_batches(_group_pages_by_host(pages), processor.nominate, _SECTIONS_SCHEMA)
    )
    host_sizes = materialize_to_scratch(
        sections.groupBy("host").agg(F.sum(F.size("page_ids")).alias("n_pages"))
    )

    reported_counts = _sum_counts_by_host(
        sections.select(*_HOST_KEYS, F.inline("repeats")), host_sizes
    )
    candidates = reported_counts.filter(F.col("n") >= min_share / 2 * F.col("n_pages"))
    sorted_substrings = F.sort_array(F.collect_list("substring"))
    host_candidates = candidates.groupBy(*_HOST_KEYS).agg(
        sorted_substrings.alias("all")
    )
    with_candidates = _attach(sections, host_candidates, "inner").select(
        *_HOST_KEYS, "pages", "all"
    )
    candidate_counts = map_batches(
        with_candidates,
        processor.count,
        "host string, n_salts int, substring bigint, n bigint",
    )

    share = (F.col("n") - 1) / F.col("n_pages")
    template_entry = F.struct("substring", (share >= article_share).alias("pervasive"))
    frequent_by_host = (
        _sum_counts_by_host(candidate_counts, host_sizes)
        .filter(share >= min_share)
        .groupBy(*_HOST_KEYS)
    )
    templates = frequent_by_host.agg(
        F.sort_array(F.collect_list(template_entry)).alias("template")
    )

    with_templates = _attach(sections, templates, "left").select(
        "page_ids", "urls", "pages", "template"
    )
    return map_batches(with_templates, processor.extract, _EXTRACTED_SCHEMA)


def _group_pages_by_host(pages: DataFrame) -> DataFrame:
    """Parse pages into compressed lines, partitioned and sorted by ``host`` and ``salt``."""
    spark, n_pages = pages.sparkSession, pages.count()
    n_partitions = choose_partition_count(spark, n_pages, *_PAGES_PER_TASK)
    host = F.lower(F.coalesce(F.regexp_extract("url", _HOST_PATTERN, 1), F.lit("")))
    with_host = pages.select(
        host.alias("host"), F.col("page_id").cast("long"), "url", "html"
    )
    max_salts = _SALTS_PER_PARTITION * max(n_partitions, shuffle_partitions(spark))
    pages_per_salt = max(_PAGES_PER_SALT, n_pages / max_salts)
    n_salts = F.ceil(F.count("*") / pages_per_salt).cast("int").alias("n_salts")
    # Safe to broadcast: fewer than ``max_salts`` hosts can need more than one salt.
    large_hosts = with_host.groupBy("host").agg(n_salts).filter("n_salts > 1")
    salted = with_host.join(F.broadcast(large_hosts), "host", "left").fillna(
        {"n_salts": 1}
    )
    salted = salted.withColumn(
        "salt", F.pmod(F.hash("page_id", "url"), F.col("n_salts"))
    )
    passthrough_cols = ["host", "n_salts", "salt", "page_id", "url"]
    parsed = annotate(
        salted,
        [text_bytes("html")],
        _parse_pages,
        "lines binary",
        keep=passthrough_cols,
    )
    return parsed.repartition(n_partitions, "host", "salt").sortWithinPartitions(
        "host", "salt"
    )


def _parse_pages(html: pa.Array) -> Columns:
    compress = zstandard.ZstdCompressor(1).compress
    layouts = (extract_layout(page.decode(errors="replace")) for page in as_list(html))
    return [
        [compress(json.dumps(lines, ensure_ascii=False).encode()) for lines in layouts]
    ]


def _sum_counts_by_host(counts: DataFrame, host_sizes: DataFrame) -> DataFrame:
    """Sum the section counts ``n`` per host and substring, and join the host's ``n_pages``."""
    totals = counts.groupBy(*_HOST_KEYS, "substring").agg(F.sum("n").alias("n"))
    return Lookup(["host"], host_sizes).apply(totals)


def _attach(sections: DataFrame, per_host: DataFrame, how: str) -> DataFrame:
    """Join on host and salt to keep a large host's sections distributed across partitions."""
    salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    replicated = materialize_to_scratch(
        per_host.withColumn("salt", salts).drop("n_salts")
    )
    return sections.join(replicated, ["host", "salt"], how)


@dataclass(frozen=True)
class _SectionProcessor:
    """Executor-side batch operations on host sections."""

    min_tokens: int
    min_share: float
    section_bytes: int

    def nominate(self, batches: Batches) -> Iterator[Columns]:
        """Group pages, sorted by host and salt, into sections; find repeated substrings in each."""
        decompress = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (host, n_salts, salt), pages in groupby(rows, lambda row: row[:3]):
            section = []
            n_bytes = 0
            is_whole_host = n_salts == 1
            for *_, page_id, url, lines in pages:
                if n_bytes >= self.section_bytes:
                    yield [host], [n_salts], [salt], *self._pack(host, section, False)
                    section, n_bytes, is_whole_host = [], 0, False
                section.append((page_id, url, decompress(lines)))
                n_bytes += len(section[-1][2])
            yield [host], [n_salts], [salt], *self._pack(host, section, is_whole_host)

    def count(self, batches: Batches) -> Iterator[Columns]:
        """Count the pages containing each candidate, pre-aggregated by host within the task."""
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (host, n_salts), sections in groupby(
            rows, lambda r: (r[0].as_py(), r[1].as_py())
        ):
            counts = 0
            for *_, pages, candidates in sections:
                substrings = candidates.values.to_numpy()
                counts += self._unpack(pages).count_pages(substrings)
            matches = np.flatnonzero(counts)
            yield [host] * len(matches), [n_salts] * len(matches), substrings[
                matches
            ], counts[matches]

    def extract(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_index, (page_ids, urls, pages, _) in enumerate(zip(*batch.columns)):
                fields = batch["template"].slice(row_index, 1).flatten().flatten()
                template = (field.to_numpy(zero_copy_only=False) for field in fields)
                texts, n_template_words = zip(
                    *self._unpack(pages).unique_text(*template)
                )
                yield page_ids.values, urls.values, texts, n_template_words

    def _pack(self, host: str, section: list[tuple], is_whole_host: bool) -> Columns:
        page_ids, urls, lines = zip(*section)
        pages_json = b"[" + b",".join(lines) + b"]"
        threshold = self.min_share * len(section)
        # Allow for rounding so no candidate is lost; the exact count removes false positives.
        min_pages = (threshold + 1 if is_whole_host else threshold / 2) - 1e-6
        substrings = n_pages = np.empty(0, np.int64)
        if host and min_pages <= len(section):
            substrings, n_pages = self._stream(pages_json).repeats(min_pages)
        repeats = build_struct_lists(
            np.array([0, len(substrings)]), substring=substrings, n=n_pages
        )
        return [page_ids], [urls], [zstandard.compress(pages_json, 3)], repeats

    def _unpack(self, pages: pa.Scalar) -> HostStream:
        return self._stream(zstandard.decompress(pages.as_buffer()))

    def _stream(self, pages_json: bytes) -> HostStream:
        pages = [[Line(*line) for line in page] for page in json.loads(pages_json)]
        return HostStream(pages, self.min_tokens)
