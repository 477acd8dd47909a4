"""Find repeated n-grams in the concatenated token streams of pages from one host."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_sorted,
    merge_intervals,
)
from shelfcast.llm.page_layout import ARTICLE, FURNITURE, Line, select_main_column
from shelfcast.llm.suffix_array import suffix_array
from shelfcast.llm.tasks import as_list
from shelfcast.llm.words import WHITESPACE_SPLIT_TABLE, Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# At this repeated fraction, a page with a marked article counts as a duplicate, not a template.
_DUPLICATE_PAGE_THRESHOLD = 0.9

# At this repeated fraction, drop the whole line, including unique parts such as a date in a notice.
_LINE_COVERAGE_THRESHOLD = 0.8


class HostStream:
    """The concatenated tokens of a host's pages. Tokens are the words of each line.

    An n-gram is ``ngram_size`` consecutive tokens of one page, identified by a 64-bit hash.
    Longer repeats are covered by the n-grams they contain.
    """

    def __init__(self, pages: Sequence[Sequence[Line]], ngram_size: int) -> None:
        self._pages, self._length = pages, ngram_size
        words = Words.split(
            [line.text.encode() for page in pages for line in page],
            WHITESPACE_SPLIT_TABLE,
        )
        encoded = words.values.dictionary_encode()
        self._tokens = encoded.indices.to_numpy()
        self._hashes = np.fromiter(
            map(xxh3_64_intdigest, as_list(encoded.dictionary)), np.uint64
        )
        self._line_bounds = words.bounds
        self._first_lines = lengths_to_offsets([len(page) for page in pages])
        page_bounds = words.bounds[self._first_lines]
        self._page = np.repeat(np.arange(len(pages)), np.diff(page_bounds))
        ends = np.arange(len(self._tokens)) + ngram_size
        self._starts = np.flatnonzero(ends <= page_bounds[1:][self._page])

    def repeats(self, min_pages: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of n-grams on at least ``min_pages`` distinct pages.

        Suffixes that start with the same n-gram form one interval of the suffix array.
        """
        _, interval_ids = suffix_array(self._tokens, self._length)
        interval_ids = interval_ids[self._starts]
        n_pages = np.bincount(
            distinct(interval_ids << 32 | self._page[self._starts]) >> 32
        )
        representative_starts = np.zeros(len(n_pages), np.int64)
        representative_starts[interval_ids] = self._starts
        frequent = np.flatnonzero(n_pages >= max(min_pages, 1))
        return self._substrings(representative_starts[frequent]), n_pages[frequent]

    def count_pages(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Count the pages that contain each n-gram. ``ngram_hashes`` must be sorted."""
        starts, ngram_idx = self._find(ngram_hashes)
        pairs = distinct(ngram_idx << 32 | self._page[starts])
        return np.bincount(pairs >> 32, minlength=len(ngram_hashes))

    def unique_text(
        self, template_hashes: np.ndarray, is_sitewide: np.ndarray
    ) -> list[tuple[str, int]]:
        """Return each page's text after template removal, and its number of template tokens.

        ``template_hashes`` holds sorted n-gram hashes. Inside a marked article, only the n-grams
        flagged in ``is_sitewide`` count as template text.
        """
        starts, ngram_idx = self._find(template_hashes)
        is_article = [line.zone == ARTICLE for page in self._pages for line in page]
        in_article = np.repeat(np.array(is_article, bool), np.diff(self._line_bounds))
        covered = np.where(
            in_article, self._cover(starts[is_sitewide[ngram_idx]]), self._cover(starts)
        )
        n_covered = np.diff(lengths_to_offsets(covered)[self._line_bounds]).tolist()
        bounds, results = self._line_bounds.tolist(), []
        for page, first_line in zip(self._pages, self._first_lines.tolist()):
            content_lines = [
                (i, line)
                for i, line in enumerate(page, first_line)
                if line.zone != FURNITURE
            ]
            n_tokens = sum(bounds[i + 1] - bounds[i] for i, _ in content_lines)
            threshold = (
                _DUPLICATE_PAGE_THRESHOLD
                if any(is_article[first_line : first_line + len(page)])
                else 1.0
            )
            is_duplicate = (
                sum(n_covered[i] for i, _ in content_lines) >= threshold * n_tokens
            )
            lines = [
                (
                    self._cut(line, covered[bounds[i] : bounds[i + 1]])
                    if n_covered[i] and not is_duplicate
                    else line
                )
                for i, line in content_lines
            ]
            text = "\n".join(
                line.text for line in select_main_column([x for x in lines if x.text])
            )
            results.append((text, sum(n_covered[first_line : first_line + len(page)])))
        return results

    def _cut(self, line: Line, covered: np.ndarray) -> Line:
        """Remove repeats from a line, treating overlaps shorter than an n-gram as coincidental."""
        if covered.mean() >= _LINE_COVERAGE_THRESHOLD:
            return line._replace(text="")
        words = line.text.split(" ")
        positions = np.flatnonzero(covered)
        for start, end in reversed(
            list(zip(*merge_intervals(positions, positions + 1)))
        ):
            if end - start >= self._length:
                del words[start:end]
        return line._replace(text=" ".join(words))

    def _cover(self, starts: np.ndarray) -> np.ndarray:
        covered = np.zeros(len(self._tokens), bool)
        covered[starts[:, None] + np.arange(self._length)] = True
        return covered

    def _find(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in the sorted ``ngram_hashes``."""
        starts = self._starts if len(ngram_hashes) else self._starts[:0]
        ngram_idx = find_sorted(ngram_hashes, self._substrings(starts))
        return starts[ngram_idx >= 0], ngram_idx[ngram_idx >= 0]

    def _substrings(self, starts: np.ndarray) -> np.ndarray:
        token_hashes = self._hashes[self._tokens]
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._length):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += token_hashes[offset:][starts]
        return ngram_hashes.view(np.int64)
