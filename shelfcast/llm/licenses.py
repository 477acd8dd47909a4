"""Detect licences in documents using prioritised signature rules and a keyword prefilter.

A single hash lookup per word checks the keywords of all rules at once. A rule is evaluated only on
texts that contain one of its keywords, so most texts skip regex matching. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, distinct
from shelfcast.llm.expressions import text_bytes
from shelfcast.llm.license_rules import SIGNATURES, Signature
from shelfcast.llm.tasks import Columns, annotate, as_list
from shelfcast.llm.words import PUNCTUATION_SPLIT_TABLE, Words

_FINDINGS_SCHEMA = (
    "n_words bigint, detections array<struct<label: string, first_word: bigint, end_word: bigint, "
    "start: bigint, end: bigint, confidence: double, pinned: boolean>>"
)


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_words``, ``detections``, ``labels`` and ``score``.

    Each detection holds a label and its half-open word and byte ranges in ``text``. Detections are
    ordered by position. ``labels`` holds the sorted distinct labels, and ``score`` is the highest
    confidence.

    Matches are ranked by priority, then length, then rule order. A match is suppressed if it
    overlaps an accepted match of higher priority or is contained in any accepted match, so "GNU
    Lesser GPL v3" is not also reported as plain GPL. Pinned signatures are never suppressed.

    Null or empty text yields no words, no detections and a score of 0. Rows are scanned
    independently, regardless of their ids, and long texts are not truncated.
    """
    scanned_df = annotate(
        documents,
        [text_bytes()],
        LicenseScanner(signatures).scan,
        _FINDINGS_SCHEMA,
        keep=keep,
    )
    max_confidence = F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))
    return scanned_df.withColumns(
        {"labels": distinct_labels(F.col("detections")), "score": max_confidence}
    )


def distinct_labels(detections: Column) -> Column:
    return F.array_sort(F.array_distinct(detections["label"]))


class LicenseScanner:
    """Matches texts against compiled rules, prefiltered by a keyword-to-rules inverted index."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = list(signatures)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in signatures
        ]
        self._gates: dict[bytes, list[int]] = defaultdict(list)
        for rule_idx, rule in enumerate(signatures):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(rule_idx)

    def scan(self, texts: pa.Array) -> Columns:
        words = Words.split(as_list(texts), PUNCTUATION_SPLIT_TABLE)
        keywords = list(self._gates)
        keyword_indices = pc.index_in(
            words.values, pa.array(keywords, pa.large_binary())
        )
        hit_positions = np.flatnonzero(
            keyword_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        candidate_rules: dict[int, set[int]] = defaultdict(set)
        for packed_pair in distinct(
            words.text_of(hit_positions) << 32 | keyword_indices.drop_null().to_numpy()
        ).tolist():
            candidate_rules[packed_pair >> 32].update(
                self._gates[keywords[packed_pair & 0xFFFFFFFF]]
            )

        detections: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, rule_indices in candidate_rules.items():
            text_start, text_end = words.bounds[text_idx : text_idx + 2]
            for start, end, rule in self._detect(
                as_list(words.values[text_start:text_end]), rule_indices
            ):
                byte_span = words.byte_spans(text_start + start, text_start + end)
                detection = (
                    rule.label,
                    start,
                    end,
                    *byte_span,
                    rule.confidence,
                    rule.pinned,
                )
                detections[text_idx].append(detection)
        return words.counts, detections

    def _detect(
        self, words: list[bytes], rule_indices: Iterable[int]
    ) -> list[tuple[int, int, Signature]]:
        """Apply the given rules to one text and return the labelled, unsuppressed matches."""
        padded_text = b" ".join([b"", *words, b""])
        raw_matches = [
            (i, match.span())
            for i in rule_indices
            for match in self._patterns[i].finditer(padded_text)
        ]
        if not raw_matches:
            return []
        space_offsets = lengths_to_offsets([len(word) + 1 for word in words])
        ranked_matches = sorted(
            (-self._signatures[i].priority, start - end, i, start, end)
            for i, span in raw_matches
            for start, end in [np.searchsorted(space_offsets, span).tolist()]
        )
        # For each word, track the highest priority and furthest end of accepted matches covering it.
        max_priority: dict[int, int] = {}
        max_end: dict[int, int] = defaultdict(int)
        accepted = []
        for *_, rule_idx, start, end in ranked_matches:
            rule, span = self._signatures[rule_idx], range(start, end)
            is_outranked = any(
                max_priority.get(word_idx, rule.priority) > rule.priority
                for word_idx in span
            )
            if rule.pinned or not (is_outranked or max_end[start] >= end):
                accepted.append((start, end, rule))
                for word_idx in span:
                    max_priority.setdefault(word_idx, rule.priority)
                    max_end[word_idx] = max(max_end[word_idx], end)
        return sorted(
            (match for match in accepted if match[2].label), key=lambda match: match[:2]
        )
