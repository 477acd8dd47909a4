"""Tests of substring deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from shelfcast.llm import blocks, jobs, suffix_sort
from shelfcast.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm import brute_force, corpus
from tests.llm.corpus import to_multiset, documents
from tests.test_lost_executors import losing_executors


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(
        documents(spark, rows), window=window, **options
    ).collect()
    actual = [
        (row.doc_id, *map(tuple, row.removed_spans), row.kept_bytes) for row in result
    ]
    expected = brute_force.remove_duplicate_substrings(
        corpus.get_ids_and_texts(rows), window
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *spans, kept_bytes) for doc_id, spans, kept_bytes in expected
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = corpus.read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in brute_force.remove_duplicate_substrings(rows)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert to_multiset(jobs.substring_dedup(spark, small_dir)) == to_multiset(expected)


def test_edge_cases_match_brute_force_under_executor_loss(spark):
    with losing_executors(spark, every_seconds=1, times=3):
        assert_matches_brute_force(spark, corpus.make_edge_case_documents(), 50)


@pytest.mark.parametrize(
    ("window", "alphabet", "direct"),
    [(5, "abcdé", 2), (14, "a\0", 1024), (50, "ab", 1024)],
)
def test_removes_overlapping_duplicates_across_buckets(
    spark, monkeypatch, window, alphabet, direct
):
    monkeypatch.setattr(blocks, "_MAX_DIRECT_BUCKETS", direct)
    rng = random.Random(window)
    source = "".join(rng.choices(alphabet, k=60 * window))

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(window - 2, 2 * window)]

    rows = [
        (rng.randrange(-20, 20), "".join(sample_substring() for _ in range(3)))
        for _ in range(50)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_suffixes=150)


def test_skewed_substring_is_distributed_across_buckets(spark, monkeypatch):
    splitters = []
    original_choose_splitters = suffix_sort._choose_splitters

    def spy_choose_splitters(*args):
        splitters.append(original_choose_splitters(*args))
        return splitters[-1]

    monkeypatch.setattr(suffix_sort, "_choose_splitters", spy_choose_splitters)
    rows = [(doc_id, "x" * 50) for doc_id in range(2000)]
    assert_matches_brute_force(spark, rows, 50, bucket_suffixes=250)
    assert len(set(splitters[0]["doc"].tolist())) >= 6


def test_handles_min_match_length_extra_columns_and_empty_input(spark):
    text = "".join(map(chr, range(40, 120)))
    df = documents(spark, [(1, text), (2, f"!{text[:49]}!"), (3, f"!{text[30:]}!")])
    result_df = remove_repeated_passages(corpus.with_conflicting_columns(df))
    assert [len(row.kept_bytes) for row in sorted(result_df.collect())] == [80, 51, 2]
    corpus.assert_extra_columns_preserved(result_df, ["removed_spans"])
    assert remove_repeated_passages(df.limit(0)).collect() == []


def test_preserves_utf8_boundaries_and_other_columns(spark):
    # The characters before the passage share their last byte; those after it share leading bytes.
    passage = "one passage that is long enough"
    texts = [f"é{passage}😀", f"ĩ{passage}😁 end", passage, None, "", "日本語"]
    expected_texts = [texts[0], "ĩ😁 end", "", None, "", "日本語"]
    df, expected_df = (
        corpus.with_conflicting_columns(documents(spark, list(enumerate(doc_texts))))
        for doc_texts in (texts, expected_texts)
    )
    result_df = drop_repeated_passages(df, window=20)
    assert result_df.dtypes == df.dtypes
    assert to_multiset(result_df) == to_multiset(expected_df)
