"""Tests for the quality rules and rule cascade. Low-quality and abusive samples are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.quality import (
    RULES,
    Rule,
    CascadeStep,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from tests.llm import brute_force, corpus
from tests.llm.corpus import to_multiset, documents, generate_text
from tests.support import get_physical_plan

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ORDERED_STEPS = [CascadeStep(rule, 1.0, 0.0) for rule in RULES]
WORDS = generate_text(1, 120).split()
TEXT_BY_FAILED_RULE = {
    None: generate_text(1, 50),
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join(WORDS[:30] * 3),
    "repeated_lines": "\n".join(f"{word}\nyes\nno" for word in WORDS[::4]),
    "odd_word_length": " ".join(word * 5 for word in WORDS),
    "symbols": " ".join(f"#{word}" for word in WORDS),
    "shouting": " ".join(WORDS).upper(),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "bullet_list": "\n".join(f"•{word}{n}" for n, word in enumerate(WORDS)),
    "teasers": "\n".join(f"{word}{n}..." for n, word in enumerate(WORDS)),
    "broken_encoding": " ".join(WORDS).replace("é", "\N{REPLACEMENT CHARACTER}"),
    "placeholder": f"Lorem ipsum {generate_text(1, 120)}",
    "abuse": f"You idiot, you pathetic MORON! {generate_text(1, 120)}",
}


def test_job_metrics_match_brute_force(spark, small_dir):
    result_df = jobs.quality_rules(spark, small_dir)
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_physical_plan(result_df)
    ]
    texts = dict(corpus.read_sample_rows(small_dir, "documents", "doc_id", "text"))
    for doc_id, *metrics, failed, kept in result_df.collect():
        assert tuple(metrics) == brute_force.compute_quality_metrics(texts.pop(doc_id))
        assert failed == (metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0])
        assert not (failed and kept)
    assert not texts


def test_rules_agree_with_labels(spark, medium_dir):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    evaluated_df = evaluate_quality(
        jobs.read_corpus_table(spark, medium_dir), report=["n_words"]
    )
    labeled_pdf = (
        evaluated_df.where("n_words >= 50")
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert labeled_pdf.query("quality == 1 and toxic == 0").kept.mean() >= 0.98
    assert labeled_pdf.query("quality == 0").kept.mean() <= 0.05
    # The abuse rule only matches English words.
    assert not labeled_pdf.query("toxic == 1 and lang == 'en'").kept.any()


def test_edge_case_metrics_match_brute_force(spark):
    texts = [
        "a b c a b c",
        "a a a a",
        "a b c",
        "ab c d a bc d",
        "x\n \n \nx\nx\r\nx \n#*$%&|<>",
    ]
    rows = [*corpus.make_edge_case_documents(), *enumerate(texts)]
    result_df = evaluate_quality(
        documents(spark, rows), ORDERED_STEPS, report=BASE_METRICS
    ).select("doc_id", *BASE_METRICS)
    assert to_multiset(result_df) == to_multiset(
        (row[0], *brute_force.compute_quality_metrics(row[1])) for row in rows
    )


def test_each_rule_rejects_its_sample_and_filtering_is_order_independent(spark):
    assert TEXT_BY_FAILED_RULE.keys() == {None, *(rule.name for rule in RULES)}
    df = documents(spark, enumerate([*TEXT_BY_FAILED_RULE.values(), None, ""]))
    results = sorted(evaluate_quality(df, ORDERED_STEPS).collect())
    assert [row.rejected_by for row in results] == [
        *TEXT_BY_FAILED_RULE,
        "too_short",
        "too_short",
    ]
    assert [
        row.doc_id for row in drop_low_quality(df, ORDERED_STEPS[::-1]).collect()
    ] == [0]


def test_cascade_short_circuits_on_rejection(spark):
    raising_rule = Rule("trap", lambda text: F.raise_error(text.whole).cast("boolean"))
    cascade = [ORDERED_STEPS[0], CascadeStep(raising_rule, 1.0, 0.0)]
    assert (
        evaluate_quality(documents(spark, [(1, "short")]), cascade).first().kept
        is False
    )
    with pytest.raises(Exception, match="USER_RAISED"):
        evaluate_quality(
            documents(spark, [(1, generate_text(1, 60))]), cascade
        ).collect()


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    def slow_predicate(text):
        terms = F.sequence(text["n_words"], F.lit(60_000))
        total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        return (total > 0) & (text["n_words"] <= 70)

    rules = [
        Rule("slow", slow_predicate),
        Rule("useless", lambda text: text["n_words"] > 1000),
        Rule("quick", lambda text: text["n_words"] <= 50),
    ]
    steps = plan_cascade(
        documents(spark, [(n, "x " * n) for n in range(1, 101)]), rules
    )
    actual = [(step.rule.name, step.rejection_rate) for step in steps]
    assert actual == [("quick", 0.5), ("slow", 0.4), ("useless", 0.0)]
    assert steps[1].nanoseconds > steps[0].nanoseconds


def test_handles_extra_columns_and_empty_input(spark):
    df = corpus.with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 60))] * 2)
    )
    corpus.assert_extra_columns_preserved(evaluate_quality(df), ["kept", "REJECTED_BY"])
    assert to_multiset(drop_low_quality(df, ORDERED_STEPS)) == to_multiset(df)
    assert evaluate_quality(df.limit(0)).collect() == []
