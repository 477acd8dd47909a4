"""Rule-based quality filtering, as a cascade that stops at the first rule to reject a document.

Each rule is profiled on a sample, and rules with the most rejections per unit cost run first. The
order affects performance, never which documents are kept. Only built-in SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import quoted
from shelfcast.llm.expressions import WORD_PATTERN, let, exclude_column_names

_SAMPLE_SEED = 7

# Abusive English words that rarely appear in ordinary prose.
_TOXIC_WORDS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass fool garbage idiot imbecile "
    "jerk loser moron pathetic scum scumbag stupid trash useless worthless"
).split()


@dataclass(frozen=True)
class Text:
    """The document passed to rules. ``text["n_symbols"]`` looks up one of the :data:`MEASURES`.

    A measure is computed on demand, unless ``known`` holds a precomputed value.
    """

    whole: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, measure: str) -> Column:
        if measure in self.known:
            return self.known[measure]
        return MEASURES[measure](self).cast("long")

    def count(self, pattern: str) -> Column:
        return F.regexp_count(self.whole, F.lit(pattern))

    def lines(self) -> Column:
        """Return the lines that contain at least one word."""
        return F.filter(
            F.split(self.whole, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its mean evaluation time per sampled document.

    ``rejection_rate`` is the fraction it rejects of the documents that passed all earlier steps.
    """

    rule: Rule
    nanoseconds: float
    rejection_rate: float


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` is not unique. Values must sort by that key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _count_repeated_ngram_words(text: Text, width: int = 3) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once.

    Candidates are found by sorting integers that pack a hash (high bits) and a position (low
    bits). Only those few n-grams are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [text.words[start + offset] for offset in range(width)]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def word_positions(ngram: Column) -> Column:
        return F.array(*(ngram["start"] + offset for offset in range(width)))

    keys = F.transform(F.sequence(F.lit(0), F.size(text.words) - width), encode_key)
    candidates = _values_with_duplicate_keys(keys, lambda key: F.shiftright(key, 32))
    duplicates = _values_with_duplicate_keys(
        F.transform(candidates, decode_key), lambda ngram: ngram["words"]
    )
    n_covered = F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, word_positions)))
    )
    return F.when(F.size(text.words) > width, n_covered).otherwise(0)


def _count_duplicate_lines(text: Text) -> Column:
    return let(
        text.lines(), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_toxic_words(text: Text) -> Column:
    tokens = F.regexp_extract_all(text.whole, F.lit(r"\p{L}{4,}"), 0)
    case_variants = [
        form for word in _TOXIC_WORDS for form in (word, word.title(), word.upper())
    ]
    return F.size(
        F.array_remove(
            F.transform(tokens, lambda word: word.isin(case_variants)), False
        )
    )


MEASURES: dict[str, Callable[[Text], Column]] = {
    "n_words": lambda text: F.size(text.words),
    "word_chars": lambda text: F.length(F.array_join(text.words, "")),
    "n_symbols": lambda text: text.count(r"[#*$%&|<>]"),
    "n_lines": lambda text: F.size(text.lines()),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_ngram_words,
    "n_capital_runs": lambda text: text.count(r"\p{Lu}{2,}"),
    "n_letterless_words": lambda text: F.size(
        F.filter(text.words, lambda w: ~w.rlike(r"\p{L}"))
    ),
    "n_bullet_lines": lambda text: F.size(
        F.filter(text.lines(), lambda x: x.rlike(r"^\s*[-*•]"))
    ),
    "n_ellipsis_lines": lambda text: text.count(r"(?:\.\.\.|…)[ \t\r]*(?:\n|\z)"),
    "n_broken_characters": lambda text: text.count(r"[\x00-\x08\x0E-\x1F�]"),
    "n_insults": _count_toxic_words,
}

TOO_SHORT = Rule("too_short", lambda t: t["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda t: 2 * t["n_repeat_words"] > t["n_words"]
)

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda t: 2 * t["n_dup_lines"] > t["n_lines"]),
    Rule(
        "odd_word_length",
        lambda t: ~F.try_divide(t["word_chars"], t["n_words"]).between(2, 15),
    ),
    Rule("symbols", lambda t: 10 * t["n_symbols"] > t["n_words"]),
    Rule("shouting", lambda t: 2 * t["n_capital_runs"] > t["n_words"]),
    Rule("few_letters", lambda t: 10 * t["n_letterless_words"] > 3 * t["n_words"]),
    Rule("bullet_list", lambda t: 10 * t["n_bullet_lines"] > 9 * t["n_lines"] + 1),
    Rule("teasers", lambda t: 10 * (t["n_ellipsis_lines"] - 1) > 3 * t["n_lines"]),
    Rule("broken_encoding", lambda t: 20 * t["n_broken_characters"] > t["n_words"]),
    Rule("placeholder", lambda t: t.whole.rlike("[Ll]orem [Ii]psum")),
    Rule("abuse", lambda t: 200 * (t["n_insults"] - 1) > t["n_words"]),
)


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = RULES, *, sample_rows: int = 2000
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per unit cost, measured on about ``sample_rows`` documents.

    Each step greedily picks the best rule for the remaining documents, so those already rejected
    do not count toward later rules. Ties are broken by lower cost, then by input order.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample = documents.select("text").sample(fraction, _SAMPLE_SEED)

    def profile_rules(text: Text) -> Column:
        fields = [_executor_nano_time().alias("clock_0")]
        for i, rule in enumerate(rules):
            fields += [
                rule.rejects(text).alias(f"rejects_{i}"),
                _executor_nano_time().alias(f"clock_{i + 1}"),
            ]
        return F.struct(*fields)

    indices = range(len(rules))
    reject_flags = F.array(*(f"rejects_{i}" for i in indices)).alias("rejects")
    times = F.array(
        *(F.sum(F.col(f"clock_{i + 1}") - F.col(f"clock_{i}")) for i in indices)
    )
    profile = sample.select(_evaluate_once_per_text(profile_rules))
    remaining = (
        profile.groupBy(reject_flags)
        .agg(F.count("*").alias("n"), times.alias("times"))
        .collect()
    )

    n_sampled = max(sum(group.n for group in remaining), 1)
    cost = {
        i: max(sum(group.times[i] for group in remaining) / n_sampled, 1.0)
        for i in indices
    }
    steps = []
    while cost:
        n_rejected = {
            i: sum(group.n for group in remaining if group.rejects[i]) for i in cost
        }
        best = min(cost, key=lambda i: (-n_rejected[i] / cost[i], cost[i]))
        rate = n_rejected[best] / max(sum(group.n for group in remaining), 1)
        steps.append(CascadeStep(rules[best], cost.pop(best), rate))
        remaining = [group for group in remaining if not group.rejects[best]]
    return steps


def evaluate_quality(
    documents: DataFrame,
    cascade: Sequence[CascadeStep] | None = None,
    *,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add the measures named in ``report``, then ``rejected_by`` and ``kept``, without a shuffle.

    ``rejected_by`` is the first rule in ``cascade`` to reject the row, or null. If no cascade is
    given, one is planned from timings, so ``rejected_by`` may vary between runs, but ``kept`` is
    deterministic. Null or empty text has no words and counts as too short. A rule that evaluates
    to null passes. Rows are evaluated independently, regardless of id, with no text length limit.
    """
    steps = plan_cascade(documents) if cascade is None else cascade

    def evaluate_text(text: Text) -> Column:
        def build_result(values: Column) -> Column:
            measures = {name: values[i] for i, name in enumerate(report)}
            reason = _first_failed_rule(Text(text.whole, text.words, measures), steps)
            return F.struct(
                *(v.alias(n) for n, v in measures.items()), reason.alias("rejected_by")
            )

        return let(F.array(*(text[name] for name in report)), build_result)

    passthrough_cols = exclude_column_names(
        documents.columns, [*report, "rejected_by", "kept"]
    )
    result = documents.select(
        *map(quoted, passthrough_cols), _evaluate_once_per_text(evaluate_text)
    )
    return result.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    documents: DataFrame, cascade: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    steps = plan_cascade(documents) if cascade is None else cascade
    return documents.filter(
        _with_text(lambda text: _first_failed_rule(text, steps))[0].isNull()
    )


def _first_failed_rule(text: Text, steps: Sequence[CascadeStep]) -> Column:
    """Return the first failed rule's name, or null. ``coalesce`` short-circuits later rules."""
    failures = (F.when(step.rule.rejects(text), step.rule.name) for step in steps)
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _with_text(func: Callable[[Text], Column]) -> Column:
    """Return the result of ``func`` as a single-element array, tokenizing the text only once."""
    full_text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0)
    return F.transform(F.array(words), lambda tokens: func(Text(full_text, tokens)))


def _evaluate_once_per_text(func: Callable[[Text], Column]) -> Column:
    """Expand a struct into columns with a generator, which Spark won't copy into later filters."""
    return F.inline(_with_text(func))


def _executor_nano_time() -> Column:
    """Read the executor's nanosecond clock, so timings exclude planning and scheduling delays."""
    return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
