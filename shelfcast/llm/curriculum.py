"""Mix sources using weights that change over the course of training.

The integral of a source's weight determines its target word count, and the cumulative integral
gives the number of words required at any point in training. Each source's documents are shuffled
with a seed and repeated across epochs. A document is scheduled where the cumulative requirement
reaches its midpoint, and a range sort on that progress value interleaves all sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import WORD_PATTERN, pack_row_struct, unpack_row_struct
from shelfcast.llm.ordering import add_running_totals
from shelfcast.llm.scratch import materialize_to_scratch
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.joins import left_join
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.ranking import first_per_key

# A source's weights at evenly spaced points from the start to the end of training, with linear
# interpolation in between. A single value is a constant weight.
Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """A data mixing plan, stored as three materialized tables without document text.

    - ``documents``: ``identity``, ``doc_id``, ``source`` and ``size`` in words, per input row.
    - ``sources``: ``source``, ``source_size``, its mean ``weight`` and its ``target`` in words.
    - ``draws``: a row of ``documents`` for each time it is sampled, with its ``epoch``, scheduled
      training ``progress`` (0 to 1), zero-based ``position`` and ``start``, the number of
      preceding words.

    ``row_no`` is the unique key of ``documents`` and is also included in ``draws``.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return one unchanged row of the planned ``documents`` per draw, range-sorted by position.

        Rows with the same id, source and text are duplicates, and one is used for all their draws.
        """
        deduplicated_df = first_per_key(
            pack_row_struct(documents, identity=_document_identity()),
            ["identity"],
            ["identity"],
        )
        sampled_df = self.draws.select("identity", "position").join(
            deduplicated_df, "identity"
        )
        return unpack_row_struct(sampled_df.orderBy("position"))


def plan_curriculum(
    documents: DataFrame,
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> Curriculum:
    """Plan a mix of ``budget`` times the corpus word count from ``doc_id``, ``source``, ``text``.

    ``schedules`` maps sources to schedules; unlisted sources get zero weight. A list is assigned
    round-robin to the sources in code point order. Null is a separate source and sorts last. Each
    source is capped at ``max_epochs`` times its word count, and the excess is redistributed to the
    others by weight.

    Documents are never split, so a source misses its target by at most half a document. Texts
    without words, including nulls, are never sampled. Duplicate rows and null ids get no special
    treatment. The mix is deterministic for the same rows and ``seed``, regardless of partitioning.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    n_words = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    )
    source = F.col("source").cast("string")
    doc_sizes_df = materialize_to_scratch(
        documents.select(
            _document_identity().alias("identity"),
            "doc_id",
            source,
            n_words.cast("long").alias("size"),
        )
    )
    source_order = F.asc_nulls_last("source")
    source_sizes_df = materialize_to_scratch(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    source_offsets_df = add_running_totals(
        source_sizes_df, [source_order], F.col("source_size")
    )
    weighted_df = _with_schedules(
        source_offsets_df.withColumnRenamed("size_before", "source_start"), schedules
    )
    sources_df = materialize_to_scratch(
        _with_targets(weighted_df.drop("rows_before"), budget, max_epochs)
    )

    shuffle_order = [
        source_order,
        F.xxhash64(F.lit(seed), "identity"),
        F.col("identity"),
    ]
    shuffled_df = add_running_totals(
        doc_sizes_df, shuffle_order, F.col("size")
    ).withColumnRenamed("rows_before", "row_no")
    columns = [*doc_sizes_df.columns, "row_no"]
    candidates_df = Lookup(["source"], sources_df, match_nulls=True).apply(
        shuffled_df.filter("size > 0")
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)))
    midpoint = F.expr("epoch * source_size + (size_before - source_start) + size / 2")
    sampled_df = candidates_df.withColumn("epoch", epochs).filter(
        midpoint < F.col("target")
    )
    scheduled_df = sampled_df.select(
        *columns, "epoch", _progress_at(midpoint / F.col("target")).alias("progress")
    )
    draws_df = add_running_totals(
        scheduled_df, ["progress", "row_no", "epoch"], F.col("size")
    )
    return Curriculum(
        shuffled_df.select(*columns),
        sources_df.select("source", "source_size", "weight", "target"),
        draws_df.withColumnsRenamed(
            {"rows_before": "position", "size_before": "start"}
        ),
    )


def _document_identity() -> Column:
    """Build a string join key from the document id and a hash of the source and text.

    A struct key would change type after a Parquet round trip and cause an extra shuffle.
    """
    return F.concat_ws(
        " ", "doc_id", F.xxhash64(F.col("source").isNull(), "source", "text")
    )


def _with_schedules(
    sources_df: DataFrame, schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
) -> DataFrame:
    """Add each source's ``knots``, the cumulative ``areas`` at each knot and mean ``weight``."""
    spark = sources_df.sparkSession
    schema = "knots array<double>, areas array<double>, weight double"
    if not schedules:
        raise ValueError("expected at least one schedule")
    if isinstance(schedules, Mapping):
        rows = [
            (source, *_integrate_schedule(schedule))
            for source, schedule in schedules.items()
        ]
        source_schedules_df = create_literal_df(spark, rows, f"source string, {schema}")
        joined_df = left_join(
            sources_df, F.broadcast(source_schedules_df), ["source"], match_nulls=True
        )
        return joined_df.fillna({"weight": 0.0})
    rows = [
        (index, *_integrate_schedule(schedule))
        for index, schedule in enumerate(schedules)
    ]
    indexed_sources_df = sources_df.withColumn(
        "turn", F.col("rows_before") % len(schedules)
    )
    indexed_schedules_df = create_literal_df(spark, rows, f"turn bigint, {schema}")
    return indexed_sources_df.join(F.broadcast(indexed_schedules_df), "turn").drop(
        "turn"
    )


def _integrate_schedule(schedule: Schedule) -> tuple[list[float], list[float], float]:
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError(
            f"expected finite weights that are not negative, got {schedule!r}"
        )
    knots = [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
    areas = list(accumulate(((a + b) / 2 for a, b in pairwise(knots)), initial=0.0))
    return knots, areas, areas[-1] / (len(knots) - 1)


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until the budget is met or every source is capped.
    """
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    n_capped = -1
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        stats = sources_df.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_size"
            ),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return sources_df.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        n_capped = stats.n_full
        words_per_weight = (budget * stats.size - max_epochs * stats.full_size) / float(
            stats.open_weight
        )


def _progress_at(fraction: Column) -> Column:
    """Return the training progress at which ``fraction`` of a source's target has been consumed.

    Cumulative consumption is quadratic in time between two knots. The form of the quadratic formula
    used here also holds for a constant weight.
    """
    knots, areas = F.col("knots"), F.col("areas")
    n_segments = F.size(knots) - 1
    target_area = fraction * F.element_at(areas, -1)
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), n_segments)
        - 1
    )
    remaining_area = target_area - areas[segment]
    weight = knots[segment]
    discriminant = weight * weight + 2 * (knots[segment + 1] - weight) * remaining_area
    segment_progress = F.try_divide(
        2 * remaining_area, weight + F.sqrt(F.greatest(discriminant, F.lit(0.0)))
    )
    return (segment + F.coalesce(segment_progress, F.lit(0.0))) / n_segments
