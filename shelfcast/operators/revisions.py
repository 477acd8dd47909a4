"""Upsert revisions into recorded history.

A revision provides new values for all measures of a composite key (all six key columns, compared
null-safely). The most recently issued revision takes precedence, with ties broken by the highest
revision number. It replaces all history rows for its key, or is inserted if there are none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import KEYS, MEASURES
from shelfcast.operators.joins import left_join
from shelfcast.operators.lookups import Lookup
from shelfcast.operators.ranking import first_per_key


def revision_precedence() -> Column:
    """Return a sort key that is highest for the revision that takes precedence."""
    return F.struct("issued_at", "revision_no")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key."""
    return first_per_key(revisions, KEYS, [F.desc("issued_at"), F.desc("revision_no")])


def get_superseding_revisions(revisions: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each key's latest revision if it is newer than the ``applied`` one, or none exists.

    The ``replaced`` struct column holds the superseded row, or null if there is none.
    """
    existing = applied.select(
        *KEYS,
        revision_precedence().alias("to_beat"),
        F.struct(*applied.drop(*KEYS).columns).alias("replaced"),
    )
    joined = left_join(
        get_latest_revisions(revisions), existing, KEYS, match_nulls=True
    )
    is_newer = F.col("to_beat").isNull() | (revision_precedence() > F.col("to_beat"))
    return joined.filter(is_newer).drop("to_beat")


def build_revised_key_lookup(latest_revisions: DataFrame) -> Lookup:
    """Build a lookup for finding superseded history rows. The input must have one row per key."""
    return Lookup(KEYS, latest_revisions.select(*KEYS), match_nulls=True)


def apply_revisions(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions into ``history`` and return the key and measure columns."""
    latest_revisions = get_latest_revisions(revisions).select(*KEYS, *MEASURES)
    unchanged_df = build_revised_key_lookup(
        revisions.select(*KEYS).distinct()
    ).not_matching(history)
    return unchanged_df.select(*KEYS, *MEASURES).unionByName(latest_revisions)
