"""DuckDB reference queries for :mod:`shelfcast.plans.corrections`."""

from shelfcast.plans.forecasts_sql import BASELINE_PREDICTIONS
from shelfcast.plans.inputs_sql import HISTORY, KEYS, MEASURES, REQUESTS, REVISIONS

LATEST_REVISIONS_CTE = f"""{REVISIONS},
winners AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY {KEYS} ORDER BY issued_at DESC, revision_no DESC) = 1
)"""

_SAME_KEY = " AND ".join(
    f"history.{key} IS NOT DISTINCT FROM winners.{key}" for key in KEYS.split(", ")
)

REVISED_HISTORY = f"""
WITH {HISTORY}, {LATEST_REVISIONS_CTE}
SELECT 'kept' AS outcome, line_no AS row_id, {KEYS}, {MEASURES}
FROM history WHERE NOT EXISTS (SELECT 1 FROM winners WHERE {_SAME_KEY})
UNION ALL
SELECT if(EXISTS (SELECT 1 FROM history WHERE {_SAME_KEY}), 'updated', 'inserted'),
    revision_no, {KEYS}, {MEASURES}
FROM winners
"""

FORECAST_BEFORE_AND_AFTER = f"""
WITH {HISTORY}, {REQUESTS},
revised AS (SELECT *, ln(1 + adj_demand::DOUBLE) AS log_demand FROM ({REVISED_HISTORY}))
SELECT id, earlier.units AS forecast_before, earlier.answered_by AS answered_by_before,
    later.units AS forecast_after, later.answered_by AS answered_by_after
FROM ({BASELINE_PREDICTIONS.format(known="history", rows="requests")}) AS earlier
JOIN ({BASELINE_PREDICTIONS.format(known="revised", rows="requests")}) AS later USING (id)
"""
