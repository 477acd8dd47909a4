"""DuckDB reference query for :mod:`shelfcast.plans.delivery_run`."""

from shelfcast.plans.corrections_sql import LATEST_REVISIONS_CTE
from shelfcast.plans.ingestion_sql import ACCEPTED_HISTORY, ACCEPTED_REQUESTS
from shelfcast.plans.inputs_sql import HISTORY, KEYS, REQUESTS

_SAME_KEY = " AND ".join(
    f"booked.{key} IS NOT DISTINCT FROM winners.{key}" for key in KEYS.split(", ")
)

FORECAST_AFTER_DELIVERIES = f"""
WITH {HISTORY}, {REQUESTS}, {LATEST_REVISIONS_CTE},
booked AS (
    SELECT 'table' AS origin, {KEYS}, adj_demand FROM history
    UNION ALL SELECT 'file', {KEYS}, adj_demand FROM ({ACCEPTED_HISTORY})
),
resulting AS (
    SELECT * FROM booked WHERE NOT EXISTS (SELECT 1 FROM winners WHERE {_SAME_KEY})
    UNION ALL SELECT 'revision', {KEYS}, adj_demand FROM winners
),
known AS (
    SELECT [product_id, client_id][:depth] AS prefix, count(*) AS n_rows,
        count(*) FILTER (origin = 'file') AS n_delivered,
        count(*) FILTER (origin = 'revision') AS n_revised,
        exp(avg(ln(1 + adj_demand::DOUBLE))) - 1 AS units
    FROM (SELECT *, unnest([0, 1, 2]) AS depth FROM resulting) GROUP BY ALL
),
asked AS (
    SELECT 'table' AS origin, id, {KEYS} FROM requests
    UNION ALL SELECT 'file', id, {KEYS} FROM ({ACCEPTED_REQUESTS}) ANTI JOIN requests USING (id)
)
SELECT id, origin, units AS demanda_uni_equil,
    ['global', 'product', 'pair'][depth + 1] AS answered_by, coalesce(n_rows, 0) AS n_rows,
    coalesce(n_delivered, 0) AS n_delivered, coalesce(n_revised, 0) AS n_revised
FROM (SELECT *, unnest([0, 1, 2]) AS depth FROM asked)
LEFT JOIN known ON prefix = [product_id, client_id][:depth]
WHERE depth = 0 OR list_count(prefix) = depth
QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1
"""
