"""DuckDB SQL equivalents of the jobs in :mod:`shelfcast.plans.forecasts`."""

from shelfcast.plans.inputs_sql import HISTORY, PRODUCTS, REQUESTS

# Query template that scores the {rows} table with a baseline fitted on the {known} table.
BASELINE_PREDICTIONS = """
SELECT asked.*,
    coalesce(by_pair, by_product, overall) AS prediction,
    exp(prediction) - 1 AS units,
    CASE WHEN by_pair IS NOT NULL THEN 'pair' WHEN by_product IS NOT NULL THEN 'product'
        ELSE 'global' END AS answered_by
FROM (SELECT *, (SELECT avg(log_demand) FROM {known}) AS overall FROM {rows}) AS asked
LEFT JOIN (SELECT product_id, client_id, avg(log_demand) AS by_pair FROM {known} GROUP BY ALL)
    USING (product_id, client_id)
LEFT JOIN (SELECT product_id, avg(log_demand) AS by_product FROM {known} GROUP BY ALL)
    USING (product_id)
"""

_PREDICTIONS = f"""{HISTORY}, {REQUESTS},
answers AS ({BASELINE_PREDICTIONS.format(known="history", rows="requests")})"""

BASELINE_FORECAST = f"""
WITH {_PREDICTIONS} SELECT id, units AS demanda_uni_equil, answered_by FROM answers
"""

BASELINE_TABLES = f"""
WITH {HISTORY}
SELECT CASE grouping(product_id, client_id) WHEN 0 THEN 'pair' WHEN 1 THEN 'product'
        ELSE 'global' END AS grain,
    product_id, client_id, count(*) AS n_rows, exp(avg(log_demand)) - 1 AS log_mean
FROM history
GROUP BY ROLLUP (product_id, client_id)
HAVING grouping(client_id) = 1 OR client_id IS NOT NULL
"""

HIERARCHY_FALLBACK_FORECAST = f"""
WITH {HISTORY}, {REQUESTS},
history_levels AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS level_no FROM history),
request_levels AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS level_no FROM requests),
known AS (
    SELECT [product_id, client_id, route_id, depot_id][:level_no] AS prefix,
        count(*) AS n_rows, exp(avg(log_demand)) - 1 AS forecast_units
    FROM history_levels GROUP BY ALL
)
SELECT id, level_no, coalesce(n_rows, 0) AS n_rows, forecast_units
FROM request_levels
LEFT JOIN known ON prefix = [product_id, client_id, route_id, depot_id][:level_no]
WHERE level_no = 0 OR list_count(prefix) = level_no
QUALIFY row_number() OVER (PARTITION BY id ORDER BY level_no DESC) = 1
"""

DEPOT_LOAD_PLAN = f"""
WITH {_PREDICTIONS}, {PRODUCTS}
SELECT week_num, depot_id, product_id, count(*) AS n_requests,
    count(*) FILTER (answered_by <> 'pair') AS n_fallback,
    sum(units) AS forecast_units, sum(units * weight / 1000) AS forecast_kg
FROM answers LEFT JOIN products USING (product_id)
GROUP BY ALL
"""

SMOOTHED_PAIR_LEVELS = f"""
WITH {HISTORY},
weekly AS (
    SELECT product_id, client_id, week_num, avg(log_demand) AS mean
    FROM history WHERE client_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, client_id, count(*)::INTEGER AS n_weeks, max(week_num) AS last_week,
    exp(list_reduce(list(mean ORDER BY week_num), lambda so_far, later: (so_far + later) / 2)) - 1
        AS forecast_units
FROM weekly GROUP BY product_id, client_id
"""

FORECAST_INTERVALS = f"""
WITH {_PREDICTIONS},
known AS (SELECT * FROM history WHERE week_num <= 7),
tested AS (SELECT * FROM history WHERE week_num > 7),
spread AS (
    SELECT answered_by, count(*) AS n, list_sort(list(log_demand - prediction)) AS errors
    FROM ({BASELINE_PREDICTIONS.format(known="known", rows="tested")})
    WHERE prediction IS NOT NULL GROUP BY answered_by
),
shifts AS (
    SELECT answered_by, n, errors[(n + 9) // 10] AS low, errors[(9 * n + 9) // 10] AS high
    FROM spread
)
SELECT id, answered_by, units AS forecast_units, coalesce(n, 0) AS n_errors,
    if(n > 0, greatest(0, (1 + units) * exp(low) - 1), NULL) AS lower_units,
    if(n > 0, greatest(0, (1 + units) * exp(high) - 1), NULL) AS upper_units
FROM answers LEFT JOIN shifts USING (answered_by)
"""
