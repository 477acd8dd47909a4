"""DuckDB SQL equivalents of the final results of :mod:`shelfcast.streaming.history`."""

from shelfcast.plans.inputs_sql import (
    ATTRIBUTES,
    DIMENSIONS,
    HISTORY,
    JOIN_DIMENSIONS,
    KEYS,
    SALES,
)

PREPARED_HISTORY = f"""
WITH {HISTORY}, {DIMENSIONS}
SELECT history.line_no, {KEYS}, {SALES}, {ATTRIBUTES}, log_demand FROM history {JOIN_DIMENSIONS}
"""

WEEKLY_PRODUCT_TOTALS = f"""
WITH {HISTORY}
SELECT week_num, product_id, count(*) AS n_rows, sum(adj_demand)::BIGINT AS demand_sum,
    min(adj_demand) AS demand_min, max(adj_demand) AS demand_max, avg(adj_demand) AS demand_mean,
    sum(sales_pesos) AS sales_pesos
FROM history GROUP BY week_num, product_id
"""

PAIR_LOG_MEANS = f"""
WITH {HISTORY}
SELECT product_id, client_id, count(*) AS n_rows, max(week_num) AS last_week,
    exp(avg(log_demand)) - 1 AS log_mean
FROM history WHERE client_id IS NOT NULL GROUP BY product_id, client_id
"""
