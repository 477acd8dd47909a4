"""DuckDB SQL equivalents of the jobs in :mod:`shelfcast.plans.encoding`."""

from shelfcast.plans.inputs_sql import (
    DIMENSIONS,
    HISTORY,
    JOIN_DIMENSIONS,
    REQUESTS,
    SIDES,
)

_LEVELS = {
    1: "product_id",
    2: "product_id, client_id",
    3: "product_id, client_id, route_id",
    4: "product_id, client_id, route_id, depot_id",
}

# Join clauses and select expressions for the hierarchy features computed from the ``known`` table.
JOIN_LEVELS = "".join(f"""
    LEFT JOIN (
        SELECT {keys}, avg(log_demand) AS mean{level},
            median(log_demand) FILTER (week_num = (SELECT max(week_num) FROM known))
                AS median{level}
        FROM known GROUP BY {keys}
    ) USING ({keys})""" for level, keys in _LEVELS.items())
LEVEL_COLUMNS = ",".join(f"""
    coalesce(mean{level}, -1) AS level{level}_mean,
    coalesce(median{level}, -1) AS level{level}_median_week""" for level in _LEVELS)

MEAN_BY_PRODUCT_AND_ROUTE = f"""
WITH {SIDES}
SELECT side, row_id, product_id, route_id, (
    SELECT avg(sales_pesos) FROM history
    WHERE product_id = sides.product_id AND route_id = sides.route_id
) AS sales_pesos_mean
FROM sides
"""

WEEK_MEDIAN_BY_PRODUCT_AND_CHANNEL = f"""
WITH {SIDES}
SELECT side, row_id, product_id, channel_id, (
    SELECT median(sales_pesos) FROM history
    WHERE week_num = 8 AND product_id = sides.product_id AND channel_id = sides.channel_id
) AS sales_pesos_median_week
FROM sides
"""

STATISTICS_BY_CLIENT = f"""
WITH {SIDES},
filled AS (SELECT * REPLACE (coalesce(client_id, -1) AS client_id) FROM sides)
SELECT side, row_id, client_id, (client_id = -1)::INTEGER AS client_id_na,
    coalesce(avg(log_demand) OVER client, 0) AS client_id_mean,
    coalesce(median(log_demand) OVER client, 0) AS client_id_median,
    count(log_demand) OVER client AS client_id_count,
    coalesce(min(log_demand) OVER client, 0) AS client_id_min,
    coalesce(max(log_demand) OVER client, 0) AS client_id_max,
    coalesce(sum(log_demand) OVER client, 0) AS client_id_sum
FROM filled
WINDOW client AS (PARTITION BY client_id)
"""

HIERARCHY_LOOKUPS = f"""
WITH {HISTORY}
SELECT * FROM (
    SELECT (4 - bit_count(grouping({_LEVELS[4]})))::INTEGER AS level_no, {_LEVELS[4]},
        count(*) AS n_rows, avg(log_demand) AS log_demand_mean,
        median(log_demand) FILTER (week_num = (SELECT max(week_num) FROM history))
            AS log_demand_median_week
    FROM history GROUP BY ROLLUP ({_LEVELS[4]})
)
WHERE level_no > 0 AND list_count([{_LEVELS[4]}]) = level_no
"""

REQUEST_HIERARCHY_FEATURES = f"""
WITH {HISTORY}, {REQUESTS}, known AS (SELECT * FROM history)
SELECT id, {LEVEL_COLUMNS} FROM requests {JOIN_LEVELS}
"""

GLOBAL_PRIORS = f"""
WITH {HISTORY}
SELECT count(*) AS n_rows, max(week_num) AS latest_week, avg(log_demand) AS log_demand_mean,
    median(log_demand) AS log_demand_median
FROM history
"""

KEY_STATISTICS = f"""
WITH {HISTORY},
by_key AS (
    SELECT unnest(['product_id', 'client_id', 'route_id', 'depot_id']) AS key_name,
        unnest([{_LEVELS[4]}]) AS id, log_demand
    FROM history
)
SELECT key_name, coalesce(id, -1) AS key_id, count(*) AS n_rows,
    avg(log_demand) AS log_demand_mean, median(log_demand) AS log_demand_median
FROM by_key GROUP BY ALL
"""

_EXPANDING_COLUMNS = ",".join(
    f"""
    coalesce(n{level}, 0) AS level{level}_count, coalesce(mean{level}, -1) AS level{level}_mean"""
    for level in _LEVELS
)
_JOIN_EARLIER_WEEKS = "".join(f"""
    LEFT JOIN (
        SELECT {keys}, later.week_num, count(*) AS n{level}, avg(log_demand) AS mean{level}
        FROM (SELECT DISTINCT {keys}, week_num FROM history) AS later JOIN history USING ({keys})
        WHERE history.week_num < later.week_num GROUP BY ALL
    ) USING ({keys}, week_num)""" for level, keys in _LEVELS.items())

EXPANDING_WEEK_FEATURES = f"""
WITH {HISTORY}
SELECT line_no, week_num, {_EXPANDING_COLUMNS} FROM history {_JOIN_EARLIER_WEEKS}
"""

_LAG_COLUMNS = ",".join(f"""
    (
        SELECT coalesce(median(log_demand), -1) FROM history
        WHERE product_id = sides.product_id AND client_id = sides.client_id
            AND week_num = sides.week_num - {lag}
    ) AS lag{lag}_median""" for lag in (1, 2, 3))

RECENT_WEEK_MEDIANS = (
    f"WITH {SIDES} SELECT side, row_id, week_num, {_LAG_COLUMNS} FROM sides"
)

STATISTICS_BY_ATTRIBUTES = f"""
WITH {SIDES}, {DIMENSIONS},
enriched AS (SELECT *, coalesce(brand, '-1') AS brand_group FROM sides {JOIN_DIMENSIONS}),
known AS (SELECT * FROM enriched WHERE side = 'history')
SELECT side, row_id, state, client_name, brand, state_product_mean, client_name_median_week,
    (brand_group = '-1')::INTEGER AS brand_na, coalesce(group_mean, 0) AS brand_mean,
    coalesce(group_median, 0) AS brand_median, coalesce(group_count, 0) AS brand_count
FROM enriched
LEFT JOIN (
    SELECT state, product_id, avg(log_demand) AS state_product_mean FROM known GROUP BY ALL
) USING (state, product_id)
LEFT JOIN (
    SELECT client_name, median(log_demand) AS client_name_median_week
    FROM known WHERE week_num = (SELECT max(week_num) FROM known) GROUP BY ALL
) USING (client_name)
LEFT JOIN (
    SELECT brand_group, avg(log_demand) AS group_mean, median(log_demand) AS group_median,
        count(*) AS group_count
    FROM known GROUP BY ALL
) USING (brand_group)
"""
