"""DuckDB SQL equivalents of the reports in :mod:`shelfcast.plans.reports`."""

from shelfcast.plans.inputs_sql import DEPOTS, HISTORY, PRODUCTS

_SUM_TYPES = {
    "venta_uni_hoy": "BIGINT",
    "venta_hoy": "DOUBLE",
    "dev_uni_proxima": "BIGINT",
    "dev_proxima": "DOUBLE",
    "demanda_uni_equil": "BIGINT",
}
_SUMMARY_COLUMNS = ",".join(
    f"""
    count({m}) AS {m}_count, sum({m})::{sum_type} AS {m}_sum, min({m}) AS {m}_min,
    max({m}) AS {m}_max, median({m}::DOUBLE) AS {m}_median, avg({m}) AS {m}_mean"""
    for m, sum_type in _SUM_TYPES.items()
)

WEEKLY_PRODUCT_SUMMARY = f"""
SELECT semana, producto_id, {_SUMMARY_COLUMNS} FROM demand_history GROUP BY semana, producto_id
"""

DEMAND_BY_GEOGRAPHY = f"""
WITH {HISTORY}, {DEPOTS}
SELECT week_num,
    CASE grouping(state, town, depot_id) WHEN 0 THEN 'depot' WHEN 1 THEN 'town'
        WHEN 3 THEN 'state' ELSE 'all' END AS grain,
    state, town, depot_id, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients,
    sum(adj_demand)::BIGINT AS demand_units, sum(sales_pesos) AS sales_pesos
FROM history LEFT JOIN depots USING (depot_id)
GROUP BY week_num, ROLLUP (state, town, depot_id)
"""

BRAND_WEEKLY_VOLUME = f"""
WITH {HISTORY}, {PRODUCTS},
volumes AS (
    SELECT week_num, brand, sum(adj_demand)::BIGINT AS demand_units,
        sum(adj_demand * coalesce(weight, 0) / 1000) AS demand_kg,
        sum(adj_demand * coalesce(pieces, 1)) AS demand_pieces,
        sum(if(coalesce(weight, 0) = 0, adj_demand, 0))::BIGINT AS unweighed_units
    FROM history LEFT JOIN products USING (product_id)
    GROUP BY week_num, brand
)
SELECT volumes.*, previous.demand_units AS previous_units
FROM volumes LEFT JOIN volumes AS previous
    ON previous.brand IS NOT DISTINCT FROM volumes.brand
    AND previous.week_num = volumes.week_num - 1
"""

RETURN_RATES = f"""
WITH {HISTORY},
by_product AS (
    SELECT product_id, sum(returns_units) / nullif(sum(sales_units), 0) AS product_return_rate
    FROM history GROUP BY product_id
),
by_depot AS (
    SELECT depot_id, product_id, sum(sales_units)::BIGINT AS sales_units,
        sum(returns_units)::BIGINT AS returns_units, sum(returns_pesos) AS returns_pesos
    FROM history GROUP BY depot_id, product_id
)
SELECT by_depot.*, returns_units / nullif(sales_units, 0) AS return_rate, product_return_rate
FROM by_depot JOIN by_product USING (product_id)
"""

TOP_PRODUCTS_PER_STATE = f"""
WITH {HISTORY}, {PRODUCTS}, {DEPOTS},
product_lines AS (
    SELECT state, short_name, sum(adj_demand)::BIGINT AS demand_units
    FROM history LEFT JOIN products USING (product_id) LEFT JOIN depots USING (depot_id)
    GROUP BY state, short_name
)
SELECT state,
    row_number() OVER (
        PARTITION BY state ORDER BY demand_units DESC, short_name NULLS LAST
    )::INTEGER AS place,
    short_name, demand_units,
    demand_units / nullif(sum(demand_units) OVER (PARTITION BY state), 0) AS demand_share
FROM product_lines QUALIFY place <= 10
"""
