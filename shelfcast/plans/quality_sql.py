"""DuckDB SQL equivalents of the checks in :mod:`shelfcast.plans.quality`."""

from shelfcast.plans.inputs_sql import CLIENTS, HISTORY, KEYS, MEASURES, SIDES

REQUEST_COVERAGE = f"""
WITH {SIDES},
by_lookup AS (
    SELECT side, week_num,
        unnest([
            'product', 'client', 'route', 'depot', 'product_client', 'product_client_route',
            'product_client_route_depot'
        ]) AS lookup,
        unnest([
            [product_id], [client_id], [route_id], [depot_id], [product_id, client_id],
            [product_id, client_id, route_id], [product_id, client_id, route_id, depot_id]
        ]) AS ids
    FROM sides
),
judged AS (
    SELECT *, list_count(ids) = len(ids) AS complete,
        bool_or(side = 'history') OVER (PARTITION BY lookup, ids) AS seen
    FROM by_lookup
)
SELECT week_num, lookup, count(*) FILTER (complete AND seen) AS n_seen,
    count(*) FILTER (complete AND NOT seen) AS n_unseen,
    count(*) FILTER (NOT complete) AS n_null_key
FROM judged WHERE side = 'request' GROUP BY week_num, lookup
"""

UNMATCHED_DIMENSION_KEYS = f"""
WITH {SIDES},
used AS (
    SELECT side, adj_demand, unnest(['product_id', 'depot_id', 'client_id']) AS key_name,
        unnest([product_id, depot_id, client_id]) AS key_id
    FROM sides
),
listed(key_name, key_id) AS (
    SELECT 'product_id', producto_id FROM product_catalog
    UNION SELECT 'depot_id', agencia_id FROM depot_towns
    UNION SELECT 'client_id', cliente_id FROM client_directory
)
SELECT key_name, key_id, count(*) FILTER (side = 'history') AS n_history,
    count(*) FILTER (side = 'request') AS n_requests,
    coalesce(sum(adj_demand), 0)::BIGINT AS demand_units
FROM used ANTI JOIN listed USING (key_name, key_id)
WHERE key_id IS NOT NULL
GROUP BY key_name, key_id
"""

CLIENT_NAME_CONFLICTS = f"""
WITH {HISTORY}, {CLIENTS}
SELECT client_id, count(*) AS n_entries, count(DISTINCT [entry.client_name]) AS n_names,
    kept.client_name AS kept_name,
    first(entry.client_name ORDER BY entry.line_no)
        FILTER (entry.client_name IS DISTINCT FROM kept.client_name) AS other_name,
    (SELECT count(*) FROM history WHERE history.client_id = entry.client_id) AS n_history
FROM client_entries AS entry JOIN clients AS kept USING (client_id)
GROUP BY entry.client_id, kept.client_name
HAVING n_names > 1
"""

HISTORY_QUALITY_BY_WEEK = f"""
WITH {HISTORY},
judged AS (
    SELECT *,
        row_number() OVER (PARTITION BY {KEYS} ORDER BY line_no) > 1 AS repeated_key,
        row_number() OVER (PARTITION BY {KEYS}, {MEASURES} ORDER BY line_no) > 1 AS repeated_row,
        max(week_num) OVER (ORDER BY line_no) > week_num AS late
    FROM history
)
SELECT week_num, count(*) AS n_rows,
    count(*) FILTER (channel_id IS NULL OR route_id IS NULL OR client_id IS NULL) AS n_null_key,
    count(*) FILTER (sales_pesos IS NULL OR returns_pesos IS NULL) AS n_null_money,
    count(*) FILTER (repeated_key) AS n_repeated_key,
    count(*) FILTER (repeated_row) AS n_repeated_row,
    count(*) FILTER (late) AS n_late,
    count(*) FILTER (adj_demand <> greatest(sales_units::BIGINT - returns_units, 0))
        AS n_demand_mismatch
FROM judged GROUP BY week_num
"""
