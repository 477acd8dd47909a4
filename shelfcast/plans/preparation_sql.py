"""DuckDB SQL equivalents of the jobs in :mod:`shelfcast.plans.preparation`."""

from shelfcast.plans.inputs_sql import (
    ATTRIBUTES,
    CLIENTS,
    DIMENSIONS,
    HISTORY,
    JOIN_DIMENSIONS,
    KEYS,
    PRODUCTS,
    REQUESTS,
    SALES,
    SIDES,
)

PREPARED_TABLES = f"""
WITH {SIDES}, {DIMENSIONS}
SELECT side, row_id, {KEYS}, {SALES}, {ATTRIBUTES}, log_demand FROM sides {JOIN_DIMENSIONS}
"""

PRODUCT_ATTRIBUTES = f"WITH {PRODUCTS} SELECT * FROM products"

CLEAN_CLIENTS = f"WITH {CLIENTS} SELECT * FROM clients"

ENRICHED_REQUESTS = f"""
WITH {REQUESTS}, {DIMENSIONS} SELECT id, {KEYS}, {ATTRIBUTES} FROM requests {JOIN_DIMENSIONS}
"""

RELOADED_REQUESTS = f"""
SELECT * REPLACE (
    nullif(short_name, '') AS short_name, nullif(town, '') AS town, nullif(state, '') AS state,
    nullif(client_name, '') AS client_name
)
FROM ({ENRICHED_REQUESTS})
"""

TARGET = f"WITH {HISTORY} SELECT line_no, week_num, log_demand FROM history"

TARGET_SPLITS = f"""
WITH {HISTORY}
SELECT line_no, week_num, log_demand,
    CASE WHEN week_num IN (3, 4, 5) THEN 'encode' WHEN week_num IN (6, 7) THEN 'fit'
        ELSE 'validate' END AS split_name
FROM history
"""
