"""Common table expressions shared by the DuckDB SQL equivalents of the jobs."""

KEYS = "week_num, depot_id, channel_id, route_id, client_id, product_id"
SALES = "sales_units, sales_pesos, returns_units, returns_pesos"
MEASURES = f"{SALES}, adj_demand"
ATTRIBUTES = (
    "short_name, brand, weight, pieces, weight_per_piece, town, state, client_name"
)

_ALIASED_KEYS = """
    semana AS week_num, agencia_id AS depot_id, canal_id AS channel_id, ruta_sak AS route_id,
    cliente_id AS client_id, producto_id AS product_id"""
_ALIASED_MEASURES = """
    venta_uni_hoy AS sales_units, venta_hoy AS sales_pesos, dev_uni_proxima AS returns_units,
    dev_proxima AS returns_pesos, demanda_uni_equil AS adj_demand"""

HISTORY = f"""
history AS (
    SELECT line_no, {_ALIASED_KEYS}, {_ALIASED_MEASURES},
        ln(1 + demanda_uni_equil::DOUBLE) AS log_demand
    FROM demand_history
)"""

REQUESTS = f"""
requests AS (SELECT id, {_ALIASED_KEYS} FROM demand_requests)"""

REVISIONS = f"""
revisions AS (
    SELECT revision_no, issued_at, {_ALIASED_KEYS}, {_ALIASED_MEASURES} FROM history_revisions
)"""

SIDES = f"""{HISTORY}, {REQUESTS},
sides AS (
    SELECT 'history' AS side, line_no AS row_id, * EXCLUDE (line_no) FROM history
    UNION ALL BY NAME
    SELECT 'request' AS side, id AS row_id, * EXCLUDE (id) FROM requests
)"""

PRODUCTS = r"""
products AS (
    SELECT producto_id AS product_id,
        regexp_extract(nombreproducto, '^(\D*)', 1) AS short_name,
        nullif(regexp_extract(nombreproducto, '^.+[\s\v](\D+) \d+\n?$', 1), '') AS brand,
        coalesce(
            TRY_CAST(regexp_extract(nombreproducto, '(\d+)(Kg|g)', 1) AS DOUBLE)
                * if(regexp_extract(nombreproducto, '(\d+)(Kg|g)', 2) = 'Kg', 1000, 1),
            0
        ) AS weight,
        coalesce(TRY_CAST(regexp_extract(nombreproducto, '(\d+)p', 1) AS DOUBLE), 1) AS pieces,
        weight / nullif(pieces, 0) AS weight_per_piece
    FROM product_catalog
)"""

DEPOTS = """
depots AS (SELECT agencia_id AS depot_id, town, state FROM depot_towns)"""

CLIENTS = r"""
client_entries AS (
    SELECT cliente_id AS client_id,
        trim(regexp_replace(nombrecliente, '[\s\v]+', ' ', 'g'), ' ') AS client_name, line_no
    FROM client_directory
),
clients AS (
    SELECT * FROM client_entries
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY line_no) = 1
)"""

DIMENSIONS = f"{PRODUCTS}, {DEPOTS}, {CLIENTS}"

JOIN_DIMENSIONS = """
    LEFT JOIN products USING (product_id)
    LEFT JOIN depots USING (depot_id)
    LEFT JOIN clients USING (client_id)"""
