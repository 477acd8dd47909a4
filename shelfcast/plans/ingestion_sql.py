"""DuckDB SQL equivalents of the jobs in :mod:`shelfcast.plans.ingestion`."""

from shelfcast.plans.inputs_sql import CLIENTS

# The ``verdicts`` CTE has one row per data line, with its rejection reason (null if valid) and a
# map of column names to values.
_VALIDATED_LINES = r"""
key_columns(name, kind, required) AS (
    VALUES ('semana', 'int', true), ('agencia_id', 'bigint', true), ('canal_id', 'bigint', false),
        ('ruta_sak', 'bigint', false), ('cliente_id', 'bigint', false),
        ('producto_id', 'bigint', true)
),
wanted(feed, name, kind, required) AS (
    SELECT unnest(['history', 'request']), * FROM key_columns
    UNION ALL
    VALUES ('history', 'venta_uni_hoy', 'int', true), ('history', 'venta_hoy', 'money', false),
        ('history', 'dev_uni_proxima', 'int', true), ('history', 'dev_proxima', 'money', false),
        ('history', 'demanda_uni_equil', 'demand', true), ('request', 'id', 'bigint', true),
        ('client', 'cliente_id', 'bigint', true), ('client', 'nombrecliente', 'text', false)
),
split_lines AS (
    SELECT file_name, feed, line_no,
        regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS body,
        regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(body || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] AS cells
    FROM csv_lines
),
headers AS (
    SELECT file_name, if(well_quoted, [lower(trim(cell, ' ')) FOR cell IN cells], []) AS names
    FROM split_lines WHERE line_no = 1
),
checked_cells AS (
    SELECT file_name, feed, line_no, name,
        list_contains(names, name) AS in_header,
        well_quoted AND len(cells) = len(names) AS well_shaped,
        cells[list_position(names, name)] AS cell,
        CASE WHEN kind = 'text' THEN nullif(cell, '')
            WHEN trim(cell, ' ') NOT IN ('', 'NA', 'NaN', 'NULL') THEN trim(cell, ' ')
        END AS content,
        CASE WHEN content IS NULL THEN NOT required
            WHEN kind = 'text' THEN true
            WHEN kind = 'money' THEN regexp_full_match(content, '-?\d+(\.\d+)?')
                AND isfinite(TRY_CAST(content AS DOUBLE))
            WHEN NOT regexp_full_match(content, '-?\d+') THEN false
            WHEN kind = 'bigint' THEN TRY_CAST(content AS BIGINT) IS NOT NULL
            WHEN kind = 'int' THEN TRY_CAST(content AS INTEGER) IS NOT NULL
            ELSE TRY_CAST(content AS INTEGER) >= 0
        END AS fits
    FROM split_lines JOIN headers USING (file_name) JOIN wanted USING (feed)
    WHERE line_no > 1 AND body <> ''
),
verdicts AS (
    SELECT file_name, feed, line_no,
        CASE WHEN NOT bool_and(in_header) THEN 'bad_header'
            WHEN NOT bool_and(well_shaped) THEN 'bad_shape'
            WHEN NOT bool_and(coalesce(fits, false)) THEN 'bad_value'
        END AS reason,
        map_from_entries(list((name, content))) AS cell
    FROM checked_cells GROUP BY file_name, feed, line_no
)"""

_KEYS = """
    cell['semana']::INTEGER AS week_num, cell['agencia_id']::BIGINT AS depot_id,
    cell['canal_id']::BIGINT AS channel_id, cell['ruta_sak']::BIGINT AS route_id,
    cell['cliente_id']::BIGINT AS client_id, cell['producto_id']::BIGINT AS product_id"""

ACCEPTED_HISTORY = f"""
WITH {_VALIDATED_LINES}
SELECT file_name, line_no, {_KEYS},
    cell['venta_uni_hoy']::INTEGER AS sales_units, cell['venta_hoy']::DOUBLE AS sales_pesos,
    cell['dev_uni_proxima']::INTEGER AS returns_units,
    cell['dev_proxima']::DOUBLE AS returns_pesos, cell['demanda_uni_equil']::INTEGER AS adj_demand
FROM verdicts WHERE feed = 'history' AND reason IS NULL
"""

ACCEPTED_REQUESTS = f"""
WITH {_VALIDATED_LINES}
SELECT cell['id']::BIGINT AS id, {_KEYS}, file_name, line_no
FROM verdicts WHERE feed = 'request' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
"""

ACCEPTED_CLIENTS = f"""
WITH {_VALIDATED_LINES}
SELECT file_name, line_no, cell['cliente_id']::BIGINT AS client_id,
    cell['nombrecliente'] AS client_name
FROM verdicts WHERE feed = 'client' AND reason IS NULL
"""

DELIVERY_REPORT = f"""
WITH {_VALIDATED_LINES}
SELECT files.file_name, files.feed, count(verdicts.line_no) AS n_lines,
    count(*) FILTER (reason = 'bad_header') AS n_bad_header,
    count(*) FILTER (reason = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (reason = 'bad_value') AS n_bad_value,
    count(verdicts.line_no) FILTER (reason IS NULL) AS n_valid
FROM csv_lines AS files LEFT JOIN verdicts USING (file_name)
WHERE files.line_no = 1 AND files.feed IN ('history', 'request', 'client')
GROUP BY files.file_name, files.feed
"""

MERGED_CLIENTS = rf"""
WITH {CLIENTS}
SELECT client_id, client_name, 'directory' AS origin FROM clients
UNION ALL
SELECT client_id, trim(regexp_replace(client_name, '[\s\v]+', ' ', 'g'), ' '), 'file'
FROM ({ACCEPTED_CLIENTS})
WHERE client_id NOT IN (SELECT client_id FROM clients)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY file_name, line_no) = 1
"""
