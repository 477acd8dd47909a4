"""Synthetic input tables for the tests. All names, numbers and malformed lines are fictitious."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID_COLUMNS = ("agencia_id", "canal_id", "ruta_sak", "cliente_id", "producto_id")
_KEY_FIELDS = [("semana", pa.int32()), *((name, pa.int64()) for name in _ID_COLUMNS)]
_MEASURE_FIELDS = [
    ("venta_uni_hoy", pa.int32()),
    ("venta_hoy", pa.float64()),
    ("dev_uni_proxima", pa.int32()),
    ("dev_proxima", pa.float64()),
    ("demanda_uni_equil", pa.int32()),
]
_LINE_NO_FIELD = ("line_no", pa.int64())
SCHEMAS = {
    "demand_history": [_LINE_NO_FIELD, *_KEY_FIELDS, *_MEASURE_FIELDS],
    "demand_requests": [("id", pa.int64()), *_KEY_FIELDS],
    "product_catalog": [("producto_id", pa.int64()), ("nombreproducto", pa.string())],
    "depot_towns": [
        ("agencia_id", pa.int64()),
        ("town", pa.string()),
        ("state", pa.string()),
    ],
    "client_directory": [
        _LINE_NO_FIELD,
        ("cliente_id", pa.int64()),
        ("nombrecliente", pa.string()),
    ],
    "history_revisions": [
        ("revision_no", pa.int64()),
        ("issued_at", pa.timestamp("us", "UTC")),
        *_KEY_FIELDS,
        *_MEASURE_FIELDS,
    ],
    "csv_lines": [
        ("file_name", pa.string()),
        ("feed", pa.string()),
        _LINE_NO_FIELD,
        ("line_text", pa.string()),
    ],
}

HISTORY_HEADER = (
    "Semana,Agencia_ID,Canal_ID,Ruta_SAK,Cliente_ID,Producto_ID,"
    "Venta_uni_hoy,Venta_hoy,Dev_uni_proxima,Dev_proxima,Demanda_uni_equil"
)
REQUEST_HEADER = "id,Semana,Agencia_ID,Canal_ID,Ruta_SAK,Cliente_ID,Producto_ID"

HUGE_ID = 2**53 + 1
INT32_MAX = 2**31 - 1
BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
FULLWIDTH_SEVEN = "\N{FULLWIDTH DIGIT SEVEN}"

EDGE_CASE_NAMES = [
    None,
    "",
    " \t ",
    "NA",
    "-1",
    "\t LA  ESQUINA \v",
    'EL "GÜERO", S.A.',
    "DOS\nLINEAS\r\nO\rTRES\f",
    f"SIN{NBSP}{NBSP}CORTE{NBSP}",
    "BARRA \\",
    '\\"',
    "#1 CAFE\N{COMBINING ACUTE ACCENT}",
    "LARGO " * 2000,
]


def write_rows(path, table_name, rows):
    schema = pa.schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=100)


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_rows(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_line_rows(file_name, feed, *lines):
    return [
        (file_name, feed, line_no, text) for line_no, text in enumerate(lines, start=1)
    ]


def make_example_tables():
    """Build tables with six deliveries whose demand is 2**k - 1, so log demand is k * ln 2."""
    deliveries = [
        (101, 3, 1, 10, 100, 1000, 1),
        (102, 4, 1, 10, 100, 1000, 7),
        (103, 5, 1, 10, 101, 1000, 31),
        (104, 5, 1, 11, 100, 1001, 0),
        (105, 4, 2, 10, 100, 1000, 3),
        (106, 5, 1, 10, 100, 1001, 127),
    ]
    request_pairs = [(1, 10), (1, 12), (2, 10), (3, 10)]
    return {
        "demand_history": [
            (
                line_no,
                week,
                depot,
                1,
                route,
                client,
                product,
                units,
                2.5 * units,
                0,
                0.0,
                units,
            )
            for line_no, week, product, client, route, depot, units in deliveries
        ],
        "demand_requests": [
            (request_id, 6, 1000, 1, 100, client, product)
            for request_id, (product, client) in enumerate(request_pairs)
        ],
        "product_catalog": [(1, "Rosca 6p 150g QEL 1"), (2, "Jugo 500ml ZUV 2")],
        "depot_towns": [(1000, "7001 NORTE", "COSTA")],
        "client_directory": [(1, 10, " LA  ESQUINA"), (2, 10, "OTRA"), (3, 11, None)],
    }


def make_edge_case_tables():
    """Build small tables with nulls, duplicates, a hot key, gaps, extreme values and dirty text."""
    rng = random.Random(7)
    history = _make_edge_case_history(rng)
    products = [
        "Rosca 6p 150g QEL 1",
        "Masa 1.5Kg QEL 2\n",
        "100pct Trigo\r680g 0p ZUV 3",
        None,
        f'Pan, "fino"{NBSP}{FULLWIDTH_SEVEN}g\vFZK 5',
        "",
        "Muestra 0p 50g 7",
        "Dos\nlineas 3p GRZ 8",
        "Largo " * 2000 + "2Kg\N{LINE SEPARATOR} CLV 9",
    ]
    entries = [
        *enumerate(EDGE_CASE_NAMES, start=1),
        (1, "LATER"),
        (6, "LA ESQUINA"),
        (4, None),
    ]
    entries += [(4, "OTRA"), (2, " "), (HUGE_ID, "NA"), (-1, "MENOS UNO")]
    client_rows = [(3 * line_no, *entry) for line_no, entry in enumerate(entries)]
    return {
        "demand_history": history,
        "demand_requests": [
            (HUGE_ID + 5 * n, *_make_edge_case_keys(rng, weeks=[10, 11, 14]))
            for n in range(150)
        ]
        + [(0, 10, 77, None, 77, 77, 77), (-4, 10, 1, 1, 1, 77, 1)],
        "product_catalog": list(enumerate(products, start=1)),
        "depot_towns": [
            (1, "PEÑA, SUR", "COSTA"),
            (2, None, "COSTA "),
            (3, "PEÑA, SUR", None),
        ],
        "client_directory": rng.sample(client_rows, len(client_rows)),
        "history_revisions": _make_edge_case_revisions(rng, history),
        "csv_lines": _make_malformed_lines(),
    }


def _make_edge_case_keys(rng, weeks):
    week = rng.choice(weeks)
    if rng.random() < 1 / 3:
        return week, 1, 1, 1, 6, 1
    return (
        week,
        rng.choice([1, 2, 3, 4]),
        rng.choice([1, 2, None]),
        rng.choice([0, 1, None]),
        rng.choice([*range(15), -1, HUGE_ID, None, None]),
        rng.choice([*range(11), -1]),
    )


def _make_edge_case_measures(rng):
    sold = rng.choice([0, 1, 2, 3, 5, 8, 40])
    returned = rng.choice([0, 0, 0, 1, 9])
    sales_amount = rng.choice(
        [round(sold * rng.uniform(5, 20), 2)] * 5 + [None, -0.0, -3.5]
    )
    demand = max(sold - returned, 0) if rng.random() < 0.95 else 4
    return sold, sales_amount, returned, rng.choice([2.5 * returned, None]), demand


def _make_edge_case_history(rng):
    rows = [
        (
            *_make_edge_case_keys(rng, weeks=[1, 3, 4, 5, 6, 7, 8, 9, 12]),
            *_make_edge_case_measures(rng),
        )
        for _ in range(1200)
    ]
    rows += rng.sample(rows, 60)
    rows.append((8, 9, 1, 1, 99, 99, INT32_MAX, None, -INT32_MAX, None, INT32_MAX))
    rows.append((8, 9, 1, 1, 99, 99, INT32_MAX, None, 0, None, INT32_MAX))
    rows.sort(key=lambda row: row[0] + 3 * (rng.random() < 0.05))
    numbered_rows = [(7 * index - 50, *row) for index, row in enumerate(rows)]
    return rng.sample(numbered_rows, len(numbered_rows))


def _make_edge_case_revisions(rng, history):
    keys = [row[1:7] for row in rng.sample(history, 40) if row[1] != 4]
    keys += [_make_edge_case_keys(rng, weeks=[3, 10]) for _ in range(15)]
    midnight = datetime(2024, 3, 1, tzinfo=timezone.utc)
    timestamps = [
        midnight + timedelta(day, microseconds=-micros)
        for day in (0, 9)
        for micros in (0, 1)
    ]
    rows = [
        (
            revision_no,
            rng.choice(timestamps),
            *rng.choice(keys),
            *_make_edge_case_measures(rng),
        )
        for revision_no in range(150)
    ]
    rows += rng.sample(rows, 20) + rows[:1] * 80
    return rng.sample(rows, len(rows))


def _make_malformed_lines():
    """Return line rows for deliberately malformed CSV files."""
    valid_line = "3,1,1,1,6,1,2,20.5,0,0.0,2"
    numbers = [
        "",
        "NA",
        " NaN ",
        '"NULL"',
        "null",
        " 007 ",
        '" 7"',
        "-7",
        "+7",
        "7.0",
        "7.",
        ".5",
    ]
    numbers += [
        "1e3",
        FULLWIDTH_SEVEN,
        "\t7",
        "7 7",
        "-",
        str(2**31),
        str(2**63),
        "9" * 400,
        '"7"""',
    ]
    mutated = [
        ",".join(
            number if i == position else field
            for i, field in enumerate(valid_line.split(","))
        )
        for number in numbers
        for position in (0, 4, 7, 10)
    ]
    malformed = ["", "\r", " ", valid_line + ",", valid_line[:-2]]
    malformed += [valid_line[:-1] + '"2', valid_line + '"', '"3"x' + valid_line[1:]]
    long_lines = ['"' + 'palabra, ""otra"" ' * 5000 + '"', "palabra " * 5000]
    quoted_names = [
        '"' + name.replace('"', '""') + '"' for name in EDGE_CASE_NAMES[1:7]
    ]
    clients = [f"5{number},{name}" for number, name in enumerate(quoted_names)]
    name_first_lines = [" A  B ,50", "NUEVO,1", ",60", "X\\,61", "Y,NA", 'A"B,62']
    requests = ["1,10,1,1,1,6,1", "02,10,1,,,,1", "2,11,1,1,1,1,1"]
    conflicting_requests = ["2,x,1,1,1,6,1", "1,11,2,1,1,6,1", ",10,1,1,1,6,1"]
    bom_header = f"{BOM}{HISTORY_HEADER.upper()}\r"
    return [
        *make_line_rows(
            "h1",
            "history",
            HISTORY_HEADER,
            valid_line,
            valid_line,
            *mutated,
            *malformed,
            *long_lines,
        ),
        *make_line_rows("h2", "history", bom_header, f"{valid_line}\r", HISTORY_HEADER),
        *make_line_rows(
            "h3",
            "history",
            f'"No, ta",{HISTORY_HEADER},semana',
            f'"a,""b",{valid_line},x',
        ),
        *make_line_rows(
            "h4", "history", HISTORY_HEADER.replace("Ruta_SAK", "Ruta"), valid_line, "x"
        ),
        *make_line_rows("h5", "history", HISTORY_HEADER),
        *make_line_rows("h6", "history", "", valid_line),
        *make_line_rows(
            "h7", "history", f'{HISTORY_HEADER},"open', valid_line, f"{valid_line},1"
        ),
        *make_line_rows("b", "request", REQUEST_HEADER, *requests),
        *make_line_rows("Z", "request", REQUEST_HEADER, *conflicting_requests),
        *make_line_rows("c2", "client", "Cliente_ID,NombreCliente", *clients),
        *make_line_rows("c1", "client", "nombrecliente,CLIENTE_ID", *name_first_lines),
        *make_line_rows("n", "notes", "anything", "else"),
    ]
