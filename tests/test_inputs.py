"""Tests for reading input tables from Parquet and CSV. All file contents are synthetic."""

import pytest
from shelfcast.plans.preparation import prepare_tables
from shelfcast.plans.reports import weekly_product_summary
from shelfcast.sources.schemas import CLIENTS, DEPOTS, HISTORY, SchemaError
from shelfcast.sources.tables import read_table
from tests import made_up
from tests.made_up import BOM, HISTORY_HEADER, REQUEST_HEADER
from tests.support import (
    get_physical_plan,
    recording_writes,
    rows_of,
    session_settings,
    table,
)

DELIVERY_LINE = "3,1,1,1,6,1,2,20.5,0,0.0,2"
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}


def write_files(base_dir, files):
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(base_dir)


def test_csv_resolves_columns_by_name_and_preserves_strings(spark, tmp_path):
    header = f"{BOM}NOMBRECLIENTE,Nota,cliente_id\r"
    lines = [header, '" A ""B""\nC\\",x, 5\r', "NA,x,6\r", ",x,5\r"]
    data_dir = write_files(tmp_path, {"client_directory.csv": lines})
    expected = [(1, 5, ' A "B"\nC\\'), (2, 6, "NA"), (3, 5, None)]
    assert rows_of(read_table(spark, data_dir, CLIENTS)) == expected


def test_line_numbers_are_consecutive_across_splits_and_files(spark, tmp_path):
    def make_lines(first, last):
        return [
            HISTORY_HEADER,
            *(f"3,1,1,1,{n},1,2,20.5,0,0.0,2" for n in range(first, last + 1)),
        ]

    files = {
        "demand_history.csv/b.csv": make_lines(301, 400),
        "demand_history.csv/a.csv": make_lines(1, 300),
    }
    with session_settings(spark, SMALL_SPLITS_CONF):
        history_df = read_table(spark, write_files(tmp_path, files), HISTORY)
    assert rows_of(history_df.select("line_no", "client_id")) == [
        (n, n) for n in range(1, 401)
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (
            [HISTORY_HEADER.replace("Ruta_SAK", "Ruta"), DELIVERY_LINE],
            r"lacks the column\(s\) Ruta_SAK",
        ),
        (
            [HISTORY_HEADER, "tres" + DELIVERY_LINE[1:]],
            "'tres' in column Semana is not a valid int",
        ),
        ([HISTORY_HEADER, DELIVERY_LINE[1:]], "'' in column Semana"),
        (
            [HISTORY_HEADER, DELIVERY_LINE.replace(",6,", ",6.5,")],
            "'6.5' in column Cliente_ID",
        ),
        (
            [HISTORY_HEADER, DELIVERY_LINE.replace("20.5", "Infinity")],
            "column Venta_hoy",
        ),
        ([HISTORY_HEADER, DELIVERY_LINE[:-1] + "-2"], "not a valid non-negative int"),
        (
            [HISTORY_HEADER, DELIVERY_LINE.replace("20.5", "12d")],
            "'12d' in column Venta_hoy",
        ),
        (
            [HISTORY_HEADER, DELIVERY_LINE.replace("0.0", "7f")],
            "'7f' in column Dev_proxima",
        ),
        ([HISTORY_HEADER, DELIVERY_LINE + ",1"], "12 fields instead of 11"),
        ([HISTORY_HEADER, DELIVERY_LINE[:-2]], "10 fields instead of 11"),
        ([HISTORY_HEADER, DELIVERY_LINE.replace("20.5", '2"0".5')], "broken quoting"),
        ([HISTORY_HEADER, DELIVERY_LINE, HISTORY_HEADER], "'Semana' in column Semana"),
        ([DELIVERY_LINE], r"lacks the column\(s\) Semana"),
    ],
)
def test_invalid_csv_raises_descriptive_schema_error(spark, tmp_path, lines, complaint):
    with pytest.raises(SchemaError, match=f"demand_history.csv.*{complaint}"):
        read_table(spark, write_files(tmp_path, {"demand_history.csv": lines}), HISTORY)


def test_unclosed_quote_raises_schema_error(spark, tmp_path):
    lines = ["Cliente_ID,NombreCliente", '1,"A', "2,B", "3,C"]
    with pytest.raises(
        SchemaError, match="client_directory.csv: a quote is never closed"
    ):
        read_table(
            spark, write_files(tmp_path, {"client_directory.csv": lines}), CLIENTS
        )


def test_truncated_row_fails_even_if_missing_columns_are_pruned(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"demand_history.csv": [HISTORY_HEADER, DELIVERY_LINE[:-2]]}
    )
    with pytest.raises(SchemaError, match="10 fields instead of 11"):
        read_table(spark, data_dir, HISTORY.only(["week_num"]))


def test_csv_with_string_columns_is_parsed_once_in_parallel(spark, tmp_path):
    lines = ["Cliente_ID,NombreCliente", *(f'{n},"NAME, {n}"' for n in range(1, 501))]
    data_dir = write_files(tmp_path, {"client_directory.csv": lines})
    with session_settings(spark, SMALL_SPLITS_CONF), recording_writes() as written:
        clients_df = read_table(spark, data_dir, CLIENTS)
    assert sum("FileScan text" in plan for _, plan in written) == 1
    assert len(clients_df.inputFiles()) > 5
    assert rows_of(clients_df) == [(n, n, f"NAME, {n}") for n in range(1, 501)]


def test_multiline_records_can_span_splits(spark, tmp_path):
    names = ['A\n\n""B""\r\n' * n for n in range(1, 150, 20)]
    lines = [
        "Cliente_ID,NombreCliente",
        *(f'{n},"{name}"\n' for n, name in enumerate(names)),
    ]
    with session_settings(spark, SMALL_SPLITS_CONF):
        clients_df = read_table(
            spark, write_files(tmp_path, {"client_directory.csv": lines}), CLIENTS
        )
    assert rows_of(clients_df) == [
        (n + 1, n, x.replace('""', '"')) for n, x in enumerate(names)
    ]


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    files = {
        "depot_towns.csv/a.csv": ["Agencia_ID,Town,State", "1,T,S"],
        "depot_towns.csv/b.csv": ["Agencia_ID,State,Town", "2,S,T"],
    }
    assert rows_of(read_table(spark, write_files(tmp_path, files), DEPOTS)) == [
        (1, "T", "S"),
        (2, "T", "S"),
    ]


def test_summary_requires_only_selected_columns(spark, tmp_path):
    lines = ["Semana,Producto_ID,Venta_hoy,Dev_proxima", "3,1,5,x", "3,1,7,x"]
    data_dir = write_files(tmp_path, {"demand_history.csv": lines})
    summary_df = weekly_product_summary(spark, data_dir, measures=["Venta_hoy"])
    assert summary_df.columns[:3] == ["semana", "producto_id", "venta_hoy_count"]
    assert rows_of(summary_df) == [(3, 1, 2, 12.0, 5.0, 7.0, 6.0, 6.0)]


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        read_table(spark, small_dir, HISTORY).filter("week_num = 8").select("client_id")
    )
    assert "EqualTo(semana,8)" in plan
    assert "ReadSchema: struct<semana:int,cliente_id:bigint>" in plan


def test_nan_amounts_are_read_as_null(spark, tmp_path):
    row = (1, 3, 1, 1, 1, 6, 1, 2, float("nan"), 0, 0.5, 2)
    history_df = read_table(
        spark, made_up.write_tables(tmp_path, {"demand_history": [row]}), HISTORY
    )
    assert rows_of(history_df.select("sales_pesos", "returns_pesos")) == [(None, 0.5)]


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("agencia_id bigint, town string", "lacks the column"),
        (
            "agencia_id double, town string, state string",
            "Agencia_ID is double, not bigint",
        ),
    ],
)
def test_invalid_parquet_raises_descriptive_schema_error(
    spark, tmp_path, schema, complaint
):
    table(spark, [], schema).write.parquet(str(tmp_path / "depot_towns.parquet"))
    with pytest.raises(SchemaError, match=complaint):
        read_table(spark, str(tmp_path), DEPOTS)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="depot_towns"):
        read_table(spark, str(tmp_path), DEPOTS)
