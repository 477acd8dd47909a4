"""Tests for product name parsing and client name whitespace normalization."""

from shelfcast.functions.text import normalize_whitespace
from shelfcast.operators.dimensions import first_client_names, parse_products
from tests.made_up import EDGE_CASE_NAMES, NBSP, FULLWIDTH_SEVEN
from tests.support import rows_of, table

# Synthetic product names with the expected short name, brand, weight, pieces and weight per piece.
PRODUCT_NAME_CASES = [
    ("Pan Blanco 640g QEL 73", "Pan Blanco ", "QEL", 640, 1, 640),
    ("Tostada 6p 150g ZUV 41", "Tostada ", "ZUV", 150, 6, 25),
    ("Harina 2Kg FZK 9", "Harina ", "FZK", 2000, 1, 2000),
    ("Masa 1.5Kg QEL 5", "Masa ", "QEL", 5000, 1, 5000),
    ("Masa 1kg QEL 6", "Masa ", "QEL", 0, 1, 0),
    ("Jugo 500ml CLV 7", "Jugo ", "CLV", 0, 1, 0),
    ("100pct Trigo 680g GRZ 8", "", "GRZ", 680, 100, 6.8),
    ("Doble 20g 3Kg QEL 4", "Doble ", "QEL", 20, 1, 20),
    ("SIN NOMBRE 0", "SIN NOMBRE ", "NOMBRE", 0, 1, 0),
    ("Galleta 12p 300g 11", "Galleta ", None, 300, 12, 25),
    ("Muestra 0p 50g QEL 12", "Muestra ", "QEL", 50, 0, None),
    ("Final 5g QEL 13\n", "Final ", "QEL", 5, 1, 5),
    ("Final 5g QEL 13\r", "Final ", None, 5, 1, 5),
    ("Con\rretorno 5g QEL 14", "Con\rretorno ", "QEL", 5, 1, 5),
    (
        f"Ancho {FULLWIDTH_SEVEN}g{NBSP}QEL",
        f"Ancho {FULLWIDTH_SEVEN}g{NBSP}QEL",
        None,
        0,
        1,
        0,
    ),
    ("", "", None, 0, 1, 0),
    (None, None, None, 0, 1, 0),
]


def test_parse_products_extracts_attributes(spark):
    product_rows = [
        (product_id, case[0]) for product_id, case in enumerate(PRODUCT_NAME_CASES)
    ]
    parsed_df = parse_products(
        table(spark, product_rows, "product_id bigint, product_name string")
    )
    assert rows_of(parsed_df) == [
        (product_id, *case[1:]) for product_id, case in enumerate(PRODUCT_NAME_CASES)
    ]


def test_client_deduplication_keeps_first_record_even_if_name_is_null(spark):
    client_rows = [
        (9, 1, "B"),
        (2, 1, "\t LA \n ESQUINA "),
        (3, 2, None),
        (4, 2, "X"),
        (5, 3, " \v"),
    ]
    clients_df = table(
        spark, client_rows, "line_no bigint, client_id bigint, client_name string"
    )
    deduplicated_df = first_client_names(clients_df)
    assert rows_of(deduplicated_df) == [(2, 1, "LA ESQUINA"), (3, 2, None), (5, 3, "")]


def test_normalize_whitespace_is_idempotent(spark):
    names_df = table(spark, [(name,) for name in EDGE_CASE_NAMES], "name string")
    normalized_col = normalize_whitespace("name")
    for raw, normalized, renormalized in names_df.select(
        "name", normalized_col, normalize_whitespace(normalized_col)
    ).collect():
        assert normalized == renormalized
        assert normalized == (raw and b" ".join(raw.encode().split()).decode())
