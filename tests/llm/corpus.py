"""Small test corpora and helpers. All texts and ids are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
ITEM_SCHEMA = "item_id bigint, text string"

_SYLLABLES = "ba ke li mo nu ra se ti vo zé ña schü".split()

# Names that collide with the operators' output and internal columns.
CONFLICTING_COLUMNS = (
    "row identity owner salt part size position progress fingerprint root kept REJECTED_BY n_words "
    "hit_spans labels score spans removed_spans n_tokens start key_0 column_0 host a.b`c"
).split()


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words. Each seed produces distinct text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents():
    """Return rows with nulls in each column, blank and long texts, and duplicate text, rows and ids."""
    article = generate_text(1, 600)
    passage = generate_text(2, 60)
    return [
        (1, article, "en", "web"),
        (1, article, "en", "web"),
        (2, article.replace(" ", " X ", 1), "en", "web"),
        (-(2**63), f"{generate_text(3, 70)} {passage}", None, "web"),
        (2**63 - 1, f"{passage} {generate_text(4, 70)}", "de", None),
        (3, generate_text(5, 80), "fr", "Books"),
        (3, f"{generate_text(6, 90)} {passage}", "fr", "ärchiv"),
        (None, generate_text(7, 100), "en", "web"),
        (None, passage, None, None),
        (None, None, None, None),
        (4, None, "en", "web"),
        (5, "", "en", "empty"),
        (6, " \t\r\n\v\f", "en", ""),
        (7, "One", "en", "web"),
        (8, "ÉCOLE École é ß \x00 😀 İ \x1c\x85 <|endoftext|>", "fr", "😀"),
        (9, f"{generate_text(8, 70_000)} {passage}", "en", "Books"),
        (10, "again " * 3000, "en", "￿"),
    ]


def get_ids_and_texts(rows):
    return [row[:2] for row in rows]


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from full rows or ``(doc_id, text)`` pairs."""
    full_rows = [(*row, "en", "web")[:4] for row in rows]
    return table(spark, full_rows, DOCUMENT_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_extra_columns_preserved(result_df, replaced=()):
    """Assert that each extra column appears once and unchanged, except those in ``replaced``."""
    first_row = result_df.first().asDict()
    columns = [name.lower() for name in result_df.columns]
    assert len(set(columns)) == len(columns)
    for name in CONFLICTING_COLUMNS:
        assert (first_row.get(name) == f"extra {name}") == (name not in replaced), name


def read_sample_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison that counts duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
