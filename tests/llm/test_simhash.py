"""Tests of SimHash grouping, the popcount grid and connected components against brute force."""

import random

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm import brute_force, corpus
from tests.llm.corpus import to_multiset, documents
from tests.support import NO_BROADCAST_CONF, get_physical_plan, session_settings, table


def groups_of(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def test_job_matches_brute_force(spark, small_dir):
    rows = corpus.read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = brute_force.find_near_duplicates(rows)
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert to_multiset(jobs.simhash_near_duplicates(spark, small_dir)) == to_multiset(
        expected
    )


def test_edge_cases_match_brute_force(spark):
    rows = corpus.make_edge_case_documents()
    with session_settings(spark, NO_BROADCAST_CONF):
        groups = group_near_duplicates(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in groups
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.find_near_duplicates(corpus.get_ids_and_texts(rows))
    )
    assert (None, "0" * 16, 4) in actual


@pytest.mark.parametrize(
    ("max_distance", "cell_limit"), [(0, 99), (2, 9999), (2, 3), (3, 9999)]
)
def test_grid_preserves_connectivity_with_oversized_cells(
    spark, max_distance, cell_limit
):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, 2**63, rng.getrandbits(64)):
        for _ in range(40):
            flipped_bits = rng.sample([*range(0, 64, 5), 61, 62, 63], rng.randint(0, 6))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    fingerprints_df = table(spark, signed_rows, "fingerprint bigint")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = link_fingerprints(fingerprints_df, max_distance, cell_limit).collect()
    expected = set(
        brute_force.find_connected_components(fingerprints, max_distance).values()
    )
    assert (
        groups_of(fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]) == expected
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)] + [(-1, n) for n in range(100, 400)] + [(7, 7)]
    )
    roots = connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(node for node, _ in roots) == sorted(nodes)
    assert len({root for _, root in roots}) == 2
    assert groups_of(nodes, roots) == groups_of(nodes, edges)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (corpus.generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (6, f" {a.replace('a', 'A')}"),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
    ]
    df = corpus.with_conflicting_columns(documents(spark, [*rows, (8, None), (9, "")]))
    with session_settings(spark, NO_BROADCAST_CONF):
        deduped_df = drop_near_duplicates(df)
        assert get_physical_plan(deduped_df).count("hashpartitioning") == 2
    assert deduped_df.columns == df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(5, a), (None, b), (5, c), (8, None)]
    )
    assert drop_near_duplicates(df.limit(0)).collect() == []
