import random

import pytest
import xxhash

from candlemill.llm import queries
from candlemill.llm.components import EDGE_SCHEMA, connected_components
from candlemill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import (
    simulate_large_data,
    assert_same_rows,
    frame,
    get_physical_plan,
    values,
)


def reference_simhash(text):
    words = [word.encode().lower() for word in tokenize_words(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def reference_roots(fingerprints, radius=3):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def reference_groups(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    roots = reference_roots({value for _, value in fingerprints})
    group_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        group_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, group_ids.get(roots[value])) for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force(spark, data_dir):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(stored_rows(data_dir))
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("radius", "tile_rows", "shelf_rows"), [(3, 16, 1 << 16), (3, 4, 8), (5, 1000, 16)]
)
def test_partitioned_edge_search_preserves_components(
    spark, radius, tile_rows, shelf_rows
):
    rng = random.Random(radius)
    fingerprints = {0, -1, 7, -(2**63)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(value - 2**63)
    fingerprints_df = frame(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges_df = build_fingerprint_edges(fingerprints_df, radius, tile_rows, shelf_rows)
    assert "Cartesian" not in get_physical_plan(
        edges_df
    ) and "NestedLoop" not in get_physical_plan(edges_df)
    assert find_connected_components(fingerprints, values(edges_df)) == reference_roots(
        fingerprints, radius
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(1).sample(range(1000, 2000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(700)),
        (5000, 5000),
    ]
    with simulate_large_data(spark):
        actual = dict(values(connected_components(frame(spark, EDGE_SCHEMA, edges))))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, f"{generate_text(0, 400)} {generate_text(doc_id, doc_id % 9)}")
            for doc_id in range(100, 160)
        ),
    ]
    expected = reference_groups(rows)
    assert (
        len({group_id for *_, group_id in expected})
        < len({value for _, value, _ in expected}) - 10
    )
    actual = values(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual],
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("base", 3000)
    rows = [
        *make_edge_case_rows(),
        (20, f"{text} more"),
        (21, text.upper()),
        *((doc_id, text) for doc_id in range(22, 60)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, -7, 1, 2, 5, 6, 6, 8, 20]


def test_dropping_few_duplicates_does_not_shuffle_text(spark, small_dir):
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    with simulate_large_data(spark):
        assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert values(deduplicated_df, "doc_id") == sorted(
        {group_id for *_, group_id in reference_groups(stored_rows(small_dir))}
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
