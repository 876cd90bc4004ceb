from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.corpus import word_count
from candlemill.llm.mixing import plan_mix, explode_copies
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    stored_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import simulate_large_data, frame, values

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]
    return capped_targets


def assert_meets_targets(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3 for row in rows
        )
        assert abs(sum(row.copies * row["size"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


def test_stored_sources_meet_target_sizes(spark, data_dir):
    mixed_df = queries.source_mix(spark, data_dir)
    assert values(mixed_df, "doc_id", "size") == sorted(
        (row[0], len(tokenize_words(row[1]))) for row in stored_rows(data_dir)
    )
    assert mixed_df.filter("taken != copies * size").isEmpty()
    assert_meets_targets(mixed_df)
    assert_no_python_udfs(mixed_df)


def test_plan_redistributes_excess_and_is_deterministic(spark):
    counts = {"Z": 2, "a": 110, "b": 900, "é": 260, "🙂": 1500, "\uffff": 30, None: 10}
    rows = [
        (doc_id, source, doc_id % 37)
        for doc_id, source in enumerate(Counter(counts).elements())
    ]
    docs = frame(spark, DOCUMENT_SIZES_SCHEMA, rows)
    plan_df = queries.with_mix_plan(docs)
    assert_meets_targets(plan_df)
    with simulate_large_data(spark):
        assert values(queries.with_mix_plan(docs.repartition(7))) == values(plan_df)
    copy_counts = Counter(values(explode_copies(plan_df), "doc_id", "source"))
    assert copy_counts == {
        (row.doc_id, row.source): row.copies for row in plan_df.collect() if row.copies
    }


def test_respects_custom_weights_share_and_seed(spark):
    docs = frame(
        spark,
        DOCUMENT_SIZES_SCHEMA,
        [(doc_id, "abc"[doc_id % 3], 10) for doc_id in range(300)],
    )
    weights_df = frame(
        spark, "source string, weight int", [("a", 3), ("b", 1), ("unknown", 9)]
    )
    first_df, second_df = (
        plan_mix(docs, weights_df, share=0.2, seed=seed) for seed in (1, 2)
    )
    assert values(first_df.groupBy("source").agg(F.sum("copies"))) == [
        ("a", 45),
        ("b", 15),
        ("c", 0),
    ]
    assert values(first_df) != values(second_df)


def test_plan_includes_every_edge_case_row(spark):
    plan_df = queries.with_mix_plan(
        with_conflicting_columns(documents(spark, make_edge_case_rows())).withColumn(
            "size", word_count()
        )
    )
    assert plan_df.count() == len(make_edge_case_rows())
    assert_meets_targets(plan_df)


def test_null_size_and_empty_input_produce_no_copies(spark):
    assert values(
        queries.with_mix_plan(frame(spark, DOCUMENT_SIZES_SCHEMA, [(1, "a", None)])),
        "target",
        "copies",
    ) == [(0, 0)]
    assert queries.with_mix_plan(frame(spark, DOCUMENT_SIZES_SCHEMA, [])).isEmpty()
