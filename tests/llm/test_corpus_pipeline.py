from collections import Counter

import pytest

import corpus_pipeline
from candlemill.llm.corpus import checkpoint_as_parquet
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import group_and_validate_sequences
from tests.llm.test_simhash import reference_groups
from tests.support import values


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    stage_dfs = [spark.read.parquet(f"{small_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_as_parquet(stage(spark, stage_dfs[-1], small_dir), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, identified, line_deduped, doc_deduped, mixed = map(values, stage_dfs[:-1])

    assert set(identified) <= set(raw) and len(identified) > 0.95 * len(raw)
    expected_by_doc = reference_line_dedup([row[:2] for row in identified])
    assert line_deduped == [
        (row[0], text := expected_by_doc[row[:2]][0], *row[2:4], len(text))
        for row in identified
    ]
    canonical_ids = {group_id for *_, group_id in reference_groups(line_deduped)}
    assert doc_deduped == [
        row for row in line_deduped if row[0] in canonical_ids
    ] and len(doc_deduped) < len(line_deduped)
    assert set(mixed) < set(doc_deduped) and 1 < max(Counter(mixed).values()) <= 3

    chunks = stage_dfs[-1].collect()
    group_and_validate_sequences(chunks)
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == [
        row[0] for row in mixed
    ]
    assert values(corpus_pipeline.run(spark, small_dir)) == values(stage_dfs[-1])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, stage):
    result_df = stage(
        spark,
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        small_dir,
    )
    assert (
        set()
        < set(values(result_df, "doc_id"))
        <= {row[0] for row in make_edge_case_rows()}
    )
    empty_df = stage(spark, documents(spark, []), small_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
