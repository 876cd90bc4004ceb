from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries, queries_sql
from candlemill.llm.exact_dedup import (
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from candlemill.llm.quotient_filter import QuotientFilter
from candlemill.operators import skew
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_matches_sql, frame, values

# Values near either end of the range share quotients, shifting runs out of their canonical slots and past the last slot.
FINGERPRINTS = st.one_of(
    st.integers(0, 2**64 - 1), st.integers(0, 9), st.integers(2**64 - 9, 2**64 - 1)
)


@settings(deadline=None)
@given(
    st.lists(st.lists(FINGERPRINTS, min_size=1, max_size=60), min_size=1, max_size=5)
)
def test_quotient_filter_merge_is_lossless(partitions):
    serialized = (
        QuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        for partition in partitions
    )
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized)
    ).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_finds_only_duplicate_fingerprints(spark):
    fingerprints_df = frame(
        spark,
        "fingerprint long",
        [(value,) for value in [*range(-500, 500), -500, 3, 3]],
    ).repartition(7)
    assert values(find_duplicate_fingerprints(fingerprints_df), "fingerprint") == [
        -500,
        3,
    ]


def test_exact_duplicates_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, queries_sql.EXACT_COPIES
    )


@pytest.mark.parametrize(
    ("bits", "broadcast_bytes"), [(2, skew.MAX_BROADCAST_BYTES), (64, -1)]
)
def test_dedup_is_byte_exact_with_hash_collisions_and_skew(
    spark, monkeypatch, bits, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = ["hot" if i % 3 else f"text {i % 500}" for i in range(1800)]
    texts += ["Hot", "hot ", "é", "e\N{COMBINING ACUTE ACCENT}"]
    group_sizes = Counter(texts)
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    marked_df = mark_exact_duplicates(
        documents(spark, list(enumerate(texts))), fingerprint_bits=bits
    )
    expected = [
        (doc_id, max_ids[text], group_sizes[text], doc_id == max_ids[text])
        for doc_id, text in enumerate(texts)
    ]
    assert values(marked_df, "doc_id", "keep_id", "group_size", "kept") == expected


def test_keeps_one_row_per_text_for_edge_cases(spark):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert values(marked_df.filter("group_size > 1"), "doc_id", "keep_id", "kept") == [
        (None, 6, False),
        (1, 1, False),
        (1, 1, True),
        (2, 3, False),
        (3, 3, True),
        (6, 6, True),
    ]
    assert values(marked_df.filter("group_size = 1 AND kept"), "doc_id") == [
        None,
        -7,
        4,
        5,
        6,
        8,
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
