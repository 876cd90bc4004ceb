import hashlib
import random
import re
import string
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from candlemill.llm import queries
from candlemill.llm.batches import flatten_binary
from candlemill.llm.collection_bwt import StringCollection, build_bwts
from candlemill.llm.minimizers import find_minimizer_runs
from candlemill.llm.substring_dedup import (
    _may_have_duplicate_window,
    remove_repeated_substrings,
)
from tests.llm.corpora import (
    documents,
    get_ordered_distinct_documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values


def reference_substring_dedup(ordered_docs, window=100):
    """Map each (doc_id, text) pair to its retained bytes and removed (offset, length) spans."""
    seen, results = set(), {}
    for doc_id, text in ordered_docs:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results[doc_id, text] = (
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
            spans,
        )
    return results


def assert_equals_brute_force(spark, rows, docs_df=None, min_bytes=100, **options):
    expected = reference_substring_dedup(
        get_ordered_distinct_documents(spark, rows), min_bytes
    )
    actual = remove_repeated_substrings(
        docs_df or documents(spark, rows), min_bytes, **options
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.kept_bytes, [tuple(span) for span in row.spans])
            for row in actual
        ],
        [(row[0], *expected[row[:2]]) for row in rows],
    )


@settings(deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.lists(st.text("ab\0", min_size=1, max_size=40).map(str.encode), min_size=1),
        min_size=1,
        max_size=3,
    )
)
def test_bwt_matches_naive_suffix_sort(tmp_path, groups):
    collections = [StringCollection(pa.array(strings)) for strings in groups]
    transforms = list(build_bwts(collections, LocalFileSystem(), str(tmp_path)))
    assert not any(tmp_path.iterdir())
    for strings, collection, (bwt, lcp) in zip(groups, collections, transforms):
        suffixes = sorted(
            (text[pos:], -len(text), index, pos)
            for index, text in enumerate(strings)
            for pos in range(len(text) + 1)
        )
        assert bwt.tolist() == [
            strings[index][pos - 1] + 1 if pos else 0 for *_, index, pos in suffixes
        ]
        assert lcp.tolist() == [
            0,
            *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
        ]
        ranks = collection.suffix_ranks(bwt, 2)
        assert all(
            suffixes[ranks[index, pos]][2:] == (index, pos)
            for index in range(len(strings))
            for pos in (0, 1)
        )


def test_bwt_of_many_strings_matches_naive_suffix_sort(tmp_path):
    strings = [
        generate_text(n % 200, 40).encode()[n % 7 : 60 + n % 50] for n in range(600)
    ]
    [(bwt, lcp)] = build_bwts(
        [StringCollection(pa.array(strings))], LocalFileSystem(), str(tmp_path)
    )
    suffixes = sorted(
        (text[pos:], -len(text), index, pos)
        for index, text in enumerate(strings)
        for pos in range(len(text) + 1)
    )
    assert bwt.tolist() == [
        strings[index][pos - 1] + 1 if pos else 0 for *_, index, pos in suffixes
    ]
    assert lcp.tolist() == [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
    ]


@pytest.mark.parametrize("window", [8, 40, 100])
def test_runs_cover_each_window_once_and_equal_windows_share_a_minimizer(window):
    texts = [
        generate_text(1, 9000, 3).encode(),
        b"ab" * 400,
        b"z" * window,
        generate_text(1, 700, 3).encode()[5:],
    ]
    runs = find_minimizer_runs(*flatten_binary(pa.array(texts)), window)
    anchors = {}
    covered = []
    for text_index, run_start, window_count, anchor, _ in zip(
        *(column.tolist() for column in runs)
    ):
        for start in range(run_start, run_start + window_count):
            assert (
                anchors.setdefault(texts[text_index][start : start + window], anchor)
                == anchor
            )
            covered.append((text_index, start))
    assert covered == [
        (index, start)
        for index, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    assert runs.windows.max() < window


def test_prefilter_excludes_pieces_sharing_only_a_short_phrase():
    def generate_letters(seed, count):
        return "".join(
            random.Random(seed).choices(string.ascii_letters, k=count)
        ).encode()

    with_phrase = [
        generate_letters(seed, 50)
        + generate_letters("phrase", 40)
        + generate_letters(seed + 10, 50)
        for seed in (1, 2)
    ]
    with_passage = [
        generate_letters(seed, 10 * seed)
        + generate_letters("passage", 100)
        + generate_letters(seed + 10, 5)
        for seed in (3, 4)
    ]
    pieces = pa.record_batch(
        {"anchor": [1, 1, 2, 2, 3], "piece": [*with_phrase, *with_passage, b"abc" * 35]}
    )
    assert _may_have_duplicate_window(pieces, 100).tolist() == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_digests_match_brute_force(spark, data_dir):
    reference_results = reference_substring_dedup(
        sorted(row[:2] for row in stored_rows(data_dir))
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in reference_results.items()
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_match_requires_min_bytes_within_one_document(spark):
    passage = generate_text(1, 60)[:100]
    rows = [
        (1, passage[:50]),
        (2, passage[50:]),
        (3, f"<{passage}>"),
        (4, f"({passage[:99]})"),
        (5, f"[{passage}]"),
    ]
    assert values(
        remove_repeated_substrings(documents(spark, rows)), "doc_id", "text"
    ) == [*rows[:4], (5, "[]")]


@pytest.mark.parametrize(
    ("min_bytes", "pieces_per_key"), [(100, 5), (12, 1 << 15), (300, 1 << 15)]
)
def test_shared_and_periodic_passages_match_brute_force(
    spark, min_bytes, pieces_per_key
):
    rng = random.Random(min_bytes)
    passages = [generate_text(1, 90), generate_text(2, 25), "ab" * 170, "é" * 75]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(passages)[rng.randrange(30) :]
                + generate_text(rng.random(), 3)
                for _ in range(3)
            ),
        )
        for doc_id in range(80)
    ]
    assert_equals_brute_force(
        spark, rows, min_bytes=min_bytes, pieces_per_key=pieces_per_key
    )


@pytest.mark.parametrize("min_bytes", [12, 100])
def test_detects_repeat_within_single_piece(spark, min_bytes):
    # Each text has a distinct short period and ends just before or after its first repeated window.
    rng, rows = random.Random(min_bytes), []
    for period in range(1, min_bytes):
        pattern = "".join(rng.choices(string.ascii_letters, k=period))
        text = (pattern * 2 * min_bytes)[: min_bytes + period + rng.randint(-1, 2)]
        rows += [(period, text), (1000 + period, text)]
    assert_equals_brute_force(spark, rows, min_bytes=min_bytes)


def test_edge_cases_match_brute_force(spark):
    assert_equals_brute_force(
        spark,
        make_edge_case_rows(),
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
