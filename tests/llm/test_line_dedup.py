import random
from fractions import Fraction

import pytest

from candlemill.llm import queries
from candlemill.llm.line_dedup import remove_similar_lines
from candlemill.operators import skew
from tests.llm.corpora import (
    documents,
    get_ordered_distinct_documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, values


def reference_line_dedup(ordered_docs, threshold=0.8):
    """Map each ``(doc_id, text)`` pair to its deduplicated text, original line count and removed line count."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = set(), {}
    for doc_id, text in ordered_docs:
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(tokenize_words(line))
            if not words or all(
                len(words & other) * (denominator + numerator)
                < (len(words) + len(other)) * numerator
                for other in seen
            ):
                retained_lines.append(line)
            seen.add(words)
        results[doc_id, text] = (
            None if text is None else "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


def assert_equals_brute_force(spark, rows, deduped_df, threshold=0.8):
    expected = reference_line_dedup(
        get_ordered_distinct_documents(spark, [row[:2] for row in rows]), threshold
    )
    actual_df = deduped_df.select("doc_id", "text", "n_lines", "n_removed")
    assert_same_rows(actual_df, [(row[0], *expected[row[:2]]) for row in rows])


def generate_near_duplicates(seed, n_lines, base_lines, max_edit_ratio):
    """Generate documents in which each line is a base line with a fraction of its words randomly edited."""
    rng = random.Random(seed)

    def generate_variant():
        words = rng.choice(base_lines).split()
        for _ in range(rng.randint(0, int(max_edit_ratio * len(words)) + 1)):
            index = rng.randrange(len(words) + 1)
            words[index : index + rng.randint(0, 1)] = generate_text(
                rng.random(), rng.randint(0, 1), 400
            ).split()
        return " ".join(words)

    return [
        (doc_id, "\n".join(generate_variant() for _ in range(4)))
        for doc_id in rng.sample(range(10_000), n_lines // 4)
    ]


def test_stored_documents_match_brute_force(spark, small_dir):
    assert_equals_brute_force(
        spark, stored_rows(small_dir), queries.deduplicated_lines(spark, small_dir)
    )


def test_threshold_is_inclusive_and_removed_lines_are_still_compared(spark):
    rows = [(1, "a b c d\n\nd c b a a"), (2, "a b c d e\n\na b c d e f\nA b c d")]
    assert values(remove_similar_lines(documents(spark, rows)), "text") == [
        "\nA b c d",
        "a b c d\n",
    ]


@pytest.mark.parametrize(
    ("threshold", "options", "broadcast_bytes"),
    [
        (0.8, {}, skew.MAX_BROADCAST_BYTES),
        (0.8, {"tile_rows": 9, "counter_bits": 8}, -1),
        (0.45, {}, skew.MAX_BROADCAST_BYTES),
    ],
)
def test_lines_near_threshold_match_brute_force(
    spark, monkeypatch, threshold, options, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    base_lines = [
        generate_text(seed, size, 3000)
        for seed, size in enumerate([1, 3, 5, 9, 20, 41, 44, 86, 170, 900] * 6)
    ]
    rows = generate_near_duplicates(1, 600, base_lines, 2 * (1 - threshold))
    deduped_df = remove_similar_lines(documents(spark, rows), threshold, **options)
    assert_equals_brute_force(spark, rows, deduped_df, threshold)


def test_large_near_duplicate_group_matches_brute_force(spark):
    rows = generate_near_duplicates(2, 2400, [generate_text(0, 30)], 0.4)
    assert_equals_brute_force(
        spark, rows, remove_similar_lines(documents(spark, rows), tile_rows=700)
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text("long", 60_000, 10**6)
    rows = [*make_edge_case_rows(), (30, long_text), (31, f"{long_text} and more")]
    deduped_df = remove_similar_lines(with_conflicting_columns(documents(spark, rows)))
    assert_equals_brute_force(spark, rows, deduped_df)
    assert set(values(deduped_df, "line")) == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()
