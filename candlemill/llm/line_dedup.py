"""Near-duplicate line removal using an exact set-similarity join.

Prefix filtering pairs lines only on their rarest words. Length, positional and bitmap filters then prune pairs that
cannot reach the threshold, and the remaining candidates are verified by computing the Jaccard similarity of their words.

One earlier match is enough to remove a line, so each line is first verified against only its best candidate. This
resolves a cluster of near-duplicates with one pair per line. Unresolved lines are then verified against all candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import let
from candlemill.llm.corpus import (
    TEXT_KEY,
    WHITE_SPACE,
    WORD_PATTERN,
    with_text_key,
    checkpoint,
    checkpoint_compacted,
    unwrap,
)
from candlemill.llm.line_filters import EARLIER_LINE_KEY, POSTING_COLUMNS
from candlemill.llm.line_postings import Postings
from candlemill.llm.line_sets import LINE_KEY, distinct_line_sets
from candlemill.operators.ranking import get_top_n_per_group
from candlemill.operators.skew import broadcast_if_small, salted_join


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = 21,
    tile_rows: int = 2048,
) -> DataFrame:
    """Remove near-duplicate lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_removed``.

    Texts are split on line feeds. A line is removed if its word set has a Jaccard similarity of at least ``threshold``
    with any earlier input line, even one that is itself removed. Lines are ordered by ``doc_id`` (nulls last), then by
    line number. Matching is sensitive to case and punctuation, and blank lines are always kept.

    A null text stays null and has zero lines. Rows with the same id and text count as one document and get identical
    results; different texts with the same id are ordered by hash. Existing columns with the output names are replaced,
    and empty input gives empty output. ``counter_bits`` sizes the broadcast word counts, and ``tile_rows`` controls the
    number of postings per word in a task; neither changes the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    keyed_docs = with_text_key(docs)
    texts = keyed_docs.drop("row").filter(F.isnotnull("text"))
    lines = distinct_line_sets(texts, exact_threshold, counter_bits)
    matched = _find_similar_lines(
        texts, Postings(lines, counter_bits, tile_rows), exact_threshold
    )
    match_flags = lines.selectExpr(*LINE_KEY, "false AS matched").union(
        matched.selectExpr(*LINE_KEY, "true")
    )
    unmatched = F.expr(
        "array_except(collect_list(line), collect_list(line) FILTER (WHERE matched)) AS staying"
    )
    retained_lines = (
        match_flags.repartition(*TEXT_KEY).groupBy(*TEXT_KEY).agg(unmatched)
    )

    def rebuild_text(text_lines: Column) -> Column:
        blank_indices = F.transform(
            text_lines,
            lambda line, i: F.when(F.ltrim(line, F.lit(WHITE_SPACE)) == "", i),
        )
        retained_indices = F.sort_array(
            F.concat(
                F.array_compact(blank_indices),
                F.coalesce("staying", F.array().cast("array<int>")),
            )
        )
        return let(
            retained_indices,
            lambda indices: F.struct(
                F.array_join(F.transform(indices, lambda i: text_lines[i]), "\n").alias(
                    "text"
                ),
                F.zeroifnull(F.array_size(text_lines)).cast("long").alias("n_lines"),
                F.zeroifnull(F.array_size(text_lines) - F.array_size(indices))
                .cast("long")
                .alias("n_removed"),
            ),
        )

    output_columns = F.inline(F.array(let(F.split("text", "\n"), rebuild_text)))
    cleaned = keyed_docs.join(retained_lines, list(TEXT_KEY), "left").select(
        "row", output_columns
    )
    return unwrap(
        cleaned,
        text=F.col("text"),
        n_lines=F.col("n_lines"),
        n_removed=F.col("n_removed"),
    )


def _find_similar_lines(
    texts: DataFrame, postings: Postings, threshold: Fraction
) -> DataFrame:
    """Return the keys of lines that are near-duplicates of an earlier line."""
    candidates = checkpoint_compacted(postings.likeliest_partners(threshold))
    pairs = get_top_n_per_group(
        candidates.filter(F.isnotnull("earlier_line")),
        LINE_KEY,
        ["distance", *EARLIER_LINE_KEY],
        1,
    )
    matched = _verify_candidate_pairs(texts, pairs, threshold)
    unresolved = checkpoint(
        candidates.select(*POSTING_COLUMNS).join(matched, list(LINE_KEY), "left_anti")
    )
    if unresolved.isEmpty():
        return matched
    return matched.union(
        _verify_candidate_pairs(
            texts, postings.all_partners(unresolved, threshold).distinct(), threshold
        )
    )


def _verify_candidate_pairs(
    texts: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the key of the later line in each pair whose Jaccard similarity is at least ``threshold``."""
    pairs = checkpoint(pairs.select(*LINE_KEY, *EARLIER_LINE_KEY))
    if pairs.isEmpty():
        return pairs.select(*LINE_KEY)
    line_keys = pairs.select(*LINE_KEY).union(pairs.select(*EARLIER_LINE_KEY))
    required_lines = broadcast_if_small(
        line_keys.groupBy(*TEXT_KEY).agg(F.collect_set("line").alias("wanted"))
    )

    def select_lines(text_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda i: F.struct(i.alias("line"), text_lines[i].alias("words"))
        )

    lines = texts.join(required_lines, list(TEXT_KEY)).select(
        *TEXT_KEY, F.inline(let(F.split("text", "\n"), select_lines))
    )
    lines = checkpoint(lines.distinct())
    pairs = salted_join(
        pairs,
        lines.toDF(*EARLIER_LINE_KEY, "earlier_words"),
        EARLIER_LINE_KEY,
        LINE_KEY,
    )
    text_pairs = salted_join(
        pairs, lines, LINE_KEY, EARLIER_LINE_KEY, counted_on=line_keys
    )

    words, earlier_words = (
        F.array_distinct(F.regexp_extract_all(name, F.lit(WORD_PATTERN), 0))
        for name in ("words", "earlier_words")
    )

    def meets_threshold(sets: Column) -> Column:
        overlap = F.size(F.array_intersect(sets[0], sets[1])).cast("long")
        return (
            overlap * threshold.denominator
            >= (F.size(sets[0]) + F.size(sets[1]) - overlap) * threshold.numerator
        )

    return checkpoint_compacted(
        text_pairs.filter(let(F.array(words, earlier_words), meets_threshold)).select(
            *LINE_KEY
        )
    )
