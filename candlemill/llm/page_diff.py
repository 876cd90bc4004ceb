"""Extract main text by diffing each page against the page with the nearest URL.

Pages with neighbouring paths on the same host share a template. Their lines are aligned by longest common subsequence,
and the shared lines are removed. Diffing misses boilerplate that varies between pages, such as ads and comments, and
would misclassify a paragraph quoted by two articles as template. Explicit markup therefore takes precedence, both for
keeping and for removing a line, and the diff classifies the remaining lines.
"""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import checkpoint, checkpoint_as_parquet, sanitize_text
from candlemill.llm.html_lines import ContentZone, extract_text_lines
from candlemill.operators.ranking import add_row_numbers
from candlemill.operators.skew import broadcast_if_small, salted_join

_URL_PATTERN = (
    r"(?i)^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)


def extract_main_text(pages: DataFrame, max_shared: float = 0.9) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, with one block per line.

    ``n_shared_lines`` counts the lines aligned with the neighbouring page, and ``n_template_lines`` counts how many of
    those were removed as template. The rest are kept because the markup identifies them as article text.

    Paths are compared without query, fragment or trailing slash, so a page is never paired with another fetch of
    itself. A neighbour that shares over ``max_shared`` of a page's characters, including its longest line, is treated
    as a duplicate, and the neighbour on the other side is used instead.

    A page with no neighbour, such as one with a null ``url``, is classified by markup only. Null ``html`` yields empty
    text. Duplicate rows get identical results, other columns are ignored, and empty input gives empty output.
    """

    @F.pandas_udf("lines array<string>, zones array<tinyint>")
    def parse_html(documents: pd.Series) -> pd.DataFrame:
        extracted = [extract_text_lines(html) for html in documents]
        lines, zones = (
            [[line[field] for line in page] for page in extracted] for field in (0, 1)
        )
        return pd.DataFrame({"lines": lines, "zones": zones})

    parsed = pages.select(
        "page_id", "url", parse_html(sanitize_text("html")).alias("parsed")
    ).select("page_id", "url", "parsed.*")
    outline = F.struct(
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("lengths"),
    )
    parsed = checkpoint_as_parquet(
        parsed.withColumns(
            {"page": F.monotonically_increasing_id(), "outline": outline}
        ),
        "pages",
    )
    diffed = parsed.join(
        broadcast_if_small(_find_shared_lines(parsed, max_shared)), "page", "left"
    )

    shared_indices = F.coalesce("shared", F.array().cast("array<int>"))
    template_indices = F.filter(
        shared_indices, lambda index: F.col("zones")[index] != ContentZone.ARTICLE.value
    )
    content_indices = F.array_compact(
        F.transform(
            "zones",
            lambda zone, index: F.when(zone != ContentZone.FURNITURE.value, index),
        )
    )
    main_lines = F.transform(
        F.array_except(content_indices, template_indices),
        lambda index: F.col("lines")[index],
    )
    return diffed.select(
        "page_id",
        "url",
        F.array_join(main_lines, "\n").alias("text"),
        F.size(shared_indices).cast("long").alias("n_shared_lines"),
        F.size(template_indices).cast("long").alias("n_template_lines"),
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence with ``right``."""
    common = set(left) & set(right)
    positions = [position for position, value in enumerate(left) if value in common]
    aligned = _hirschberg_align(
        [left[position] for position in positions],
        [value for value in right if value in common],
    )
    return [positions[index] for index in aligned]


def _find_shared_lines(parsed: DataFrame, max_shared: float) -> DataFrame:
    """Return the positions of the lines each ``page`` shares with its neighbour, omitting pages that share none."""

    @F.pandas_udf("array<int>")
    def align(
        paths: pd.Series, outlines: pd.DataFrame, neighbours: pd.Series
    ) -> pd.Series:
        pages = zip(paths, outlines["hashes"], outlines["lengths"], neighbours)
        return pd.Series(
            [_match_nearest_neighbour(*page, max_shared) for page in pages],
            dtype=object,
        )

    host, path = (
        F.regexp_extract(sanitize_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    keyed_pages = parsed.select(
        "page",
        "outline",
        F.lower(host).alias("host"),
        F.rtrim(path, F.lit("/")).alias("path"),
    )
    keyed_pages = keyed_pages.where("host != '' AND size(outline.hashes) > 0")
    paired = salted_join(
        keyed_pages,
        checkpoint(_find_neighbour_pages(keyed_pages)),
        ["host", "path"],
        ["page"],
    )
    # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it twice per page.
    shared_lines = paired.select(
        "page",
        align.asNondeterministic()("path", "outline", "neighbours").alias("shared"),
    )
    return shared_lines.where("size(shared) > 0")


def _find_neighbour_pages(keyed_pages: DataFrame) -> DataFrame:
    """Find each path's previous and next paths on the same host, with the line hashes of one page for each.

    Paths are numbered with a range-partitioned sort, so a very large host is spread across many tasks.
    """
    paths = keyed_pages.groupBy("host", "path").agg(
        F.min("outline.hashes").alias("hashes")
    )
    paths = add_row_numbers(paths, ["host", "path"], "number")
    adjacent_number = F.explode(F.array(F.col("number") - 1, F.col("number") + 1))
    neighbours = paths.select(
        "host",
        adjacent_number.alias("number"),
        F.struct("path", "hashes").alias("neighbour"),
    )
    neighbours = neighbours.groupBy("host", "number").agg(
        F.sort_array(F.collect_list("neighbour")).alias("neighbours")
    )
    return paths.join(neighbours, ["host", "number"]).select(
        "host", "path", "neighbours"
    )


def _match_nearest_neighbour(
    path: str, hashes, lengths, neighbours, max_shared: float
) -> list[int]:
    for neighbour in sorted(
        neighbours, key=lambda other: -len(commonprefix([path, other["path"]]))
    ):
        shared_indices = longest_common_subsequence(
            hashes.tolist(), neighbour["hashes"].tolist()
        )
        if (
            lengths[shared_indices].sum() <= max_shared * lengths.sum()
            or lengths[shared_indices].max() < lengths.max()
        ):
            return shared_indices
    return []


def _hirschberg_align(left: list[int], right: list[int]) -> list[int]:
    """Align with Hirschberg's algorithm: halve ``left``, find the optimal split point in ``right``, and recurse."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [index for index, value in enumerate(left) if value in right]
    mid = len(left) // 2
    split = int(
        (
            _lcs_prefix_lengths(left[:mid], right)
            + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    suffix_indices = longest_common_subsequence(left[mid:], right[split:])
    return longest_common_subsequence(left[:mid], right[:split]) + [
        mid + index for index in suffix_indices
    ]


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    values = np.array(right)
    scores = np.zeros(len(right) + 1, np.int32)
    for value in left:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + (values == value))
        )
    return scores
