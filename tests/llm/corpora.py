"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlemill.llm.corpus import WORD_PATTERN
from tests.support import frame, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use themselves, including case variants, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "place",
        "variant",
        "line",
        "fingerprint",
        "identity",
        "first",
        "root",
        "count",
        "rank",
        "number",
    ),
    *(
        "Score",
        "kept",
        "copy",
        "copies",
        "target",
        "host",
        "piece",
        "offset",
        "part",
        "n_lines",
        "_salt",
        "_key",
    ),
    "a.b",
)


def tokenize_words(text):
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return frame(spark, DOCUMENTS_SCHEMA, full_rows).repartition(partitions)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    long_text = "\n".join(generate_text(seed, 40) for seed in range(1500))
    return [
        (1, generate_text(-1, 60), "en", "web"),
        (1, generate_text(-1, 60), "en", "web"),
        (2, None, None, None),
        (3, "", "en", "web"),
        (4, " \t\n\n ", "de", ""),
        (5, long_text, "en", "books"),
        (6, "größer 東京 🙂 " * 30, "de", None),
        (6, generate_text("six", 50), None, "web"),
        (None, generate_text("none", 45), "en", "web"),
        (None, generate_text("six", 50), "en", "books"),
        (-7, "x", "en", "web"),
        (8, "a" * 30_000, "en", "web"),
    ]


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def get_ordered_distinct_documents(spark, rows):
    """Return distinct ``(doc_id, text)`` pairs ordered by ID (nulls last), with the text hash as a tiebreaker."""
    hashed_rows = (
        documents(spark, rows)
        .select("doc_id", "text", F.shiftleft(F.xxhash64("text"), 1))
        .distinct()
        .collect()
    )
    return [
        row[:2]
        for row in sorted(hashed_rows, key=lambda row: (row[0] is None, row[0], row[2]))
    ]


def stored_rows(data_dir, table_name="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
