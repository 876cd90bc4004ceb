import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.quality_rules import (
    fit_beta_prior,
    quality_signals,
    evaluate_quality,
)
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, frame, values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_rules(doc_id, text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_stored_documents_match_brute_force_and_passing_rows_are_kept(spark, data_dir):
    quality_df = queries.document_quality(spark, data_dir)
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS),
        [reference_quality_rules(*row[:2]) for row in stored_rows(data_dir)],
    )
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_edge_case_and_repetitive_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_text(doc_id, doc_id - 100, 2))
            for doc_id in range(100, 160)
        ),
    ]
    rows += [
        (200, "a\u00a0b <#>\na\u00a0b <#>\n \n \na\u00a0b <#>\r"),
        (201, "ab c d e f a bc d e f"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        evaluate_quality(docs).select(*BASE_COLUMNS),
        [reference_quality_rules(*row[:2]) for row in rows],
    )
    assert_no_python_udfs(docs.select(quality_signals(F.col("text"))))


def test_rejects_high_failure_rate_host_unless_sample_is_small(spark):
    host_counts = {f"fine{i}": (60, i) for i in range(30)} | {
        "spam": (100, 90),
        "tiny": (3, 2),
        None: (9, 8),
    }
    rows = [
        (
            doc_id,
            "too short" if doc_id < n_failed else generate_text(doc_id, 20),
            "en",
            host,
        )
        for host, (n_docs, n_failed) in host_counts.items()
        for doc_id in range(n_docs)
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    retained_counts = dict(values(quality_df.groupBy("host").agg(F.count_if("kept"))))
    assert retained_counts == {
        host: n_docs - n_failed for host, (n_docs, n_failed) in host_counts.items()
    } | {"spam": 0}
    failure_rates = dict(
        values(quality_df.select("host", "host_failure_rate").distinct())
    )
    assert (
        failure_rates[None] is None
        and failure_rates["tiny"] < 0.5
        and 0.8 < failure_rates["spam"] < 0.9
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(7)
    doc_counts = rng.integers(5, 200, 20_000)
    host_counts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_beta_prior(
        frame(spark, "n_docs long, n_failed long", host_counts)
    ) == pytest.approx((2, 8), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
