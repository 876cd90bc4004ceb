"""Document-level and host-level quality filters, using only DataFrame functions.

If most of a host's documents fail, its other documents are flagged too. Each host's failure rate is shrunk towards the
mean with a beta prior fitted to all hosts, so that a small host is not rejected over a few bad documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import let
from candlemill.llm.corpus import (
    WORD_PATTERN,
    checkpoint,
    checkpoint_compacted,
    sanitize_text,
)
from candlemill.operators.skew import LookupTable

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, :func:`quality_signals`, and document and host failure flags.

    ``base_failed`` means fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated n-grams.
    ``host_failed`` means the smoothed ``host_failure_rate`` exceeds the maximum. A row is ``kept`` if neither holds.
    ``host`` is a column or an expression, such as ``try_parse_url(url, 'HOST')``.

    Null text has no words. Rows with a null host get only the document-level checks and have no rate. Duplicate rows
    are each counted and get identical results. Other columns are ignored, and empty input gives empty output.
    """
    host = F.col(host) if isinstance(host, str) else host
    signals = docs.select(
        "doc_id",
        host.alias("host"),
        F.inline(F.array(quality_signals(sanitize_text()))),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    evaluated = checkpoint_compacted(
        signals.withColumn(
            "base_failed", (F.col("n_words") < min_words) | is_repetitive
        )
    )

    rates = LookupTable(
        host_failure_rates(evaluated).select("host", "host_failure_rate"), ["host"]
    )
    host_failed = F.coalesce(
        F.col("host_failure_rate") > max_host_failure_rate, F.lit(False)
    )
    return rates.join(evaluated, "left", ["doc_id"]).select(
        *evaluated.columns,
        "host_failure_rate",
        host_failed.alias("host_failed"),
        (~F.col("base_failed") & ~host_failed).alias("kept"),
    )


def quality_signals(text: Column, ngram_size: int = 5) -> Column:
    """Compute a struct of quality counts over an entire non-null text.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the lines that
    contain a word and duplicate an earlier line; and ``n_repeat_words``, the words covered by any repeated n-gram of
    ``ngram_size`` words.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_signals(words: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(words, ngram_size),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_signals)


def host_failure_rates(evaluated: DataFrame) -> DataFrame:
    """Compute ``n_docs``, ``n_failed`` and the posterior mean ``host_failure_rate`` for each non-null ``host``."""
    by_host = evaluated.filter(F.isnotnull("host")).groupBy("host")
    hosts = checkpoint(
        by_host.agg(
            F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    return hosts.withColumn(
        "host_failure_rate",
        (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta by the method of moments, from the variance in host rates beyond sampling variance.

    Hosts are weighted equally so that a very large one cannot dominate the prior. If sampling variance explains all
    the variation, the strongest prior is used.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_count = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    strength = (
        mean * (1 - mean) * (1 - mean_inverse_count) / excess_variance - 1
        if excess_variance > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        # Count each repeated n-gram only up to the start of the next one, so overlaps are not counted twice.
        def sum_span_lengths(starts: Column) -> Column:
            lengths = F.transform(
                starts,
                lambda start, index: F.least(
                    F.get(starts, index + 1) - start, F.lit(ngram_size)
                ),
            )
            return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

        return let(
            F.sort_array(F.filter(sorted_entries, is_duplicate)["start"]),
            sum_span_lengths,
        )

    def count_repeated_words(ngrams: Column) -> Column:
        # Sorting makes identical n-grams adjacent. The leading hash only speeds up comparisons.
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(
                F.hash(ngram), ngram.alias("window"), start.alias("start")
            ),
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats, let(F.sort_array(entries), count_covered_words)
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + offset - 1] for offset in range(ngram_size))
        ),
    )
    return F.when(
        F.size(words) > ngram_size, let(ngrams, count_repeated_words)
    ).otherwise(0)
