"""Compression-based language identification.

Each language is modelled by a raw-content zstandard dictionary: plain sample text that the compressor can reference.
A text is assigned the language whose dictionary compresses it best, and rejected if the runner-up is too close.
"""

from collections.abc import Iterator, Mapping
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import sanitize_text, unwrap, wrap
from candlemill.operators.ranking import get_top_n_per_group

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

# Chunks are compressed independently because, in a long text, matches within the text soon outweigh the dictionary.
_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4
_OVERSAMPLING = 4


def train_dictionaries(
    labelled_docs: DataFrame, excerpts: int = 512, excerpt_chars: int = 512
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered from most to least common language.

    Samples, by hash, at most ``excerpts`` distinct passages of ``excerpt_chars`` characters per language, each from the
    middle of a text. Rows with a null ``lang`` and passages without letters are ignored, and empty input gives no
    dictionaries. Raises ``ValueError`` if the model could exceed :data:`MAX_MODEL_BYTES`.
    """
    max_languages = MAX_MODEL_BYTES // (4 * excerpts * excerpt_chars)
    counts = labelled_docs.where(F.isnotnull("lang")).groupBy("lang").count()
    language_counts = dict(
        counts.orderBy(F.desc("count"), "lang").take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"Dictionaries of this size allow {max_languages} languages; take fewer or shorter excerpts"
        )
    if not language_counts:
        return {}

    start = F.greatest(F.lit(1), ((F.length("text") - excerpt_chars) / 2).cast("int"))
    passages = labelled_docs.select(
        "doc_id",
        "lang",
        F.substr(sanitize_text(), start, F.lit(excerpt_chars)).alias("excerpt"),
    )
    # Downsample first so that only a small multiple of the required passages is shuffled, even for common languages.
    uniform_hash = F.xxhash64("doc_id", "excerpt") / 2.0**64 + 0.5
    row_count = F.create_map(*map(F.lit, chain.from_iterable(language_counts.items())))[
        F.col("lang")
    ]
    candidates = passages.where(
        (uniform_hash * row_count <= _OVERSAMPLING * excerpts)
        & F.col("excerpt").rlike(r"\p{L}")
    )
    sample = get_top_n_per_group(
        candidates.drop("doc_id").distinct(),
        ["lang"],
        [F.xxhash64("excerpt"), "excerpt"],
        excerpts,
    )
    excerpts_by_language = {language: [] for language in language_counts}
    for row in sorted(sample.collect(), key=lambda row: row.rank):
        excerpts_by_language[row.lang].append(row.excerpt)
    return {
        language: _normalise(" ".join(texts))
        for language, texts in excerpts_by_language.items()
        if texts
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, based only on its full ``text``.

    ``score`` is the margin, from 0 to 1: the relative reduction in compressed size compared with the runner-up. With a
    single language, the runner-up is compression without a dictionary. A row with a margin below ``min_margin`` is
    marked as rejected but keeps its prediction. Ties are broken by dictionary order.

    If a text is null or has no letters, or there are no dictionaries, the row is labelled ``und`` with score 0 and
    rejected. Duplicate rows get identical results, and existing columns with these three names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.pandas_udf("language string, margin double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {
            language: _build_compressor(content)
            for language, content in model.value.items()
        }
        for texts in batches:
            yield pd.DataFrame(
                [_predict_language(text, compressors) for text in texts],
                columns=["language", "margin"],
            )

    language = F.col("verdict.language")
    margin = F.col("verdict.margin")
    rejected = (language == UNDETERMINED) | (margin < min_margin)
    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    predictions = wrap(docs, verdict=classify.asNondeterministic()(sanitize_text()))
    return unwrap(predictions, lang_pred=language, score=margin, rejected=rejected)


def _normalise(text: str) -> bytes:
    return b" %b " % b" ".join(text.lower().encode().split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = _normalise(text)
    chunks = [
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(map(len, map(compressor.compress, chunks)))

    sizes = {
        language: compressed_size(compressor)
        for language, compressor in compressors.items()
    }
    best_language = min(sizes, key=sizes.get)
    best_size = sizes.pop(best_language)
    runner_up_size = (
        min(sizes.values())
        if sizes
        else compressed_size(zstandard.ZstdCompressor(_COMPRESSION_LEVEL))
    )
    return best_language, max(0.0, 1 - best_size / runner_up_size)
