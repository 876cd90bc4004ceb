"""Encoders: functions that add an ``embedding`` of a text column to a DataFrame.

Text without a letter or digit gets a null embedding.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.schemas import VECTOR

Encoder = Callable[[DataFrame, str], DataFrame]

DEFAULT_DIMENSION = 384

# Matches a decimal number, or a word including its combining marks.
_TOKEN_PATTERN = r"\d+\.\d+|[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"


def distinct_words(text_col: str) -> Column:
    """Tokenize a text column into distinct lowercase words and numbers."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
        )
    )


def hashing_encoder(dimension: int = DEFAULT_DIMENSION) -> Encoder:
    """Create an offline encoder that hashes a text's distinct tokens into an L2-normalized vector.

    Similarity is lexical: texts are close if they share words, regardless of meaning.
    """

    def encode(df: DataFrame, text_col: str) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="_tokens", outputCol="_hashed", numFeatures=dimension, binary=True
        )
        normalizer = Normalizer(inputCol="_hashed", outputCol="_scaled")
        encoded = normalizer.transform(
            hashing_tf.transform(df.withColumn("_tokens", distinct_words(text_col)))
        )
        embedding = F.when(
            F.size("_tokens") > 0, vector_to_array(F.col("_scaled"), "float32")
        )
        return encoded.select(*df.columns, embedding.cast(VECTOR).alias("embedding"))

    return encode


def sentence_encoder(
    load_model: Callable[[], Callable[[Sequence[str]], np.ndarray]],
) -> Encoder:
    """Wrap a custom model as an encoder. ``load_model`` runs once per task and returns a batch embedding function."""

    def encode(df: DataFrame, text_col: str) -> DataFrame:
        @F.pandas_udf(VECTOR)
        def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for texts in batches:
                non_null_texts = texts.dropna().tolist()
                vectors = iter(
                    np.asarray(model(non_null_texts), np.float32)
                    if non_null_texts
                    else ()
                )
                yield pd.Series(
                    [None if is_null else next(vectors) for is_null in texts.isna()],
                    dtype=object,
                )

        return df.withColumn(
            "embedding",
            embed(F.when(F.col(text_col).rlike(_TOKEN_PATTERN), F.col(text_col))),
        )

    return encode
