import pytest
from pyspark.sql import functions as F

from candlemill.llm import language_id, queries
from candlemill.llm.language_id import identify_language, train_dictionaries
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import values

# Synthetic test sentences.
ENGLISH = (
    "the weather was fine and the children walked through the garden with their mother"
)
GERMAN = "das wetter war schön und die kinder gingen mit ihrer mutter durch den großen garten"


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(
        documents(spark, [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, ENGLISH, "en")])
    )


def predict_languages(spark, dictionaries, *texts):
    predictions_df = identify_language(
        documents(spark, list(enumerate(texts))), dictionaries
    )
    return [
        row[1:] for row in values(predictions_df, "doc_id", "lang_pred", "rejected")
    ]


def test_classifies_held_out_documents_accurately(spark, data_dir):
    labels = {row[0]: row[2] for row in stored_rows(data_dir)}
    predictions = queries.document_languages(spark, data_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in predictions) <= 0.03 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    relabeled_df = docs.withColumn(
        "lang", F.when(queries.is_held_out(), "xx").otherwise(F.col("lang"))
    )
    expected, actual = (
        values(queries.with_predicted_language(df).drop("lang"))
        for df in (docs, relabeled_df)
    )
    assert actual == expected


def test_rejects_low_margin_predictions(spark, dictionaries):
    predictions = predict_languages(
        spark, dictionaries, ENGLISH.upper(), GERMAN, "zzq xkcd qqq"
    )
    assert predictions == [("en", False), ("de", False), ("en", True)]


def test_prediction_uses_full_text(spark, dictionaries):
    assert predict_languages(
        spark, dictionaries, f"{ENGLISH} " * 300 + f"{GERMAN} " * 900
    ) == [("de", False)]


def test_text_without_letters_is_undetermined(spark, dictionaries):
    assert (
        predict_languages(spark, dictionaries, None, "", "12 + 3 🙂")
        == [("und", True)] * 3
    )


def test_single_language_is_scored_against_no_dictionary_baseline(spark, dictionaries):
    assert predict_languages(spark, {"de": dictionaries["de"]}, GERMAN, "zzq xkcd") == [
        ("de", False),
        ("de", True),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = train_dictionaries(docs, excerpts=3, excerpt_chars=50)
    assert model == train_dictionaries(
        docs.repartition(5), excerpts=3, excerpt_chars=50
    )
    assert all(len(content.decode()) <= 3 * 51 + 2 for content in model.values())


def test_raises_when_model_exceeds_size_limit(spark):
    with pytest.raises(ValueError, match="allow 1 languages"):
        train_dictionaries(
            documents(spark, make_edge_case_rows()),
            excerpts=1,
            excerpt_chars=language_id.MAX_MODEL_BYTES // 4,
        )


def test_returns_prediction_for_every_edge_case_row(spark):
    predictions_df = queries.with_predicted_language(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert (
        predictions_df.columns[-3:] == ["lang_pred", "score", "rejected"]
        and "Score" not in predictions_df.columns
    )
    predictions = predictions_df.collect()
    assert len(predictions) == len(make_edge_case_rows()) and {
        row["a.b"] for row in predictions
    } == {"extra"}
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {2, 3, 4}


def test_language_is_undetermined_without_training_labels(spark):
    assert train_dictionaries(documents(spark, [])) == {}
    assert predict_languages(spark, {}, ENGLISH) == [("und", True)]
    assert predict_languages(spark, {}) == []
