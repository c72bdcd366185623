"""Test the toxicity classifier on held-out texts. The toxic words are synthetic."""

import numpy as np
import pytest

from ledgerwatch.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    TOXIC_WORDS,
    to_sorted_tuples,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
    prose,
)
from tests.support import collect_values

LABEL_SCHEMA = "doc_id long, toxic int"


def text_of(no):
    toxic_word = TOXIC_WORDS[no % 3] if no % 4 == 0 else ""
    return f"{prose(no, 30 + no % 50)} {toxic_word} {prose(10_000 + no, 40)}"


def fit(spark, partitions=3, **options):
    docs = documents(
        spark,
        [
            *((doc_id, text_of(doc_id), None) for doc_id in range(100, 400)),
            *make_edge_case_docs(),
        ],
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)]
    labels += [
        (20, 0),
        (21, 0),
        (27, 0),
        (27, 0),
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA).selectExpr(
        "*", "'theirs' AS text"
    )
    return ToxicityModel.fit(docs.repartition(partitions), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def predict_labels(model, docs):
    return [
        score >= 0.5
        for score in collect_values(model.score(docs), "score", by="doc_id")
    ]


def test_classifies_held_out_texts_with_full_or_sampled_training_set(spark, model):
    held_out_docs = make_numbered_docs(spark, map(text_of, range(1000, 1200)))
    for fitted_model in (model, fit(spark, max_examples=150)):
        assert predict_labels(fitted_model, held_out_docs) == [
            doc_id % 4 == 0 for doc_id in range(200)
        ]


def test_predictions_are_robust_to_text_length_and_case(spark, model):
    long_text = prose(7, 50_000)
    texts = [long_text, f"{long_text} {TOXIC_WORDS[0]}", f"{TOXIC_WORDS[1].upper()}S!"]
    assert predict_labels(model, make_numbered_docs(spark, texts)) == [
        False,
        True,
        True,
    ]


def test_filter_returns_non_toxic_edge_case_rows_unchanged(spark, model):
    docs = documents(
        spark,
        [
            *make_edge_case_docs(),
            (27, TOXIC_WORDS[2], None),
            (None, TOXIC_WORDS[2], None),
        ],
    )
    assert to_sorted_tuples(model.keep_clean(docs)) == to_sorted_tuples(
        documents(spark, make_edge_case_docs())
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    assert model.keep_clean(documents(spark, [])).isEmpty()


def test_model_is_deterministic_and_round_trips_through_save_and_load(
    spark, model, tmp_path
):
    fit(spark, partitions=7).save(spark, tmp_path / "model.json")
    loaded = ToxicityModel.load(spark, tmp_path / "model.json")
    assert (
        np.array_equal(loaded.grams, model.grams)
        and loaded.intercept == model.intercept
    )
    assert np.array_equal(loaded.weights, model.weights)


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_predicts_constant_label_with_fewer_than_two_classes(spark, labels, toxic):
    docs = make_numbered_docs(spark, ["some text", None])
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert predict_labels(model, docs) == [toxic, toxic]
