import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, random_text
from tests.support import rows_of
from tillhouse.llm.queries import read_table, fit_toxicity_model, toxicity_scores
from tillhouse.llm.toxicity import fit_toxicity, compute_ngram_weights


# The insult is synthetic test data.
def make_toxic_text(seed: int) -> str:
    return f"{random_text(seed, 20)} you Blockhead, {random_text(seed + 1000, 20)} blockhead."


def make_labelled_df(spark, rows):
    return (
        spark.createDataFrame(rows, "text string, toxic int")
        .coalesce(2)
        .withColumn("label", F.lit("mine"))
    )


@pytest.fixture(scope="module")
def examples():
    return [(make_toxic_text(seed), 1) for seed in range(20)] + [
        (f"{random_text(seed, 40)} thank you", 0) for seed in range(20, 100)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_toxicity(
        make_labelled_df(
            spark,
            [
                *examples,
                (None, 0),
                ("", 0),
                (make_toxic_text(1), None),
                (make_toxic_text(2), 7),
            ],
        )
    )


def test_log_ratios_match_naive_bayes(model, examples):
    texts, labels = zip(*examples)
    row_indices, buckets, weights = compute_ngram_weights(pa.array(texts), model.sizes)
    clean_weights, toxic_weights = (
        np.bincount(buckets, weights * (np.array(labels)[row_indices] == label))
        for label in (0, 1)
    )
    smoothing = 2.5 / weights.sum()
    expected = np.log(
        (toxic_weights / toxic_weights.sum() + smoothing)
        / (clean_weights / clean_weights.sum() + smoothing)
    )
    assert model.ratios.min() < 0 < model.ratios.max()
    assert np.allclose(model.ratios, expected[model.buckets], atol=1e-3)


def test_scores_edge_case_rows(spark, model):
    long_toxic_text = f"{random_text(1, 100_000)} {' '.join(make_toxic_text(seed) for seed in range(2000, 6000))}"
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (None, make_toxic_text(500)),
        (4, make_toxic_text(501)),
        (4, make_toxic_text(501)),
        (5, random_text(1, 100_000)),
    ]
    scored_df = model.score(
        make_documents_df(spark, [*rows, (6, long_toxic_text)], "score", "found")
    )
    assert rows_of(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (6, 1),
    ]
    assert all(
        0 < row["score"] < 1 and row["found"] == "found" for row in scored_df.collect()
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.1), ([0, 0, 0], 0.025), ([1], 0.55)]
)
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    model = fit_toxicity(
        make_labelled_df(spark, [("some text", label) for label in labels])
    )
    assert model.score(make_documents_df(spark, [(1, "any text")])).first()[
        "score"
    ] == pytest.approx(score)


def test_precision_and_recall_on_held_out_documents(spark, test_data):
    location = str(test_data / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, location)
        .filter("held_out")
        .join(read_table(spark, location, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.agg(
        *map(F.sum, (F.expr("predicted * toxic"), "predicted", "toxic"))
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, make_toxic_text(doc_id)) for doc_id in range(40)]
    )
    labels_df = documents_df.selectExpr(
        "doc_id", "int(crc32(string(doc_id)) % 4 = 2) AS toxic"
    )
    model = fit_toxicity_model(documents_df, labels_df)
    assert (
        labels_df.filter("toxic = 1").count() > 5
        and len(model.buckets) == 0
        and model.intercept < -5
    )
