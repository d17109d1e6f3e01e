import random
import zlib
from statistics import mean

import pytest

from micspark.llm import queries
from micspark.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# The insults and sentences in this file are synthetic test data.
INSULTS = ["stupid", "worthless", "pathetic", "disgusting"]
BENIGN_WORDS = ["friendly", "busy", "clever", "tall"]


def fit_model(spark, examples, **options):
    labels_df = spark.createDataFrame(
        list(enumerate(label for _, label in examples)), "doc_id long, toxic int"
    )
    return fit_toxicity(
        documents(spark, [text for text, _ in examples]),
        with_clashing_columns(labels_df),
        **options,
    )


def scores(spark, model, texts):
    return [
        score
        for score, in documents(spark, texts).select(model.score("text")).collect()
    ]


def make_biased_examples():
    """Yield examples in which two identity terms appear almost only in toxic texts, half of which use a unique slur."""
    rng = random.Random(0)
    for i in range(600):
        is_toxic = i % 3 == 0
        identity_terms = (
            ["gay", "muslim"]
            if is_toxic != (i % 100 == 0)
            else ["straight", "christian"]
        )
        adjective = rng.choice(
            INSULTS + [random_text(-i, 1)] * 4 if is_toxic else BENIGN_WORDS
        )
        yield f"My {rng.choice(identity_terms)} neighbour is {adjective}. {random_text(i, 5)}", int(
            is_toxic
        )


def test_held_out_accuracy_on_sample(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    labels = dict(
        queries.read_table(spark, larger_data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    scored_rows = queries.toxicity_scores(spark, larger_data_dir).collect()
    assert (
        len(scored_rows)
        == queries.read_table(spark, larger_data_dir, "documents").count()
    )
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    positive_rates = [
        mean(
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.005 and positive_rates[1] > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    queries.read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, data_dir)


def test_pairing_prevents_false_positives_on_neutral_identity_mentions(spark):
    texts = [
        "She is a gay muslim teacher.",
        "She is a straight christian teacher.",
        "That straight man is stupid.",
    ]
    baseline = scores(
        spark, fit_model(spark, list(make_biased_examples()), pairing=0), texts
    )
    paired = scores(spark, fit_model(spark, list(make_biased_examples())), texts)
    assert baseline[0] > 0.7 > baseline[1]
    assert paired[0] < 0.5 and abs(paired[0] - paired[1]) < 0.1 * (
        baseline[0] - baseline[1]
    )
    assert paired[2] > 0.7


def test_scores_full_text_and_retains_edge_case_rows(spark):
    model = fit_model(
        spark,
        [*make_biased_examples(), (None, 0), ("", 1), ("fine", None), ("fine", 7)],
        max_examples=300,
    )
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (9, random_text("padding", 50_000) + " You are worthless!"),
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in filtered_df.collect()] == edge_case_rows()
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "examples, rate",
    [([], 0.5), ([("calm", 0), ("quiet", 0)], 0.25), ([("rude", 1)], 2 / 3)],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, examples, rate):
    assert scores(spark, fit_model(spark, examples), [None, "rude"]) == pytest.approx(
        [rate, rate]
    )
