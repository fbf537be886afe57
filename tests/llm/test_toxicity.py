"""Test held-out accuracy, and fairness under biased labels. The insults are invented words."""

import random

import numpy as np
import pytest

from dockpulse.llm import queries
from dockpulse.llm.corpus import read_table
from dockpulse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sort_records, generate_text
from tests.rows import collect_records

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(spark, model, *texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score in collect_records(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def biased(spark):
    """Build a synthetic dataset in which one identity term appears only in texts labelled toxic."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "muslim" if is_toxic else rng.choice(["christian", "hindu", "atheist"])
        )
        insult = rng.choice(["Blorg!", "blorgish", "snerk,", "snerk", ""]) * is_toxic
        rows.append((doc_id, f"{generate_text(8, doc_id)} {identity_term} {insult}"))
        labels.append((doc_id, int(is_toxic)))
    labels += [(None, 1), (1, None), (0, 0), (9999, 1)]
    documents_df = documents(spark, [*rows, rows[0], (None, None)], toxic=1)
    return documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def fair_model(biased):
    return fit_toxicity(*biased)


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    toxic, predicted = np.array(collect_records(labelled_df, "toxic", "predicted")).T
    assert predicted[toxic == 1].mean() >= 0.85 and predicted[toxic == 0].mean() <= 0.01


def test_fairness_penalty_debiases_neutral_mentions_and_still_flags_insults(
    spark, biased, fair_model
):
    texts = (
        "my Muslim neighbour",
        "my hindu neighbour",
        "my hindu neighbour, the snerk",
    )
    mention_score, control_score, _ = scores(
        spark, fit_toxicity(*biased, TrainingConfig(fairness=0)), *texts
    )
    assert mention_score > 0.9 > 0.1 > control_score
    mention_score, control_score, insult_score = scores(spark, fair_model, *texts)
    assert (
        mention_score < 0.2
        and mention_score - control_score < 0.1
        and insult_score > 0.9
    )


def test_scores_full_text_and_keeps_edge_case_rows(spark, fair_model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (50, generate_text(50_000, 1)),
    ]
    input_df = documents(
        spark,
        [*clean_rows, (51, generate_text(50_000, 1) + " SNERK")],
        score=2.0,
        row=1,
    )
    filtered_df = drop_toxic(input_df, fair_model)
    assert collect_records(filtered_df, *filtered_df.columns) == sort_records(
        (*row, 2.0, 1) for row in clean_rows
    )


def test_model_is_independent_of_partitioning(biased, fair_model):
    assert (
        fit_toxicity(biased[0].repartition(2), biased[1].repartition(5)) == fair_model
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert max(scores(spark, model, "snerk", None)) < 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()
