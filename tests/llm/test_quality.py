"""Test the ordinal regression model on simulated ratings and the quality classifier on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import quality
from feedloom.llm.corpus import read_table
from feedloom.llm.ordinal import RIDGE, SparseMatrix, fit_cumulative_link
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    words,
)
from tests.support import make_df, rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        [-1, 0.5, 2], features @ [2, -1, 0] + rng.logistic(size=len(features))
    )
    weights, thresholds = fit_cumulative_link(
        SparseMatrix.of(features), levels, penalty=0.1
    )
    assert weights == pytest.approx([2, -1, 0], abs=0.08)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.08)


def fit_reference_model(features, levels):
    """Fit the dense matrix by accelerated proximal gradient descent and return P(grade > 0) and P(grade > 1) per row."""
    features = features - features.mean(axis=0)
    scales = 1 / np.sqrt((features**2).sum(axis=0) + 1)
    step_sizes = np.append(
        scales**2 / np.linalg.norm(features * scales, 2) ** 2, [0.1 / len(levels)] * 2
    )
    params = prev_params = np.append(np.zeros(features.shape[1]), [-1, 1])
    for iteration in range(4000):
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
        tail_probs = 1 / (
            1 + np.exp(lookahead[-2:] - (features @ lookahead[:-2])[:, None])
        )
        likelihood = -np.diff(tail_probs, prepend=1, append=0)[
            np.arange(len(levels)), levels
        ]
        logit_grads = (
            np.diff(np.eye(3))[levels]
            * tail_probs
            * (1 - tail_probs)
            / likelihood[:, None]
        )
        next_params = lookahead - step_sizes * np.append(
            RIDGE * lookahead[:-2] - logit_grads.sum(axis=1) @ features,
            logit_grads.sum(axis=0),
        )
        next_params[:-2] -= np.clip(next_params, -step_sizes, step_sizes)[:-2]
        prev_params, params = params, next_params
    return tail_probs


def test_grades_match_reference_fit_on_all_features(monkeypatch):
    monkeypatch.setattr(quality, "_FIRST_INTAKE", 5)
    rng = random.Random(2)
    vocabulary = words(60, "rated")
    levels = np.array([n % 3 for n in range(120)])
    texts = [
        " ".join(rng.choices(vocabulary[10 * level : 10 * level + 40], k=12))
        for level in levels
    ]
    features = [dict(zip(*quality.features_of(text.encode()))) for text in texts]
    feature_indices = sorted(set().union(*features))
    reference_probs = fit_reference_model(
        np.array(
            [[row.get(index, 0) for index in feature_indices] for row in features]
        ),
        levels,
    )

    docs_df = documents(list(enumerate(texts)))
    graded_df = quality.grade(
        docs_df,
        quality.fit(docs_df, make_df(RATINGS_SCHEMA, list(enumerate(levels.tolist())))),
        min_grade=2,
    )
    _, expected_grades, tail_probs = zip(
        *rows(graded_df, "doc_id", "expected_grade", "tail_probability")
    )
    assert expected_grades == pytest.approx(reference_probs.sum(axis=1), abs=0.01)
    assert tail_probs == pytest.approx(reference_probs[:, 1], abs=0.01)


def test_all_predictive_words_get_weights_in_large_vocabulary():
    predictive_words = [f"{n:04}" for n in range(1500)]
    docs_df = documents(list(enumerate(predictive_words * 4)))
    model = quality.fit(docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS grade"))
    assert len(model.slots) == len(predictive_words)
    assert (
        quality.grade(docs_df, model, min_grade=1)
        .filter("kept != (doc_id % 2 = 1)")
        .isEmpty()
    )


def test_predicts_grades_of_held_out_documents(spark, large_sample_dir):
    docs_df = read_table(spark, large_sample_dir, "documents")
    ratings_df = read_table(spark, large_sample_dir, "labels").selectExpr(
        "doc_id", "quality * (2 - toxic) AS grade"
    )
    model = quality.fit(docs_df, ratings_df.filter("doc_id % 3 != 0"))
    graded_df = quality.grade(docs_df, model, min_grade=2).join(
        ratings_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    low_quality, toxic, clean = rows(
        graded_df.groupBy("grade").agg(
            F.avg(F.col("kept").cast("int")), F.avg("expected_grade")
        )
    )
    assert low_quality[1] < 0.05 and toxic[1] < 0.15 and clean[1] > 0.98
    assert low_quality[2] < 0.5 < toxic[2] < 1.5 < clean[2]


def test_handles_edge_case_rows_and_ratings():
    training_records = [
        (n, generate_text(30, n) + " rubbish" * (n % 2)) for n in range(100)
    ]
    ratings = [
        *((n, 7 - 4 * (n % 2)) for n in range(100)),
        (1, 7),
        (None, 3),
        (2, None),
        (555, 0),
    ]
    model = quality.fit(
        documents(training_records + EDGE_CASE_ROWS),
        make_df(RATINGS_SCHEMA, ratings),
        max_rows=80,
    )
    assert model.grades.tolist() == [3, 7]
    docs_df = documents([*EDGE_CASE_ROWS, (1, "new rubbish")])
    graded_rows = quality.grade(docs_df, model, min_grade=7).collect()
    assert [row.doc_id for row in graded_rows if not row.kept] == [9001, 9002, 9003, 1]
    assert len(graded_rows) == len(EDGE_CASE_ROWS) + 1 and all(
        3 <= row.expected_grade <= 7 for row in graded_rows
    )
    filtered_df = quality.drop_low_quality(docs_df, model, min_grade=7)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert rows(filtered_df, "doc_id") == [
        (-(2**63),),
        (9004,),
        (9005,),
        (9006,),
        (9007,),
        (2**63 - 1,),
    ]
    assert rows(quality.grade(documents([]), model, min_grade=7)) == []


@pytest.mark.parametrize(
    "ratings, expected",
    [
        ([], (None, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
        ([(1, 0), (2, 2)], (1.0, 0.5, True)),
    ],
    ids=["no ratings", "one grade", "nothing to tell grades apart"],
)
def test_handles_insufficient_training_data(ratings, expected):
    docs_df = documents([(1, "same"), (2, "same")])
    model = quality.fit(docs_df, make_df(RATINGS_SCHEMA, ratings))
    assert rows(quality.grade(docs_df, model, min_grade=2)) == [
        (1, *expected),
        (2, *expected),
    ]
