import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples
from tidegauge.llm.grading import fit_grades, grade_documents
from tidegauge.llm.ordinal import fit_cumulative_link

RATINGS_SCHEMA = "doc_id bigint, grade double"


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(12)
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.2, 2.0])
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = fit_cumulative_link(
        np.tile([0, 1, 2], 20_000),
        features.ravel(),
        np.full(20_000, 3),
        levels,
        0.01,
        100,
    )
    assert np.concatenate(fitted) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.07
    )


def test_predicts_grades_for_held_out_documents(spark):
    rng = random.Random(13)
    grades = rng.choices([0, 1, 3, 5], k=600)
    keywords = {
        0: "spam casino spam",
        1: "casino",
        3: "evidence",
        5: "theorem evidence theorem",
    }
    texts = [
        " ".join(f"{generate_text(rng, 20)} {keywords[grade]}" for _ in range(3))
        for grade in grades
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 200_000)]),
        (None, texts[0]),
        (1, texts[1]),
    ]
    edge_case_ratings = [
        (None, 5),
        (0, None),
        (0, float("nan")),
        (1, grades[1]),
        (600, 4),
        (10**9, 2),
    ]
    docs = documents(spark, rows, "grade draw kept")
    ratings = with_conflicting_columns(
        make_df(spark, RATINGS_SCHEMA, [*enumerate(grades[:400]), *edge_case_ratings]),
        "text",
    )

    model = fit_grades(docs, ratings, max_ratings=350)
    graded = grade_documents(docs, model, min_grade=3).collect()

    assert (
        model.grades.tolist() == [0, 1, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        fit_grades(docs.repartition(2), ratings, max_ratings=350).weights
        == model.weights
    ).all()
    by_id = {row.doc_id: row for row in graded}
    assert (
        len(graded) == len(rows)
        and by_id[None][1:] == by_id[0][1:]
        and by_id[0].grade == "mine"
    )
    assert (
        np.mean([abs(by_id[n].expected_grade - grades[n]) for n in range(400, 600)])
        < 0.2
    )
    assert all(by_id[n].kept == (grades[n] >= 3) for n in range(400, 600))
    blank_results = {
        (by_id[n].expected_grade, by_id[n].tail_probability, by_id[n].kept)
        for n in range(600, 604)
    }
    assert blank_results == {(None, None, False)}
    assert all(0 <= by_id[n].tail_probability <= 1 for n in range(604, 611))


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 2.0)], (2.0, 0.0, False))]
)
def test_fit_handles_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, ["some words"])
    model = fit_grades(docs, make_df(spark, RATINGS_SCHEMA, ratings))
    assert to_sorted_tuples(grade_documents(docs, model, min_grade=3)) == [
        (0, "some words", *expected)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        grade_documents(
            docs, fit_grades(docs, make_df(spark, RATINGS_SCHEMA, [(0, 1.0)])), 1
        ).collect()
        == []
    )
