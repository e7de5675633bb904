"""Tests for the ordinal quality model on synthetic clean, all-caps and toxic texts."""

import random

import numpy as np
import pytest

from tests.llm.support import create_documents_df, generate_prose, make_dirty_df
from tests.support import create_df, collect_sorted_rows
from tidemark.llm.quality import fit_quality_model, grade_documents, ordinal_loss
from tidemark.llm.queries import grade_by_labels
from tidemark.llm.tables import read_corpus_table

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = (1, 2, 5)


def generate_text_for_grade(seed, grade):
    text = generate_prose(seed, random.Random(seed).randint(3, 12))
    if grade == 2:
        return text.upper().replace(" ", "!! ")
    return (
        f"{text} {random.Random(seed).choice(['Dolt', 'Oaf'])}." if grade == 1 else text
    )


def test_gradient_matches_finite_differences():
    scores, thresholds, targets = (
        np.array([-3.0, 0.2, 1.0, 40.0]),
        np.array([-1.0, 2.0]),
        [0, 1, 2, 1],
    )
    params, targets = np.concatenate([scores, thresholds]), np.array(targets)
    loss, *gradients = ordinal_loss(scores, thresholds, targets)
    perturbed_losses = [
        ordinal_loss(*np.split(params + step, [4]), targets)[0]
        for step in np.eye(6) * 1e-6
    ]
    np.testing.assert_allclose(
        (np.array(perturbed_losses) - loss) / 1e-6, np.concatenate(gradients), atol=1e-5
    )


def test_predicts_grades_for_unrated_documents(spark):
    true_grades = [GRADES[n % 3] for n in range(450)]
    texts = [generate_text_for_grade(n, grade) for n, grade in enumerate(true_grades)]
    docs = make_dirty_df(
        create_documents_df(spark, [*texts, None, "", generate_prose(0, 20_000)]),
        "doc_id",
        "grade",
        "kept",
    )
    ratings = [*enumerate(true_grades[:300]), (0, 5), (1, None), (None, 1), (9999, 1)]
    model = fit_quality_model(
        docs, create_df(spark, ratings, RATINGS_SCHEMA), max_examples=250
    )
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )

    graded_df = grade_documents(docs, model, min_grade=5)
    rows = collect_sorted_rows(
        graded_df, "doc_id", "expected_grade", "tail_probability", "kept", "grade"
    )
    ids, predicted_grades, tail_probs, is_kept, passthrough = map(np.array, zip(*rows))
    assert ids.tolist() == list(range(453)) and set(passthrough) == {"mine"}
    assert np.abs(predicted_grades[300:450] - true_grades[300:]).mean() < 0.15
    assert (is_kept[300:450] == (np.array(true_grades[300:]) == 5)).mean() > 0.98
    assert ((tail_probs >= 0.5) == is_kept).all() and rows[450][1:] == rows[451][1:]


def test_separates_high_and_low_quality_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    graded_df = grade_by_labels(docs, labels.filter("doc_id % 3 != 0"))
    held_out_df = graded_df.join(
        labels.filter("doc_id % 3 = 0 and toxic = 0"), "doc_id"
    )
    keep_rates_df = (
        held_out_df.selectExpr("quality", "int(kept)").groupBy("quality").avg("kept")
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


@pytest.mark.parametrize(
    ("ratings", "result"), [([], (None, None, True)), ([(0, 1)], (1.0, 0.0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, result):
    docs = create_documents_df(spark, ["some words", None])
    graded_df = grade_documents(
        docs,
        fit_quality_model(docs, create_df(spark, ratings, RATINGS_SCHEMA)),
        min_grade=2,
    )
    assert (
        collect_sorted_rows(graded_df, "expected_grade", "tail_probability", "kept")
        == [result] * 2
    )


def test_predicts_mean_grade_for_identical_texts_with_conflicting_ratings(spark):
    docs = create_documents_df(spark, ["same text"] * 4)
    model = fit_quality_model(
        docs, create_df(spark, [(0, 0), (1, 1), (2, 1), (3, 1)], RATINGS_SCHEMA)
    )
    predicted_grades = collect_sorted_rows(
        grade_documents(docs, model, min_grade=1), "expected_grade"
    )
    np.testing.assert_allclose(predicted_grades, 0.75, atol=1e-3)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert (
        grade_documents(
            docs, fit_quality_model(docs, create_df(spark, [(1, 1)], RATINGS_SCHEMA)), 1
        ).count()
        == 0
    )
