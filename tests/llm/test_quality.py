"""Test the ordinal quality model on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.labelled import sample_labelled_texts
from riskloom.llm.quality import fit_quality_model, grade_documents, filter_by_quality
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    text,
    with_conflicting_columns,
)
from tests.results import collect_by_key, collect_dicts, values

RATINGS_SCHEMA = "doc_id bigint, grade int"
GRADES = (1, 2, 3, 5)


def make_rated_text(doc_id):
    """Generate synthetic text in which lower grades have more uppercase words ending in "!!"."""
    rng = random.Random(-doc_id)
    noise_rate = (0.9, 0.5, 0.2, 0.0)[doc_id % 4]
    words = generate_text(doc_id, 200)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word for word in words
    )


@pytest.fixture(scope="module")
def model(documents, table):
    ratings = table(
        [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)], RATINGS_SCHEMA
    )
    return fit_quality_model(
        documents((n, make_rated_text(n)) for n in range(400)), ratings
    )


def test_predicts_grades_of_held_out_texts(documents, model):
    holdout_df = documents(
        (doc_id, make_rated_text(doc_id)) for doc_id in range(1000, 1200)
    )
    rows = collect_by_key(grade_documents(holdout_df, model, min_grade=3), "doc_id")

    assert list(model.grades) == list(GRADES) and all(np.diff(model.thresholds) > 0)
    assert (
        np.mean([abs(row["expected_grade"] - GRADES[n % 4]) for n, row in rows.items()])
        < 0.25
    )
    assert np.mean([row["selected"] == (n % 4 >= 2) for n, row in rows.items()]) > 0.95


def test_scores_are_consistent_with_grade_probabilities(documents, model):
    probabilities = model.probabilities(pa.array([make_rated_text(2001)]))[0]
    (row,) = collect_dicts(
        grade_documents(documents([(1, make_rated_text(2001))]), model, min_grade=2)
    )
    assert probabilities.sum() == pytest.approx(1) and probabilities.min() >= 0
    assert row["expected_grade"] == pytest.approx(probabilities @ GRADES)
    assert row["tail_probability"] == pytest.approx(1 - probabilities[0])


def test_probabilities_for_identical_texts_match_label_distribution(documents, table):
    grades = [0] * 10 + [1] * 30 + [2] * 60
    docs = documents((doc_id, "one text") for doc_id in range(100))
    fitted = fit_quality_model(docs, table(list(enumerate(grades)), RATINGS_SCHEMA))
    assert fitted.probabilities(pa.array(["one text"]))[0] == pytest.approx(
        [0.1, 0.3, 0.6], 0.01
    )


def test_grades_edge_case_rows(documents, model):
    text_with_noisy_tail = text(1, 100) + " SU!! KA!! NE!!" * 100_000
    edge_cases = [
        (1, None),
        (2, ""),
        (None, text(2, 200)),
        (None, text(2, 200)),
        (3, text_with_noisy_tail),
    ]
    docs = with_conflicting_columns(documents(edge_cases)).selectExpr(
        "*", "7 AS selected"
    )

    null, empty, original, duplicate, long = rows = collect_dicts(
        grade_documents(docs, model, min_grade=3)
    )

    assert_conflicting_columns_preserved(rows)
    assert null["expected_grade"] == empty["expected_grade"] and original == duplicate
    assert original["selected"] and not long["selected"]
    expected = [
        input_row
        for input_row, row in zip(collect_dicts(docs), rows)
        if row["selected"]
    ]
    assert collect_dicts(filter_by_quality(docs, model, min_grade=3)) == expected
    assert grade_documents(documents([]), model, min_grade=3).count() == 0


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([(1, None), (None, 2), (9, 2)], (None, None, True)),
        ([(1, 0)], (0.0, 0.0, False)),
    ],
)
def test_too_few_grades_produce_constant_model(documents, table, ratings, expected):
    docs = documents([(1, "some text")])
    graded_df = grade_documents(
        docs, fit_quality_model(docs, table(ratings, RATINGS_SCHEMA)), min_grade=1
    )
    assert values(graded_df, "expected_grade", "tail_probability", "selected") == [
        expected
    ]


def test_sample_is_bounded_and_deduplicated_by_id(documents, table):
    docs = documents([(i % 300, str(i % 300)) for i in range(600)])
    ratings = table([(i % 400, i // 400) for i in range(800)], RATINGS_SCHEMA)
    sample = values(sample_labelled_texts(docs, ratings, "grade", 20), "label", "text")
    assert len(set(sample)) == len(sample) == 20 and {label for label, _ in sample} == {
        1
    }
