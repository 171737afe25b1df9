"""Check queries against hand-computed results on small synthetic tables."""

from itertools import combinations
from math import log, sqrt

import pytest

from fitloom.plans import (
    exploration,
    fuel,
    monitoring,
    preparation,
    segments,
    text_features,
)
from tests import awkward_tables
from tests.support import assert_rows

# Weight is the only non-constant feature. In each fold, mpg rises by 1 per pound; fold 1 is 2 mpg above fold 0.
# Ridge shrinks that slope to 1 / (1 + reg_param / s), where s is the population standard deviation of mpg.
FOLD_0 = [(10, 10, 1, 70), (9, 12, 3, 70)]
FOLD_1 = [(15, 12, 1, 72), (5, 14, 3, 72)]
TEST_SPLIT = [(8, 12, 2, 71)]
CARS = FOLD_0 + FOLD_1 + TEST_SPLIT
FULL_DATA_SLOPE = 1 / (1 + sqrt(5 / 8))

TABLES = {
    "tweets": [
        (1, "1", "a a b", 7, None),
        (1, "1", "A c", 7, None),
        (2, "0", "b a", None, None),
        (3, None, "z", 7, None),
    ],
    "auto_mpg": [
        *[
            (
                key,
                str(mpg),
                "4",
                "9",
                "?" if key == 9 else "80",
                str(weight),
                "6",
                str(year),
                "x",
            )
            for key, mpg, weight, year in CARS
        ],
        (30, None, "4", "9", "130", "1", "6", "70", "x"),
        (31, "10", "4", "9", "??", "1", "6", "70", "x"),
    ],
    # After standardisation, hp is -1, 0, 1 and rpm is 1, 0, -1; the other features are constant.
    "auto_specs": [
        (1, "a", "gas", "std", "four", "sedan", None, "six", "1", "30", "20", "1", "5"),
        (2, "a", "gas", "std", "four", "sedan", None, "six", "2", "20", "20", "3", "7"),
        (3, "b", "gas", "std", "Two", "sedan", None, "six", "3", "10", "20", "2", "?"),
    ],
    "score_log": [
        (1, "m", None, 0.95, 1.0),
        (2, "m", None, 0.65, 0.0),
        (3, "m", None, 0.65, 1.0),
        (4, "m", None, 0.15, 0.0),
    ],
}

B, C = log(4 / 3), log(4 / 2)
CONSTANT_MEASURES = ("cylinders", "displacement", "hp", "acceleration")
LISTING_CORRELATIONS = {
    ("hp", "rpm"): -1.0,
    ("hp", "mpg_hwy"): 0.5,
    ("hp", "price"): 1.0,
    ("rpm", "mpg_hwy"): -0.5,
    ("rpm", "price"): -1.0,
    ("mpg_hwy", "price"): 1.0,
}

EXPECTED = {
    text_features.vocabulary_idf: [("a", 4, 3, 0.0), ("b", 2, 2, B), ("c", 1, 1, C)],
    text_features.tweets_exact_tfidf: [
        *[(1, "a", 2, 0.0), (1, "b", 1, B)],
        *[(1, "a", 1, 0.0), (1, "c", 1, C)],
        *[(2, "a", 1, 0.0), (2, "b", 1, B)],
    ],
    text_features.author_top_terms: [
        *[(7, 1, "c", 1, C), (7, 2, "b", 1, B), (7, 3, "a", 3, 0.0)],
        *[(None, 1, "b", 1, B), (None, 2, "a", 1, 0.0)],
    ],
    text_features.term_label_correlation: [
        ("a", 3, 2, None),
        ("b", 2, 1, -0.5),
        ("c", 1, 1, 0.5),
    ],
    exploration.author_label_counts: [(7, 2, 2, 1, 2 / 3), (None, 1, 0, 1, 1 / 3)],
    exploration.encoding_audit: [
        *[
            ("sentiment", "1", 1.0, 2, 0.5),
            ("sentiment", "0", 0.0, 1, 0.25),
            ("sentiment", None, None, 1, 0.25),
        ],
        *[
            ("doors", "four", 2.0, 2, 2 / 3),
            ("doors", "Two", 2.0, 1, 1 / 3),
            ("body", "sedan", 1.0, 3, 1.0),
        ],
    ],
    exploration.mpg_correlations: [
        *[("mpg", 5, 1.0), ("weight", 5, sqrt(0.5)), ("modelyear", 5, sqrt(0.5))],
        *[(name, 5, None) for name in CONSTANT_MEASURES],
    ],
    exploration.mpg_correlations_by_year: [
        *[
            (70.0, "weight", 2, 1.0),
            (71.0, "weight", 1, None),
            (72.0, "weight", 2, 1.0),
        ],
        *[
            (year, name, n, None)
            for year, n in ((70.0, 2), (71.0, 1), (72.0, 2))
            for name in CONSTANT_MEASURES
        ],
    ],
    exploration.specs_correlation_matrix: [
        (a, b, 2 if b == "price" else 3, LISTING_CORRELATIONS.get((a, b)))
        for a, b in combinations(
            ["doors", "body", "hp", "rpm", "mpg_city", "mpg_hwy", "price"], 2
        )
    ],
    preparation.horsepower_impute_mean: [
        *[(key, 80.0, "measured") for key in (5, 8, 10, 15)],
        *[(30, 130.0, "measured"), (9, 90.0, "imputed"), (31, None, "invalid")],
    ],
    segments.grouping_wssse: [
        *[("make", "a", 2, 1.0), ("make", "b", 1, 0.0)],
        *[
            ("fueltype", "gas", 3, 4.0),
            ("aspire", "std", 3, 4.0),
            ("drive", None, 3, 4.0),
        ],
    ],
    monitoring.score_roc_curve: [
        ("m", 0.95, 1, 0, 0.5, 0.0, 0.75),
        ("m", 0.65, 2, 1, 1.0, 0.5, 0.75),
        ("m", 0.15, 2, 2, 1.0, 1.0, 0.5),
    ],
    monitoring.score_best_threshold: [("m", 0.95, 0.75, 0.5, 0.0)],
    monitoring.score_calibration: [
        ("m", 1, 1, 0.15, 0.0),
        ("m", 6, 2, 0.65, 0.5),
        ("m", 9, 1, 0.95, 1.0),
    ],
    monitoring.score_auc_exact: [("m", 2, 2, 3.5 / 4)],
    fuel.ridge_cross_validate: [
        (reg, *[sqrt(2**2 + (reg / (1 + reg)) ** 2)] * 3, reg == 0.01)
        for reg in (0.01, 0.1, 1.0, 10.0, 100.0)
    ],
    # The training set includes fold 0 from 10 percent (slope 1/2) and adds fold 1 at 30 percent (slope 2 - sqrt(2)).
    fuel.ridge_learning_curve: [
        *[(percent, 2, 0.5, 1.0) for percent in (10, 20)],
        *[
            (percent, 4, sqrt(1 + (sqrt(2) - 1) ** 2), 0.0)
            for percent in range(30, 90, 10)
        ],
    ],
    fuel.ridge_largest_errors: [
        (
            key,
            "x",
            9.0,
            w,
            6.0,
            mpg,
            12 + FULL_DATA_SLOPE * (w - 2),
            mpg - 12 - FULL_DATA_SLOPE * (w - 2),
        )
        for key, mpg, w, _ in CARS
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("by-hand"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, tiny_dir, query):
    assert_rows(query(spark, tiny_dir), EXPECTED[query])
