"""Small test cases with hand-calculated expected results."""

import math

import pytest
from featureloom.operators.item_sets import mutual_information
from featureloom.operators.profiling import profile_numeric, profile_text
from featureloom.runtime import create_local_df
from tests.support import collect_sorted_rows


def test_mutual_information(spark):
    rows = [
        (["all", "decides", "once"], 1),
        (["all", "decides"], 1),
        (["all"], 0),
        (["all"], 0),
        (["once"], None),
    ]
    assert collect_sorted_rows(
        mutual_information(
            create_local_df(spark, rows, "items array<string>, label int"),
            "items",
            "label",
        )
    ) == [
        ("all", pytest.approx(0), 4),
        ("decides", pytest.approx(math.log(2)), 2),
        (
            "once",
            pytest.approx(math.log(2) / 4 + math.log(2 / 3) / 4 + math.log(4 / 3) / 2),
            1,
        ),
    ]


def test_exact_profiles(spark):
    rows = [
        (1.0, "a"),
        (2.0, "bbb"),
        (2.0, "bbb"),
        (7.0, ""),
        (None, None),
        (math.nan, "a"),
    ]
    df = create_local_df(spark, rows, "number double, word string")
    assert profile_numeric(df, ["number"]).first()[1:] == pytest.approx(
        (6, 2, 3, 1, 7, 3, (22 / 3) ** 0.5, 1.75, 2, 3.25, 2)
    )
    assert profile_text(df, ["word"]).first() == ("word", 6, 1, 3, "a", 2, 0, 1.6, 3, 2)
