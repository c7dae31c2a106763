"""Tests for column expressions on values, timestamps, text and images."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, struct, unix_seconds

from featureloom.functions.clock import (
    calendar_features,
    parse_timestamps,
    to_local_time,
)
from featureloom.functions.images import ImageShape, channel_mean, convert_image_layout
from featureloom.functions.stemming import stem
from featureloom.functions.text import clean_text, ngrams, split_labels, tokenize
from featureloom.functions.values import (
    any_flag,
    floor_div,
    map_values,
    polynomial_features,
    recode_boolean,
)
from featureloom.operators.columns import (
    MissingColumnsError,
    project,
    select_by_regex,
    select_by_type,
)
from featureloom.plans.posts.vectors import (
    post_encoder_inputs,
    post_stems,
    post_subword_ids,
)
from featureloom.sources.tensors import read_piece_ids
from tests import brute_force
from tests.support import collect_sorted_rows, stored, write_table


def each(spark, values, expression, data_type="string") -> list:
    """Evaluate ``expression`` on ``values`` loaded as column ``v`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"id int, v {data_type}"
    ).coalesce(1)
    return [result for _, result in sorted(df.select("id", expression).collect())]


def test_recode_boolean_returns_null_or_raises_on_invalid_values(spark):
    assert each(spark, ["Yes", "No", None, "yes"], recode_boolean("v")) == [
        True,
        False,
        None,
        None,
    ]
    assert each(spark, ["Yes", None], recode_boolean("v", strict=True)) == [True, None]
    with pytest.raises(PySparkException, match="neither Yes nor No: yes"):
        each(spark, ["yes"], recode_boolean("v", strict=True))


def test_any_flag_and_map_values_handle_missing_values(spark):
    assert each(
        spark, [True, False, None], any_flag(["v", lit(True)], at_least=2), "boolean"
    ) == [True, False, False]
    assert each(spark, ["a", "A", None], map_values("v", {"a": 1})) == [1, None, None]


def test_floor_div_is_exact_and_rounds_down(spark):
    values = [-7, -6, 0, 2**62 + 1]
    assert each(spark, values, floor_div(col("v"), 3), "bigint") == [
        value // 3 for value in values
    ]


def test_polynomial_features_lists_inputs_then_products(spark):
    terms = polynomial_features(["a", "b.c"])
    assert list(terms) == ["a", "b.c", "a*a", "a*b.c", "b.c*b.c"]
    assert spark.createDataFrame([(2, 3)], ["a", "b.c"]).select(
        *terms.values()
    ).first() == (2, 3, 4, 6, 9)


def test_selects_columns_by_name_type_and_regex(spark):
    df = spark.createDataFrame(
        [], "id bigint, my_feature double, flag boolean, name string"
    )
    assert select_by_type(df, "numeric", exclude=["id"]).columns == ["my_feature"]
    assert select_by_regex(df, "feat").columns == ["my_feature"]
    assert project(df, drop=["flag", "id"], rename={"name": "n"}).columns == [
        "my_feature",
        "n",
    ]
    with pytest.raises(MissingColumnsError, match="absent"):
        project(df, drop=["absent"])


def test_all_timestamp_formats_parse_to_same_instant(spark):
    raw_timestamps = [
        "2021-03-04 15:06:00",
        "2021-03-04 08:06:00-07:00",
        "2021-03-04T15:06:00.000Z",
        "3/4/2021 15:06",
        "Thu Mar 04 16:36:00 +0130 2021",
    ]
    expected = datetime(2021, 3, 4, 15, 6, tzinfo=UTC).timestamp()
    assert each(
        spark, [*raw_timestamps, None], unix_seconds(parse_timestamps("v"))
    ) == [expected] * 5 + [None]


def test_parse_timestamps_returns_null_or_raises_on_invalid_values(spark):
    invalid = [
        "2021-02-29 00:00:00",
        "2021-03-04 24:00:00",
        "2021-03-04 10:00:60",
        "2021-03-04 10:00:00+25:00",
        "soon",
    ]
    assert each(spark, invalid, parse_timestamps("v", strict=False)) == [None] * 5
    with pytest.raises(PySparkException, match="unreadable time: soon"):
        each(spark, ["soon"], parse_timestamps("v"))


def test_local_time_handles_date_boundaries_and_dst(spark):
    time_zone = "America/Los_Angeles"
    new_year = datetime(2024, 1, 1, 3, tzinfo=UTC)
    calendar = struct(*calendar_features("v", time_zone))
    assert each(spark, [new_year], calendar, "timestamp") == [
        (date(2023, 12, 31), 6, False)
    ]
    around_dst = [datetime(2021, 3, 14, hour, 30, tzinfo=UTC) for hour in (9, 10)]
    assert [
        local.hour
        for local in each(spark, around_dst, to_local_time("v", time_zone), "timestamp")
    ] == [1, 3]


def test_split_labels_trims_and_lowercases(spark):
    raw_labels = [" Asthma\u00a0, heart  disease,", "", None]
    assert each(spark, raw_labels, split_labels("v")) == [
        ["asthma", "heart  disease", ""],
        [""],
        [],
    ]
    assert each(spark, ["a| |b", ""], split_labels("v", "|", keep_empty=False)) == [
        ["a", "b"],
        [],
    ]


def test_tokenize_ngrams_and_clean_text(spark):
    assert each(spark, ["I can't, Café 42", None], tokenize("v")) == [
        ["can", "café", "42"],
        [],
    ]
    assert each(
        spark, [["a", "b", "c"], ["a"]], ngrams("v", 2, 3), "array<string>"
    ) == [["a b", "b c", "a b c"], []]
    assert each(
        spark, ["#ok www.a.example 100% $40 QX17", "7", None], clean_text("v")
    ) == ["#ok % $40 QX17", "", None]


EXPECTED_STEMS = """
    consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
    consolation:consol consolatory:consolatori consolidating:consolid consolingly:consol conspicuously:conspicu
    conspiracy:conspiraci conspirator:conspir constables:constabl constancy:constanc knackeries:knackeri
    knaves:knave kneeled:kneel knightly:knight knitting:knit knives:knive caresses:caress ties:tie cries:cri gas:gas
    gaps:gap kiwis:kiwi agreed:agre feed:feed hoping:hope hopping:hop luxuriated:luxuri cry:cri by:by say:say
    generously:generous generate:generat communication:communic arsenal:arsenal dying:die skies:sky news:news
    innings:inning proceeds:proceed yearly:year sayings:say enjoying:enjoy controlling:control apologies:apolog
    relational:relat hopefulness:hope adoption:adopt opinion:opinion it's:it couldn't:couldn't added:ad
    organization:organ university:univers evening:even check-ins:check-in 1990s:1990s sing:sing owed:owe
"""


def test_stems_follow_the_published_rules():
    expected = dict(pair.split(":") for pair in EXPECTED_STEMS.split())
    assert {word: stem(word) for word in expected} == expected


def test_encoder_inputs_are_padded_to_longest_post(spark, tiny_data):
    vocab = read_piece_ids(spark, tiny_data)
    posts = stored(tiny_data, "airline_posts.parquet")
    encoded = {
        post.post_id: brute_force.encode_subwords(post.text, vocab)
        for post in posts.itertuples()
    }
    padding = {
        post: max(map(len, encoded.values())) - len(token_ids)
        for post, token_ids in sorted(encoded.items())
    }
    assert collect_sorted_rows(post_subword_ids(spark, tiny_data)) == [
        (post, encoded[post], n_pad) for post, n_pad in padding.items()
    ]
    assert collect_sorted_rows(post_encoder_inputs(spark, tiny_data)) == [
        (
            post,
            encoded[post] + [vocab["[PAD]"]] * n_pad,
            [1] * len(encoded[post]) + [0] * n_pad,
        )
        for post, n_pad in padding.items()
    ]


def test_image_functions_support_custom_shapes_and_return_null_for_malformed_images(
    spark,
):
    shape = ImageShape(2, 1, 3)
    pixels = [bytes([1, 2, 3, 251, 252, 253]), None, b"\1"]
    channels_last = convert_image_layout("v", "channels_last", shape)
    assert each(spark, pixels, channels_last, "binary") == [
        bytes([1, 251, 2, 252, 3, 253]),
        None,
        None,
    ]
    assert (
        each(
            spark,
            pixels[:1],
            convert_image_layout(channels_last, "channels_first", shape),
            "binary",
        )
        == pixels[:1]
    )
    assert each(spark, pixels[::-1], channel_mean("v", shape), "binary") == [
        None,
        None,
        [126, 127, 128],
    ]
