"""Tests for column expressions and schema helpers."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from foldcast.functions import folds, metrics, values, wide
from foldcast.functions.schema import (
    FeatureKind,
    feature_kinds,
    replace_nans_with_nulls,
)
from tests.support import NAN, to_sorted_tuples


def test_parse_number_accepts_only_plain_finite_decimals(table):
    valid = {
        "1": 1.0,
        " -.9\t": -0.9,
        "3.": 3.0,
        "\v+2E-1\r\n": 0.2,
        "0" * 30_000 + "7": 7.0,
    }
    invalid = ["", ".", "1e", "NaN", "Infinity", "1e999", "1,5", "1.9d", "1_0", "0x10"]
    invalid += ["\N{ARABIC-INDIC DIGIT THREE}", "\N{NO-BREAK SPACE}1"]
    expected = {**valid, **dict.fromkeys([*invalid, "1" * 30_000 + "x", None])}
    df = table("text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", values.parse_number(F.col("text"))).collect())
        == expected
    )


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 12, 31, 5),
    ],
)
def test_timestamp_ntz_functions_ignore_session_time_zone(table, moment):
    micros = values.epoch_micros(F.col("at"))
    result_df = table("at timestamp_ntz", [(moment,)]).select(
        micros, values.from_epoch_micros(micros), values.truncate_to_hour(F.col("at"))
    )
    elapsed = moment - datetime(1970, 1, 1)
    hour = moment.replace(minute=0, second=0, microsecond=0)
    assert to_sorted_tuples(result_df) == [
        (elapsed // datetime.resolution, moment, hour)
    ]


def test_numbered_folds_of_any_length_sort_numerically(table):
    expected = ["0", "01", "1", "2", "10", "9" * 30]
    df = table(
        "fold string",
        [(name,) for name in [*reversed(expected), "3_old", "4\n", "", "٣"]],
    )
    actual = (
        df.filter(folds.is_numbered_fold()).orderBy(folds.fold_sort_key()).collect()
    )
    assert [row.fold for row in actual] == expected


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 1.0), (2.0, 2.5), (3.0, 3.0), (None, 9.0), (50.0, None)], 0.875),
        ([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], -149.0),
        ([(1e9 + 1, 1e9 + 1), (1e9 + 2, 1e9 + 2.5), (1e9 + 3, 1e9 + 3)], 0.875),
        ([(0.1, 0.1)] * 7, 1.0),
        ([(0.1, 0.1)] * 6 + [(0.1, 0.2)], 0.0),
        ([(1.0, 1.0), (2.0, None)], None),
        ([], None),
    ],
)
def test_r2(table, pairs, expected):
    df = table("target double, prediction double", pairs)
    assert df.agg(metrics.r2("prediction")).first()[0] == pytest.approx(expected)


def test_feature_kinds_are_derived_from_schema(table):
    df = table(
        "row_id bigint, code string, n tinyint, price decimal(5,2), day date", []
    )
    kinds = [
        FeatureKind.TEXT,
        FeatureKind.INTEGER,
        FeatureKind.FLOAT,
        FeatureKind.TIMESTAMP,
    ]
    assert feature_kinds(df) == dict(zip(df.columns[1:], kinds))
    with pytest.raises(TypeError, match="tags"):
        feature_kinds(table("tags array<string>", []))


def test_wide_expressions_handle_special_characters_in_column_names(spark):
    names = ["a.b", "`", "it's {0}", "back\\slash", "größe"]
    df = spark.range(1).select(*(F.lit(i).alias(name) for i, name in enumerate(names)))
    doubles = wide.array_of(wide.expand_template(wide.TO_DOUBLE_SQL, names))
    actual = df.select(
        doubles, wide.literal_array(names), wide.array_of([], "int")
    ).first()
    assert actual == ([0.0, 1.0, 2.0, 3.0, 4.0], names, [])


def test_replace_nans_with_nulls_handles_special_characters_in_column_names(table):
    df = table("`hoa_(BRL)` double, `a.b` float, `x``y` string", [(NAN, NAN, "NaN")])
    cleaned_df = replace_nans_with_nulls(df)
    assert cleaned_df.dtypes == df.dtypes
    assert to_sorted_tuples(cleaned_df) == [(None, None, "NaN")]
