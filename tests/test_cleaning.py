"""Parsing and cleaning tests. All malformed inputs are synthetic."""

import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotworth import CAR_ROLES, ColumnRoles, clean
from lotworth.functions.numbers import (
    infer_data_type,
    parse_as_type,
    unit_number,
    whole_number,
)
from lotworth.operators.cleaning import STAGE_COLUMN, dropped_rows, with_stage
from lotworth.sources.csv_files import text_schema
from lotworth.sources.tables import CAR_COLUMNS, CAR_TYPES, create_small_df
from tests.markets import make_car, create_cars_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def apply_to_texts(spark, column_fn, texts):
    df = create_small_df(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_unit_number_parsing(spark, either_mode):
    expected = {
        "19.5 kmpl": 19.5,
        "1,142 CC": 1.0,
        "-76 bhp": 76.0,
        "7.6e+01": 7.6,
        "76.": 76.0,
        ".8 L": 0.8,
        "CC\n99 of 100": 99.0,
        **dict.fromkeys(["bhp", "", ".", "1.2.3", "12..", "approx. 18", "１８", None]),
    }
    assert apply_to_texts(spark, unit_number, expected) == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("0179..,- e\n５", max_size=9), min_size=100, max_size=100))
def test_unit_number_parses_first_run_of_digits_and_dots(spark, texts):
    def parse_first_number(text):
        try:
            return float(re.search("[0-9.]+", text)[0])
        except (TypeError, ValueError):
            return None

    assert apply_to_texts(spark, unit_number, texts) == {
        text: parse_first_number(text) for text in texts
    }


def test_whole_number_parsing(spark, either_mode):
    expected = {
        "5.0": 5,
        "41000.7": 41000,
        " +7 ": 7,
        "-3.": -3,
        "-2147483648.9": -(2**31),
    }
    unparseable = [
        "41,000",
        "unknown",
        "2147483648",
        ".5",
        "1e3",
        "\t5",
        "5\n",
        "５",
        "",
        None,
    ]
    expected |= dict.fromkeys(unparseable)
    assert apply_to_texts(spark, whole_number, expected) == expected


def test_declared_integers_are_parsed_strictly(spark, either_mode):
    expected = {
        "+7": 7,
        "-007": -7,
        **dict.fromkeys(["5.0", " 7", "５", "2147483648", "-", None]),
    }
    assert (
        apply_to_texts(spark, lambda text: parse_as_type(text, "int"), expected)
        == expected
    )


def test_single_value_can_widen_inferred_type(spark, either_mode):
    expected = {
        "-2147483648": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        **dict.fromkeys([" 7 ", "5.", ".5", "-1E+3"], "double"),
        **dict.fromkeys(["NaN", "1d", "1e", " ", "41,000"], "string"),
    }
    rows = [(value, text) for value in expected for text in ("1", None, value)] + [
        ("nothing", None)
    ]
    grouped = create_small_df(spark, rows, "odd string, text string").groupBy("odd")
    assert dict(grouped.agg(infer_data_type(F.col("text"))).collect()) == {
        **expected,
        "nothing": None,
    }


def test_clean_casts_complete_rows_and_keeps_duplicates(spark):
    cleaned_df = clean(create_cars_df(spark, make_car(), make_car()))
    assert [row.asDict() for row in cleaned_df.collect()] == 2 * [
        make_car(mileage=19.5, engine=1200.0, max_power=80.0)
    ]
    assert dict(cleaned_df.dtypes) == CAR_TYPES | dict.fromkeys(
        CAR_ROLES.unit_text, "double"
    )


def test_only_nulls_in_critical_columns_drop_rows(spark):
    raw_df = create_cars_df(
        spark,
        *[make_car(**{"car_name": name, name: None}) for name in CAR_ROLES.required]
    )
    assert {row.car_name for row in dropped_rows(raw_df).collect()} == set(
        CAR_ROLES.critical
    )
    assert {row.car_name for row in clean(raw_df).collect()} == {
        *CAR_ROLES.categorical,
        "seats",
    }
    assert dict(with_stage(raw_df).groupBy(STAGE_COLUMN).count().collect()) == {
        "dropped": 6,
        "skipped": 1,
        "featured": 4,
    }


def test_row_with_unparseable_integer_is_kept_unless_drop_after_cast(spark):
    rows = [[str(value) for value in make_car(km_driven="unknown").values()]]
    raw_df = create_small_df(spark, rows, text_schema(CAR_COLUMNS))
    assert [row.km_driven for row in clean(raw_df).collect()] == [None]
    assert clean(raw_df, drop_after_cast=True).count() == 0


def test_numeric_input_is_cast_and_not_parsed(spark, either_mode):
    roles = ColumnRoles(
        "count", ("size",), unit_text=("size",), whole_numbers=("count",)
    )
    rows = [(1e10, 3e9), (-2.5, 2014.7), (float("nan"), 1.0), (float("inf"), 1.0)]
    raw_df = create_small_df(spark, rows, "size float, count double")
    assert clean(raw_df, replace(roles, critical=("size",))).collect() == [
        (1e10, None),
        (-2.5, 2014),
    ]


def test_double_overflow_is_unparseable(spark):
    raw_df = create_cars_df(spark, make_car(engine="9" * 400))
    assert clean(raw_df).count() == 0
    assert dropped_rows(raw_df).first().unreadable_columns == ["engine"]


def test_number_pattern_is_configurable(spark):
    signed_roles = replace(CAR_ROLES, number_pattern="(-?[0-9.]+)")
    assert (
        clean(create_cars_df(spark, make_car(max_power="-76 bhp")), signed_roles)
        .first()
        .max_power
        == -76.0
    )


def test_extra_columns_with_special_characters_pass_through(spark):
    raw_df = create_cars_df(spark, make_car()).withColumn("paint `no.` 1", F.lit("red"))
    assert clean(raw_df).first()["paint `no.` 1"] == "red"


def test_roles_json_round_trip():
    assert ColumnRoles.from_json(CAR_ROLES.to_json()) == CAR_ROLES


@pytest.mark.parametrize("numeric", [(), ("price",), ("a", "a"), ("a.b",)])
def test_invalid_roles_are_rejected(numeric):
    with pytest.raises(ValueError):
        ColumnRoles("price", numeric)
