"""Tests for parsing dates and numbers from strings. The malformed inputs are synthetic."""

import itertools
import math
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from demandloom.functions import parsing
from demandloom.functions.parsing import (
    MISSING_TOKENS,
    detect_date_format,
    null_if_missing,
)
from demandloom.functions.times import epoch_micros, from_epoch_micros
from demandloom.operators.cleaning import coerce_numeric, parse_time
from tests.support import make_df, to_tuples


def texts(spark, values):
    return make_df(
        spark, "given string, text string", [(value, value) for value in values]
    )


def test_parses_valid_numbers_and_nulls_invalid_ones(spark):
    expected = {
        "1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        " +2\t": 2.0,
        "-1.5E-1": -0.15,
        "007": 7.0,
    }
    invalid_values = ["1,000", "5%", "1d", "1f", "0x1p3", "inf", "NaN", "1e999", None]
    invalid_values += ["１２", "1 ", "\x011"]
    expected |= dict.fromkeys(invalid_values)
    assert dict(to_tuples(coerce_numeric(texts(spark, expected), ["text"]))) == expected


def test_numeric_parsing_matches_grammar_for_short_strings(spark):
    grammar = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
    candidates = [
        "".join(chars) for chars in itertools.product("09.+-eXpd \x00", repeat=5)
    ]
    for raw, parsed in to_tuples(coerce_numeric(texts(spark, candidates), ["text"])):
        is_number = grammar.fullmatch(raw) and math.isfinite(float(raw))
        assert parsed == (float(raw) if is_number else None), repr(raw)


def test_numeric_columns_are_cast_to_finite_doubles(spark):
    df = make_df(
        spark, "a int, b double", [(-(2**31), math.nan), (None, -math.inf), (2, 0.5)]
    )
    assert to_tuples(coerce_numeric(df, ["a", "b"])) == [
        (-(2**31), None),
        (None, None),
        (2.0, 0.5),
    ]


def test_parses_valid_dates_and_nulls_invalid_ones(spark):
    expected = {
        "2024-1-5": datetime(2024, 1, 5),
        "2024-02-29": datetime(2024, 2, 29),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31": datetime(2261, 12, 31),
    }
    expected |= dict.fromkeys(["2024-02-30", "01/05/2024", "2024-01"])
    expected |= dict.fromkeys(["2024-01-05 ", "2024-01-05\n"])
    expected |= dict.fromkeys(
        ["1677-12-31", "2262-01-01", "2024-01-05 00:00:00", "20240105", None]
    )
    assert dict(to_tuples(parse_time(texts(spark, expected), "text"))) == expected


def test_strict_mode_rejects_malformed_dates_but_allows_missing_values(spark):
    parsed_df = parse_time(texts(spark, ["NA", None]), "text", strict=True)
    assert to_tuples(parsed_df.select("text")) == [(None,), (None,)]
    with pytest.raises(Exception, match="Unreadable text: junk"):
        parse_time(texts(spark, ["junk"]), "text", strict=True).collect()


@pytest.mark.parametrize("layout", ["iso", ["iso", "dd.MM.yyyy HH:mm"]])
def test_timestamps_in_dst_gap_are_parsed_as_utc(spark, layout):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    iso_variants = ["2024-03-10T02:30", "2024-3-10 2:30:00", "2024-03-10T02:30:00Z"]
    expected = dict.fromkeys([*iso_variants, "2024-03-10T04:30:00+02:00"], dst_gap_time)
    expected["2024-03-10T02:30:00.250000001"] = dst_gap_time.replace(
        microsecond=250_000
    )
    expected["10.03.2024 02:30"] = None if layout == "iso" else dst_gap_time
    expected |= dict.fromkeys(
        ["2024-03-10T25:00", "9999-12-31T00:00", "2024", "now", "", None]
    )
    expected |= dict.fromkeys(
        ["30.02.2024 02:30", "1.3.2024 02:30", "10.03.2024 02:30 pm"]
    )
    assert (
        dict(to_tuples(parse_time(texts(spark, expected), "text", layout))) == expected
    )


def test_unknown_date_format_is_rejected(spark):
    with pytest.raises(ValueError, match="Unknown date layout"):
        parse_time(texts(spark, []), "text", "julian")


def test_date_formats_are_tried_in_order(spark):
    expected = {
        "2024-01-31": "ymd_dash",
        "2024/1/31": "ymd_slash",
        "01/02/2024": "mdy_slash",
        "13/02/2024": "dmy_slash",
        "2024-1-31 18:30:00": "ymd_time",
        "2024-01-31 24:00:00": None,
        "2024-01-31 23:59:60": None,
        "2024-01-31 8:30:00": None,
        "30/02/2024": None,
    }
    result_df = texts(spark, expected).withColumn(
        "text", detect_date_format(col("text"))
    )
    assert dict(to_tuples(result_df)) == expected


def test_missing_tokens_match_exactly(spark):
    expected = dict.fromkeys(MISSING_TOKENS) | {
        text: text for text in (" NA", "na", "none", " ")
    }
    assert len(MISSING_TOKENS) == 19
    assert (
        dict(
            to_tuples(
                texts(spark, expected).withColumn("text", null_if_missing("text"))
            )
        )
        == expected
    )


def test_epoch_micros_are_exact_for_dst_gap_and_extreme_dates(spark):
    times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1678, 1, 1, 0, 0, 0, 1),
        datetime.max,
    ]
    micros = epoch_micros(col("time"))
    df = make_df(spark, "time timestamp_ntz", zip(times)).select(
        micros, from_epoch_micros(micros)
    )
    assert to_tuples(df) == [
        ((t - datetime(1970, 1, 1)) // datetime.resolution, t) for t in times
    ]


def test_date_parsing_short_circuits_on_first_matching_format(spark, monkeypatch):
    original_parse_iso = parsing._parse_iso

    def fail_if_already_parsed(text):
        return original_parse_iso(
            when(text == "01-31-2024", raise_error("read twice")).otherwise(text)
        )

    monkeypatch.setattr(parsing, "_parse_iso", fail_if_already_parsed)
    expected = {
        "01-31-2024": datetime(2024, 1, 31),
        "2024-02-01": datetime(2024, 2, 1),
        "x": None,
    }
    parsed_df = parse_time(
        texts(spark, expected), "text", ["MM-dd-yyyy", parsing.ISO_FORMAT]
    )
    assert dict(to_tuples(parsed_df)) == expected
