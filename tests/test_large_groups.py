"""Check that skew-aware operators match brute-force results and distribute work across tasks."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from demandloom.operators.features import add_history
from demandloom.operators.groups import transform_by_group_size
from demandloom.operators.joins import fill_from_lookup, lookup_join
from demandloom.operators.quantiles import quantiles, time_quantiles
from demandloom.operators.ranks import with_running_totals
from demandloom.operators.skew import SLICE, TASK_ROWS_SETTING, plan_slices
from demandloom.spec import SeriesSpec
from tests.support import assert_same_rows, at, make_df, setting, to_tuples

SCHEMA = "id long, key string, time int, value double"
QUANTILES = [0, 0.1, 0.25, 1 / 3, 0.5, 0.75, 1]


@pytest.fixture(scope="module")
def skewed():
    """Return rows with a hot key, frequent null keys, many rare keys and skewed times and values."""
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 3 + ["warm"] * 2 + [""] * 7
    return [
        (
            row_id,
            key if (key := rng.choice(keys)) != "" else f"cold-{rng.randrange(60)}",
            rng.choice([5, rng.randrange(40)]),
            rng.choice([None] + [7.0] * 30 + [rng.uniform(-50, 50)] * 60),
        )
        for row_id in range(1500)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        groups[row[1]].append(row)
    return groups


def test_quantiles_by_group(spark, skewed, any_group_size):
    actual = dict(
        to_tuples(
            quantiles(make_df(spark, SCHEMA, skewed), ["value"], QUANTILES, ["key"])
        )
    )
    groups = group_by_key(skewed)
    assert actual.keys() == groups.keys() - {None}
    for key, result in actual.items():
        values = [row[3] for row in groups[key] if row[3] is not None]
        assert result == pytest.approx(np.quantile(values, QUANTILES))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.sampled_from([0.0, 1.0]) | st.floats(-1e6, 1e6), max_size=60
    )
)
def test_quantiles_match_numpy_for_arbitrary_values(spark, values):
    with setting(spark, TASK_ROWS_SETTING, 5):
        actual = quantiles(
            make_df(spark, "value double", zip(values)), ["value"], QUANTILES
        ).first()[0]
    non_null = [value for value in values if value is not None]
    assert actual == (
        pytest.approx(np.quantile(non_null, QUANTILES), abs=1e-6)
        if non_null
        else [None] * 7
    )


def test_quantiles_reject_percentages(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        quantiles(make_df(spark, SCHEMA, []), ["value"], [25])


def test_time_quantile_interpolates_between_timestamps(spark):
    df = make_df(spark, "time timestamp_ntz", [(at(n),) for n in range(5)])
    assert time_quantiles(df, "time", [0.8]) == [datetime(2024, 1, 4, 4, 48)]
    assert time_quantiles(df.limit(0), "time", [0.8]) == [None]


def test_time_quantile_handles_float_rounding_in_rank(spark, any_group_size):
    assert 0.7 * 90 < 63
    df = make_df(spark, "time timestamp_ntz", [(at(n),) for n in range(91)])
    assert time_quantiles(df, "time", [0.7]) == [at(63)]


def test_history_features(spark, skewed, any_group_size):
    spec = SeriesSpec(("key",), "time", "id")
    actual_df = add_history(
        make_df(spark, SCHEMA, skewed), "value", spec, [1, 30], [3, 17], [7, 14]
    )
    expected = []
    for key, rows in group_by_key(skewed).items():
        values = pd.Series([row[3] if key else None for row in rows], dtype=float)
        columns = [values.shift(1), values.shift(30)]
        columns += [values.rolling(size).mean() for size in (3, 17)]
        columns += [values.rolling(size).mean().shift(1) for size in (7, 14)]
        for row, *features in zip(rows, *columns):
            expected.append(
                (*row, *[None if np.isnan(value) else value for value in features])
            )
    assert_same_rows(actual_df, expected)


def test_running_totals(spark, skewed, any_group_size):
    actual_df = with_running_totals(
        make_df(spark, SCHEMA, skewed), ["key"], ["time", "id"], ["id"]
    )
    expected = []
    for rows in group_by_key(skewed).values():
        totals = list(accumulate(row[0] for row in rows))
        expected += [(*row, running, totals[-1]) for row, running in zip(rows, totals)]
    assert_same_rows(
        actual_df.select("id", "key", "time", "value", "id_running", "id_total"),
        expected,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join(spark, skewed, any_group_size, how):
    df = make_df(spark, SCHEMA, skewed)
    keys = ["hot", None, *[f"cold-{n}" for n in range(40)]]
    lookup_df = make_df(
        spark, "key string, label int", [(key, n) for n, key in enumerate(keys)]
    )
    actual_df = lookup_join(df, lookup_df, ["key"], how)
    assert actual_df.columns[:4] == df.columns
    assert_same_rows(
        actual_df, df.join(lookup_df, "key", how).select(*actual_df.columns)
    )


def test_fills_nulls_from_lookup(spark, skewed, any_group_size):
    rows = [(*row[:3], None) if row[0] % 3 else row for row in skewed]
    fill_values = {"hot": 1.5, "warm": None} | {
        f"cold-{n}": float(n) for n in range(40)
    }
    df = make_df(spark, SCHEMA, rows).withColumnRenamed("time", "dotted.name")
    actual_df = fill_from_lookup(
        df, make_df(spark, "key string, value double", fill_values.items()), ["key"]
    )
    expected = [
        (*row[:3], fill_values.get(row[1]) if row[3] is None else row[3])
        for row in rows
    ]
    assert_same_rows(actual_df, expected)


def test_slices_stay_within_row_limit(spark, skewed, small_tasks):
    df = make_df(spark, SCHEMA, skewed)
    sliced_df = plan_slices(df, ["key"], ["time", "id"]).assign(df)
    assert sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] <= 120


def test_sampled_slices_are_balanced_and_give_exact_results(spark):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key", "0 AS time", "double(id) AS value"
    )
    with setting(spark, TASK_ROWS_SETTING, 4_000):
        sliced_df = plan_slices(df, ["key"], ["time", "id"]).assign(df)
        lagged_df = add_history(
            df, "value", SeriesSpec(("key",), "time", "id"), lags=[100]
        )
        medians = dict(to_tuples(quantiles(df, ["value"], [0.5], ["key"])))
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] <= 2_000
    )
    assert (
        lagged_df.filter("key = -1 AND value - lag_100 = 300").count() == 30_000 - 100
    )
    assert medians[-1] == [89_997 / 2]


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, small_tasks
):
    lookup_df = spark.range(200).selectExpr(
        "if(id = 0, 'hot', concat('cold-', id)) AS key"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with setting(spark, "spark.sql.adaptive.enabled", False):
            joined_df = lookup_join(make_df(spark, SCHEMA, skewed), lookup_df, ["key"])
            key_partitions = to_tuples(joined_df.select("key", spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) >= 6
    )


def test_large_groups_bypass_in_memory_transform(spark, skewed, small_tasks):
    def make_label_transform(label):
        return lambda groups_df: groups_df.groupBy("key").agg(
            lit(label).alias("method")
        )

    df = make_df(spark, SCHEMA, skewed).dropna(subset="key")
    methods = dict(
        to_tuples(
            transform_by_group_size(
                df,
                ["key"],
                make_label_transform("small"),
                make_label_transform("large"),
            )
        )
    )
    assert {key for key, method in methods.items() if method == "large"} == {
        "hot",
        "warm",
    }
    assert methods.keys() == group_by_key(skewed).keys() - {None}
