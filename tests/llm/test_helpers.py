"""Test array packing, skew-resistant grouping and connected components."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from demandloom.llm.arrays import pack_cells, unpack_cells
from demandloom.llm.components import find_connected_components
from demandloom.llm.grouping import (
    deduplicate_by_id,
    with_group_aggregates,
    with_offsets,
)
from tests.support import assert_same_rows, make_df, setting, to_tuples

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(
    st.lists(st.lists(st.tuples(LONGS, LONGS), min_size=1)),
    st.booleans(),
    st.integers(1, 99),
)
def test_pack_unpack_round_trip(cells, ascending, repeats):
    rows = np.array(
        [row for cell in cells for row in cell * repeats], np.int64
    ).reshape(-1, 2)
    lengths = np.array([len(cell) * repeats for cell in cells], np.int64)
    packed = pack_cells(list(rows.T), lengths, ascending).to_pylist()
    columns, actual_lengths = unpack_cells(packed, 2, ascending)
    assert (columns.T == rows).all() and (actual_lengths == lengths).all()


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")]
    deduped_df = deduplicate_by_id(make_df(spark, "id long, row string", rows), "id")
    assert_same_rows(deduped_df, [(1, "a"), (2, None), (3, "c")])


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("id", "0 AS key", "xxhash64(id) AS draw")
    with (
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        totals_df = with_group_aggregates(
            skewed_df, ["key"], "id", {"least": col("id")}, {"n": lit(1)}
        )
        offsets_df = with_offsets(skewed_df, ["key"], ["draw"], lit(2))
        for df in (totals_df, offsets_df):
            assert (
                max(n for _, n in to_tuples(df.groupBy(spark_partition_id()).count()))
                < 2000
            )
    assert to_tuples(totals_df.select("least", "n").distinct()) == [(0, 8000)]
    assert [row.before for row in offsets_df.orderBy("draw").collect()] == list(
        range(0, 16000, 2)
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(500, n) for n in range(200, 400)], (900, 900)]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 400), 500]
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, "a long, b long", edges)), expected
    )
