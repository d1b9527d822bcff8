"""Report what cleaning drops, imputes and caps, per line and aggregated by series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from demandloom.functions.values import moved
from demandloom.operators.cleaning import cap_outliers
from demandloom.operators.feed import parse_fields
from demandloom.plans.preparation.cleaning import (
    CAPPED_COLUMNS,
    deduplicate_lines,
    impute_lines,
)
from demandloom.schema import AVAILABILITY, CAPACITY, COST, DATE, DEMAND, KEYS, MEASURES
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_feed
from demandloom.spec import DEFAULT_RULES, CleaningRules


def trace_cleaning(
    feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each retained line's cleaned measures, plus ``read_<name>`` and ``filled_<name>``.

    Reuses the cleaning pipeline's steps so that the reports stay in sync with it.
    """
    deduplicated_df = deduplicate_lines(feed_df, rules).select(
        "line_id", *KEYS, *MEASURES, f"{COST}_junk"
    )
    original_df = deduplicated_df.withColumns(
        {f"read_{name}": col(name) for name in MEASURES}
    )
    imputed_df = impute_lines(stage(original_df), rules)
    imputed_df = imputed_df.withColumns(
        {f"filled_{name}": col(name) for name in MEASURES}
    )
    return cap_outliers(imputed_df, CAPPED_COLUMNS, width=rules.fence_width)


def build_change_log(
    feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per line and applied ``rule_name``, with the old and new values."""
    trace_df = trace_cleaning(feed_df, rules)
    availability = col(f"read_{AVAILABILITY}")
    is_demand_nulled = isnotnull(f"read_{DEMAND}") & isnull(f"filled_{DEMAND}")
    entries = array(
        _repair_log_entry("fill_demand", DEMAND, _was_filled(DEMAND)),
        _repair_log_entry("erase_demand", DEMAND, is_demand_nulled),
        _repair_log_entry("fill_capacity", CAPACITY, _was_filled(CAPACITY)),
        _repair_log_entry("fill_cost", COST, _was_filled(COST)),
        _repair_log_entry(
            "replace_availability",
            AVAILABILITY,
            availability > rules.availability_ceiling,
        ),
        _repair_log_entry(
            "clip_availability", AVAILABILITY, availability < rules.availability_floor
        ),
        _change_log_entry(
            "cap_demand", f"filled_{DEMAND}", DEMAND, _was_capped(DEMAND)
        ),
        _change_log_entry(
            "cap_capacity", f"filled_{CAPACITY}", CAPACITY, _was_capped(CAPACITY)
        ),
    )
    changes_df = (
        trace_df.select("line_id", explode(entries).alias("entry"))
        .filter(isnotnull("entry"))
        .select("line_id", "entry.*")
    )
    drop_reason = when(isnull(DATE), "drop_bad_date").otherwise("drop_duplicate")
    dropped_df = (
        parse_fields(feed_df, rules.date_layout)
        .select("line_id", drop_reason.alias("rule_name"))
        .join(trace_df, "line_id", "left_anti")
    )
    return changes_df.unionByName(dropped_df, allowMissingColumns=True)


def summarize_impact_by_series(
    feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count lines by outcome and sum demand before and after cleaning, per key pair (even null)."""
    parsed_df = parse_fields(feed_df, rules.date_layout).select(
        *KEYS, lit(False).alias("is_kept"), isnull(DATE).alias("has_bad_date")
    )
    cleaned_df = trace_cleaning(feed_df, rules).withColumn("is_kept", lit(True))
    n_kept = count_if("is_kept")
    return (
        parsed_df.unionByName(cleaned_df, allowMissingColumns=True)
        .groupBy(*KEYS)
        .agg(
            count("has_bad_date").alias("n_lines"),
            count_if("has_bad_date").alias("n_bad_date"),
            (count_if(~col("has_bad_date")) - n_kept).alias("n_duplicate"),
            n_kept.alias("n_kept"),
            count_if(_was_filled(DEMAND)).alias("n_filled"),
            count_if(_was_capped(DEMAND)).alias("n_capped"),
            F.sum(f"read_{DEMAND}").alias("demand_before"),
            F.sum(DEMAND).alias("demand_after"),
        )
    )


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed line and value that cleaning drops or changes, with the rule applied."""
    return build_change_log(read_feed(spark, data_dir))


def cleaning_impact_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the feed's demand is dropped, imputed or capped in each series."""
    return summarize_impact_by_series(read_feed(spark, data_dir))


def _was_filled(name: str) -> Column:
    return isnull(f"read_{name}") & isnotnull(f"filled_{name}")


def _was_capped(name: str) -> Column:
    return moved(col(f"filled_{name}"), col(name))


def _repair_log_entry(rule_name: str, measure: str, condition: Column) -> Column:
    return _change_log_entry(
        rule_name, f"read_{measure}", f"filled_{measure}", condition
    )


def _change_log_entry(
    rule_name: str, old_col: str, new_col: str, condition: Column
) -> Column:
    entry_sql = f"named_struct('rule_name', '{rule_name}', 'old_value', {old_col}, 'new_value', {new_col})"
    return when(condition, expr(entry_sql))
