"""Column names and schemas of the demand tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = "date"
DAY = "usage_day"
KEYS = ("region", "service_type")

DEMAND = "demand_units"
CAPACITY = "capacity_allocated"
COST = "cost_usd"
AVAILABILITY = "availability"
MEASURES = (DEMAND, CAPACITY, COST, AVAILABILITY)
COVARIATES = (
    "market_demand_index",
    "gdp_growth",
    "customer_growth_rate",
    "industry_mix_index",
)
NUMERIC_COLUMNS = MEASURES + COVARIATES
FIELDS = (DATE, *KEYS, *NUMERIC_COLUMNS)


def _fields(data_type: DataType, names: Iterable[str]) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# Timestamps are UTC values stored as TIMESTAMP_NTZ, so no result depends on the session time zone.
_TYPED_FIELDS = [
    StructField(DATE, TimestampNTZType()),
    *_fields(StringType(), KEYS),
    *_fields(DoubleType(), NUMERIC_COLUMNS),
]

FEED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *_fields(StringType(), FIELDS),
    ]
)

HISTORY_SCHEMA = StructType([StructField("record_id", LongType()), *_TYPED_FIELDS])

CORRECTIONS_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("record_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("change_type", StringType()),
        *_TYPED_FIELDS,
    ]
)

UPLOADS_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

READINGS_SCHEMA = StructType(
    [
        StructField("reading_id", LongType()),
        *_fields(TimestampNTZType(), ["read_at", "received_at"]),
        *_fields(StringType(), KEYS),
        *_fields(DoubleType(), [DEMAND, CAPACITY]),
    ]
)

DIRECTORY_SCHEMA = StructType(_fields(StringType(), ["region", "geography"]))

RATES_SCHEMA = StructType(
    [
        StructField("rate_id", LongType()),
        StructField("service_type", StringType()),
        StructField("valid_from", DateType()),
        StructField("unit_price", DoubleType()),
    ]
)
