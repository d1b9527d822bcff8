"""Configuration for time series definitions and data cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from demandloom.functions.parsing import ISO_FORMAT
from demandloom.schema import DATE, KEYS

INFERRED_LAYOUT = "guess"


@dataclass(frozen=True)
class SeriesSpec:
    """The key and ordering columns that define a time series.

    A series consists of all rows with the same non-null ``keys``, ordered by ``time``. Ties are
    broken by ``sequence``, which must be unique among the tied rows. Without a sequence column,
    the remaining columns break ties, so the order never depends on partitioning.
    """

    keys: tuple[str, ...] = KEYS
    time: str = DATE
    sequence: str | None = None


FEED_SERIES = SeriesSpec(sequence="line_id")
HISTORY_SERIES = SeriesSpec(sequence="record_id")


@dataclass(frozen=True)
class CleaningRules:
    """Business rules for data cleaning.

    Attributes:
        date_layout: Accepted format or formats for raw dates; see ``parse_date``. In batch
            cleaning, ``INFERRED_LAYOUT`` infers the format from each input's first date.
        capacity_ratio: Multiple of demand used to impute missing capacity.
        unit_prices: Dollars per unit per day by exact service name, used to impute missing costs.
        default_price: Fallback price for services not in ``unit_prices``.
        availability_floor: Minimum availability percentage. Lower values are clamped to it.
        availability_ceiling: Maximum valid availability. Higher values are replaced.
        availability_replacement: Replacement for availability values above the ceiling.
        fence_width: IQR multiplier that sets how far outside the quartiles the outlier bounds lie.
        erase_unkeyed_demand: Whether to set demand to null in rows with a missing series key.
        column_types: SQL types for additional columns, so they are compared as typed values.
            Strings that can't be cast become null. Unlisted columns are left unchanged.
    """

    date_layout: str | Sequence[str] = "ymd_dash"
    capacity_ratio: float = 1.25
    unit_prices: Mapping[str, float] = field(default_factory=lambda: {"Compute": 0.085})
    default_price: float = 0.022
    availability_floor: float = 99.0
    availability_ceiling: float = 100.0
    availability_replacement: float = 99.99
    fence_width: float = 1.5
    erase_unkeyed_demand: bool = True
    column_types: Mapping[str, str] = field(default_factory=dict)


DEFAULT_RULES = CleaningRules()
# The daily feed has date-only values. Other exports, including cleaned tables, may have timestamps.
EXPORT_RULES = CleaningRules(date_layout=ISO_FORMAT)
