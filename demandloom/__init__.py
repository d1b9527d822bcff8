"""Clean, audit, featurize and forecast daily demand and capacity series on Spark."""

from demandloom.plans.preparation.audit import audit
from demandloom.plans.preparation.cleaning import clean
from demandloom.plans.preparation.end_to_end import prepare
from demandloom.plans.preparation.featurize import featurize
from demandloom.session import build_session
from demandloom.spec import CleaningRules, SeriesSpec

__all__ = [
    "CleaningRules",
    "SeriesSpec",
    "audit",
    "build_session",
    "clean",
    "featurize",
    "prepare",
]
