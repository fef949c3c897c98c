"""Fixed vocabularies: trip length bands, risk categories and map tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip length bands by total stops, right-closed: (0,10], (10,20], (20,50], (50,100].
TRIP_LENGTH_BANDS = (("short", 0, 10), ("medium", 10, 20), ("long", 20, 50), ("very_long", 50, 100))

# Hotspot risk categories by mean risk, right-closed: (0,.3], (.3,.5], (.5,.7], (.7,1].
RISK_CATEGORIES = (
    ("Low Risk", 0.0, 0.3),
    ("Medium Risk", 0.3, 0.5),
    ("High Risk", 0.5, 0.7),
    ("Very High Risk", 0.7, 1.0),
)

# Map marker tiers by mean risk: below .3 low, below .5 medium, below .7 high, else very_high.
MARKER_TIERS = (("low", 0.3), ("medium", 0.5), ("high", 0.7))

HIGH_RISK = 0.7
MEDIUM_RISK = 0.3


def right_closed_band(value: Column, bands) -> Column:
    """Name of the first ``(lo, hi]`` band holding ``value``; null outside all bands."""
    expr = None
    for name, lo, hi in bands:
        cond = (value > lo) & (value <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def trip_length_category(total_stops: Column, bands=TRIP_LENGTH_BANDS) -> Column:
    return right_closed_band(total_stops, bands)


def risk_category(avg_risk: Column) -> Column:
    return right_closed_band(F.round(avg_risk, 9), RISK_CATEGORIES)


def marker_tier(avg_risk: Column) -> Column:
    r = F.round(avg_risk, 9)
    expr = None
    for name, upper in MARKER_TIERS:
        expr = F.when(r < upper, F.lit(name)) if expr is None else expr.when(r < upper, F.lit(name))
    return expr.otherwise(F.lit("very_high"))
