"""Banding, status labels and colours used by scores, measures and reports.

Each label is a chained ``when`` over a numeric column, so it stays a plain
SQL ``CASE`` inside generated code. The cut points below must match the
published KPI definitions exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Performance bands of the agent score, highest first: (lower bound, label).
PERFORMANCE_BANDS = [(90, "STAR"), (75, "HIGH"), (60, "GOOD"), (45, "NEEDS WORK")]
PERFORMANCE_FLOOR = "AT RISK"

# Score colours on the same cut points, highest first, then the colour below 45.
SCORE_COLOURS = ["#1DB954", "#4CAF50", "#2196F3", "#FF9800"]
SCORE_FLOOR_COLOUR = "#F44336"

# SLA compliance cut points (percent) with their label, traffic light and bar colour.
SLA_CUTS = [(90, "ON TARGET", "Green", "#1DB954"), (80, "WARNING", "Yellow", "#FF9800")]
SLA_FLOOR = ("BREACH RISK", "Red", "#F44336")

# Average handle time targets in seconds: good up to 240, warning up to 360.
AHT_GOOD_SEC = 240
AHT_ALERT_SEC = 360

# Tenure bands in days: (upper bound exclusive, label); everything else, NULL included, is 5+yr.
TENURE_BANDS = [(365, "<1yr"), (1095, "1-3yr"), (1825, "3-5yr")]
TENURE_TOP = "5+yr"

# Month-over-month SLA change (points) that counts as a real move.
TREND_POINTS = 2


def _cuts(value: Column, cuts: list[tuple[float, str]], floor: str) -> Column:
    expr = None
    for bound, label in cuts:
        expr = F.when(value >= bound, label) if expr is None else expr.when(value >= bound, label)
    return expr.otherwise(floor)


def performance_band(score: Column) -> Column:
    return _cuts(score, PERFORMANCE_BANDS, PERFORMANCE_FLOOR)


def score_colour(score: Column) -> Column:
    cuts = [(b, c) for (b, _), c in zip(PERFORMANCE_BANDS, SCORE_COLOURS)]
    return _cuts(score, cuts, SCORE_FLOOR_COLOUR)


def sla_status_label(pct: Column) -> Column:
    return _cuts(pct, [(b, lbl) for b, lbl, _, _ in SLA_CUTS], SLA_FLOOR[0])


def sla_traffic_light(pct: Column) -> Column:
    return _cuts(pct, [(b, light) for b, _, light, _ in SLA_CUTS], SLA_FLOOR[1])


def sla_bar_colour(pct: Column) -> Column:
    return _cuts(pct, [(b, colour) for b, _, _, colour in SLA_CUTS], SLA_FLOOR[2])


def aht_status(mean_sec: Column) -> Column:
    return F.when(mean_sec <= AHT_GOOD_SEC, "GOOD").when(mean_sec <= AHT_ALERT_SEC, "WARNING").otherwise("OVER TARGET")


def tenure_band(days: Column) -> Column:
    expr = None
    for bound, label in TENURE_BANDS:
        expr = F.when(days < bound, label) if expr is None else expr.when(days < bound, label)
    return expr.otherwise(TENURE_TOP)


def trend_arrow(change: Column) -> Column:
    return (
        F.when(change > TREND_POINTS, "▲ Improving")
        .when(change < -TREND_POINTS, "▼ Declining")
        .otherwise("► Stable")
    )
