"""Property tests: exact half-up rounding of ratios and of decimal text, compared with Python's Decimal."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskpulse.functions.numeric import ratio, round_to, truncated_mean
from deskpulse.functions.parsing import parse_decimal


def _half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r.q for r in df.select(round_to(ratio(F.col("a"), F.col("b")), 4, 20).alias("q")).collect()]
    assert got == [_half_up(Decimal(a) / Decimal(b), 4) for a, b in pairs]


decimal_text = st.builds(
    lambda sign, whole, frac: f"{sign}{whole}" + (f".{frac}" if frac else ""),
    st.sampled_from(["", "-"]),
    st.integers(0, 9999),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=8)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(decimal_text, min_size=1, max_size=200))
def test_decimal_text_rounds_half_up_or_is_null(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_decimal("t", 6, 2).alias("v")).collect()]
    for text, value in zip(texts, got):
        exact = _half_up(Decimal(text), 2)
        assert value == (exact if abs(exact) < 10000 else None), text


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 999999), min_size=1, max_size=60))
def test_truncated_mean(spark, cents):
    df = spark.createDataFrame([(Decimal(c).scaleb(-2),) for c in cents], "x decimal(8,2)")
    got = df.agg(truncated_mean(F.sum("x"), F.count("x")).alias("m")).first().m
    exact = sum(Decimal(c).scaleb(-2) for c in cents) / len(cents)
    assert got == exact.quantize(Decimal("0.000001"), rounding="ROUND_DOWN")
