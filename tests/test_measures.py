"""Exact half-up means and percentages."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketstar.functions.measures import mean, pct


def _one(spark, expr, **cols):
    row = spark.range(1).select(*[F.lit(v).alias(k) for k, v in cols.items()]).select(expr.alias("x")).first()
    return row.x


def test_mean_half_up(spark):
    assert _one(spark, mean(F.col("s"), F.col("n")), s=Decimal("100.01"), n=2) == Decimal("50.01")
    assert _one(spark, mean(F.col("s"), F.col("n")), s=Decimal("324.51"), n=2) == Decimal("162.26")
    assert _one(spark, mean(F.col("s"), F.col("n")), s=Decimal("895.98"), n=4) == Decimal("224.00")


def test_mean_is_rounded_once(spark):
    # 100.00 spread over 20,001 lines is 0.0049997..., which must round to 0.00.
    assert _one(spark, mean(F.col("s"), F.col("n")), s=Decimal("100.00"), n=20001) == Decimal("0.00")


def test_pct(spark):
    assert _one(spark, pct(F.col("a"), F.col("b")), a=Decimal("5841936.16"), b=Decimal("15586040.05")) == Decimal("37.48")
    growth = pct(F.col("c") - F.col("b"), F.col("b"))
    assert _one(spark, growth, b=Decimal("549126.80"), c=Decimal("883224.71")) == Decimal("60.84")
    assert _one(spark, growth, b=Decimal("300.00"), c=Decimal("400.00")) == Decimal("33.33")
    assert _one(spark, growth, b=Decimal("300.00"), c=Decimal("200.00")) == Decimal("-33.33")


def test_zero_denominator_is_null(spark):
    assert _one(spark, pct(F.col("a"), F.col("b")), a=Decimal("1.00"), b=Decimal("0.00")) is None
