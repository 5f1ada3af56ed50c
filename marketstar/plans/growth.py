"""Year-on-year growth and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.measures import TOTAL, half_up_ratio, pct
from marketstar.plans import sales


def _change(base, current):
    return pct(current - base, base)


def kpi_yoy(lines_df: DataFrame, base: int = 2017, current: int = 2018) -> DataFrame:
    """Gross value, delivered revenue and lines of two years, with their change in percent."""
    def rev(year, delivered=False):
        cond = F.col("year") == year
        if delivered:
            cond = cond & (F.col("order_status") == "delivered")
        return F.sum(F.when(cond, F.col("total_amount"))).cast("decimal(20,2)")

    def cnt(year):
        return F.count_if(F.col("year") == year).cast("decimal(20,2)")

    one = lines_df.where(F.col("year").isin(base, current)).agg(
        rev(base).alias("gmv_b"), rev(current).alias("gmv_c"),
        rev(base, True).alias("net_b"), rev(current, True).alias("net_c"),
        cnt(base).alias("n_b"), cnt(current).alias("n_c"),
    )
    rows = one.select(F.explode(F.array(
        F.struct(F.lit("gmv").alias("metric"), F.col("gmv_b").alias("b"), F.col("gmv_c").alias("c")),
        F.struct(F.lit("net_revenue").alias("metric"), F.col("net_b").alias("b"), F.col("net_c").alias("c")),
        F.struct(F.lit("total_orders").alias("metric"), F.col("n_b").alias("b"), F.col("n_c").alias("c")),
    )).alias("m"))
    return rows.select(
        F.col("m.metric").alias("metric"),
        F.col("m.b").alias("base_value"),
        F.col("m.c").alias("current_value"),
        _change(F.col("m.b"), F.col("m.c")).alias("change_pct"),
    )


def category_yoy(lines_df: DataFrame, base: int = 2017, current: int = 2018) -> DataFrame:
    """Revenue per category in two years and its growth; NULL growth when a year is missing."""
    df = lines_df.where(F.col("year").isin(base, current))
    agg = df.groupBy("category_english").agg(
        F.sum(F.when(F.col("year") == base, F.col("total_amount"))).cast("decimal(20,2)").alias("base_revenue"),
        F.sum(F.when(F.col("year") == current, F.col("total_amount"))).cast("decimal(20,2)").alias("current_revenue"),
    )
    return agg.withColumn("growth_pct", _change(F.col("base_revenue"), F.col("current_revenue")))


def state_concentration(lines_df: DataFrame, n: int = 3) -> DataFrame:
    """Revenue share of the top ``n`` buyer states, of all others, and of the bottom ``n``.

    The ranking windows run over the per-state result, one row per state.
    """
    states = sales.revenue_by_buyer_state(lines_df).select("state", "revenue")
    order = [F.col("revenue").desc_nulls_first(), F.col("state").asc_nulls_last()]
    ranked = states.select(
        "revenue",
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("states"),
    )
    one = ranked.agg(
        F.sum("revenue").alias("total"),
        F.sum(F.when(F.col("rank") <= n, F.col("revenue"))).alias("top"),
        F.sum(F.when(F.col("rank") > n, F.col("revenue"))).alias("rest"),
        F.sum(F.when(F.col("rank") > F.col("states") - n, F.col("revenue"))).alias("bottom"),
    )
    z = F.lit(0)
    return one.select(
        pct(F.coalesce("top", z), F.col("total")).alias("top_share"),
        pct(F.coalesce("rest", z), F.col("total")).alias("rest_share"),
        pct(F.coalesce("bottom", z), F.col("total")).alias("bottom_share"),
    )


def revenue_change_drivers(lines_df: DataFrame, base: int = 2017, current: int = 2018) -> DataFrame:
    """Each category's revenue change split exactly into overall volume, value per line and shift between categories."""
    sold = lines_df.where(F.col("year").isin(base, current) & F.col("total_amount").isNotNull())
    amount = lambda year: F.coalesce(F.sum(F.when(F.col("year") == year, F.col("total_amount"))), F.lit(0)).cast(TOTAL)
    per = sold.groupBy("category_english").agg(
        amount(base).alias("base_revenue"), amount(current).alias("current_revenue"),
        *(F.count_if(F.col("year") == year).alias(name) for year, name in ((base, "q0"), (current, "q1"))))
    everything = Window.partitionBy()  # one row per category
    per = per.withColumns({"all0": F.sum("q0").over(everything), "all1": F.sum("q1").over(everything)})
    b, c = F.col("base_revenue"), F.col("current_revenue")
    zero = F.lit(0).cast(TOTAL)
    per = per.withColumns({
        "volume_effect": F.coalesce(half_up_ratio(b * (F.col("all1") - F.col("all0")), F.when(F.col("q0") > 0, F.col("all0"))), zero),
        "price_effect": F.coalesce(half_up_ratio(c * F.col("q0") - b * F.col("q1"), F.nullif("q0", F.lit(0))), zero)})
    mix = (c - b - F.col("volume_effect") - F.col("price_effect")).cast(TOTAL)
    return per.select("category_english", "base_revenue", "current_revenue", "volume_effect", "price_effect", mix.alias("mix_effect"))
