"""Revenue reports over the fact lines.

"Orders" in these reports count fact lines (an order with two lines counts twice) and
revenue includes freight.  Every function takes the enriched lines of :class:`Star` and
aggregates them with map-side partial aggregation; top-k reports end in a bounded
``orderBy().limit()`` that Spark runs as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.calendar import month_name_of
from marketstar.functions.measures import lines, mean, pct, revenue

DEFAULT_YEARS = (2017, 2018)


def _line_stats(prefix_cols, total_orders="total_orders", revenue_name="revenue", aov_name=None):
    aggs = [lines().alias(total_orders), revenue().alias(revenue_name)]
    if aov_name:
        aggs += [F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n")]
    return aggs


def _with_aov(df: DataFrame, aov_name: str) -> DataFrame:
    return df.withColumn(aov_name, mean(F.col("_sum"), F.col("_n"))).drop("_sum", "_n")


def yearly_revenue(lines_df: DataFrame) -> DataFrame:
    """Lines and revenue per purchase year, in year order."""
    return (lines_df.groupBy("year")
            .agg(lines().alias("total_orders"), revenue().alias("total_revenue"))
            .orderBy("year"))


def monthly_revenue(lines_df: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Lines and revenue per month of the given years; months without lines are absent."""
    agg = (lines_df.where(F.col("year").isin(*years))
           .groupBy("year", "month")
           .agg(lines().alias("total_orders"), revenue().alias("revenue")))
    return agg.select("year", "month", month_name_of(F.col("month")).alias("month_name"),
                      "total_orders", "revenue").orderBy("year", "month")


def _top(df: DataFrame, metric: str, key: str, n: int) -> DataFrame:
    return df.orderBy(F.col(metric).desc_nulls_first(), F.col(key).asc_nulls_last()).limit(n)


def top_states(lines_df: DataFrame, n: int = 10) -> DataFrame:
    """Top states by revenue, the state taken from the zip's first location row."""
    agg = (lines_df.groupBy(F.col("geo_state").alias("state"))
           .agg(lines().alias("total_orders"), revenue().alias("revenue")))
    return _top(agg, "revenue", "state", n)


def revenue_by_buyer_state(lines_df: DataFrame) -> DataFrame:
    """Lines, revenue and revenue share per buyer-account state (NULL is a group).

    The grand total is a window over the grouped result, which has one row per state.
    """
    agg = (lines_df.groupBy(F.col("buyer_state").alias("state"))
           .agg(lines().alias("total_orders"), revenue().alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.withColumn("pct_share", pct(F.col("revenue"), total))


def state_revenue_share(lines_df: DataFrame) -> DataFrame:
    """Share of all revenue per buyer state, largest share first."""
    return (revenue_by_buyer_state(lines_df)
            .select("state", F.col("revenue").alias("state_revenue"),
                    F.col("pct_share").alias("percentage_share"))
            .orderBy(F.col("percentage_share").desc_nulls_first(), F.col("state").asc_nulls_last()))


def category_stats(lines_df: DataFrame, by=("category_english",), aov_name="avg_order_value") -> DataFrame:
    agg = lines_df.groupBy(*by).agg(*_line_stats(by, aov_name=aov_name))
    return _with_aov(agg, aov_name)


def top_categories_by_revenue(lines_df: DataFrame, n: int = 10) -> DataFrame:
    """Top categories by revenue over all years, with lines and mean line value."""
    return _top(category_stats(lines_df), "revenue", "category_english", n)


def top_categories_by_aov(lines_df: DataFrame, n: int = 10) -> DataFrame:
    """Top categories by rounded mean line value; a category with one line can win."""
    return _top(category_stats(lines_df), "avg_order_value", "category_english", n)


def gmv_by_year(lines_df: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Gross merchandise value per year (all statuses); ``years=None`` keeps every year."""
    df = lines_df if years is None else lines_df.where(F.col("year").isin(*years))
    return df.groupBy("year").agg(revenue().alias("gmv")).orderBy("year")


def net_revenue_by_year(lines_df: DataFrame, years=DEFAULT_YEARS, status: str = "delivered") -> DataFrame:
    """Revenue of lines whose status text equals ``status`` exactly, per year."""
    df = lines_df.where((F.col("order_status") == status) & F.col("year").isin(*years))
    return df.groupBy("year").agg(revenue().alias("net_revenue")).orderBy("year")


def category_by_year(lines_df: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Lines, revenue and mean line value per category and year, by revenue descending."""
    df = lines_df if years is None else lines_df.where(F.col("year").isin(*years))
    stats = category_stats(df, by=("category_english", "year"), aov_name="aov")
    return stats.select("category_english", "year", "total_orders", "revenue", "aov").orderBy(
        F.col("revenue").desc_nulls_first(), "category_english", "year")


def seasonal_top_categories(lines_df: DataFrame, month: int = 11, n: int = 10) -> DataFrame:
    """Top categories by revenue in one calendar month, all years pooled."""
    agg = (lines_df.where(F.col("month") == month)
           .groupBy("category_english").agg(revenue().alias("revenue")))
    return _top(agg, "revenue", "category_english", n)


def state_category_revenue(lines_df: DataFrame) -> DataFrame:
    """Lines and revenue for every buyer state and category pair."""
    return (lines_df.groupBy(F.col("buyer_state").alias("state"), "category_english")
            .agg(lines().alias("total_orders"), revenue().alias("revenue")))


def daily_revenue(lines_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and revenue for every calendar day, days without sales as 0 and 0.00."""
    per_day = lines_df.groupBy("full_date").agg(lines().alias("n"), revenue().alias("r"))
    days = calendar.select("full_date")
    return (days.join(per_day, "full_date", "left")
            .select("full_date",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("r", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
            .orderBy("full_date"))


def monthly_series(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("year", "month").agg(lines().alias("total_orders"), revenue().alias("revenue"))


def running_revenue_by_month(lines_df: DataFrame) -> DataFrame:
    """Monthly revenue with its running total and the change against the previous month.

    The windows run over the monthly series, one row per month of the calendar.
    """
    w = Window.orderBy("year", "month")
    monthly = monthly_series(lines_df)
    prev = F.lag("revenue").over(w)
    return monthly.select(
        "year", "month", "revenue",
        F.sum(F.coalesce("revenue", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(20,2)").alias("cumulative_revenue"),
        pct(F.col("revenue") - prev, prev).alias("mom_change_pct"),
    ).orderBy("year", "month")


def weekend_vs_weekday_revenue(lines_df: DataFrame) -> DataFrame:
    """Lines and revenue on weekend days versus weekdays, per year."""
    return (lines_df.groupBy("year", F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))
            .agg(lines().alias("total_orders"), revenue().alias("revenue"))
            .orderBy("year", "is_weekend"))


def monthly_category_share(lines_df: DataFrame) -> DataFrame:
    """Revenue of each English category per month and its share of the month's revenue."""
    by_category = lines_df.groupBy("year", "month", "category_english").agg(revenue().alias("revenue"))
    month = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return by_category.select("year", "month", "category_english", "revenue",
                              F.when(month != 0, pct(F.col("revenue"), month)).alias("share_pct"))
