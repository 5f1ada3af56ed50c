"""How persons change over time: where they live, and what they had bought by the end of each month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.measures import TOTAL, lines, revenue

PERSON = "customer_unique_id"


def address_history(purchases: DataFrame, buyer_rows: DataFrame) -> DataFrame:
    """One row per person and period with one zip code, as their purchases show it.

    A period lasts until the person's next purchase from another zip code; the last one is open.  Of purchases at the same
    time the one with the largest ``order_id`` counts.  Purchases without a time or a zip code show nothing.
    """
    accounts = buyer_rows.where("zip_code is not null").select("customer_id", PERSON, "zip_code").distinct()
    seen = (purchases.where("purchase_timestamp is not null").select("order_id", "customer_id", "purchase_timestamp")
            .join(accounts, "customer_id").groupBy(PERSON, "purchase_timestamp")
            .agg(F.max(F.struct("order_id", "zip_code")).alias("shown")))
    in_time = Window.partitionBy(PERSON).orderBy("valid_from")
    places = seen.select(PERSON, F.col("shown.zip_code").alias("zip_code"), F.col("purchase_timestamp").alias("valid_from"))
    moves = places.withColumn("before", F.lag("zip_code").over(in_time)).where("before is null or before != zip_code").drop("before")
    return moves.withColumn("valid_to", F.lead("valid_from").over(in_time))


def month_snapshots(lines_df: DataFrame, last_month: date = date(2018, 5, 1), horizon_days: int = 90) -> DataFrame:
    """Every person's purchases so far at each month's end, and whether they buy again within ``horizon_days``.

    Rows run from the month of the first purchase to ``last_month``.  Running totals are formed over the months with
    purchases only; each then stands for the months up to the next purchase.
    """
    sold = lines_df.where(F.col(PERSON).isNotNull()).withColumn("month", F.trunc("full_date", "month"))
    monthly = sold.groupBy(PERSON, "month").agg(
        lines().alias("line_count"), revenue().alias("revenue"), F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"))
    new_categories = (sold.groupBy(PERSON, "category_english").agg(F.min("month").alias("month"))
                      .groupBy(PERSON, "month").agg(F.count("category_english").alias("category_count")))
    in_time = Window.partitionBy(PERSON).orderBy("month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = monthly.join(new_categories, [PERSON, "month"], "left").select(
        PERSON, "month", "last_day",
        F.sum("line_count").over(so_far).alias("line_count"),
        F.sum("revenue").over(so_far).cast(TOTAL).alias("revenue"),
        F.sum(F.coalesce("category_count", F.lit(0))).over(so_far).alias("category_count"),
        F.lead("month").over(in_time).alias("next_month"),
        F.lead("first_day").over(in_time).alias("next_day"))
    until = F.least(F.add_months("next_month", -1), F.lit(last_month))
    months = F.explode(F.expr("sequence(month, until, interval 1 month)"))
    ends = (states.where(F.col("month") <= F.lit(last_month)).withColumn("until", until)
            .withColumn("month_end", months).withColumn("month_end", F.last_day("month_end")))
    return ends.select(
        PERSON, "month_end", "line_count", "revenue", "category_count",
        F.datediff("month_end", "last_day").alias("days_since_last"),
        F.coalesce(F.col("next_day") <= F.date_add("month_end", horizon_days), F.lit(False)).alias("buys_again"))
