"""Customer metrics: lifetime value, repeat buying, retention and cohorts.

A person is ``customer_unique_id``; one person may buy under several accounts.  Per-person
aggregations rely on map-side partial aggregation, so a person (or the NULL person) holding
a large share of the lines is reduced before the shuffle.  Windows partitioned by person
only ever see one row per person and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.measures import lines, mean, pct, revenue
from marketstar.operators.numbering import with_positions

PERSON = "customer_unique_id"


def per_person(lines_df: DataFrame) -> DataFrame:
    """Lines and spend per person (the NULL person is one group)."""
    return lines_df.groupBy(PERSON).agg(
        lines().alias("n_lines"),
        F.sum("total_amount").alias("spend"),
        F.max("full_date").alias("last_date"),
    )


def repeat_vs_one_time(lines_df: DataFrame) -> DataFrame:
    """Persons with more than one line ('Repeat') versus exactly one ('One-time')."""
    tagged = per_person(lines_df).select(
        F.when(F.col("n_lines") > 1, "Repeat").otherwise("One-time").alias("status"))
    return tagged.groupBy("status").agg(F.count(F.lit(1)).alias("customer_count"))


def average_ltv(lines_df: DataFrame) -> DataFrame:
    """Mean historical spend per person, rounded once."""
    spends = per_person(lines_df)
    return spends.agg(mean(F.sum("spend"), F.count("spend")).alias("avg_ltv"))


def retention_rate(lines_df: DataFrame) -> DataFrame:
    """Persons with more than one line, all persons, and the percentage of repeaters."""
    stats = per_person(lines_df).agg(
        F.count_if(F.col("n_lines") > 1).alias("repeat_customers"),
        F.count(F.lit(1)).alias("total_unique_customers"),
    )
    return stats.select("repeat_customers", "total_unique_customers",
                        pct(F.col("repeat_customers"), F.col("total_unique_customers")).alias("retention_rate"))


def top_customers(lines_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` persons with the highest total spend."""
    spend = lines_df.groupBy(PERSON).agg(revenue().alias("total_spent"))
    return spend.orderBy(F.col("total_spent").desc_nulls_first(), F.col(PERSON).asc_nulls_last()).limit(n)


def person_months(lines_df: DataFrame) -> DataFrame:
    """One row per (person, month) with lines, non-NULL persons only, with the person's
    first purchase day and first month."""
    pm = (lines_df.where(F.col(PERSON).isNotNull())
          .groupBy(PERSON, "year", "month")
          .agg(F.min("full_date").alias("month_first_date"),
               F.sum("total_amount").alias("month_spend")))
    by_person = Window.partitionBy(PERSON)
    return (pm.withColumn("first_date", F.min("month_first_date").over(by_person))
            .withColumn("cohort_month", F.trunc("first_date", "month")))


def monthly_retention(lines_df: DataFrame, pct_name: str = "retention_percentage") -> DataFrame:
    """For each month, its buyers and the share whose first purchase day came earlier.

    A second purchase inside a person's first month does not count as a repeat.
    """
    pm = person_months(lines_df)
    stats = pm.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("month_first_date") > F.col("first_date")).alias("repeat_customers"),
    )
    return stats.withColumn(pct_name, pct(F.col("repeat_customers"), F.col("total_customers"))) \
        .orderBy("year", "month")


def cohort_retention_matrix(lines_df: DataFrame) -> DataFrame:
    """Active persons per first-purchase-month cohort and whole months since it."""
    pm = person_months(lines_df).withColumn(
        "months_since",
        (F.col("year") * 12 + F.col("month") - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int"))
    grid = pm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return grid.withColumn("cohort_size", size.cast("bigint")).orderBy("cohort_month", "months_since")


def new_vs_returning_revenue(lines_df: DataFrame) -> DataFrame:
    """Monthly revenue of persons in their first purchase month versus returning persons."""
    pm = person_months(lines_df)
    is_new = (F.year("cohort_month") == F.col("year")) & (F.month("cohort_month") == F.col("month"))
    out = pm.groupBy("year", "month").agg(
        F.sum(F.when(is_new, F.col("month_spend"))).alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("month_spend"))).alias("returning_revenue"),
    )
    return out.select(
        "year", "month",
        F.coalesce("new_revenue", F.lit(0)).cast("decimal(20,2)").alias("new_revenue"),
        F.coalesce("returning_revenue", F.lit(0)).cast("decimal(20,2)").alias("returning_revenue"),
    ).orderBy("year", "month")


def first_purchase_per_person(lines_df: DataFrame) -> DataFrame:
    """Each person's first purchase day, spend on that day and smallest buyer state that day."""
    per_day = (lines_df.where(F.col(PERSON).isNotNull())
               .groupBy(PERSON, "full_date")
               .agg(revenue().alias("day_revenue"), F.min("buyer_state").alias("day_state")))
    first = per_day.groupBy(PERSON).agg(F.min(F.struct("full_date", "day_revenue", "day_state")).alias("f"))
    return first.select(
        PERSON,
        F.col("f.full_date").alias("first_date"),
        F.col("f.day_revenue").alias("first_day_revenue"),
        F.col("f.day_state").alias("first_state"),
    )


def pareto_customer_share(lines_df: DataFrame, top_fraction: float = 0.2) -> DataFrame:
    """Revenue share of the top ``top_fraction`` of persons by spend.

    Persons are ranked globally without a single-partition window (see
    :func:`marketstar.operators.numbering.with_positions`).
    """
    spend = lines_df.groupBy(PERSON).agg(revenue().alias("spend"))
    ranked = with_positions(spend, [F.col("spend").desc_nulls_last(), F.col(PERSON).asc_nulls_last()],
                            name="rank")
    out = ranked.agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("spend").alias("all_spend"),
        F.sum(F.when(F.col("rank") <= F.ceil(F.col("rank_total") * F.lit(top_fraction)), F.col("spend")))
        .alias("top_spend"),
    )
    top_persons = F.ceil(F.col("persons") * F.lit(top_fraction)).cast("bigint")
    return out.select(
        F.col("persons").cast("bigint").alias("persons"),
        top_persons.alias("top_persons"),
        pct(F.coalesce("top_spend", F.lit(0)), F.col("all_spend")).alias("top_share"),
    )


def multi_account_persons(buyer_rows: DataFrame) -> DataFrame:
    """Persons buying under two or more distinct accounts, with their accounts and zip codes."""
    distinct_rows = buyer_rows.where(F.col(PERSON).isNotNull()).select(PERSON, "customer_id", "zip_code").distinct()
    per = distinct_rows.groupBy(PERSON).agg(
        F.countDistinct("customer_id").alias("accounts"),
        F.countDistinct("zip_code").alias("zip_codes"),
    )
    return per.where(F.col("accounts") >= 2)


def late_delivery_by_state(purchases: DataFrame, buyer_rows: DataFrame) -> DataFrame:
    """Delivered orders per buyer state and the share delivered after the estimated day."""
    delivered = (purchases
                 .where((F.col("order_status") == "delivered") & F.col("delivered_customer_date").isNotNull())
                 .groupBy("order_id")
                 .agg(F.first("customer_id").alias("customer_id"),
                      F.max((F.col("delivered_customer_date").cast("date")
                             > F.col("estimated_delivery_date").cast("date"))).alias("late")))
    states = buyer_rows.groupBy("customer_id").agg(F.min("state").alias("state"))
    joined = delivered.join(states, "customer_id")
    out = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_orders"),
    )
    return out.withColumn("late_pct", pct(F.col("late_orders"), F.col("delivered_orders")))


def next_purchase_curve(lines_df: DataFrame, as_of: date = date(2018, 9, 3)) -> DataFrame:
    """Share of persons still waiting for their second purchase day, per month of the first one (product-limit estimate).

    Persons without a second day count as long as they have been observed, up to ``as_of``, and then drop out of the
    estimate instead of counting as lost.
    """
    days = lines_df.where(F.col(PERSON).isNotNull() & (F.col("full_date") <= F.lit(as_of)))
    # A person's distinct days are at most those of the calendar.
    persons = days.groupBy(PERSON).agg(F.array_sort(F.collect_set("full_date")).alias("d"))
    ended = persons.select(
        F.trunc(F.get("d", F.lit(0)), "month").alias("cohort_month"), F.get("d", F.lit(1)).isNotNull().alias("back"),
        F.datediff(F.coalesce(F.get("d", F.lit(1)), F.lit(as_of)), F.get("d", F.lit(0))).alias("days"))
    counts = ended.groupBy("cohort_month", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("back").alias("returned"))
    in_order = Window.partitionBy("cohort_month").orderBy("days")
    risk = counts.withColumn("at_risk", F.sum("n").over(in_order.rowsBetween(0, Window.unboundedFollowing))).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return risk.select("cohort_month", "days", "at_risk", "returned", share.alias("waiting_share"))
