"""Distinct buyers of any span of months, from a small stored table that each load adds to.

Every load stores one number per person, with a bit for each month in which they bought.  Loads merge by joining the bits, so no
earlier sale is read again, and a load stored twice changes nothing.

A person is missing from a span if it lies in a gap between two of their months.  Counting persons by gap gives a
table no larger than the calendar's pairs of months, from which all spans follow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.calendar import CALENDAR_START

MONTHS = 36
PERSON = "customer_unique_id"


def store_months(lines_df: DataFrame, table_dir: str, load_id: str, start: date = CALENDAR_START) -> None:
    """Store (or replace) the months in which the persons of one load's fact lines bought."""
    month = (F.year("full_date") - start.year) * 12 + F.month("full_date") - start.month
    bits = lines_df.where(F.col(PERSON).isNotNull()).select(PERSON, F.pow(F.lit(2), month).cast("long").alias("months"))
    bits.groupBy(PERSON).agg(F.bit_or("months").alias("months")).write.mode("overwrite").parquet(f"{table_dir}/load={load_id}")


def buyers_by_span(spark: SparkSession, table_dir: str, start: date = CALENDAR_START, months: int = MONTHS) -> DataFrame:
    """Distinct buyers for every first and last month of the calendar, over all stored loads."""
    persons = (spark.read.schema(f"{PERSON} string, months long").parquet(table_dir)
               .groupBy(PERSON).agg(F.bit_or("months").alias("months")))
    # A person's months between two bounds outside the calendar; neighbours enclose a gap.
    bought = F.filter(F.sequence(F.lit(0), F.lit(months - 1)), lambda m: F.col("months").bitwiseAND(F.pow(F.lit(2), m).cast("long")) != 0)
    stops = F.concat(F.array(F.lit(-1)), bought, F.array(F.lit(months)))
    gaps = (persons.select(F.explode(F.arrays_zip(F.slice(stops, 1, months + 1).alias("after"), F.slice(stops, 2, months + 1).alias("before"))).alias("gap"))
            .where("gap.before is not null and gap.before > gap.after + 1").groupBy("gap.after", "gap.before").agg(F.count(F.lit(1)).alias("n")))
    spans = lambda low, high: F.explode(F.flatten(F.transform(F.sequence(low, high), lambda a: F.transform(
        F.sequence(a, high), lambda b: F.struct(a.alias("first"), b.alias("last"))))))
    missing = (gaps.select("n", spans(F.col("after") + 1, F.col("before") - 1).alias("span"))
               .groupBy("span").agg(F.sum("n").alias("missing")))
    # The number of all persons is one figure.
    total = persons.count()
    month = lambda n: F.add_months(F.lit(start), n)
    return (spark.range(1).select(spans(F.lit(0), F.lit(months - 1)).alias("span")).join(missing, "span", "left")
            .select(month(F.col("span.first")).alias("first_month"), month(F.col("span.last")).alias("last_month"),
                    (F.lit(total) - F.coalesce("missing", F.lit(0))).cast("long").alias("buyers")))
