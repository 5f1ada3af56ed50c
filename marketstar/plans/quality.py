"""Data-quality checks on the raw inputs and the built warehouse.

All checks are aggregations that Spark partially aggregates on the map side; anti joins
find orphans.  Nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.calendar import CALENDAR_END, CALENDAR_START, purchase_day
from marketstar.functions.text import normal_city
from marketstar.sources.raw import RawInputs
from marketstar.sources.schemas import TEXT_LIMITS

FOREIGN_KEYS = {
    "customer_key": "dim_customers",
    "product_key": "dim_products",
    "geography_key": "dim_geography",
    "time_key": "dim_time",
}
PRIMARY_KEYS = {
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_time": "time_key",
    "dim_geography": "geography_key",
    "fact_sales": "sale_id",
}
NATURAL_KEYS = {"dim_customers": "customer_id", "dim_products": "product_id", "dim_geography": "zip_code"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fact_row_count(fact: DataFrame) -> DataFrame:
    """Number of fact lines."""
    return fact.agg(F.count(F.lit(1)).alias("row_count"))


def _null_key(fact: DataFrame):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in FOREIGN_KEYS])


def null_key_count(fact: DataFrame) -> DataFrame:
    """Fact lines missing any of the four dimension keys (0 after a correct load)."""
    return fact.agg(F.count_if(_null_key(fact)).alias("null_key_rows"))


def status_distribution(fact: DataFrame) -> DataFrame:
    """Lines per exact order-status text."""
    return fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("line_count"))


def sales_date_range(lines_df: DataFrame) -> DataFrame:
    """First and last purchase day that has a sale."""
    return lines_df.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"))


def load_quality_report(lines_df: DataFrame) -> DataFrame:
    """The post-load checks as (check, value) text rows."""
    one = lines_df.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(_null_key(lines_df)).alias("null_key_rows"),
        F.min("full_date").alias("first"),
        F.max("full_date").alias("last"),
    )
    scalars = one.select(F.explode(F.array(
        F.struct(F.lit("fact_rows").alias("check"), F.col("fact_rows").cast("string").alias("value")),
        F.struct(F.lit("null_key_rows").alias("check"), F.col("null_key_rows").cast("string").alias("value")),
        F.struct(F.lit("first_sale_date").alias("check"), F.date_format("first", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("last_sale_date").alias("check"), F.date_format("last", "yyyy-MM-dd").alias("value")),
    )).alias("c")).select("c.check", "c.value")
    statuses = status_distribution(lines_df).select(
        F.concat(F.lit("status:"), F.coalesce("order_status", F.lit(""))).alias("check"),
        F.col("line_count").cast("string").alias("value"))
    return scalars.unionByName(statuses)


def _repeated_rows(df: DataFrame, key: str, with_nulls: bool) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("n") > 1
    if with_nulls:
        bad = bad | F.col(key).isNull()
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, foreign-key, natural-key and text-length violations, one row per rule."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(_repeated_rows(tables[table].select(key), key, True)
                     .select(F.lit(table).alias("table_name"), F.lit(f"pk:{key}").alias("rule"), "violations"))
    fact = tables["fact_sales"]
    for key, dim in FOREIGN_KEYS.items():
        orphans = (fact.select(key).where(F.col(key).isNotNull())
                   .join(tables[dim].select(key), key, "left_anti"))
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit("fact_sales").alias("table_name"), F.lit(f"fk:{key}").alias("rule"), "violations"))
    for table, key in NATURAL_KEYS.items():
        parts.append(_repeated_rows(tables[table].select(key), key, False)
                     .select(F.lit(table).alias("table_name"), F.lit(f"nk:{key}").alias("rule"), "violations"))
    for table, df in tables.items():
        cols = [c for c in df.columns if c in TEXT_LIMITS]
        if not cols:
            continue
        one = df.agg(*[F.count_if(F.length(c) > TEXT_LIMITS[c]).alias(c) for c in cols])
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(f"len:{c}").alias("rule"), F.col(c).alias("violations")) for c in cols
        ])).alias("r")).select(F.lit(table).alias("table_name"), "r.rule", "r.violations"))
    return _union(parts)


def key_violations(audit: DataFrame) -> DataFrame:
    """The primary- and foreign-key rules of an audit that have violations."""
    return audit.where(F.col("rule").rlike("^(pk|fk):") & (F.col("violations") > 0))


def fact_drop_reasons(raw: RawInputs, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Raw order lines counted by the first reason they miss the fact ('kept' if they do not)."""
    located = raw.geo_points.where(F.col("zip_code").isNotNull()).select("zip_code").distinct() \
        .withColumn("located", F.lit(True))
    buyers = (raw.buyer_rows.select("customer_id", "zip_code")
              .join(located, "zip_code", "left")
              .groupBy("customer_id")
              .agg(F.max(F.coalesce("located", F.lit(False))).alias("zip_ok")))
    day = purchase_day()
    orders = (raw.purchases.select("order_id", "customer_id", day.alias("day"))
              .join(buyers, "customer_id", "left")
              .groupBy("order_id")
              .agg(F.max(F.col("zip_ok").isNotNull()).alias("buyer_ok"),
                   F.max(F.coalesce("zip_ok", F.lit(False))).alias("zip_ok"),
                   F.max(F.coalesce(F.col("zip_ok"), F.lit(False))
                         & F.coalesce(F.col("day").between(F.lit(start), F.lit(end)), F.lit(False))).alias("day_ok"))
              .withColumn("order_ok", F.lit(True)))
    lookup = raw.category_names.select("category_portuguese").distinct().withColumn("translated", F.lit(True))
    products = (raw.product_rows.select("product_id", "category_portuguese")
                .join(lookup, "category_portuguese", "left")
                .groupBy("product_id")
                .agg(F.max(F.coalesce("translated", F.lit(False))).alias("translated"))
                .withColumn("product_ok", F.lit(True)))
    lines = (raw.purchase_lines.select("order_id", "product_id")
             .join(orders, "order_id", "left")
             .join(products, "product_id", "left"))
    reason = (F.when(F.col("order_ok").isNull(), "no_order")
              .when(~F.col("buyer_ok"), "no_buyer")
              .when(F.col("product_ok").isNull(), "no_product")
              .when(~F.col("translated"), "untranslated")
              .when(~F.col("zip_ok"), "no_zip")
              .when(~F.col("day_ok"), "out_of_calendar")
              .otherwise("kept"))
    return lines.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def duplicate_row_report(raw: RawInputs) -> DataFrame:
    """Rows, repeated rows (identical to an earlier row) and distinct rows of each raw input."""
    parts = []
    for name, df in raw.tables().items():
        cols = [c for c in df.columns if not (name == "geo_points" and c == "line_no")]
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    return _union(parts)


def zip_state_conflicts(geo_points: DataFrame) -> DataFrame:
    """Zip codes whose location rows name two or more states (after trimming and upper-casing)."""
    geo = geo_points.where(F.col("zip_code").isNotNull())
    per_zip = geo.groupBy("zip_code").agg(
        F.countDistinct(F.upper(F.trim("state"))).alias("state_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.struct("line_no", "state")).alias("first"),
    )
    return per_zip.where(F.col("state_count") >= 2).select(
        "zip_code", "state_count", "row_count", F.col("first.state").alias("first_state"))


def city_spelling_variants(geo_points: DataFrame) -> DataFrame:
    """Per zip: distinct raw city spellings and distinct names after text normalisation.

    Spellings are de-duplicated per zip first, so the normalisation runs once per distinct
    (zip, spelling), not once per location row.
    """
    spellings = (geo_points.where(F.col("zip_code").isNotNull() & F.col("city").isNotNull())
                 .select("zip_code", "city").distinct())
    return (spellings.withColumn("normal", normal_city(F.col("city")))
            .groupBy("zip_code")
            .agg(F.count(F.lit(1)).alias("raw_spellings"), F.countDistinct("normal").alias("normal_names")))


def untranslated_categories(product_rows: DataFrame, category_names: DataFrame,
                            purchase_lines: DataFrame) -> DataFrame:
    """Local category names missing from the lookup, with their products and order lines."""
    missing = product_rows.select("product_id", "category_portuguese").join(
        category_names.select("category_portuguese"), "category_portuguese", "left_anti")
    products = missing.groupBy("category_portuguese").agg(F.count(F.lit(1)).alias("products"))
    per_product = purchase_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    lines = (missing.select("category_portuguese", "product_id").distinct()
             .join(per_product, "product_id")
             .groupBy("category_portuguese").agg(F.sum("n").alias("lines")))
    return (products.join(lines, products["category_portuguese"].eqNullSafe(lines["category_portuguese"]), "left")
            .select(products["category_portuguese"], "products",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def quarantine_reason(start: date = CALENDAR_START, end: date = CALENDAR_END):
    day = purchase_day()
    return (F.when(day.isNull(), "no_purchase_time")
            .when(day < F.lit(start), "before_calendar")
            .when(day > F.lit(end), "after_calendar"))


def split_late_rows(purchases: DataFrame, start: date = CALENDAR_START,
                    end: date = CALENDAR_END) -> tuple[DataFrame, DataFrame]:
    """(loadable, quarantined) purchases; quarantined rows carry a reason."""
    tagged = purchases.withColumn("reason", quarantine_reason(start, end))
    loadable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return loadable, quarantined
