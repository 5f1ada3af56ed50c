"""Star-schema warehouse: four dimensions and the sales fact.

The fact holds one row per order line resolved to all four dimensions.  Every join is an
inner join on exact text, so a line without its order, buyer account, translated product,
located zip or calendar day is left out, and repeated input rows multiply lines, exactly as
a relational load of the raw files does.

Plan shape: the order side (purchases, buyer accounts, first location row per zip) is joined
first, because it has one row per order.  Each keyed dimension is stored before the fact is
joined to it, so generated keys never change between the two, and Spark picks the joins from
the stored sizes.  The joined lines are written once to the shared folder
(:class:`Star.lines`), with both the buyer's and the zip's state, the category and the
purchase day, so reports aggregate a single table and never repeat the joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    in_calendar,
    is_weekend,
    month_name,
    purchase_day,
    time_key,
)
from marketstar.functions.ids import short_ids, whole_ids
from marketstar.functions.measures import line_amount
from marketstar.session import materialize, size_shuffles
from marketstar.sources.raw import RAW_TABLES, RawInputs, read_raw_inputs, table_path

FACT_COLUMNS = ["sale_id", "customer_key", "product_key", "geography_key", "time_key", "price",
                "freight_value", "total_amount", "order_status", "customer_unique_id"]


def dim_customers(buyer_rows: DataFrame) -> DataFrame:
    """Every buyer row with a distinct surrogate key; repeated rows stay separate rows."""
    return buyer_rows.select(
        F.monotonically_increasing_id().alias("customer_key"),
        "customer_id", "customer_unique_id", "zip_code", "city", "state",
    )


def dim_products(product_rows: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with an English category and a distinct surrogate key; others are dropped."""
    keyed = product_rows.select(F.monotonically_increasing_id().alias("product_key"),
                                "product_id", "category_portuguese")
    lookup = category_names.select("category_portuguese", "category_english")
    return keyed.join(lookup, "category_portuguese").select(
        "product_key", "product_id", "category_english")


def dim_geography(geo_points: DataFrame) -> DataFrame:
    """The lowest-``line_no`` row of each zip code, whole; its ``line_no`` is the key.

    An aggregation (not a window) picks the row, so a zip holding a large share of the
    rows is reduced on the map side before any shuffle.
    """
    first = (geo_points.where(F.col("zip_code").isNotNull())
             .groupBy("zip_code")
             .agg(F.min(F.struct("line_no", "city", "state")).alias("first")))
    return first.select(
        F.col("first.line_no").alias("geography_key"), "zip_code",
        F.col("first.city").alias("city"), F.col("first.state").alias("state"),
    )


def dim_time(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per calendar day, both ends included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d"))
    return days.select(
        time_key(F.col("d")).alias("time_key"),
        F.col("d").alias("full_date"),
        F.dayofmonth("d").alias("day"),
        F.month("d").alias("month"),
        month_name(F.col("d")).alias("month_name"),
        F.quarter("d").alias("quarter"),
        F.year("d").alias("year"),
        is_weekend(F.col("d")).alias("is_weekend"),
    )


def order_side(purchases: DataFrame, customers: DataFrame, geography: DataFrame,
               start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Orders of calendar days joined to their buyer row(s) and the buyer zip's first location row."""
    orders = (purchases
              .select("order_id", "customer_id", "order_status",
                      purchase_day().alias("full_date"))
              .where(in_calendar(F.col("full_date"), start, end)))
    buyers = customers.select("customer_key", "customer_id", "customer_unique_id", "zip_code",
                              F.col("state").alias("buyer_state"))
    geo = geography.select("geography_key", "zip_code", F.col("state").alias("geo_state"))
    return orders.join(buyers, "customer_id").join(geo, "zip_code")


def sales_lines(purchase_lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The enriched fact: one row per fact line with keys, measures and report attributes."""
    items = purchase_lines.select("order_id", "product_id", "price", "freight_value")
    resolved = items.join(products, "product_id").join(orders, "order_id")
    return resolved.select(
        F.monotonically_increasing_id().alias("sale_id"),
        "customer_key", "product_key", "geography_key",
        time_key(F.col("full_date")).alias("time_key"),
        "price", "freight_value",
        line_amount().alias("total_amount"),
        "order_status", "customer_unique_id",
        "order_id", "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        "buyer_state", "geo_state", "category_english",
    )


def resolve_keys(fact: DataFrame, customers: DataFrame, products: DataFrame, geography: DataFrame) -> DataFrame:
    """The fact with the ids, category and place that its keys point at, one row per fact row."""
    # Products come last, so that their texts aren't shuffled with the lines.
    resolved = (fact.join(short_ids(customers.select("customer_key", "customer_id")), "customer_key")
                .join(geography.select("geography_key", "zip_code", "city", "state"), "geography_key")
                .join(short_ids(products.select("product_key", "product_id", "category_english")), "product_key"))
    return whole_ids(resolved.select("customer_id", "product_id", "category_english", "zip_code", "city", "state", "time_key",
                                     "price", "freight_value", "total_amount", "order_status"))


@dataclass
class Star:
    """The five warehouse tables plus the enriched, materialized fact lines."""

    dim_customers: DataFrame
    dim_products: DataFrame
    dim_geography: DataFrame
    dim_time: DataFrame
    lines: DataFrame
    calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END)
    extras: dict = field(default_factory=dict)

    @property
    def fact_sales(self) -> DataFrame:
        return self.lines.select(*FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_geography": self.dim_geography,
            "dim_time": self.dim_time,
            "fact_sales": self.fact_sales,
        }


def build_dimension(raw: RawInputs, name: str) -> DataFrame:
    """One keyed dimension, stored in the shared folder so that its keys are fixed."""
    built = {"dim_customers": lambda: dim_customers(raw.buyer_rows),
             "dim_products": lambda: dim_products(raw.product_rows, raw.category_names),
             "dim_geography": lambda: dim_geography(raw.geo_points)}[name]()
    return materialize(built, name)


def build_star(raw: RawInputs, start: date = CALENDAR_START, end: date = CALENDAR_END,
               dimension: Callable[[str], DataFrame] | None = None) -> Star:
    """Build the warehouse from raw inputs.

    ``dimension`` returns a stored dimension by name where one exists already.  The joined
    lines are written once to the shared folder, which fixes their generated ids
    and lets every later report read files instead of repeating the joins.
    """
    spark = raw.purchases.sparkSession
    stored = dimension or (lambda name: build_dimension(raw, name))
    customers, products, geography = stored("dim_customers"), stored("dim_products"), stored("dim_geography")
    orders = order_side(short_ids(raw.purchases), short_ids(customers), geography, start, end)
    lines = materialize(whole_ids(sales_lines(short_ids(raw.purchase_lines), orders, short_ids(products))), "sales_lines")
    return Star(customers, products, geography, dim_time(spark, start, end), lines, (start, end))


_STARS: dict[tuple, Star] = {}
_RAW: dict[tuple, RawInputs] = {}
_DIMENSIONS: dict[tuple, DataFrame] = {}


def _key(spark: SparkSession, source_dir: str, fmt: str) -> tuple:
    return spark.sparkContext.applicationId, source_dir.rstrip("/"), fmt


def raw_for(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> RawInputs:
    """The raw inputs of ``source_dir``, opened once per session."""
    key = _key(spark, source_dir, fmt)
    if key not in _RAW:
        _RAW[key] = read_raw_inputs(spark, source_dir, fmt)
    return _RAW[key]


def dimension_for(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A stored dimension of ``source_dir``, built once per session; the fact's keys point at its rows."""
    key = (*_key(spark, source_dir, fmt), name)
    if key not in _DIMENSIONS:
        _DIMENSIONS[key] = build_dimension(raw_for(spark, source_dir, fmt), name)
    return _DIMENSIONS[key]


def star_for(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Star:
    """The star for ``source_dir``, built once per session and shared by every report."""
    key = _key(spark, source_dir, fmt)
    if key not in _STARS:
        size_shuffles(spark, [table_path(source_dir, t, fmt) for t in RAW_TABLES])
        _STARS[key] = build_star(raw_for(spark, source_dir, fmt),
                                 dimension=lambda name: dimension_for(spark, source_dir, name, fmt))
    return _STARS[key]


def forget_stars() -> None:
    """Drop the per-session caches, e.g. after the raw files changed."""
    _STARS.clear()
    _DIMENSIONS.clear()
    _RAW.clear()
