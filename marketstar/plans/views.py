"""The four saved dashboard views, registered as temporary views for ``spark.sql`` users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.plans import customers, sales

VIEW_NAMES = ("v_gmv_by_year", "v_revenue_by_state", "v_category_performance", "v_retention_monthly")


def v_gmv_by_year(lines_df: DataFrame) -> DataFrame:
    """Gross merchandise value for every purchase year."""
    return sales.gmv_by_year(lines_df, years=None)


def v_revenue_by_state(lines_df: DataFrame) -> DataFrame:
    """Lines, revenue and revenue share per buyer state."""
    return sales.revenue_by_buyer_state(lines_df)


def v_category_performance(lines_df: DataFrame) -> DataFrame:
    """Lines, revenue and mean line value per category and year, all years."""
    return sales.category_by_year(lines_df, years=None)


def v_retention_monthly(lines_df: DataFrame) -> DataFrame:
    """Monthly buyers and the share who first bought in an earlier month."""
    return customers.monthly_retention(lines_df, pct_name="retention_pct")


BUILDERS = {
    "v_gmv_by_year": v_gmv_by_year,
    "v_revenue_by_state": v_revenue_by_state,
    "v_category_performance": v_category_performance,
    "v_retention_monthly": v_retention_monthly,
}

REVENUE_COLUMN = {"v_gmv_by_year": "gmv", "v_revenue_by_state": "revenue",
                  "v_category_performance": "revenue", "v_retention_monthly": None}


def register_views(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Register the four views under their names and return them."""
    out = {}
    for name, build in BUILDERS.items():
        view = build(lines_df)
        view.createOrReplaceTempView(name)
        out[name] = view
    return out


def dashboard_refresh(lines_df: DataFrame) -> DataFrame:
    """Recompute and register the views; one row per view with its row count and revenue total."""
    spark = lines_df.sparkSession
    register_views(lines_df)
    parts = []
    for name in VIEW_NAMES:
        view = spark.table(name)
        rev = REVENUE_COLUMN[name]
        total = F.sum(rev) if rev else F.lit(None)
        parts.append(view.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"),
                              total.cast("decimal(20,2)").alias("revenue_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
