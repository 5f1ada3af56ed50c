"""Runnable jobs: each takes a session and the folder of raw input tables.

These are the entry points a scheduler calls.  Every job reads the raw inputs (the star is
built once per session and folder and shared), runs one analysis and returns its result as
a DataFrame.  Jobs that store output write below the session's shared folder
(``spark.checkpoint.dir``) in a fresh sub-folder per run, unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.numbering import with_positions
from marketstar.plans import (
    approx, basket, buyer_months, customers, growth, households, lost_sales, operations, person_history, quality, reach, rfm, sales, views,
)
from marketstar.plans.warehouse import dim_time, dimension_for, raw_for, star_for
from marketstar.session import new_work_dir, only_result
from marketstar.sinks import incremental, reports, warehouse_store
from marketstar.streaming import jobs as stream_jobs
from marketstar.streaming import matching
from marketstar.sources import raw as sources


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).lines


# Raw inputs -------------------------------------------------------------------------------

load_customers = sources.load_customers
load_products = sources.load_products
load_categories = sources.load_categories
load_geolocation = sources.load_geolocation
load_orders = sources.load_orders
load_order_items = sources.load_order_items


# Warehouse --------------------------------------------------------------------------------

def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number product rows 1..n in product_id order (byte order, NULL last)."""
    products = sources.load_products(spark, source_dir).select("product_id")
    return with_positions(products, [F.col("product_id").asc_nulls_last()], name="product_key") \
        .select("product_id", "product_key")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_for(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_for(spark, source_dir, "dim_products")


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_for(spark, source_dir, "dim_geography")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).fact_sales


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Build the star from raw files (``parquet`` or ``csv``), audit keys, store the five tables; row counts per table."""
    star = star_for(spark, source_dir, fmt)
    target = warehouse_dir or new_work_dir(spark, "warehouse")
    return warehouse_store.write_warehouse(star, target)


def write_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the five warehouse tables (replacing earlier versions); counts read back."""
    star = star_for(spark, source_dir)
    target = warehouse_dir or new_work_dir(spark, "warehouse")
    return warehouse_store.write_warehouse(star, target)


def incremental_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str,
                        batch_id: str | None = None) -> DataFrame:
    """Add the raw files in ``source_dir`` to the incremental warehouse at ``warehouse_dir``.

    ``batch_id`` names the arrival (default: the folder name); loading the same arrival
    again changes nothing.  Returns the row count of each warehouse table.
    """
    new = sources.read_raw_inputs(spark, source_dir)
    name = batch_id or source_dir.rstrip("/").rsplit("/", 1)[-1]
    return incremental.refresh_warehouse(spark, warehouse_dir, new, name)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_store.audit_of(star_for(spark, source_dir))


# Data quality -----------------------------------------------------------------------------

def fact_row_count(spark, source_dir):
    return quality.fact_row_count(_lines(spark, source_dir))


def null_key_count(spark, source_dir):
    return quality.null_key_count(_lines(spark, source_dir))


def status_distribution(spark, source_dir):
    return quality.status_distribution(_lines(spark, source_dir))


def sales_date_range(spark, source_dir):
    return quality.sales_date_range(_lines(spark, source_dir))


def load_quality_report(spark, source_dir):
    return quality.load_quality_report(_lines(spark, source_dir))


def fact_drop_reasons(spark, source_dir):
    return quality.fact_drop_reasons(raw_for(spark, source_dir))


def duplicate_row_report(spark, source_dir):
    return quality.duplicate_row_report(raw_for(spark, source_dir))


def zip_state_conflicts(spark, source_dir):
    return quality.zip_state_conflicts(sources.load_geolocation(spark, source_dir))


def city_spelling_variants(spark, source_dir):
    return quality.city_spelling_variants(sources.load_geolocation(spark, source_dir))


def untranslated_categories(spark, source_dir):
    raw = raw_for(spark, source_dir)
    return quality.untranslated_categories(raw.product_rows, raw.category_names, raw.purchase_lines)


def late_row_quarantine(spark, source_dir, output_dir: str | None = None):
    """Write loadable and quarantined purchases to their own tables; return the quarantined."""
    loadable, quarantined = quality.split_late_rows(sources.load_orders(spark, source_dir))
    target = output_dir or new_work_dir(spark, "quarantine")
    reports.store_table(loadable, f"{target}/loadable_purchases")
    stored = reports.store_table(quarantined, f"{target}/quarantined_purchases")
    return stored.select("order_id", "purchase_timestamp", "reason")


# Sales reports ----------------------------------------------------------------------------

def yearly_revenue(spark, source_dir):
    return sales.yearly_revenue(_lines(spark, source_dir))


def monthly_revenue(spark, source_dir):
    return sales.monthly_revenue(_lines(spark, source_dir))


def top_states(spark, source_dir):
    return sales.top_states(_lines(spark, source_dir))


def state_revenue_share(spark, source_dir):
    return sales.state_revenue_share(_lines(spark, source_dir))


def top_categories_by_revenue(spark, source_dir):
    return sales.top_categories_by_revenue(_lines(spark, source_dir))


def top_categories_by_aov(spark, source_dir):
    return sales.top_categories_by_aov(_lines(spark, source_dir))


def gmv_by_year(spark, source_dir):
    return sales.gmv_by_year(_lines(spark, source_dir))


def net_revenue_by_year(spark, source_dir):
    return sales.net_revenue_by_year(_lines(spark, source_dir))


def category_by_year(spark, source_dir):
    return sales.category_by_year(_lines(spark, source_dir))


def seasonal_top_categories(spark, source_dir):
    return sales.seasonal_top_categories(_lines(spark, source_dir))


def state_category_revenue(spark, source_dir):
    return sales.state_category_revenue(_lines(spark, source_dir))


def daily_revenue(spark, source_dir):
    star = star_for(spark, source_dir)
    return sales.daily_revenue(star.lines, star.dim_time)


def running_revenue_by_month(spark, source_dir):
    return sales.running_revenue_by_month(_lines(spark, source_dir))


def weekend_vs_weekday_revenue(spark, source_dir):
    return sales.weekend_vs_weekday_revenue(_lines(spark, source_dir))


# Customers --------------------------------------------------------------------------------

def repeat_vs_one_time(spark, source_dir):
    return customers.repeat_vs_one_time(_lines(spark, source_dir))


def average_ltv(spark, source_dir):
    return customers.average_ltv(_lines(spark, source_dir))


def retention_rate(spark, source_dir):
    return customers.retention_rate(_lines(spark, source_dir))


def monthly_retention(spark, source_dir):
    return customers.monthly_retention(_lines(spark, source_dir))


def top_customers(spark, source_dir):
    return customers.top_customers(_lines(spark, source_dir))


def cohort_retention_matrix(spark, source_dir):
    return customers.cohort_retention_matrix(_lines(spark, source_dir))


def new_vs_returning_revenue(spark, source_dir):
    return customers.new_vs_returning_revenue(_lines(spark, source_dir))


def first_purchase_per_person(spark, source_dir):
    return customers.first_purchase_per_person(_lines(spark, source_dir))


def pareto_customer_share(spark, source_dir):
    return customers.pareto_customer_share(_lines(spark, source_dir))


def multi_account_persons(spark, source_dir):
    return customers.multi_account_persons(sources.load_customers(spark, source_dir))


def late_delivery_by_state(spark, source_dir):
    return customers.late_delivery_by_state(sources.load_orders(spark, source_dir),
                                            sources.load_customers(spark, source_dir))


# Payments, deliveries and sellers ---------------------------------------------------------

def monthly_payment_mix(spark, source_dir):
    return operations.monthly_payment_mix(sources.load_orders(spark, source_dir), sources.load_payments(spark, source_dir))


def payment_reconciliation(spark, source_dir):
    return operations.payment_reconciliation(
        sources.load_orders(spark, source_dir), sources.load_order_items(spark, source_dir),
        sources.load_payments(spark, source_dir))


def order_backlog_by_day(spark, source_dir):
    return operations.order_backlog_by_day(sources.load_orders(spark, source_dir), dim_time(spark))


def seller_scorecard(spark, source_dir):
    return operations.seller_scorecard(sources.load_order_items(spark, source_dir), sources.load_orders(spark, source_dir))


# RFM --------------------------------------------------------------------------------------

def _rfm(spark, source_dir) -> DataFrame:
    star = star_for(spark, source_dir)
    if "rfm" not in star.extras:
        star.extras["rfm"] = rfm.rfm_table(star.lines)
    return star.extras["rfm"]


def rfm_metrics(spark, source_dir):
    return rfm.rfm_metrics(_lines(spark, source_dir))


def rfm_scores(spark, source_dir):
    return _rfm(spark, source_dir).drop("rfm_score", "customer_segment")


def rfm_segments(spark, source_dir):
    return _rfm(spark, source_dir)


def rfm_distribution(spark, source_dir):
    return rfm.rfm_distribution(_rfm(spark, source_dir))


def rfm_segment_table(spark, source_dir, table_dir: str | None = None):
    """Store one segment row per person (replacing the previous table) and return it."""
    target = table_dir or new_work_dir(spark, "rfm_segments")
    return reports.store_table(_rfm(spark, source_dir), target)


# Views and growth -------------------------------------------------------------------------

def v_gmv_by_year(spark, source_dir):
    return views.register_views(_lines(spark, source_dir))["v_gmv_by_year"]


def v_revenue_by_state(spark, source_dir):
    return views.register_views(_lines(spark, source_dir))["v_revenue_by_state"]


def v_category_performance(spark, source_dir):
    return views.register_views(_lines(spark, source_dir))["v_category_performance"]


def v_retention_monthly(spark, source_dir):
    return views.register_views(_lines(spark, source_dir))["v_retention_monthly"]


def sales_dashboard_refresh(spark, source_dir):
    return views.dashboard_refresh(_lines(spark, source_dir))


def kpi_yoy(spark, source_dir):
    return growth.kpi_yoy(_lines(spark, source_dir))


def category_yoy(spark, source_dir):
    return growth.category_yoy(_lines(spark, source_dir))


def state_concentration(spark, source_dir):
    return growth.state_concentration(_lines(spark, source_dir))


# Exports ----------------------------------------------------------------------------------

def export_state_report(spark, source_dir, path: str | None = None):
    """Revenue by buyer state as a headed CSV; returns the file read back."""
    report = views.v_revenue_by_state(_lines(spark, source_dir))
    return reports.export_csv(report, path or new_work_dir(spark, "state_report"))


def export_category_report(spark, source_dir, path: str | None = None):
    """Category revenue per year (2017, 2018) as a headed CSV; returns the file read back."""
    report = sales.category_by_year(_lines(spark, source_dir))
    return reports.export_csv(report, path or new_work_dir(spark, "category_report"))


# Approximate analyses ---------------------------------------------------------------------

def category_pairs_in_orders(spark, source_dir):
    return basket.category_pairs(_lines(spark, source_dir))


def heavy_hitter_products(spark, source_dir):
    return approx.heavy_hitter_products(sources.load_order_items(spark, source_dir))


def approx_distinct_persons_by_month(spark, source_dir):
    return approx.approx_distinct_persons_by_month(_lines(spark, source_dir))


def approx_line_value_quantiles(spark, source_dir):
    return approx.approx_line_value_quantiles(_lines(spark, source_dir))


def monthly_category_share(spark, source_dir):
    return sales.monthly_category_share(_lines(spark, source_dir))


def rfm_segment_by_state(spark, source_dir):
    found = _lines(spark, source_dir)
    return rfm.segments_by_state(rfm.rfm_table(found), found, raw_for(spark, source_dir).purchases)


def rfm_segment_migration(spark, source_dir):
    return rfm.segment_migration(_lines(spark, source_dir))


# Streaming --------------------------------------------------------------------------------

def _streams(spark, source_dir):
    orders = stream_jobs.stream_table(spark, sources.table_path(source_dir, "purchases"), "purchases")
    lines = stream_jobs.stream_table(spark, sources.table_path(source_dir, "purchase_lines"), "purchase_lines")
    return orders, lines


def streaming_order_dedup(spark, source_dir, work_dir: str | None = None):
    """Stream the purchases file(s) of ``source_dir`` into a de-duplicated order table."""
    work = work_dir or new_work_dir(spark, "order_dedup")
    orders = stream_jobs.stream_table(spark, sources.table_path(source_dir, "purchases"), "purchases")
    return stream_jobs.run_order_dedup(orders, f"{work}/orders", f"{work}/_checkpoint")


def streaming_fact_append(spark, source_dir, work_dir: str | None = None):
    """Stream orders and lines into the stored fact, resolved against static dimensions."""
    work = work_dir or new_work_dir(spark, "fact_append")
    orders, lines = _streams(spark, source_dir)
    return stream_jobs.run_fact_append(orders, lines, raw_for(spark, source_dir), f"{work}/fact_sales",
                                       f"{work}/_checkpoint")


def streaming_daily_gmv(spark, source_dir, work_dir: str | None = None):
    """Maintain GMV per purchase day while orders and lines stream in."""
    work = work_dir or new_work_dir(spark, "daily_gmv")
    orders, lines = _streams(spark, source_dir)
    return stream_jobs.run_daily_gmv(orders, lines, raw_for(spark, source_dir), f"{work}/daily_gmv",
                                     f"{work}/_checkpoint")


# End-to-end run ---------------------------------------------------------------------------

def full_analysis_run(spark, source_dir, run_dir: str | None = None):
    """Warehouse, checks, reports, KPIs, segments and views in one restartable run."""
    from marketstar.plans import analysis_run
    return analysis_run.run(raw_for(spark, source_dir), run_dir or new_work_dir(spark, "analysis_run"))


# Models -----------------------------------------------------------------------------------

def rfm_kmeans_clusters(spark, source_dir):
    from marketstar.plans import models
    return models.rfm_kmeans_clusters(_lines(spark, source_dir))


def repeat_purchase_propensity(spark, source_dir):
    from marketstar.plans import models
    return models.repeat_purchase_propensity(_lines(spark, source_dir))


def monthly_gmv_forecast(spark, source_dir):
    from marketstar.plans import models
    return models.monthly_gmv_forecast(_lines(spark, source_dir))


def _contacts(spark, source_dir):
    return spark.read.parquet(sources.table_path(source_dir, "account_contacts"))


def customer_identity_resolution(spark, source_dir):
    from marketstar.plans import models
    return only_result(spark, lambda: models.customer_identity_resolution(
        sources.load_customers(spark, source_dir), _contacts(spark, source_dir)))


def identity_linking_quality(spark, source_dir):
    from marketstar.plans import models
    return only_result(spark, lambda: models.linking_quality(
        sources.load_customers(spark, source_dir), _contacts(spark, source_dir)))


def streaming_unmatched_orders(spark, source_dir, work_dir: str | None = None):
    """Match orders and lines while both stream in; what is still without a counterpart after all have arrived."""
    work = work_dir or new_work_dir(spark, "matching")
    matching.run_matching(*_streams(spark, source_dir), f"{work}/rows", f"{work}/_checkpoint")
    return matching.unmatched(spark, f"{work}/rows", f"{work}/_checkpoint")


def next_purchase_curve(spark, source_dir):
    return customers.next_purchase_curve(_lines(spark, source_dir))


def revenue_change_drivers(spark, source_dir):
    return growth.revenue_change_drivers(_lines(spark, source_dir))


def misspelt_category_report(spark, source_dir):
    return lost_sales.misspelt_categories(raw_for(spark, source_dir), star_for(spark, source_dir))


def unlocated_zip_sales(spark, source_dir):
    return lost_sales.unlocated_zips(raw_for(spark, source_dir), star_for(spark, source_dir))


def buyers_by_month_span(spark, source_dir, table_dir: str | None = None):
    """Store the months in which each person bought, then count the distinct buyers of every span of months."""
    table = table_dir or new_work_dir(spark, "buyer-months")
    buyer_months.store_months(_lines(spark, source_dir), table, "all")
    return buyer_months.buyers_by_span(spark, table)


def contact_groups(spark, source_dir):
    return only_result(spark, lambda: households.contact_groups(
        sources.load_customers(spark, source_dir), _contacts(spark, source_dir)))


def customer_address_history(spark, source_dir, path: str | None = None):
    """Store each person's zip codes with the time each was valid; returns the stored table."""
    raw = raw_for(spark, source_dir)
    return reports.store_table(person_history.address_history(raw.purchases, raw.buyer_rows), path or new_work_dir(spark, "address-history"))


def person_month_snapshots(spark, source_dir, path: str | None = None):
    """Store how every person stood at each month's end; returns the stored table."""
    return reports.store_table(person_history.month_snapshots(_lines(spark, source_dir)), path or new_work_dir(spark, "person-months"))


def sales_in_reach(spark, source_dir):
    star = star_for(spark, source_dir)
    return reach.sales_in_reach(star.lines, star.dim_geography, raw_for(spark, source_dir).geo_points)
