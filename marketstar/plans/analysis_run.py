"""One restartable run of the whole analysis, from raw files to stored reports.

Order: build and audit the star, store the five warehouse tables and the enriched lines,
run the checks, reports, KPIs and segments, store each result, register the views.  Every
stored output is committed with a ``_SUCCESS`` marker; a rerun with the same run folder
reads what is already committed (the warehouse included) and computes only the rest, so
a run restarted after a failure gives the same rows as an unbroken one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.plans import customers, quality, rfm, sales, views
from marketstar.plans.warehouse import Star, build_star, dim_time
from marketstar.sinks import warehouse_store
from marketstar.sources.raw import RawInputs

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "fact_row_count": lambda s: quality.fact_row_count(s.lines),
    "null_key_count": lambda s: quality.null_key_count(s.lines),
    "status_distribution": lambda s: quality.status_distribution(s.lines),
    "sales_date_range": lambda s: quality.sales_date_range(s.lines),
    "yearly_revenue": lambda s: sales.yearly_revenue(s.lines),
    "monthly_revenue": lambda s: sales.monthly_revenue(s.lines),
    "top_states": lambda s: sales.top_states(s.lines),
    "state_revenue_share": lambda s: sales.state_revenue_share(s.lines),
    "top_categories_by_revenue": lambda s: sales.top_categories_by_revenue(s.lines),
    "top_categories_by_aov": lambda s: sales.top_categories_by_aov(s.lines),
    "repeat_vs_one_time": lambda s: customers.repeat_vs_one_time(s.lines),
    "gmv_by_year": lambda s: sales.gmv_by_year(s.lines),
    "net_revenue_by_year": lambda s: sales.net_revenue_by_year(s.lines),
    "average_ltv": lambda s: customers.average_ltv(s.lines),
    "retention_rate": lambda s: customers.retention_rate(s.lines),
    "monthly_retention": lambda s: customers.monthly_retention(s.lines),
    "top_customers": lambda s: customers.top_customers(s.lines),
    "category_by_year": lambda s: sales.category_by_year(s.lines),
    "seasonal_top_categories": lambda s: sales.seasonal_top_categories(s.lines),
    "rfm_segments": lambda s: rfm.rfm_table(s.lines),
    "v_gmv_by_year": lambda s: views.v_gmv_by_year(s.lines),
    "v_revenue_by_state": lambda s: views.v_revenue_by_state(s.lines),
    "v_category_performance": lambda s: views.v_category_performance(s.lines),
    "v_retention_monthly": lambda s: views.v_retention_monthly(s.lines),
}
WAREHOUSE_OUTPUTS = ("dim_customers", "dim_products", "dim_geography", "dim_time", "fact_sales")


def _committed(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _stored_star(spark: SparkSession, run_dir: str) -> Star:
    wh = f"{run_dir}/warehouse"
    def read(table: str) -> DataFrame:
        return warehouse_store.read_table(spark, wh, table)

    lines = spark.read.parquet(f"{run_dir}/sales_lines")
    return Star(read("dim_customers"), read("dim_products"), read("dim_geography"), dim_time(spark), lines)


def run(raw: RawInputs, run_dir: str, parallel_jobs: int = 8) -> DataFrame:
    """Run everything into ``run_dir``; one row per output with the rows it holds."""
    spark = raw.purchases.sparkSession
    run_dir = run_dir.rstrip("/")
    if not (_committed(spark, f"{run_dir}/sales_lines")
            and all(_committed(spark, warehouse_store.table_path(f"{run_dir}/warehouse", t))
                    for t in warehouse_store.TABLES)):
        star = build_star(raw)
        warehouse_store.write_warehouse(star, f"{run_dir}/warehouse")
        star.lines.write.mode("overwrite").parquet(f"{run_dir}/sales_lines")
    star = _stored_star(spark, run_dir)
    views.register_views(star.lines)

    def stored(name: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
        path = f"{run_dir}/reports/{name}"
        if not _committed(spark, path):
            build().write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    counts = [(name, warehouse_store.read_table(spark, f"{run_dir}/warehouse", name).count())
              for name in WAREHOUSE_OUTPUTS]
    # The reports are independent jobs over the stored lines; submitting them from
    # several threads lets Spark run their stages side by side.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts += list(pool.map(lambda item: stored(item[0], lambda: item[1](star)), REPORTS.items()))
    counts.append(stored("rfm_distribution", lambda: rfm.rfm_distribution(
        spark.read.parquet(f"{run_dir}/reports/rfm_segments"))))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")
