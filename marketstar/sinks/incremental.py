"""Incremental warehouse: add newly arrived raw files to a stored star without rebuilding it.

After every refresh the stored tables hold exactly what a full build over all loads so far
would give, with the same inner-join semantics (repeated input rows multiply lines, rows
without a match are left out).  Only the work that new rows can change is redone.

Layout below the warehouse folder, every table split by ``load_batch``:

* ``staged/<input>/``   the raw rows of each load, kept because a later row (a category
                        translation, a second buyer row) can make earlier rows join;
* ``dim_customers/``    the buyer rows of each load, with surrogate keys;
* ``dim_products/``     the translated product rows each load adds:
                        new products x all translations, plus earlier products x new
                        translations;
* ``dim_geography/``    one full version per load, merged by zip code: a zip keeps its
                        lowest-``line_no`` row over all loads;
* ``dim_time/``         the calendar, written once;
* ``fact_sales/``       partitioned by ``sale_year`` and ``load_batch``;
* ``superseded/``       per load after the first, the orders whose fact lines it re-derived;
* ``outdated/<input>/`` per load, the keys of staged rows that it brought newer versions of;
* ``_batches/``         the load log: one ``started`` and one ``committed`` row per load.

Which orders a load touches: orders with new lines or a new order row, orders of buyers
with a new buyer row, orders holding lines of newly translated products, and orders of
buyers whose zip got a new first location row.  All of their lines are derived again from
the staged rows and written as the new load's fact lines; the lines earlier loads hold for
those orders are masked by ``superseded`` (merge on read), so no stored file is ever
rewritten.  A load whose orders are all new is therefore a pure append.

A load may also bring newer versions of known rows (``newer``): all its rows of a key then take the place of
the earlier ones, in the same way.  Only keys whose rows really differ are staged again, so a full export in which few
orders changed costs one comparison, not a second warehouse.

Restarts: every step writes only the new load's own partitions (replacing them on a
retry), and the ``committed`` row is written last.  Readers only see committed loads, so
a stop at any point leaves the earlier warehouse intact, and running the same load again
either finishes it or, once committed, changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from marketstar.functions.ids import short_ids, whole_ids
from marketstar.functions.measures import revenue
from marketstar.plans.warehouse import (
    FACT_COLUMNS,
    dim_time,
    order_side,
    resolve_keys,
    sales_lines,
)
from marketstar.session import input_bytes, materialize
from marketstar.sources.raw import RawInputs
from marketstar.sources.schemas import SCHEMAS

TABLES = ("dim_customers", "dim_products", "dim_geography", "dim_time", "fact_sales")
BATCH = "load_batch"
# Inputs whose rows may come again in a newer version, and what identifies them.
VERSION_KEYS = {"purchases": ["order_id"], "purchase_lines": ["order_id", "order_item_id"]}
_LOG_SCHEMA = ("batch_id string, seq long, state string, "
               "next_customer_key long, next_product_key long, next_sale_id long")
# Surrogate keys of a load are the previous load's next free key plus a per-load id;
# each committed log row records the next free key of every keyed table.  A load advances
# the keys by less than its partition count times 2**33, so a long lasts thousands of loads.
_KEYS = {"dim_customers": "customer_key", "dim_products": "product_key", "fact_sales": "sale_id"}


def _path(warehouse_dir: str, *parts: str) -> str:
    return "/".join([warehouse_dir.rstrip("/"), *parts])


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, StringType(), True)])


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table split by ``load_batch``; a table not written yet reads as empty."""
    full = _with_batch(schema) if BATCH not in schema.fieldNames() else schema
    try:
        return spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _of_batches(df: DataFrame, batches) -> DataFrame:
    return df.where(F.col(BATCH).isin(list(batches))) if batches else df.limit(0)


def _keyed(df: DataFrame, name: str, base: int) -> DataFrame:
    """Number rows with distinct keys from ``base`` up, without a shuffle or a sort."""
    return df.select((F.lit(base) + F.monotonically_increasing_id()).alias(name), "*")


def _next_key(spark: SparkSession, warehouse_dir: str, table: str, batch_id: str, base: int) -> int:
    """The first key above every key this load wrote to ``table`` (one column of one load)."""
    written = _read(spark, _path(warehouse_dir, table),
                    _schema(_DIM_SCHEMAS[table] if table != "fact_sales" else _FACT_SCHEMA))
    top = written.where(F.col(BATCH) == batch_id).agg(F.max(_KEYS[table])).first()[0]
    return base if top is None else max(base, top + 1)


def _write_part(df: DataFrame, warehouse_dir: str, table: str, batch_id: str) -> None:
    """Write (or, on a retry, replace) one load's partition of ``table``."""
    df.drop(BATCH).write.mode("overwrite").option("compression", "zstd").parquet(_path(warehouse_dir, table, f"{BATCH}={batch_id}"))


# Load log ---------------------------------------------------------------------------------

def batch_log(spark: SparkSession, warehouse_dir: str) -> list:
    """The load log: one row per load and state (a handful of rows per load)."""
    try:
        return spark.read.schema(_LOG_SCHEMA).json(_path(warehouse_dir, "_batches")).collect()
    except AnalysisException:
        return []


def _log(spark: SparkSession, warehouse_dir: str, batch_id: str, seq: int, state: str,
         next_keys: dict | None = None) -> None:
    keys = next_keys or {}
    row = spark.createDataFrame([(batch_id, seq, state, *[keys.get(t) for t in _KEYS])], _LOG_SCHEMA)
    row.coalesce(1).write.mode("append").json(_path(warehouse_dir, "_batches"))


def committed_batches(spark: SparkSession, warehouse_dir: str) -> dict[str, int]:
    """Committed loads and their sequence numbers."""
    return {r.batch_id: r.seq for r in batch_log(spark, warehouse_dir) if r.state == "committed"}


# Reading the warehouse -----------------------------------------------------------------------

_DIM_SCHEMAS = {
    "dim_customers": "customer_key long, customer_id string, customer_unique_id string, "
                     "zip_code string, city string, state string",
    "dim_products": "product_key long, product_id string, category_english string",
    "dim_geography": "geography_key long, zip_code string, city string, state string",
}
_FACT_SCHEMA = ("sale_id long, customer_key long, product_key long, geography_key long, "
                "time_key int, price decimal(10,2), freight_value decimal(10,2), "
                "total_amount decimal(10,2), order_status string, customer_unique_id string, "
                "order_id string, sale_year int")


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _latest(batches: dict[str, int]) -> list[str]:
    return [max(batches, key=batches.get)] if batches else []


def read_dimension(spark: SparkSession, warehouse_dir: str, table: str,
                   batches: dict[str, int]) -> DataFrame:
    """A dimension as of the given loads (geography: the latest load's merged version)."""
    if table == "dim_time":
        try:
            return spark.read.parquet(_path(warehouse_dir, "dim_time"))
        except AnalysisException:
            return dim_time(spark).limit(0)
    df = _read(spark, _path(warehouse_dir, table), _schema(_DIM_SCHEMAS[table]))
    chosen = _latest(batches) if table == "dim_geography" else list(batches)
    return _of_batches(df, chosen).drop(BATCH)


def read_fact(spark: SparkSession, warehouse_dir: str, batches: dict[str, int], short: bool = False) -> DataFrame:
    """Fact lines of the given loads, minus lines a later one of them re-derived; ``short``: with ids in short form."""
    fact = _of_batches(_read(spark, _path(warehouse_dir, "fact_sales"), _schema(_FACT_SCHEMA)), batches)
    masks = _of_batches(_read(spark, _path(warehouse_dir, "superseded"),
                              _schema("order_id string, seq long")), batches).drop(BATCH)
    if short:
        fact, masks = short_ids(fact), short_ids(masks)
    return _unmasked(fact, masks, ["order_id"], batches).drop(BATCH)


def changed_lines(spark: SparkSession, warehouse_dir: str, batch_id: str,
                  batches: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """The fact lines that one committed load added, and the earlier ones that it replaced."""
    seq = batches[batch_id]
    added = _read(spark, _path(warehouse_dir, "fact_sales"), _schema(_FACT_SCHEMA)).where(F.col(BATCH) == batch_id)
    touched = _read(spark, _path(warehouse_dir, "superseded"), _schema("order_id string, seq long")).where(F.col(BATCH) == batch_id)
    before = read_fact(spark, warehouse_dir, {b: s for b, s in batches.items() if s < seq})
    return added.drop(BATCH), before.join(touched.select("order_id"), "order_id", "left_semi")


def _unmasked(rows: DataFrame, masks: DataFrame, key: list[str], batches: dict[str, int]) -> DataFrame:
    """Rows of the given loads whose key no later load masks (``masks``: the key and the masking load's ``seq``)."""
    seqs = rows.sparkSession.createDataFrame(list(batches.items()) or [("", 0)], "b string, row_seq long")
    placed = rows.join(F.broadcast(seqs), rows[BATCH] == seqs["b"]).drop("b")
    same = reduce(lambda a, b: a & b, [placed[k] == masks[k] for k in key])
    return placed.join(masks, same & (masks["seq"] > placed["row_seq"]), "left_anti").drop("row_seq")


def resolved_fact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The stored fact of all committed loads, read back through its keys."""
    batches = committed_batches(spark, warehouse_dir)
    return resolve_keys(read_fact(spark, warehouse_dir, batches), *(
        read_dimension(spark, warehouse_dir, t, batches) for t in ("dim_customers", "dim_products", "dim_geography")))


def stored_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per warehouse table with the rows its committed loads hold."""
    batches = committed_batches(spark, warehouse_dir)
    tables = {t: read_dimension(spark, warehouse_dir, t, batches) for t in TABLES if t != "fact_sales"}
    tables["fact_sales"] = read_fact(spark, warehouse_dir, batches)
    parts = [tables[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for t in TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Refresh ----------------------------------------------------------------------------------------

def _staged(spark: SparkSession, warehouse_dir: str, table: str, batches: dict[str, int], short: bool = False) -> DataFrame:
    """The raw rows of the given loads, each key in the newest version that they hold; ``short``: with ids in short form."""
    shown = short_ids if short else lambda rows: rows
    df = shown(_of_batches(_read(spark, _path(warehouse_dir, "staged", table), SCHEMAS[table]), batches))
    outdated = _path(warehouse_dir, "outdated", table)
    if table in VERSION_KEYS and len(batches) > 1 and input_bytes(spark, outdated):
        key = VERSION_KEYS[table]
        schema = StructType([f for f in SCHEMAS[table] if f.name in key]).add("seq", "long")
        df = _unmasked(df, shown(_of_batches(_read(spark, outdated, schema), batches).drop(BATCH)), key, batches)
    return df.drop(BATCH)


def _newer_versions(arrived: DataFrame, stored: DataFrame, key: list[str], rows: bool = False) -> DataFrame:
    """Keys of ``arrived`` whose rows, repeats counted, are not just those that ``stored`` has; ``rows``: all rows that arrived for them."""
    columns = arrived.columns
    both = (short_ids(arrived.dropna(subset=key)).withColumn("_copies", F.lit(1))
            .unionByName(short_ids(stored.select(columns).dropna(subset=key)).withColumn("_copies", F.lit(-1))))
    # Dealt by key once; counting equal rows and then looking at each key needs no further shuffle.
    counted = (both.repartition(*key).groupBy(columns)
               .agg(F.sum("_copies").alias("_more"), F.count_if(F.col("_copies") > 0).alias("_arrived")))
    differs = F.max(F.col("_more") != 0).over(Window.partitionBy(*key))
    newer = counted.withColumn("_differs", differs).where("_differs and _arrived > 0")
    if rows:
        return whole_ids(newer.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_arrived"))).select(columns))
    return whole_ids(newer.select(key).distinct())


def _order_ids(df: DataFrame) -> DataFrame:
    return df.select("order_id").where(F.col("order_id").isNotNull())


def _semi(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    return df.join(keys.distinct(), on, "left_semi")


def refresh_warehouse(spark: SparkSession, warehouse_dir: str, new: RawInputs,
                      batch_id: str, newer: tuple[str, ...] = ()) -> DataFrame:
    """Add the raw rows of one load (``batch_id``) to the warehouse; table row counts.

    The first load of an empty folder builds the whole warehouse.  A load that is already
    committed changes nothing.  ``batch_id`` must identify the arrived files, e.g. their
    folder name or arrival time.

    Rows of the inputs named in ``newer`` (``purchases``, ``purchase_lines``) replace all earlier rows with the same key
    instead of adding to them.  Keys that the load doesn't name keep their rows; rows without a key, which no fact line can
    come from, are left out.
    """
    log = batch_log(spark, warehouse_dir)
    done = {r.batch_id: r.seq for r in log if r.state == "committed"}
    if batch_id in done:
        return stored_row_counts(spark, warehouse_dir)
    # A retry gets a new number: loads committed since it stopped must not hide its rows.
    seq = max([r.seq for r in log], default=0) + 1
    _log(spark, warehouse_dir, batch_id, seq, "started")
    now = {**done, batch_id: seq}
    last = max((r for r in log if r.state == "committed"), key=lambda r: r.seq, default=None)
    bases = {t: (getattr(last, f"next_{k}") or 0) if last else 0 for t, k in _KEYS.items()}
    next_keys = {}

    # 1. Stage the raw rows of this load.
    for table, df in new.tables().items():
        if table in newer:
            df = _newer_versions(df, _staged(spark, warehouse_dir, table, done), VERSION_KEYS[table], rows=True)
        _write_part(df, warehouse_dir, f"staged/{table}", batch_id)

    def staged(table, batches, short=False):
        return _staged(spark, warehouse_dir, table, batches, short)

    mine = {batch_id: seq}
    for table in newer:
        changed = staged(table, mine).select(*VERSION_KEYS[table], F.lit(seq).cast("long").alias("seq"))
        _write_part(changed, warehouse_dir, f"outdated/{table}", batch_id)

    # 2. Dimensions.
    _write_part(_keyed(staged("buyer_rows", mine).select(
        "customer_id", "customer_unique_id", "zip_code", "city", "state"), "customer_key",
        bases["dim_customers"]), warehouse_dir, "dim_customers", batch_id)

    translations = staged("category_names", now).select("category_portuguese", "category_english")
    new_translations = staged("category_names", mine).select("category_portuguese", "category_english")
    added_products = (
        staged("product_rows", mine).select("product_id", "category_portuguese")
        .join(translations, "category_portuguese")
        .unionByName(staged("product_rows", done).select("product_id", "category_portuguese")
                     .join(new_translations, "category_portuguese"))
        .select("product_id", "category_english"))
    _write_part(_keyed(added_products, "product_key", bases["dim_products"]),
                warehouse_dir, "dim_products", batch_id)

    previous_geo = read_dimension(spark, warehouse_dir, "dim_geography", done)
    arrived_geo = (staged("geo_points", mine).where(F.col("zip_code").isNotNull())
                   .select(F.col("line_no").alias("geography_key"), "zip_code", "city", "state"))
    merged_geo = (previous_geo.unionByName(arrived_geo)
                  .groupBy("zip_code")
                  .agg(F.min(F.struct("geography_key", "city", "state")).alias("first"))
                  .select("first.geography_key", "zip_code", "first.city", "first.state"))
    _write_part(merged_geo, warehouse_dir, "dim_geography", batch_id)
    if not done:
        dim_time(spark).write.mode("overwrite").parquet(_path(warehouse_dir, "dim_time"))

    customers = read_dimension(spark, warehouse_dir, "dim_customers", now)
    products = read_dimension(spark, warehouse_dir, "dim_products", now)
    geography = read_dimension(spark, warehouse_dir, "dim_geography", now)

    # 3. Orders this load can change; ids stay in short form until the fact lines are made.
    all_orders = staged("purchases", now, short=True)
    all_lines = staged("purchase_lines", now, short=True)
    buyers = short_ids(customers)
    if done:
        changed = [staged("purchase_lines", mine, short=True), staged("purchases", mine, short=True)]
        # Earlier orders and lines are searched only for what the load brings, as each search shuffles all of them.
        brings = {t for t in SCHEMAS if t != "purchases" and not staged(t, mine).isEmpty()}
        if "buyer_rows" in brings:
            changed.append(_semi(all_orders, staged("buyer_rows", mine, short=True).select("customer_id"), "customer_id"))
        if brings & {"product_rows", "category_names"}:
            changed.append(_semi(all_lines, short_ids(added_products.select("product_id")), "product_id"))
        if "geo_points" in brings:
            moved_zips = geography.join(previous_geo, ["zip_code", "geography_key"], "left_anti").select("zip_code")
            changed.append(_semi(all_orders, _semi(buyers, moved_zips, "zip_code").select("customer_id"), "customer_id"))
        touched = materialize(whole_ids(reduce(DataFrame.unionByName, map(_order_ids, changed)).distinct()), "touched_orders")
        found = short_ids(touched)
        all_lines = all_lines.join(found, "order_id", "left_semi")
        if "purchases" in newer and not brings:
            # Only these orders are touched, and none of their earlier rows counts any more.
            all_orders = staged("purchases", mine, short=True)
        else:
            all_orders = all_orders.join(found, "order_id", "left_semi")
    else:
        # A first load derives every order and has no earlier lines to mask.
        touched = spark.createDataFrame([], "order_id string")

    # 4. Fact lines of the touched orders, derived again from every staged row.
    orders = order_side(all_orders, buyers, geography)
    lines = whole_ids(sales_lines(all_lines, orders, short_ids(products)))
    fact = _keyed(lines.select(*[c for c in FACT_COLUMNS if c != "sale_id"], "order_id", "year"),
                  "sale_id", bases["fact_sales"])
    fact = fact.select(*FACT_COLUMNS, "order_id", F.col("year").alias("sale_year"),
                       F.lit(batch_id).alias(BATCH))
    (fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("sale_year", BATCH).parquet(_path(warehouse_dir, "fact_sales")))
    _write_part(touched.select("order_id", F.lit(seq).alias("seq")), warehouse_dir, "superseded", batch_id)

    # 5. Commit.
    for table in _KEYS:
        next_keys[table] = _next_key(spark, warehouse_dir, table, batch_id, bases[table])
    _log(spark, warehouse_dir, batch_id, seq, "committed", next_keys)
    return stored_row_counts(spark, warehouse_dir)


# Reports on changes ---------------------------------------------------------------------------------

def status_changes(spark: SparkSession, warehouse_dir: str, since: str) -> DataFrame:
    """Fact lines by the status that their order had after load ``since`` (NULL if it wasn't there) and has now."""
    batches = committed_batches(spark, warehouse_dir)
    earlier = {b: seq for b, seq in batches.items() if seq <= batches[since]}
    # Repeated rows of an order are copies, so any of them has its status.
    before = (_staged(spark, warehouse_dir, "purchases", earlier, short=True)
              .groupBy("order_id").agg(F.min("order_status").alias("previous_status")))
    return (read_fact(spark, warehouse_dir, batches, short=True).join(before, "order_id", "left")
            .groupBy("previous_status", "order_status")
            .agg(F.count(F.lit(1)).alias("line_count"), revenue().alias("revenue")))
