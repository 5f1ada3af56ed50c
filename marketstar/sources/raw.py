"""Typed readers for the raw inputs.

Every reader keeps every row and every value as it is (no trimming, no case folding, empty
strings stay empty).  A value that does not fit its declared type fails the read: Parquet
columns of another type are checked when the table is opened and cast only if every value
survives unchanged.  CSV files are stored as typed tables first, which checks all their values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketstar.operators.numbering import with_positions
from marketstar.session import materialize, size_shuffles
from marketstar.sources.schemas import REPORT_SCHEMAS, SCHEMAS

RAW_TABLES = tuple(SCHEMAS)


def _misfit(column: str, file_type, declared) -> Column:
    """The value where the declared type cannot hold it exactly, else NULL."""
    value = F.col(column)
    cast = value.try_cast(declared)
    exact = "decimal(38,18)" if file_type == StringType() and isinstance(declared, DecimalType) else file_type
    changed = F.lit(False) if exact == StringType() else cast.try_cast(exact) != value.try_cast(exact)
    return F.when(value.isNotNull() & (cast.isNull() | changed), value.cast("string"))


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    other = [f for f in schema.fields if found[f.name] != f.dataType]
    if other:
        # Checked here, for all rows, because a job that prunes a column would never see its bad values.
        misfits = df.agg(*(F.min(_misfit(f.name, found[f.name], f.dataType)).alias(f.name) for f in other)).first()
        bad = {f.name: misfits[f.name] for f in other if misfits[f.name] is not None}
        if bad:
            raise ValueError(f"{path} holds values that do not fit their declared type: {bad}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _fitted(column: str, declared) -> Column:
    """Text as its declared type; a value that the type cannot hold exactly stops the job."""
    if declared == StringType():
        return F.col(column)
    bad = _misfit(column, StringType(), declared)
    message = F.concat(F.lit(f"{column} holds a value that does not fit {declared.simpleString()}: "), bad)
    return F.when(bad.isNotNull(), F.raise_error(message)).otherwise(F.col(column).try_cast(declared))


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Comma-separated files with a header line; columns bind by position, whatever the header says.

    An empty field is NULL and ``""`` is empty text.  ``line_no`` is no column of the file but the row's
    place in it.  The typed rows are stored once, which checks every value, also those no job uses.
    """
    columns = [f.name for f in schema.fields if f.name != "line_no"]
    # A character that no file holds as nullValue keeps quoted empty strings as empty text.
    df = (spark.read.schema(StructType([StructField(c, StringType()) for c in columns]))
          .option("header", True).option("escape", '"').option("mode", "FAILFAST").option("multiLine", True)
          .option("nullValue", "\u0001").option("emptyValue", "").csv(path))
    if "line_no" in schema.fieldNames():
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row"))
        df = with_positions(placed, [F.col("_file"), F.col("_row")], name="line_no")
    typed = [F.col("line_no") if f.name == "line_no" else _fitted(f.name, f.dataType).alias(f.name) for f in schema.fields]
    return materialize(df.select(typed), "typed-text")


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input with its declared schema; ``fmt`` is ``parquet`` or ``csv``."""
    schema = (SCHEMAS | REPORT_SCHEMAS)[table]
    size_shuffles(spark, [path])
    if fmt == "parquet":
        return _read_parquet(spark, path, schema)
    if fmt == "csv":
        return _read_csv(spark, path, schema)
    raise ValueError(f"unknown format {fmt}")


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


@dataclass(frozen=True)
class RawInputs:
    """The six raw inputs of one load."""

    buyer_rows: DataFrame
    product_rows: DataFrame
    category_names: DataFrame
    geo_points: DataFrame
    purchases: DataFrame
    purchase_lines: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_raw_inputs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> RawInputs:
    """Read all six inputs from ``source_dir/<table>.<fmt>``."""
    return RawInputs(**{t: read_raw(spark, table_path(source_dir, t, fmt), t, fmt) for t in RAW_TABLES})


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw buyer accounts, every row kept."""
    return read_raw(spark, table_path(source_dir, "buyer_rows"), "buyer_rows")


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products with their local category name, every row kept."""
    return read_raw(spark, table_path(source_dir, "product_rows"), "product_rows")


def load_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category translation lookup, every row kept."""
    return read_raw(spark, table_path(source_dir, "category_names"), "category_names")


def load_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw location rows, many per zip code; line_no keeps the file order."""
    return read_raw(spark, table_path(source_dir, "geo_points"), "geo_points")


def load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order headers with status and zone-free timestamps, every row kept."""
    return read_raw(spark, table_path(source_dir, "purchases"), "purchases")


def load_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with exact decimal price and freight, every row kept."""
    return read_raw(spark, table_path(source_dir, "purchase_lines"), "purchase_lines")


def load_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments, one or more per order, every row kept."""
    return read_raw(spark, table_path(source_dir, "payments"), "payments")
