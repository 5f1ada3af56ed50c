"""Report exports and stored report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def _two_decimals(df: DataFrame) -> DataFrame:
    return df.select([
        F.col(f.name).cast(DecimalType(38, 2)).cast("string").alias(f.name)
        if isinstance(f.dataType, DecimalType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one headed CSV file set (money with two decimals) and read it back typed.

    The report is small (grouped), so it is written as a single file for spreadsheet tools.
    """
    schema: StructType = df.schema
    _two_decimals(df).coalesce(1).write.mode("overwrite").option("header", True) \
        .option("escape", '"').option("nullValue", "") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    spark = df.sparkSession
    return spark.read.schema(schema).option("header", True).option("escape", '"') \
        .option("mode", "FAILFAST").csv(path)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
