"""Global row positions and equal-count tiles without a single-partition window.

``row_number()`` or ``ntile()`` over a window with no partition key moves every row to one
task.  Here the rows are range-partitioned and sorted on the whole ordering (metric plus a
unique tie-break, so one hot metric value is still split across tasks), written once to the
shared folder, and numbered from the file each row landed in plus its index inside that
file.  The per-file counts form a table with one row per output file, the only thing that
is ranked on a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import intermediate_dir, store_table

_FILE = "_pos_file"
_PART = "_pos_part"
_IDX = "_pos_index"


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order for the result to be deterministic; rows equal in every
    sort key still get distinct consecutive positions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = intermediate_dir(spark, "positions")
    store_table(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order), path)
    stored = spark.read.schema(df.schema).parquet(path)
    located = stored.select(
        "*",
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.row_index").alias(_IDX),
    )
    files = (located.groupBy(_FILE).agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn(_PART, F.regexp_extract(_FILE, r"part-(\d+)", 1).cast("long")))
    ordered = Window.orderBy(_PART, _FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        _FILE,
        F.coalesce(F.sum("_rows").over(ordered), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    # One row per output file: bounded by the partition count, safe to broadcast.
    numbered = located.join(F.broadcast(offsets), _FILE)
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col(_IDX) + 1).alias(name),
        F.col("_total").alias(f"{name}_total"),
    )


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1..tiles) of a 1-based position, larger tiles first, as ``ntile``."""
    b = F.floor(total / tiles)
    r = total - b * tiles
    big = r * (b + 1)
    first = F.floor((position - 1) / (b + 1)) + 1
    rest = r + F.floor((position - 1 - big) / F.greatest(b, F.lit(1))) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def with_tiles(df: DataFrame, order: list[Column], tiles: int, name: str) -> DataFrame:
    """Add ``name``: the ``ntile(tiles)`` of each row over the whole of ``df`` in ``order``."""
    pos = with_positions(df, order, name="_tile_pos")
    return pos.select(*[F.col(c) for c in df.columns],
                      tile_of(F.col("_tile_pos"), F.col("_tile_pos_total"), tiles).alias(name))
