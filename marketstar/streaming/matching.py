"""Match order lines with their orders while both stream in, in any order and for years.

The state holds orders, and the lines that came before their order.  A line is written with its order as soon as both are
there.  ``hold_seconds`` after an order or a line came it moves to stored tables and leaves the state, so memory holds
recent rows only, however long the streams run.  Rows that come later still match: they wait in turn, move to the same
tables, and meet their counterpart there in a plain join.

Order ids are dealt by hash into ``GROUPS`` groups that keep their state together, because every call to the state costs far
more than a row.  For the same reason the fields of an order or a line pass through the state as one text.

Every micro-batch writes its own part of the tables and replaces it when it is repeated after a stop, so nothing is lost or counted
twice.  Rows with the same order_id in the orders are copies of one order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ListState
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from marketstar.functions.measures import TOTAL, line_amount
from marketstar.sources.schemas import SCHEMAS

HOLD_SECONDS = 24 * 3600
#: Groups of order ids.  A checkpoint can only be continued with the number that it began with.
GROUPS = 1 << 12
ORDER = ("customer_id", "order_status", "purchase_timestamp")
LINE = ("order_item_id", "product_id", "seller_id", "price", "freight_value")
_ORDER_FIELDS = [SCHEMAS["purchases"][c] for c in ORDER]
_LINE_FIELDS = [SCHEMAS["purchase_lines"][c] for c in LINE]
_SEEN_FIELDS = [StructField("copies", LongType()), StructField("has_lines", BooleanType())]
_SETTINGS = {
    # State lies on local disk and in the checkpoint, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A run ends with the data; empty batches, which would only serve timers, would follow each other for ever.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
#: What a row of the output is: a line with its order, or an order or a line that leaves memory.
MATCHED, OLD_ORDER, OLD_LINE = "matched", "orders", "lines"
OUTPUT = StructType([StructField("kind", StringType()), StructField("order_id", StringType()), *_SEEN_FIELDS, *_ORDER_FIELDS, *_LINE_FIELDS])
#: The same while the fields of the order and the line are one text each.
_PACKED = StructType([StructField("kind", StringType()), StructField("order_id", StringType()), *_SEEN_FIELDS,
                      StructField("order_row", StringType()), StructField("line_row", StringType())])
_Output = Row(*_PACKED.names)
_HELD = [StructField("order_id", StringType()), StructField("since", LongType()), StructField("packed", StringType())]


def _pack(fields: list[StructField]) -> Column:
    return F.to_json(F.struct(*(F.col(f.name).cast("string").alias(f.name) for f in fields)))


def _unpack(df: DataFrame, column: str, fields: list[StructField]) -> DataFrame:
    texts = StructType([StructField(f.name, StringType()) for f in fields])
    kept = [c for c in df.columns if c != column]
    return df.withColumn(column, F.from_json(column, texts)).select(
        *kept, *(F.col(f"{column}.{f.name}").cast(f.dataType).alias(f.name) for f in fields))


class Matcher(StatefulProcessor):
    """Keeps the orders and the waiting lines of one group of order ids until they have been there for long."""

    def __init__(self, hold_seconds: int):
        self.hold = hold_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getListState("order", StructType([*_HELD, *_SEEN_FIELDS]))
        self.lines = handle.getListState("lines", StructType(_HELD))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        orders = {order_id: held for order_id, *held in _held(self.order)}
        lines = _held(self.lines)
        if not orders and not lines:
            # A group has one timer as long as it holds anything.
            self.handle.registerTimer(now + self.hold)
        for row in rows:
            if row.is_order:
                since, _, copies, has_lines = orders.get(row.order_id, (now, None, 0, False))
                orders[row.order_id] = [since, row.packed, copies + 1, has_lines]
            else:
                lines.append((row.order_id, now, row.packed))
        waiting = []
        for line in lines:
            order_id, _, packed = line
            if order_id in orders:
                order = orders[order_id]
                order[-1] = True
                yield _Output(MATCHED, order_id, None, None, order[1], packed)
            else:
                waiting.append(line)
        _hold(self.order, [(order_id, *order) for order_id, order in orders.items()])
        _hold(self.lines, waiting)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        orders, lines = _held(self.order), _held(self.lines)
        last = timerValues.getCurrentProcessingTimeInMs() - self.hold
        for order_id, since, packed, copies, has_lines in orders:
            if since <= last:
                yield _Output(OLD_ORDER, order_id, copies, has_lines, packed, None)
        for order_id, since, packed in lines:
            if since <= last:
                yield _Output(OLD_LINE, order_id, None, None, None, packed)
        orders, lines = ([row for row in rows if row[1] > last] for rows in (orders, lines))
        _hold(self.order, orders)
        _hold(self.lines, lines)
        if orders or lines:
            self.handle.registerTimer(min(row[1] for row in orders + lines) + self.hold)

    def close(self) -> None:
        pass


def _held(state: ListState) -> list[tuple]:
    return list(state.get()) if state.exists() else []


def _hold(state: ListState, rows: list[tuple]) -> None:
    state.put(rows) if rows else state.clear()


def run_matching(orders: DataFrame, lines: DataFrame, table_dir: str, checkpoint_dir: str, hold_seconds: int = HOLD_SECONDS) -> None:
    """Match everything that has arrived in the two streams and write it below ``table_dir``; run it again for what comes later."""
    both = (orders.select("order_id", F.lit(True).alias("is_order"), _pack(_ORDER_FIELDS).alias("packed"))
            .unionByName(lines.select("order_id", F.lit(False).alias("is_order"), _pack(_LINE_FIELDS).alias("packed"))))
    grouped = both.withColumn("id_group", F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)))
    matched = grouped.groupBy("id_group").transformWithState(Matcher(hold_seconds), _PACKED, "Append", "ProcessingTime")

    def write(batch: DataFrame, number: int) -> None:
        rows = _unpack(_unpack(batch, "order_row", _ORDER_FIELDS), "line_row", _LINE_FIELDS)
        (rows.withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("kind", "batch").parquet(table_dir))

    conf = orders.sparkSession.conf
    before = {name: conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        conf.set(name, value)
    try:
        # The query keeps the settings that hold now.
        query = (matched.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            conf.set(name, value)
    query.awaitTermination()


def _written(spark: SparkSession, table_dir: str, kind: str) -> DataFrame:
    try:
        return spark.read.schema(OUTPUT).parquet(table_dir).where(F.col("kind") == kind)
    except AnalysisException:
        return spark.createDataFrame([], OUTPUT)


def _in_memory(spark: SparkSession, checkpoint_dir: str, name: str, fields: list[StructField]) -> DataFrame:
    """The orders or lines that the stream's state still holds."""
    state = spark.read.format("statestore").option("stateVarName", name).load(checkpoint_dir)
    return _unpack(state.select("list_element.*").drop("since"), "packed", fields)


def waiting_rows(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> tuple[DataFrame, DataFrame]:
    """All orders that left or are in memory, and all lines not yet written with an order."""
    orders = _written(spark, table_dir, OLD_ORDER).select("order_id", "copies", "has_lines", *ORDER)
    lines = _written(spark, table_dir, OLD_LINE).select("order_id", *LINE)
    return (orders.unionByName(_in_memory(spark, checkpoint_dir, "order", _ORDER_FIELDS)),
            lines.unionByName(_in_memory(spark, checkpoint_dir, "lines", _LINE_FIELDS)))


def matched_lines(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Every line whose order has come, with the order, whichever of them came first and however late."""
    orders, lines = waiting_rows(spark, table_dir, checkpoint_dir)
    orders = orders.groupBy("order_id").agg(F.min(F.struct(*ORDER)).alias("o")).select("order_id", "o.*")
    at_once = _written(spark, table_dir, MATCHED).select("order_id", *ORDER, *LINE)
    return at_once.unionByName(lines.join(orders, "order_id"))


def unmatched(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Orders without any line and lines without an order: order_id, missing, row_count and the lines' value."""
    orders, lines = waiting_rows(spark, table_dir, checkpoint_dir)
    orders = orders.groupBy("order_id").agg(F.sum("copies").alias("copies"), F.max("has_lines").alias("has_lines"))
    lines = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum(line_amount()).cast(TOTAL).alias("value"))
    alone = orders.join(lines, "order_id", "full").where("n is null and not has_lines or copies is null")
    return alone.select("order_id", F.when(F.col("n").isNull(), "lines").otherwise("order").alias("missing"),
                        F.coalesce("n", "copies").alias("row_count"), "value")
