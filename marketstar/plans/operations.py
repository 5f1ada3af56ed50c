"""Reports on payments, deliveries and sellers, straight from the raw tables.

Identical repeated rows count once in every input.  All ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.calendar import CALENDAR_END, CALENDAR_START, in_calendar, purchase_day
from marketstar.functions.measures import TOTAL, lines, pct, revenue


def _or_zero(amount: str) -> Column:
    return F.coalesce(F.col(amount), F.lit(0).cast("decimal(10,2)"))


def monthly_payment_mix(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Money paid per purchase month: by voucher, in instalments, and at once.

    Payments of unknown orders and of days outside the calendar are left out; a NULL value counts as 0.
    """
    orders = purchases.distinct().select("order_id", purchase_day().alias("day")).where(in_calendar(F.col("day")))
    voucher = F.col("payment_type").eqNullSafe("voucher")
    spread = F.coalesce(F.col("installments") > 1, F.lit(False))

    def paid(condition: Column) -> Column:
        return F.sum(F.when(condition, _or_zero("payment_value")).otherwise(0)).cast(TOTAL)

    return payments.distinct().join(orders, "order_id").groupBy(
        F.year("day").alias("year"), F.month("day").alias("month")).agg(
        paid(voucher).alias("voucher_value"), paid(~voucher & spread).alias("instalment_value"),
        paid(~voucher & ~spread).alias("single_value"), paid(F.lit(True)).alias("total_value"))


def payment_reconciliation(purchases: DataFrame, purchase_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their lines, or that lack an order row, lines or payments.

    The three inputs are stacked and grouped once, so no join can lose an order that one of them lacks.
    """
    zero = F.lit(0).cast("decimal(11,2)")

    def part(df: DataFrame, source: str, value: Column = zero, paid: Column = zero) -> DataFrame:
        return df.distinct().select("order_id", F.lit(source).alias("source"), value.cast("decimal(11,2)").alias("value"),
                                    paid.cast("decimal(11,2)").alias("paid"))

    stacked = (part(purchases, "order")
               .unionByName(part(purchase_lines, "line", value=_or_zero("price") + _or_zero("freight_value")))
               .unionByName(part(payments, "payment", paid=_or_zero("payment_value"))))

    def has(source: str) -> Column:
        return F.max(F.col("source") == source).alias(source)

    orders = stacked.groupBy("order_id").agg(
        F.sum("value").cast(TOTAL).alias("order_value"), F.sum("paid").cast(TOTAL).alias("paid_value"),
        has("order"), has("line"), has("payment"))
    issue = (F.when(~F.col("order"), "unknown_order").when(~F.col("line"), "no_lines").when(~F.col("payment"), "no_payment")
             .when(F.col("paid_value") < F.col("order_value"), "underpaid")
             .when(F.col("paid_value") > F.col("order_value"), "overpaid"))
    return orders.select("order_id", "order_value", "paid_value", issue.alias("issue")).where(F.col("issue").isNotNull())


def order_backlog_by_day(purchases: DataFrame, days: DataFrame) -> DataFrame:
    """Orders that wait for the carrier, and orders in transit, at the end of every day of ``days`` (``full_date``).

    Each order adds one to the day on which it enters a state and takes one from the day on which it
    leaves, so an order open for months still makes two rows at most per state.  Canceled and unavailable
    orders, and delivered ones without a delivery time, are left out.
    """
    status = F.coalesce("order_status", F.lit(""))
    bought, handed, delivered = (F.col(c).cast("date") for c in (
        "purchase_timestamp", "delivered_carrier_date", "delivered_customer_date"))
    known = purchases.distinct().where(
        bought.isNotNull() & ~status.isin("canceled", "unavailable") & ~((status == "delivered") & delivered.isNull()))
    after = F.date_add(F.lit(CALENDAR_END), 1)
    spans = known.select(F.explode(F.array(
        F.struct(F.lit("waiting").alias("state"), bought.alias("enter"), F.least(handed, delivered, after).alias("leave")),
        F.struct(F.lit("transit").alias("state"), F.when(handed.isNotNull(), F.greatest(bought, handed)).alias("enter"),
                 F.least(delivered, after).alias("leave")))).alias("s")).select("s.*").where(F.col("enter") < F.col("leave"))
    changes = spans.select("state", F.explode(F.array(
        F.struct(F.greatest("enter", F.lit(CALENDAR_START)).alias("full_date"), F.lit(1).alias("step")),
        F.struct(F.greatest("leave", F.lit(CALENDAR_START)).alias("full_date"), F.lit(-1).alias("step")))).alias("c"))
    daily = changes.groupBy("c.full_date").agg(
        *(F.sum(F.when(F.col("state") == s, F.col("c.step")).otherwise(0)).alias(s) for s in ("waiting", "transit")))
    # One row per calendar day at this point, so the running sum over all days is small.
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("full_date").join(daily, "full_date", "left").select(
        "full_date", *(F.sum(F.coalesce(s, F.lit(0))).over(so_far).cast("bigint").alias(name)
                       for s, name in (("waiting", "awaiting_carrier"), ("transit", "in_transit"))))


def seller_scorecard(purchase_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders, lines, revenue, canceled lines and late hand-overs of every seller with a line of a known order.

    Lines are summed per seller and order first, so a seller with a large share of all lines is spread over many tasks.
    """
    orders = purchases.distinct().select("order_id", "order_status", "delivered_carrier_date")
    late = F.col("delivered_carrier_date") > F.col("shipping_date")
    per_order = purchase_lines.distinct().join(orders, "order_id").groupBy("seller_id", "order_id").agg(
        lines().alias("n"), F.sum(F.col("price") + F.col("freight_value")).alias("amount"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.count_if(late).alias("late"), F.count(late).alias("timed"))
    return per_order.groupBy("seller_id").agg(
        lines().alias("order_count"), F.sum("n").alias("line_count"), revenue("amount").alias("revenue"),
        F.sum("canceled").alias("canceled_lines"), F.sum("late").alias("late_lines"), F.sum("timed").alias("timed")).select(
        "seller_id", "order_count", "line_count", "revenue", "canceled_lines", "late_lines",
        pct("late_lines", "timed").alias("late_pct"))
