"""What waits for shipment: the running balance of order dates against ship dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.sources.landing import distinct_lines

NEVER = dt.date(9999, 12, 31)


def open_order_backlog(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, lines and sales that are ordered but not shipped at the end of each day of ``calendar``.

    A line is open from its order date up to the day before it ships, and to the end
    if it never does. Nothing is repeated for each open day: a line changes the balance
    on two days, and the sums of these changes, one row a day, are added up in order.
    An order is open while any of its lines is. Each of its spans, in order, counts only
    the days that it adds to those before it.
    """
    spans = distinct_lines(lines.select("row_id", "order_id", "order_date", "ship_date", "sales")).select(
        "order_id", "order_date", F.coalesce("ship_date", F.lit(NEVER)).alias("until"), "sales").where("order_date < until").groupBy(
        "order_id", "order_date", "until").agg(F.count("*").alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    before = Window.partitionBy("order_id").orderBy("order_date", "until").rowsBetween(Window.unboundedPreceding, -1)
    added = spans.withColumn("since", F.greatest("order_date", F.max("until").over(before)))
    whole = F.when(F.col("order_id").isNotNull() & (F.col("since") < F.col("until")), 1).otherwise(0)

    def change(day: str, orders: Column | int, lines: Column | int, sales: Column | int) -> Column:
        return F.struct(F.col(day).alias("db_date"), *[F.lit(v).cast(t).alias(n) for v, t, n in (
            (orders, "long", "orders"), (lines, "long", "lines"), (sales, "decimal(20,2)", "sales"))])

    changes = added.select(F.explode(F.array(
        change("since", whole, 0, 0), change("order_date", 0, F.col("lines"), F.col("sales")), change("until", -whole, -F.col("lines"), -F.col("sales")))).alias("c")).select("c.*")
    days = calendar.select("db_date", F.lit(True).alias("shown"), *[F.lit(0).cast(t).alias(n) for t, n in (("long", "orders"), ("long", "lines"), ("decimal(20,2)", "sales"))])
    totals = changes.withColumn("shown", F.lit(False)).unionByName(days).groupBy("db_date").agg(
        F.max("shown").alias("shown"), *[F.sum(c).alias(c) for c in ("orders", "lines", "sales")])
    # One row a day: small at any number of lines, so one task may add them up.
    upto = Window.orderBy("db_date").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("db_date", "shown", F.sum("orders").over(upto).alias("open_orders"), F.sum("lines").over(upto).alias("open_lines"),
                         F.sum("sales").over(upto).cast("decimal(20,2)").alias("open_sales")).where("shown").drop("shown")


def _backlog_sql() -> str:
    from starweave.operators.calendar import DATE_DIMENSION_SQL

    return f"""
WITH cal AS ({DATE_DIMENSION_SQL}), lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines)
SELECT c.db_date, count(DISTINCT l.order_id) AS open_orders, count(l.row_id) AS open_lines,
       CAST(coalesce(sum(l.sales), 0) AS DECIMAL(20,2)) AS open_sales
FROM cal c LEFT JOIN lines l ON l.order_date <= c.db_date AND (l.ship_date > c.db_date OR l.ship_date IS NULL) GROUP BY 1
"""


OPEN_ORDER_BACKLOG_SQL = _backlog_sql()
