"""How the reported sales of each month changed as late lines, corrections and retractions came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.schema import LANDING_COLUMNS
from starweave.sources.landing import upsert_order


def sales_restatements(lines: DataFrame, late: DataFrame, retractions: DataFrame) -> DataFrame:
    """One row per order month and day at whose end its sales or number of lines differ from the day before.

    A line has one version for each day on which it arrived. That version counts
    from this day until the next version or the first retraction of its order, if that is earlier.
    So each version adds its sales on one day and takes them away on another, and
    running totals over the few (month, day) sums give the figures; no line is
    repeated for the days it is known. Lines without an order date belong to no month.
    """
    both = lines.select(*LANDING_COLUMNS, F.lit(None).cast("timestamp").alias("arrived_at")).unionByName(late.select(*LANDING_COLUMNS, "arrived_at"))
    value = F.struct("order_id", F.trunc("order_date", "month").alias("order_month"), F.coalesce("sales", F.lit(0)).alias("sales"))
    versions = both.groupBy("row_id", F.to_date("arrived_at").alias("since")).agg(
        F.max_by(value, upsert_order(F.col("arrived_at"))).alias("v"))
    # At most one row for each day a line arrived on.
    follows = Window.partitionBy("row_id").orderBy(F.asc_nulls_first("since"))
    spans = versions.withColumn("until", F.lead("since").over(follows)).select("since", "until", "v.*").where("order_month is not null")
    gone = retractions.where("order_id is not null").groupBy("order_id").agg(F.to_date(F.min("requested_at")).alias("gone"))
    spans = spans.join(gone, "order_id", "left").where("gone is null or since is null or since < gone").withColumn("until", F.least("until", "gone"))
    steps = F.array(F.struct(F.col("since").alias("known_on"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("known_on"), F.lit(-1).alias("sign")))
    # A version that never ends has no second step; one known from the start has its first on no day.
    moves = spans.select("order_month", "sales", "until", F.explode(steps).alias("s")).where("s.sign = 1 or until is not null")
    daily = moves.groupBy("order_month", "s.known_on").agg(
        F.sum(F.col("sales") * F.col("s.sign")).cast("decimal(20,2)").alias("sales"), F.sum(F.col("s.sign").cast("long")).alias("lines"))
    so_far = Window.partitionBy("order_month").orderBy(F.asc_nulls_first("known_on")).rowsBetween(Window.unboundedPreceding, 0)
    after = {c: F.sum(c).over(so_far) for c in ("sales", "lines")}
    return daily.select("order_month", "known_on", (after["sales"] - F.col("sales")).cast("decimal(20,2)").alias("sales_before"),
                        after["sales"].cast("decimal(20,2)").alias("sales_after"), (after["lines"] - F.col("lines")).alias("lines_before"),
                        after["lines"].alias("lines_after")).where("known_on is not null and (sales_before <> sales_after or lines_before <> lines_after)")


SALES_RESTATEMENTS_SQL = """
WITH days AS (SELECT DATE '1900-01-01' AS d UNION SELECT CAST(arrived_at AS DATE) FROM late_lines UNION SELECT CAST(requested_at AS DATE) FROM retractions),
v AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS arrived_at FROM order_lines UNION ALL BY NAME SELECT * FROM late_lines),
known AS (SELECT d, v.* FROM days JOIN v ON arrived_at IS NULL OR CAST(arrived_at AS DATE) <= d
  QUALIFY row_number() OVER (PARTITION BY d, row_id ORDER BY arrived_at IS NOT NULL DESC, arrived_at DESC, quantity DESC, sales DESC, order_id DESC, order_date DESC) = 1),
m AS (SELECT d, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(sales) AS s, count(*) AS n FROM known k
      WHERE NOT EXISTS (SELECT 1 FROM retractions r WHERE r.order_id = k.order_id AND CAST(r.requested_at AS DATE) <= k.d) GROUP BY ALL),
g AS (SELECT d, order_month, coalesce(s, 0) AS s, coalesce(n, 0) AS n
      FROM (SELECT * FROM days, (SELECT DISTINCT order_month FROM m WHERE order_month IS NOT NULL)) LEFT JOIN m USING (d, order_month)),
c AS (SELECT *, lag(s) OVER w AS s0, lag(n) OVER w AS n0 FROM g WINDOW w AS (PARTITION BY order_month ORDER BY d))
SELECT order_month, d AS known_on, CAST(s0 AS DECIMAL(20,2)) AS sales_before, CAST(s AS DECIMAL(20,2)) AS sales_after,
       n0 AS lines_before, n AS lines_after FROM c WHERE s <> s0 OR n <> n0
"""
