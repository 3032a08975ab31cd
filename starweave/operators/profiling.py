"""Profiling and roll-ups: approximate distinct counts and sales rolled up
through the bridge tables.

Roll-ups reduce the fact to one row per leaf before touching the bridge, so
the bridge join and the final group by see (leaf, ancestor) rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators import calendar as C
from starweave.operators.hierarchy import bridge, sales_rollup
from starweave.sources.landing import distinct_lines


def approx_customers_per_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per (year, month)."""
    kept = lines.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return kept.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def _tree_rollup(leaf_sums: DataFrame, edges: DataFrame, measures: list[str]) -> DataFrame:
    depth = edges.agg(F.count_distinct("level")).first()[0]
    return sales_rollup(leaf_sums, bridge(edges, depth), edges, measures)


def geo_sales_rollup(keyed: DataFrame, geo_edges: DataFrame) -> DataFrame:
    """Sales and line counts at every geography node (city, state, country, market)."""
    leaf = keyed.filter(F.col("address_id").isNotNull()).groupBy(F.col("address_id").alias("leaf_id")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")
    )
    out = _tree_rollup(leaf, geo_edges, ["sales", "lines"])
    return out.select(
        "node_id", "label", "level", F.col("sales").cast("decimal(20,2)").alias("sales"), F.col("lines").cast("long")
    )


def product_sales_rollup(keyed: DataFrame, product_edges: DataFrame) -> DataFrame:
    """Sales and quantities at every product node (leaf, sub-category, category)."""
    leaf = keyed.filter(F.col("product_node").isNotNull()).groupBy(F.col("product_node").alias("leaf_id")).agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")
    )
    out = _tree_rollup(leaf, product_edges, ["sales", "quantity"])
    return out.select(
        "node_id", "label", "level", F.col("sales").cast("decimal(20,2)").alias("sales"), F.col("quantity").cast("long")
    )


def calendar_sales_rollup(lines: DataFrame, calendar: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sales per calendar period by true containment of the order date.

    Lines are summed per order date first; the calendar side (days, periods,
    the exact bridge) is bounded by the date range and broadcast.
    """
    dl = distinct_lines(lines.select("row_id", "order_date", "sales"))
    per_day = dl.filter(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")
    )
    day_ids = F.broadcast(
        nodes.select(F.col("time_desc").alias("day_desc"), F.col("temp_id").alias("day_id"))
    )
    days = F.broadcast(calendar.select(F.col("db_date").alias("order_date"), "day_desc").join(day_ids, "day_desc"))
    leaf = per_day.join(days, "order_date").select(F.col("day_id").alias("leaf_id"), "sales", "lines")
    grain = C.time_grain_exact(calendar, nodes)
    own = leaf.withColumnRenamed("leaf_id", "period_id")
    up = leaf.join(F.broadcast(grain.select(F.col("lowest_node").alias("leaf_id"), F.col("top_most").alias("period_id"))), "leaf_id").drop("leaf_id")
    total = own.unionByName(up).groupBy("period_id").agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
    labels = F.broadcast(nodes.select(F.col("temp_id").alias("period_id"), F.col("time_desc").alias("label")))
    return total.join(labels, "period_id").select(
        "period_id", "label", F.col("sales").cast("decimal(20,2)").alias("sales"), F.col("lines").cast("long")
    )


def sales_by_period_and_state(keyed: DataFrame, geo_edges: DataFrame, calendar: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sales and lines of each state in each calendar period that truly contains the order date.

    Lines are summed per day and state before they meet the bridge of periods, whose
    six rows a day (its own node and five periods) are bounded by the date range.
    """
    states = geo_edges.where("level = 1").select(F.col("node_id").alias("state_id"), F.col("label").alias("state"))
    per_day = keyed.where("address_id is not null and order_date is not null").groupBy("order_date", F.col("geo_parent_id").alias("state_id")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
    grain = C.time_grain_exact(calendar, nodes)
    own = grain.select("lowest_node", F.col("lowest_node").alias("period_id")).distinct()
    periods = own.union(grain.select("lowest_node", "top_most"))
    named = nodes.select(F.col("temp_id").alias("period_id"), F.col("time_desc").alias("period"))
    days = calendar.select(F.col("db_date").alias("order_date"), F.col("day_desc").alias("period")).join(named, "period").select("order_date", F.col("period_id").alias("lowest_node"))
    bridge_rows = F.broadcast(days.join(periods, "lowest_node").join(named, "period_id").select("order_date", "period_id", "period"))
    total = per_day.join(bridge_rows, "order_date").groupBy("period_id", "period", "state_id").agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
    return total.join(states, "state_id").select("period_id", "period", "state_id", "state", F.col("sales").cast("decimal(20,2)").alias("sales"), "lines")


def _rollup_sql() -> dict[str, str]:
    from starweave.operators.calendar import TIME_GRAIN_EXACT_SQL, TIME_NODES_SQL
    from starweave.operators.hierarchy import GEO_GRAIN_SQL, GEO_NODES_SQL, PRODUCT_GRAIN_SQL, PRODUCT_NODES_SQL
    from starweave.operators.star import KEYED_SQL

    geo = KEYED_SQL + f""",
leaf AS (SELECT address_id AS leaf, sales, 1 AS one FROM keyed WHERE address_id IS NOT NULL),
gr AS ({GEO_GRAIN_SQL}), nodes AS ({GEO_NODES_SQL}),
x AS (SELECT leaf AS node_id, sales, one FROM leaf
      UNION ALL SELECT gr.top_most, leaf.sales, leaf.one FROM leaf JOIN gr ON gr.lowest_node = leaf.leaf)
SELECT x.node_id, n.address AS label, n.level, CAST(sum(x.sales) AS DECIMAL(20,2)) AS sales, count(*) AS lines
FROM x JOIN nodes n ON n.address_id = x.node_id GROUP BY ALL
"""
    prod = KEYED_SQL + f""",
leaf AS (SELECT product_node AS leaf, sales, quantity FROM keyed WHERE product_node IS NOT NULL),
gr AS ({PRODUCT_GRAIN_SQL}), nodes AS ({PRODUCT_NODES_SQL}),
x AS (SELECT leaf AS node_id, sales, quantity FROM leaf
      UNION ALL SELECT gr.top_most, leaf.sales, leaf.quantity FROM leaf JOIN gr ON gr.lowest_node = leaf.leaf)
SELECT x.node_id, n.product AS label, n.level, CAST(sum(x.sales) AS DECIMAL(20,2)) AS sales,
       CAST(sum(x.quantity) AS BIGINT) AS quantity
FROM x JOIN nodes n ON n.product_id = x.node_id GROUP BY ALL
"""
    cal = f"""
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
n AS ({TIME_NODES_SQL}), g AS ({TIME_GRAIN_EXACT_SQL}),
d AS (SELECT l.sales, n.temp_id AS day_id FROM lines l
      JOIN n ON n.time_desc = strftime(l.order_date, '%B %d %Y') WHERE l.order_date IS NOT NULL),
x AS (SELECT day_id AS period_id, sales FROM d
      UNION ALL SELECT g.top_most, d.sales FROM d JOIN g ON g.lowest_node = d.day_id)
SELECT x.period_id, n.time_desc AS label, CAST(sum(x.sales) AS DECIMAL(20,2)) AS sales, count(*) AS lines
FROM x JOIN n ON n.temp_id = x.period_id GROUP BY ALL
"""
    states = KEYED_SQL + f""",
n AS ({TIME_NODES_SQL}), g AS ({TIME_GRAIN_EXACT_SQL}), s AS (SELECT * FROM geo WHERE level = 1),
d AS (SELECT k.sales, k.geo_parent_id AS state_id, n.temp_id AS day_id FROM keyed k
      JOIN n ON n.time_desc = strftime(k.order_date, '%B %d %Y') WHERE k.address_id IS NOT NULL),
x AS (SELECT day_id AS period_id, state_id, sales FROM d
      UNION ALL SELECT g.top_most, d.state_id, d.sales FROM d JOIN g ON g.lowest_node = d.day_id)
SELECT x.period_id, n.time_desc AS period, x.state_id, s.label AS state, CAST(sum(x.sales) AS DECIMAL(20,2)) AS sales, count(*) AS lines
FROM x JOIN n ON n.temp_id = x.period_id JOIN s ON s.node_id = x.state_id GROUP BY ALL
"""
    return {"geo": geo, "product": prod, "calendar": cal, "states": states}


_SQL = _rollup_sql()
GEO_SALES_ROLLUP_SQL = _SQL["geo"]
PRODUCT_SALES_ROLLUP_SQL = _SQL["product"]
CALENDAR_SALES_ROLLUP_SQL = _SQL["calendar"]
SALES_BY_PERIOD_AND_STATE_SQL = _SQL["states"]
