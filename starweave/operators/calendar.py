"""The calendar: date dimension, period dictionary, multi-parent edges and bridges.

The calendar has one row per day of a date range, so its size is bounded by
the range (at most 366 rows per year) and not by the data; it is always safe
to broadcast.  Only the range itself is derived from the order lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.columns import (
    date_key,
    day_label,
    half_label,
    month_label,
    quarter_label,
    sunday_week_label,
    with_audit,
    year_label,
)
from starweave.operators.hierarchy import bridge

# Period kinds in dictionary order: (label column, id prefix).
PERIOD_KINDS = [
    ("day_desc", "D"),
    ("week_desc", "W"),
    ("month_desc", "M"),
    ("quarter_desc", "Q"),
    ("semi_annual_desc", "SA"),
    ("year_desc", "Y"),
]
LABEL_COLUMNS = [c for c, _ in PERIOD_KINDS]


def default_range(lines: DataFrame) -> tuple[dt.date, dt.date]:
    """1 January of the earliest order or ship year to 1 January after the latest."""
    r = lines.agg(
        F.least(F.min("order_date"), F.min("ship_date")).alias("lo"),
        F.greatest(F.max("order_date"), F.max("ship_date")).alias("hi"),
    ).first()
    if r is None or r["lo"] is None:
        return dt.date(2000, 1, 1), dt.date(2000, 1, 1)
    return dt.date(r["lo"].year, 1, 1), dt.date(r["hi"].year + 1, 1, 1)


def date_dimension(spark: SparkSession, start: dt.date, stop: dt.date) -> DataFrame:
    """One row per day start <= d < stop with an integer key and six labels."""
    n = max(0, (stop - start).days)
    days = spark.range(0, n, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("db_date")
    )
    return days.select(
        date_key("db_date").alias("id"),
        "db_date",
        day_label("db_date").alias("day_desc"),
        sunday_week_label("db_date").alias("week_desc"),
        month_label("db_date").alias("month_desc"),
        quarter_label("db_date").alias("quarter_desc"),
        half_label("db_date").alias("semi_annual_desc"),
        year_label("db_date").alias("year_desc"),
    )


def period_unpivot(calendar: DataFrame) -> DataFrame:
    """(date_desc, db_date) for each day and each of its six labels."""
    return calendar.unpivot("db_date", LABEL_COLUMNS, "kind", "date_desc").select("date_desc", "db_date")


def _kinds(calendar: DataFrame) -> DataFrame:
    kind_of = F.create_map(*[x for i, (c, _) in enumerate(PERIOD_KINDS) for x in (F.lit(c), F.lit(i))])
    return calendar.unpivot("db_date", LABEL_COLUMNS, "kind", "date_desc").withColumn("k", kind_of[F.col("kind")])


def time_nodes(calendar: DataFrame) -> DataFrame:
    """Period dictionary (temp_id, time_desc), numbered per kind by the period's first day."""
    firsts = _kinds(calendar).groupBy("k", "date_desc").agg(F.min("db_date").alias("first_day"))
    w = Window.partitionBy("k").orderBy("first_day")
    prefix = F.create_map(*[x for i, (_, p) in enumerate(PERIOD_KINDS) for x in (F.lit(i), F.lit(p))])
    return firsts.select(
        F.concat(prefix[F.col("k")], F.lit("-"), F.row_number().over(w).cast("string")).alias("temp_id"),
        F.col("date_desc").alias("time_desc"),
    )


def period_membership(calendar: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each period id with each day carrying its label."""
    u = period_unpivot(calendar)
    return F.broadcast(nodes).join(u, nodes["time_desc"] == u["date_desc"], "inner").select("temp_id", "time_desc", "db_date")


def _with_period_ids(calendar: DataFrame, nodes: DataFrame) -> DataFrame:
    """The calendar with the node id of each of its six labels."""
    out = calendar
    ids = F.broadcast(nodes)
    for c, p in PERIOD_KINDS:
        out = out.join(ids.select(F.col("time_desc").alias(c), F.col("temp_id").alias(f"{p}_id")), c, "left")
    return out


def _edge(level: int, child: str, parent: str | None):
    return F.struct(
        F.lit(level).alias("level"),
        F.col(child).alias("day_desc"),
        (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent_id"),
    )


def time_hierarchy(calendar: DataFrame, nodes: DataFrame, start: dt.date, stop: dt.date) -> DataFrame:
    """Seven edges per day: day->week, day->month, week->quarter, month->quarter,
    quarter->half, half->year, year->none.

    ``table_id = kind * N + i`` with i the day's ordinal (1..N) in the range,
    computed from the date itself, so no window over the calendar is needed.
    """
    n = max(0, (stop - start).days)
    cal = _with_period_ids(calendar, nodes).withColumn("i", F.datediff("db_date", F.lit(start)) + 1)
    edges = F.array(
        _edge(0, "day_desc", "W_id"),
        _edge(0, "day_desc", "M_id"),
        _edge(1, "week_desc", "Q_id"),
        _edge(1, "month_desc", "Q_id"),
        _edge(2, "quarter_desc", "SA_id"),
        _edge(3, "semi_annual_desc", "Y_id"),
        _edge(4, "year_desc", None),
    )
    return cal.select("db_date", "i", F.posexplode(edges).alias("k", "e")).select(
        (F.col("k").cast("long") * F.lit(n) + F.col("i")).alias("table_id"),
        F.col("e.level").cast("int").alias("level"),
        F.col("db_date").alias("date_stamp"),
        F.col("e.parent_id").alias("parent_id"),
        F.col("e.day_desc").alias("day_desc"),
    )


def date_hierarchy(edges: DataFrame, nodes: DataFrame, as_of: str | None = None) -> DataFrame:
    """The edges with the child's own node id and audit columns."""
    ids = F.broadcast(nodes.select(F.col("time_desc").alias("day_desc"), F.col("temp_id").alias("date_id")))
    return with_audit(edges.join(ids, "day_desc", "left"), as_of).select(
        "table_id", "level", "date_stamp", "parent_id", "day_desc", "date_id", "active", "last_update_date", "action"
    )


def time_grain(date_edges: DataFrame) -> DataFrame:
    """Each day with every ancestor reachable through the (multi-parent) edges."""
    e = date_edges.select(F.col("date_id").alias("node_id"), "parent_id", "level").distinct()
    depth = 1 + len(PERIOD_KINDS) - 2  # day, week|month, quarter, half, year
    return bridge(e, depth)


def time_grain_exact(calendar: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each day with only the periods that truly contain it: five rows per day."""
    cal = _with_period_ids(calendar, nodes)
    pairs = F.array(
        F.struct(F.col("W_id").alias("top_most"), F.lit(1).alias("level")),
        F.struct(F.col("M_id").alias("top_most"), F.lit(1).alias("level")),
        F.struct(F.col("Q_id").alias("top_most"), F.lit(2).alias("level")),
        F.struct(F.col("SA_id").alias("top_most"), F.lit(3).alias("level")),
        F.struct(F.col("Y_id").alias("top_most"), F.lit(4).alias("level")),
    )
    return cal.select(F.col("D_id").alias("lowest_node"), F.explode(pairs).alias("p")).select(
        "lowest_node", "p.top_most", F.col("p.level").cast("int").alias("level")
    )


def calendar_depth(date_edges: DataFrame) -> DataFrame:
    return date_edges.agg(F.count_distinct("level").cast("int").alias("depth"))


# Equivalent DuckDB SQL over a view ``order_lines``: the default calendar.
# DuckDB's dayofweek is 0 on Sunday, so the step back to Sunday has no -1.
DATE_DIMENSION_SQL = """
WITH r AS (
  SELECT make_date(CAST(year(least(min(order_date), min(ship_date))) AS INTEGER), 1, 1) AS lo,
         make_date(CAST(year(greatest(max(order_date), max(ship_date))) AS INTEGER) + 1, 1, 1) AS hi
  FROM order_lines),
d AS (SELECT CAST(unnest(generate_series(lo, hi - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS db_date FROM r WHERE hi > lo),
w AS (SELECT db_date, db_date - CAST(dayofweek(db_date) AS INTEGER) AS s FROM d)
SELECT CAST(year(db_date) * 10000 + month(db_date) * 100 + day(db_date) AS INTEGER) AS id, db_date,
       strftime(db_date, '%B %d %Y') AS day_desc,
       'Week ' || lpad(CAST((dayofyear(s) - 1) // 7 + 1 AS VARCHAR), 2, '0') || ' of ' || year(s) AS week_desc,
       strftime(db_date, '%B %Y') AS month_desc,
       'Quarter ' || quarter(db_date) || ' of ' || year(db_date) AS quarter_desc,
       CASE WHEN quarter(db_date) <= 2 THEN '1st Half of ' ELSE '2nd Half of ' END || year(db_date) AS semi_annual_desc,
       'Year ' || year(db_date) AS year_desc
FROM w
"""

DATE_PERIOD_UNPIVOT_SQL = f"""
WITH cal AS ({DATE_DIMENSION_SQL})
SELECT date_desc, db_date FROM (
  UNPIVOT cal ON day_desc, week_desc, month_desc, quarter_desc, semi_annual_desc, year_desc
  INTO NAME kind VALUE date_desc)
"""

TIME_NODES_SQL = f"""
WITH cal AS ({DATE_DIMENSION_SQL}),
u AS (UNPIVOT cal ON day_desc, week_desc, month_desc, quarter_desc, semi_annual_desc, year_desc
      INTO NAME kind VALUE date_desc),
f AS (SELECT kind, date_desc, min(db_date) AS first_day FROM u GROUP BY ALL)
SELECT (CASE kind WHEN 'day_desc' THEN 'D-' WHEN 'week_desc' THEN 'W-' WHEN 'month_desc' THEN 'M-'
              WHEN 'quarter_desc' THEN 'Q-' WHEN 'semi_annual_desc' THEN 'SA-' ELSE 'Y-' END)
       || row_number() OVER (PARTITION BY kind ORDER BY first_day) AS temp_id,
       date_desc AS time_desc
FROM f
"""

PERIOD_MEMBERSHIP_SQL = f"""
WITH n AS ({TIME_NODES_SQL}), u AS ({DATE_PERIOD_UNPIVOT_SQL})
SELECT n.temp_id, n.time_desc, u.db_date FROM n JOIN u ON n.time_desc = u.date_desc
"""

TIME_HIERARCHY_SQL = f"""
WITH cal AS ({DATE_DIMENSION_SQL}), n AS ({TIME_NODES_SQL}),
c AS (SELECT cal.*, row_number() OVER (ORDER BY db_date) AS i, count(*) OVER () AS nd FROM cal),
e AS (
  SELECT 0 AS k, 0 AS level, db_date, i, nd, day_desc AS child, week_desc AS parent FROM c
  UNION ALL SELECT 1, 0, db_date, i, nd, day_desc, month_desc FROM c
  UNION ALL SELECT 2, 1, db_date, i, nd, week_desc, quarter_desc FROM c
  UNION ALL SELECT 3, 1, db_date, i, nd, month_desc, quarter_desc FROM c
  UNION ALL SELECT 4, 2, db_date, i, nd, quarter_desc, semi_annual_desc FROM c
  UNION ALL SELECT 5, 3, db_date, i, nd, semi_annual_desc, year_desc FROM c
  UNION ALL SELECT 6, 4, db_date, i, nd, year_desc, NULL FROM c)
SELECT CAST(e.k * e.nd + e.i AS BIGINT) AS table_id, CAST(e.level AS INTEGER) AS level, e.db_date AS date_stamp,
       n.temp_id AS parent_id, e.child AS day_desc
FROM e LEFT JOIN n ON n.time_desc = e.parent
"""

DATE_HIERARCHY_SQL = f"""
WITH h AS ({TIME_HIERARCHY_SQL}), n AS ({TIME_NODES_SQL})
SELECT h.*, n.temp_id AS date_id, 'Y' AS active, TIMESTAMPTZ '2017-06-01 00:00:00+00' AS last_update_date, 'C' AS action
FROM h LEFT JOIN n ON n.time_desc = h.day_desc
"""

TIME_GRAIN_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT date_id AS node_id, parent_id, level FROM ({DATE_HIERARCHY_SQL}) WHERE parent_id IS NOT NULL),
g AS (SELECT node_id AS lowest_node, parent_id AS top_most, 1 AS level FROM e WHERE level = 0
      UNION SELECT g.lowest_node, e.parent_id, g.level + 1 FROM g JOIN e ON e.node_id = g.top_most)
SELECT DISTINCT lowest_node, top_most, CAST(level AS INTEGER) AS level FROM g
"""

TIME_GRAIN_EXACT_SQL = f"""
WITH cal AS ({DATE_DIMENSION_SQL}), n AS ({TIME_NODES_SQL}),
p AS (
  SELECT day_desc, week_desc AS label, 1 AS level FROM cal
  UNION ALL SELECT day_desc, month_desc, 1 FROM cal
  UNION ALL SELECT day_desc, quarter_desc, 2 FROM cal
  UNION ALL SELECT day_desc, semi_annual_desc, 3 FROM cal
  UNION ALL SELECT day_desc, year_desc, 4 FROM cal)
SELECT d.temp_id AS lowest_node, t.temp_id AS top_most, CAST(p.level AS INTEGER) AS level
FROM p JOIN n d ON d.time_desc = p.day_desc JOIN n t ON t.time_desc = p.label
"""
