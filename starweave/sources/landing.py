"""The landing table: reading, de-duplicating, conforming and merging order lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.columns import clean_postal, round_money
from starweave.schema import (
    CONFORMED_SCHEMA,
    LANDING_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    text_width,
)
from starweave.session import stored


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing export, projected to the 23 landing columns in table order."""
    return read_table(spark, tables_dir, "order_lines").select(*LANDING_COLUMNS)


def _settled(df: DataFrame, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with ``settle`` applied to the rows whose line id occurs more than once or is null.

    The ids are counted first, and the settled rows are stored. All other rows pass
    without a shuffle while the ids of the stored rows fit a broadcast.
    """
    again = stored(df.groupBy("row_id").count().where("count > 1 or row_id is null").select(F.col("row_id").alias("__again")), "repeated-ids")
    repeated = df.join(again, F.col("row_id").eqNullSafe(F.col("__again")), "left_semi")
    done = stored(settle(repeated).select(*df.columns), "settled-lines")
    once = df.where("row_id is not null").join(done.select("row_id"), "row_id", "left_anti")
    return once.select(*df.columns).unionByName(done)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls equal); values untouched. Equal rows share their line id."""
    return _settled(df, DataFrame.distinct)


def distinct_lines(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per line id.

    Rows sharing a line id are copies of one export, so one row per line is
    the distinct projected rows.  That is a hash aggregate on the row itself
    (partial, before the shuffle) rather than a sort-based ``first()`` per
    key.  Project to the needed columns *before* calling this so the shuffle
    carries only those.
    """
    return df.distinct()


def conform_columns(df: DataFrame) -> DataFrame:
    """Apply the declared defaults and rounding: postal 'N/A', two-decimal shipping cost."""
    return df.withColumns(
        {"postal_code": clean_postal("postal_code"), "shipping_cost": round_money("shipping_cost")}
    )


def _violation_structs(df: DataFrame) -> Column:
    """Array of (column_name, rule, value, length) for every rule a row breaks."""
    checks = []
    for c in REQUIRED_COLUMNS:
        checks.append(
            F.when(
                F.col(c).isNull(),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit("not_null").alias("rule"),
                    F.lit(None).cast("string").alias("value"),
                    F.lit(None).cast("int").alias("length"),
                ),
            )
        )
    for c in TEXT_COLUMNS:
        value = clean_postal(c) if c == "postal_code" else F.col(c)
        checks.append(
            F.when(
                F.char_length(value) > text_width(c),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit("max_length").alias("rule"),
                    value.alias("value"),
                    F.char_length(value).cast("int").alias("length"),
                ),
            )
        )
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def conform_landing(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (conformed rows that pass, failing rows with their reasons).

    A row passes when the required columns are set and every text value fits
    its declared width (characters, not bytes).  Repeated rows are kept.
    """
    tagged = df.select(*LANDING_COLUMNS).withColumn("__violations", _violation_structs(df))
    passed = conform_columns(tagged.filter(F.size("__violations") == 0)).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONFORMED_SCHEMA.fields]
    )
    failed = tagged.filter(F.size("__violations") > 0).withColumn(
        "reasons",
        F.transform("__violations", lambda v: F.concat(v["column_name"], F.lit(":"), v["rule"])),
    ).drop("__violations")
    return passed, failed


def split_late_lines(*feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Late lines of several feeds as (rows to merge, rows that fail the landing table's checks with their ``reasons``).

    Values stay as they were sent. ``feed_id`` is null where a feed has none.
    """
    columns = ["feed_id", *LANDING_COLUMNS, "arrived_at"]
    rows = [f if "feed_id" in f.columns else f.withColumn("feed_id", F.lit(None).cast("long")) for f in feeds]
    late = reduce(DataFrame.unionByName, [f.select(*columns) for f in rows])
    faults = F.array_sort(F.array_distinct(F.transform(_violation_structs(late), lambda v: F.concat(v["column_name"], F.lit(":"), v["rule"]))))
    tagged = late.withColumn("reasons", faults)
    return tagged.where(F.size("reasons") == 0).select(*columns), tagged.where(F.size("reasons") > 0)


def landing_violations(df: DataFrame) -> DataFrame:
    """One row per distinct (row_id, column_name, rule) violated by some line."""
    return (
        df.select("row_id", F.explode(_violation_structs(df)).alias("v"))
        .select("row_id", "v.column_name", "v.rule", "v.value", "v.length")
        .dropDuplicates(["row_id", "column_name", "rule"])
    )


def append_by_name(landing: DataFrame, late: DataFrame) -> DataFrame:
    """Bag union of two line sets matched by column name.

    Raises ``ValueError`` before anything is written when ``late`` lacks a
    landing column; extra columns of ``late`` are not carried.
    """
    missing = [c for c in LANDING_COLUMNS if c not in late.columns]
    if missing:
        raise ValueError(f"late lines lack landing columns: {missing}")
    return landing.select(*LANDING_COLUMNS).unionByName(late.select(*LANDING_COLUMNS))


def upsert_order(arrived: Column) -> Column:
    """Ordering under which the winning version of a line is the greatest.

    Landing rows (no arrival time) rank below every late row; among late rows
    the latest arrival wins, then the greater quantity, then the greater sales,
    and finally the remaining values, so that the choice is deterministic.
    """
    return F.struct(
        arrived.isNotNull().alias("late"),
        arrived.alias("arrived_at"),
        F.col("quantity").alias("quantity"),
        F.col("sales").alias("sales"),
        *[F.col(c).alias(c) for c in LANDING_COLUMNS if c not in ("row_id", "quantity", "sales")],
    )


def merge_late_lines(landing: DataFrame, late: DataFrame) -> DataFrame:
    """One row per row id found in either table, holding the version that arrived last.

    Only ids with several versions are compared. ``max`` is a partial aggregate, so each
    task reduces its own rows before the shuffle and a hot row id costs no more than any other.
    """
    arrived = F.col("arrived_at") if "arrived_at" in landing.columns else F.lit(None).cast("timestamp").alias("arrived_at")
    base = landing.select(*LANDING_COLUMNS, arrived)
    both = base.unionByName(late.select(*LANDING_COLUMNS, "arrived_at"))

    def last(versions: DataFrame) -> DataFrame:
        return versions.groupBy("row_id").agg(F.max(upsert_order(F.col("arrived_at"))).alias("w")).select("row_id", "w.*")

    return _settled(both, last)


# Equivalent DuckDB SQL over views ``order_lines`` and ``late_lines``.
FAILED_CHECKS_SQL = """
  (row_id IS NULL OR order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR product_id IS NULL
   OR length(customer_id) > 20 OR length(coalesce(nullif(postal_code, ''), 'N/A')) > 20 OR length(segment) > 200
   OR length(order_id) > 255 OR length(ship_mode) > 255 OR length(customer_name) > 255 OR length(city) > 255
   OR length(state) > 255 OR length(country) > 255 OR length(market) > 255 OR length(product_id) > 255
   OR length(category) > 255 OR length(sub_category) > 255 OR length(product_name) > 255
   OR length(order_priority) > 255)
"""

LATE_LINES_QUARANTINE_SQL = """
WITH late AS (SELECT NULL AS feed_id, * FROM late_lines UNION ALL BY NAME SELECT * FROM late_feed)
SELECT * FROM (SELECT late.*, list_sort(list_filter([
""" + ",\n".join(
    [f"  CASE WHEN {c} IS NULL THEN '{c}:not_null' END" for c in REQUIRED_COLUMNS]
    + [f"  CASE WHEN length({c}) > {n} THEN '{c}:max_length' END" for c, n in ((c, text_width(c)) for c in TEXT_COLUMNS)]
) + """
  ], lambda x: x IS NOT NULL)) AS reasons FROM late) WHERE len(reasons) > 0
"""

LANDING_DEDUPE_SQL = "SELECT DISTINCT * FROM order_lines"

LANDING_CONFORM_SQL = f"""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       coalesce(nullif(postal_code, ''), 'N/A') AS postal_code, city, state, country, market, product_id,
       category, sub_category, product_name, sales, quantity, discount, profit,
       CAST(round(shipping_cost, 2) AS DECIMAL(10,2)) AS shipping_cost, order_priority
FROM order_lines WHERE {FAILED_CHECKS_SQL} IS NOT TRUE
"""

LATE_LINES_APPEND_SQL = """
SELECT * FROM order_lines
UNION ALL
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, postal_code,
       city, state, country, market, product_id, category, sub_category, product_name, sales, quantity,
       discount, profit, shipping_cost, order_priority
FROM late_lines
"""

LATE_LINES_UPSERT_SQL = """
WITH both_ AS (
  SELECT *, CAST(NULL AS TIMESTAMPTZ) AS arrived_at FROM order_lines
  UNION ALL SELECT * FROM late_lines)
SELECT * FROM both_
QUALIFY row_number() OVER (
  PARTITION BY row_id
  ORDER BY arrived_at IS NOT NULL DESC, arrived_at DESC, quantity DESC, sales DESC,
           order_id DESC, order_date DESC, ship_date DESC, ship_mode DESC, customer_id DESC, customer_name DESC,
           segment DESC, postal_code DESC, city DESC, state DESC, country DESC, market DESC, product_id DESC,
           category DESC, sub_category DESC, product_name DESC, discount DESC, profit DESC, shipping_cost DESC,
           order_priority DESC) = 1
"""

LANDING_VIOLATIONS_SQL = """
WITH v AS (
  SELECT row_id, c.column_name, c.rule, c.value, c.length FROM order_lines,
  LATERAL (VALUES
    ('row_id', 'not_null', NULL, NULL, row_id IS NULL),
    ('order_id', 'not_null', NULL, NULL, order_id IS NULL),
    ('order_date', 'not_null', NULL, NULL, order_date IS NULL),
    ('customer_id', 'not_null', NULL, NULL, customer_id IS NULL),
    ('product_id', 'not_null', NULL, NULL, product_id IS NULL),
    ('order_id', 'max_length', order_id, length(order_id), length(order_id) > 255),
    ('ship_mode', 'max_length', ship_mode, length(ship_mode), length(ship_mode) > 255),
    ('customer_id', 'max_length', customer_id, length(customer_id), length(customer_id) > 20),
    ('customer_name', 'max_length', customer_name, length(customer_name), length(customer_name) > 255),
    ('segment', 'max_length', segment, length(segment), length(segment) > 200),
    ('postal_code', 'max_length', postal_code, length(postal_code), length(postal_code) > 20),
    ('city', 'max_length', city, length(city), length(city) > 255),
    ('state', 'max_length', state, length(state), length(state) > 255),
    ('country', 'max_length', country, length(country), length(country) > 255),
    ('market', 'max_length', market, length(market), length(market) > 255),
    ('product_id', 'max_length', product_id, length(product_id), length(product_id) > 255),
    ('category', 'max_length', category, length(category), length(category) > 255),
    ('sub_category', 'max_length', sub_category, length(sub_category), length(sub_category) > 255),
    ('product_name', 'max_length', product_name, length(product_name), length(product_name) > 255),
    ('order_priority', 'max_length', order_priority, length(order_priority), length(order_priority) > 255)
  ) AS c(column_name, rule, value, length, hit)
  WHERE c.hit)
SELECT DISTINCT ON (row_id, column_name, rule) row_id, column_name, rule, value, CAST(length AS INTEGER) AS length
FROM v
"""

LANDING_CSV_LOAD_SQL = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       coalesce(nullif(postal_code, ''), 'N/A') AS postal_code, city, state, country, market, product_id,
       category, sub_category, product_name, sales, quantity, discount, profit,
       CAST(round(shipping_cost, 2) AS DECIMAL(10,2)) AS shipping_cost, order_priority
FROM order_lines
"""
