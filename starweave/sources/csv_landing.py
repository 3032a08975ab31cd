"""Load headered CSV exports of order lines into the typed landing table.

Files are read as text so that every physical line keeps its file and line
number; each line is then parsed with the built-in CSV parser against the
declared 23-column schema (never an inferred one).  Columns are taken by
position.  A file whose header does not name the 23 columns is rejected as a
whole; a data line that does not parse (wrong number of fields, a value
that does not convert to its type) is quarantined with file name, line
number and reason, and is not loaded.

The text is read and parsed once, into a stored table that also keeps each
line's place in its input split. Only rejected lines are numbered, from the
number of lines in the splits before theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.columns import clean_postal, round_money
from starweave.schema import LANDING_FIELDS, LANDING_COLUMNS
from starweave.session import stored

# The 23 names in order, in either case, with a space, hyphen or underscore between words; a byte-order mark may come first.
HEADER = "(?i)^\ufeff? *" + " *, *".join(c.replace("_", "[ _-]") for c in LANDING_COLUMNS) + " *$"
# Options of the built-in CSV parser: doubled quotes inside quoted fields, an
# empty field is null and a quoted empty field is the empty string.
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0001", "emptyValue": "", "mode": "PERMISSIVE"}


def _field_count(value) -> "F.Column":
    """Number of fields of a CSV line: commas outside quoted sections, plus one."""
    return F.size(F.split(F.regexp_replace(value, '"[^"]*"', ""), ","))


def _parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line with its typed columns, the reason why it does not parse, and its place."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    string_schema = ", ".join(f"`{n}` string" for n in LANDING_COLUMNS)
    parsed = lines.withColumn("r", F.from_csv("value", string_schema, CSV_OPTIONS))
    typed = {}
    bad_value = F.lit(False)
    for name, dtype in LANDING_FIELDS:
        raw = F.col(f"r.{name}")
        if name == "shipping_cost":
            v = round_money(raw.try_cast("decimal(38,6)"), 2, 10)
        elif dtype.typeName() == "decimal":
            v = round_money(raw.try_cast("decimal(38,6)"), dtype.scale, dtype.precision)
        elif dtype.typeName() == "string":
            v = raw
        else:
            v = raw.try_cast(dtype)
        typed[name] = v
        if dtype.typeName() != "string":
            bad_value = bad_value | (raw.isNotNull() & (F.length(raw) > 0) & v.isNull())
    reason = F.when(_field_count(F.col("value")) != len(LANDING_COLUMNS), F.lit("field_count")).when(bad_value, F.lit("bad_value"))
    return parsed.select("file", "block", "place", "value", reason.alias("reason"), *[typed[n].alias(n) for n in LANDING_COLUMNS])


def load_landing_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV files under ``path``; returns (landing rows, quarantined lines).

    The quarantine has file, line, reason and the raw text. Empty lines are in neither.
    """
    lines = stored(_parsed_lines(spark, path), "csv-lines")
    header = F.when(F.col("value").rlike(HEADER), F.col("place"))
    splits = stored(
        lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.min(header).alias("header")),
        "csv-splits",
    )
    # Stored, so that Spark knows its size when it chooses the joins below.
    headless = stored(splits.filter((F.col("block") == 0) & ~F.col("header").eqNullSafe(F.col("first"))).select("file"), "csv-headless")

    good = lines.filter(F.col("reason").isNull()).join(headless, "file", "left_anti")
    good = good.select(*LANDING_COLUMNS).withColumn("postal_code", clean_postal())

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("start"))
    bad = (
        lines.select("file", "block", "place", "value", "reason")
        .join(headless.withColumn("headless", F.lit(True)), "file", "left")
        .filter((F.col("reason").isNotNull() | F.col("headless")) & (F.length("value") > 0))
        .join(starts, ["file", "block"])
        .select("file", (F.col("start") + F.col("place")).alias("line"),
                F.when(F.col("headless"), F.lit("bad_header")).otherwise(F.col("reason")).alias("reason"), "value")
        .filter(F.col("line") > 1)
    )
    return good, bad
