"""Gap-free surrogate keys computed without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window runs in a single task,
and ``monotonically_increasing_id`` leaves gaps. ``sequence_number`` sorts the
rows across the cluster once and stores them with their position inside their
partition. A count per partition, one small row each, then gives every
partition its starting number. The method is the same at every input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.session import stored

_AT = "__seq_at"


def sequence_number(
    df: DataFrame, order_by: list[str], name: str, *, group_by: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = 1..n without gaps in ascending ``order_by`` (nulls first).

    With ``group_by`` (a low-cardinality column such as a hierarchy level)
    numbering restarts at 1 in every group. ``buckets`` sets the number of
    sorted partitions; by default Spark chooses it. The numbers of a unique
    ordering key depend on neither. The sorted rows are written to the shared
    work folder when this function is called, so the input is computed once.
    """
    group = [group_by] if group_by else []
    order = [F.col(c).asc_nulls_first() for c in group + order_by]
    spread = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    rows = stored(spread.sortWithinPartitions(*order).withColumn(_AT, F.monotonically_increasing_id()), "numbered")

    # monotonically_increasing_id() holds the partition above its lower 33 bits and the row's position in them.
    part = F.shiftright(_AT, 33).alias("__seq_part")
    counts = rows.groupBy(part, *[F.col(g).alias("__seq_group") for g in group]).agg(
        F.count(F.lit(1)).alias("__seq_n"), F.min(_AT).alias("__seq_first"))
    before = Window.partitionBy(*["__seq_group" for _ in group]).orderBy("__seq_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__seq_start", F.coalesce(F.sum("__seq_n").over(before), F.lit(0)) - F.col("__seq_first") + 1)
    same = part == F.col("__seq_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col("__seq_group"))
    # At most one row for each partition and group.
    numbered = rows.join(F.broadcast(starts), same).withColumn(name, (F.col(_AT) + F.col("__seq_start")).cast("long"))
    return numbered.select(*[c for c in df.columns if c != name], name)


def subset_numbers(df: DataFrame, order_by: list[str], subsets: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``subsets``, a condition by name: 1..n without gaps over the rows that meet it, null on others.

    All subsets are numbered in ascending ``order_by`` (nulls first) by one sort of ``df``, which should hold few columns.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    marked = df.withColumns({name: F.coalesce(met, F.lit(False)).cast("long") for name, met in subsets.items()})
    rows = stored(marked.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(_AT, F.monotonically_increasing_id()), "numbered")

    part = F.shiftright(_AT, 33)
    counts = rows.groupBy(part.alias("__seq_part")).agg(*[F.sum(name).alias(name) for name in subsets])
    before = Window.partitionBy().orderBy("__seq_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__seq_part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__seq_{name}") for name in subsets])
    so_far = Window.partitionBy("__seq_part").orderBy(_AT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most one row for each partition.
    placed = rows.withColumn("__seq_part", part).join(F.broadcast(starts), "__seq_part")
    return placed.select(*df.columns, *[F.when(F.col(name) == 1, F.sum(name).over(so_far) + F.col(f"__seq_{name}")).alias(name) for name in subsets])


def prefixed_key(prefix: str | Column, number: str | Column) -> Column:
    """``PREFIX-n`` keys."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    n = F.col(number) if isinstance(number, str) else number
    return F.concat(p, F.lit("-"), n.cast("string"))


def prefixed_sequence(df: DataFrame, order_by: list[str], name: str, prefix: str, **kw) -> DataFrame:
    """Number rows 1..n in ``order_by`` order and store ``prefix-n`` in ``name``."""
    tmp = "__seq_n"
    out = sequence_number(df, order_by, tmp, **kw)
    return out.withColumn(name, prefixed_key(prefix, tmp)).drop(tmp)
