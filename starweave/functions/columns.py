"""Column expressions shared by the warehouse steps.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.schema import DEFAULT_AS_OF


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_postal(c: str | Column = "postal_code", default: str = "N/A") -> Column:
    """An empty or null postal code becomes ``default``; anything else is kept."""
    c = col_(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def round_money(c: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Round a decimal half up (1.005 -> 1.01) and store it as decimal(precision, scale)."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def first_name(c: str | Column = "customer_name") -> Column:
    """Text before the first space; the whole name when it has no space."""
    return F.substring_index(col_(c), " ", 1)


def last_name(c: str | Column = "customer_name") -> Column:
    """Text after the last space; the whole name when it has no space."""
    return F.substring_index(col_(c), " ", -1)


def month_name(c: str | Column) -> Column:
    """English month name, January to December."""
    return F.date_format(col_(c), "MMMM")


def sunday_week_label(c: str | Column) -> Column:
    """'Week WW of YYYY' for Sunday-first weeks.

    With s the Sunday on or before the day, YYYY is s's year and WW is
    floor((day of year of s - 1) / 7) + 1, two digits.
    """
    d = col_(c)
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    week = F.floor((F.dayofyear(sunday) - 1) / 7) + 1
    return F.format_string("Week %02d of %d", week.cast("int"), F.year(sunday))


def day_label(c: str | Column) -> Column:
    return F.date_format(col_(c), "MMMM dd yyyy")


def month_label(c: str | Column) -> Column:
    return F.date_format(col_(c), "MMMM yyyy")


def quarter_label(c: str | Column) -> Column:
    d = col_(c)
    return F.concat(F.lit("Quarter "), F.quarter(d).cast("string"), F.lit(" of "), F.year(d).cast("string"))


def half_label(c: str | Column) -> Column:
    d = col_(c)
    return F.concat(
        F.when(F.quarter(d) <= 2, F.lit("1st Half of ")).otherwise(F.lit("2nd Half of ")),
        F.year(d).cast("string"),
    )


def year_label(c: str | Column) -> Column:
    return F.concat(F.lit("Year "), F.year(col_(c)).cast("string"))


def date_key(c: str | Column) -> Column:
    """Integer key year*10000 + month*100 + day."""
    d = col_(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def as_of_literal(as_of: str | None = None) -> Column:
    """A fixed UTC load time as a timestamp literal."""
    return F.to_timestamp(F.lit(as_of or DEFAULT_AS_OF))


def audit_columns(as_of: str | Column | None = None, action: str = "C", active: str = "Y") -> dict[str, Column]:
    ts = as_of if isinstance(as_of, Column) else as_of_literal(as_of)
    return {"active": F.lit(active), "last_update_date": ts, "action": F.lit(action)}


def with_audit(df, as_of: str | Column | None = None, action: str = "C", active: str = "Y"):
    """Stamp every row as a version: active flag, last update time and action code."""
    return df.withColumns(audit_columns(as_of, action, active))


def mean_half_up_int(total: Column, count: Column) -> Column:
    """Exact mean total/count rounded half away from zero to an integer.

    ``total`` is an exact decimal (or integer) sum; the rounding is done in
    integer arithmetic on the scaled sum so that no intermediate division
    can round a value just below .5 up to .5.
    """
    scaled = (total * 100).cast("decimal(38,0)")  # cents for two-decimal money, exact
    c = (count * 100).cast("decimal(38,0)")
    x = F.abs(scaled) * 2 + c
    y = c * 2
    rounded = ((x - x % y) / y).cast("long")  # exact integer quotient
    return F.when(count > 0, (F.signum(scaled).cast("long") * rounded).cast("int"))


def exact_mean_double(total: Column, count: Column) -> Column:
    """Exact decimal sum divided by the count, as a double."""
    return F.when(count > 0, total.cast("double") / count)
