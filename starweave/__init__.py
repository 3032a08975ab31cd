"""starweave: a dimensional retail warehouse built as Spark DataFrame jobs.

The package turns a flat export of order lines into a star schema: entity
tables, type-2 version history, geography / product / calendar hierarchies
with leaf-to-ancestor bridge tables, a line-level fact, refreshable marts and
ranking reports.  Every step is a lazy ``DataFrame -> DataFrame`` function;
the jobs in :mod:`starweave.plans` store results as versioned tables.
"""

from starweave.schema import LANDING_COLUMNS, LANDING_SCHEMA

__all__ = ["LANDING_COLUMNS", "LANDING_SCHEMA"]
