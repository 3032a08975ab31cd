"""Streams give the batch result whatever the arrival order, batching, stops and restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from starweave.plans.storage import BatchLog
from starweave.session import new_work_dir
from tests.test_operators import _lines


def _late(spark, day, rows):
    """Late lines (made up for the test) that arrived on one day of March."""
    return _lines(spark, rows).withColumn("arrived_at", F.lit(dt.datetime(2017, 3, day)))


def test_log_joins_small_batches(spark):
    log = BatchLog(spark, new_work_dir(spark, "log"), compact_after=3)
    for i in range(8):
        log.append(str(i), spark.range(i, i + 1))
        log.append(str(i), spark.range(100, 101))
    assert sorted(r.id for r in log.read().collect()) == list(range(8))
    assert len(set(log.batches().values())) < 5
