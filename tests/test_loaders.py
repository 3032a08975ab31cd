"""Loading CSV exports and batches, with stops on the way."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starweave.plans import jobs
from starweave.plans.incremental import BatchedLoad
from starweave.plans.storage import TableStore
from starweave.schema import LANDING_COLUMNS
from starweave.session import new_work_dir
from starweave.sources import landing as L


def _line(i, name="Desk", date="2014-01-02"):
    return f"{i},O-{i},{date},,Ground,C-1,Ann,Retail,,T,St,Co,Mk,P-1,Cat,Sub,{name},10.00,2,0.10,1.00,1.005,Normal"


def test_csv_exports_with_long_fields_and_rejected_lines(spark):
    work = tempfile.mkdtemp(prefix="run-")
    header = ",".join(c.replace("_", " ").title() for c in LANDING_COLUMNS)
    long = '"' + 'a, ""b"" ' * 12_000 + '"'
    # made-up lines for the test: a long quoted field, an empty line, a wrong date, the header again
    files = {
        "a.csv": ["﻿" + header, _line(1, long), "", _line(2, date="2014-13-45"), header, _line(3)],
        "b.csv": [_line(4), _line(5)],
        "c.csv": [header],
        "d.csv": [],
    }
    for name, lines in files.items():
        with open(os.path.join(work, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    store = TableStore(spark, new_work_dir(spark, "csv"))
    # Small splits: line numbers go on from one split to the next.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = {r.row_id: r.product_name for r in jobs.load_csv_exports(store, work).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {1: 'a, "b" ' * 12_000, 3: "Desk"}
    bad = {(os.path.basename(r.file), r.line, r.reason) for r in store.read("landing_quarantine").collect()}
    assert bad == {("a.csv", 4, "bad_value"), ("a.csv", 5, "bad_value"), ("b.csv", 2, "bad_header")}


def test_batched_load_survives_stops_in_planning_and_in_a_batch(spark, sf001, monkeypatch):
    source = L.landing_lines(spark, sf001)
    load = BatchedLoad(spark, new_work_dir(spark, "load"), n_batches=3)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    # The data are written, but the plan and then the first batch are not committed.
    for _ in range(2):
        with monkeypatch.context() as m:
            m.setattr(type(spark), "createDataFrame", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                load.run(source)
        load.plan(source)
    assert load.committed() == {}
    assert BatchedLoad(spark, load.root).run(source) == 3
    assert BatchedLoad(spark, load.root).run(source) == 0
    want = source.select(*LANDING_COLUMNS).distinct()
    mark = F.sum(F.xxhash64(*LANDING_COLUMNS).cast("decimal(38,0)"))
    assert load.table().agg(F.count("*"), mark).first() == want.agg(F.count("*"), mark).first()
