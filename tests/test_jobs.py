"""What stored jobs promise when they are stopped, fail or change a table that others depend on."""

import pytest
from pyspark.sql import functions as F

from starweave.plans import jobs
from starweave.plans.storage import KeyViolation, TableStore
from starweave.session import new_work_dir
from starweave.sources import landing as L


@pytest.fixture(scope="module")
def store(spark, sf001):
    """A warehouse whose build was stopped before the star and then run again."""
    lines = L.landing_lines(spark, sf001)
    first = TableStore(spark, new_work_dir(spark, "warehouse"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as m:
        m.setattr(jobs, "star_build", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.warehouse_build(spark, first, lines)
    assert not first.exists("fact_orders")
    again = TableStore(spark, first.root)
    jobs.warehouse_build(spark, again, lines)
    return again


def test_stopped_build_goes_on_where_it_stopped(store, spark, sf001):
    for name in ("landing", "customer_personal_info", "geo_edges", "time_grain", "fact_orders", "sales_mv"):
        assert store.latest(name)["version"] == 1, name
    assert store.row_count("fact_orders") == L.landing_lines(spark, sf001).select("row_id").distinct().count()


def test_failed_refresh_keeps_the_mart(store, monkeypatch):
    before = store.latest("sales_mv")
    compute = jobs.compute_mart

    def failing(fact, which):
        return compute(fact, which).withColumn("total_sales", F.raise_error(F.lit("made-up failure")).cast("double"))

    with monkeypatch.context() as m:
        m.setattr(jobs, "compute_mart", failing)
        with pytest.raises(Exception, match="made-up failure"):
            jobs.refresh_mart(store, "sales")
        m.setattr(jobs, "compute_mart", lambda fact, which: compute(fact, which).union(compute(fact, which)))
        with pytest.raises(KeyViolation):
            jobs.refresh_mart(store, "sales")
    assert TableStore(store.spark, store.root).latest("sales_mv")["path"] == before["path"]


def test_retraction_changes_the_fact_but_no_mart(store, spark):
    fact, mart = store.read("fact_orders"), store.latest("sales_mv")
    order = fact.agg(F.min("order_id")).first()[0]
    kept = jobs.retract_orders(store, spark.createDataFrame([(order,), (order,), (None,), ("no such order",)], "order_id string"))
    assert sorted(r.row_id for r in kept.select("row_id").collect()) == sorted(
        r.row_id for r in fact.filter(F.col("order_id") != order).select("row_id").collect())
    assert TableStore(spark, store.root).latest("sales_mv")["version"] == mart["version"]


def test_compaction_gives_few_sorted_files(store):
    store.publish("fact_orders", store.read("fact_orders"), files=20)
    rows = jobs.compact_fact(store, n_files=4).select(
        "order_date", "line_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).collect()
    files = {}
    for r in sorted(rows, key=lambda r: r["at"]):
        files.setdefault(r["file"], []).append((r["order_date"], r["line_id"]))
    assert 1 < len(files) <= 4
    assert all(f == sorted(f) for f in files.values())


def test_null_and_repeated_keys_are_not_published(spark):
    store = TableStore(spark, new_work_dir(spark, "keys"))
    for ids in ([1, 1], [1, None]):
        with pytest.raises(KeyViolation):
            store.publish("t", spark.createDataFrame([(i,) for i in ids], "id int"), key=["id"])
    assert not store.exists("t")
    store.publish("t", spark.createDataFrame([(1,), (None,)], "id int"), key=["id"], null_group=True)
    assert store.row_count("t") == 2
    with pytest.raises(KeyViolation):
        store.publish("t", spark.createDataFrame([(None,), (None,)], "id int"), key=["id"], null_group=True)


def _files(table):
    return {r[0]: r[1] for r in table.groupBy(F.col("_metadata.file_path")).agg(F.max("_metadata.file_modification_time")).collect()}


def test_an_append_writes_only_the_new_rows(spark):
    store = TableStore(spark, new_work_dir(spark, "append with space"))
    store.publish("t", spark.range(100).selectExpr("id", "string(id) AS s"), files=3)
    before = _files(store.read("t"))
    got = store.append("t", spark.createDataFrame([("x", 200), ("y", 201)], "s string, id int"), key=["id"])
    after = _files(TableStore(spark, store.root).read("t"))
    assert before.items() < after.items() and store.row_count("t") == got.count() == 102
    assert [tuple(r) for r in got.where("id >= 200").orderBy("id").collect()] == [(200, "x"), (201, "y")]
    for ids in ([5], [300, 300], [None]):
        with pytest.raises(KeyViolation):
            store.append("t", spark.createDataFrame([(i, "z") for i in ids], "id long, s string"), key=["id"])
    assert store.read("t").count() == 102


def test_a_removal_keeps_the_files_it_does_not_touch(spark):
    store = TableStore(spark, new_work_dir(spark, "remove"))
    store.publish("t", spark.range(1000).selectExpr("id", "string(id div 10) AS k"), files=8, sort_by=["id"])
    before, version = _files(store.read("t")), store.latest("t")["version"]
    keys = spark.createDataFrame([("3",), ("3",), ("4",), (None,), ("none",)], "k string")
    got = store.remove("t", keys, "k")
    after = _files(got)
    assert sorted(r.id for r in got.collect()) == [i for i in range(1000) if i // 10 not in (3, 4)]
    assert len(before.items() & after.items()) == 7 and store.row_count("t") == 980
    assert store.remove("t", keys, "k").count() == 980 and store.latest("t")["version"] == version + 1
