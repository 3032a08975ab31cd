"""Hand-built edge cases and invariants of the operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starweave.functions.keys import sequence_number
from starweave.operators import calendar as C
from starweave.operators import hierarchy as H
from starweave.plans import jobs, queries
from starweave.plans.storage import TableStore
from starweave.schema import LANDING_SCHEMA
from starweave.session import new_work_dir


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 100003).alias("k"))
    one = sequence_number(df.repartition(1), ["k"], "n", buckets=1)
    many = sequence_number(df.repartition(7), ["k"], "n", buckets=5)
    a = sorted((r.k, r.n) for r in one.collect())
    b = sorted((r.k, r.n) for r in many.collect())
    assert a == b
    assert [n for _, n in a] == list(range(1, 5001))


def test_grouped_keys_restart_per_group(spark):
    df = spark.createDataFrame([(g, k) for g in (0, 1) for k in range(40)], "g int, k int")
    out = sequence_number(df.repartition(5), ["k"], "n", group_by="g", buckets=5).collect()
    for g in (0, 1):
        assert sorted((r.k, r.n) for r in out if r.g == g) == [(k, k + 1) for k in range(40)]


def test_calendar_goldens(spark):
    start, stop = dt.date(2014, 1, 1), dt.date(2016, 1, 1)
    cal = C.date_dimension(spark, start, stop)
    nodes = C.time_nodes(cal)
    edges = C.time_hierarchy(cal, nodes, start, stop)
    dh = C.date_hierarchy(edges, nodes)
    assert cal.count() == 730
    first = cal.orderBy("db_date").first()
    assert tuple(first)[2:] == ("January 01 2014", "Week 52 of 2013", "January 2014", "Quarter 1 of 2014",
                                "1st Half of 2014", "Year 2014")
    weeks = {r.db_date: r.week_desc for r in cal.filter(F.col("db_date").isin(
        dt.date(2014, 1, 5), dt.date(2015, 1, 1), dt.date(2015, 12, 31))).collect()}
    assert weeks == {dt.date(2014, 1, 5): "Week 01 of 2014", dt.date(2015, 1, 1): "Week 52 of 2014",
                     dt.date(2015, 12, 31): "Week 52 of 2015"}
    assert nodes.count() == 873
    assert C.period_unpivot(cal).count() == 4380
    assert C.period_membership(cal, nodes).count() == 4380
    assert edges.count() == 5110 and edges.filter(F.col("parent_id").isNotNull()).count() == 4380
    grain = C.time_grain(dh)
    assert grain.count() == 3727
    assert {r.level: r["count"] for r in grain.groupBy("level").count().collect()} == {1: 1460, 2: 779, 3: 751, 4: 737}
    assert C.time_grain_exact(cal, nodes).count() == 3650
    assert C.date_dimension(spark, stop, start).count() == 0


def _lines(spark, rows):
    """Landing rows from partial dicts (made-up values for the test)."""
    base = {c: None for c in LANDING_SCHEMA.fieldNames()}
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[c] for c in LANDING_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, LANDING_SCHEMA)


def _geo(i, city, state, country="Co", market="Mk", **kw):
    return {"row_id": i, "order_id": f"O-{i}", "order_date": dt.date(2014, 1, 1), "city": city, "state": state,
            "country": country, "market": market, **kw}


def test_same_city_name_in_two_states_and_city_named_like_state(spark):
    lines = _lines(spark, [_geo(1, "Springfield", "North"), _geo(2, "Springfield", "South"), _geo(3, "North", "North")])
    edges = H.tree_edges(H.tree_nodes(lines, H.GEOGRAPHY))
    cities = edges.filter("level = 0").collect()
    assert len(cities) == 3
    assert all(r.parent_id is not None for r in cities)
    roots = edges.filter("level = 3").collect()
    assert len(roots) == 1 and roots[0].parent_id is None
    assert H.bridge(edges, 4).count() == 3 * 3


def test_grain_of_shallow_trees(spark):
    lines = _lines(spark, [_geo(1, "A", "S"), _geo(2, "B", "S")])
    edges = H.tree_edges(H.tree_nodes(lines, H.GEOGRAPHY))
    assert H.bridge(edges, 1).count() == 0
    assert H.bridge(edges, 2).count() == 2


def test_sampled_boundaries_on_composite_keys(spark):
    rows = [(lv, f"P-{i % 37:03d}", f"name {i}", ["cat", f"sub {i % 5}", f"name {i}"]) for lv in (0, 1) for i in range(300)]
    df = spark.createDataFrame(rows, "level int, f string, label string, path array<string>")
    small = sequence_number(df.repartition(6), ["f", "label", "path"], "n", group_by="level", buckets=5)
    whole = sequence_number(df.repartition(1), ["f", "label", "path"], "n", group_by="level", buckets=1)
    a = sorted((r.level, r.label, r.n) for r in small.collect())
    b = sorted((r.level, r.label, r.n) for r in whole.collect())
    assert a == b
    assert sorted(n for lv, _, n in a if lv == 0) == list(range(1, 301))


def test_numbers_start_with_nulls_at_every_size(spark):
    df = spark.createDataFrame([(None,), *[(i,) for i in range(29)]], "k int")
    for buckets in (1, 4):
        found = {r.k: r.n for r in sequence_number(df, ["k"], "n", buckets=buckets).collect()}
        assert found[None] == 1 and found[0] == 2 and found[28] == 30


def test_older_correction_merged_later_does_not_win(spark):
    store = TableStore(spark, new_work_dir(spark, "late"))
    line = _geo(1, "c", "S", sales=Decimal("9"))
    store.publish("landing", _lines(spark, [line]))
    # made-up corrections of one line, the later arrival merged first
    for day, sales in ((dt.datetime(2017, 3, 1), "3"), (dt.datetime(2017, 1, 1), "5")):
        late = _lines(spark, [_geo(1, "c", "S", sales=Decimal(sales))]).withColumn("arrived_at", F.lit(day))
        jobs.upsert_late_lines(store, late)
    assert [r.sales for r in store.read("landing").collect()] == [Decimal("3.00")]


def test_failed_check_keeps_the_old_version(spark):
    store = TableStore(spark, new_work_dir(spark, "check"))
    store.publish("t", spark.range(3))

    def refuse(written):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        store.publish("t", spark.range(5), check=refuse)
    assert TableStore(spark, store.root).read("t").count() == 3
