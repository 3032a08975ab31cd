"""Jobs move and store only the rows and columns that a step needs."""

import datetime as dt

from pyspark.sql import functions as F

from starweave.functions import keys
from starweave.llm import toxicity
from starweave.operators import hierarchy as H
from starweave.operators import mining
from starweave.operators import star as S
from starweave.session import stored
from starweave.sources import landing as L
from tests.test_operators import _geo, _lines


def _watch(monkeypatch, module):
    """The tables that ``module`` stores from now on, as they were given."""
    seen, stored = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: seen.append(stored(df, name)) or seen[-1])
    return seen


def test_lines_are_numbered_without_their_other_columns(spark, monkeypatch):
    lines = _lines(spark, [_geo(i, "c", "S") for i in (3, 1, 2)])
    geo, prod = (H.tree_edges(H.tree_nodes(lines, t)) for t in (H.GEOGRAPHY, H.PRODUCT))
    seen = _watch(monkeypatch, keys)
    keyed = S.line_keys(lines, geo, prod)
    found = S.dim_address(keyed)
    assert [(r.line_id, r.mapping_id) for r in found.orderBy("line_id").collect()] == [(1, "TAdd-1"), (2, "TAdd-2"), (3, "TAdd-3")]
    assert len(seen) == 2 and not any({"sales", "customer_id"} & set(df.columns) for df in seen)


def test_all_dimensions_are_numbered_in_one_sort(spark, monkeypatch):
    # Lines made up for the test: one has no city, one no ship date.
    lines = _lines(spark, [_geo(i, None if i == 2 else "c", "S") for i in (4, 1, 3, 2)])
    lines = lines.withColumn("order_date", F.lit(dt.datetime(2016, 1, 2))).withColumn("ship_date", F.when(F.col("row_id") != 3, F.col("order_date")))
    geo, prod = (H.tree_edges(H.tree_nodes(lines, t)) for t in (H.GEOGRAPHY, H.PRODUCT))
    day = spark.createDataFrame([(dt.datetime(2016, 1, 2), "d", "M-1", 0)], "date_stamp timestamp, day_desc string, parent_id string, level int")
    seen = _watch(monkeypatch, keys)
    keyed = stored(S.line_keys(lines, geo, prod, numbers=S.dimension_numbers(lines, day)), "keyed")
    tables = [S.dim_address(keyed), S.dim_date_role(keyed, day, "order_date", "O"), S.dim_date_role(keyed, day, "ship_date", "H")]
    assert [[(r.line_id, r.mapping_id) for r in t.orderBy("line_id").collect()] for t in tables] == [
        [(1, "TAdd-1"), (3, "TAdd-2"), (4, "TAdd-3")],
        [(1, "O-1"), (2, "O-2"), (3, "O-3"), (4, "O-4")],
        [(1, "H-1"), (2, "H-2"), (4, "H-3")]]
    assert len(seen) == 1


def test_many_lines_are_keyed_in_more_partitions(spark, monkeypatch):
    lines = stored(_lines(spark, [_geo(i, "c", "S") for i in range(40)]), "lines")
    geo, prod = (H.tree_edges(H.tree_nodes(lines, t)) for t in (H.GEOGRAPHY, H.PRODUCT))
    monkeypatch.setattr(S, "LINES_AT_ONCE", 2, raising=False)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        keyed = S.line_keys(lines, geo, prod)
        assert keyed.count() == 40 and keyed.rdd.getNumPartitions() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_only_lines_with_several_versions_are_compared(spark, monkeypatch):
    lines = _lines(spark, [_geo(i, "c", "S") for i in (1, 2, 3, 3)])
    # Corrections made up for the test: line 2 changes, line 4 is new.
    late = _lines(spark, [_geo(2, "d", "S"), _geo(4, "c", "S")]).withColumn("arrived_at", F.lit(dt.datetime(2017, 3, 1)))
    seen = _watch(monkeypatch, L)
    merged = L.merge_late_lines(lines, late)
    assert sorted((r.row_id, r.city) for r in merged.collect()) == [(1, "c"), (2, "d"), (3, "c"), (4, "c")]
    assert sorted(r.row_id for r in seen[-1].collect()) == [2, 3]


def test_recommendations_are_reduced_without_sorting_the_offers(spark, capsys):
    # Orders made up for the test: everyone buys a and b together, and customer 9 only a.
    rows = [(f"o{i}", f"c{i}", p) for i in range(3) for p in "ab"] + [("o9", "c9", "a")]
    found = mining.product_recommendations(spark.createDataFrame(rows, "order_id string, customer_id string, product_id string"))
    assert [tuple(r) for r in found.collect()] == [("c9", 1, "b", "a", 0.75, 3)]
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_texts_stay_in_place_while_labels_find_them(spark, monkeypatch, capsys):
    # Texts made up for the test.
    docs = stored(spark.range(200).select(F.col("id").alias("doc_id"), F.lit("hello you friend").alias("text"), F.lit("en").alias("lang")), "greetings")
    # A table whose size Spark doesn't know beforehand.
    labels = spark.createDataFrame(spark.sparkContext.parallelize([(i, i % 2) for i in range(100)]), "doc_id long, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "learn_from_all", lambda model, known: seen.append(known) or model)
    toxicity.toxicity_scores(docs, labels, first_per_label=5)
    assert 0 < seen[0].count() < 100
    seen[0].explain()
    # The labels, on the right, are what is sent.
    assert "BuildRight" in capsys.readouterr().out
