"""Pairs of products, customer scores, the backlog and changed labels on made-up lines."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import permutations

from starweave.operators import backlog, mining
from starweave.plans import jobs
from starweave.plans.storage import TableStore
from starweave.session import new_work_dir
from starweave.operators import normalize
from starweave.operators import versioning as V
from starweave.schema import DEFAULT_AS_OF
from starweave.sources import landing as L
from tests.conftest import assert_same, duck


def test_pairs_need_enough_orders(spark):
    r = random.Random(2)
    orders = {f"o{i}": set(r.sample("abcdefgh", r.randrange(1, 6))) for i in range(30)} | {"big": set("abcdefgh") | {f"rare{i}" for i in range(40)}}
    rows = [(o, p) for o, held in orders.items() for p in held for _ in range(r.randrange(1, 3))] + [(None, "a"), ("o1", None)]
    found = {(x.product_id, x.other_product_id): x for x in mining.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), 4).collect()}
    both = Counter(pair for held in orders.values() for pair in permutations(held, 2))
    sold = Counter(p for held in orders.values() for p in held)
    assert set(found) == {pair for pair, n in both.items() if n >= 4}
    for (a, b), x in found.items():
        assert x.orders_both == both[a, b] and abs(x.confidence - both[a, b] / sold[a]) < 1e-12 and abs(x.support - both[a, b] / 31) < 1e-12
        assert abs(x.lift - x.confidence / (sold[b] / 31)) < 1e-9 and x.lift == found[b, a].lift
    assert mining.products_bought_together(spark.createDataFrame([], "order_id string, product_id string")).collect() == []


def test_scores_with_ties_and_nulls(spark):
    for values in ([3, 1, 1, 1, 2, None, None, 9, 9, 9, 9, 4], [5], [7, 7, 7], [None, None], []):
        df = spark.createDataFrame([(v,) for v in values], "v int")
        key = [-1 if v is None else v for v in values]
        want = sorted((v, 1 + 5 * sum(w < v for w in key) // len(key)) for v in key)
        assert sorted((-1 if x.v is None else x.v, x.s) for x in df.select("v", mining.shares_below(df, "v", 5).alias("s")).collect()) == want


def test_an_order_shipped_in_parts_is_open_once(spark):
    day = dt.date(2020, 1, 1)
    r, rows = random.Random(8), []
    for i in range(300):
        start = r.randrange(20)
        ship = r.choice([None, start - 2, start, *[start + r.randrange(1, 9)] * 9])
        rows.append((i, f"o{i % 40}", day + dt.timedelta(start), None if ship is None else day + dt.timedelta(ship), Decimal(i)))
    lines = spark.createDataFrame(rows + rows[:9], "row_id long, order_id string, order_date date, ship_date date, sales decimal(10,2)")
    days = [day + dt.timedelta(i) for i in range(5, 40)]
    found = {x.db_date: tuple(x[1:]) for x in backlog.open_order_backlog(lines, spark.createDataFrame([(d,) for d in days], "db_date date")).collect()}
    assert sorted(found) == days
    for d in days:
        held = [x for x in rows if x[2] <= d and (x[3] is None or x[3] > d)]
        assert found[d] == (len({x[1] for x in held}), len(held), sum(x[4] for x in held))


def test_label_changes_apply_once_and_in_any_order(spark, sf001):
    lines = L.landing_lines(spark, sf001)
    customers, products = (L.read_table(spark, sf001, n) for n in ("customer_updates", "product_updates"))

    def warehouse():
        store = TableStore(spark, new_work_dir(spark, "labels"))
        landing = jobs.store_landing(store, lines)
        store.publish("customer_personal_info_periodic", V.versioned_customers(normalize.extract_customers(landing), DEFAULT_AS_OF))
        store.publish("product_description_periodic", V.versioned_products(landing, DEFAULT_AS_OF))
        return store

    once, parts = warehouse(), warehouse()
    jobs.change_labels(once, customers, products)
    tables = ["customer_personal_info_periodic", "product_description_periodic", "product_updates_quarantine", "fact_orders", "sales_mv", "products_mv", "customers_mv"]
    before = {t: once.latest(t) for t in tables}
    jobs.change_labels(once, customers, products)
    assert {t: once.latest(t) for t in tables} == before
    late = "changed_at > '2017-02-15'"
    for part in (late, f"not ({late})"):
        jobs.change_labels(parts, customers.where(part), products.where(part))
    for t in tables[:2] + tables[3:]:
        a, b = once.read(t), parts.read(t)
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, t


def test_two_nights_give_what_one_gives_and_a_rerun_nothing(spark, sf001):
    store = TableStore(spark, new_work_dir(spark, "nights"))
    landing = jobs.store_landing(store, L.landing_lines(spark, sf001))
    jobs.normalize_warehouse(spark, store, landing)
    jobs.initial_versions(spark, store, landing)
    feeds = {"late_lines": "arrived_at", "late_feed": "arrived_at", "retractions": "requested_at",
             "customer_updates": "changed_at", "product_updates": "changed_at", "order_updates": "changed_at"}
    rows = {name: L.read_table(spark, sf001, name) for name in feeds}
    jobs.nightly_update(store, *[rows[name].where(f"{at} >= '2017-02-10'") for name, at in feeds.items()])
    fact = jobs.nightly_update(store, *[rows[name].where(f"{at} < '2017-02-10'") for name, at in feeds.items()])
    assert_same(fact, duck(sf001), jobs.NIGHTLY_UPDATE_SQL)
    tables = ["late_lines_quarantine", "merged_lines", *jobs.VERSION_TABLES, "fact_orders", *jobs.MART_NAMES.values()]
    before = {t: store.latest(t) for t in tables}
    jobs.nightly_update(store, *rows.values())
    assert {t: store.latest(t) for t in tables} == before
