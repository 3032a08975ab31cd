"""Warehouse jobs: build, store, refresh, retract and compact.

Each job reads its inputs from a :class:`TableStore` (or the landing lines),
computes with the operators and publishes its outputs as new table versions.
Intermediate results that are read several times (the de-duplicated lines,
the node tables) are published first, which also cuts their lineage: a lost
executor recomputes from stored Parquet, not from the raw export.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import calendar as C
from starweave.operators import hierarchy as H
from starweave.operators import marts, normalize
from starweave.operators import relabel as R
from starweave.operators import star as S
from starweave.operators import versioning as V
from starweave.operators.repair import LATE_FEED_LABEL_REPAIR_SQL, repair_labels
from starweave.plans.storage import TableStore
from starweave.schema import DEFAULT_AS_OF, LANDING_COLUMNS
from starweave.sources import landing as L
from starweave.sources.csv_landing import load_landing_csv

MART_NAMES = {"sales": "sales_mv", "products": "products_mv", "customers": "customers_mv"}


def build_tag(lines: DataFrame, as_of: str, extra: str = "") -> str:
    """Identity of one build: its rows, in any order and from any files, and its parameters."""
    rows = lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{rows[0]}|{rows[1]}|{as_of}|{extra}".encode()).hexdigest()[:16]


def _counts(spark: SparkSession, store: TableStore, names: list[str]) -> DataFrame:
    rows = [(n, store.row_count(n)) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _step(store: TableStore, name: str, tag: str | None, build, **publish_kw) -> DataFrame:
    """Publish ``build()`` as ``name`` unless the latest version already carries ``tag``."""
    if tag is not None and store.tag(name) == tag:
        return store.read(name)
    return store.publish(name, build(), tag=tag, **publish_kw)


# ---------------------------------------------------------------- landing

def store_landing(store: TableStore, lines: DataFrame, tag: str | None = None) -> DataFrame:
    """Publish the de-duplicated landing lines (one row per line)."""
    return _step(store, "landing", tag, lambda: L.dedupe_rows(lines.select(*LANDING_COLUMNS)), key=["row_id"])


def load_csv_exports(store: TableStore, path: str) -> DataFrame:
    """Publish the lines of CSV exports as the landing table, and those that do not parse as its quarantine."""
    good, bad = load_landing_csv(store.spark, path)
    store.publish("landing_quarantine", bad)
    return store.publish("landing", good)


def append_late_lines(store: TableStore, late: DataFrame) -> DataFrame:
    """Append late lines to the stored landing table, matched by column name.

    Lines that were loaded already are appended again, as they came. A missing column
    fails before anything is written.
    """
    return store.append("landing", L.append_by_name(store.read("landing").limit(0), late))


def upsert_late_lines(store: TableStore, late: DataFrame) -> DataFrame:
    """Merge late lines into the stored landing table as a new version.

    Re-running with the same late rows gives the same table, since the
    winner per row id depends only on the set of versions: the stored lines
    keep their arrival, so an older correction merged later does not win.
    """
    return store.publish("landing", L.merge_late_lines(store.read("landing"), late), key=["row_id"])


def merge_checked_late_lines(store: TableStore, *feeds: DataFrame) -> DataFrame:
    """Set late lines that fail the landing table's checks aside with their reasons, merge the others; returns the former."""
    good, bad = L.split_late_lines(*feeds)
    quarantine = store.publish("late_lines_quarantine", bad)
    upsert_late_lines(store, good)
    return quarantine


# ---------------------------------------------------------------- normalisation

ENTITY_TABLES = ["customer_personal_info", "shipment_address", "product_description", "product_orders", "product_sales"]


def normalize_warehouse(
    spark: SparkSession, store: TableStore, lines: DataFrame, tag: str | None = None, exported: DataFrame | None = None
) -> DataFrame:
    """Write the five entity tables (keys checked) and the key-conflict table.

    ``lines`` has one row per line; the key conflicts are counted over ``exported``, the same lines with their copies, if given.
    """
    _step(store, "key_violations", tag, lambda: normalize.entity_key_violations(lines if exported is None else exported))
    _step(store, "customer_personal_info", tag, lambda: normalize.extract_customers(lines), key=["customer_id"])
    addresses = _step(store, "shipment_address", tag, lambda: normalize.extract_addresses(lines), key=["address_id"])
    _step(store, "product_description", tag, lambda: normalize.extract_products(lines), key=["product_id"])
    _step(store, "product_orders", tag, lambda: normalize.build_order_lines(lines, addresses), key=["line_id"])
    _step(store, "product_sales", tag, lambda: normalize.extract_sales(lines), key=["sales_id"])
    return _counts(spark, store, ENTITY_TABLES)


VERSION_TABLES = [
    "customer_personal_info_periodic",
    "shipment_address_periodic",
    "product_description_periodic",
    "product_orders_periodic",
]


def initial_versions(spark: SparkSession, store: TableStore, lines: DataFrame, as_of: str = DEFAULT_AS_OF, tag: str | None = None) -> DataFrame:
    """Write the four versioned copies, every row stamped with the same as_of."""
    _step(store, "customer_personal_info_periodic", tag,
          lambda: V.versioned_customers(store.read("customer_personal_info"), as_of), key=["customer_id"])
    _step(store, "shipment_address_periodic", tag,
          lambda: V.versioned_addresses(store.read("shipment_address"), as_of), key=["address_id"])
    _step(store, "product_description_periodic", tag, lambda: V.versioned_products(lines, as_of))
    _step(store, "product_orders_periodic", tag, lambda: V.versioned_orders(store.read("product_orders"), as_of))
    return _counts(spark, store, VERSION_TABLES)


def _gathered(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` together with what ``name`` holds, each row once; nothing is written if all are known."""
    every = (store.read(name).unionByName(rows) if store.exists(name) else rows).distinct()
    return _step(store, name, build_tag(every, name), lambda: every)


def apply_changes(store: TableStore, versions: str, updates: DataFrame, change) -> DataFrame:
    """Type-2 changes on the stored table ``versions``, together with all changes that were applied before.

    The changes are kept beside the versions. The result follows from the first
    versions and the set of all changes, so late changes take their place and changes
    that were applied already change nothing.
    """
    every = _gathered(store, f"{versions}_changes", updates)
    first = store.read(versions).where("action = 'C'").withColumn("active", F.lit("Y"))
    return _step(store, versions, store.tag(f"{versions}_changes"), lambda: change(first, every))


def change_labels(
    store: TableStore, customer_updates: DataFrame, product_updates: DataFrame, merged: DataFrame | None = None, retracted: str | None = None
) -> DataFrame:
    """Apply customer and product changes to the stored versions, the fact and the marts.

    The fact holds the stored landing lines or, if given, the lines ``merged``, without the
    orders of the stored table ``retracted``.

    Needs the stored landing and first versions. Product changes without an id or a name
    are set aside. Every table carries a tag made of the lines and all changes so far, so
    a run that stopped goes on where it was, and a second run publishes nothing.
    """
    good, bad = V.product_change_rows(product_updates)
    _gathered(store, "product_updates_quarantine", bad.withColumn("reason", F.lit("null product_id or product_name")))
    apply_changes(store, "customer_personal_info_periodic", customer_updates, V.scd2_customer_change)
    apply_changes(store, "product_description_periodic", good, V.scd2_product_change)
    changes = [f"{name}_periodic_changes" for name in ("customer_personal_info", "product_description")]
    source = store.read("landing") if merged is None else merged
    tag = build_tag(source, *[store.tag(name) for name in changes])
    lines = _step(store, "relabelled_lines", tag, lambda: R.relabelled(source, *[store.read(name) for name in changes]), key=["row_id"])
    _step(store, "customer_personal_info", tag, lambda: normalize.extract_customers(lines), key=["customer_id"])
    build_trees(store, lines, tag)
    fact_tag = f"{tag}-{store.tag(retracted)}" if retracted else tag
    fact = build_fact(store, lines, fact_tag, store.read(retracted) if retracted else None)
    refresh_all_marts(store, fact_tag)
    return fact


def nightly_update(
    store: TableStore, late_lines: DataFrame, late_feed: DataFrame, retractions: DataFrame,
    customer_updates: DataFrame, product_updates: DataFrame, order_updates: DataFrame,
) -> DataFrame:
    """Bring everything that has arrived into the stored warehouse; returns the fact.

    Needs the stored landing lines, addresses and first versions. Branch lines get the labels that
    the landing lines tell, failing late lines are set aside, and the others are merged. Then come
    the changes of orders, customers and products, and the fact without retracted orders.

    Everything received is kept, each row once, and the landing lines stay as they were loaded. So
    the tables follow from all that has arrived, however it was spread over the nights. A
    run that stopped goes on where it was, and a second run publishes nothing. The fact
    appears in one commit: no reader sees a retracted order come back.
    """
    landing = store.read("landing")
    late, feed = _gathered(store, "late_lines_received", late_lines), _gathered(store, "late_feed_received", late_feed)
    repaired = repair_labels(feed, landing).drop("place_candidates", "product_candidates")
    good, bad = L.split_late_lines(late, repaired)
    tag = build_tag(landing, store.tag("late_lines_received"), store.tag("late_feed_received"))
    _step(store, "late_lines_quarantine", tag, lambda: bad)
    merged = _step(store, "merged_lines", tag, lambda: L.merge_late_lines(landing, good), key=["row_id"])
    apply_changes(store, "product_orders_periodic", order_updates, lambda first, every: V.scd2_order_change(first, every, store.read("shipment_address")))
    _gathered(store, "retractions_received", retractions)
    return change_labels(store, customer_updates, product_updates, merged, "retractions_received")


# ---------------------------------------------------------------- hierarchies and calendar

def build_trees(store: TableStore, lines: DataFrame, tag: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the geography and product trees with their label paths, which is all that the fact needs."""
    geo = _step(store, "geo_edges", tag, lambda: H.tree_edges(H.tree_nodes(lines, H.GEOGRAPHY)), key=["node_id"])
    prod = _step(store, "product_edges", tag, lambda: H.tree_edges(H.tree_nodes(lines, H.PRODUCT)), key=["node_id"])
    return geo, prod


def build_hierarchies(store: TableStore, lines: DataFrame, as_of: str = DEFAULT_AS_OF, tag: str | None = None) -> None:
    """Store both trees, their hierarchy tables and their bridge tables.

    A refresh of the fact stores the trees only. Run this after it, before roll-ups
    through the stored bridges: new places and products change the node ids.
    """
    geo, prod = build_trees(store, lines, tag)
    _step(store, "shipment_address_ht", tag, lambda: H.geo_hierarchy(geo, as_of), key=["address_id"])
    _step(store, "product_description_ht", tag, lambda: H.product_hierarchy(prod, as_of), key=["product_id"])
    gd = H.hierarchy_depth(geo).first()["depth"]
    pd = H.hierarchy_depth(prod).first()["depth"]
    _step(store, "shipment_address_grain", tag, lambda: H.bridge(geo, gd), key=["lowest_node", "top_most"])
    _step(store, "product_description_grain", tag, lambda: H.bridge(prod, pd), key=["lowest_node", "top_most"])


CALENDAR_TABLES = [
    "date_dimension", "time_nodes", "period_membership", "time_hierarchy", "date_hierarchy", "time_grain", "time_grain_exact",
]


def calendar_build(
    spark: SparkSession,
    store: TableStore,
    lines: DataFrame,
    start: dt.date | None = None,
    stop: dt.date | None = None,
    as_of: str = DEFAULT_AS_OF,
    tag: str | None = None,
) -> DataFrame:
    """Write the seven calendar tables; the same range always gives the same ids."""
    if start is None or stop is None:
        start, stop = C.default_range(lines)
    cal = _step(store, "date_dimension", tag, lambda: C.date_dimension(spark, start, stop), key=["id"])
    nodes = _step(store, "time_nodes", tag, lambda: C.time_nodes(cal), key=["temp_id"])
    _step(store, "period_membership", tag, lambda: C.period_membership(cal, nodes), key=["temp_id", "db_date"])
    th = _step(store, "time_hierarchy", tag, lambda: C.time_hierarchy(cal, nodes, start, stop), key=["table_id"])
    dh = _step(store, "date_hierarchy", tag, lambda: C.date_hierarchy(th, nodes, as_of), key=["table_id"])
    _step(store, "time_grain", tag, lambda: C.time_grain(dh), key=["lowest_node", "top_most"])
    _step(store, "time_grain_exact", tag, lambda: C.time_grain_exact(cal, nodes), key=["lowest_node", "top_most"])
    return _counts(spark, store, CALENDAR_TABLES)


# ---------------------------------------------------------------- star

STAR_TABLES = ["dim_customer", "dim_product", "dim_address", "dim_order_date", "dim_ship_date", "key_map", "prefact_orders", "fact_orders"]


class FactCheckFailed(ValueError):
    """The fact does not hold one row per distinct line with the landing's sales total."""


def check_fact(fact: DataFrame, landing: DataFrame) -> None:
    """One fact row per line of the stored landing table and the same total sales."""
    f = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("line_id").alias("d"), F.sum("sales").alias("s")).first()
    g = landing.agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("s")).first()
    if f["n"] != g["n"] or f["d"] != g["n"] or f["s"] != g["s"]:
        raise FactCheckFailed(f"fact rows {f['n']} / lines {g['n']}, sales {f['s']} / {g['s']}")


def build_fact(store: TableStore, landing: DataFrame, tag: str | None = None, retracted: DataFrame | None = None) -> DataFrame:
    """Publish the wide fact from stored lines, hierarchies and customers, after checking it.

    Lines of ``retracted`` orders are left out; the others keep the numbers they have with them.
    """
    if tag is not None and store.tag("fact_orders") == tag:
        return store.read("fact_orders")
    fact = S.fact_orders(S.line_keys(landing, store.read("geo_edges"), store.read("product_edges"), store.read("customer_personal_info")))
    if retracted is not None:
        gone = retracted.select("order_id").distinct()
        fact, landing = (df.join(gone, "order_id", "left_anti").select(*df.columns) for df in (fact, landing))
    return store.publish("fact_orders", fact, key=["row_id"], tag=tag, check=lambda written: check_fact(written, landing))


def star_build(spark: SparkSession, store: TableStore, landing: DataFrame, as_of: str = DEFAULT_AS_OF, tag: str | None = None) -> DataFrame:
    """Write the five line-level dimensions, the key map and both facts."""
    th = store.read("time_hierarchy")
    keyed = _step(
        store, "keyed_lines", tag,
        lambda: S.line_keys(
            landing, store.read("geo_edges"), store.read("product_edges"), store.read("customer_personal_info"), S.dimension_numbers(landing, th)
        ).drop(*S.UNKEYED_COLUMNS),
        key=["row_id"],
    )
    _step(store, "dim_customer", tag, lambda: S.dim_customer(landing, store.read("customer_personal_info_periodic")), key=["mapping_id"])
    _step(store, "dim_product", tag, lambda: S.dim_product(keyed, as_of), key=["mapping_id"])
    _step(store, "dim_address", tag, lambda: S.dim_address(keyed, as_of), key=["mapping_id"])
    _step(store, "dim_order_date", tag, lambda: S.dim_date_role(keyed, th, "order_date", "TODate"), key=["mapping_id"])
    _step(store, "dim_ship_date", tag, lambda: S.dim_date_role(keyed, th, "ship_date", "TSDate"), key=["mapping_id"])
    _step(store, "key_map", tag, lambda: S.key_map(keyed))
    _step(store, "prefact_orders", tag, lambda: S.prefact_orders(keyed), key=["row_id"])
    if not (tag is not None and store.tag("fact_orders") == tag):
        store.publish("fact_orders", S.fact_orders(keyed), key=["row_id"], tag=tag,
                      check=lambda written: check_fact(written, landing))
    return _counts(spark, store, STAR_TABLES)


# ---------------------------------------------------------------- marts

def compute_mart(fact: DataFrame, which: str) -> DataFrame:
    if which == "sales":
        return marts.mart_sales(fact)
    if which == "products":
        return marts.mart_products(fact)
    if which == "customers":
        return marts.mart_customers(fact)
    raise ValueError(f"unknown mart {which!r}")


MART_KEYS = {"sales": ["month"], "products": ["product"], "customers": ["segment"]}


def refresh_mart(store: TableStore, which: str, tag: str | None = None) -> DataFrame:
    """Recompute one mart from the stored fact and replace it atomically.

    A failure raises before the commit, so the previous mart stays current.
    """
    return _step(store, MART_NAMES[which], tag, lambda: compute_mart(store.read("fact_orders"), which),
                 key=MART_KEYS[which], null_group=True)


def refresh_all_marts(store: TableStore, tag: str | None = None) -> DataFrame:
    parts = {w: refresh_mart(store, w, tag) for w in ("sales", "products", "customers")}
    return marts.stacked_marts(parts["sales"], parts["products"], parts["customers"])


def retract_orders(store: TableStore, retractions: DataFrame) -> DataFrame:
    """Take every line of the retracted orders out of the stored fact.

    Only files that hold such a line are written anew. Repeated requests act once,
    unknown ids and null ids change nothing; row ids are kept, not renumbered.
    Stored marts are left as they are.
    """
    return store.remove("fact_orders", retractions, "order_id")


def compact_fact(store: TableStore, n_files: int = 8) -> DataFrame:
    """Rewrite the fact in at most ``n_files`` files sorted by (order_date, line_id)."""
    return store.publish(
        "fact_orders", store.read("fact_orders"), files=n_files, sort_by=["order_date", "line_id"], key=["line_id"]
    )


# ---------------------------------------------------------------- end to end

def warehouse_build(spark: SparkSession, store: TableStore, lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole build in dependency order; steps already done for this input are skipped.

    Every published table carries the build's tag, so a rerun after a stop
    resumes at the first step whose table does not carry it.
    """
    tag = build_tag(lines, as_of)
    landing = store_landing(store, lines, tag)
    normalize_warehouse(spark, store, landing, tag)
    initial_versions(spark, store, landing, as_of, tag)
    build_hierarchies(store, landing, as_of, tag)
    calendar_build(spark, store, landing, as_of=as_of, tag=tag)
    star_build(spark, store, landing, as_of, tag)
    refresh_all_marts(store, tag)
    return store.read("fact_orders")


def rebuild_fact_after_merge(store: TableStore, late: DataFrame) -> DataFrame:
    """Merge late lines into the stored landing and rebuild what the fact depends on."""
    landing = upsert_late_lines(store, late)
    store.publish("customer_personal_info", normalize.extract_customers(landing), key=["customer_id"])
    build_trees(store, landing)
    return build_fact(store, landing)


def late_facts_refresh_cycle(store: TableStore, late: DataFrame) -> DataFrame:
    """Late lines into the stored fact, then all three marts refreshed."""
    rebuild_fact_after_merge(store, late)
    return refresh_all_marts(store)


def retract_and_refresh(store: TableStore, late: DataFrame, retractions: DataFrame) -> DataFrame:
    """Merge late lines, retract cancelled orders, refresh all marts."""
    rebuild_fact_after_merge(store, late)
    retract_orders(store, retractions)
    return refresh_all_marts(store)


def fact_build_only(spark: SparkSession, store: TableStore, lines: DataFrame) -> DataFrame:
    """Store the landing, customers and trees, then the fact (no bridges or marts)."""
    landing = store_landing(store, lines)
    store.publish("customer_personal_info", normalize.extract_customers(landing), key=["customer_id"])
    build_trees(store, landing)
    return build_fact(store, landing)


def _count_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in tables.items()
    )


def _job_sql() -> dict[str, str]:
    from starweave.operators import star as S_
    from starweave.operators import versioning as V_

    return {
        "normalize": _count_sql({
            "customer_personal_info": normalize.EXTRACT_CUSTOMERS_SQL,
            "shipment_address": normalize.EXTRACT_ADDRESSES_SQL,
            "product_description": normalize.EXTRACT_PRODUCTS_SQL,
            "product_orders": normalize.BUILD_ORDER_LINES_SQL,
            "product_sales": normalize.EXTRACT_SALES_SQL,
        }),
        "versions": _count_sql({
            "customer_personal_info_periodic": V_.VERSIONED_CUSTOMERS_SQL,
            "shipment_address_periodic": V_.VERSIONED_ADDRESSES_SQL,
            "product_description_periodic": V_.VERSIONED_PRODUCTS_SQL,
            "product_orders_periodic": V_.VERSIONED_ORDERS_SQL,
        }),
        "calendar": _count_sql({
            "date_dimension": C.DATE_DIMENSION_SQL,
            "time_nodes": C.TIME_NODES_SQL,
            "period_membership": C.PERIOD_MEMBERSHIP_SQL,
            "time_hierarchy": C.TIME_HIERARCHY_SQL,
            "date_hierarchy": C.DATE_HIERARCHY_SQL,
            "time_grain": C.TIME_GRAIN_SQL,
            "time_grain_exact": C.TIME_GRAIN_EXACT_SQL,
        }),
        "star": _count_sql({
            "dim_customer": S_.DIM_CUSTOMER_SQL,
            "dim_product": S_.DIM_PRODUCT_SQL,
            "dim_address": S_.DIM_ADDRESS_SQL,
            "dim_order_date": S_.DIM_ORDER_DATE_SQL,
            "dim_ship_date": S_.DIM_SHIP_DATE_SQL,
            "key_map": S_.KEY_MAP_SQL,
            "prefact_orders": S_.PREFACT_ORDERS_SQL,
            "fact_orders": S_.FACT_ORDERS_SQL,
        }),
    }


_JOB_SQL = _job_sql()
NORMALIZE_WAREHOUSE_SQL = _JOB_SQL["normalize"]
INITIAL_VERSIONS_SQL = _JOB_SQL["versions"]
CALENDAR_BUILD_SQL = _JOB_SQL["calendar"]
STAR_BUILD_SQL = _JOB_SQL["star"]


def _nightly_sql() -> str:
    """The relabelled fact over the merged lines, without retracted orders."""
    labels = ["city", "state", "country", "market", "category", "sub_category"]
    filled = ", ".join(f"coalesce(f.{c}, x.{c}) AS {c}" for c in labels)
    fact = R.DIMENSION_CHANGES_REFRESH_CYCLE_SQL.replace("FROM order_lines l LEFT JOIN", "FROM merged l LEFT JOIN")
    return f"""
WITH fixed AS ({LATE_FEED_LABEL_REPAIR_SQL}),
late AS (SELECT * FROM late_lines UNION ALL BY NAME
         SELECT f.* EXCLUDE (feed_id) REPLACE ({filled}) FROM late_feed f LEFT JOIN fixed x ON f.feed_id = x.feed_id),
good AS (SELECT * FROM late WHERE {L.FAILED_CHECKS_SQL} IS NOT TRUE),
merged AS ({L.LATE_LINES_UPSERT_SQL.replace("FROM late_lines", "FROM good")})
SELECT * FROM ({fact}) WHERE order_id NOT IN (SELECT order_id FROM retractions WHERE order_id IS NOT NULL)
"""


NIGHTLY_UPDATE_SQL = _nightly_sql()
