"""Named queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``order_lines.parquet`` and the change feeds, and returns a lazy DataFrame
with the query's documented columns.  Jobs that store tables write them under
a fresh folder below ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators import calendar as C
from starweave.operators import hierarchy as H
from starweave.operators import backlog, mining, normalize, restatements
from starweave.operators import profiling as P
from starweave.operators import star as S
from starweave.operators import versioning as V
from starweave.operators.star import line_facts
from starweave.schema import DEFAULT_AS_OF
from starweave.sources import landing as L


# ---------------------------------------------------------------- landing

def landing_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dedupe_rows(L.landing_lines(spark, tables_dir))


def landing_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the conformed landing table, and the failing rows with their reasons beside it."""
    passed, failed = L.conform_landing(L.landing_lines(spark, tables_dir))
    store = _store(spark, "landing-conform")
    store.publish("landing_quarantine", failed)
    return store.publish("landing_conformed", passed)


def landing_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.landing_violations(L.landing_lines(spark, tables_dir))


def late_lines_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landing table, then append the late lines to it; a missing column fails before these are written."""
    from starweave.plans import jobs as J

    store = _store(spark, "landing-append")
    store.publish("landing", L.landing_lines(spark, tables_dir))
    return J.append_late_lines(store, L.read_table(spark, tables_dir, "late_lines"))


def late_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late lines of both feeds that fail the landing table's checks; the others are merged into the stored landing table."""
    from starweave.plans import jobs as J

    store = _store(spark, "late-quarantine")
    J.store_landing(store, L.landing_lines(spark, tables_dir))
    return J.merge_checked_late_lines(store, *[L.read_table(spark, tables_dir, name) for name in ("late_lines", "late_feed")])


def late_lines_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landing table with the latest arrival of each line."""
    lines = L.merge_late_lines(L.landing_lines(spark, tables_dir), L.read_table(spark, tables_dir, "late_lines"))
    return _store(spark, "landing-upsert").publish("landing", lines, key=["row_id"])


# ---------------------------------------------------------------- entities

def extract_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.extract_customers(L.landing_lines(spark, tables_dir))


def extract_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.extract_products(L.landing_lines(spark, tables_dir))


def extract_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.extract_addresses(L.landing_lines(spark, tables_dir))


def build_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return normalize.build_order_lines(w.once, w.addresses)


def extract_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.extract_sales(Warehouse(spark, tables_dir).once)


def entity_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.entity_key_violations(L.landing_lines(spark, tables_dir))


# ---------------------------------------------------------------- reports

SALES_COLUMNS = ["order_date", "address_parent", "sales"]


def _facts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return line_facts(L.landing_lines(spark, tables_dir), *columns)


# ---------------------------------------------------------------- marts


# ---------------------------------------------------------------- shared pieces

class Warehouse:
    """Lazily built pieces of the warehouse over one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of or DEFAULT_AS_OF
        self.lines = L.landing_lines(spark, tables_dir)
        self._cache: dict = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def table(self, name: str) -> DataFrame:
        return L.read_table(self.spark, self.tables_dir, name)

    @property
    def once(self) -> DataFrame:
        """The lines without copies."""
        return self._get("once", lambda: L.dedupe_rows(self.lines))

    @property
    def geo_edges(self) -> DataFrame:
        return self._get("geo", lambda: H.tree_edges(H.tree_nodes(self.lines, H.GEOGRAPHY)))

    @property
    def product_edges(self) -> DataFrame:
        return self._get("product", lambda: H.tree_edges(H.tree_nodes(self.lines, H.PRODUCT)))

    @property
    def addresses(self) -> DataFrame:
        return self._get("addresses", lambda: normalize.extract_addresses(self.lines))

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: normalize.extract_customers(self.lines))

    @property
    def calendar_range(self):
        return self._get("range", lambda: C.default_range(self.lines))

    @property
    def calendar(self) -> DataFrame:
        start, stop = self.calendar_range
        return self._get("calendar", lambda: C.date_dimension(self.spark, start, stop))

    @property
    def time_nodes(self) -> DataFrame:
        return self._get("time_nodes", lambda: C.time_nodes(self.calendar))

    @property
    def time_edges(self) -> DataFrame:
        start, stop = self.calendar_range
        return self._get("time_edges", lambda: C.time_hierarchy(self.calendar, self.time_nodes, start, stop))

    @property
    def date_edges(self) -> DataFrame:
        return self._get("date_edges", lambda: C.date_hierarchy(self.time_edges, self.time_nodes, self.as_of))

    @property
    def keyed(self) -> DataFrame:
        return self._get("keyed", lambda: S.line_keys(self.once, self.geo_edges, self.product_edges))

    @property
    def customer_versions(self) -> DataFrame:
        return self._get("cv", lambda: V.versioned_customers(self.customers, self.as_of))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: S.fact_orders(S.line_keys(self.once, self.geo_edges, self.product_edges, self.customers)))


# ---------------------------------------------------------------- hierarchies

def geo_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.geo_nodes(L.landing_lines(spark, tables_dir))


def geo_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return H.geo_hierarchy(w.geo_edges, w.as_of)


def product_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return H.product_nodes(H.tree_nodes(w.lines, H.PRODUCT), w.as_of)


def product_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return H.product_hierarchy(w.product_edges, w.as_of)


def hierarchy_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    geo = H.hierarchy_depth(w.geo_edges).select(F.lit("geography").alias("hierarchy"), "depth")
    prod = H.hierarchy_depth(w.product_edges).select(F.lit("product").alias("hierarchy"), "depth")
    cal = C.calendar_depth(w.date_edges).select(F.lit("calendar").alias("hierarchy"), "depth")
    return geo.unionByName(prod).unionByName(cal)


def hierarchy_level(spark: SparkSession, tables_dir: str, hierarchy: str = "geography", level: int = 1) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    edges = w.geo_edges if hierarchy == "geography" else w.product_edges
    return H.hierarchy_level(edges, level)


def geo_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    depth = H.hierarchy_depth(w.geo_edges).first()["depth"]
    return H.bridge(w.geo_edges, depth)


def product_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    depth = H.hierarchy_depth(w.product_edges).first()["depth"]
    return H.bridge(w.product_edges, depth)


def hierarchy_children(spark: SparkSession, tables_dir: str, node_id: str = "C-1") -> DataFrame:
    return H.children(Warehouse(spark, tables_dir).product_edges, node_id)


def hierarchy_paths_up(spark: SparkSession, tables_dir: str, root_id: str = "C-1") -> DataFrame:
    return H.paths_up(Warehouse(spark, tables_dir).product_edges, root_id)


def hierarchy_paths_down(spark: SparkSession, tables_dir: str, root_id: str = "C-1") -> DataFrame:
    return H.paths_down(Warehouse(spark, tables_dir).product_edges, root_id)


def level_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return H.level_member_counts(w.geo_edges, "geography").unionByName(
        H.level_member_counts(w.product_edges, "product")
    )


def approx_level_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_level_member_counts(L.landing_lines(spark, tables_dir))


def approx_distinct_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_customers_per_month(L.landing_lines(spark, tables_dir))


# ---------------------------------------------------------------- calendar

def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).calendar


def date_period_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.period_unpivot(Warehouse(spark, tables_dir).calendar)


def time_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).time_nodes


def period_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return C.period_membership(w.calendar, w.time_nodes)


def time_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).time_edges


def date_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).date_edges


def time_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.time_grain(Warehouse(spark, tables_dir).date_edges)


def time_grain_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return C.time_grain_exact(w.calendar, w.time_nodes)


# ---------------------------------------------------------------- versions

def versioned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).customer_versions


def versioned_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return V.versioned_addresses(w.addresses, w.as_of)


def versioned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return V.versioned_products(w.once, w.as_of)


def versioned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return V.versioned_orders(normalize.build_order_lines(w.once, w.addresses), w.as_of)


def scd2_product_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the product versions after all changes, and the changes that can't apply beside them."""
    w = Warehouse(spark, tables_dir)
    store = _store(spark, "product-change")
    good, bad = V.product_change_rows(w.table("product_updates"))
    store.publish("product_updates_quarantine", bad.withColumn("reason", F.lit("null product_id or product_name")))
    return store.publish("product_description_periodic", V.scd2_product_change(V.versioned_products(w.once, w.as_of), good))


def scd2_customer_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    changed = V.scd2_customer_change(w.customer_versions, w.table("customer_updates"))
    return _store(spark, "customer-change").publish("customer_personal_info_periodic", changed)


def scd2_order_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    versions = V.versioned_orders(normalize.build_order_lines(w.once, w.addresses), w.as_of)
    changed = V.scd2_order_change(versions, w.table("order_updates"), w.addresses)
    return _store(spark, "order-change").publish("product_orders_periodic", changed)


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    updates = w.table("product_updates")
    changed = V.scd2_product_change(V.versioned_products(w.once, w.as_of), updates)
    return V.version_history(changed, updates, "product_id")


# ---------------------------------------------------------------- star

def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return S.dim_customer(w.once, w.customer_versions)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return S.dim_product(w.keyed, w.as_of)


def dim_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return S.dim_address(w.keyed, w.as_of)


def dim_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return S.dim_date_role(w.once, w.time_edges, "order_date", "TODate")


def dim_ship_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return S.dim_date_role(w.once, w.time_edges, "ship_date", "TSDate")


def key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.key_map(Warehouse(spark, tables_dir).keyed)


def prefact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.prefact_orders(Warehouse(spark, tables_dir).keyed)


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).fact


# ---------------------------------------------------------------- rollups

def geo_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return P.geo_sales_rollup(w.keyed, w.geo_edges)


def product_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return P.product_sales_rollup(w.keyed, w.product_edges)


def calendar_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return P.calendar_sales_rollup(w.lines, w.calendar, w.time_nodes)


def fact_by_period_and_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return P.sales_by_period_and_state(w.keyed, w.geo_edges, w.calendar, w.time_nodes)


# ---------------------------------------------------------------- analysis

def products_bought_together(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    return mining.products_bought_together(L.landing_lines(spark, tables_dir), min_orders)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.customer_value_scores(L.landing_lines(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.product_recommendations(L.landing_lines(spark, tables_dir))


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatements.sales_restatements(
        L.landing_lines(spark, tables_dir), *[L.read_table(spark, tables_dir, name) for name in ("late_lines", "retractions")])


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.customer_retention(L.landing_lines(spark, tables_dir))


def open_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return backlog.open_order_backlog(w.lines, w.calendar)


# ---------------------------------------------------------------- stored jobs

def _store(spark: SparkSession, name: str):
    from starweave.plans.storage import TableStore
    from starweave.session import new_work_dir

    return TableStore(spark, new_work_dir(spark, name))


def normalize_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    w = Warehouse(spark, tables_dir)
    return J.normalize_warehouse(spark, _store(spark, "normalize"), w.once, exported=w.lines)


def initial_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    store, w = _store(spark, "versions"), Warehouse(spark, tables_dir)
    J.normalize_warehouse(spark, store, w.once, exported=w.lines)
    return J.initial_versions(spark, store, w.once)


def calendar_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    return J.calendar_build(spark, _store(spark, "calendar"), L.landing_lines(spark, tables_dir))


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    store, lines = _store(spark, "star"), L.landing_lines(spark, tables_dir)
    landing = J.store_landing(store, lines)
    J.normalize_warehouse(spark, store, landing)
    J.initial_versions(spark, store, landing)
    J.build_hierarchies(store, landing)
    J.calendar_build(spark, store, landing)
    return J.star_build(spark, store, landing)


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    return J.warehouse_build(spark, _store(spark, "warehouse"), L.landing_lines(spark, tables_dir))


def _refreshed(spark: SparkSession, tables_dir: str):
    from starweave.plans import jobs as J

    store = _store(spark, "refresh")
    J.fact_build_only(spark, store, L.landing_lines(spark, tables_dir))
    J.refresh_all_marts(store)
    J.rebuild_fact_after_merge(store, L.read_table(spark, tables_dir, "late_lines"))
    return store


def refresh_mart_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    return J.refresh_mart(_refreshed(spark, tables_dir), "sales")


def refresh_mart_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    return J.refresh_mart(_refreshed(spark, tables_dir), "products")


def refresh_mart_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    return J.refresh_mart(_refreshed(spark, tables_dir), "customers")


def late_facts_refresh_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    store = _store(spark, "cycle")
    J.fact_build_only(spark, store, L.landing_lines(spark, tables_dir))
    J.refresh_all_marts(store)
    return J.late_facts_refresh_cycle(store, L.read_table(spark, tables_dir, "late_lines"))


def dimension_changes_refresh_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored warehouse with its first versions, then all customer and product changes carried into fact and marts."""
    from starweave.plans import jobs as J

    store, w = _store(spark, "labels"), Warehouse(spark, tables_dir)
    landing = J.store_landing(store, w.lines)
    store.publish("customer_personal_info_periodic", V.versioned_customers(normalize.extract_customers(landing), w.as_of), key=["customer_id"])
    store.publish("product_description_periodic", V.versioned_products(landing, w.as_of))
    return J.change_labels(store, w.table("customer_updates"), w.table("product_updates"))


def warehouse_nightly_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored warehouse with its first versions, then one run over everything that arrived since the load."""
    from starweave.plans import jobs as J

    store, w = _store(spark, "nightly"), Warehouse(spark, tables_dir)
    J.store_landing(store, w.lines)
    J.normalize_warehouse(spark, store, store.read("landing"))
    J.initial_versions(spark, store, store.read("landing"), w.as_of)
    feeds = ("late_lines", "late_feed", "retractions", "customer_updates", "product_updates", "order_updates")
    return J.nightly_update(store, *[w.table(name) for name in feeds])


def fact_retract_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    store = _store(spark, "retract")
    J.fact_build_only(spark, store, L.landing_lines(spark, tables_dir))
    J.refresh_all_marts(store)
    return J.retract_orders(store, L.read_table(spark, tables_dir, "retractions"))


def retract_and_refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    store = _store(spark, "correct")
    J.fact_build_only(spark, store, L.landing_lines(spark, tables_dir))
    return J.retract_and_refresh(
        store, L.read_table(spark, tables_dir, "late_lines"), L.read_table(spark, tables_dir, "retractions")
    )


def table_compact_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starweave.plans import jobs as J

    store = _store(spark, "compact")
    fact = J.fact_build_only(spark, store, L.landing_lines(spark, tables_dir))
    store.publish("fact_orders", fact, files=32)
    return J.compact_fact(store, n_files=8)


# ---------------------------------------------------------------- streams


def landing_incremental_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batched load stopped after two batches, restarted to the end, then run once more."""
    from starweave.plans.incremental import BatchedLoad
    from starweave.session import new_work_dir

    load = BatchedLoad(spark, new_work_dir(spark, "landing-load"), n_batches=8)
    source = L.landing_lines(spark, tables_dir)
    load.run(source, stop_after=2)
    load.run(source)
    load.run(source)
    return load.table()


HIERARCHY_DEPTH_SQL = (
    f"SELECT 'geography' AS hierarchy, CAST(count(DISTINCT level) AS INTEGER) AS depth FROM ({H._edges_sql(H.GEOGRAPHY)})\n"
    f"UNION ALL SELECT 'product', CAST(count(DISTINCT level) AS INTEGER) FROM ({H._edges_sql(H.PRODUCT)})\n"
    f"UNION ALL SELECT 'calendar', CAST(count(DISTINCT level) AS INTEGER) FROM ({C.DATE_HIERARCHY_SQL})"
)
