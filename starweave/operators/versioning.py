"""Type-2 version history: first versions and change application.

Applying changes one after another in ``changed_at`` order has a closed form,
which is what is computed here in one pass instead of a loop:

* every existing row of a changed key is expired (active 'N'), keeping its
  other values;
* every distinct change is appended with action 'U' and its own time;
* only the last change of each key (or, for orders, every row of its last
  change set) stays active.

So the result is the same whatever order the changes arrive in, which is what
lets the streaming jobs apply late changes by recomputing on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.columns import clean_postal, first_name, last_name, with_audit
from starweave.operators.normalize import address_match

CUSTOMER_VERSION_COLUMNS = ["customer_id", "first_name", "last_name", "segment"]
PRODUCT_VERSION_COLUMNS = ["product_id", "product_name", "category", "sub_category"]
ADDRESS_VERSION_COLUMNS = ["address_id", "order_id", "postal_code", "city", "state", "country", "market"]
ORDER_VERSION_COLUMNS = [
    "order_id", "order_date", "order_priority", "customer_id", "ship_date", "ship_mode", "product_id", "address_id",
]
AUDIT = ["active", "last_update_date", "action"]


def versioned_customers(customers: DataFrame, as_of: str | None = None) -> DataFrame:
    return with_audit(customers.select(*CUSTOMER_VERSION_COLUMNS), as_of)


def versioned_addresses(addresses: DataFrame, as_of: str | None = None) -> DataFrame:
    return with_audit(addresses.select(*ADDRESS_VERSION_COLUMNS), as_of)


def versioned_products(lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """One version per line (not per product), repeats kept; ``lines`` has one row per line."""
    return with_audit(lines.select(*PRODUCT_VERSION_COLUMNS), as_of)


def versioned_orders(order_lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Order-line versions without measures (from the normalised order lines)."""
    return with_audit(order_lines.select(*ORDER_VERSION_COLUMNS), as_of)


def _expire(versions: DataFrame, changed_keys: DataFrame, key: str) -> DataFrame:
    """Set active 'N' on every row whose key is among ``changed_keys``.

    The changed keys are few next to the versions; adaptive execution turns
    this into a broadcast join when their measured size allows it.
    """
    marks = changed_keys.select(key).distinct().withColumn("__changed", F.lit(True))
    out = versions.join(marks, key, "left")
    return out.withColumn("active", F.when(F.col("__changed"), F.lit("N")).otherwise(F.col("active"))).drop("__changed")


def apply_keyed_changes(versions: DataFrame, changes: DataFrame, key: str, value_cols: list[str], tie_cols: list[str]) -> DataFrame:
    """Type-2 changes with one row per change.

    ``changes`` has ``key``, ``value_cols`` and ``changed_at``; they apply in
    ascending (changed_at, tie_cols) order, so the greatest one stays active.
    """
    extra = [c for c in tie_cols if c not in value_cols]
    ch = changes.select(key, *value_cols, *extra, "changed_at").distinct()
    order = [F.col("changed_at").desc()] + [F.col(c).desc_nulls_last() for c in tie_cols]
    last = Window.partitionBy(key).orderBy(*order)
    appended = ch.withColumn("__rank", F.row_number().over(last)).select(
        key, *value_cols,
        F.when(F.col("__rank") == 1, F.lit("Y")).otherwise(F.lit("N")).alias("active"),
        F.col("changed_at").alias("last_update_date"),
        F.lit("U").alias("action"),
    )
    cols = [key, *value_cols, *AUDIT]
    return _expire(versions, ch, key).select(*cols).unionByName(appended.select(*cols))


def customer_changes(updates: DataFrame) -> DataFrame:
    """Customer change rows with the name split like the customer table."""
    u = updates.filter(F.col("customer_id").isNotNull()).distinct()
    return u.select(
        "customer_id",
        first_name("customer_name").alias("first_name"),
        last_name("customer_name").alias("last_name"),
        "segment",
        "changed_at",
        F.col("customer_name").alias("__name"),
    )


def scd2_customer_change(versions: DataFrame, updates: DataFrame) -> DataFrame:
    ch = customer_changes(updates)
    return apply_keyed_changes(versions, ch, "customer_id", ["first_name", "last_name", "segment"], ["__name", "segment"])


def product_change_rows(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applicable changes, quarantined rows with a null key or name)."""
    u = updates.distinct()
    bad = u.filter(F.col("product_id").isNull() | F.col("product_name").isNull())
    good = u.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    return good, bad


def scd2_product_change(versions: DataFrame, updates: DataFrame) -> DataFrame:
    good, _ = product_change_rows(updates)
    return apply_keyed_changes(
        versions, good, "product_id", ["product_name", "category", "sub_category"],
        ["product_name", "category", "sub_category"],
    )


def order_change_rows(updates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct change-set lines with the address id of their (order, address), if any."""
    u = updates.distinct().withColumn("__postal", clean_postal())
    a = addresses.select("address_id", "order_id", "postal_code", "city", "state", "country", "market").alias("a")
    j = u.alias("l").join(a, address_match(), "left")
    return j.select(
        "l.order_id", "l.order_date", "l.order_priority", "l.customer_id", "l.ship_date", "l.ship_mode",
        "l.product_id", F.col("a.address_id"), "l.changed_at",
    )


def scd2_order_change(versions: DataFrame, updates: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every change set (order_id, changed_at) replaces all lines of its order."""
    ch = order_change_rows(updates, addresses)
    last_set = ch.groupBy("order_id").agg(F.max("changed_at").alias("__last"))
    appended = ch.join(last_set, "order_id").select(
        *ORDER_VERSION_COLUMNS,
        F.when(F.col("changed_at") == F.col("__last"), F.lit("Y")).otherwise(F.lit("N")).alias("active"),
        F.col("changed_at").alias("last_update_date"),
        F.lit("U").alias("action"),
    )
    cols = [*ORDER_VERSION_COLUMNS, *AUDIT]
    return _expire(versions, ch, "order_id").select(*cols).unionByName(appended.select(*cols))


def version_history(versions: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All versions, expired and active, of the given keys."""
    k = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return versions.join(k, key, "left_semi")


def _equivalent_sql() -> dict[str, str]:
    from starweave.operators.hierarchy import AS_OF_SQL
    from starweave.operators.normalize import BUILD_ORDER_LINES_SQL, EXTRACT_ADDRESSES_SQL, EXTRACT_CUSTOMERS_SQL

    audit = f"'Y' AS active, {AS_OF_SQL} AS last_update_date, 'C' AS action"
    vc = f"SELECT customer_id, first_name, last_name, segment, {audit} FROM ({EXTRACT_CUSTOMERS_SQL})"
    va = f"SELECT *, {audit} FROM ({EXTRACT_ADDRESSES_SQL})"
    vp = (
        "SELECT product_id, product_name, category, sub_category, " + audit
        + " FROM (SELECT DISTINCT ON (row_id) * FROM order_lines)"
    )
    vo = (
        "SELECT order_id, order_date, order_priority, customer_id, ship_date, ship_mode, product_id, address_id, "
        + audit + f" FROM ({BUILD_ORDER_LINES_SQL})"
    )
    split = (
        "CASE WHEN strpos(customer_name, ' ') = 0 THEN customer_name"
        " ELSE customer_name[1:strpos(customer_name, ' ') - 1] END AS first_name,"
        " string_split(customer_name, ' ')[-1] AS last_name"
    )
    scd_p = f"""
WITH v AS ({vp}),
ch AS (SELECT DISTINCT product_id, product_name, category, sub_category, changed_at FROM product_updates
       WHERE product_id IS NOT NULL AND product_name IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY changed_at DESC, product_name DESC, category DESC, sub_category DESC) AS rn FROM ch)
SELECT v.product_id, v.product_name, v.category, v.sub_category,
       CASE WHEN v.product_id IN (SELECT product_id FROM ch) THEN 'N' ELSE v.active END AS active,
       v.last_update_date, v.action FROM v
UNION ALL
SELECT product_id, product_name, category, sub_category, CASE WHEN rn = 1 THEN 'Y' ELSE 'N' END,
       changed_at, 'U' FROM r
"""
    scd_c = f"""
WITH v AS ({vc}),
ch AS (SELECT DISTINCT customer_id, customer_name, segment, changed_at FROM customer_updates
       WHERE customer_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY changed_at DESC, customer_name DESC NULLS LAST, segment DESC NULLS LAST) AS rn FROM ch)
SELECT v.customer_id, v.first_name, v.last_name, v.segment,
       CASE WHEN v.customer_id IN (SELECT customer_id FROM ch) THEN 'N' ELSE v.active END AS active,
       v.last_update_date, v.action FROM v
UNION ALL
SELECT customer_id, {split}, segment, CASE WHEN rn = 1 THEN 'Y' ELSE 'N' END, changed_at, 'U' FROM r
"""
    scd_o = f"""
WITH v AS ({vo}), a AS ({EXTRACT_ADDRESSES_SQL}),
ch AS (SELECT DISTINCT * FROM order_updates),
last AS (SELECT order_id, max(changed_at) AS last FROM ch GROUP BY order_id)
SELECT v.order_id, v.order_date, v.order_priority, v.customer_id, v.ship_date, v.ship_mode, v.product_id,
       v.address_id, CASE WHEN v.order_id IN (SELECT order_id FROM ch) THEN 'N' ELSE v.active END AS active,
       v.last_update_date, v.action FROM v
UNION ALL
SELECT c.order_id, c.order_date, c.order_priority, c.customer_id, c.ship_date, c.ship_mode, c.product_id,
       a.address_id, CASE WHEN c.changed_at = l.last THEN 'Y' ELSE 'N' END, c.changed_at, 'U'
FROM ch c JOIN last l ON c.order_id = l.order_id
LEFT JOIN a ON c.order_id = a.order_id AND coalesce(nullif(c.postal_code, ''), 'N/A') = a.postal_code
 AND c.city IS NOT DISTINCT FROM a.city AND c.state IS NOT DISTINCT FROM a.state
 AND c.country IS NOT DISTINCT FROM a.country AND c.market IS NOT DISTINCT FROM a.market
"""
    hist = f"SELECT * FROM ({scd_p}) WHERE product_id IN (SELECT product_id FROM product_updates WHERE product_id IS NOT NULL)"
    return {
        "versioned_customers": vc,
        "versioned_addresses": va,
        "versioned_products": vp,
        "versioned_orders": vo,
        "scd2_product_change": scd_p,
        "scd2_customer_change": scd_c,
        "scd2_order_change": scd_o,
        "version_history": hist,
    }


_SQL = _equivalent_sql()
VERSIONED_CUSTOMERS_SQL = _SQL["versioned_customers"]
VERSIONED_ADDRESSES_SQL = _SQL["versioned_addresses"]
VERSIONED_PRODUCTS_SQL = _SQL["versioned_products"]
VERSIONED_ORDERS_SQL = _SQL["versioned_orders"]
SCD2_PRODUCT_CHANGE_SQL = _SQL["scd2_product_change"]
SCD2_CUSTOMER_CHANGE_SQL = _SQL["scd2_customer_change"]
SCD2_ORDER_CHANGE_SQL = _SQL["scd2_order_change"]
VERSION_HISTORY_SQL = _SQL["version_history"]
