"""Star schema: line-level dimensions, key map, narrow and wide facts.

Every dimension and fact has one row per distinct landing line (``line_id``
is the landing row id), so a line never multiplies.  Keys are resolved by
joining the lines to member-level tables (hierarchy leaves, customers), never
by joining dimensions to each other on the order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import clean_postal, round_money, with_audit
from starweave.functions.keys import prefixed_key, prefixed_sequence, sequence_number, subset_numbers
from starweave.schema import GEO_COLUMNS, PRODUCT_COLUMNS
from starweave.session import stored
from starweave.sources.landing import distinct_lines


def _all_set(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def line_facts(lines: DataFrame, *columns: str) -> DataFrame:
    """The label and measure columns of the wide fact, without its generated ids.

    A line's city node exists exactly when its whole geography path is set,
    and that node's parent is the line's state, so ``address`` and
    ``address_parent`` are the line's own city and state; likewise the product
    leaf's label is the product name and its parent the sub-category.  The
    reports and marts need only these columns, so they read this projection
    instead of paying for the fact's key lookups and numbering. With
    ``columns`` only these and the line's id are shuffled to remove copies.
    """
    geo = _all_set(GEO_COLUMNS)
    prod = _all_set(PRODUCT_COLUMNS)
    facts = lines.select(
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        F.when(geo, F.col("city")).alias("address"),
        F.when(geo, F.col("state")).alias("address_parent"),
        F.when(prod, F.col("product_name")).alias("product_description"),
        F.when(prod, F.col("sub_category")).alias("product_parent"),
        "quantity",
        "sales",
    )
    return distinct_lines(facts.select("row_id", *columns) if columns else facts).withColumnRenamed("row_id", "line_id")


def _leaf_lookup(edges: DataFrame, path_cols: list[str], leaf_cols: dict[str, str]) -> DataFrame:
    """Leaf nodes keyed by their label path columns, with the parent's label.

    One row per leaf, so joining lines to it never multiplies a line.
    """
    leaves = edges.filter(F.col("level") == 0)
    parents = edges.select(F.col("node_id").alias("parent_id"), F.col("label").alias("parent_label"))
    j = leaves.join(parents, "parent_id", "left")
    return j.select(
        *[F.element_at("path", i + 1).alias(c) for i, c in enumerate(path_cols)],
        *[F.col(src).alias(dst) for src, dst in leaf_cols.items()],
    )


def _found(lines: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """The ids of the lines that ``lookup`` has a row for, with that row; of the lines, only ids and ``on`` are moved."""
    return lines.select("row_id", *on).join(lookup, on).drop(*on)


# Lines that a task sorts at once when whole lines are joined: few enough to stay in memory.
LINES_AT_ONCE = 250_000


def line_keys(
    lines: DataFrame, geo_edges: DataFrame, product_edges: DataFrame, customers: DataFrame | None = None, numbers: DataFrame | None = None
) -> DataFrame:
    """Per line: its columns, its number in line order, and city node and product leaf ids and labels.

    ``lines`` has one row per line. With ``customers`` their names and segments are
    added, which the wide fact needs. ``numbers`` may bring the lines' numbers by ``row_id``.

    Lines are looked up in the leaf tables by their label paths (exact text).  The
    leaf tables hold one row per node, so no line multiplies.  Numbers and lookups
    take narrow columns only and are joined on the line id, so whole lines are
    shuffled once, however large the trees and the customer table are.  That shuffle
    has more partitions for more lines, so that none has to be sorted on disk.
    """
    geo = _leaf_lookup(
        geo_edges, GEO_COLUMNS,
        {"node_id": "address_id", "label": "address", "parent_id": "geo_parent_id", "parent_label": "address_parent"},
    )
    prod = _leaf_lookup(
        product_edges, PRODUCT_COLUMNS,
        {"node_id": "product_node", "label": "product_description", "parent_id": "product_parent_id", "parent_label": "product_parent"},
    )
    if numbers is None:
        numbers = sequence_number(lines.select("row_id"), ["row_id"], "line_number")
    parts = -(-numbers.count() // LINES_AT_ONCE)
    few = parts <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (lines if few else lines.repartition(parts, "row_id")).join(numbers, "row_id")
    found = [_found(lines, stored(geo, "cities"), GEO_COLUMNS), _found(lines, stored(prod, "products"), PRODUCT_COLUMNS)]
    if customers is not None:
        found.append(_found(lines, customers.select("customer_id", "first_name", "last_name", F.col("segment").alias("customer_segment")), ["customer_id"]))
    for rows in found:
        keyed = keyed.join(rows, "row_id", "left")
    return keyed


def dimension_numbers(lines: DataFrame, time_edges: DataFrame) -> DataFrame:
    """Per line: its number in line order, and its numbers in the product, address and date dimensions, if it is in them."""
    days = day_to_month_edges(time_edges).select("date_stamp").distinct()
    marked = lines.select("row_id", "order_date", "ship_date", _all_set(PRODUCT_COLUMNS).alias("product"), _all_set(GEO_COLUMNS).alias("place"))
    for c in ("order_date", "ship_date"):
        marked = marked.join(F.broadcast(days.select(F.col("date_stamp").alias(c), F.lit(True).alias(f"{c}_known"))), c, "left")
    numbers = subset_numbers(marked.select("row_id", "product", "place", "order_date_known", "ship_date_known"), ["row_id"], {
        "line_number": F.lit(True), "product_number": F.col("product"), "address_number": F.col("place"),
        "order_date_number": F.col("order_date_known"), "ship_date_number": F.col("ship_date_known")})
    return numbers.drop("product", "place", "order_date_known", "ship_date_known")


# Columns of the keyed lines that no table of the star holds.
UNKEYED_COLUMNS = ["ship_mode", "customer_name", "segment", "product_id", "order_priority", *GEO_COLUMNS, *PRODUCT_COLUMNS]


def _numbered(df: DataFrame, prefix: str, known: str | None = None) -> DataFrame:
    """Number the rows in line order, by the column ``known`` if they have it.

    Otherwise the rows are sorted and stored, so they should hold only what is needed.
    """
    if known in df.columns:
        return df.withColumn("mapping_id", prefixed_key(prefix, known))
    return prefixed_sequence(df, ["line_id"], "mapping_id", prefix)


def _known(df: DataFrame, number: str) -> list[str]:
    return [number] if number in df.columns else []


def dim_customer(lines: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Each line's order with its customer's active version, keyed TCus-n.

    Joining to active versions only keeps one row per line after changes.
    ``lines`` has one row per line.
    """
    dl = lines.select(F.col("row_id").alias("line_id"), "order_id", "customer_id")
    active = customer_versions.filter(F.col("active") == "Y")
    j = dl.join(active, "customer_id", "inner")
    return _numbered(j, "TCus").select(
        "mapping_id", "order_id", "customer_id", "first_name", "last_name", "segment",
        "active", "last_update_date", "action", "line_id",
    )


def dim_product(keyed: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each line with its product leaf node, keyed TProd-n."""
    j = keyed.filter(F.col("product_node").isNotNull()).select(
        F.col("row_id").alias("line_id"), "order_id", F.col("product_node").alias("product_id"),
        F.col("product_description").alias("product"), F.col("product_parent_id").alias("parent_id"), *_known(keyed, "product_number"))
    return with_audit(_numbered(j, "TProd", "product_number"), as_of).select(
        "mapping_id", "order_id", "product_id", "product", "parent_id", "active", "last_update_date", "action",
        F.lit(0).alias("level"), "line_id",
    )


def dim_address(keyed: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each line with its city node and cleaned postal code, keyed TAdd-n."""
    j = keyed.filter(F.col("address_id").isNotNull()).select(
        F.col("row_id").alias("line_id"), "order_id", clean_postal().alias("postal_code"), "address_id", "address",
        F.col("geo_parent_id").alias("parent_id"), *_known(keyed, "address_number"))
    return with_audit(_numbered(j, "TAdd", "address_number"), as_of).select(
        "mapping_id", "order_id", "postal_code", "address_id", "address", "parent_id", "active", "last_update_date", "action",
        F.lit(0).alias("level"), "line_id",
    )


def day_to_month_edges(time_edges: DataFrame) -> DataFrame:
    """The calendar's day->month edges: one per day (bounded by the calendar)."""
    return time_edges.filter((F.col("level") == 0) & F.col("parent_id").startswith("M-")).select(
        "date_stamp", "day_desc", "parent_id", "level"
    )


def dim_date_role(lines: DataFrame, time_edges: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """One calendar role (order date or ship date) per line, keyed prefix-n.

    The calendar edge table is bounded by the date range, so it is broadcast.
    ``lines`` has one row per line.
    """
    number = f"{date_col}_number"
    dl = lines.select("row_id", "order_id", date_col, *_known(lines, number)).filter(F.col(date_col).isNotNull())
    cal = F.broadcast(day_to_month_edges(time_edges).withColumnRenamed("date_stamp", date_col))
    j = dl.join(cal, date_col, "inner").withColumnRenamed("row_id", "line_id")
    return _numbered(j, prefix, number).select(
        "mapping_id", "order_id", F.col(date_col).alias("date_stamp"), "day_desc", "parent_id",
        F.col("level").cast("int"), "line_id",
    )


def key_map(keyed: DataFrame) -> DataFrame:
    """Distinct (order, customer, product leaf, city node, order date, ship date) tuples."""
    return keyed.select(
        "order_id", "customer_id", F.col("product_node").alias("product_id"), "address_id", "order_date", "ship_date"
    ).distinct()


PREFACT_COLUMNS = [
    "row_id", "order_id", "customer_id", "product_id", "address_id", "order_date", "ship_date", "postal_code",
    "quantity", "shipping_cost", "sales", "discount", "profit", "line_id",
]

FACT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "customer_id", "first_name", "last_name", "segment",
    "address_id", "postal_code", "address", "address_parent", "product_id", "product_description", "product_parent",
    "quantity", "shipping_cost", "sales", "discount", "profit", "line_id",
]


def _numbered_lines(keyed: DataFrame, *more: Column) -> DataFrame:
    """Keyed lines with conformed money and the GS-n fact key in line order."""
    return keyed.select(
        prefixed_key("GS", "line_number").alias("row_id"), F.col("row_id").alias("line_id"), "order_id", "customer_id", F.col("product_node").alias("product_id"),
        "address_id", "order_date", "ship_date", clean_postal().alias("postal_code"), "quantity",
        round_money("shipping_cost").alias("shipping_cost"), "sales", "discount", "profit",
        "address", "address_parent", "product_description", "product_parent", *more,
    )


def prefact_orders(keyed: DataFrame) -> DataFrame:
    """Narrow fact: per line its keys and measures, keyed GS-n in line order."""
    return _numbered_lines(keyed).select(*PREFACT_COLUMNS)


def fact_orders(keyed: DataFrame) -> DataFrame:
    """Wide fact: one row per line with customer, address and product labels, from lines keyed with their customers."""
    names = [F.col("first_name"), F.col("last_name"), F.col("customer_segment").alias("segment")]
    return _numbered_lines(keyed, *names).select(*FACT_COLUMNS)


def _keyed_sql() -> str:
    from starweave.operators.hierarchy import AS_OF_SQL, GEOGRAPHY, PRODUCT, _edges_sql
    from starweave.operators.normalize import EXTRACT_CUSTOMERS_SQL

    return f"""
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
geo AS (SELECT * FROM ({_edges_sql(GEOGRAPHY)})),
prod AS (SELECT * FROM ({_edges_sql(PRODUCT)})),
gleaf AS (
  SELECT c.path[1] AS market, c.path[2] AS country, c.path[3] AS state, c.path[4] AS city,
         c.node_id AS address_id, c.label AS address, c.parent_id AS geo_parent_id, p.label AS address_parent
  FROM geo c LEFT JOIN geo p ON c.parent_id = p.node_id WHERE c.level = 0),
pleaf AS (
  SELECT c.path[1] AS category, c.path[2] AS sub_category, c.path[3] AS product_name,
         c.node_id AS product_node, c.label AS product_description, c.parent_id AS product_parent_id,
         p.label AS product_parent
  FROM prod c LEFT JOIN prod p ON c.parent_id = p.node_id WHERE c.level = 0),
keyed AS (
  SELECT l.*, g.address_id, g.address, g.geo_parent_id, g.address_parent,
         p.product_node, p.product_description, p.product_parent_id, p.product_parent
  FROM lines l
  LEFT JOIN gleaf g ON l.market = g.market AND l.country = g.country AND l.state = g.state AND l.city = g.city
  LEFT JOIN pleaf p ON l.category = p.category AND l.sub_category = p.sub_category AND l.product_name = p.product_name),
customers AS ({EXTRACT_CUSTOMERS_SQL}),
prefact AS (
  SELECT 'GS-' || row_number() OVER (ORDER BY row_id) AS row_id, order_id, customer_id, product_node AS product_id,
         address_id, order_date, ship_date, coalesce(nullif(postal_code, ''), 'N/A') AS postal_code, quantity,
         CAST(round(shipping_cost, 2) AS DECIMAL(10,2)) AS shipping_cost, sales, discount, profit, row_id AS line_id,
         address, address_parent, product_description, product_parent
  FROM keyed),
audit AS (SELECT 'Y' AS active, {AS_OF_SQL} AS last_update_date, 'C' AS action)
"""


KEYED_SQL = _keyed_sql()

PREFACT_ORDERS_SQL = KEYED_SQL + "SELECT " + ", ".join(PREFACT_COLUMNS) + " FROM prefact"

FACT_ORDERS_SQL = KEYED_SQL + """
SELECT f.row_id, f.order_id, f.order_date, f.ship_date, f.customer_id, c.first_name, c.last_name, c.segment,
       f.address_id, f.postal_code, f.address, f.address_parent, f.product_id, f.product_description, f.product_parent,
       f.quantity, f.shipping_cost, f.sales, f.discount, f.profit, f.line_id
FROM prefact f LEFT JOIN customers c ON f.customer_id = c.customer_id
"""

KEY_MAP_SQL = KEYED_SQL + """
SELECT DISTINCT order_id, customer_id, product_node AS product_id, address_id, order_date, ship_date FROM keyed
"""

DIM_CUSTOMER_SQL = KEYED_SQL + """
SELECT 'TCus-' || row_number() OVER (ORDER BY l.row_id) AS mapping_id, l.order_id, c.customer_id, c.first_name,
       c.last_name, c.segment, a.active, a.last_update_date, a.action, l.row_id AS line_id
FROM lines l JOIN customers c ON l.customer_id = c.customer_id, audit a
"""

DIM_PRODUCT_SQL = KEYED_SQL + """
SELECT 'TProd-' || row_number() OVER (ORDER BY k.row_id) AS mapping_id, k.order_id, k.product_node AS product_id,
       k.product_description AS product, k.product_parent_id AS parent_id, a.active, a.last_update_date, a.action,
       0 AS level, k.row_id AS line_id
FROM keyed k, audit a WHERE k.product_node IS NOT NULL
"""

DIM_ADDRESS_SQL = KEYED_SQL + """
SELECT 'TAdd-' || row_number() OVER (ORDER BY k.row_id) AS mapping_id, k.order_id,
       coalesce(nullif(k.postal_code, ''), 'N/A') AS postal_code, k.address_id, k.address,
       k.geo_parent_id AS parent_id, a.active, a.last_update_date, a.action, 0 AS level, k.row_id AS line_id
FROM keyed k, audit a WHERE k.address_id IS NOT NULL
"""


def _dim_date_sql(date_col: str, prefix: str) -> str:
    from starweave.operators.calendar import TIME_HIERARCHY_SQL

    return f"""
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
h AS ({TIME_HIERARCHY_SQL}),
e AS (SELECT date_stamp, day_desc, parent_id, level FROM h WHERE level = 0 AND starts_with(parent_id, 'M-'))
SELECT '{prefix}-' || row_number() OVER (ORDER BY l.row_id) AS mapping_id, l.order_id, e.date_stamp, e.day_desc,
       e.parent_id, e.level, l.row_id AS line_id
FROM lines l JOIN e ON l.{date_col} = e.date_stamp
"""


DIM_ORDER_DATE_SQL = _dim_date_sql("order_date", "TODate")
DIM_SHIP_DATE_SQL = _dim_date_sql("ship_date", "TSDate")

FACT_RETRACT_ORDER_SQL = (
    f"SELECT * FROM ({FACT_ORDERS_SQL}) WHERE order_id NOT IN "
    "(SELECT order_id FROM retractions WHERE order_id IS NOT NULL)"
)
