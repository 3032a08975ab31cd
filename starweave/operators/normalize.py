"""Normalisation of the landing lines into entity tables.

customers, shipment addresses, products, order lines and sales.  Entities are
reduced with partial aggregates (``max_by``/``min``), so a customer or product
that carries a large share of the lines is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import clean_postal, first_name, last_name, round_money
from starweave.functions.keys import sequence_number
from starweave.schema import ADDRESS_COLUMNS

def _latest():
    return F.struct(F.col("order_date"), F.col("row_id"))


def extract_customers(lines: DataFrame) -> DataFrame:
    """One row per customer id with the (name, segment) of its latest line.

    Latest means greatest order_date, then greatest row_id.  The name is split
    into first word and last word; a one-word name fills both.
    """
    latest = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(F.struct("customer_name", "segment"), _latest()).alias("w"))
    )
    return latest.select(
        "customer_id",
        first_name("w.customer_name").alias("first_name"),
        last_name("w.customer_name").alias("last_name"),
        F.col("w.segment").alias("segment"),
    )


def extract_products(lines: DataFrame) -> DataFrame:
    """One row per product id with the labels of its latest line."""
    latest = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max_by(F.struct("product_name", "category", "sub_category"), _latest()).alias("w"))
    )
    return latest.select("product_id", "w.product_name", "w.category", "w.sub_category")


def extract_addresses(lines: DataFrame) -> DataFrame:
    """Distinct (order, cleaned address) rows numbered 1..n by their least row_id."""
    grouped = lines.select("order_id", clean_postal().alias("postal_code"), "city", "state", "country", "market", "row_id")
    first = grouped.groupBy("order_id", *ADDRESS_COLUMNS).agg(F.min("row_id").alias("__first_row"))
    numbered = sequence_number(first, ["__first_row"], "address_id")
    return numbered.select("address_id", "order_id", *ADDRESS_COLUMNS)


def address_match(left: str = "l", right: str = "a", left_postal: str = "__postal") -> list:
    """Join condition of a line (alias ``left``) to its address row (alias ``right``).

    The postal code is compared after cleaning; other labels null-safely.
    """
    cond = [F.col(f"{left}.order_id") == F.col(f"{right}.order_id")]
    cond.append(F.col(f"{left}.{left_postal}") == F.col(f"{right}.postal_code"))
    for c in ("city", "state", "country", "market"):
        cond.append(F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")))
    return cond


def build_order_lines(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Order lines (``lines`` has one row for each) with the address text replaced by its address id."""
    dl = lines.withColumn("__postal", clean_postal())
    a = addresses.select("address_id", "order_id", *ADDRESS_COLUMNS).alias("a")
    j = dl.alias("l").join(a, address_match(), "left")
    return j.select(
        F.col("l.row_id").alias("line_id"),
        F.col("l.order_id"),
        "l.order_date",
        "l.order_priority",
        "l.customer_id",
        "l.ship_date",
        "l.ship_mode",
        "l.product_id",
        F.col("a.address_id"),
        "l.quantity",
        round_money("l.shipping_cost").alias("shipping_cost"),
        "l.sales",
        "l.discount",
        "l.profit",
    )


def extract_sales(lines: DataFrame) -> DataFrame:
    """The five measures per line, numbered 1..n in row_id order; ``lines`` has one row per line."""
    dl = lines.select("row_id", "order_id", "quantity", "shipping_cost", "sales", "discount", "profit")
    numbered = sequence_number(dl, ["row_id"], "sales_id")
    return numbered.select(
        "sales_id",
        F.col("row_id").alias("line_id"),
        "order_id",
        "quantity",
        round_money("shipping_cost").alias("shipping_cost"),
        "sales",
        "discount",
        "profit",
    )


# Entities whose natural key must identify one attribute tuple.
ENTITY_ATTRIBUTES = {
    "customer": ("customer_id", ["customer_name", "segment"]),
    "product": ("product_id", ["product_name", "category", "sub_category"]),
}


def entity_key_violations(lines: DataFrame) -> DataFrame:
    """Natural keys that are null or carry more than one attribute tuple.

    ``count_distinct`` over a struct counts tuples with null fields as values.
    The distinct aggregate is planned as a two-level aggregation whose first
    level de-duplicates (key, tuple) pairs inside each task.
    """
    parts = []
    for entity, (key, attrs) in ENTITY_ATTRIBUTES.items():
        parts.append(
            lines.groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count_distinct(F.struct(*attrs)).alias("n_variants"),
                F.count(F.lit(1)).alias("n_rows"),
            )
            .filter(F.col("key_value").isNull() | (F.col("n_variants") > 1))
            .select(F.lit(entity).alias("entity"), "key_value", "n_variants", "n_rows")
        )
    return parts[0].unionByName(parts[1])


# Equivalent DuckDB SQL over a view ``order_lines``.
_LINES_SQL = "WITH lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines)"

EXTRACT_CUSTOMERS_SQL = """
SELECT customer_id,
       CASE WHEN customer_name IS NULL THEN NULL
            WHEN strpos(customer_name, ' ') = 0 THEN customer_name
            ELSE customer_name[1:strpos(customer_name, ' ') - 1] END AS first_name,
       CASE WHEN customer_name IS NULL THEN NULL
            ELSE string_split(customer_name, ' ')[-1] END AS last_name,
       segment
FROM order_lines WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, row_id DESC) = 1
"""

EXTRACT_PRODUCTS_SQL = """
SELECT product_id, product_name, category, sub_category
FROM order_lines WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, row_id DESC) = 1
"""

EXTRACT_ADDRESSES_SQL = """
WITH a AS (
  SELECT order_id, coalesce(nullif(postal_code, ''), 'N/A') AS postal_code, city, state, country, market,
         min(row_id) AS first_row
  FROM order_lines GROUP BY ALL)
SELECT row_number() OVER (ORDER BY first_row) AS address_id, order_id, postal_code, city, state, country, market
FROM a
"""

BUILD_ORDER_LINES_SQL = _LINES_SQL + """,
addr AS (""" + EXTRACT_ADDRESSES_SQL + """)
SELECT l.row_id AS line_id, l.order_id, l.order_date, l.order_priority, l.customer_id, l.ship_date, l.ship_mode,
       l.product_id, a.address_id, l.quantity, CAST(round(l.shipping_cost, 2) AS DECIMAL(10,2)) AS shipping_cost,
       l.sales, l.discount, l.profit
FROM lines l LEFT JOIN addr a
  ON l.order_id = a.order_id AND coalesce(nullif(l.postal_code, ''), 'N/A') = a.postal_code
 AND l.city IS NOT DISTINCT FROM a.city AND l.state IS NOT DISTINCT FROM a.state
 AND l.country IS NOT DISTINCT FROM a.country AND l.market IS NOT DISTINCT FROM a.market
"""

EXTRACT_SALES_SQL = _LINES_SQL + """
SELECT row_number() OVER (ORDER BY row_id) AS sales_id, row_id AS line_id, order_id, quantity,
       CAST(round(shipping_cost, 2) AS DECIMAL(10,2)) AS shipping_cost, sales, discount, profit
FROM lines
"""

ENTITY_KEY_VIOLATIONS_SQL = """
SELECT 'customer' AS entity, customer_id AS key_value,
       count(DISTINCT (customer_name, segment)) AS n_variants, count(*) AS n_rows
FROM order_lines GROUP BY customer_id
HAVING customer_id IS NULL OR count(DISTINCT (customer_name, segment)) > 1
UNION ALL
SELECT 'product', product_id, count(DISTINCT (product_name, category, sub_category)), count(*)
FROM order_lines GROUP BY product_id
HAVING product_id IS NULL OR count(DISTINCT (product_name, category, sub_category)) > 1
"""
