"""Patterns in what customers buy: products that share orders, and scores of customers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.keys import sequence_number
from starweave.session import stored
from starweave.sources.landing import distinct_lines


def products_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Ordered pairs of products that at least ``min_orders`` orders hold together, with support, confidence and lift.

    An order holds a product once. Both products of a frequent pair are frequent
    themselves, so rarer ones go before any pair is formed; what is left is joined to
    itself within each order, one row for each unordered pair. Lines without an
    order or product id count for nothing.
    """
    held = stored(lines.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct(), "baskets")
    n_orders = held.agg(F.count_distinct("order_id")).first()[0]
    sold = stored(held.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders), "frequent-products")
    frequent = held.join(sold.select("product_id"), "product_id", "left_semi")
    other = frequent.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = frequent.join(other, "order_id").where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count("*").alias("orders_both")).where(F.col("orders_both") >= min_orders)
    rated = pairs.join(sold, "product_id").join(sold.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders")), "other_product_id")

    def way(product: str, other: str, orders: str) -> Column:
        return F.struct(F.col(product).alias("product_id"), F.col(other).alias("other_product_id"), (F.col("orders_both") / F.col(orders)).alias("confidence"))

    both = F.array(way("product_id", "other_product_id", "orders"), way("other_product_id", "product_id", "other_orders"))
    lift = F.col("orders_both") * F.lit(float(n_orders)) / (F.col("orders").cast("double") * F.col("other_orders"))
    return rated.select(F.explode(both).alias("way"), "orders_both", lift.alias("lift")).select(
        "way.product_id", "way.other_product_id", "orders_both", (F.col("orders_both") / F.lit(max(n_orders, 1))).alias("support"), "way.confidence", "lift")


def product_recommendations(lines: DataFrame, k: int = 5, min_orders: int = 2) -> DataFrame:
    """The ``k`` products each customer is most likely to want, with the product bought that speaks most for each.

    A candidate is paired with something that the customer bought and was never bought
    by them. It counts with its best pair: the greatest confidence, then the most
    shared orders, then the smallest id. Of a product's partners, ranked in this order,
    a customer with m products needs only the first k + m: at most m of them are bought
    already, and the other k come before any later partner. So no join result holds
    every partner of every product bought.

    One number orders all pairs. It decides between a candidate's pairs and between a
    customer's candidates, so offers are rows of three numbers, reduced by a plain minimum.
    """
    pairs = products_bought_together(lines, min_orders).select("product_id", "other_product_id", "confidence", "orders_both")
    order = pairs.withColumns({"__confidence": -F.col("confidence"), "__orders": -F.col("orders_both")})
    pairs = stored(sequence_number(order, ["__confidence", "__orders", "other_product_id", "product_id"], "pair").drop("__confidence", "__orders"), "pairs")
    # Every product of a pair is also the other one of the reversed pair.
    products = stored(pairs.groupBy(F.col("other_product_id").alias("product_id")).agg(F.min("pair").alias("product")), "paired-products")
    partners = stored(pairs.join(products, "product_id").join(products.select(F.col("product_id").alias("other_product_id"), F.col("product").alias("other")), "other_product_id").select(
        "product", "other", "pair", F.row_number().over(Window.partitionBy("product").orderBy("pair")).alias("place")), "partners")
    bought = stored(lines.select("customer_id", "product_id").where("customer_id is not null and product_id is not null").distinct().join(
        products, "product_id").select("customer_id", "product"), "bought")
    customers = stored(sequence_number(bought.groupBy("customer_id").agg(F.count("*").alias("held")), ["customer_id"], "customer"), "customers")
    held = stored(bought.join(customers, "customer_id").select("customer", "product", "held"), "held-products")
    offers = held.join(partners, "product").where(F.col("place") <= F.col("held") + k)
    best = offers.groupBy("customer", "other").agg(F.min("pair").alias("pair"))
    fresh = best.join(held.select("customer", F.col("product").alias("other")), ["customer", "other"], "left_anti")
    first = fresh.select("customer", "pair", F.row_number().over(Window.partitionBy("customer").orderBy("pair")).alias("rank")).where(F.col("rank") <= k)
    return first.join(customers, "customer").join(pairs, "pair").select(
        "customer_id", "rank", F.col("other_product_id").alias("product_id"), F.col("product_id").alias("because_of"), "confidence", "orders_both")


def shares_below(df: DataFrame, value: str, parts: int) -> Column:
    """1 to ``parts`` for each row: 1 + floor(parts * b / n), where b of the n rows have a strictly smaller ``value``.

    b reaches k/parts of n exactly when ``value`` exceeds the row at that rank. So the
    rows are numbered in order across the cluster, and the ``parts`` - 1 values at those
    ranks decide every score; equal values always get equal ones. Nulls are smallest.
    """
    n = df.count()
    ranks = [math.ceil(k * n / parts) for k in range(1, parts)] if n else []
    ordered = sequence_number(df.select(value), [value], "__rank")
    cuts = {r["__rank"]: r[value] for r in ordered.where(F.col("__rank").isin(ranks)).collect()}
    score = F.lit(1)
    for rank in ranks:
        above = F.col(value).isNotNull() if cuts[rank] is None else F.col(value) > F.lit(cuts[rank])
        score = score + F.when(above, 1).otherwise(0)
    return score


def customer_value_scores(lines: DataFrame, parts: int = 5) -> DataFrame:
    """Each customer's last order, number of orders and sales, each also scored from 1 to ``parts`` (best) by its rank among all customers."""
    bought = distinct_lines(lines.where("customer_id is not null").select("row_id", "customer_id", "order_id", "order_date", "sales"))
    # One row per order first: a customer with a large share of the lines is reduced inside many tasks.
    orders = bought.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("last_order"), F.sum("sales").alias("sales"))
    customers = stored(orders.groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"), F.count("order_id").alias("orders"), F.sum("sales").cast("decimal(20,2)").alias("sales")), "customer-values")
    scores = {"recency_score": "last_order", "frequency_score": "orders", "sales_score": "sales"}
    return customers.select("customer_id", *scores.values(), *[shares_below(customers, c, parts).cast("int").alias(s) for s, c in scores.items()])


def customer_retention(lines: DataFrame) -> DataFrame:
    """For the customers of each first month, how many buy again in each later month, and for how much.

    Lines are added up per customer and month first, which leaves a customer one row a
    month. Months without buyers are shown too: the grid of months is bounded by the
    span of the orders. Lines without a date or customer are left out.
    """
    bought = distinct_lines(lines.where("customer_id is not null and order_date is not null").select("row_id", "customer_id", "order_date", "sales"))
    months = stored(bought.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales")), "customer-months")
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))

    def later(month: Column) -> Column:
        return F.months_between(month, "first_month").cast("int")

    seen = months.join(first, "customer_id").groupBy("first_month", later(F.col("month")).alias("months_later")).agg(
        F.count("*").alias("buyers"), F.sum("sales").alias("sales"))
    last = months.agg(F.max("month").alias("last"))
    grid = first.groupBy("first_month").agg(F.count("*").alias("customers")).join(F.broadcast(last)).select(
        "first_month", "customers", F.explode(F.sequence(F.lit(0), later(F.col("last")))).alias("months_later"))
    return grid.join(seen, ["first_month", "months_later"], "left").select(
        "first_month", "months_later", "customers", F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce("sales", F.lit(0)).cast("decimal(20,2)").alias("sales"))


CUSTOMER_RETENTION_SQL = """
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
m AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sales FROM lines
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first_month FROM m GROUP BY 1),
g AS (SELECT first_month, count(*) AS customers FROM f GROUP BY 1),
x AS (SELECT first_month, customers, CAST(unnest(range(datediff('month', first_month, (SELECT max(month) FROM m)) + 1)) AS INTEGER) AS months_later FROM g)
SELECT x.first_month, x.months_later, x.customers, count(DISTINCT b.customer_id) AS buyers,
       CAST(coalesce(sum(b.sales), 0) AS DECIMAL(20,2)) AS sales
FROM x LEFT JOIN (m JOIN f USING (customer_id)) b
  ON b.first_month = x.first_month AND datediff('month', b.first_month, b.month) = x.months_later GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT l.product_id, r.product_id AS other_product_id, count(*) AS k
      FROM b l JOIN b r ON l.order_id = r.order_id AND l.product_id <> r.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT p.product_id, p.other_product_id, p.k AS orders_both, p.k / n.n AS support, p.k / x.c AS confidence,
       p.k * n.n / (x.c * y.c) AS lift
FROM p, n, c x, c y WHERE x.product_id = p.product_id AND y.product_id = p.other_product_id
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
c AS (SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS orders,
             CAST(sum(sales) AS DECIMAL(20,2)) AS sales FROM lines WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_order NULLS FIRST) - 1 AS a,
             rank() OVER (ORDER BY orders) - 1 AS b, rank() OVER (ORDER BY sales NULLS FIRST) - 1 AS s FROM c)
SELECT customer_id, last_order, orders, sales, CAST(1 + 5 * a // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * b // n AS INTEGER) AS frequency_score, CAST(1 + 5 * s // n AS INTEGER) AS sales_score
FROM r
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH pairs AS ({PRODUCTS_BOUGHT_TOGETHER_SQL}),
h AS (SELECT DISTINCT customer_id, product_id FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
o AS (SELECT h.customer_id, p.other_product_id AS product_id, p.product_id AS because_of, p.confidence, p.orders_both
      FROM h JOIN pairs p USING (product_id)
      WHERE NOT EXISTS (SELECT 1 FROM h b WHERE b.customer_id = h.customer_id AND b.product_id = p.other_product_id)
      QUALIFY row_number() OVER (PARTITION BY h.customer_id, p.other_product_id
                                 ORDER BY p.confidence DESC, p.orders_both DESC, p.product_id) = 1)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS rank, product_id, because_of, confidence, orders_both
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY confidence DESC, orders_both DESC, product_id) QUALIFY row_number() OVER w <= 5
"""
