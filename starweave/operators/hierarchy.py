"""Trees over landing labels: node dictionaries, adjacency lists and bridges.

A node is its level plus its label path from the root, so one city name in
two states gives two nodes and a city named like its state stays separate.
One generic builder serves both trees; ``GEOGRAPHY`` and ``PRODUCT`` are its
two configurations.  Lines are first reduced to their distinct paths (a
partial aggregate), so the per-level work is proportional to the number of
paths, not lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.columns import with_audit
from starweave.functions.keys import prefixed_key, sequence_number


@dataclass(frozen=True)
class TreeSpec:
    """A hierarchy over landing columns.

    ``path`` lists the label columns from the root down to the leaf;
    ``prefixes`` gives the id prefix per level, leaf (level 0) first;
    ``order`` is the per-line value whose least member numbers the nodes;
    ``id_col`` / ``label_col`` are the output column names.
    """

    name: str
    path: tuple[str, ...]
    prefixes: tuple[str, ...]
    order: str
    id_col: str
    label_col: str

    @property
    def depth(self) -> int:
        return len(self.path)


# Geography: city (0) -> state (1) -> country (2) -> market (3); nodes numbered by least row_id.
GEOGRAPHY = TreeSpec("geography", ("market", "country", "state", "city"), ("C", "S", "CO", "M"), "row_id", "address_id", "address")
# Product: product name (0) -> sub-category (1) -> category (2); numbered by least product id, then label.
PRODUCT = TreeSpec("product", ("category", "sub_category", "product_name"), ("P", "SC", "C"), "product_id", "product_id", "product")


def _prefix_expr(spec: TreeSpec) -> Column:
    e = None
    for level, p in enumerate(spec.prefixes):
        e = F.when(F.col("level") == level, F.lit(p)) if e is None else e.when(F.col("level") == level, F.lit(p))
    return e


def tree_nodes(lines: DataFrame, spec: TreeSpec) -> DataFrame:
    """All nodes of the tree: (node_id, label, level, path).

    ``path`` is the array of labels from the root to the node; it is kept for
    joins.  A null label ends the path: no node at that level or below.
    """
    paths = lines.groupBy(*spec.path).agg(F.min(spec.order).alias("__first"))
    d = spec.depth
    per_level = []
    for level in range(d):
        cols = list(spec.path[: d - level])
        ok = F.lit(True)
        for c in cols:
            ok = ok & F.col(c).isNotNull()
        per_level.append(
            F.when(ok, F.struct(F.lit(level).alias("level"), F.array(*[F.col(c) for c in cols]).alias("path")))
        )
    exploded = paths.select(F.explode(F.filter(F.array(*per_level), lambda x: x.isNotNull())).alias("n"), "__first")
    nodes = exploded.groupBy("n.level", "n.path").agg(F.min("__first").alias("__first"))
    nodes = nodes.withColumn("label", F.element_at("path", -1))
    order = ["__first", "label", "path"] if spec.order != "row_id" else ["__first"]
    numbered = sequence_number(nodes, order, "__n", group_by="level")
    return numbered.select(
        prefixed_key(_prefix_expr(spec), "__n").alias("node_id"), "label", F.col("level").cast("int").alias("level"), "path"
    )


def tree_edges(nodes: DataFrame) -> DataFrame:
    """Adjacency list (node_id, label, level, path, parent_id); roots get a null parent."""
    parents = nodes.select(
        F.col("node_id").alias("parent_id"), (F.col("level") - 1).alias("level"), F.col("path").alias("parent_path")
    )
    child = nodes.withColumn(
        "parent_path", F.when(F.size("path") > 1, F.slice("path", 1, F.size("path") - 1))
    )
    return child.join(parents, ["level", "parent_path"], "left").select("node_id", "label", "level", "path", "parent_id")


def geo_nodes(lines: DataFrame) -> DataFrame:
    n = tree_nodes(lines, GEOGRAPHY)
    return n.select(F.col("node_id").alias("address_id"), F.col("label").alias("address"), "level")


def geo_hierarchy(edges: DataFrame, as_of: str | None = None) -> DataFrame:
    """Geography adjacency list with audit columns."""
    return with_audit(edges, as_of).select(
        F.col("node_id").alias("address_id"), F.col("label").alias("address"), "parent_id",
        "active", "last_update_date", "action", "level",
    )


def product_nodes(nodes: DataFrame, as_of: str | None = None) -> DataFrame:
    return with_audit(nodes, as_of).select(
        F.col("node_id").alias("product_id"), F.col("label").alias("product"), "level",
        "active", "last_update_date", "action",
    )


def product_hierarchy(edges: DataFrame, as_of: str | None = None) -> DataFrame:
    return with_audit(edges, as_of).select(
        F.col("node_id").alias("product_id"), F.col("label").alias("product"), "parent_id",
        "active", "last_update_date", "action", "level",
    )


def hierarchy_depth(edges: DataFrame) -> DataFrame:
    """Number of distinct levels among the edges (one row)."""
    return edges.agg(F.count_distinct("level").cast("int").alias("depth"))


def hierarchy_level(edges: DataFrame, level: int) -> DataFrame:
    """Nodes of one level with their parent ids."""
    return edges.filter(F.col("level") == level).select("node_id", "parent_id", F.col("level").cast("int"))


def bridge(edges: DataFrame, depth: int) -> DataFrame:
    """Pairs each leaf (level 0) with every proper ancestor reachable upward.

    ``edges`` has (node_id, parent_id, level) with the child's level.  The
    result (lowest_node, top_most, level) carries the ancestor's level.  Each
    hop joins only the current frontier to the next level's edges, and the
    frontier is de-duplicated, so a node with several parents (the calendar's
    weeks) is expanded once per distinct path end.  Depth 1 gives no rows and
    depth 2 the leaf-to-parent edges.
    """
    e = edges.select("node_id", "parent_id", "level").filter(F.col("parent_id").isNotNull()).distinct()
    frontier = e.filter(F.col("level") == 0).select(
        F.col("node_id").alias("lowest_node"), F.col("parent_id").alias("top_most"), F.lit(1).alias("level")
    )
    if depth <= 1:
        return frontier.limit(0)
    out = frontier
    for hop in range(1, depth - 1):
        step = e.filter(F.col("level") == hop).select(F.col("node_id").alias("top_most"), F.col("parent_id").alias("next"))
        frontier = (
            frontier.join(step, "top_most", "inner")
            .select("lowest_node", F.col("next").alias("top_most"), F.lit(hop + 1).alias("level"))
            .distinct()
        )
        out = out.unionByName(frontier)
    return out.distinct().select("lowest_node", "top_most", F.col("level").cast("int").alias("level"))


def children(edges: DataFrame, node_id: str) -> DataFrame:
    """Direct children of one node with the parent's id and label."""
    parent = edges.filter(F.col("node_id") == node_id).select(F.col("node_id").alias("parent_id"), F.col("label").alias("parent"))
    kids = edges.filter(F.col("parent_id") == node_id).select(F.col("node_id").alias("child_id"), F.col("label").alias("child"), "parent_id")
    return kids.join(F.broadcast(parent), "parent_id", "inner").select("child_id", "child", "parent_id", "parent")


def paths_up(edges: DataFrame, root_id: str) -> DataFrame:
    """Nodes two levels under ``root_id`` with their parent and grandparent."""
    c = edges.filter(F.col("node_id") == root_id).select(F.col("node_id").alias("c_id"), F.col("label").alias("c_label"))
    b = edges.filter(F.col("parent_id") == root_id).select(
        F.col("node_id").alias("b_id"), F.col("label").alias("b_label"), F.col("parent_id").alias("c_id")
    )
    a = edges.select(F.col("node_id").alias("a_id"), F.col("label").alias("a_label"), F.col("parent_id").alias("b_id"))
    j = a.join(b.join(F.broadcast(c), "c_id"), "b_id")
    return j.select(
        F.col("a_id").alias("product_id"), F.col("a_label").alias("product"),
        F.col("b_id").alias("parent_id"), F.col("b_label").alias("parent"),
        F.col("c_id").alias("parent_parent_id"), F.col("c_label").alias("parent_parent"),
    )


def paths_down(edges: DataFrame, root_id: str) -> DataFrame:
    """The same leaf paths laid out root first, for drill-down."""
    up = paths_up(edges, root_id)
    return up.select(
        F.col("parent_parent_id").alias("parentest_id"), F.col("parent_parent").alias("parentest"),
        "parent_id", "parent", "product_id", "product",
    )


def level_member_counts(nodes: DataFrame, hierarchy: str) -> DataFrame:
    return nodes.groupBy("level").agg(F.count(F.lit(1)).alias("members")).select(
        F.lit(hierarchy).alias("hierarchy"), F.col("level").cast("int"), "members"
    )


def approx_level_member_counts(lines: DataFrame, specs: tuple[TreeSpec, ...] = (GEOGRAPHY, PRODUCT), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct label paths per level, in one scan of the lines."""
    aggs, keys = [], []
    for spec in specs:
        d = spec.depth
        for level in range(d):
            cols = list(spec.path[: d - level])
            ok = F.lit(True)
            for c in cols:
                ok = ok & F.col(c).isNotNull()
            alias = f"{spec.name}_{level}"
            aggs.append(F.approx_count_distinct(F.when(ok, F.struct(*cols)), rsd).alias(alias))
            keys.append((spec.name, level, alias))
    row = lines.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(h).alias("hierarchy"), F.lit(lv).alias("level"), F.col(a).alias("members")) for h, lv, a in keys])
    )
    out = row.select(stacked.alias("r")).select(
        "r.hierarchy", F.col("r.level").cast("int").alias("level"), F.col("r.members").cast("long").alias("members")
    )
    return out.filter(F.col("members") > 0)


def sales_rollup(leaf_sums: DataFrame, grain: DataFrame, nodes: DataFrame, measures: list[str]) -> DataFrame:
    """Roll per-leaf sums up to every node through the bridge table.

    ``leaf_sums`` has (leaf_id, measures...) already reduced per leaf, so the
    bridge join sees one row per (leaf, ancestor) instead of one per line.
    """
    own = leaf_sums.withColumnRenamed("leaf_id", "node_id")
    up = leaf_sums.join(grain.select(F.col("lowest_node").alias("leaf_id"), F.col("top_most").alias("node_id")), "leaf_id").drop("leaf_id")
    total = own.unionByName(up).groupBy("node_id").agg(*[F.sum(m).alias(m) for m in measures])
    labels = nodes.select("node_id", "label", F.col("level").cast("int"))
    return total.join(labels, "node_id", "inner")


# Equivalent DuckDB SQL over a view ``order_lines``, generated from the tree
# configurations above.
AS_OF_SQL = "TIMESTAMPTZ '2017-06-01 00:00:00+00'"


def _nodes_sql(spec: TreeSpec) -> str:
    d = spec.depth
    cols = ", ".join(spec.path)
    parts = []
    for level in range(d):
        keep = spec.path[: d - level]
        cond = " AND ".join(f"{c} IS NOT NULL" for c in keep)
        parts.append(f"SELECT {level} AS level, [{', '.join(keep)}] AS path, min(f) AS f FROM p WHERE {cond} GROUP BY 2")
    prefix = "CASE level " + " ".join(f"WHEN {i} THEN '{p}-'" for i, p in enumerate(spec.prefixes)) + " END"
    order = "f" if spec.order == "row_id" else "f, path[-1], path"
    return (
        f"WITH p AS (SELECT {cols}, min({spec.order}) AS f FROM order_lines GROUP BY ALL),\n"
        f"n AS (\n  " + "\n  UNION ALL ".join(parts) + ")\n"
        f"SELECT {prefix} || row_number() OVER (PARTITION BY level ORDER BY {order}) AS node_id,\n"
        f"       path[-1] AS label, level, path FROM n"
    )


def _edges_sql(spec: TreeSpec) -> str:
    return (
        f"WITH nodes AS ({_nodes_sql(spec)})\n"
        "SELECT c.node_id, c.label, c.level, c.path, p.node_id AS parent_id FROM nodes c\n"
        "LEFT JOIN nodes p ON p.level = c.level + 1 AND len(c.path) > 1 AND p.path = c.path[1:len(c.path) - 1]"
    )


def _grain_sql(spec: TreeSpec) -> str:
    return (
        f"WITH RECURSIVE e AS ({_edges_sql(spec)}),\n"
        "g AS (SELECT node_id AS lowest_node, parent_id AS top_most, 1 AS level FROM e\n"
        "      WHERE level = 0 AND parent_id IS NOT NULL\n"
        "      UNION SELECT g.lowest_node, e.parent_id, g.level + 1 FROM g JOIN e ON e.node_id = g.top_most\n"
        "      WHERE e.parent_id IS NOT NULL)\n"
        "SELECT DISTINCT lowest_node, top_most, CAST(level AS INTEGER) AS level FROM g"
    )


GEO_NODES_SQL = f"SELECT node_id AS address_id, label AS address, level FROM ({_nodes_sql(GEOGRAPHY)})"
GEO_HIERARCHY_SQL = (
    f"SELECT node_id AS address_id, label AS address, parent_id, 'Y' AS active, {AS_OF_SQL} AS last_update_date,"
    f" 'C' AS action, level FROM ({_edges_sql(GEOGRAPHY)})"
)
PRODUCT_NODES_SQL = (
    f"SELECT node_id AS product_id, label AS product, level, 'Y' AS active, {AS_OF_SQL} AS last_update_date,"
    f" 'C' AS action FROM ({_nodes_sql(PRODUCT)})"
)
PRODUCT_HIERARCHY_SQL = (
    f"SELECT node_id AS product_id, label AS product, parent_id, 'Y' AS active, {AS_OF_SQL} AS last_update_date,"
    f" 'C' AS action, level FROM ({_edges_sql(PRODUCT)})"
)
GEO_GRAIN_SQL = _grain_sql(GEOGRAPHY)
PRODUCT_GRAIN_SQL = _grain_sql(PRODUCT)
HIERARCHY_LEVEL_SQL = f"SELECT node_id, parent_id, level FROM ({_edges_sql(GEOGRAPHY)}) WHERE level = 1"
HIERARCHY_CHILDREN_SQL = (
    f"WITH e AS ({_edges_sql(PRODUCT)})\n"
    "SELECT c.node_id AS child_id, c.label AS child, p.node_id AS parent_id, p.label AS parent\n"
    "FROM e c JOIN e p ON c.parent_id = p.node_id WHERE p.node_id = 'C-1'"
)
HIERARCHY_PATHS_UP_SQL = (
    f"WITH e AS ({_edges_sql(PRODUCT)})\n"
    "SELECT a.node_id AS product_id, a.label AS product, b.node_id AS parent_id, b.label AS parent,\n"
    "       c.node_id AS parent_parent_id, c.label AS parent_parent\n"
    "FROM e a JOIN e b ON a.parent_id = b.node_id JOIN e c ON b.parent_id = c.node_id WHERE c.node_id = 'C-1'"
)
HIERARCHY_PATHS_DOWN_SQL = (
    "SELECT parent_parent_id AS parentest_id, parent_parent AS parentest, parent_id, parent, product_id, product\n"
    f"FROM ({HIERARCHY_PATHS_UP_SQL})"
)
LEVEL_MEMBER_COUNTS_SQL = (
    f"SELECT 'geography' AS hierarchy, level, count(*) AS members FROM ({_nodes_sql(GEOGRAPHY)}) GROUP BY level\n"
    f"UNION ALL SELECT 'product', level, count(*) FROM ({_nodes_sql(PRODUCT)}) GROUP BY level"
)
