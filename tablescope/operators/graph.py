"""Distances and descendants along parent links.

The shortest distance from every node to a root is searched for breadth-first,
as nodes may have several parents. Where each has one, all chains are followed
together in steps that double in length, so a long chain takes few rounds.

The breadth-first search runs level by level as DataFrame joins: the nodes
found at level ``d`` are joined with the links that point at them to give the
nodes of level ``d + 1``. Each level is written as one partition of a table on
shared storage, which cuts the lineage (a lost executor recomputes one level,
not the whole search) and leaves plans with one scan of that table at any
depth. The driver only reads each level's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def links_of(df: DataFrame, child: str, parent: str) -> DataFrame:
    """Distinct ``(child, parent)`` pairs with a parent that is set and differs from the child."""
    c, p = F.col(child), F.col(parent)
    return df.select(c.alias("child"), p.alias("parent")).where(p.isNotNull() & (p != c)).distinct()


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at the new folder ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def distance_to_root(links: DataFrame, nodes: DataFrame, work_dir: str) -> DataFrame:
    """For every node, the fewest links to any root and the smallest such root.

    ``links`` has ``(child, parent)``; ``nodes`` has ``id`` and must hold every
    id that occurs in the links. A root is a node without a link of its own.
    Returns ``(id, depth, root)`` for the nodes that reach a root; nodes that
    only reach cycles are absent.

    Every level is written as a partition of one table under ``work_dir`` (a new folder on
    shared storage) and read back: that cuts the lineage, so a lost executor
    recomputes one level, and the result is backed by that table. Children
    reached at a level are new unless placed at an earlier level other than
    the roots (a root is never a child), so only those levels are excluded.
    The driver reads each level's row count. Adaptive execution picks each join
    from measured sizes and splits a parent with very many children.
    """
    links = _written(links, f"{work_dir}/links")
    with_link = links.select(F.col("child").alias("id")).distinct()
    roots = nodes.join(with_link, "id", "left_anti").select("id", F.col("id").alias("root"))
    levels = f"{work_dir}/levels"
    columns = StructType([*roots.schema, StructField("depth", IntegerType())])

    def placed() -> DataFrame:
        return links.sparkSession.read.schema(columns).parquet(levels)

    depth = 0
    frontier = _written(roots, f"{levels}/depth=0")
    while frontier.count():
        parents = frontier.withColumnRenamed("id", "parent")
        step = links.join(parents, "parent").groupBy(F.col("child").alias("id")).agg(F.min("root").alias("root"))
        if depth:
            step = step.join(placed().where("depth > 0").select("id"), "id", "left_anti")
        depth += 1
        frontier = _written(step, f"{levels}/depth={depth}")
    return placed().select("id", "depth", "root")


def chain_depth(
    df: DataFrame, work_dir: str, id_col: str = "patient_id", parent_col: str = "infected_by"
) -> DataFrame:
    """Per distinct id: ``(id_col, depth, root)``, both NULL when only cycles are reachable.

    Ids compare as exact text; a parent absent from ``id_col`` is a root.
    ``work_dir`` is a new folder on shared storage for the search levels.
    """
    links = links_of(df, id_col, parent_col)
    ids = df.select(F.col(id_col).alias("id")).distinct()
    nodes = ids.unionByName(links.select(F.col("parent").alias("id"))).distinct()
    found = distance_to_root(links, nodes, work_dir)
    return ids.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.col("depth").cast("int").alias("depth"), "root"
    )


def _doubled(links: DataFrame, work_dir: str) -> tuple[DataFrame, bool]:
    """Follow each node's one link in steps of 1, 2, 4, ... until every chain has ended or only runs in circles.

    ``links`` has ``(id, parent)``, ``parent`` NULL at a chain's end; every parent is an id. Returns ``(id, top, depth,
    size, height)`` and whether there are circles: the last node reached and the links to it, how many nodes reach
    ``id``, itself included, and from how far at most. With circles, ``top`` is on one for all that lead there, and
    the other columns mean nothing.
    """
    start = links.select(
        "id", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("depth"),
        F.lit(1).cast("long").alias("size"), F.lit(0).cast("long").alias("height"),
    )
    state, step, reached = _written(start, f"{work_dir}/step=0"), 1, None
    while True:
        full = state.where(F.col("depth") == step)
        count = full.select("top").distinct().count()
        if count in (0, reached):
            return state, count > 0
        gained = full.groupBy(F.col("top").alias("id")).agg(F.sum("size").alias("more"), F.max("height").alias("above"))
        onward = state.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("further"))
        joined = state.join(onward, "top").join(gained, "id", "left").select(
            "id", F.col("next").alias("top"), (F.col("depth") + F.col("further")).alias("depth"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
            F.greatest("height", F.col("above") + step).alias("height"),
        )
        state, step, reached = _written(joined, f"{work_dir}/step={step}"), 2 * step, count


def descendants(df: DataFrame, work_dir: str, id_col: str = "patient_id", parent_col: str = "infected_by") -> DataFrame:
    """Per distinct id: ``(id_col, n_direct, n_total, generations)``, the nodes below it and the links to the farthest.

    A node's parent is its smallest ``parent_col`` other than NULL and itself. Where links run in a circle, all nodes
    on it are below each other, each counted once and never below itself. ``work_dir`` is a new folder on shared storage.
    """
    node, parent = F.col(id_col), F.col(parent_col)
    own = df.select(node.alias("id"), parent.alias("parent")).groupBy("id").agg(F.min(F.when(F.col("parent") != F.col("id"), F.col("parent"))).alias("parent"))
    own = _written(own, f"{work_dir}/parents")
    outside = own.select(F.col("parent").alias("id")).where("id IS NOT NULL").distinct().join(own, "id", "left_anti")
    links = own.union(outside.select("id", F.lit(None).cast("string")))
    found, circles = _doubled(links, f"{work_dir}/chains")
    total, generations = F.col("size") - 1, F.col("height")
    if circles:
        # Nodes on a circle become ends of their chains; each circle is then unrolled from its smallest node.
        on_circle = _on_circles(links, found, f"{work_dir}/circles")
        cut = links.join(on_circle.select("id", F.lit(True).alias("circle")), "id", "left").select(
            "id", F.when(F.col("circle").isNull(), F.col("parent")).alias("parent")
        )
        found, _ = _doubled(cut, f"{work_dir}/trees")
        first = on_circle.withColumn("parent", F.when(F.col("id") != F.col("circle"), F.col("parent")))
        places, _ = _doubled(first.select("id", "parent"), f"{work_dir}/places")
        around = Window.partitionBy("top").orderBy(F.desc("depth"))
        members = places.select("id", "top", "depth").join(found.select("id", "size", "height"), "id")
        # Reaching a node takes the difference in depth from those before it, and once around from those after it.
        before = F.max(F.col("height") + F.col("depth")).over(around.rowsBetween(Window.unboundedPreceding, 0))
        behind = F.max(F.col("height") + F.col("depth")).over(around.rowsBetween(1, Window.unboundedFollowing))
        length = F.count(F.lit(1)).over(Window.partitionBy("top"))
        whole = members.select(
            "id", F.sum("size").over(Window.partitionBy("top")).alias("circle_size"),
            (F.greatest(before, behind + length) - F.col("depth")).alias("circle_height"),
        )
        found = found.join(whole, "id", "left")
        total, generations = F.coalesce("circle_size", "size") - 1, F.coalesce("circle_height", "height")
    direct = own.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return own.select("id").join(found, "id").join(direct, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_direct"), total.alias("n_total"), generations.cast("int").alias("generations")
    )


def _on_circles(links: DataFrame, found: DataFrame, work_dir: str) -> DataFrame:
    """``(id, parent, circle)`` of the nodes on circles, ``circle`` being the smallest id on it.

    ``found`` holds the last steps of ``_doubled``; those that never end stop on a circle, at each of its nodes.
    """
    longest = found.agg(F.max("depth")).scalar()
    nodes = found.where(F.col("depth") == longest).select(F.col("top").alias("id")).distinct()
    circle = _written(links.join(nodes, "id").select("id", "parent"), f"{work_dir}/links")
    # The smallest id among the next 1, 2, 4, ... nodes; once that changes nowhere, it is the whole circle's.
    state, step, changed = circle.select("id", F.col("parent").alias("to"), F.col("id").alias("circle")), 1, True
    while changed:
        onward = state.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("circle").alias("other"))
        joined = state.join(onward, "to").select(
            "id", F.col("next").alias("to"), F.least("circle", "other").alias("circle"), (F.col("other") < F.col("circle")).alias("changed")
        )
        joined = _written(joined, f"{work_dir}/step={step}")
        changed = not joined.where("changed").isEmpty()
        state, step = joined.drop("changed"), 2 * step
    return circle.join(state.select("id", "circle"), "id")
