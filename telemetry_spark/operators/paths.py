"""Metric hierarchy: tree walks, the path graph, wildcard compression and matching.

A metric path is its segments joined by ``|``.  The metric browser lists a
tree of folders and leaves per application; leaf paths are what the service
can be asked for, and wildcard patterns (``*`` = one whole segment) ask for
many paths at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.functions.paths import WILDCARD, segments
from telemetry_spark.operators.joins import checked_broadcast


def walk_metric_tree(nodes: DataFrame, prefix: str | None = None) -> DataFrame:
    """Expand folders into full leaf paths: (node_id, controller, application, path, depth, ordinal).

    The walk descends one level per step with an equi-join of the frontier
    against the nodes on ``parent_id``, so each step is a distributed join
    and the number of steps is the tree depth.  The walk starts at the roots and every node has one parent,
    so it ends.  Each level is saved with a
    reliable checkpoint, which cuts the lineage and survives executor loss.  With ``prefix``, only leaves whose
    leading segments equal the prefix's segments are kept.
    """
    base = nodes.select("node_id", "controller", "application", "parent_id", "name", "node_type", "ordinal")
    children = base.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("_parent"), "node_id", "name", "node_type", "ordinal")
    frontier = base.where(F.col("parent_id").isNull()).select(
        "node_id", "controller", "application", "node_type", "ordinal",
        F.array("name").alias("segs"))
    leaves = []
    while True:
        leaves.append(frontier.where(F.col("node_type") == "leaf"))
        nxt = (frontier.select(F.col("node_id").alias("_parent"), "controller", "application", "segs")
               .join(children, on="_parent", how="inner")
               .select("node_id", "controller", "application", "node_type", "ordinal",
                       F.concat("segs", F.array("name")).alias("segs")))
        nxt = nxt.checkpoint()
        if nxt.isEmpty():
            break
        frontier = nxt
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    if prefix:
        want = prefix.split("|")
        head = F.slice("segs", 1, len(want))
        out = out.where((F.size("segs") >= len(want)) & (head == F.array(*[F.lit(s) for s in want])))
    return out.select("node_id", "controller", "application",
                      F.array_join("segs", "|").alias("path"), F.size("segs").alias("depth"), "ordinal")


def path_graph(paths: DataFrame, keys: tuple[str, ...] = ("controller", "application"),
               order: str = "ordinal") -> DataFrame:
    """Per (keys, position, segment): incoming and outgoing edge counts, the first path through it,
    and whether some path ends there.  Every path occurrence counts."""
    exploded = paths.select(*keys, "path", order, F.posexplode(segments(F.col("path"))).alias("position", "segment"),
                            F.size(segments(F.col("path"))).alias("_n"))
    return (exploded.groupBy(*keys, "position", "segment")
            .agg(F.count_if(F.col("position") > 0).alias("incoming"),
                 F.count_if(F.col("position") < F.col("_n") - 1).alias("outgoing"),
                 F.min_by("path", F.struct(order, "path")).alias("first_path"),
                 F.bool_or(F.col("position") == F.col("_n") - 1).alias("ends_here")))


def compress_paths(paths: DataFrame, keys: tuple[str, ...] = ("controller", "application"),
                   order: str = "ordinal", cover: bool = True, static: DataFrame | None = None) -> DataFrame:
    """Reduce path catalogs to wildcard patterns.

    A vertex (position, segment) qualifies if it is not a root, is not
    itself ``*``, and no path ends at it.  Each qualifying vertex emits the
    first path through it with that segment replaced by ``*``.  ``static``
    patterns are added as they are.  With ``cover``, paths that no pattern
    matches are added unchanged, so the result fetches every input path.
    """
    g = path_graph(paths, keys, order)
    q = g.where((F.col("position") > 0) & (F.col("segment") != WILDCARD) & ~F.col("ends_here"))
    starred = F.array_join(F.transform(segments(F.col("first_path")),
                                       lambda s, i: F.when(i == F.col("position"), F.lit(WILDCARD)).otherwise(s)),
                           "|")
    patterns = q.select(*keys, starred.alias("pattern"))
    if static is not None:
        patterns = patterns.unionByName(static.select(*keys, "pattern"))
    patterns = patterns.distinct()
    if cover:
        distinct_paths = paths.select(*keys, "path").distinct()
        matched = match_paths(distinct_paths, patterns, keys).select(*keys, "path").distinct()
        uncovered = distinct_paths.join(matched, on=[*keys, "path"], how="left_anti")
        patterns = patterns.unionByName(uncovered.select(*keys, F.col("path").alias("pattern"))).distinct()
    return patterns


def match_paths(paths: DataFrame, patterns: DataFrame, keys: tuple[str, ...] = (),
                path_col: str = "path") -> DataFrame:
    """Every (path row, pattern) pair where the pattern matches the path.

    Patterns are grouped by their shape (depth and wildcard positions).  Each
    path is joined only with the shapes of its own depth, masked at the
    shape's wildcard positions, and equi-joined with the patterns on the
    masked text.  No path is compared with every pattern, so catalogs of
    many patterns match in one hash join.
    """
    pat = patterns.select(*keys, "pattern", segments(F.col("pattern")).alias("_ps"))
    pat = pat.select(*keys, "pattern", F.size("_ps").alias("_depth"),
                     F.filter(F.sequence(F.lit(0), F.size("_ps") - 1),
                              lambda i: F.element_at("_ps", i + 1) == F.lit(WILDCARD)).alias("_stars"))
    shapes = pat.select(*keys, "_depth", "_stars").distinct()
    p = paths.withColumn("_segs", segments(F.col(path_col))).withColumn("_depth", F.size("_segs"))
    masked = (p.join(checked_broadcast(shapes), on=[*keys, "_depth"], how="inner")
              .withColumn("_masked", F.array_join(F.transform(
                  "_segs", lambda s, i: F.when(F.array_contains("_stars", i), F.lit(WILDCARD)).otherwise(s)),
                  "|")))
    pat_keyed = pat.select(*keys, "_depth", "_stars", F.col("pattern").alias("_masked"), "pattern")
    return masked.join(pat_keyed, on=[*keys, "_depth", "_stars", "_masked"], how="inner").drop(
        "_segs", "_depth", "_stars", "_masked")
