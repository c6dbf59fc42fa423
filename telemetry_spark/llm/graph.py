"""Connected components and gapless numbering, both as joins and grouped counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files.

    Costly Python results are computed once, iterative plans stay short, and
    a lost executor costs no recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_hot(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row for each value of ``key``.

    After an aggregation by the same key Spark would join without a shuffle,
    and then it can't split a value that very many rows share.  As the key is
    a struct here, both sides are shuffled for the join, and adaptive execution can.
    """
    keyed = groups.select(F.struct(key).alias("_key"), *(c for c in groups.columns if c != key))
    return rows.join(keyed, F.struct(key) == F.col("_key")).drop("_key")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b).

    ``component`` is the smallest node that can be reached.  Each round first
    links a node's larger neighbours to its smallest one, then its smaller
    neighbours (the large-star and small-star steps), which turns any
    component into a star in a number of rounds logarithmic in its size.
    Edges of a node to itself and repeated edges are allowed; no edges give no
    rows.  Edges stay distributed; only a count and a checksum reach the
    driver, to see whether a round changed anything.
    """
    def checksum(df):
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = checksum(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (join_hot(both, least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_hot(large, least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.a", "e.b")
        stars = saved(small.where(F.col("a") != F.col("b")).distinct())
        after = checksum(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def numbered(df: DataFrame, name: str, groups: list[str], order: list[str], cells: int = 1024,
             cell: Column | None = None) -> DataFrame:
    """Add ``name``: a number from 0 without gaps within each group.

    Rows of a group are dealt over ``cells`` cells by a hash of ``order``.
    Cells are counted, the counts (at most groups x cells rows) become
    offsets, and rows are ranked within their cell only, so no task holds a
    whole group.  ``cell`` replaces the hash where numbers should follow a
    column.  Rows equal in ``order`` share a cell and get separate numbers.
    """
    cell = F.pmod(F.xxhash64(*order), F.lit(cells)) if cell is None else cell
    dealt = df.withColumn("_cell", cell)
    keys = [*groups, "_cell"]
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return (ranked.join(F.broadcast(offsets), keys)
            .withColumn(name, F.col("_offset") + F.col("_rank")).drop("_cell", "_offset", "_rank"))
