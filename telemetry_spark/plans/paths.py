"""Metric hierarchy jobs: leaf paths, the path graph, compressed fetch patterns, path selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.operators import paths as PA
from telemetry_spark.operators.flatten import drop_missing_metrics, flatten_metrics
from telemetry_spark.plans.common import captures, table
from telemetry_spark.plans.sql_fragments import METRIC_OCCURRENCES
from telemetry_spark.sources import payloads as P

# Path patterns of the standard health, transaction and CPU metrics.
STANDARD_PATTERNS = ("Service Health|*", "Transactions|web|*|Average Response Time (ms)",
                     "Infrastructure|web|Nodes|*|CPU|Busy %")


def leaf_paths(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return PA.walk_metric_tree(table(spark, data_dir, "metric_tree"), prefix)


def walk_metric_tree(spark: SparkSession, data_dir: str, prefix: str = "Transactions|web") -> DataFrame:
    """Full leaf paths of each application's metric tree under a prefix."""
    return leaf_paths(spark, data_dir, prefix).select("node_id", "controller", "application", "path", "depth")


def path_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric path graph of each application."""
    return PA.path_graph(leaf_paths(spark, data_dir))


def compress_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wildcard patterns reducing each application's path catalog, without covering leftovers."""
    return PA.compress_paths(leaf_paths(spark, data_dir), cover=False)


def metric_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric path of each application, reduced to wildcard patterns that still fetch them all."""
    paths = leaf_paths(spark, data_dir)
    first = paths.groupBy("controller", "application", "path").agg(F.min("ordinal").alias("ordinal"))
    patterns = PA.compress_paths(first, cover=True)
    return patterns.select("controller", "application", "pattern",
                           F.col("pattern").contains("*").alias("is_wildcard"))


def match_metric_paths(spark: SparkSession, data_dir: str,
                       patterns: tuple[str, ...] = STANDARD_PATTERNS) -> DataFrame:
    """Captured series whose path matches any of the patterns, with the number of matching patterns."""
    series = P.decode_metric_series(captures(spark, data_dir, "metric_payloads"))
    distinct = (series.where(F.col("metricpath").isNotNull())
                .select("controller", "application", "metricid", "metricpath").distinct())
    pats = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    hits = PA.match_paths(distinct, pats, path_col="metricpath")
    return (hits.groupBy("controller", "application", "metricid", "metricpath")
            .agg(F.count(F.lit(1)).cast("int").alias("pattern_count")))


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths that only one side has: the application's metric tree, or the metrics exported so far."""
    key = ["controller", "application", "metricpath"]
    tree = leaf_paths(spark, data_dir).select("controller", "application", F.col("path").alias("metricpath")).distinct()
    series = drop_missing_metrics(P.decode_metric_series(captures(spark, data_dir, "metric_payloads")))
    series = series.where(F.col("metricpath").isNotNull() & (F.size("points") > 0))
    unlisted = flatten_metrics(series.join(tree, key, "left_anti")).groupBy(*key).agg(
        F.count_distinct("metricid", "starttimeinmillis").alias("points"), F.max("starttimeinmillis").alias("last_start"))
    missing = tree.join(series.select(*key).distinct(), key, "left_anti").select(
        *key, F.lit("never_exported").alias("status"), F.lit(0).cast("long").alias("points"),
        F.lit(None).cast("long").alias("last_start"))
    return missing.unionByName(unlisted.withColumn("status", F.lit("not_in_tree")))


# DuckDB statements restating some of these jobs over the raw tables.
LEAF_PATHS = """
walk AS (
  SELECT * FROM (
    WITH RECURSIVE t(node_id, controller, application, node_type, ordinal, segs) AS (
      SELECT node_id, controller, application, node_type, ordinal, [name] FROM metric_tree WHERE parent_id IS NULL
      UNION ALL
      SELECT c.node_id, t.controller, t.application, c.node_type, c.ordinal, list_append(t.segs, c.name)
      FROM t JOIN metric_tree c ON c.parent_id = t.node_id)
    SELECT * FROM t)),
leaves AS (SELECT node_id, controller, application, array_to_string(segs, '|') AS path,
                  CAST(len(segs) AS INTEGER) AS depth, ordinal, segs FROM walk WHERE node_type = 'leaf')"""

METRIC_COVERAGE_SQL = f"""WITH {LEAF_PATHS}, {METRIC_OCCURRENCES},
tree AS (SELECT DISTINCT controller, application, path AS metricpath FROM leaves),
exported AS (SELECT controller, application, metricpath, count(DISTINCT (metricid, starttimeinmillis)) AS points,
                    max(starttimeinmillis) AS last_start FROM m_flat WHERE metricpath IS NOT NULL GROUP BY ALL)
SELECT controller, application, metricpath, 'never_exported' AS status, 0 AS points, NULL::BIGINT AS last_start
FROM tree ANTI JOIN exported USING (controller, application, metricpath)
UNION ALL
SELECT controller, application, metricpath, 'not_in_tree', points, last_start
FROM exported ANTI JOIN tree USING (controller, application, metricpath)"""

WALK_METRIC_TREE_SQL = f"""WITH {LEAF_PATHS}
SELECT node_id, controller, application, path, depth FROM leaves
WHERE len(segs) >= 2 AND segs[1] = 'Transactions' AND segs[2] = 'web'"""

PATH_GRAPH_SQL = f"""WITH {LEAF_PATHS},
v AS (SELECT controller, application, path, ordinal, len(segs) AS n, unnest(segs) AS segment,
             CAST(generate_subscripts(segs, 1) - 1 AS INTEGER) AS position FROM leaves)
SELECT controller, application, position, segment, count(*) FILTER (WHERE position > 0) AS incoming,
       count(*) FILTER (WHERE position < n - 1) AS outgoing, arg_min(path, (ordinal, path)) AS first_path,
       bool_or(position = n - 1) AS ends_here
FROM v GROUP BY ALL"""

COMPRESS_PATHS_SQL = f"""WITH {LEAF_PATHS},
v AS (SELECT controller, application, path, ordinal, len(segs) AS n, unnest(segs) AS segment,
             CAST(generate_subscripts(segs, 1) - 1 AS INTEGER) AS position FROM leaves),
g AS (SELECT controller, application, position, segment, arg_min(path, (ordinal, path)) AS first_path,
             bool_or(position = n - 1) AS ends_here FROM v GROUP BY ALL)
SELECT DISTINCT controller, application,
       array_to_string(list_transform(string_split(first_path, '|'),
                                      lambda s, i: CASE WHEN i - 1 = position THEN '*' ELSE s END), '|') AS pattern
FROM g WHERE position > 0 AND segment <> '*' AND NOT ends_here"""

MATCH_METRIC_PATHS_SQL = """
WITH s AS (
  SELECT DISTINCT p.controller, p.application, coalesce(x.metricId, 0) AS metricid, x.metricPath AS metricpath
  FROM (SELECT controller, application,
               unnest(from_json(body, '[{"metricId":"BIGINT","metricPath":"VARCHAR"}]')) AS x
        FROM metric_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY') p
  WHERE x IS NOT NULL AND x.metricPath IS NOT NULL),
pats AS (SELECT unnest(['Service Health|*', 'Transactions|web|*|Average Response Time (ms)',
                        'Infrastructure|web|Nodes|*|CPU|Busy %']) AS pattern),
m AS (SELECT s.*, pattern FROM s, pats
      WHERE len(string_split(metricpath, '|')) = len(string_split(pattern, '|'))
        AND list_bool_and(list_transform(list_zip(string_split(metricpath, '|'), string_split(pattern, '|')),
                                         lambda z: z[2] = '*' OR z[1] = z[2])))
SELECT controller, application, metricid, metricpath, CAST(count(*) AS INTEGER) AS pattern_count FROM m GROUP BY ALL"""

METRIC_DISCOVERY_SQL = f"""WITH {LEAF_PATHS},
dp AS (SELECT controller, application, path, min(ordinal) AS ordinal, any_value(segs) AS segs FROM leaves GROUP BY ALL),
v AS (SELECT controller, application, path, ordinal, len(segs) AS n, unnest(segs) AS segment,
             CAST(generate_subscripts(segs, 1) - 1 AS INTEGER) AS position FROM dp),
g AS (SELECT controller, application, position, segment, arg_min(path, (ordinal, path)) AS first_path,
             bool_or(position = n - 1) AS ends_here FROM v GROUP BY ALL),
pat AS (SELECT DISTINCT controller, application,
               array_to_string(list_transform(string_split(first_path, '|'),
                                              lambda s, i: CASE WHEN i - 1 = position THEN '*' ELSE s END), '|') AS pattern
        FROM g WHERE position > 0 AND segment <> '*' AND NOT ends_here),
unc AS (SELECT controller, application, path AS pattern FROM dp
        WHERE NOT EXISTS (SELECT 1 FROM pat WHERE pat.controller = dp.controller AND pat.application = dp.application
                          AND len(string_split(pat.pattern, '|')) = len(string_split(dp.path, '|'))
                          AND list_bool_and(list_transform(list_zip(string_split(dp.path, '|'),
                                                                    string_split(pat.pattern, '|')),
                                                           lambda z: z[2] = '*' OR z[1] = z[2]))))
SELECT DISTINCT controller, application, pattern, contains(pattern, '*') AS is_wildcard
FROM (SELECT * FROM pat UNION ALL SELECT * FROM unc)"""
