"""Which applications, events, metrics and baselines are exported.

Export rules are a small ordered table.  A source (controller, application)
takes the explicit rule naming it (ignoring case, on its controller or on
any controller), else the lowest-ordinal regex rule matching the whole name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_spark import schemas
from telemetry_spark.functions.paths import path_matches
from telemetry_spark.functions.text import upper_list
from telemetry_spark.operators.joins import checked_broadcast
from telemetry_spark.sources.payloads import decode_listings

DEFAULT_SEVERITIES = ("INFO", "WARN", "ERROR")


def full_match(text: Column, pattern: Column) -> Column:
    """Case-sensitive match of the whole text against a Java regular expression."""
    return F.regexp_like(text, F.concat(F.lit("^(?:"), pattern, F.lit(r")\z")))


def rule_columns(rules: DataFrame) -> DataFrame:
    return rules.select(*[F.col(c).alias(f"rule_{c}") for c in rules.columns])


def assign_rules(sources: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the governing rule (``rule_*`` columns) to each distinct source.

    Sources without a rule are dropped.  Explicit rules are joined by name, so
    there may be any number of them; only the regex rules, which have no key,
    are matched against each source.
    """
    keys = sources.columns
    r = rule_columns(rules)
    applies = F.col("rule_controller").isNull() | (F.col("rule_controller") == F.col("controller"))
    explicit = sources.join(r.where(~F.col("rule_is_regex")),
                            applies & (F.lower(F.col("rule_name")) == F.lower(F.col("application"))), "inner")
    regex = sources.join(checked_broadcast(r.where(F.col("rule_is_regex"))),
                         applies & full_match(F.col("application"), F.col("rule_name")), "inner")
    matched = explicit.unionByName(regex)
    rcols = [c for c in r.columns]
    best = (matched.groupBy(*keys)
            .agg(F.min_by(F.struct(*rcols), F.struct("rule_is_regex", "rule_ordinal")).alias("_rule")))
    return best.select(*keys, *[F.col("_rule")[c].alias(c) for c in rcols])


def governed(df: DataFrame, rules: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose (controller, application) has a rule, with the rule attached.

    Pass ``sources`` (e.g. the raw capture table) when ``df`` is derived from
    decoded bodies: listing the sources from ``df`` itself would decode the
    bodies a second time.
    """
    listed = (sources if sources is not None else df).select("controller", "application").distinct()
    return df.join(checked_broadcast(assign_rules(listed, rules)), on=["controller", "application"], how="inner")


def metric_pattern_filter() -> Column:
    """A series passes its rule unless the rule lists patterns and does not take all metrics."""
    listed = F.col("rule_metric_patterns").isNotNull() & ~F.col("rule_all_metrics")
    hit = F.exists(F.col("rule_metric_patterns"), lambda pat: path_matches(F.col("metricpath"), pat))
    return ~listed | F.coalesce(hit, F.lit(False))


def event_rule_filter() -> Column:
    """Type in (include or all) minus exclude, severity in the rule's list (default INFO, WARN, ERROR).

    Membership in the event catalog is checked separately by a semi-join.
    """
    inc, exc = upper_list(F.col("rule_include_events")), upper_list(F.col("rule_exclude_events"))
    sev = F.coalesce(upper_list(F.col("rule_severities")), F.array(*[F.lit(s) for s in DEFAULT_SEVERITIES]))
    type_ok = (inc.isNull() | F.array_contains(inc, F.col("type"))) & \
              (exc.isNull() | ~F.array_contains(exc, F.col("type")))
    return F.coalesce(type_ok & F.array_contains(sev, F.col("severity")), F.lit(False))


def in_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep events whose type is a known catalog type (exact match)."""
    cat = checked_broadcast(catalog.select(F.col("event_type").alias("type")).distinct())
    return events.join(cat, on="type", how="left_semi")


def filter_events(events: DataFrame, catalog: DataFrame, include: str | None, exclude: str | None,
                  severities: str | None) -> DataFrame:
    """Keep events whose type is in (catalog ∩ include) − exclude and whose severity is listed.

    Lists are comma separated; items are trimmed and upper-cased.  A blank
    include list means the whole catalog, a blank severity list INFO, WARN, ERROR.
    """
    params = (events.withColumn("rule_include_events", F.lit(include).cast("string"))
              .withColumn("rule_exclude_events", F.lit(exclude).cast("string"))
              .withColumn("rule_severities", F.lit(severities).cast("string")))
    kept = params.where(event_rule_filter()).drop("rule_include_events", "rule_exclude_events",
                                                  "rule_severities")
    return in_catalog(kept, catalog)


def listed_applications(listings: DataFrame) -> DataFrame:
    """Active applications per controller from the listing snapshots, with their ids.

    Categories are unionised in listing order (IoT applications are not
    exported), snapshots by ``listed_at`` then ``snapshot_id``; for a name
    listed more than once, the last active listing's id wins.
    """
    parsed = decode_listings(listings)
    lst = F.col("listing")
    parts = []
    for cat in schemas.LISTING_ORDER:
        c = lst[cat]
        parts.append(F.array(c) if cat in schemas.LISTING_SINGLE
                     else F.coalesce(c, F.array().cast("array<" + schemas.APP.simpleString() + ">")))
    exploded = parsed.select("controller", "listed_at", "snapshot_id",
                             F.posexplode(F.concat(*parts)).alias("pos", "app"))
    active = exploded.where(F.col("app").isNotNull() & F.coalesce(F.col("app")["active"], F.lit(False)))
    order = F.struct("listed_at", "snapshot_id", "pos")
    return (active.groupBy("controller", F.col("app")["name"].alias("name"))
            .agg(F.max_by(F.coalesce(F.col("app")["id"], F.lit(0).cast("long")), order).alias("id")))


def resolve_applications(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Which applications are exported, and under which rule.

    Explicit rules bound to a controller always yield their application as
    written.  Other listed names not covered by one of them (ignoring case)
    take the lowest-ordinal applicable regex rule matching the whole name.
    """
    explicit = (rules.where(~F.col("is_regex") & F.col("controller").isNotNull())
                .select("controller", F.col("name").alias("application"),
                        F.col("ordinal").alias("rule_ordinal"), F.col("is_regex")))
    explicit = (explicit.groupBy("controller", "application")
                .agg(F.min("rule_ordinal").alias("rule_ordinal"), F.first("is_regex").alias("is_regex")))
    listed = (listed_applications(listings).where(F.col("name") != "")
              .select("controller", F.col("name").alias("application")))
    covered = explicit.select("controller", F.lower("application").alias("_lower"))
    uncovered = (listed.withColumn("_lower", F.lower("application"))
                 .join(checked_broadcast(covered), on=["controller", "_lower"], how="left_anti")
                 .drop("_lower"))
    regex_rules = rules.where(F.col("is_regex"))
    by_regex = assign_rules(uncovered, regex_rules).select(
        "controller", "application", F.col("rule_ordinal"), F.col("rule_is_regex").alias("is_regex"))
    return explicit.unionByName(by_regex)


def attach_application_ids(sources: DataFrame, listings: DataFrame) -> DataFrame:
    """Exact-name application id from the controller's listing, or -1."""
    ids = listed_applications(listings).select("controller", F.col("name").alias("application"), "id")
    return (sources.join(ids, on=["controller", "application"], how="left")
            .withColumn("application_id", F.coalesce(F.col("id"), F.lit(-1).cast("long"))).drop("id"))


def select_baselines(defs: DataFrame, mode: str = "default", name: str | None = None) -> DataFrame:
    """Baseline definitions to export per application.

    ``default``: the default-flagged definition of highest ordinal (the last
    flagged wins); ``all``: every definition; ``named``: the lowest-ordinal
    definition whose name equals ``name`` exactly.
    """
    keys = ("controller", "application")
    rest = [c for c in defs.columns if c not in keys]
    if mode == "all":
        return defs
    if mode == "default":
        pick, flt = F.max_by, F.col("default_baseline")
    elif mode == "named":
        pick, flt = F.min_by, F.col("name") == F.lit(name)
    else:
        raise ValueError(f"unknown baseline mode {mode!r}")
    chosen = defs.where(flt).groupBy(*keys).agg(pick(F.struct(*rest), F.col("ordinal")).alias("_d"))
    return chosen.select(*keys, *[F.col("_d")[c].alias(c) for c in rest])


def attach_baselines(series: DataFrame, selected: DataFrame) -> DataFrame:
    """Pair each metric series with its application's selected baselines."""
    b = selected.select("controller", "application", F.col("id").alias("baseline_id"),
                        F.col("name").alias("baseline"))
    return series.join(checked_broadcast(b), on=["controller", "application"], how="inner")
