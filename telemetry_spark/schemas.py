"""Schemas of the captured payloads and of the exported tables.

Payload bodies are JSON text; these schemas drive ``from_json``.  Field names
follow the remote service's JSON; exported table columns are lower-case.
"""

from pyspark.sql import types as T

L, S, B, D, I = T.LongType(), T.StringType(), T.BooleanType(), T.DoubleType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One metric data point as the service sends it.
POINT = _struct(("startTimeInMillis", L), ("occurrences", L), ("current", L), ("min", L),
                ("max", L), ("count", L), ("sum", L), ("value", L), ("useRange", B),
                ("standardDeviation", D))

METRIC_SERIES = _struct(("metricId", L), ("metricName", S), ("metricPath", S),
                        ("frequency", S), ("metricValues", T.ArrayType(POINT)))
METRIC_BODY = T.ArrayType(METRIC_SERIES)

TIMESLICE = _struct(("startTime", L), ("metricValue", POINT))
BASELINE_SERIES = _struct(("metricId", L), ("metricName", S), ("frequency", S),
                          ("granularityMinutes", I), ("dataTimeslices", T.ArrayType(TIMESLICE)))
BASELINE_BODY = T.ArrayType(BASELINE_SERIES)

ENTITY = _struct(("entityId", L), ("entityType", S), ("name", S))
EVENT = _struct(("id", L), ("eventTime", L), ("type", S), ("subType", S), ("severity", S),
                ("summary", S), ("triggeredEntity", ENTITY), ("affectedEntities", T.ArrayType(ENTITY)))
EVENT_BODY = T.ArrayType(EVENT)

FIELD = _struct(("label", S), ("field", S), ("type", S), ("aggregation", S))
SEARCH_RESULT = _struct(("schema", S), ("error", S), ("scrollid", S), ("moreData", B), ("total", L),
                        ("fields", T.ArrayType(FIELD)), ("results", T.ArrayType(T.ArrayType(S))))
SEARCH_BODY = T.ArrayType(SEARCH_RESULT)

APP = _struct(("name", S), ("id", L), ("active", B))
# Listing categories in the order the exporter unions them; IoT applications are not exported.
LISTING_SINGLE = ("analyticsApplication", "cloudMonitoringApplication", "dbMonApplication", "simApplication")
LISTING_MULTI = ("apiMonitoringApplications", "apmApplications", "eumWebApplications",
                 "mobileAppContainers", "iotApplications")
LISTING_ORDER = ("analyticsApplication", "apiMonitoringApplications", "apmApplications",
                 "cloudMonitoringApplication", "dbMonApplication", "eumWebApplications",
                 "mobileAppContainers", "simApplication")
LISTING = T.StructType([T.StructField(n, APP if n in LISTING_SINGLE else T.ArrayType(APP), True)
                        for n in LISTING_ORDER + ("iotApplications",)])

TIER = _struct(("id", L), ("name", S), ("type", S), ("agentType", S), ("numberOfNodes", I))
NODE = _struct(("id", L), ("name", S), ("type", S), ("tierId", L), ("tierName", S), ("machineId", L),
               ("machineName", S), ("machineOSType", S), ("machineAgentPresent", B),
               ("machineAgentVersion", S), ("appAgentPresent", B), ("appAgentVersion", S),
               ("agentType", S))

# Exported table layouts, in insert order.
METRIC_COLUMNS = ("controller", "application", "metricname", "metricpath", "frequency", "metricid",
                  "userange", "starttimeinmillis", "occurrences", "currentvalue", "min", "max",
                  "count", "sum", "value", "standarddeviation", "starttimestamp")
BASELINE_COLUMNS = ("controller", "application", "metricname", "baseline", "frequency", "metricid",
                    "userange", "starttimeinmillis", "occurrences", "currentvalue", "min", "max",
                    "count", "sum", "value", "standarddeviation", "starttimestamp")
EVENT_COLUMNS = ("controller", "application", "id", "eventtime", "type", "subtype", "severity",
                 "summary", "triggeredentityid", "triggeredentityname", "triggeredentitytype",
                 "eventtimestamp")
CONTROL_COLUMNS = ("controller", "application", "datatype", "lastruntimestamp")

# String widths of the event table, in characters.
EVENT_WIDTHS = {"controller": 50, "application": 50, "type": 50, "subtype": 50, "severity": 20,
                "summary": 120, "triggeredentityname": 120, "triggeredentitytype": 120}
# String widths of the metric and baseline tables.
METRIC_WIDTHS = {"controller": 50, "application": 50, "metricname": 200, "metricpath": 200,
                 "frequency": 50, "baseline": 200}
# Event columns that may hold null; every other event column is NOT NULL.
EVENT_NULLABLE = ("subtype", "summary", "triggeredentityname")

# Data types recorded in the control table.
METRIC_DATA, EVENT_DATA, ANALYTICS_DATA = "MetricData", "EventData", "AnalyticsData"
ANALYTICS_APPLICATION = "AnalyticsSearches"
# Placeholder name the service returns for a metric that does not exist.
MISSING_METRIC_NAME = "METRIC DATA NOT FOUND"
