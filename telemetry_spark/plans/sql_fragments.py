"""DuckDB statement fragments shared by the expected-result SQL of several jobs.

Each job's ``*_SQL`` statement restates, in plain SQL over the raw capture
tables, what the job must return; tests compare each job with its statement.
These fragments decode the JSON bodies the same way every statement needs.
"""

# Metric point occurrences: every point of every series except placeholders, with its fetch.
METRIC_OCCURRENCES = """
m_series AS (
  SELECT p.request_id, p.fetched_at, p.controller, p.application, p.window_start, p.window_end,
         unnest(j) AS s, generate_subscripts(j, 1) AS series_no
  FROM (SELECT *, from_json(body, '[{"metricId":"BIGINT","metricName":"VARCHAR","metricPath":"VARCHAR","frequency":"VARCHAR","metricValues":[{"startTimeInMillis":"BIGINT","occurrences":"BIGINT","current":"BIGINT","min":"BIGINT","max":"BIGINT","count":"BIGINT","sum":"BIGINT","value":"BIGINT","useRange":"BOOLEAN","standardDeviation":"DOUBLE"}]}]') AS j
        FROM metric_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY') p
), m_occ AS (
  SELECT request_id, fetched_at, controller, application, window_start, window_end, series_no,
         coalesce(s.metricId, 0) AS metricid, s.metricName AS metricname, s.metricPath AS metricpath,
         s.frequency AS frequency, unnest(s.metricValues) AS v, generate_subscripts(s.metricValues, 1) AS point_no
  FROM m_series WHERE s IS NOT NULL AND s.metricName IS DISTINCT FROM 'METRIC DATA NOT FOUND'
), m_flat AS (
  SELECT request_id, fetched_at, controller, application, window_start, window_end, series_no, point_no,
         metricname, metricpath, frequency, metricid,
         coalesce(v.useRange, false) AS userange, coalesce(v.startTimeInMillis, 0) AS starttimeinmillis,
         coalesce(v.occurrences, 0) AS occurrences, coalesce(v.current, 0) AS currentvalue,
         coalesce(v.min, 0) AS min, coalesce(v.max, 0) AS max, coalesce(v.count, 0) AS count,
         coalesce(v.sum, 0) AS sum, coalesce(v.value, 0) AS value,
         coalesce(v.standardDeviation, 0.0) AS standarddeviation
  FROM m_occ
), metric AS (
  SELECT * FROM m_flat
  QUALIFY row_number() OVER (PARTITION BY controller, application, metricid, starttimeinmillis
                             ORDER BY fetched_at DESC, request_id DESC, series_no DESC, point_no DESC) = 1
)"""

# Decoded events of every fetch, and the event table (latest fetch per event, one entity).
EVENT_ROWS = """
e_raw AS (
  SELECT p.request_id, p.fetched_at, p.controller, p.application, p.window_start, p.window_end,
         unnest(j) AS e, generate_subscripts(j, 1) AS event_no
  FROM (SELECT *, from_json(body, '[{"id":"BIGINT","eventTime":"BIGINT","type":"VARCHAR","subType":"VARCHAR","severity":"VARCHAR","summary":"VARCHAR","triggeredEntity":{"entityId":"BIGINT","entityType":"VARCHAR","name":"VARCHAR"},"affectedEntities":[{"entityId":"BIGINT","entityType":"VARCHAR","name":"VARCHAR"}]}]') AS j
        FROM event_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY') p
), e_occ AS (
  SELECT request_id, fetched_at, controller, application, window_start, window_end, event_no,
         coalesce(e.id, 0) AS id, coalesce(e.eventTime, 0) AS eventtime, e.type AS type, e.subType AS subtype,
         e.severity AS severity, e.summary AS summary,
         coalesce(e.triggeredEntity, e.affectedEntities[1],
                  {'entityId': -1, 'entityType': '', 'name': ''}) AS ent,
         e.triggeredEntity AS trig
  FROM e_raw WHERE e IS NOT NULL
), e_flat AS (
  SELECT request_id, fetched_at, event_no, controller, application, id, eventtime, type, subtype, severity,
         summary, coalesce(ent.entityId, 0) AS triggeredentityid, ent.name AS triggeredentityname,
         ent.entityType AS triggeredentitytype, make_timestamp(eventtime * 1000) AS eventtimestamp,
         trig
  FROM e_occ
), event AS (
  SELECT * FROM e_flat
  QUALIFY row_number() OVER (PARTITION BY controller, application, id
                             ORDER BY fetched_at DESC, request_id DESC, event_no DESC) = 1
)"""

# Unique transactions (repeated deliveries are identical).
TRANSACTIONS = """
tx AS (SELECT DISTINCT ON (requestGUID) * FROM transactions)"""

# Rule of each metric source and the series its patterns keep.
METRIC_RULES = """
msrc AS (SELECT DISTINCT controller, application FROM m_flat),
mruled AS (
  SELECT s.controller, s.application, arg_min(r.metric_table, (r.is_regex, r.ordinal)) AS metric_table,
         arg_min(r.metric_patterns, (r.is_regex, r.ordinal)) AS metric_patterns,
         arg_min(r.all_metrics, (r.is_regex, r.ordinal)) AS all_metrics
  FROM msrc s JOIN app_rules r
    ON (r.controller IS NULL OR r.controller = s.controller)
   AND ((NOT r.is_regex AND lower(r.name) = lower(s.application))
        OR (r.is_regex AND regexp_full_match(s.application, r.name)))
  GROUP BY ALL),
mgov AS (
  SELECT coalesce(metric_table, 'metric') AS target_table, m.* FROM m_flat m JOIN mruled USING (controller, application)
  WHERE metric_patterns IS NULL OR all_metrics
     OR coalesce(list_bool_or(list_transform(metric_patterns, lambda pat:
          len(string_split(metricpath, '|')) = len(string_split(pat, '|'))
          AND list_bool_and(list_transform(list_zip(string_split(metricpath, '|'), string_split(pat, '|')),
                                           lambda z: z[2] = '*' OR z[1] = z[2])))), false))"""

# Rule of each event source and the events its type and severity lists keep.
EVENT_RULES_FILTER = """
esrc AS (SELECT DISTINCT controller, application FROM e_flat),
eruled AS (
  SELECT s.controller, s.application, arg_min(r.event_table, (r.is_regex, r.ordinal)) AS event_table,
         arg_min(r.include_events, (r.is_regex, r.ordinal)) AS inc,
         arg_min(r.exclude_events, (r.is_regex, r.ordinal)) AS exc,
         arg_min(r.severities, (r.is_regex, r.ordinal)) AS sev
  FROM esrc s JOIN app_rules r
    ON (r.controller IS NULL OR r.controller = s.controller)
   AND ((NOT r.is_regex AND lower(r.name) = lower(s.application))
        OR (r.is_regex AND regexp_full_match(s.application, r.name)))
  GROUP BY ALL),
elists AS (SELECT *,
  list_filter(list_transform(string_split(coalesce(inc, ''), ','), lambda x: upper(trim(x))), lambda x: x <> '') AS incl,
  list_filter(list_transform(string_split(coalesce(exc, ''), ','), lambda x: upper(trim(x))), lambda x: x <> '') AS excl,
  list_filter(list_transform(string_split(coalesce(sev, ''), ','), lambda x: upper(trim(x))), lambda x: x <> '') AS sevl
  FROM eruled),
egov AS (
  SELECT coalesce(event_table, 'event') AS target_table, e.* FROM e_flat e JOIN elists USING (controller, application)
  WHERE e.type IN (SELECT event_type FROM event_catalog)
    AND (len(incl) = 0 OR list_contains(incl, e.type)) AND NOT list_contains(excl, e.type)
    AND list_contains(CASE WHEN len(sevl) = 0 THEN ['INFO', 'WARN', 'ERROR'] ELSE sevl END, e.severity))"""
