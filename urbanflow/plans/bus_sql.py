"""Reference SQL of the bus jobs (DuckDB dialect, tables as views)."""

_TIME = "try_cast(substr(event_time, 1, 11) || lpad(substr(event_time, 12), 8, '0') AS TIMESTAMP)"

BUS_EVENTS_SQL = rf"""
SELECT event_id, vehicle_id, route_id, stop, event = '进站' AS is_arrival,
       CASE WHEN direction = '上行' THEN 1 ELSE 2 END AS direction,
       {_TIME} AS ts
FROM bus_stop_events
WHERE regexp_matches(route_id, '^[0-9]') AND stop IS NOT NULL
  AND event IN ('进站', '出站') AND direction IN ('上行', '下行')
  AND regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND {_TIME} IS NOT NULL
"""

ROUTE_STOPS_SQL = r"""
WITH r AS (SELECT route_id, direction, arg_max(stops, line_no) AS stops FROM bus_routes GROUP BY 1, 2),
s AS (SELECT route_id, direction, u.stop, u.pos
      FROM r, LATERAL (SELECT unnest(stops) AS stop, generate_subscripts(stops, 1) AS pos) u),
o AS (SELECT *, row_number() OVER (PARTITION BY route_id, direction, stop ORDER BY pos) AS occ FROM s),
c AS (SELECT *, sum(CASE WHEN occ = 1 THEN 1 ELSE -1 END)
                OVER (PARTITION BY route_id, direction ORDER BY pos ROWS UNBOUNDED PRECEDING) AS counter
      FROM o)
SELECT route_id, direction, stop, CAST(counter AS INTEGER) AS seq FROM c WHERE occ = 1
"""

_RUNS_TEMPLATE = rf"""
WITH ev AS (
  SELECT e.*, rs.seq FROM ({BUS_EVENTS_SQL}) e JOIN ({ROUTE_STOPS_SQL}) rs USING (route_id, direction, stop)
),
w AS (
  SELECT *,
    last_value(CASE WHEN NOT is_arrival THEN {{'ts': ts, 'eid': event_id, 'dir': direction, 'seq': seq, 'stop': stop}} END IGNORE NULLS)
      OVER w AS dep,
    last_value(CASE WHEN is_arrival THEN {{'ts': ts, 'eid': event_id}} END IGNORE NULLS) OVER w AS prev_arr
  FROM ev
  WINDOW w AS (PARTITION BY route_id, vehicle_id ORDER BY ts, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT route_id, vehicle_id, direction, dep.seq AS from_seq, dep.seq + 1 AS to_seq,
       dep.stop AS from_stop, stop AS to_stop, dep.stop || '-' || stop AS link,
       dep.ts AS depart_ts, ts AS arrive_ts, date_diff('second', dep.ts, ts) AS seconds,
       event_id AS arrive_event_id
FROM w
WHERE is_arrival AND dep IS NOT NULL AND dep.dir = direction AND dep.seq <> 0 AND dep.seq = seq - 1
  {{extra}}
"""

BUS_RUNS_SQL = _RUNS_TEMPLATE.replace("{extra}", "")
BUS_RUNS_FIRST_ARRIVAL_SQL = _RUNS_TEMPLATE.replace(
    "{extra}","AND (prev_arr IS NULL OR prev_arr.ts < dep.ts OR (prev_arr.ts = dep.ts AND prev_arr.eid < dep.eid))"
)

BUS_LINK_TIME_STATS_SQL = rf"""
SELECT route_id, direction, from_seq, link, hour(depart_ts) AS hour, count(*) AS runs,
       min(seconds) AS min_s, max(seconds) AS max_s, avg(seconds) AS mean_s,
       CAST(quantile_disc(seconds, 0.5) AS BIGINT) AS median_s
FROM ({BUS_RUNS_SQL}) GROUP BY 1, 2, 3, 4, 5
"""

BUS_DWELL_TIMES_SQL = rf"""
WITH ev AS (
  SELECT e.*, rs.seq FROM ({BUS_EVENTS_SQL}) e JOIN ({ROUTE_STOPS_SQL}) rs USING (route_id, direction, stop)
),
w AS (
  SELECT *, lag(is_arrival) OVER w AS p_arr, lag(stop) OVER w AS p_stop,
            lag(direction) OVER w AS p_dir, lag(ts) OVER w AS p_ts
  FROM ev WINDOW w AS (PARTITION BY route_id, vehicle_id ORDER BY ts, event_id)
)
SELECT route_id, vehicle_id, direction, stop, seq, p_ts AS arrive_ts, ts AS depart_ts,
       date_diff('second', p_ts, ts) AS dwell_s, event_id AS depart_event_id
FROM w WHERE NOT is_arrival AND p_arr AND p_stop = stop AND p_dir = direction
"""

BUS_OBSERVED_HEADWAYS_SQL = rf"""
WITH ev AS (
  SELECT DISTINCT e.*, rs.seq FROM ({BUS_EVENTS_SQL}) e JOIN ({ROUTE_STOPS_SQL}) rs USING (route_id, direction, stop)
  WHERE NOT e.is_arrival
),
w AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(vehicle_id) OVER w AS p_vehicle
  FROM ev WINDOW w AS (PARTITION BY route_id, direction, stop ORDER BY ts, event_id)
)
SELECT route_id, direction, stop, ts AS depart_ts, p_vehicle AS prev_vehicle_id, vehicle_id,
       date_diff('second', p_ts, ts) AS headway_s, event_id
FROM w WHERE p_ts IS NOT NULL
"""
