"""Reference SQL of the metro jobs, in the DuckDB dialect, over the stored
tables registered as views under their own names. Tests run these next to
the Spark jobs and compare the results. They are written independently of
the Spark operators: plain window functions, no chunking, no path plans."""

# Typed taps: date and time of day must match the strict patterns and form a
# real timestamp (the hour may lack its leading zero).
CARD_TAPS_SQL = r"""
SELECT tap_id, card_id,
       try_cast(tap_date || ' ' || lpad(tap_time, 8, '0') AS TIMESTAMP) AS ts,
       station, mode, fare
FROM card_taps
WHERE regexp_full_match(tap_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND regexp_full_match(tap_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND try_cast(tap_date || ' ' || lpad(tap_time, 8, '0') AS TIMESTAMP) IS NOT NULL
"""

METRO_TRIPS_SQL = rf"""
WITH taps AS ({CARD_TAPS_SQL}),
kept AS (
  SELECT * FROM taps
  WHERE mode = '地铁' AND fare IS NOT NULL AND NOT isnan(fare) AND fare >= 0
),
walk AS (
  SELECT *, lag(fare) OVER w AS p_fare, lag(ts) OVER w AS p_ts,
         lag(station) OVER w AS p_station, lag(tap_id) OVER w AS p_id
  FROM kept WINDOW w AS (PARTITION BY card_id ORDER BY ts, tap_id)
)
SELECT p_id AS trip_id, card_id, p_ts AS enter_ts, ts AS exit_ts,
       p_station AS origin, station AS destination
FROM walk WHERE fare > 0 AND p_fare = 0
"""

STATIONS_SQL = r"""
SELECT station_id, CAST(substr(station_id, 1, 2) AS INTEGER) AS line, name,
       CAST(CAST(substr(station_id, 1, 2) AS INTEGER) AS VARCHAR) || name AS label
FROM (
  SELECT CASE WHEN length(station_code) < 4 THEN lpad(station_code, 4, '0')
              ELSE station_code END AS station_id,
         arg_max(station_name, line_no) AS name
  FROM metro_stations GROUP BY 1
)
"""

PATHS_SQL = r"""
SELECT origin, destination,
       list_transform(ids, lambda x: CASE WHEN length(x) < 4 THEN lpad(x, 4, '0') ELSE x END) AS path,
       CAST(len(ids) - 1 AS INTEGER) AS hops
FROM (SELECT origin, destination, arg_max(station_ids, line_no) AS ids
      FROM metro_paths GROUP BY 1, 2)
"""

LINKS_SQL = r"""
WITH cells AS (
  SELECT line_no, u.pos, u.cell
  FROM metro_links,
       LATERAL (SELECT unnest(cells) AS cell, generate_subscripts(cells, 1) AS pos) u
),
parts AS (
  SELECT line_no, pos, string_split(cell, '#') AS p FROM cells
),
both_ways AS (
  SELECT p[1] AS from_name, p[2] AS to_name, CAST(p[3] AS INTEGER) AS minutes, line_no, pos FROM parts
  UNION ALL
  SELECT p[2], p[1], CAST(p[3] AS INTEGER), line_no, pos FROM parts
)
SELECT from_name, to_name, arg_max(minutes, line_no * 100000 + pos) AS minutes
FROM both_ways GROUP BY 1, 2
"""

HEADWAYS_SQL = r"""
WITH codes AS (
  SELECT code, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS k
  FROM (SELECT DISTINCT unnest([section_up, section_down]) AS code FROM metro_sections)
),
cells AS (
  SELECT line_no, slot, u.m, u.k
  FROM headway_rows,
       LATERAL (SELECT unnest(minutes) AS m, generate_subscripts(minutes, 1) AS k) u
)
SELECT CASE WHEN line_no <= 38 THEN 1 WHEN line_no <= 76 THEN 5 ELSE 6 END AS day_type,
       slot, code AS section, m AS minutes
FROM cells JOIN codes USING (k)
"""

STATION_SECTIONS_SQL = rf"""
WITH st AS ({STATIONS_SQL}),
sec AS (SELECT DISTINCT * FROM metro_sections)
SELECT station_id, 0 AS direction, section_up AS section
FROM st JOIN sec ON st.line = sec.line AND st.station_id BETWEEN sec.station_lo AND sec.station_hi
UNION ALL
SELECT station_id, 1, section_down
FROM st JOIN sec ON st.line = sec.line AND st.station_id BETWEEN sec.station_lo AND sec.station_hi
"""

BOARDING_WAITS_SQL = rf"""
WITH ss AS ({STATION_SECTIONS_SQL}), hw AS ({HEADWAYS_SQL})
SELECT station_id, direction, day_type, slot, ss.section, minutes AS headway,
       CAST((minutes + 1) // 2 AS INTEGER) AS wait
FROM ss JOIN hw ON ss.section = hw.section
"""

# Trips with labels and bare names of both ends.
_LABELLED_TRIPS = rf"""
SELECT *, regexp_replace(ol, '^[0-9]+', '') AS ob, regexp_replace(dl, '^[0-9]+', '') AS db
FROM (
  SELECT *, replace(regexp_replace(origin, '\s', '', 'g'), '号线', '') AS ol,
            replace(regexp_replace(destination, '\s', '', 'g'), '号线', '') AS dl
  FROM ({METRO_TRIPS_SQL})
)
"""

GATE_EVENTS_SQL = rf"""
WITH st AS ({STATIONS_SQL}), p AS ({PATHS_SQL}),
t AS (
  SELECT t.*, p.path FROM ({_LABELLED_TRIPS}) t
  JOIN p ON p.origin = t.ol AND p.destination = t.dl
  WHERE t.ol <> t.dl AND t.ol IN (SELECT label FROM st) AND t.dl IN (SELECT label FROM st)
    AND len(p.path) > 0
),
g AS (
  SELECT trip_id, enter_ts, exit_ts, ob, db, path[1] AS entry_id,
         CASE WHEN len(path) >= 2
               AND CAST(substr(path[-1], 1, 2) AS INTEGER) <> CAST(substr(path[-2], 1, 2) AS INTEGER)
              THEN path[-2] ELSE path[-1] END AS exit_id
  FROM t
)
SELECT trip_id, 'in' AS kind, entry_id AS station_id, enter_ts AS ts,
       CAST(CAST(substr(entry_id, 1, 2) AS INTEGER) AS VARCHAR) || '号线' || ob AS station_name
FROM g
UNION ALL
SELECT trip_id, 'out', exit_id, exit_ts,
       CAST(CAST(substr(exit_id, 1, 2) AS INTEGER) AS VARCHAR) || '号线' || db
FROM g
"""

_BUCKET = "date_trunc('hour', {ts}) + to_minutes(CAST(minute({ts}) // 5 * 5 AS BIGINT))"

METRO_THROUGHPUT_SQL = rf"""
SELECT station_id, {_BUCKET.format(ts="ts")} AS bucket, max(station_name) AS station_name,
       count(*) FILTER (WHERE kind = 'in') AS entries,
       count(*) FILTER (WHERE kind = 'out') AS exits,
       count(*) AS total
FROM ({GATE_EVENTS_SQL}) GROUP BY 1, 2
"""

# Timelines: per trip and path position, with plain windows over the trip.
METRO_TIMELINES_SQL_TEMPLATE = rf"""
WITH st AS ({STATIONS_SQL}), p AS ({PATHS_SQL}), lk AS ({LINKS_SQL}),
bw AS ({BOARDING_WAITS_SQL}),
t AS (
  SELECT t.*, p.path FROM ({_LABELLED_TRIPS}) t
  JOIN p ON p.origin = t.ol AND p.destination = t.dl
  WHERE t.ob <> t.db AND t.ol IN (SELECT label FROM st) AND t.dl IN (SELECT label FROM st)
    AND len(p.path) >= 2
),
steps AS (
  SELECT t.trip_id, t.card_id, t.enter_ts, u.station_id, CAST(u.step AS INTEGER) AS step, len(t.path) AS n
  FROM t, LATERAL (SELECT unnest(t.path) AS station_id, generate_subscripts(t.path, 1) AS step) u
),
known AS (
  SELECT s.*, st.line, st.name AS bare, st.label,
         count(st.station_id) OVER (PARTITION BY s.trip_id) AS n_known
  FROM steps s LEFT JOIN st USING (station_id)
),
w1 AS (
  SELECT *, lag(line) OVER w AS prev_line, lag(bare) OVER w AS prev_bare,
            lead(line) OVER w AS next_line, lead(station_id) OVER w AS next_id
  FROM known WHERE n_known = n
  WINDOW w AS (PARTITION BY trip_id ORDER BY step)
),
w2 AS (
  SELECT w1.*, lk.minutes AS link,
         (step = 1 OR line <> prev_line) AS is_head,
         coalesce(next_line = line, false) AS rides_on
  FROM w1 LEFT JOIN lk ON lk.from_name = w1.prev_bare AND lk.to_name = w1.bare
),
w3 AS (
  SELECT *,
    CASE WHEN is_head AND rides_on THEN
           CASE WHEN station_id = '0401' AND next_id = '0426' THEN 1
                WHEN station_id = '0426' AND next_id = '0401' THEN 0
                WHEN next_id > station_id THEN 0 ELSE 1 END
         WHEN step = 1 THEN 0 END AS dir_set,
    CASE WHEN step = 1 THEN 0
         WHEN NOT is_head THEN coalesce(link, 0)
         WHEN rides_on THEN 3
         ELSE {{later_head_no_ride}} END AS base_cost
  FROM w2
),
w4 AS (
  SELECT *,
    last_value(dir_set IGNORE NULLS) OVER w AS direction,
    last_value(base_cost IGNORE NULLS) OVER w AS cost
  FROM w3 WINDOW w AS (PARTITION BY trip_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
w5 AS (
  SELECT *, sum(cost) OVER (PARTITION BY trip_id ORDER BY step
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         first_value(rides_on) OVER (PARTITION BY trip_id ORDER BY step) AS first_rides,
         first_value(direction) OVER (PARTITION BY trip_id ORDER BY step) AS first_dir,
         first_value(station_id) OVER (PARTITION BY trip_id ORDER BY step) AS first_station,
         first_value(label) OVER (PARTITION BY trip_id ORDER BY step) AS first_label
  FROM w4
),
boarding AS (
  SELECT w5.*, bw.wait,
    CASE WHEN isodow(enter_ts) <= 4 THEN 1 WHEN isodow(enter_ts) = 5 THEN 5 ELSE 6 END AS dt
  FROM w5 LEFT JOIN bw ON bw.station_id = w5.first_station AND bw.direction = w5.first_dir
    AND bw.day_type = (CASE WHEN isodow(w5.enter_ts) <= 4 THEN 1 WHEN isodow(w5.enter_ts) = 5 THEN 5 ELSE 6 END)
    AND bw.slot = lpad(CAST(greatest(hour(w5.enter_ts), 5) AS VARCHAR), 2, '0')
                  || CASE WHEN minute(w5.enter_ts) < 30 THEN '00' ELSE '30' END
  WHERE NOT w5.first_rides OR bw.wait IS NOT NULL
),
riding AS (
  SELECT trip_id, card_id, step,
    date_trunc('minute', enter_ts) + to_minutes(CAST(cum + CASE WHEN first_rides THEN wait ELSE 0 END AS BIGINT)) AS ts,
    station_id, label, direction AS state, first_rides, first_station, first_label, first_dir, enter_ts
  FROM boarding
),
firsts AS (
  SELECT trip_id, card_id, first_station, first_label, first_dir,
         {_BUCKET.format(ts="enter_ts")} AS b0, {_BUCKET.format(ts="ts")} AS b1
  FROM riding WHERE step = 1 AND first_rides
),
waiting AS (
  SELECT trip_id, card_id, b AS ts, first_station AS station_id, first_label AS label,
         first_dir + 2 AS state,
         CAST(row_number() OVER (PARTITION BY trip_id ORDER BY b)
              - count(*) OVER (PARTITION BY trip_id) - 1 AS INTEGER) AS step
  FROM firsts, LATERAL (SELECT unnest(range(b0, b1, INTERVAL 5 MINUTE)) AS b) r
)
SELECT trip_id, card_id, step, ts, {_BUCKET.format(ts="ts")} AS bucket, station_id, label, CAST(state AS INTEGER) AS state
FROM riding
UNION ALL
SELECT trip_id, card_id, step, ts, ts AS bucket, station_id, label, CAST(state AS INTEGER)
FROM waiting
"""

METRO_TIMELINES_SQL = METRO_TIMELINES_SQL_TEMPLATE.replace("{later_head_no_ride}", "NULL")
METRO_TIMELINES_NO_REPEAT_COST_SQL = METRO_TIMELINES_SQL_TEMPLATE.replace("{later_head_no_ride}", "3")

METRO_LOAD_SQL = rf"""
SELECT station_id, label, bucket,
       count(*) FILTER (WHERE state = 0) AS riding_up,
       count(*) FILTER (WHERE state = 1) AS riding_down,
       count(*) FILTER (WHERE state = 2) AS waiting_up,
       count(*) FILTER (WHERE state = 3) AS waiting_down
FROM ({METRO_TIMELINES_SQL}) GROUP BY 1, 2, 3
"""

WAITING_ROWS_SQL = rf"""
SELECT trip_id, card_id, bucket, station_id, state FROM ({METRO_TIMELINES_SQL}) WHERE state >= 2
"""

CARD_DAILY_TRIPS_SQL = rf"""
SELECT card_id, CAST(enter_ts AS DATE) AS day, count(*) AS trips, min(enter_ts) AS first_enter,
       max(exit_ts) AS last_exit, count(DISTINCT origin) AS distinct_origins
FROM ({METRO_TRIPS_SQL}) GROUP BY 1, 2
"""

METRO_OD_MATRIX_SQL = rf"""
SELECT CAST(enter_ts AS DATE) AS day, hour(enter_ts) AS hour, ol AS origin_label, dl AS destination_label,
       count(*) AS trips, avg(date_diff('second', enter_ts, exit_ts) / 60.0) AS mean_minutes
FROM ({_LABELLED_TRIPS}) GROUP BY 1, 2, 3, 4
"""

METRO_TRIP_DURATIONS_SQL = rf"""
SELECT ol AS origin_label, dl AS destination_label, count(*) AS trips,
       min(d) AS min_s, max(d) AS max_s, avg(d) AS mean_s,
       CAST(quantile_disc(d, 0.5) AS BIGINT) AS median_s
FROM (SELECT *, date_diff('second', enter_ts, exit_ts) AS d FROM ({_LABELLED_TRIPS})) GROUP BY 1, 2
"""
