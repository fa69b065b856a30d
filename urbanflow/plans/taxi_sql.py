"""Reference SQL of the taxi jobs (DuckDB dialect, tables as views).
Segment speeds are computed here by grouping rows into segments, unlike the
Spark job, which differences running sums."""

_TS = "try_cast(substr(ts, 1, 11) || lpad(substr(ts, 12), 8, '0') AS TIMESTAMP)"
_TS_OK = (
    "regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    f"AND {_TS} IS NOT NULL"
)
_IDX = "CAST(trunc(CAST(trunc(({v} - CAST({o} AS FLOAT)) * CAST(10000 AS FLOAT)) AS INTEGER) / 300) AS INTEGER)"

TAXI_PINGS_SQL = rf"""
SELECT ping_id, taxi_id, {_TS} AS ts,
       CASE WHEN regexp_full_match(vacant, '[+-]?[0-9]+') THEN coalesce(try_cast(vacant AS INTEGER), 0)
            ELSE 0 END AS vacant,
       lon, lat, speed, heading
FROM taxi_pings
WHERE length(ts) >= 19 AND {_TS_OK} AND lon IS NOT NULL AND lat IS NOT NULL AND speed IS NOT NULL
"""

TAXI_TRAJECTORIES_SQL = rf"""
SELECT taxi_id, row_number() OVER (PARTITION BY taxi_id ORDER BY {_TS}, ping_id) AS seq, {_TS} AS ts,
       vacant, lon, lat, speed, heading, ping_id
FROM taxi_pings WHERE {_TS_OK}
"""

_FLAGS_TEMPLATE = rf"""
WITH p AS (
  SELECT *, {_IDX.format(v="lon", o=120)} AS lon_index, {_IDX.format(v="lat", o=30)} AS lat_index
  FROM ({TAXI_PINGS_SQL})
),
a AS (
  SELECT *, row_number() OVER w AS seq, lag(ts) OVER w AS p_ts, lag(lon_index) OVER w AS p_lon,
         lag(lat_index) OVER w AS p_lat, lag(vacant) OVER w AS p_vacant, lag(speed) OVER w AS p_speed,
         first_value(speed) OVER w AS f_speed, first_value(vacant) OVER w AS f_vacant
  FROM p WINDOW w AS (PARTITION BY taxi_id ORDER BY ts, ping_id)
),
b AS (
  SELECT *, coalesce(live AND lon_index = p_lon AND lat_index = p_lat AND p_vacant = 1 AND speed < 10
                     AND {{anchor}} < 10, false) AS idle
  FROM (SELECT *, p_ts IS NOT NULL AND date_diff('second', p_ts, ts) < 3600 AS live FROM a)
),
c AS (
  SELECT *, sum(CAST(idle AS INTEGER)) OVER (PARTITION BY taxi_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS idle_cum
  FROM b
),
d AS (
  SELECT *, last_value(CASE WHEN live AND NOT idle THEN idle_cum END IGNORE NULLS)
              OVER (PARTITION BY taxi_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS at_reset
  FROM c
),
flags AS (
  SELECT *, CAST(CASE WHEN at_reset IS NULL THEN (CASE WHEN f_vacant = 1 AND f_speed < 10 THEN 1 ELSE 0 END) + idle_cum
                 ELSE idle_cum - at_reset END AS BIGINT) AS idle_count
  FROM d
)
SELECT *, live AND NOT (idle AND idle_count >= 720) AS active FROM flags
"""

TAXI_FLAGS_SQL = _FLAGS_TEMPLATE.replace("{anchor}", "f_speed")

TAXI_IDLE_PINGS_SQL = rf"""
SELECT taxi_id, seq, ping_id, lon_index, lat_index, live, idle, idle_count, active FROM ({TAXI_FLAGS_SQL})
"""

_BUCKET = "date_trunc('hour', {ts}) + to_minutes(CAST(minute({ts}) // 5 * 5 AS BIGINT))"

_SEGMENTS_TEMPLATE = rf"""
WITH f AS (
  SELECT *,
    active AND ({{slot_change}} OR lon_index <> p_lon OR lat_index <> p_lat OR vacant <> p_vacant) AS cut,
    {{slot_change}} AS slot_change,
    CASE WHEN seq = 1 THEN speed WHEN active AND speed <= 250 THEN speed END AS sample
  FROM ({{flags}})
),
g AS (
  SELECT *, sum(CAST(coalesce(cut, false) AS INTEGER))
              OVER (PARTITION BY taxi_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg
  FROM f
),
stats AS (SELECT taxi_id, seg, avg(sample) AS mean_speed FROM g GROUP BY 1, 2)
SELECT g.taxi_id, ping_id, {_BUCKET.format(ts="p_ts")} AS bucket, CAST(p_vacant AS INTEGER) AS vacant,
       CAST(vacant < p_vacant AS INTEGER) AS pickups, CAST(vacant > p_vacant AS INTEGER) AS dropoffs,
       p_lon AS lon_index, p_lat AS lat_index,
       CAST(CASE WHEN slot_change THEN 8
            ELSE [7, 0, 1, 6, 0, 2, 5, 4, 3][(sign(lon_index - p_lon) + 1) * 3 + (sign(lat_index - p_lat) + 1) + 1]
            END AS INTEGER) AS move_dir,
       s.mean_speed
FROM g LEFT JOIN stats s ON s.taxi_id = g.taxi_id AND s.seg = g.seg - 1
WHERE g.cut
"""

_MINUTE_SLOT = "(minute(p_ts) // 5 <> minute(ts) // 5)"
_ABS_SLOT = f"({_BUCKET.format(ts='p_ts')} <> {_BUCKET.format(ts='ts')})"

TAXI_SEGMENTS_SQL = _SEGMENTS_TEMPLATE.replace("{slot_change}", _MINUTE_SLOT).replace("{flags}", TAXI_FLAGS_SQL)
TAXI_SEGMENTS_ABSOLUTE_SLOTS_SQL = _SEGMENTS_TEMPLATE.replace("{slot_change}", _ABS_SLOT).replace("{flags}", TAXI_FLAGS_SQL)
TAXI_SEGMENTS_PREVIOUS_ANCHOR_SQL = _SEGMENTS_TEMPLATE.replace("{slot_change}", _MINUTE_SLOT).replace(
    "{flags}", _FLAGS_TEMPLATE.replace("{anchor}", "p_speed")
)

TAXI_GRID_SQL = rf"""
SELECT lon_index, lat_index, bucket,
       round(120 + (300 * lon_index + 150) / 10000.0, 3) AS cell_lon,
       round(30 + (300 * lat_index + 150) / 10000.0, 3) AS cell_lat,
       count(DISTINCT taxi_id) AS taxis, CAST(sum(vacant) AS BIGINT) AS vacant_segments,
       CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs,
       avg(mean_speed) AS mean_speed,
       {", ".join(f"count(*) FILTER (WHERE move_dir = {k}) AS dir_{k}" for k in range(9))}
FROM ({TAXI_SEGMENTS_SQL}) GROUP BY 1, 2, 3
"""

TAXI_FLEET_VACANCY_SQL = rf"""
WITH s AS (
  SELECT taxi_id, {_BUCKET.format(ts="ts")} AS bucket, arg_max(vacant, {{'ts': ts, 'id': ping_id}}) AS state
  FROM ({TAXI_PINGS_SQL}) GROUP BY 1, 2
)
SELECT bucket, count(*) AS taxis, count(*) FILTER (WHERE state = 1) AS vacant_taxis,
       count(*) FILTER (WHERE state = 0) AS hired_taxis,
       count(*) FILTER (WHERE state NOT IN (0, 1)) AS other_taxis
FROM s GROUP BY 1
"""

TAXI_SHIFTS_SQL = rf"""
WITH p AS (SELECT DISTINCT * FROM ({TAXI_PINGS_SQL})),
a AS (SELECT *, lag(ts) OVER (PARTITION BY taxi_id ORDER BY ts, ping_id) AS p_ts FROM p),
b AS (SELECT *, sum(CASE WHEN p_ts IS NULL OR date_diff('second', p_ts, ts) >= 3600 THEN 1 ELSE 0 END)
                OVER (PARTITION BY taxi_id ORDER BY ts, ping_id ROWS UNBOUNDED PRECEDING) AS shift
      FROM a)
SELECT taxi_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
       count(*) FILTER (WHERE vacant = 0) AS hired_pings, count(*) FILTER (WHERE vacant = 1) AS vacant_pings
FROM b GROUP BY taxi_id, shift
"""
