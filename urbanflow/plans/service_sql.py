"""Reference SQL (DuckDB) for the jobs in ``service``."""

from urbanflow.plans.metro_sql import (
    BOARDING_WAITS_SQL,
    CARD_TAPS_SQL,
    METRO_TIMELINES_SQL,
    METRO_TRIPS_SQL,
    STATIONS_SQL,
)

_LABEL = r"regexp_replace(regexp_replace({station}, '\s', '', 'g'), '号线', '', 'g')"

METRO_DELAYS_SQL = rf"""
WITH expected AS (
  SELECT trip_id, arg_max(ts, step) AS expected FROM ({METRO_TIMELINES_SQL}) GROUP BY trip_id
),
delays AS (
  SELECT {_LABEL.format(station="destination")} AS label, date_trunc('hour', expected) AS hour,
         date_diff('second', expected, exit_ts) / 60 AS delay
  FROM expected JOIN ({METRO_TRIPS_SQL}) USING (trip_id)
),
usual AS (SELECT label, median(delay) AS usual_delay FROM delays GROUP BY label)
SELECT label, hour, count(*) AS trips, median(delay) AS median_delay, any_value(usual_delay) AS usual_delay,
       median(delay) - any_value(usual_delay) AS excess
FROM delays JOIN usual USING (label) GROUP BY label, hour
"""

METRO_TRAIN_CROWDING_SQL = rf"""
WITH steps AS (
  SELECT station_id, bucket, state AS direction,
         lead(station_id) OVER (PARTITION BY trip_id ORDER BY step) AS next_station_id
  FROM ({METRO_TIMELINES_SQL}) WHERE step > 0
),
edges AS (
  SELECT station_id, next_station_id, direction, bucket, count(*) AS passengers FROM steps
  WHERE left(station_id, 2) = left(next_station_id, 2) GROUP BY ALL
),
timed AS (
  SELECT *, CASE isodow(bucket) WHEN 5 THEN 5 WHEN 6 THEN 6 WHEN 7 THEN 6 ELSE 1 END AS day_type,
         lpad(CAST(greatest(hour(bucket), 5) AS VARCHAR), 2, '0') || CASE WHEN minute(bucket) < 30 THEN '00' ELSE '30' END AS slot
  FROM edges
)
SELECT station_id, next_station_id, t.direction, bucket, passengers, w.headway, passengers * w.headway / 5 AS per_train
FROM timed t LEFT JOIN ({BOARDING_WAITS_SQL}) w USING (station_id, direction, day_type, slot)
"""

INTERMODAL_TRANSFERS_SQL = rf"""
WITH taps AS (SELECT DISTINCT * FROM ({CARD_TAPS_SQL}) WHERE fare >= 0 AND NOT isnan(fare)),
pairs AS (
  SELECT *, lag(ts) OVER w AS p_ts, lag(mode) OVER w AS p_mode, lag(fare) OVER w AS p_fare, lag(station) OVER w AS p_station
  FROM taps WINDOW w AS (PARTITION BY card_id ORDER BY ts, tap_id)
),
moves AS (
  SELECT p_mode AS mode, station, true AS to_metro, card_id, date_diff('second', p_ts, ts) AS gap
  FROM pairs WHERE mode = '地铁' AND p_mode <> '地铁' AND fare = 0
  UNION ALL
  SELECT mode, p_station, false, card_id, date_diff('second', p_ts, ts)
  FROM pairs WHERE mode <> '地铁' AND p_mode = '地铁' AND p_fare > 0
)
SELECT {_LABEL.format(station="station")} AS label, mode, to_metro, count(*) AS transfers,
       count(DISTINCT card_id) AS cards, avg(gap) / 60 AS mean_minutes
FROM moves WHERE gap <= 3600 AND {_LABEL.format(station="station")} IN (SELECT label FROM ({STATIONS_SQL}))
GROUP BY ALL
"""
