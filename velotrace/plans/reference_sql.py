"""Reference SQL (DuckDB dialect) for the trip reports and route joins, used by the test suite."""

from velotrace.operators import reference_sql as ops
from velotrace.sources import reference_sql as src

# Clean trips without the distance columns: ids, times, zones, class.
CLEAN_CORE = f"""
WITH c AS ({ops.CLASSIFIED}), n AS ({ops.JOIN_NEIGHBORHOOD}), w AS ({ops.JOIN_WARD})
SELECT c.provider, c.trip_id, c.bike_id, make_timestamp(c.epoch_start * 1000000) AS timestamp_start,
  make_timestamp(c.epoch_end * 1000000) AS timestamp_end, c.lat_start, c.lon_start, c.lat_end, c.lon_end,
  n.neighborhood_start, n.neighborhood_end, w.ward_start, w.ward_end, c.type, c.duration_s, c.duration_min
FROM c JOIN n USING (provider, trip_id) JOIN w USING (provider, trip_id)
"""

BIKE_TRIP_COUNTS = f"""
SELECT provider, bike_id, count(*) FILTER (WHERE type = 'trip') AS trips_count,
  count(*) FILTER (WHERE type = 'charge') AS charges_count FROM ({CLEAN_CORE}) GROUP BY ALL
"""

BIKE_ACTIVITY_SPAN = f"""
SELECT provider, bike_id, min(timestamp_start) AS min_date, max(timestamp_start) AS max_date,
  CAST(date_diff('day', CAST(min(timestamp_start) AS DATE), CAST(max(timestamp_start) AS DATE)) AS INTEGER) AS date_diff
FROM ({CLEAN_CORE}) WHERE type = 'trip' GROUP BY ALL
"""

BIKE_DETAILS = f"""
SELECT c.provider, c.bike_id, c.trips_count, nullif(c.charges_count, 0) AS charges_count, s.min_date, s.max_date, s.date_diff
FROM ({BIKE_TRIP_COUNTS}) c JOIN ({BIKE_ACTIVITY_SPAN}) s USING (provider, bike_id) WHERE c.trips_count > 0
"""

DAILY_TRIPS = f"""
SELECT provider, CAST(timestamp_start AS DATE) AS date, count(*) AS count FROM ({CLEAN_CORE})
WHERE type = 'trip' GROUP BY ALL
"""

DAILY_TRIPS_BY_TYPE = f"""
SELECT provider, CAST(timestamp_start AS DATE) AS date, type, count(*) AS trips FROM ({CLEAN_CORE}) GROUP BY ALL
"""

DAILY_TRIPS_WEATHER = f"""
SELECT d.provider, d.date, d.count, w.avg_wind, w.precipitation, w.max_temp
FROM ({DAILY_TRIPS}) d JOIN ({src.WEATHER_SCAN}) w USING (date)
"""


def _od(zone: str) -> str:
    return f"""
WITH p AS (SELECT provider, {zone}_start, {zone}_end, count(*) AS count FROM ({CLEAN_CORE})
           WHERE {zone}_start IS NOT NULL AND {zone}_end IS NOT NULL GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY provider, {zone}_start) AS percent FROM p
"""


NEIGHBORHOOD_OD = _od("neighborhood")
WARD_OD = _od("ward")

JOIN_ROUTE_DETAILS = f"""
SELECT a.provider, a.trip_id, r.distance_m, r.time_ms FROM ({ops.IN_AREA}) a
LEFT JOIN (SELECT * FROM ({src.ROUTE_DETAILS}) WHERE vehicle = 'car') r
  ON a.lat_start = r.lat_start AND a.lon_start = r.lon_start AND a.lat_end = r.lat_end AND a.lon_end = r.lon_end
"""

_CAR_LINES = f"""
SELECT lat_start, lon_start, lat_end, lon_end,
  list([lon, lat] ORDER BY pos) AS line, count(*) AS n
FROM ({src.ROUTE_TRACK_POINTS}) WHERE vehicle = 'car' GROUP BY ALL
"""

ROUTE_LINES = f"""
SELECT a.provider, a.trip_id, l.line FROM ({ops.IN_AREA}) a
JOIN ({_CAR_LINES}) l ON a.lat_start = l.lat_start AND a.lon_start = l.lon_start
  AND a.lat_end = l.lat_end AND a.lon_end = l.lon_end
WHERE l.n >= 2
"""


def _plain(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '\\.0$', '')"


ROUTE_REQUESTS = f"""
WITH c AS (SELECT DISTINCT lat_start, lon_start, lat_end, lon_end FROM ({ops.IN_AREA})),
f AS (SELECT c.*, fmt AS format FROM c, (VALUES ('json'), ('gpx')) v(fmt)),
have AS (
  SELECT lat_start, lon_start, lat_end, lon_end, 'json' AS format FROM ({src.ROUTE_DETAILS}) WHERE vehicle = 'car'
  UNION ALL
  SELECT lat_start, lon_start, lat_end, lon_end, 'gpx' AS format FROM ({_CAR_LINES}) WHERE n >= 2)
SELECT f.*, 'route?point=' || {_plain('f.lat_start')} || '%2C' || {_plain('f.lon_start')} || '&point='
  || {_plain('f.lat_end')} || '%2C' || {_plain('f.lon_end')} || '&type=' || f.format
  || '&instructions=false&vehicle=car' AS url
FROM f ANTI JOIN have USING (lat_start, lon_start, lat_end, lon_end, format)
"""

# The archive after merging every ingested row into the observations, by the poll dedupe rule.
MERGE_OBSERVATIONS = f"""
WITH u AS (
  SELECT provider, bike_id, epoch_s, lat, lon, battery, is_reserved, is_disabled FROM observations
  UNION ALL
  SELECT provider, bike_id, epoch_s, lat, lon, battery, is_reserved, is_disabled FROM ({src.INGEST_SNAPSHOTS}))
SELECT provider, bike_id, epoch_s, lat, lon, battery, is_reserved, is_disabled FROM (
  SELECT *, row_number() OVER (PARTITION BY provider, bike_id, epoch_s
    ORDER BY lat ASC NULLS LAST, lon ASC NULLS LAST, battery ASC NULLS LAST,
             is_reserved ASC NULLS LAST, is_disabled ASC NULLS LAST) AS rn FROM u) WHERE rn = 1
"""

FILTER_TRIP_TYPE_CORE = f"SELECT provider, trip_id, type FROM ({CLEAN_CORE}) WHERE type = 'trip'"

DATE_KEY = f"""
SELECT provider, trip_id, CAST(timestamp_start AS DATE) AS date,
  strftime(CAST(timestamp_start AS DATE), '%-m/%-d/%Y') AS date_text
FROM ({CLEAN_CORE})
"""

INCREMENTAL_REPORTS = f"""
SELECT 'bike_details' AS report, provider, bike_id AS name, CAST(NULL AS VARCHAR) AS to_name, trips_count AS count,
  CAST(NULL AS DOUBLE) AS percent, charges_count, min_date, max_date FROM ({BIKE_DETAILS})
UNION ALL SELECT 'daily_trips_weather', provider, strftime(date, '%Y-%m-%d'), NULL, count, NULL, NULL, NULL, NULL FROM ({DAILY_TRIPS_WEATHER})
UNION ALL SELECT 'neighborhood_od', provider, neighborhood_start, neighborhood_end, count, percent, NULL, NULL, NULL FROM ({NEIGHBORHOOD_OD})
UNION ALL SELECT 'ward_od', provider, ward_start, ward_end, count, percent, NULL, NULL, NULL FROM ({WARD_OD})
"""
