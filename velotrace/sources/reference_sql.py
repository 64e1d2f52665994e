"""Reference SQL (DuckDB dialect) for the source queries, used by the test suite.

Feed bodies are checked with DuckDB's JSON functions and router tracks with regular
expressions over the GPX text, independently of Spark's JSON and XML readers.
"""

_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

SNAPSHOT_ENVELOPES = f"""
WITH f AS (SELECT file_name, provider, modified_at, body, json_valid(body) AS ok
           FROM feed_files WHERE suffix(file_name, '.json')),
t AS (SELECT *,
  CASE WHEN ok THEN CASE
    WHEN json_type(body, '$.last_updated') IN {_NUMERIC} THEN CAST(json_extract(body, '$.last_updated') AS DOUBLE)
    WHEN json_type(body, '$.lastUpdated') IN {_NUMERIC} THEN CAST(json_extract(body, '$.lastUpdated') AS DOUBLE) END
  END AS raw_time,
  CASE WHEN ok AND json_type(body, '$.data.bikes') = 'ARRAY' THEN json_array_length(body, '$.data.bikes') END AS n
  FROM f)
SELECT file_name, provider, modified_at, body, ok AS parsed,
  CAST(CASE WHEN raw_time >= 1e11 THEN floor(raw_time / 1000) ELSE floor(raw_time) END AS BIGINT) AS epoch_s,
  CASE WHEN ok AND json_type(body, '$.ttl') IN {_NUMERIC} THEN TRY_CAST(json_extract(body, '$.ttl') AS INTEGER) END AS ttl,
  CAST(n AS INTEGER) AS n_bikes,
  CASE WHEN NOT ok THEN 'unparseable' WHEN raw_time IS NULL THEN 'no_time' WHEN n IS NULL THEN 'no_bikes' END AS reason
FROM t
"""

SNAPSHOT_SCAN = f"""
SELECT file_name, provider, CASE WHEN contains(provider, 'scooter') THEN 'scooters' ELSE 'bikes' END AS vehicle_kind,
  parsed, epoch_s, ttl, n_bikes FROM ({SNAPSHOT_ENVELOPES})
"""

SKIP_BAD_SNAPSHOTS = f"SELECT file_name, provider, reason FROM ({SNAPSHOT_ENVELOPES}) WHERE reason IS NOT NULL"

_ELEMENTS = f"""
WITH e AS (SELECT * FROM ({SNAPSHOT_ENVELOPES}) WHERE reason IS NULL AND n_bikes > 0),
x AS (SELECT file_name, provider, epoch_s, unnest(range(n_bikes)) AS pos, body FROM e)
SELECT file_name, provider, epoch_s, CAST(pos AS INTEGER) AS pos,
  json_extract(body, '$.data.bikes[' || pos || ']') AS v FROM x
"""


def _text(field: str) -> str:
    return f"json_extract_string(v, '$.{field}')"


def _flag(a: str, b: str) -> str:
    t = f"coalesce({_text(a)}, {_text(b)})"
    return f"CASE WHEN {t} IN ('1', 'true') THEN true WHEN {t} IN ('0', 'false') THEN false END"


SNAPSHOT_FLATTEN = f"""
SELECT file_name, pos, epoch_s, coalesce({_text('bike_id')}, {_text('bikeId')}) AS bike_id FROM ({_ELEMENTS})
"""

NORMALIZE_FIELDS = f"""
SELECT file_name, pos, {_flag('is_reserved', 'isReserved')} AS is_reserved,
  {_flag('is_disabled', 'isDisabled')} AS is_disabled,
  coalesce({_text('vehicle_type')}, {_text('jump_vehicle_type')}) AS vehicle_type,
  {_text('jump_ebike_battery_level')} AS battery
FROM ({_ELEMENTS})
"""

INGEST_SNAPSHOTS = f"""
SELECT provider, coalesce({_text('bike_id')}, {_text('bikeId')}) AS bike_id, epoch_s,
  TRY_CAST({_text('lat')} AS DOUBLE) AS lat, TRY_CAST({_text('lon')} AS DOUBLE) AS lon,
  {_text('jump_ebike_battery_level')} AS battery,
  coalesce({_text('vehicle_type')}, {_text('jump_vehicle_type')}) AS vehicle_type,
  {_flag('is_reserved', 'isReserved')} AS is_reserved, {_flag('is_disabled', 'isDisabled')} AS is_disabled,
  file_name
FROM ({_ELEMENTS})
"""

FEED_HEALTH = f"""
SELECT provider, CAST(modified_at AS DATE) AS date, count(*) AS files,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  coalesce(sum(n_bikes) FILTER (WHERE reason IS NULL), 0) AS entries,
  count(*) FILTER (WHERE epoch_s IS NOT NULL AND modified_at > make_timestamp(epoch_s * 1000000) + INTERVAL 1 HOUR) AS late
FROM ({SNAPSHOT_ENVELOPES}) GROUP BY ALL
"""

WEATHER_SCAN = """
WITH w AS (SELECT CAST(try_strptime(trim(obs_date), '%m/%d/%Y') AS DATE) AS date,
  TRY_CAST(nullif(trim(awnd), '') AS DOUBLE) AS avg_wind, TRY_CAST(nullif(trim(prcp), '') AS DOUBLE) AS precipitation,
  TRY_CAST(nullif(trim(tmax), '') AS DOUBLE) AS max_temp FROM weather_daily)
SELECT date, max(avg_wind) AS avg_wind, max(precipitation) AS precipitation, max(max_temp) AS max_temp
FROM w WHERE date IS NOT NULL GROUP BY date
"""

_LATEST = """
row_number() OVER (PARTITION BY lat_start, lon_start, lat_end, lon_end, vehicle
                   ORDER BY received_at DESC, request_id DESC) = 1
"""

ROUTE_DETAILS = f"""
WITH u AS (
  SELECT * FROM route_responses
  WHERE format = 'json' AND status = 200 AND json_valid(body)
    AND json_type(body, '$.paths[0].distance') IN {_NUMERIC} AND json_type(body, '$.paths[0].time') IN {_NUMERIC})
SELECT lat_start, lon_start, lat_end, lon_end, vehicle,
  CAST(json_extract(body, '$.paths[0].distance') AS DOUBLE) AS distance_m,
  CAST(json_extract(body, '$.paths[0].time') AS BIGINT) AS time_ms
FROM u QUALIFY {_LATEST}
"""

# First segment of the first track of complete GPX answers, as a list of point tags.
_TRACKS = f"""
WITH g AS (
  SELECT *, regexp_extract(body, '<trk>.*?<trkseg>(.*?)</trkseg>', 1) AS seg FROM route_responses
  WHERE format = 'gpx' AND status = 200 AND rtrim(body) LIKE '%</gpx>'),
u AS (SELECT *, regexp_extract_all(seg, '<trkpt [^>]*>(?:<time>[^<]*</time>)?') AS pts FROM g WHERE len(regexp_extract_all(seg, '<trkpt ')) > 0)
SELECT * FROM u QUALIFY {_LATEST}
"""

ROUTE_TRACK_POINTS = f"""
WITH t AS ({_TRACKS}),
p AS (SELECT lat_start, lon_start, lat_end, lon_end, vehicle, unnest(pts) AS pt,
             unnest(range(len(pts))) AS pos FROM t)
SELECT lat_start, lon_start, lat_end, lon_end, vehicle, CAST(pos AS INTEGER) AS pos,
  CAST(regexp_extract(pt, 'lat="([^"]*)"', 1) AS DOUBLE) AS lat,
  CAST(regexp_extract(pt, 'lon="([^"]*)"', 1) AS DOUBLE) AS lon,
  CAST(strptime(nullif(regexp_extract(pt, '<time>([^<]*)</time>', 1), ''), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS time
FROM p
"""

SAMPLE_SNAPSHOTS = f"""
WITH first AS (SELECT file_name FROM feed_files
               WHERE provider = 'lkv-zipp-scooters' AND suffix(file_name, '.json') ORDER BY file_name LIMIT 2000)
SELECT * FROM ({INGEST_SNAPSHOTS}) WHERE file_name IN (SELECT file_name FROM first)
"""
