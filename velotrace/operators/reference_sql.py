"""Reference SQL (DuckDB dialect) for the operator queries, used by the test suite.

Each constant computes the same table as the query of the same name, written
independently and in the long form (flags, union, numbering, pairing) rather than
with the shortcuts of the Spark operators. Views are named after the input tables.
"""

# One row per vehicle and poll: smallest (lat, lon, battery, flags), nulls last.
DEDUPED = """
SELECT provider, bike_id, epoch_s, lat, lon, battery, is_reserved, is_disabled FROM (
  SELECT *, row_number() OVER (PARTITION BY provider, bike_id, epoch_s
    ORDER BY lat ASC NULLS LAST, lon ASC NULLS LAST, battery ASC NULLS LAST,
             is_reserved ASC NULLS LAST, is_disabled ASC NULLS LAST) AS rn
  FROM observations) WHERE rn = 1
"""

FLAGS = f"""
WITH d AS ({DEDUPED}),
e AS (
  SELECT *, (lag(epoch_s) OVER w IS NOT NULL) AND (
      lat IS DISTINCT FROM lag(lat) OVER w OR lon IS DISTINCT FROM lag(lon) OVER w
      OR lat IS NULL OR lon IS NULL OR lag(lat) OVER w IS NULL OR lag(lon) OVER w IS NULL) AS is_end
  FROM d WINDOW w AS (PARTITION BY provider, bike_id ORDER BY epoch_s))
SELECT *, coalesce(lead(is_end) OVER (PARTITION BY provider, bike_id ORDER BY epoch_s), false) AS is_start FROM e
"""

MOVEMENT_FLAGS = f"SELECT provider, bike_id, epoch_s, is_start, is_end FROM ({FLAGS})"

TRIP_ENDPOINTS = f"""
WITH f AS ({FLAGS})
SELECT provider, bike_id, epoch_s, 'start' AS role, lat, lon, battery FROM f WHERE is_start
UNION ALL
SELECT provider, bike_id, epoch_s, 'end' AS role, lat, lon, battery FROM f WHERE is_end
"""

# k-th start pairs with the k-th end of the same vehicle.
INFER_TRIPS = f"""
WITH p AS ({TRIP_ENDPOINTS}),
n AS (SELECT *, row_number() OVER (PARTITION BY provider, bike_id, role ORDER BY epoch_s) AS k FROM p)
SELECT s.provider, s.bike_id, s.epoch_s AS epoch_start, e.epoch_s AS epoch_end,
       s.lat AS lat_start, s.lon AS lon_start, e.lat AS lat_end, e.lon AS lon_end,
       s.battery AS battery_start, e.battery AS battery_end
FROM n s JOIN n e ON s.provider = e.provider AND s.bike_id = e.bike_id AND s.k = e.k
WHERE s.role = 'start' AND e.role = 'end'
"""

VEHICLE_IDLE_TIME = f"""
SELECT provider, bike_id, epoch_start,
  lead(epoch_start) OVER (PARTITION BY provider, bike_id ORDER BY epoch_start) - epoch_end AS idle_s
FROM ({INFER_TRIPS})
"""

NUMBERED = f"""
SELECT *, row_number() OVER (PARTITION BY provider ORDER BY bike_id DESC, epoch_start ASC) AS trip_id
FROM ({INFER_TRIPS})
"""

TRIP_IDS = f"SELECT provider, trip_id, bike_id, epoch_start, epoch_end FROM ({NUMBERED})"

# Edges of every polygon: (layer, feature_no, label, x1, y1, x2, y2).
ZONE_EDGES = """
WITH g AS (
  SELECT layer, feature_no,
    CASE WHEN layer = 'neighborhoods' THEN json_extract_string(feature, '$.properties.lname')
         WHEN layer = 'wards' THEN json_extract(feature, '$.properties.ward')::VARCHAR END AS label,
    json_extract_string(feature, '$.geometry.type') AS t,
    json_extract(feature, '$.geometry.coordinates') AS c
  FROM (SELECT DISTINCT layer, feature_no, feature FROM zone_features)),
parts AS (
  SELECT layer, feature_no, label, unnest(CASE WHEN t = 'Polygon' THEN [c::DOUBLE[][][]]
                                              ELSE c::DOUBLE[][][][] END) AS rings FROM g),
rings AS (SELECT layer, feature_no, label, unnest(rings) AS ring FROM parts),
idx AS (SELECT layer, feature_no, label, ring, unnest(range(1, len(ring))) AS i FROM rings)
SELECT layer, feature_no, label, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
FROM idx
"""


def point_in_zones(points: str, edges_filter: str) -> str:
    """SQL for (pid, label) pairs of points strictly inside polygons (crossing parity, boundary out).

    ``points`` yields (pid, px, py); ``edges_filter`` is a WHERE clause on the edge table.
    Crossings use the classic intersection abscissa, the Spark operator a cross-product sign.
    """
    return f"""
WITH pts AS ({points}),
e AS (SELECT * FROM ({ZONE_EDGES}) WHERE {edges_filter}),
hit AS (
  SELECT pid, layer, feature_no, label,
    sum(CASE WHEN (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
              AND px BETWEEN least(x1, x2) AND greatest(x1, x2) THEN 1 ELSE 0 END) AS on_edge,
    sum(CASE WHEN (y1 > py) <> (y2 > py) AND px < x1 + (py - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) AS crossings
  FROM pts JOIN e ON py BETWEEN least(y1, y2) AND greatest(y1, y2)
  GROUP BY pid, layer, feature_no, label)
SELECT pid, label FROM hit WHERE on_edge = 0 AND crossings % 2 = 1
"""


_AREA = """layer = 'service_area' AND feature_no = (SELECT min(feature_no) FROM zone_features WHERE layer = 'service_area')"""

IN_AREA = f"""
WITH t AS ({NUMBERED}),
s AS ({point_in_zones("SELECT provider || '|' || trip_id AS pid, lon_start AS px, lat_start AS py FROM t WHERE lat_start IS NOT NULL AND lon_start IS NOT NULL", _AREA)}),
e AS ({point_in_zones("SELECT provider || '|' || trip_id AS pid, lon_end AS px, lat_end AS py FROM t WHERE lat_end IS NOT NULL AND lon_end IS NOT NULL", _AREA)})
SELECT * FROM t WHERE provider || '|' || trip_id IN (SELECT pid FROM s) AND provider || '|' || trip_id IN (SELECT pid FROM e)
"""

SERVICE_AREA_FILTER = f"SELECT provider, trip_id, bike_id, epoch_start, epoch_end FROM ({IN_AREA})"


def _zone_join(layer: str, out: str) -> str:
    pts_s = "SELECT provider || '|' || trip_id AS pid, lon_start AS px, lat_start AS py FROM a"
    pts_e = "SELECT provider || '|' || trip_id AS pid, lon_end AS px, lat_end AS py FROM a"
    return f"""
WITH a AS ({IN_AREA}),
s AS (SELECT pid, min(label) AS label FROM ({point_in_zones(pts_s, f"layer = '{layer}'")}) GROUP BY pid),
e AS (SELECT pid, min(label) AS label FROM ({point_in_zones(pts_e, f"layer = '{layer}'")}) GROUP BY pid)
SELECT a.provider, a.trip_id, s.label AS {out}_start, e.label AS {out}_end
FROM a LEFT JOIN s ON s.pid = a.provider || '|' || a.trip_id LEFT JOIN e ON e.pid = a.provider || '|' || a.trip_id
"""


JOIN_NEIGHBORHOOD = _zone_join("neighborhoods", "neighborhood")
JOIN_WARD = _zone_join("wards", "ward")

# Battery text to percentage points: trailing '%' removed, plain decimal only.
_PCT = "CASE WHEN regexp_matches(rtrim({b}, '%'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(rtrim({b}, '%') AS DOUBLE) END"

BATTERY_FRACTION = f"""
SELECT DISTINCT battery, {_PCT.format(b='battery')} / 100.0 AS fraction FROM observations WHERE battery IS NOT NULL
"""

CLASSIFIED = f"""
SELECT *, epoch_end - epoch_start AS duration_s,
  CAST(round_even((epoch_end - epoch_start) / 60.0, 0) AS BIGINT) AS duration_min,
  coalesce({_PCT.format(b='battery_end')} - {_PCT.format(b='battery_start')} > 10, false) AS charged,
  CASE WHEN epoch_end - epoch_start < 600 THEN 'short_trip'
       WHEN epoch_end - epoch_start > 7200 THEN 'long_trip'
       WHEN coalesce({_PCT.format(b='battery_end')} - {_PCT.format(b='battery_start')} > 10, false) THEN 'charge'
       ELSE 'trip' END AS type
FROM ({IN_AREA})
"""

CHARGE_DETECTION = f"SELECT provider, trip_id, charged FROM ({CLASSIFIED})"
TRIP_DURATION = f"SELECT provider, trip_id, duration_s, duration_min FROM ({CLASSIFIED})"
TRIP_TYPE = f"SELECT provider, trip_id, type FROM ({CLASSIFIED})"

EPOCH_TO_TIMESTAMP = """
SELECT DISTINCT provider, epoch_s, make_timestamp(epoch_s * 1000000) AS ts FROM observations
"""

DAILY_ACTIVE_VEHICLES = """
SELECT provider, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date, count(DISTINCT bike_id) AS vehicles
FROM observations GROUP BY ALL
"""

FLEET_AVAILABILITY = f"""
SELECT provider, epoch_s, count(*) AS listed, count(*) FILTER (WHERE is_reserved) AS reserved,
  count(*) FILTER (WHERE is_disabled) AS disabled,
  count(*) FILTER (WHERE NOT coalesce(is_reserved, false) AND NOT coalesce(is_disabled, false)) AS available
FROM ({DEDUPED}) GROUP BY ALL
"""

ARRIVAL_LATENCY = """
SELECT provider, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS date, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) // 1000000 - epoch_s > 3600) AS late_rows,
  max(epoch_us(received_at) // 1000000 - epoch_s) AS max_delay_s
FROM observations GROUP BY ALL
"""

ID_GENERATION_FILTER = """
SELECT * FROM observations WHERE NOT (provider = 'lkv-zipp-scooters' AND regexp_full_match(bike_id, '[0-9]+'))
"""

VALIDATE_OBSERVATIONS = """
SELECT provider, bike_id, epoch_s, reason FROM (
  SELECT *, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'missing_position'
    WHEN lat = 0 AND lon = 0 THEN 'null_island'
    WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
    WHEN battery IS NOT NULL AND NOT (regexp_full_match(battery, '[0-9]{1,3}%')
         AND TRY_CAST(rtrim(battery, '%') AS INTEGER) <= 100) THEN 'bad_battery' END AS reason
  FROM observations) WHERE reason IS NOT NULL
"""

WEB_MERCATOR = """
SELECT DISTINCT lon, lat, 6378137.0 * radians(lon) AS x,
  CASE WHEN lat = 0 THEN 0.0 ELSE 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM observations WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

VEHICLES_BY_NEIGHBORHOOD = f"""
WITH d AS (SELECT * FROM ({DEDUPED}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
pos AS (SELECT DISTINCT lon, lat FROM d),
k AS (SELECT lon || '|' || lat AS pid, lon AS px, lat AS py FROM pos),
z AS (SELECT pid, min(label) AS label FROM ({point_in_zones("SELECT * FROM k", "layer = 'neighborhoods'")}) GROUP BY pid)
SELECT d.provider, make_timestamp((d.epoch_s - d.epoch_s % 3600) * 1000000) AS hour, z.label AS neighborhood,
  count(DISTINCT d.bike_id) AS vehicles
FROM d JOIN z ON z.pid = d.lon || '|' || d.lat GROUP BY ALL
"""
