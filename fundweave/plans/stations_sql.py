"""Plain-SQL statements of the station jobs, used by the tests."""

STATION_LATEST_STATUS = """
SELECT s.station_id, i.name, i.capacity, s.num_bikes_available, s.num_docks_available,
       s.is_renting, s.is_returning, s.last_reported, s.fetched_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
                                   ORDER BY last_reported DESC, fetched_at DESC) AS rn
      FROM station_status) s
LEFT JOIN station_information i ON i.station_id = s.station_id
WHERE s.rn = 1
"""

STATION_OBJECT_IMPORT = """
SELECT 'station_information' AS object_name, 'bike.station_information' AS table_name,
       COUNT(*) AS row_count FROM station_information
UNION ALL
SELECT 'station_status', 'bike.station_status', COUNT(*) FROM station_status
"""

STATION_STATUS_STREAM_IMPORT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, last_reported ORDER BY fetched_at) AS rn
  FROM station_status) WHERE rn = 1
"""

STATION_HOURLY_AVAILABILITY = """
WITH r AS (SELECT station_id, last_reported,
                  arg_min(num_bikes_available, fetched_at) AS bikes,
                  arg_min(num_docks_available, fetched_at) AS docks
           FROM station_status GROUP BY station_id, last_reported)
SELECT station_id, CAST(hour(last_reported) AS INTEGER) AS hour_of_day, COUNT(*) AS reports,
       AVG(bikes) AS avg_bikes_available, AVG(docks) AS avg_docks_available
FROM r GROUP BY station_id, hour(last_reported)
"""

STATION_OUTAGE_PERIODS = """
WITH r AS (
  SELECT station_id, last_reported,
         arg_min(num_bikes_available = 0 OR NOT is_renting, fetched_at) AS down
  FROM station_status GROUP BY station_id, last_reported),
g AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY last_reported)
          - ROW_NUMBER() OVER (PARTITION BY station_id, down ORDER BY last_reported) AS grp
  FROM r)
SELECT station_id, MIN(last_reported) AS outage_start, MAX(last_reported) AS outage_end,
       COUNT(*) AS reports,
       (epoch(MAX(last_reported)) - epoch(MIN(last_reported))) / 60.0 AS minutes
FROM g WHERE down GROUP BY station_id, grp
"""

STATION_CAPACITY_MISMATCH = """
WITH r AS (
  SELECT station_id, last_reported,
         arg_min(num_bikes_available + COALESCE(num_bikes_disabled, 0)
                 + COALESCE(num_docks_disabled, 0) + num_docks_available, fetched_at) AS total
  FROM station_status GROUP BY station_id, last_reported)
SELECT r.station_id, i.capacity, COUNT(*) AS reports,
       COUNT(CASE WHEN r.total <> i.capacity THEN 1 END) AS mismatched_reports
FROM r JOIN station_information i ON i.station_id = r.station_id
WHERE i.capacity IS NOT NULL
GROUP BY r.station_id, i.capacity
HAVING COUNT(CASE WHEN r.total <> i.capacity THEN 1 END) > 0
"""

# Spells of 30 minutes or more without bikes, as the reports that were newest on arrival say.
STATION_EMPTY_ALERTS = """
WITH arrived AS (
  SELECT DISTINCT station_id, fetched_at, last_reported, num_bikes_available = 0 AS empty FROM station_status),
known AS (
  SELECT * FROM arrived QUALIFY last_reported >= COALESCE(MAX(last_reported) OVER (
    PARTITION BY station_id ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), last_reported)),
turns AS (
  SELECT * FROM known QUALIFY empty IS DISTINCT FROM LAG(empty) OVER (PARTITION BY station_id ORDER BY fetched_at)),
spells AS (
  SELECT *, LEAD(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at) AS ended_at FROM turns)
SELECT station_id, fetched_at AS empty_since, fetched_at + INTERVAL 30 MINUTE AS alert_at
FROM spells WHERE empty AND (ended_at IS NULL OR ended_at >= fetched_at + INTERVAL 30 MINUTE)
"""

STATION_NEIGHBOURS = """
WITH latest AS (
  SELECT * FROM station_status
  QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY last_reported DESC, fetched_at DESC) = 1),
placed AS (SELECT station_id, radians(lat) AS lat, radians(lon) AS lon FROM station_information WHERE lat <> 0 OR lon <> 0),
pairs AS (
  SELECT a.station_id, b.station_id AS other,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
              + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM placed a JOIN placed b ON a.station_id <> b.station_id),
bikes AS (SELECT p.* FROM pairs p JOIN latest l ON l.station_id = other WHERE is_renting AND num_bikes_available > 0
          QUALIFY ROW_NUMBER() OVER (PARTITION BY p.station_id ORDER BY distance_m, other) = 1),
docks AS (SELECT p.* FROM pairs p JOIN latest l ON l.station_id = other WHERE is_returning AND num_docks_available > 0
          QUALIFY ROW_NUMBER() OVER (PARTITION BY p.station_id ORDER BY distance_m, other) = 1)
SELECT p.station_id, b.other AS bike_station_id, b.distance_m AS bike_distance_m,
       d.other AS dock_station_id, d.distance_m AS dock_distance_m
FROM placed p LEFT JOIN bikes b ON b.station_id = p.station_id LEFT JOIN docks d ON d.station_id = p.station_id
"""
