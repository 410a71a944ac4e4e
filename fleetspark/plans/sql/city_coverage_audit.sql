-- Route counts per trimmed origin and whether a station with valid coordinates has that exact city.
WITH r AS (
  SELECT coalesce(regexp_replace(Start_Location, '^\s+|\s+$', '', 'g'), '') AS origin FROM fleet_routes
), c AS (SELECT origin, count(*) AS n FROM r GROUP BY origin),
t AS (SELECT count(*) AS total FROM fleet_routes),
s AS (
  SELECT DISTINCT City FROM charging_stations
  WHERE City IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
    AND NOT (CAST(Latitude AS VARCHAR) LIKE '%nan') AND NOT (CAST(Longitude AS VARCHAR) LIKE '%nan')
)
SELECT c.origin, CAST(c.n AS BIGINT) AS route_count,
       round_even(CAST(c.n AS DOUBLE) * CAST(100 AS DOUBLE) / t.total * 100, 0) / 100 AS route_share_pct,
       s.City IS NOT NULL AS has_stations
FROM c CROSS JOIN t LEFT JOIN s ON s.City = c.origin
