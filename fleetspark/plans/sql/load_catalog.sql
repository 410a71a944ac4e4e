-- Rows and columns of every catalog table.
SELECT 'battery' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(14 AS BIGINT) AS columns FROM battery
UNION ALL
SELECT 'carbon' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(17 AS BIGINT) AS columns FROM carbon
UNION ALL
SELECT 'charging_sessions' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(20 AS BIGINT) AS columns FROM charging_sessions
UNION ALL
SELECT 'charging_stations' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(13 AS BIGINT) AS columns FROM charging_stations
UNION ALL
SELECT 'fleet_readiness' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(37 AS BIGINT) AS columns FROM fleet_readiness
UNION ALL
SELECT 'fleet_routes' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(16 AS BIGINT) AS columns FROM fleet_routes
UNION ALL
SELECT 'carbon_reference' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(10 AS BIGINT) AS columns FROM carbon_reference
UNION ALL
SELECT 'weather' AS dataset, CAST(count(*) AS BIGINT) AS rows, CAST(14 AS BIGINT) AS columns FROM weather
