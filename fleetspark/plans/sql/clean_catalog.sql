-- Shapes of the catalog tables before and after cleaning (cleaning removes exact duplicates and adds flag columns).
SELECT 'battery' AS dataset, CAST((SELECT count(*) FROM battery) AS BIGINT) AS rows_before, CAST(14 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM battery)) AS BIGINT) AS rows_after, CAST(17 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM battery) - (SELECT count(*) FROM (SELECT DISTINCT * FROM battery)) AS BIGINT) AS rows_removed
UNION ALL
SELECT 'carbon' AS dataset, CAST((SELECT count(*) FROM carbon) AS BIGINT) AS rows_before, CAST(17 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM carbon)) AS BIGINT) AS rows_after, CAST(19 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM carbon) - (SELECT count(*) FROM (SELECT DISTINCT * FROM carbon)) AS BIGINT) AS rows_removed
UNION ALL
SELECT 'charging_sessions' AS dataset, CAST((SELECT count(*) FROM charging_sessions) AS BIGINT) AS rows_before, CAST(20 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM charging_sessions)) AS BIGINT) AS rows_after, CAST(22 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM charging_sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charging_sessions)) AS BIGINT) AS rows_removed
UNION ALL
SELECT 'charging_stations' AS dataset, CAST((SELECT count(*) FROM charging_stations) AS BIGINT) AS rows_before, CAST(13 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM charging_stations)) AS BIGINT) AS rows_after, CAST(14 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM charging_stations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charging_stations)) AS BIGINT) AS rows_removed
UNION ALL
SELECT 'fleet_readiness' AS dataset, CAST((SELECT count(*) FROM fleet_readiness) AS BIGINT) AS rows_before, CAST(37 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_readiness)) AS BIGINT) AS rows_after, CAST(39 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM fleet_readiness) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_readiness)) AS BIGINT) AS rows_removed
UNION ALL
SELECT 'fleet_routes' AS dataset, CAST((SELECT count(*) FROM fleet_routes) AS BIGINT) AS rows_before, CAST(16 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_routes)) AS BIGINT) AS rows_after, CAST(18 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM fleet_routes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_routes)) AS BIGINT) AS rows_removed
UNION ALL
SELECT 'carbon_reference' AS dataset, CAST((SELECT count(*) FROM carbon_reference) AS BIGINT) AS rows_before, CAST(10 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM carbon_reference)) AS BIGINT) AS rows_after, CAST(10 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM carbon_reference) - (SELECT count(*) FROM (SELECT DISTINCT * FROM carbon_reference)) AS BIGINT) AS rows_removed
UNION ALL
SELECT 'weather' AS dataset, CAST((SELECT count(*) FROM weather) AS BIGINT) AS rows_before, CAST(14 AS BIGINT) AS columns_before, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM weather)) AS BIGINT) AS rows_after, CAST(16 AS BIGINT) AS columns_after, CAST((SELECT count(*) FROM weather) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather)) AS BIGINT) AS rows_removed
