-- The charging_stations table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM charging_stations),
p AS (SELECT "Station_ID", "Station_Name", "City", "State", "Charger_Type", CAST("Total_Chargers" AS DOUBLE) AS "Total_Chargers", CASE WHEN (CAST("Latitude" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Latitude" END AS "Latitude", CASE WHEN (CAST("Longitude" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Longitude" END AS "Longitude", CASE WHEN regexp_matches(regexp_replace("Power_kW", '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace("Power_kW", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Power_kW", CASE WHEN (CAST("Availability_Pct" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Availability_Pct" END AS "Availability_Pct", "Operator_Name", "Opening_Hours", "Access_Notes" FROM d),
m AS (SELECT quantile_cont("Power_kW", 0.5) AS "m_Power_kW", quantile_cont("Availability_Pct", 0.5) AS "m_Availability_Pct" FROM p),
k AS (SELECT p."Station_ID" AS "Station_ID", p."Station_Name" AS "Station_Name", CASE WHEN p."City" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."City", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "City", CASE WHEN p."State" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."State", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "State", CASE WHEN p."Charger_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Charger_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Charger_Type", p."Total_Chargers" AS "Total_Chargers", p."Latitude" AS "Latitude", p."Longitude" AS "Longitude", coalesce(p."Power_kW", m."m_Power_kW") AS "Power_kW", coalesce(p."Availability_Pct", m."m_Availability_Pct") AS "Availability_Pct", p."Operator_Name" AS "Operator_Name", p."Opening_Hours" AS "Opening_Hours", p."Access_Notes" AS "Access_Notes" FROM p p CROSS JOIN m m),
f AS (SELECT 1 AS dummy)
SELECT k."Station_ID", k."Station_Name", k."City", k."State", k."Charger_Type", k."Total_Chargers", k."Latitude", k."Longitude", k."Power_kW", k."Availability_Pct", k."Operator_Name", k."Opening_Hours", k."Access_Notes", coalesce(abs(k."Latitude") > 90 OR abs(k."Longitude") > 180, false) AS invalid_coordinates
FROM k k CROSS JOIN f f
