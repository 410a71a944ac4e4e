-- The weather table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM weather),
p AS (SELECT CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$') THEN TRY_CAST(replace("Date", 'T', ' ') AS TIMESTAMP) END AS "Date", CAST("Year" AS DOUBLE) AS "Year", CAST("Month" AS DOUBLE) AS "Month", "Season", "City", "Country", "Weather_Condition", CASE WHEN (CAST("Temperature_C" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Temperature_C" END AS "Temperature_C", CASE WHEN (CAST("Humidity_Pct" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Humidity_Pct" END AS "Humidity_Pct", CASE WHEN regexp_matches(regexp_replace("Precipitation_mm", '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace("Precipitation_mm", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Precipitation_mm", CASE WHEN (CAST("Wind_Speed_kmh" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Wind_Speed_kmh" END AS "Wind_Speed_kmh", "Visibility_km", "Pressure_hPa", "Air_Quality_Index" FROM d),
m AS (SELECT quantile_cont("Year", 0.5) AS "m_Year", quantile_cont("Month", 0.5) AS "m_Month", quantile_cont("Temperature_C", 0.5) AS "m_Temperature_C", quantile_cont("Humidity_Pct", 0.5) AS "m_Humidity_Pct", quantile_cont("Precipitation_mm", 0.5) AS "m_Precipitation_mm", quantile_cont("Wind_Speed_kmh", 0.5) AS "m_Wind_Speed_kmh" FROM p),
k AS (SELECT p."Date" AS "Date", coalesce(p."Year", m."m_Year") AS "Year", coalesce(p."Month", m."m_Month") AS "Month", CASE WHEN p."Season" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Season", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Season", CASE WHEN p."City" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."City", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "City", CASE WHEN p."Country" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Country", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Country", CASE WHEN p."Weather_Condition" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Weather_Condition", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Weather_Condition", CASE WHEN coalesce(p."Temperature_C", m."m_Temperature_C") < -60.0::DOUBLE THEN -60.0::DOUBLE WHEN coalesce(p."Temperature_C", m."m_Temperature_C") > 60.0::DOUBLE THEN 60.0::DOUBLE ELSE coalesce(p."Temperature_C", m."m_Temperature_C") END AS "Temperature_C", CASE WHEN coalesce(p."Humidity_Pct", m."m_Humidity_Pct") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."Humidity_Pct", m."m_Humidity_Pct") > 100.0::DOUBLE THEN 100.0::DOUBLE ELSE coalesce(p."Humidity_Pct", m."m_Humidity_Pct") END AS "Humidity_Pct", coalesce(p."Precipitation_mm", m."m_Precipitation_mm") AS "Precipitation_mm", coalesce(p."Wind_Speed_kmh", m."m_Wind_Speed_kmh") AS "Wind_Speed_kmh", p."Visibility_km" AS "Visibility_km", p."Pressure_hPa" AS "Pressure_hPa", p."Air_Quality_Index" AS "Air_Quality_Index" FROM p p CROSS JOIN m m),
f AS (SELECT quantile_cont("Wind_Speed_kmh", 0.25) AS "a_Wind_Speed_kmh", quantile_cont("Wind_Speed_kmh", 0.75) AS "b_Wind_Speed_kmh", quantile_cont("Precipitation_mm", 0.25) AS "a_Precipitation_mm", quantile_cont("Precipitation_mm", 0.75) AS "b_Precipitation_mm" FROM k)
SELECT k."Date", k."Year", k."Month", k."Season", k."City", k."Country", k."Weather_Condition", k."Temperature_C", k."Humidity_Pct", k."Precipitation_mm", k."Wind_Speed_kmh", k."Visibility_km", k."Pressure_hPa", k."Air_Quality_Index", coalesce(k."Wind_Speed_kmh" < f."a_Wind_Speed_kmh" - 1.5::DOUBLE * (f."b_Wind_Speed_kmh" - f."a_Wind_Speed_kmh") OR k."Wind_Speed_kmh" > f."b_Wind_Speed_kmh" + 1.5::DOUBLE * (f."b_Wind_Speed_kmh" - f."a_Wind_Speed_kmh"), false) AS "Wind_Speed_kmh_outlier", coalesce(k."Precipitation_mm" < f."a_Precipitation_mm" - 1.5::DOUBLE * (f."b_Precipitation_mm" - f."a_Precipitation_mm") OR k."Precipitation_mm" > f."b_Precipitation_mm" + 1.5::DOUBLE * (f."b_Precipitation_mm" - f."a_Precipitation_mm"), false) AS "Precipitation_mm_outlier"
FROM k k CROSS JOIN f f
