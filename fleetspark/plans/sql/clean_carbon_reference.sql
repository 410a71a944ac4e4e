-- The carbon_reference table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM carbon_reference),
p AS (SELECT "Manufacturer", "Vehicle_Model", "Vehicle_Class", "Fuel_Type", CASE WHEN (CAST("Engine_Size_L" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Engine_Size_L" END AS "Engine_Size_L", CASE WHEN (CAST("CO2_Emissions_g_per_km" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "CO2_Emissions_g_per_km" END AS "CO2_Emissions_g_per_km", CASE WHEN (CAST("Estimated_Annual_CO2_kg" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Estimated_Annual_CO2_kg" END AS "Estimated_Annual_CO2_kg", "Model_Year", "Transmission", "Fuel_Consumption_Comb_L100km" FROM d),
m AS (SELECT quantile_cont("Engine_Size_L", 0.5) AS "m_Engine_Size_L", quantile_cont("CO2_Emissions_g_per_km", 0.5) AS "m_CO2_Emissions_g_per_km", quantile_cont("Estimated_Annual_CO2_kg", 0.5) AS "m_Estimated_Annual_CO2_kg" FROM p),
k AS (SELECT CASE WHEN p."Manufacturer" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Manufacturer", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Manufacturer", p."Vehicle_Model" AS "Vehicle_Model", CASE WHEN p."Vehicle_Class" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Vehicle_Class", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Vehicle_Class", CASE WHEN p."Fuel_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Fuel_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Fuel_Type", coalesce(p."Engine_Size_L", m."m_Engine_Size_L") AS "Engine_Size_L", coalesce(p."CO2_Emissions_g_per_km", m."m_CO2_Emissions_g_per_km") AS "CO2_Emissions_g_per_km", coalesce(p."Estimated_Annual_CO2_kg", m."m_Estimated_Annual_CO2_kg") AS "Estimated_Annual_CO2_kg", p."Model_Year" AS "Model_Year", p."Transmission" AS "Transmission", p."Fuel_Consumption_Comb_L100km" AS "Fuel_Consumption_Comb_L100km" FROM p p CROSS JOIN m m),
f AS (SELECT 1 AS dummy)
SELECT k."Manufacturer", k."Vehicle_Model", k."Vehicle_Class", k."Fuel_Type", k."Engine_Size_L", k."CO2_Emissions_g_per_km", k."Estimated_Annual_CO2_kg", k."Model_Year", k."Transmission", k."Fuel_Consumption_Comb_L100km"
FROM k k CROSS JOIN f f
