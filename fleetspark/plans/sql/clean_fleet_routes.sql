-- The fleet_routes table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM fleet_routes),
p AS (SELECT "Vehicle_ID", "Vehicle_Type", "Route_ID", CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$') THEN TRY_CAST(replace("Date", 'T', ' ') AS TIMESTAMP) END AS "Date", "Start_Location", "End_Location", CASE WHEN (CAST("Distance_km" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Distance_km" END AS "Distance_km", CASE WHEN (CAST("Average_Speed_kmh" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Average_Speed_kmh" END AS "Average_Speed_kmh", CASE WHEN (CAST("Travel_Time_hrs" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Travel_Time_hrs" END AS "Travel_Time_hrs", "Number_of_Stops", "Road_Type", "Traffic_Level", CASE WHEN (CAST("Payload_kg" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Payload_kg" END AS "Payload_kg", CASE WHEN (CAST("Idle_Time_min" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Idle_Time_min" END AS "Idle_Time_min", "Driving_Efficiency_Score", CASE WHEN (CAST("Estimated_Fuel_L" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Estimated_Fuel_L" END AS "Estimated_Fuel_L" FROM d),
m AS (SELECT quantile_cont("Distance_km", 0.5) AS "m_Distance_km", quantile_cont("Average_Speed_kmh", 0.5) AS "m_Average_Speed_kmh", quantile_cont("Travel_Time_hrs", 0.5) AS "m_Travel_Time_hrs", quantile_cont("Payload_kg", 0.5) AS "m_Payload_kg", quantile_cont("Idle_Time_min", 0.5) AS "m_Idle_Time_min", quantile_cont("Estimated_Fuel_L", 0.5) AS "m_Estimated_Fuel_L" FROM p),
k AS (SELECT p."Vehicle_ID" AS "Vehicle_ID", CASE WHEN p."Vehicle_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Vehicle_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Vehicle_Type", p."Route_ID" AS "Route_ID", p."Date" AS "Date", p."Start_Location" AS "Start_Location", p."End_Location" AS "End_Location", coalesce(p."Distance_km", m."m_Distance_km") AS "Distance_km", coalesce(p."Average_Speed_kmh", m."m_Average_Speed_kmh") AS "Average_Speed_kmh", coalesce(p."Travel_Time_hrs", m."m_Travel_Time_hrs") AS "Travel_Time_hrs", p."Number_of_Stops" AS "Number_of_Stops", CASE WHEN p."Road_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Road_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Road_Type", CASE WHEN p."Traffic_Level" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Traffic_Level", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Traffic_Level", coalesce(p."Payload_kg", m."m_Payload_kg") AS "Payload_kg", coalesce(p."Idle_Time_min", m."m_Idle_Time_min") AS "Idle_Time_min", p."Driving_Efficiency_Score" AS "Driving_Efficiency_Score", coalesce(p."Estimated_Fuel_L", m."m_Estimated_Fuel_L") AS "Estimated_Fuel_L" FROM p p CROSS JOIN m m),
f AS (SELECT quantile_cont("Distance_km", 0.25) AS "a_Distance_km", quantile_cont("Distance_km", 0.75) AS "b_Distance_km", quantile_cont("Average_Speed_kmh", 0.25) AS "a_Average_Speed_kmh", quantile_cont("Average_Speed_kmh", 0.75) AS "b_Average_Speed_kmh" FROM k)
SELECT k."Vehicle_ID", k."Vehicle_Type", k."Route_ID", k."Date", k."Start_Location", k."End_Location", k."Distance_km", k."Average_Speed_kmh", k."Travel_Time_hrs", k."Number_of_Stops", k."Road_Type", k."Traffic_Level", k."Payload_kg", k."Idle_Time_min", k."Driving_Efficiency_Score", k."Estimated_Fuel_L", coalesce(k."Distance_km" < f."a_Distance_km" - 1.5::DOUBLE * (f."b_Distance_km" - f."a_Distance_km") OR k."Distance_km" > f."b_Distance_km" + 1.5::DOUBLE * (f."b_Distance_km" - f."a_Distance_km"), false) AS "Distance_km_outlier", coalesce(k."Average_Speed_kmh" < f."a_Average_Speed_kmh" - 1.5::DOUBLE * (f."b_Average_Speed_kmh" - f."a_Average_Speed_kmh") OR k."Average_Speed_kmh" > f."b_Average_Speed_kmh" + 1.5::DOUBLE * (f."b_Average_Speed_kmh" - f."a_Average_Speed_kmh"), false) AS "Average_Speed_kmh_outlier"
FROM k k CROSS JOIN f f
