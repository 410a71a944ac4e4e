-- The charging_sessions table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM charging_sessions),
p AS (SELECT "User_ID", "Vehicle_Model", "Charging_Station_ID", "Charging_Station_Location", "Charger_Type", "User_Type", CASE WHEN regexp_matches("Session_Start_Time", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$') THEN TRY_CAST(replace("Session_Start_Time", 'T', ' ') AS TIMESTAMP) END AS "Session_Start_Time", CASE WHEN regexp_matches("Session_End_Time", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$') THEN TRY_CAST(replace("Session_End_Time", 'T', ' ') AS TIMESTAMP) END AS "Session_End_Time", CASE WHEN (CAST("Battery_Capacity_kWh" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Battery_Capacity_kWh" END AS "Battery_Capacity_kWh", CASE WHEN (CAST("Energy_Consumed_kWh" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Energy_Consumed_kWh" END AS "Energy_Consumed_kWh", CASE WHEN (CAST("Charging_Duration_hrs" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Charging_Duration_hrs" END AS "Charging_Duration_hrs", CASE WHEN (CAST("Charging_Rate_kW" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Charging_Rate_kW" END AS "Charging_Rate_kW", CASE WHEN regexp_matches(regexp_replace("Charging_Cost_USD", '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace("Charging_Cost_USD", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "Charging_Cost_USD", CASE WHEN (CAST("SOC_Start_Pct" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "SOC_Start_Pct" END AS "SOC_Start_Pct", CASE WHEN (CAST("SOC_End_Pct" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "SOC_End_Pct" END AS "SOC_End_Pct", CASE WHEN (CAST("Temperature_C" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Temperature_C" END AS "Temperature_C", "Charge_Added_kWh", "Distance_Driven_km", "Vehicle_Age_years", "Day_of_Week" FROM d),
m AS (SELECT quantile_cont("Battery_Capacity_kWh", 0.5) AS "m_Battery_Capacity_kWh", quantile_cont("Energy_Consumed_kWh", 0.5) AS "m_Energy_Consumed_kWh", quantile_cont("Charging_Duration_hrs", 0.5) AS "m_Charging_Duration_hrs", quantile_cont("Charging_Rate_kW", 0.5) AS "m_Charging_Rate_kW", quantile_cont("Charging_Cost_USD", 0.5) AS "m_Charging_Cost_USD", quantile_cont("SOC_Start_Pct", 0.5) AS "m_SOC_Start_Pct", quantile_cont("SOC_End_Pct", 0.5) AS "m_SOC_End_Pct", quantile_cont("Temperature_C", 0.5) AS "m_Temperature_C" FROM p),
k AS (SELECT p."User_ID" AS "User_ID", p."Vehicle_Model" AS "Vehicle_Model", p."Charging_Station_ID" AS "Charging_Station_ID", p."Charging_Station_Location" AS "Charging_Station_Location", CASE WHEN p."Charger_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Charger_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Charger_Type", CASE WHEN p."User_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."User_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "User_Type", p."Session_Start_Time" AS "Session_Start_Time", p."Session_End_Time" AS "Session_End_Time", coalesce(p."Battery_Capacity_kWh", m."m_Battery_Capacity_kWh") AS "Battery_Capacity_kWh", coalesce(p."Energy_Consumed_kWh", m."m_Energy_Consumed_kWh") AS "Energy_Consumed_kWh", coalesce(p."Charging_Duration_hrs", m."m_Charging_Duration_hrs") AS "Charging_Duration_hrs", coalesce(p."Charging_Rate_kW", m."m_Charging_Rate_kW") AS "Charging_Rate_kW", coalesce(p."Charging_Cost_USD", m."m_Charging_Cost_USD") AS "Charging_Cost_USD", CASE WHEN coalesce(p."SOC_Start_Pct", m."m_SOC_Start_Pct") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."SOC_Start_Pct", m."m_SOC_Start_Pct") > 100.0::DOUBLE THEN 100.0::DOUBLE ELSE coalesce(p."SOC_Start_Pct", m."m_SOC_Start_Pct") END AS "SOC_Start_Pct", CASE WHEN coalesce(p."SOC_End_Pct", m."m_SOC_End_Pct") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."SOC_End_Pct", m."m_SOC_End_Pct") > 100.0::DOUBLE THEN 100.0::DOUBLE ELSE coalesce(p."SOC_End_Pct", m."m_SOC_End_Pct") END AS "SOC_End_Pct", coalesce(p."Temperature_C", m."m_Temperature_C") AS "Temperature_C", p."Charge_Added_kWh" AS "Charge_Added_kWh", p."Distance_Driven_km" AS "Distance_Driven_km", p."Vehicle_Age_years" AS "Vehicle_Age_years", p."Day_of_Week" AS "Day_of_Week" FROM p p CROSS JOIN m m),
f AS (SELECT quantile_cont("Charging_Rate_kW", 0.25) AS "a_Charging_Rate_kW", quantile_cont("Charging_Rate_kW", 0.75) AS "b_Charging_Rate_kW", quantile_cont("Energy_Consumed_kWh", 0.25) AS "a_Energy_Consumed_kWh", quantile_cont("Energy_Consumed_kWh", 0.75) AS "b_Energy_Consumed_kWh" FROM k)
SELECT k."User_ID", k."Vehicle_Model", k."Charging_Station_ID", k."Charging_Station_Location", k."Charger_Type", k."User_Type", k."Session_Start_Time", k."Session_End_Time", k."Battery_Capacity_kWh", k."Energy_Consumed_kWh", k."Charging_Duration_hrs", k."Charging_Rate_kW", k."Charging_Cost_USD", k."SOC_Start_Pct", k."SOC_End_Pct", k."Temperature_C", k."Charge_Added_kWh", k."Distance_Driven_km", k."Vehicle_Age_years", k."Day_of_Week", coalesce(k."Charging_Rate_kW" < f."a_Charging_Rate_kW" - 1.5::DOUBLE * (f."b_Charging_Rate_kW" - f."a_Charging_Rate_kW") OR k."Charging_Rate_kW" > f."b_Charging_Rate_kW" + 1.5::DOUBLE * (f."b_Charging_Rate_kW" - f."a_Charging_Rate_kW"), false) AS "Charging_Rate_kW_outlier", coalesce(k."Energy_Consumed_kWh" < f."a_Energy_Consumed_kWh" - 1.5::DOUBLE * (f."b_Energy_Consumed_kWh" - f."a_Energy_Consumed_kWh") OR k."Energy_Consumed_kWh" > f."b_Energy_Consumed_kWh" + 1.5::DOUBLE * (f."b_Energy_Consumed_kWh" - f."a_Energy_Consumed_kWh"), false) AS "Energy_Consumed_kWh_outlier"
FROM k k CROSS JOIN f f
