-- The fleet_readiness table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM fleet_readiness),
p AS (SELECT "Vehicle_ID", "Make_and_Model", "Vehicle_Type", "Year_of_Manufacture", CAST("Vehicle_Age_Years" AS DOUBLE) AS "Vehicle_Age_Years", CASE WHEN (CAST("Usage_Hours" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Usage_Hours" END AS "Usage_Hours", "Route_Info", CASE WHEN (CAST("Load_Capacity" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Load_Capacity" END AS "Load_Capacity", CASE WHEN (CAST("Actual_Load" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Actual_Load" END AS "Actual_Load", "Load_Utilization_Pct", CASE WHEN (CAST("Fuel_Consumption" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Fuel_Consumption" END AS "Fuel_Consumption", "Fuel_per_Hour", CASE WHEN (CAST("Health_Score" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Health_Score" END AS "Health_Score", "Maintenance_Cost", "Days_Since_Last_Maintenance", "Failure_History", "Anomalies_Detected", "Diagnostic_Trouble_Code_Count", "Predictive_Score", "Road_Conditions", "Weather_Conditions", "Brake_Condition", "PCR", "UIR", "TPI", "MBF", "ADS", "OHI", "CMES", "UER", "Severity_Score", "Maintenance_Level_Code", "Maintenance_Severity_ID", "Historical_Maintenance_Cost", CASE WHEN (CAST("EV_Readiness_Score" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EV_Readiness_Score" END AS "EV_Readiness_Score", "Depot_Code", "Service_Notes" FROM d),
m AS (SELECT quantile_cont("Vehicle_Age_Years", 0.5) AS "m_Vehicle_Age_Years", quantile_cont("Usage_Hours", 0.5) AS "m_Usage_Hours", quantile_cont("Load_Capacity", 0.5) AS "m_Load_Capacity", quantile_cont("Actual_Load", 0.5) AS "m_Actual_Load", quantile_cont("Fuel_Consumption", 0.5) AS "m_Fuel_Consumption", quantile_cont("Health_Score", 0.5) AS "m_Health_Score", quantile_cont("EV_Readiness_Score", 0.5) AS "m_EV_Readiness_Score" FROM p),
k AS (SELECT p."Vehicle_ID" AS "Vehicle_ID", p."Make_and_Model" AS "Make_and_Model", CASE WHEN p."Vehicle_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Vehicle_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Vehicle_Type", p."Year_of_Manufacture" AS "Year_of_Manufacture", coalesce(p."Vehicle_Age_Years", m."m_Vehicle_Age_Years") AS "Vehicle_Age_Years", coalesce(p."Usage_Hours", m."m_Usage_Hours") AS "Usage_Hours", CASE WHEN p."Route_Info" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Route_Info", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Route_Info", coalesce(p."Load_Capacity", m."m_Load_Capacity") AS "Load_Capacity", coalesce(p."Actual_Load", m."m_Actual_Load") AS "Actual_Load", p."Load_Utilization_Pct" AS "Load_Utilization_Pct", coalesce(p."Fuel_Consumption", m."m_Fuel_Consumption") AS "Fuel_Consumption", p."Fuel_per_Hour" AS "Fuel_per_Hour", CASE WHEN coalesce(p."Health_Score", m."m_Health_Score") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."Health_Score", m."m_Health_Score") > 100.0::DOUBLE THEN 100.0::DOUBLE ELSE coalesce(p."Health_Score", m."m_Health_Score") END AS "Health_Score", p."Maintenance_Cost" AS "Maintenance_Cost", p."Days_Since_Last_Maintenance" AS "Days_Since_Last_Maintenance", p."Failure_History" AS "Failure_History", p."Anomalies_Detected" AS "Anomalies_Detected", p."Diagnostic_Trouble_Code_Count" AS "Diagnostic_Trouble_Code_Count", p."Predictive_Score" AS "Predictive_Score", CASE WHEN p."Road_Conditions" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Road_Conditions", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Road_Conditions", p."Weather_Conditions" AS "Weather_Conditions", p."Brake_Condition" AS "Brake_Condition", p."PCR" AS "PCR", p."UIR" AS "UIR", p."TPI" AS "TPI", p."MBF" AS "MBF", p."ADS" AS "ADS", p."OHI" AS "OHI", p."CMES" AS "CMES", p."UER" AS "UER", p."Severity_Score" AS "Severity_Score", p."Maintenance_Level_Code" AS "Maintenance_Level_Code", p."Maintenance_Severity_ID" AS "Maintenance_Severity_ID", p."Historical_Maintenance_Cost" AS "Historical_Maintenance_Cost", CASE WHEN coalesce(p."EV_Readiness_Score", m."m_EV_Readiness_Score") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."EV_Readiness_Score", m."m_EV_Readiness_Score") > 1.0::DOUBLE THEN 1.0::DOUBLE ELSE coalesce(p."EV_Readiness_Score", m."m_EV_Readiness_Score") END AS "EV_Readiness_Score", p."Depot_Code" AS "Depot_Code", p."Service_Notes" AS "Service_Notes" FROM p p CROSS JOIN m m),
f AS (SELECT quantile_cont("Fuel_Consumption", 0.25) AS "a_Fuel_Consumption", quantile_cont("Fuel_Consumption", 0.75) AS "b_Fuel_Consumption", quantile_cont("Usage_Hours", 0.25) AS "a_Usage_Hours", quantile_cont("Usage_Hours", 0.75) AS "b_Usage_Hours" FROM k)
SELECT k."Vehicle_ID", k."Make_and_Model", k."Vehicle_Type", k."Year_of_Manufacture", k."Vehicle_Age_Years", k."Usage_Hours", k."Route_Info", k."Load_Capacity", k."Actual_Load", k."Load_Utilization_Pct", k."Fuel_Consumption", k."Fuel_per_Hour", k."Health_Score", k."Maintenance_Cost", k."Days_Since_Last_Maintenance", k."Failure_History", k."Anomalies_Detected", k."Diagnostic_Trouble_Code_Count", k."Predictive_Score", k."Road_Conditions", k."Weather_Conditions", k."Brake_Condition", k."PCR", k."UIR", k."TPI", k."MBF", k."ADS", k."OHI", k."CMES", k."UER", k."Severity_Score", k."Maintenance_Level_Code", k."Maintenance_Severity_ID", k."Historical_Maintenance_Cost", k."EV_Readiness_Score", k."Depot_Code", k."Service_Notes", coalesce(k."Fuel_Consumption" < f."a_Fuel_Consumption" - 1.5::DOUBLE * (f."b_Fuel_Consumption" - f."a_Fuel_Consumption") OR k."Fuel_Consumption" > f."b_Fuel_Consumption" + 1.5::DOUBLE * (f."b_Fuel_Consumption" - f."a_Fuel_Consumption"), false) AS "Fuel_Consumption_outlier", coalesce(k."Usage_Hours" < f."a_Usage_Hours" - 1.5::DOUBLE * (f."b_Usage_Hours" - f."a_Usage_Hours") OR k."Usage_Hours" > f."b_Usage_Hours" + 1.5::DOUBLE * (f."b_Usage_Hours" - f."a_Usage_Hours"), false) AS "Usage_Hours_outlier"
FROM k k CROSS JOIN f f
