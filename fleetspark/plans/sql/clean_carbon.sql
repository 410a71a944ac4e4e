-- The carbon table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM carbon),
p AS (SELECT "Vehicle_ID", "Vehicle_Make_Model", "Vehicle_Type", "Route_Type", CAST("Vehicle_Age_Years" AS DOUBLE) AS "Vehicle_Age_Years", CASE WHEN (CAST("Fuel_Consumption_L100km" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Fuel_Consumption_L100km" END AS "Fuel_Consumption_L100km", CASE WHEN (CAST("Annual_CO2_Emissions_kg" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Annual_CO2_Emissions_kg" END AS "Annual_CO2_Emissions_kg", CASE WHEN (CAST("EV_Readiness_Score" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EV_Readiness_Score" END AS "EV_Readiness_Score", CASE WHEN (CAST("Total_Usage_Hours" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Total_Usage_Hours" END AS "Total_Usage_Hours", CASE WHEN (CAST("Annual_Maintenance_Cost_USD" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Annual_Maintenance_Cost_USD" END AS "Annual_Maintenance_Cost_USD", CASE WHEN (CAST("Vehicle_Health_Score" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Vehicle_Health_Score" END AS "Vehicle_Health_Score", CASE WHEN (CAST("EV_Scenario_CO2_kg" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EV_Scenario_CO2_kg" END AS "EV_Scenario_CO2_kg", CASE WHEN (CAST("Annual_CO2_Saving_kg" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Annual_CO2_Saving_kg" END AS "Annual_CO2_Saving_kg", CASE WHEN (CAST("Net_Zero_Progress_Pct" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Net_Zero_Progress_Pct" END AS "Net_Zero_Progress_Pct", "Fuel_Type", "Annual_Distance_km", "Depot_Region" FROM d),
m AS (SELECT quantile_cont("Vehicle_Age_Years", 0.5) AS "m_Vehicle_Age_Years", quantile_cont("Fuel_Consumption_L100km", 0.5) AS "m_Fuel_Consumption_L100km", quantile_cont("Annual_CO2_Emissions_kg", 0.5) AS "m_Annual_CO2_Emissions_kg", quantile_cont("EV_Readiness_Score", 0.5) AS "m_EV_Readiness_Score", quantile_cont("Total_Usage_Hours", 0.5) AS "m_Total_Usage_Hours", quantile_cont("Annual_Maintenance_Cost_USD", 0.5) AS "m_Annual_Maintenance_Cost_USD", quantile_cont("Vehicle_Health_Score", 0.5) AS "m_Vehicle_Health_Score", quantile_cont("EV_Scenario_CO2_kg", 0.5) AS "m_EV_Scenario_CO2_kg", quantile_cont("Annual_CO2_Saving_kg", 0.5) AS "m_Annual_CO2_Saving_kg", quantile_cont("Net_Zero_Progress_Pct", 0.5) AS "m_Net_Zero_Progress_Pct" FROM p),
k AS (SELECT p."Vehicle_ID" AS "Vehicle_ID", p."Vehicle_Make_Model" AS "Vehicle_Make_Model", CASE WHEN p."Vehicle_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Vehicle_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Vehicle_Type", CASE WHEN p."Route_Type" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Route_Type", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Route_Type", coalesce(p."Vehicle_Age_Years", m."m_Vehicle_Age_Years") AS "Vehicle_Age_Years", coalesce(p."Fuel_Consumption_L100km", m."m_Fuel_Consumption_L100km") AS "Fuel_Consumption_L100km", coalesce(p."Annual_CO2_Emissions_kg", m."m_Annual_CO2_Emissions_kg") AS "Annual_CO2_Emissions_kg", CASE WHEN coalesce(p."EV_Readiness_Score", m."m_EV_Readiness_Score") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."EV_Readiness_Score", m."m_EV_Readiness_Score") > 1.0::DOUBLE THEN 1.0::DOUBLE ELSE coalesce(p."EV_Readiness_Score", m."m_EV_Readiness_Score") END AS "EV_Readiness_Score", coalesce(p."Total_Usage_Hours", m."m_Total_Usage_Hours") AS "Total_Usage_Hours", coalesce(p."Annual_Maintenance_Cost_USD", m."m_Annual_Maintenance_Cost_USD") AS "Annual_Maintenance_Cost_USD", CASE WHEN coalesce(p."Vehicle_Health_Score", m."m_Vehicle_Health_Score") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."Vehicle_Health_Score", m."m_Vehicle_Health_Score") > 100.0::DOUBLE THEN 100.0::DOUBLE ELSE coalesce(p."Vehicle_Health_Score", m."m_Vehicle_Health_Score") END AS "Vehicle_Health_Score", coalesce(p."EV_Scenario_CO2_kg", m."m_EV_Scenario_CO2_kg") AS "EV_Scenario_CO2_kg", coalesce(p."Annual_CO2_Saving_kg", m."m_Annual_CO2_Saving_kg") AS "Annual_CO2_Saving_kg", CASE WHEN coalesce(p."Net_Zero_Progress_Pct", m."m_Net_Zero_Progress_Pct") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."Net_Zero_Progress_Pct", m."m_Net_Zero_Progress_Pct") > 100.0::DOUBLE THEN 100.0::DOUBLE ELSE coalesce(p."Net_Zero_Progress_Pct", m."m_Net_Zero_Progress_Pct") END AS "Net_Zero_Progress_Pct", p."Fuel_Type" AS "Fuel_Type", p."Annual_Distance_km" AS "Annual_Distance_km", p."Depot_Region" AS "Depot_Region" FROM p p CROSS JOIN m m),
f AS (SELECT quantile_cont("Annual_CO2_Emissions_kg", 0.25) AS "a_Annual_CO2_Emissions_kg", quantile_cont("Annual_CO2_Emissions_kg", 0.75) AS "b_Annual_CO2_Emissions_kg", quantile_cont("Annual_CO2_Saving_kg", 0.25) AS "a_Annual_CO2_Saving_kg", quantile_cont("Annual_CO2_Saving_kg", 0.75) AS "b_Annual_CO2_Saving_kg" FROM k)
SELECT k."Vehicle_ID", k."Vehicle_Make_Model", k."Vehicle_Type", k."Route_Type", k."Vehicle_Age_Years", k."Fuel_Consumption_L100km", k."Annual_CO2_Emissions_kg", k."EV_Readiness_Score", k."Total_Usage_Hours", k."Annual_Maintenance_Cost_USD", k."Vehicle_Health_Score", k."EV_Scenario_CO2_kg", k."Annual_CO2_Saving_kg", k."Net_Zero_Progress_Pct", k."Fuel_Type", k."Annual_Distance_km", k."Depot_Region", coalesce(k."Annual_CO2_Emissions_kg" < f."a_Annual_CO2_Emissions_kg" - 1.5::DOUBLE * (f."b_Annual_CO2_Emissions_kg" - f."a_Annual_CO2_Emissions_kg") OR k."Annual_CO2_Emissions_kg" > f."b_Annual_CO2_Emissions_kg" + 1.5::DOUBLE * (f."b_Annual_CO2_Emissions_kg" - f."a_Annual_CO2_Emissions_kg"), false) AS "Annual_CO2_Emissions_kg_outlier", coalesce(k."Annual_CO2_Saving_kg" < f."a_Annual_CO2_Saving_kg" - 1.5::DOUBLE * (f."b_Annual_CO2_Saving_kg" - f."a_Annual_CO2_Saving_kg") OR k."Annual_CO2_Saving_kg" > f."b_Annual_CO2_Saving_kg" + 1.5::DOUBLE * (f."b_Annual_CO2_Saving_kg" - f."a_Annual_CO2_Saving_kg"), false) AS "Annual_CO2_Saving_kg_outlier"
FROM k k CROSS JOIN f f
