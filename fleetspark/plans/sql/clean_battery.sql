-- The battery table after its cleaning recipe: exact duplicates dropped, dates parsed, numbers coerced,
-- nulls filled with column medians, values clipped, text title-cased and outliers flagged by quartile fences.
WITH d AS (SELECT DISTINCT * FROM battery),
p AS (SELECT "Battery_ID", CAST("Cycle_Number" AS DOUBLE) AS "Cycle_Number", CASE WHEN (CAST("Voltage_V" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Voltage_V" END AS "Voltage_V", CASE WHEN (CAST("Temperature_C" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Temperature_C" END AS "Temperature_C", CASE WHEN (CAST("Capacity_Ah" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Capacity_Ah" END AS "Capacity_Ah", CASE WHEN (CAST("State_of_Health" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "State_of_Health" END AS "State_of_Health", CAST("Remaining_Useful_Life_Cycles" AS DOUBLE) AS "Remaining_Useful_Life_Cycles", "Is_End_of_Life", "Health_Zone", "Temperature_Zone", CASE WHEN (CAST("Capacity_Fade_Pct" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Capacity_Fade_Pct" END AS "Capacity_Fade_Pct", CASE WHEN (CAST("Voltage_Sag_V" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Voltage_Sag_V" END AS "Voltage_Sag_V", CASE WHEN (CAST("Degradation_Rate" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Degradation_Rate" END AS "Degradation_Rate", "Cycle_Normalized" FROM d),
m AS (SELECT quantile_cont("Cycle_Number", 0.5) AS "m_Cycle_Number", quantile_cont("Remaining_Useful_Life_Cycles", 0.5) AS "m_Remaining_Useful_Life_Cycles", quantile_cont("Voltage_V", 0.5) AS "m_Voltage_V", quantile_cont("Temperature_C", 0.5) AS "m_Temperature_C", quantile_cont("Capacity_Ah", 0.5) AS "m_Capacity_Ah", quantile_cont("State_of_Health", 0.5) AS "m_State_of_Health", quantile_cont("Capacity_Fade_Pct", 0.5) AS "m_Capacity_Fade_Pct", quantile_cont("Voltage_Sag_V", 0.5) AS "m_Voltage_Sag_V", quantile_cont("Degradation_Rate", 0.5) AS "m_Degradation_Rate" FROM p),
k AS (SELECT p."Battery_ID" AS "Battery_ID", coalesce(p."Cycle_Number", m."m_Cycle_Number") AS "Cycle_Number", coalesce(p."Voltage_V", m."m_Voltage_V") AS "Voltage_V", coalesce(p."Temperature_C", m."m_Temperature_C") AS "Temperature_C", coalesce(p."Capacity_Ah", m."m_Capacity_Ah") AS "Capacity_Ah", CASE WHEN coalesce(p."State_of_Health", m."m_State_of_Health") < 0.0::DOUBLE THEN 0.0::DOUBLE WHEN coalesce(p."State_of_Health", m."m_State_of_Health") > 1.0::DOUBLE THEN 1.0::DOUBLE ELSE coalesce(p."State_of_Health", m."m_State_of_Health") END AS "State_of_Health", coalesce(p."Remaining_Useful_Life_Cycles", m."m_Remaining_Useful_Life_Cycles") AS "Remaining_Useful_Life_Cycles", p."Is_End_of_Life" AS "Is_End_of_Life", CASE WHEN p."Health_Zone" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Health_Zone", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Health_Zone", CASE WHEN p."Temperature_Zone" IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(p."Temperature_Zone", '^\s+|\s+$', '', 'g')), '[^\pL]*\pL*'), lambda p: regexp_extract(p, '^[^\pL]*') || upper(left(regexp_extract(p, '\pL*$'), 1)) || substr(regexp_extract(p, '\pL*$'), 2)), '') END AS "Temperature_Zone", coalesce(p."Capacity_Fade_Pct", m."m_Capacity_Fade_Pct") AS "Capacity_Fade_Pct", coalesce(p."Voltage_Sag_V", m."m_Voltage_Sag_V") AS "Voltage_Sag_V", coalesce(p."Degradation_Rate", m."m_Degradation_Rate") AS "Degradation_Rate", p."Cycle_Normalized" AS "Cycle_Normalized" FROM p p CROSS JOIN m m),
f AS (SELECT quantile_cont("Voltage_V", 0.25) AS "a_Voltage_V", quantile_cont("Voltage_V", 0.75) AS "b_Voltage_V", quantile_cont("Temperature_C", 0.25) AS "a_Temperature_C", quantile_cont("Temperature_C", 0.75) AS "b_Temperature_C", quantile_cont("Capacity_Ah", 0.25) AS "a_Capacity_Ah", quantile_cont("Capacity_Ah", 0.75) AS "b_Capacity_Ah" FROM k)
SELECT k."Battery_ID", k."Cycle_Number", k."Voltage_V", k."Temperature_C", k."Capacity_Ah", k."State_of_Health", k."Remaining_Useful_Life_Cycles", k."Is_End_of_Life", k."Health_Zone", k."Temperature_Zone", k."Capacity_Fade_Pct", k."Voltage_Sag_V", k."Degradation_Rate", k."Cycle_Normalized", coalesce(k."Voltage_V" < f."a_Voltage_V" - 1.5::DOUBLE * (f."b_Voltage_V" - f."a_Voltage_V") OR k."Voltage_V" > f."b_Voltage_V" + 1.5::DOUBLE * (f."b_Voltage_V" - f."a_Voltage_V"), false) AS "Voltage_V_outlier", coalesce(k."Temperature_C" < f."a_Temperature_C" - 1.5::DOUBLE * (f."b_Temperature_C" - f."a_Temperature_C") OR k."Temperature_C" > f."b_Temperature_C" + 1.5::DOUBLE * (f."b_Temperature_C" - f."a_Temperature_C"), false) AS "Temperature_C_outlier", coalesce(k."Capacity_Ah" < f."a_Capacity_Ah" - 1.5::DOUBLE * (f."b_Capacity_Ah" - f."a_Capacity_Ah") OR k."Capacity_Ah" > f."b_Capacity_Ah" + 1.5::DOUBLE * (f."b_Capacity_Ah" - f."a_Capacity_Ah"), false) AS "Capacity_Ah_outlier"
FROM k k CROSS JOIN f f
