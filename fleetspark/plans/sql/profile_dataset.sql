-- Quality score of each catalog table from null cells, duplicate rows and mostly-null columns.
SELECT 'battery' AS dataset, CAST(r AS BIGINT) AS rows, CAST(14 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 14, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 14.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "Battery_ID" IS NULL) + count(*) FILTER (WHERE "Cycle_Number" IS NULL) + count(*) FILTER (WHERE "Voltage_V" IS NULL OR (CAST("Voltage_V" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Temperature_C" IS NULL OR (CAST("Temperature_C" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Capacity_Ah" IS NULL OR (CAST("Capacity_Ah" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "State_of_Health" IS NULL OR (CAST("State_of_Health" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Remaining_Useful_Life_Cycles" IS NULL) + count(*) FILTER (WHERE "Is_End_of_Life" IS NULL) + count(*) FILTER (WHERE "Health_Zone" IS NULL) + count(*) FILTER (WHERE "Temperature_Zone" IS NULL) + count(*) FILTER (WHERE "Capacity_Fade_Pct" IS NULL OR (CAST("Capacity_Fade_Pct" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Voltage_Sag_V" IS NULL OR (CAST("Voltage_Sag_V" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Degradation_Rate" IS NULL OR (CAST("Degradation_Rate" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Cycle_Normalized" IS NULL OR (CAST("Cycle_Normalized" AS VARCHAR) LIKE '%nan')) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Battery_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Cycle_Number" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Voltage_V" IS NULL OR (CAST("Voltage_V" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Temperature_C" IS NULL OR (CAST("Temperature_C" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Capacity_Ah" IS NULL OR (CAST("Capacity_Ah" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "State_of_Health" IS NULL OR (CAST("State_of_Health" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Remaining_Useful_Life_Cycles" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Is_End_of_Life" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Health_Zone" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Temperature_Zone" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Capacity_Fade_Pct" IS NULL OR (CAST("Capacity_Fade_Pct" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Voltage_Sag_V" IS NULL OR (CAST("Voltage_Sag_V" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Degradation_Rate" IS NULL OR (CAST("Degradation_Rate" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Cycle_Normalized" IS NULL OR (CAST("Cycle_Normalized" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM battery)) AS dr FROM battery)
UNION ALL
SELECT 'carbon' AS dataset, CAST(r AS BIGINT) AS rows, CAST(17 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 17, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 17.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "Vehicle_ID" IS NULL) + count(*) FILTER (WHERE "Vehicle_Make_Model" IS NULL) + count(*) FILTER (WHERE "Vehicle_Type" IS NULL) + count(*) FILTER (WHERE "Route_Type" IS NULL) + count(*) FILTER (WHERE "Vehicle_Age_Years" IS NULL) + count(*) FILTER (WHERE "Fuel_Consumption_L100km" IS NULL OR (CAST("Fuel_Consumption_L100km" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Annual_CO2_Emissions_kg" IS NULL OR (CAST("Annual_CO2_Emissions_kg" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "EV_Readiness_Score" IS NULL OR (CAST("EV_Readiness_Score" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Total_Usage_Hours" IS NULL OR (CAST("Total_Usage_Hours" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Annual_Maintenance_Cost_USD" IS NULL OR (CAST("Annual_Maintenance_Cost_USD" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Vehicle_Health_Score" IS NULL OR (CAST("Vehicle_Health_Score" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "EV_Scenario_CO2_kg" IS NULL OR (CAST("EV_Scenario_CO2_kg" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Annual_CO2_Saving_kg" IS NULL OR (CAST("Annual_CO2_Saving_kg" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Net_Zero_Progress_Pct" IS NULL OR (CAST("Net_Zero_Progress_Pct" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Fuel_Type" IS NULL) + count(*) FILTER (WHERE "Annual_Distance_km" IS NULL OR (CAST("Annual_Distance_km" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Depot_Region" IS NULL) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Make_Model" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Route_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Age_Years" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Fuel_Consumption_L100km" IS NULL OR (CAST("Fuel_Consumption_L100km" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Annual_CO2_Emissions_kg" IS NULL OR (CAST("Annual_CO2_Emissions_kg" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "EV_Readiness_Score" IS NULL OR (CAST("EV_Readiness_Score" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Total_Usage_Hours" IS NULL OR (CAST("Total_Usage_Hours" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Annual_Maintenance_Cost_USD" IS NULL OR (CAST("Annual_Maintenance_Cost_USD" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Health_Score" IS NULL OR (CAST("Vehicle_Health_Score" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "EV_Scenario_CO2_kg" IS NULL OR (CAST("EV_Scenario_CO2_kg" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Annual_CO2_Saving_kg" IS NULL OR (CAST("Annual_CO2_Saving_kg" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Net_Zero_Progress_Pct" IS NULL OR (CAST("Net_Zero_Progress_Pct" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Fuel_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Annual_Distance_km" IS NULL OR (CAST("Annual_Distance_km" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Depot_Region" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM carbon)) AS dr FROM carbon)
UNION ALL
SELECT 'charging_sessions' AS dataset, CAST(r AS BIGINT) AS rows, CAST(20 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 20, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 20.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "User_ID" IS NULL) + count(*) FILTER (WHERE "Vehicle_Model" IS NULL) + count(*) FILTER (WHERE "Charging_Station_ID" IS NULL) + count(*) FILTER (WHERE "Charging_Station_Location" IS NULL) + count(*) FILTER (WHERE "Charger_Type" IS NULL) + count(*) FILTER (WHERE "User_Type" IS NULL) + count(*) FILTER (WHERE "Session_Start_Time" IS NULL) + count(*) FILTER (WHERE "Session_End_Time" IS NULL) + count(*) FILTER (WHERE "Battery_Capacity_kWh" IS NULL OR (CAST("Battery_Capacity_kWh" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Energy_Consumed_kWh" IS NULL OR (CAST("Energy_Consumed_kWh" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Charging_Duration_hrs" IS NULL OR (CAST("Charging_Duration_hrs" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Charging_Rate_kW" IS NULL OR (CAST("Charging_Rate_kW" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Charging_Cost_USD" IS NULL) + count(*) FILTER (WHERE "SOC_Start_Pct" IS NULL OR (CAST("SOC_Start_Pct" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "SOC_End_Pct" IS NULL OR (CAST("SOC_End_Pct" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Temperature_C" IS NULL OR (CAST("Temperature_C" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Charge_Added_kWh" IS NULL OR (CAST("Charge_Added_kWh" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Distance_Driven_km" IS NULL OR (CAST("Distance_Driven_km" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Vehicle_Age_years" IS NULL OR (CAST("Vehicle_Age_years" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Day_of_Week" IS NULL) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "User_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Model" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charging_Station_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charging_Station_Location" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charger_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "User_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Session_Start_Time" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Session_End_Time" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Battery_Capacity_kWh" IS NULL OR (CAST("Battery_Capacity_kWh" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Energy_Consumed_kWh" IS NULL OR (CAST("Energy_Consumed_kWh" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charging_Duration_hrs" IS NULL OR (CAST("Charging_Duration_hrs" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charging_Rate_kW" IS NULL OR (CAST("Charging_Rate_kW" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charging_Cost_USD" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "SOC_Start_Pct" IS NULL OR (CAST("SOC_Start_Pct" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "SOC_End_Pct" IS NULL OR (CAST("SOC_End_Pct" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Temperature_C" IS NULL OR (CAST("Temperature_C" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charge_Added_kWh" IS NULL OR (CAST("Charge_Added_kWh" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Distance_Driven_km" IS NULL OR (CAST("Distance_Driven_km" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Age_years" IS NULL OR (CAST("Vehicle_Age_years" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Day_of_Week" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM charging_sessions)) AS dr FROM charging_sessions)
UNION ALL
SELECT 'charging_stations' AS dataset, CAST(r AS BIGINT) AS rows, CAST(13 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 13, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 13.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "Station_ID" IS NULL) + count(*) FILTER (WHERE "Station_Name" IS NULL) + count(*) FILTER (WHERE "City" IS NULL) + count(*) FILTER (WHERE "State" IS NULL) + count(*) FILTER (WHERE "Charger_Type" IS NULL) + count(*) FILTER (WHERE "Total_Chargers" IS NULL) + count(*) FILTER (WHERE "Latitude" IS NULL OR (CAST("Latitude" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Longitude" IS NULL OR (CAST("Longitude" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Power_kW" IS NULL) + count(*) FILTER (WHERE "Availability_Pct" IS NULL OR (CAST("Availability_Pct" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Operator_Name" IS NULL) + count(*) FILTER (WHERE "Opening_Hours" IS NULL) + count(*) FILTER (WHERE "Access_Notes" IS NULL) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Station_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Station_Name" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "City" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "State" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Charger_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Total_Chargers" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Latitude" IS NULL OR (CAST("Latitude" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Longitude" IS NULL OR (CAST("Longitude" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Power_kW" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Availability_Pct" IS NULL OR (CAST("Availability_Pct" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Operator_Name" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Opening_Hours" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Access_Notes" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM charging_stations)) AS dr FROM charging_stations)
UNION ALL
SELECT 'fleet_readiness' AS dataset, CAST(r AS BIGINT) AS rows, CAST(37 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 37, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 37.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "Vehicle_ID" IS NULL) + count(*) FILTER (WHERE "Make_and_Model" IS NULL) + count(*) FILTER (WHERE "Vehicle_Type" IS NULL) + count(*) FILTER (WHERE "Year_of_Manufacture" IS NULL) + count(*) FILTER (WHERE "Vehicle_Age_Years" IS NULL) + count(*) FILTER (WHERE "Usage_Hours" IS NULL OR (CAST("Usage_Hours" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Route_Info" IS NULL) + count(*) FILTER (WHERE "Load_Capacity" IS NULL OR (CAST("Load_Capacity" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Actual_Load" IS NULL OR (CAST("Actual_Load" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Load_Utilization_Pct" IS NULL OR (CAST("Load_Utilization_Pct" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Fuel_Consumption" IS NULL OR (CAST("Fuel_Consumption" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Fuel_per_Hour" IS NULL OR (CAST("Fuel_per_Hour" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Health_Score" IS NULL OR (CAST("Health_Score" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Maintenance_Cost" IS NULL OR (CAST("Maintenance_Cost" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Days_Since_Last_Maintenance" IS NULL) + count(*) FILTER (WHERE "Failure_History" IS NULL) + count(*) FILTER (WHERE "Anomalies_Detected" IS NULL) + count(*) FILTER (WHERE "Diagnostic_Trouble_Code_Count" IS NULL) + count(*) FILTER (WHERE "Predictive_Score" IS NULL OR (CAST("Predictive_Score" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Road_Conditions" IS NULL) + count(*) FILTER (WHERE "Weather_Conditions" IS NULL) + count(*) FILTER (WHERE "Brake_Condition" IS NULL) + count(*) FILTER (WHERE "PCR" IS NULL OR (CAST("PCR" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "UIR" IS NULL OR (CAST("UIR" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "TPI" IS NULL OR (CAST("TPI" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "MBF" IS NULL OR (CAST("MBF" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "ADS" IS NULL OR (CAST("ADS" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "OHI" IS NULL OR (CAST("OHI" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "CMES" IS NULL OR (CAST("CMES" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "UER" IS NULL OR (CAST("UER" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Severity_Score" IS NULL OR (CAST("Severity_Score" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Maintenance_Level_Code" IS NULL) + count(*) FILTER (WHERE "Maintenance_Severity_ID" IS NULL) + count(*) FILTER (WHERE "Historical_Maintenance_Cost" IS NULL OR (CAST("Historical_Maintenance_Cost" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "EV_Readiness_Score" IS NULL OR (CAST("EV_Readiness_Score" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Depot_Code" IS NULL) + count(*) FILTER (WHERE "Service_Notes" IS NULL) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Make_and_Model" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Year_of_Manufacture" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Age_Years" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Usage_Hours" IS NULL OR (CAST("Usage_Hours" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Route_Info" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Load_Capacity" IS NULL OR (CAST("Load_Capacity" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Actual_Load" IS NULL OR (CAST("Actual_Load" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Load_Utilization_Pct" IS NULL OR (CAST("Load_Utilization_Pct" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Fuel_Consumption" IS NULL OR (CAST("Fuel_Consumption" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Fuel_per_Hour" IS NULL OR (CAST("Fuel_per_Hour" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Health_Score" IS NULL OR (CAST("Health_Score" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Maintenance_Cost" IS NULL OR (CAST("Maintenance_Cost" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Days_Since_Last_Maintenance" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Failure_History" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Anomalies_Detected" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Diagnostic_Trouble_Code_Count" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Predictive_Score" IS NULL OR (CAST("Predictive_Score" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Road_Conditions" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Weather_Conditions" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Brake_Condition" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "PCR" IS NULL OR (CAST("PCR" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "UIR" IS NULL OR (CAST("UIR" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "TPI" IS NULL OR (CAST("TPI" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "MBF" IS NULL OR (CAST("MBF" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "ADS" IS NULL OR (CAST("ADS" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "OHI" IS NULL OR (CAST("OHI" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "CMES" IS NULL OR (CAST("CMES" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "UER" IS NULL OR (CAST("UER" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Severity_Score" IS NULL OR (CAST("Severity_Score" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Maintenance_Level_Code" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Maintenance_Severity_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Historical_Maintenance_Cost" IS NULL OR (CAST("Historical_Maintenance_Cost" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "EV_Readiness_Score" IS NULL OR (CAST("EV_Readiness_Score" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Depot_Code" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Service_Notes" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_readiness)) AS dr FROM fleet_readiness)
UNION ALL
SELECT 'fleet_routes' AS dataset, CAST(r AS BIGINT) AS rows, CAST(16 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 16, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 16.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "Vehicle_ID" IS NULL) + count(*) FILTER (WHERE "Vehicle_Type" IS NULL) + count(*) FILTER (WHERE "Route_ID" IS NULL) + count(*) FILTER (WHERE "Date" IS NULL) + count(*) FILTER (WHERE "Start_Location" IS NULL) + count(*) FILTER (WHERE "End_Location" IS NULL) + count(*) FILTER (WHERE "Distance_km" IS NULL OR (CAST("Distance_km" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Average_Speed_kmh" IS NULL OR (CAST("Average_Speed_kmh" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Travel_Time_hrs" IS NULL OR (CAST("Travel_Time_hrs" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Number_of_Stops" IS NULL) + count(*) FILTER (WHERE "Road_Type" IS NULL) + count(*) FILTER (WHERE "Traffic_Level" IS NULL) + count(*) FILTER (WHERE "Payload_kg" IS NULL OR (CAST("Payload_kg" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Idle_Time_min" IS NULL OR (CAST("Idle_Time_min" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Driving_Efficiency_Score" IS NULL OR (CAST("Driving_Efficiency_Score" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Estimated_Fuel_L" IS NULL OR (CAST("Estimated_Fuel_L" AS VARCHAR) LIKE '%nan')) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Route_ID" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Date" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Start_Location" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "End_Location" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Distance_km" IS NULL OR (CAST("Distance_km" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Average_Speed_kmh" IS NULL OR (CAST("Average_Speed_kmh" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Travel_Time_hrs" IS NULL OR (CAST("Travel_Time_hrs" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Number_of_Stops" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Road_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Traffic_Level" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Payload_kg" IS NULL OR (CAST("Payload_kg" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Idle_Time_min" IS NULL OR (CAST("Idle_Time_min" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Driving_Efficiency_Score" IS NULL OR (CAST("Driving_Efficiency_Score" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Estimated_Fuel_L" IS NULL OR (CAST("Estimated_Fuel_L" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM fleet_routes)) AS dr FROM fleet_routes)
UNION ALL
SELECT 'carbon_reference' AS dataset, CAST(r AS BIGINT) AS rows, CAST(10 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 10, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 10.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "Manufacturer" IS NULL) + count(*) FILTER (WHERE "Vehicle_Model" IS NULL) + count(*) FILTER (WHERE "Vehicle_Class" IS NULL) + count(*) FILTER (WHERE "Fuel_Type" IS NULL) + count(*) FILTER (WHERE "Engine_Size_L" IS NULL OR (CAST("Engine_Size_L" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "CO2_Emissions_g_per_km" IS NULL OR (CAST("CO2_Emissions_g_per_km" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Estimated_Annual_CO2_kg" IS NULL OR (CAST("Estimated_Annual_CO2_kg" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Model_Year" IS NULL) + count(*) FILTER (WHERE "Transmission" IS NULL) + count(*) FILTER (WHERE "Fuel_Consumption_Comb_L100km" IS NULL OR (CAST("Fuel_Consumption_Comb_L100km" AS VARCHAR) LIKE '%nan')) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Manufacturer" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Model" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Vehicle_Class" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Fuel_Type" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Engine_Size_L" IS NULL OR (CAST("Engine_Size_L" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "CO2_Emissions_g_per_km" IS NULL OR (CAST("CO2_Emissions_g_per_km" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Estimated_Annual_CO2_kg" IS NULL OR (CAST("Estimated_Annual_CO2_kg" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Model_Year" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Transmission" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Fuel_Consumption_Comb_L100km" IS NULL OR (CAST("Fuel_Consumption_Comb_L100km" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM carbon_reference)) AS dr FROM carbon_reference)
UNION ALL
SELECT 'weather' AS dataset, CAST(r AS BIGINT) AS rows, CAST(14 AS BIGINT) AS columns, CAST(nc AS BIGINT) AS null_cells,
  CAST(r - dr AS BIGINT) AS duplicate_rows, CAST(sc AS BIGINT) AS sparse_columns,
  round_even((40.0::DOUBLE * (1.0::DOUBLE - nc / CAST(greatest(r * 14, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - (r - dr) / CAST(greatest(r, 1) AS DOUBLE)) + 30.0::DOUBLE * (1.0::DOUBLE - sc / 14.0::DOUBLE)) * 10, 0) / 10 AS quality_score
FROM (SELECT count(*) AS r, count(*) FILTER (WHERE "Date" IS NULL) + count(*) FILTER (WHERE "Year" IS NULL) + count(*) FILTER (WHERE "Month" IS NULL) + count(*) FILTER (WHERE "Season" IS NULL) + count(*) FILTER (WHERE "City" IS NULL) + count(*) FILTER (WHERE "Country" IS NULL) + count(*) FILTER (WHERE "Weather_Condition" IS NULL) + count(*) FILTER (WHERE "Temperature_C" IS NULL OR (CAST("Temperature_C" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Humidity_Pct" IS NULL OR (CAST("Humidity_Pct" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Precipitation_mm" IS NULL) + count(*) FILTER (WHERE "Wind_Speed_kmh" IS NULL OR (CAST("Wind_Speed_kmh" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Visibility_km" IS NULL OR (CAST("Visibility_km" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Pressure_hPa" IS NULL OR (CAST("Pressure_hPa" AS VARCHAR) LIKE '%nan')) + count(*) FILTER (WHERE "Air_Quality_Index" IS NULL) AS nc, CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Date" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Year" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Month" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Season" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "City" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Country" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Weather_Condition" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Temperature_C" IS NULL OR (CAST("Temperature_C" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Humidity_Pct" IS NULL OR (CAST("Humidity_Pct" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Precipitation_mm" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Wind_Speed_kmh" IS NULL OR (CAST("Wind_Speed_kmh" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Visibility_km" IS NULL OR (CAST("Visibility_km" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Pressure_hPa" IS NULL OR (CAST("Pressure_hPa" AS VARCHAR) LIKE '%nan')) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END + CASE WHEN round_even(CAST(count(*) FILTER (WHERE "Air_Quality_Index" IS NULL) AS DOUBLE) * 100.0::DOUBLE / greatest(count(*), 1) * 100, 0) / 100 > 20 THEN 1 ELSE 0 END AS sc, (SELECT count(*) FROM (SELECT DISTINCT * FROM weather)) AS dr FROM weather)
