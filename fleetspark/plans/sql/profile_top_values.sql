-- The five most frequent values of every text column of every catalog table, ties by value.
WITH v AS (
SELECT 'battery' AS dataset, 'Health_Zone' AS column_name, "Health_Zone" AS value, count(*) AS n FROM battery WHERE "Health_Zone" IS NOT NULL GROUP BY "Health_Zone"
UNION ALL
SELECT 'battery' AS dataset, 'Temperature_Zone' AS column_name, "Temperature_Zone" AS value, count(*) AS n FROM battery WHERE "Temperature_Zone" IS NOT NULL GROUP BY "Temperature_Zone"
UNION ALL
SELECT 'carbon' AS dataset, 'Vehicle_Make_Model' AS column_name, "Vehicle_Make_Model" AS value, count(*) AS n FROM carbon WHERE "Vehicle_Make_Model" IS NOT NULL GROUP BY "Vehicle_Make_Model"
UNION ALL
SELECT 'carbon' AS dataset, 'Vehicle_Type' AS column_name, "Vehicle_Type" AS value, count(*) AS n FROM carbon WHERE "Vehicle_Type" IS NOT NULL GROUP BY "Vehicle_Type"
UNION ALL
SELECT 'carbon' AS dataset, 'Route_Type' AS column_name, "Route_Type" AS value, count(*) AS n FROM carbon WHERE "Route_Type" IS NOT NULL GROUP BY "Route_Type"
UNION ALL
SELECT 'carbon' AS dataset, 'Fuel_Type' AS column_name, "Fuel_Type" AS value, count(*) AS n FROM carbon WHERE "Fuel_Type" IS NOT NULL GROUP BY "Fuel_Type"
UNION ALL
SELECT 'carbon' AS dataset, 'Depot_Region' AS column_name, "Depot_Region" AS value, count(*) AS n FROM carbon WHERE "Depot_Region" IS NOT NULL GROUP BY "Depot_Region"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'User_ID' AS column_name, "User_ID" AS value, count(*) AS n FROM charging_sessions WHERE "User_ID" IS NOT NULL GROUP BY "User_ID"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Vehicle_Model' AS column_name, "Vehicle_Model" AS value, count(*) AS n FROM charging_sessions WHERE "Vehicle_Model" IS NOT NULL GROUP BY "Vehicle_Model"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Charging_Station_ID' AS column_name, "Charging_Station_ID" AS value, count(*) AS n FROM charging_sessions WHERE "Charging_Station_ID" IS NOT NULL GROUP BY "Charging_Station_ID"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Charging_Station_Location' AS column_name, "Charging_Station_Location" AS value, count(*) AS n FROM charging_sessions WHERE "Charging_Station_Location" IS NOT NULL GROUP BY "Charging_Station_Location"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Charger_Type' AS column_name, "Charger_Type" AS value, count(*) AS n FROM charging_sessions WHERE "Charger_Type" IS NOT NULL GROUP BY "Charger_Type"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'User_Type' AS column_name, "User_Type" AS value, count(*) AS n FROM charging_sessions WHERE "User_Type" IS NOT NULL GROUP BY "User_Type"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Session_Start_Time' AS column_name, "Session_Start_Time" AS value, count(*) AS n FROM charging_sessions WHERE "Session_Start_Time" IS NOT NULL GROUP BY "Session_Start_Time"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Session_End_Time' AS column_name, "Session_End_Time" AS value, count(*) AS n FROM charging_sessions WHERE "Session_End_Time" IS NOT NULL GROUP BY "Session_End_Time"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Charging_Cost_USD' AS column_name, "Charging_Cost_USD" AS value, count(*) AS n FROM charging_sessions WHERE "Charging_Cost_USD" IS NOT NULL GROUP BY "Charging_Cost_USD"
UNION ALL
SELECT 'charging_sessions' AS dataset, 'Day_of_Week' AS column_name, "Day_of_Week" AS value, count(*) AS n FROM charging_sessions WHERE "Day_of_Week" IS NOT NULL GROUP BY "Day_of_Week"
UNION ALL
SELECT 'charging_stations' AS dataset, 'Station_ID' AS column_name, "Station_ID" AS value, count(*) AS n FROM charging_stations WHERE "Station_ID" IS NOT NULL GROUP BY "Station_ID"
UNION ALL
SELECT 'charging_stations' AS dataset, 'Station_Name' AS column_name, "Station_Name" AS value, count(*) AS n FROM charging_stations WHERE "Station_Name" IS NOT NULL GROUP BY "Station_Name"
UNION ALL
SELECT 'charging_stations' AS dataset, 'City' AS column_name, "City" AS value, count(*) AS n FROM charging_stations WHERE "City" IS NOT NULL GROUP BY "City"
UNION ALL
SELECT 'charging_stations' AS dataset, 'State' AS column_name, "State" AS value, count(*) AS n FROM charging_stations WHERE "State" IS NOT NULL GROUP BY "State"
UNION ALL
SELECT 'charging_stations' AS dataset, 'Charger_Type' AS column_name, "Charger_Type" AS value, count(*) AS n FROM charging_stations WHERE "Charger_Type" IS NOT NULL GROUP BY "Charger_Type"
UNION ALL
SELECT 'charging_stations' AS dataset, 'Power_kW' AS column_name, "Power_kW" AS value, count(*) AS n FROM charging_stations WHERE "Power_kW" IS NOT NULL GROUP BY "Power_kW"
UNION ALL
SELECT 'charging_stations' AS dataset, 'Operator_Name' AS column_name, "Operator_Name" AS value, count(*) AS n FROM charging_stations WHERE "Operator_Name" IS NOT NULL GROUP BY "Operator_Name"
UNION ALL
SELECT 'charging_stations' AS dataset, 'Opening_Hours' AS column_name, "Opening_Hours" AS value, count(*) AS n FROM charging_stations WHERE "Opening_Hours" IS NOT NULL GROUP BY "Opening_Hours"
UNION ALL
SELECT 'charging_stations' AS dataset, 'Access_Notes' AS column_name, "Access_Notes" AS value, count(*) AS n FROM charging_stations WHERE "Access_Notes" IS NOT NULL GROUP BY "Access_Notes"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Make_and_Model' AS column_name, "Make_and_Model" AS value, count(*) AS n FROM fleet_readiness WHERE "Make_and_Model" IS NOT NULL GROUP BY "Make_and_Model"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Vehicle_Type' AS column_name, "Vehicle_Type" AS value, count(*) AS n FROM fleet_readiness WHERE "Vehicle_Type" IS NOT NULL GROUP BY "Vehicle_Type"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Route_Info' AS column_name, "Route_Info" AS value, count(*) AS n FROM fleet_readiness WHERE "Route_Info" IS NOT NULL GROUP BY "Route_Info"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Road_Conditions' AS column_name, "Road_Conditions" AS value, count(*) AS n FROM fleet_readiness WHERE "Road_Conditions" IS NOT NULL GROUP BY "Road_Conditions"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Weather_Conditions' AS column_name, "Weather_Conditions" AS value, count(*) AS n FROM fleet_readiness WHERE "Weather_Conditions" IS NOT NULL GROUP BY "Weather_Conditions"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Brake_Condition' AS column_name, "Brake_Condition" AS value, count(*) AS n FROM fleet_readiness WHERE "Brake_Condition" IS NOT NULL GROUP BY "Brake_Condition"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Depot_Code' AS column_name, "Depot_Code" AS value, count(*) AS n FROM fleet_readiness WHERE "Depot_Code" IS NOT NULL GROUP BY "Depot_Code"
UNION ALL
SELECT 'fleet_readiness' AS dataset, 'Service_Notes' AS column_name, "Service_Notes" AS value, count(*) AS n FROM fleet_readiness WHERE "Service_Notes" IS NOT NULL GROUP BY "Service_Notes"
UNION ALL
SELECT 'fleet_routes' AS dataset, 'Vehicle_Type' AS column_name, "Vehicle_Type" AS value, count(*) AS n FROM fleet_routes WHERE "Vehicle_Type" IS NOT NULL GROUP BY "Vehicle_Type"
UNION ALL
SELECT 'fleet_routes' AS dataset, 'Route_ID' AS column_name, "Route_ID" AS value, count(*) AS n FROM fleet_routes WHERE "Route_ID" IS NOT NULL GROUP BY "Route_ID"
UNION ALL
SELECT 'fleet_routes' AS dataset, 'Date' AS column_name, "Date" AS value, count(*) AS n FROM fleet_routes WHERE "Date" IS NOT NULL GROUP BY "Date"
UNION ALL
SELECT 'fleet_routes' AS dataset, 'Start_Location' AS column_name, "Start_Location" AS value, count(*) AS n FROM fleet_routes WHERE "Start_Location" IS NOT NULL GROUP BY "Start_Location"
UNION ALL
SELECT 'fleet_routes' AS dataset, 'End_Location' AS column_name, "End_Location" AS value, count(*) AS n FROM fleet_routes WHERE "End_Location" IS NOT NULL GROUP BY "End_Location"
UNION ALL
SELECT 'fleet_routes' AS dataset, 'Road_Type' AS column_name, "Road_Type" AS value, count(*) AS n FROM fleet_routes WHERE "Road_Type" IS NOT NULL GROUP BY "Road_Type"
UNION ALL
SELECT 'fleet_routes' AS dataset, 'Traffic_Level' AS column_name, "Traffic_Level" AS value, count(*) AS n FROM fleet_routes WHERE "Traffic_Level" IS NOT NULL GROUP BY "Traffic_Level"
UNION ALL
SELECT 'carbon_reference' AS dataset, 'Manufacturer' AS column_name, "Manufacturer" AS value, count(*) AS n FROM carbon_reference WHERE "Manufacturer" IS NOT NULL GROUP BY "Manufacturer"
UNION ALL
SELECT 'carbon_reference' AS dataset, 'Vehicle_Model' AS column_name, "Vehicle_Model" AS value, count(*) AS n FROM carbon_reference WHERE "Vehicle_Model" IS NOT NULL GROUP BY "Vehicle_Model"
UNION ALL
SELECT 'carbon_reference' AS dataset, 'Vehicle_Class' AS column_name, "Vehicle_Class" AS value, count(*) AS n FROM carbon_reference WHERE "Vehicle_Class" IS NOT NULL GROUP BY "Vehicle_Class"
UNION ALL
SELECT 'carbon_reference' AS dataset, 'Fuel_Type' AS column_name, "Fuel_Type" AS value, count(*) AS n FROM carbon_reference WHERE "Fuel_Type" IS NOT NULL GROUP BY "Fuel_Type"
UNION ALL
SELECT 'carbon_reference' AS dataset, 'Transmission' AS column_name, "Transmission" AS value, count(*) AS n FROM carbon_reference WHERE "Transmission" IS NOT NULL GROUP BY "Transmission"
UNION ALL
SELECT 'weather' AS dataset, 'Date' AS column_name, "Date" AS value, count(*) AS n FROM weather WHERE "Date" IS NOT NULL GROUP BY "Date"
UNION ALL
SELECT 'weather' AS dataset, 'Season' AS column_name, "Season" AS value, count(*) AS n FROM weather WHERE "Season" IS NOT NULL GROUP BY "Season"
UNION ALL
SELECT 'weather' AS dataset, 'City' AS column_name, "City" AS value, count(*) AS n FROM weather WHERE "City" IS NOT NULL GROUP BY "City"
UNION ALL
SELECT 'weather' AS dataset, 'Country' AS column_name, "Country" AS value, count(*) AS n FROM weather WHERE "Country" IS NOT NULL GROUP BY "Country"
UNION ALL
SELECT 'weather' AS dataset, 'Weather_Condition' AS column_name, "Weather_Condition" AS value, count(*) AS n FROM weather WHERE "Weather_Condition" IS NOT NULL GROUP BY "Weather_Condition"
UNION ALL
SELECT 'weather' AS dataset, 'Precipitation_mm' AS column_name, "Precipitation_mm" AS value, count(*) AS n FROM weather WHERE "Precipitation_mm" IS NOT NULL GROUP BY "Precipitation_mm"
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY n DESC, value COLLATE "C" ASC) AS rank FROM v
)
SELECT dataset, column_name, CAST(rank AS BIGINT) AS rank, value, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 5
