-- Inner join of fleet and carbon rows on vehicle id, shared names suffixed.
SELECT f.Vehicle_ID, f.Make_and_Model, f.Vehicle_Type AS Vehicle_Type_fleet, f.Year_of_Manufacture,
       f.Vehicle_Age_Years AS Vehicle_Age_Years_fleet, f.Usage_Hours, f.Route_Info, f.Load_Capacity, f.Actual_Load,
       f.Load_Utilization_Pct, f.Fuel_Consumption, f.Fuel_per_Hour, f.Health_Score, f.Maintenance_Cost,
       f.Days_Since_Last_Maintenance, f.Failure_History, f.Anomalies_Detected, f.Diagnostic_Trouble_Code_Count,
       f.Predictive_Score, f.Road_Conditions, f.Weather_Conditions, f.Brake_Condition, f.PCR, f.UIR, f.TPI, f.MBF,
       f.ADS, f.OHI, f.CMES, f.UER, f.Severity_Score, f.Maintenance_Level_Code, f.Maintenance_Severity_ID,
       f.Historical_Maintenance_Cost, f.EV_Readiness_Score AS EV_Readiness_Score_fleet, f.Depot_Code, f.Service_Notes,
       c.Vehicle_Make_Model, c.Vehicle_Type AS Vehicle_Type_carbon, c.Route_Type,
       c.Vehicle_Age_Years AS Vehicle_Age_Years_carbon, c.Fuel_Consumption_L100km, c.Annual_CO2_Emissions_kg,
       c.EV_Readiness_Score AS EV_Readiness_Score_carbon, c.Total_Usage_Hours, c.Annual_Maintenance_Cost_USD,
       c.Vehicle_Health_Score, c.EV_Scenario_CO2_kg, c.Annual_CO2_Saving_kg, c.Net_Zero_Progress_Pct, c.Fuel_Type,
       c.Annual_Distance_km, c.Depot_Region
FROM fleet_readiness f JOIN carbon c ON f.Vehicle_ID = c.Vehicle_ID
