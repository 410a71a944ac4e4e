-- Fleet rows with each of their routes; Vehicle_Type suffixed on both sides.
SELECT f.Vehicle_ID, f.Make_and_Model, f.Vehicle_Type AS Vehicle_Type_fleet, f.Year_of_Manufacture,
       f.Vehicle_Age_Years, f.Usage_Hours, f.Route_Info, f.Load_Capacity, f.Actual_Load, f.Load_Utilization_Pct,
       f.Fuel_Consumption, f.Fuel_per_Hour, f.Health_Score, f.Maintenance_Cost, f.Days_Since_Last_Maintenance,
       f.Failure_History, f.Anomalies_Detected, f.Diagnostic_Trouble_Code_Count, f.Predictive_Score,
       f.Road_Conditions, f.Weather_Conditions, f.Brake_Condition, f.PCR, f.UIR, f.TPI, f.MBF, f.ADS, f.OHI, f.CMES,
       f.UER, f.Severity_Score, f.Maintenance_Level_Code, f.Maintenance_Severity_ID, f.Historical_Maintenance_Cost,
       f.EV_Readiness_Score, f.Depot_Code, f.Service_Notes, r.Vehicle_Type AS Vehicle_Type_route, r.Route_ID, r.Date,
       r.Start_Location, r.End_Location, r.Distance_km, r.Average_Speed_kmh, r.Travel_Time_hrs, r.Number_of_Stops,
       r.Road_Type, r.Traffic_Level, r.Payload_kg, r.Idle_Time_min, r.Driving_Efficiency_Score, r.Estimated_Fuel_L
FROM fleet_readiness f LEFT JOIN fleet_routes r ON f.Vehicle_ID = r.Vehicle_ID
