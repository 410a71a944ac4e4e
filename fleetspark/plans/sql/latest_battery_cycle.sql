-- Each battery's row at its highest cycle; ties to lower SOH, capacity, voltage (nulls last), then the rest.
SELECT Battery_ID, Cycle_Number, Voltage_V, Temperature_C, Capacity_Ah, State_of_Health,
       Remaining_Useful_Life_Cycles, Is_End_of_Life, Health_Zone, Temperature_Zone, Capacity_Fade_Pct, Voltage_Sag_V,
       Degradation_Rate, Cycle_Normalized
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Battery_ID ORDER BY Cycle_Number DESC,
      CASE WHEN (CAST(State_of_Health AS VARCHAR) LIKE '%nan') THEN NULL ELSE State_of_Health END ASC NULLS LAST,
      CASE WHEN (CAST(Capacity_Ah AS VARCHAR) LIKE '%nan') THEN NULL ELSE Capacity_Ah END ASC NULLS LAST,
      CASE WHEN (CAST(Voltage_V AS VARCHAR) LIKE '%nan') THEN NULL ELSE Voltage_V END ASC NULLS LAST,
      Temperature_C, Remaining_Useful_Life_Cycles, Is_End_of_Life, Health_Zone, Temperature_Zone,
      Capacity_Fade_Pct, Voltage_Sag_V, Degradation_Rate, Cycle_Normalized) AS rn
  FROM battery WHERE Battery_ID IS NOT NULL AND Cycle_Number IS NOT NULL
) WHERE rn = 1
