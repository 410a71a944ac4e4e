-- Lowest SOH at each battery's latest cycle: three batteries, ties by smaller id.
WITH k AS (
  SELECT *, row_number() OVER (
    PARTITION BY Battery_ID ORDER BY Cycle_Number DESC,
      CASE WHEN (CAST(State_of_Health AS VARCHAR) LIKE '%nan') THEN NULL ELSE State_of_Health END ASC NULLS LAST,
      CASE WHEN (CAST(Capacity_Ah AS VARCHAR) LIKE '%nan') THEN NULL ELSE Capacity_Ah END ASC NULLS LAST,
      CASE WHEN (CAST(Voltage_V AS VARCHAR) LIKE '%nan') THEN NULL ELSE Voltage_V END ASC NULLS LAST) AS rn
  FROM battery WHERE Battery_ID IS NOT NULL AND Cycle_Number IS NOT NULL
), l AS (SELECT * FROM k WHERE rn = 1 AND State_of_Health IS NOT NULL AND NOT (CAST(State_of_Health AS VARCHAR) LIKE '%nan'))
SELECT CAST(row_number() OVER (ORDER BY State_of_Health, Battery_ID) AS BIGINT) AS rank, Battery_ID, Cycle_Number,
       State_of_Health, Health_Zone
FROM l ORDER BY State_of_Health, Battery_ID LIMIT 3
