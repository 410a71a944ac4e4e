-- The ten largest absolute errors of the fallback formulas per target, ties by row id, cycle, actual.
WITH p AS (
  SELECT 'State_of_Health' AS target, Battery_ID AS row_id, Cycle_Number AS cycle, State_of_Health AS actual,
         CASE WHEN Cycle_Number IS NULL THEN NULL ELSE round_even(greatest(0.0::DOUBLE,
              1.0::DOUBLE - 0.0012::DOUBLE * CAST(Cycle_Number AS DOUBLE)
              - CASE WHEN Temperature_C > 35 AND NOT (CAST(Temperature_C AS VARCHAR) LIKE '%nan') THEN 0.015::DOUBLE ELSE 0.0::DOUBLE END) * 10000, 0) / 10000 END AS predicted
  FROM battery
  UNION ALL
  SELECT 'Remaining_Useful_Life_Cycles', Battery_ID, Cycle_Number, CAST(Remaining_Useful_Life_Cycles AS DOUBLE),
         CASE WHEN Cycle_Number IS NULL THEN NULL ELSE CAST(greatest(150 - Cycle_Number, 0) AS DOUBLE) END
  FROM battery
  UNION ALL
  SELECT 'EV_Readiness_Score', Vehicle_ID, CAST(NULL AS BIGINT), EV_Readiness_Score,
         round_even(least(1.0::DOUBLE, greatest(0.0::DOUBLE,
           0.4::DOUBLE * greatest(0.0::DOUBLE, 1.0::DOUBLE - coalesce(CAST(Vehicle_Age_Years AS DOUBLE), 5.0::DOUBLE) / 20.0::DOUBLE)
           + 0.3::DOUBLE * greatest(0.0::DOUBLE, 1.0::DOUBLE - coalesce(CASE WHEN CAST(Fuel_Consumption AS VARCHAR) LIKE '%nan' THEN NULL ELSE Fuel_Consumption END, 12.0::DOUBLE) / 25.0::DOUBLE)
           + 0.3::DOUBLE * coalesce(CASE WHEN CAST(Health_Score AS VARCHAR) LIKE '%nan' THEN NULL ELSE Health_Score END, 85.0::DOUBLE) / 100.0::DOUBLE)) * 10000, 0) / 10000
  FROM fleet_readiness
), v AS (
  SELECT *, abs(actual - predicted) AS abs_error FROM p
  WHERE actual IS NOT NULL AND predicted IS NOT NULL AND NOT (CAST(actual AS VARCHAR) LIKE '%nan')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY abs_error DESC, row_id ASC NULLS LAST,
                               cycle ASC NULLS LAST, actual ASC NULLS LAST, predicted ASC NULLS LAST) AS rank
  FROM v
)
SELECT target, CAST(rank AS BIGINT) AS rank, row_id, cycle, actual, predicted, abs_error FROM r WHERE rank <= 10
