-- Fallback readiness per fleet row: 0.4 age term + 0.3 fuel term + 0.3 health term, clipped to [0, 1].
WITH x AS (
  SELECT Vehicle_ID,
         coalesce(CAST(Vehicle_Age_Years AS DOUBLE), CAST(5 AS DOUBLE)) AS a,
         coalesce(CASE WHEN (CAST(Fuel_Consumption AS VARCHAR) LIKE '%nan') THEN NULL ELSE Fuel_Consumption END, CAST(12 AS DOUBLE)) AS f,
         coalesce(CASE WHEN (CAST(Health_Score AS VARCHAR) LIKE '%nan') THEN NULL ELSE Health_Score END, CAST(85 AS DOUBLE)) AS h
  FROM fleet_readiness
), v AS (
  SELECT Vehicle_ID,
         CAST(0.4 AS DOUBLE) * greatest(CAST(0 AS DOUBLE), CAST(1 AS DOUBLE) - a / CAST(20 AS DOUBLE))
         + CAST(0.3 AS DOUBLE) * greatest(CAST(0 AS DOUBLE), CAST(1 AS DOUBLE) - f / CAST(25 AS DOUBLE))
         + CAST(0.3 AS DOUBLE) * h / CAST(100 AS DOUBLE) AS raw
  FROM x
), c AS (
  SELECT Vehicle_ID, CASE WHEN raw < 0 THEN CAST(0 AS DOUBLE) WHEN raw > 1 THEN CAST(1 AS DOUBLE) ELSE raw END AS val FROM v
)
SELECT Vehicle_ID, round_even(val * 10000, 0) / 10000 AS readiness_heuristic,
       CASE WHEN val >= 0.6 THEN 'High Readiness' WHEN val >= 0.4 THEN 'Moderate Readiness'
            WHEN val >= 0.2 THEN 'Low Readiness' ELSE 'Not Ready' END AS readiness_category
FROM c
