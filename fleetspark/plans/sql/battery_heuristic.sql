-- Fallback SOH and RUL per battery row in the service and library presets.
WITH x AS (
  SELECT Battery_ID, Cycle_Number, Temperature_C,
         CASE WHEN Cycle_Number IS NULL THEN NULL
              ELSE CAST(1 AS DOUBLE) - CAST(0.0012 AS DOUBLE) * CAST(Cycle_Number AS DOUBLE)
                   - CASE WHEN Temperature_C > 35 AND NOT (CAST(Temperature_C AS VARCHAR) LIKE '%nan') THEN CAST(0.015 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END
         END AS s1,
         CASE WHEN Cycle_Number IS NULL THEN NULL
              ELSE CAST(1 AS DOUBLE) - CAST(Cycle_Number AS DOUBLE) / CAST(200 AS DOUBLE) - CAST(0 AS DOUBLE) END AS s2
  FROM battery
), y AS (
  SELECT *, CASE WHEN s1 < 0 THEN CAST(0 AS DOUBLE) ELSE s1 END AS soh1,
            CASE WHEN s2 < 0 THEN CAST(0 AS DOUBLE) ELSE s2 END AS soh2
  FROM x
)
SELECT Battery_ID, Cycle_Number, Temperature_C,
       round_even(soh1 * 10000, 0) / 10000 AS soh_service,
       CAST(CASE WHEN Cycle_Number IS NULL THEN NULL ELSE greatest(150 - Cycle_Number, 0) END AS BIGINT) AS rul_service,
       round_even(soh2 * 10000, 0) / 10000 AS soh_library,
       CAST(CASE WHEN Cycle_Number IS NULL THEN NULL ELSE greatest(168 - Cycle_Number, 0) END AS BIGINT) AS rul_library,
       CASE WHEN soh1 IS NULL THEN NULL WHEN soh1 >= 0.85 THEN 'Healthy' WHEN soh1 >= 0.70 THEN 'Attention Required'
            ELSE 'Critical Failure Danger' END AS health_zone
FROM y
