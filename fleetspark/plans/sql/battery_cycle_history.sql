-- Capacity and temperature of every cleaned battery row with its position in the battery's cycle order.
-- Cleaning: exact duplicates dropped, numbers coerced, nulls filled with the column median.
WITH d AS (SELECT DISTINCT * FROM battery),
c AS (
  SELECT Battery_ID,
         CAST(Cycle_Number AS DOUBLE) AS Cycle_Number,
         CASE WHEN (CAST(Capacity_Ah AS VARCHAR) LIKE '%nan') THEN NULL ELSE Capacity_Ah END AS Capacity_Ah,
         CASE WHEN (CAST(Temperature_C AS VARCHAR) LIKE '%nan') THEN NULL ELSE Temperature_C END AS Temperature_C
  FROM d
), m AS (
  SELECT quantile_cont(Cycle_Number, 0.5) AS mc, quantile_cont(Capacity_Ah, 0.5) AS ma,
         quantile_cont(Temperature_C, 0.5) AS mt
  FROM c
), f AS (
  SELECT Battery_ID, coalesce(Cycle_Number, mc) AS Cycle_Number, coalesce(Capacity_Ah, ma) AS Capacity_Ah,
         coalesce(Temperature_C, mt) AS Temperature_C
  FROM c CROSS JOIN m WHERE Battery_ID IS NOT NULL
)
SELECT Battery_ID, Cycle_Number, Capacity_Ah, Temperature_C,
       CAST(row_number() OVER (PARTITION BY Battery_ID ORDER BY Cycle_Number NULLS LAST, Capacity_Ah NULLS LAST,
                               Temperature_C NULLS LAST) AS BIGINT) AS step
FROM f
