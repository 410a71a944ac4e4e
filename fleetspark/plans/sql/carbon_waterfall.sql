-- Carbon waterfall from the fleet totals: baseline, savings, net, cars-equivalent and net-zero progress.
WITH c AS (
  SELECT CASE WHEN (CAST(Annual_CO2_Emissions_kg AS VARCHAR) LIKE '%nan') THEN NULL ELSE Annual_CO2_Emissions_kg END AS b,
         CASE WHEN (CAST(Annual_CO2_Saving_kg AS VARCHAR) LIKE '%nan') THEN NULL ELSE Annual_CO2_Saving_kg END AS s,
         CASE WHEN (CAST(Net_Zero_Progress_Pct AS VARCHAR) LIKE '%nan') THEN NULL ELSE Net_Zero_Progress_Pct END AS nz
  FROM carbon
), a AS (
  SELECT round_even(CAST(sum(CAST(b AS DECIMAL(38,10))) AS DOUBLE) * 100, 0) / 100 AS b,
         round_even(CAST(sum(CAST(s AS DECIMAL(38,10))) AS DOUBLE) * 100, 0) / 100 AS s,
         CASE WHEN count(nz) > 0 THEN round_even(CAST(sum(CAST(nz AS DECIMAL(38,10))) AS DOUBLE) / count(nz) * 100, 0) / 100 END AS nz
  FROM c
)
SELECT round_even(b * 100, 0) / 100 AS baseline_kg, round_even(s * 100, 0) / 100 AS savings_kg,
       round_even((b - s) * 100, 0) / 100 AS net_kg, CAST(trunc(s / CAST(2300 AS DOUBLE)) AS BIGINT) AS cars_equivalent,
       round_even(nz * 100, 0) / 100 AS net_zero_pct,
       CASE WHEN nz >= 70 THEN 'green' WHEN nz >= 40 THEN 'amber' ELSE 'red' END AS progress_tier,
       round_even((CAST(85 AS DOUBLE) - nz) * 100, 0) / 100 AS gap_to_target_pct
FROM a
