-- Fleet carbon totals; each value fixed to ten decimals and summed exactly.
WITH c AS (
  SELECT CASE WHEN (CAST(Annual_CO2_Emissions_kg AS VARCHAR) LIKE '%nan') THEN NULL ELSE Annual_CO2_Emissions_kg END AS b,
         CASE WHEN (CAST(EV_Scenario_CO2_kg AS VARCHAR) LIKE '%nan') THEN NULL ELSE EV_Scenario_CO2_kg END AS e,
         CASE WHEN (CAST(Annual_CO2_Saving_kg AS VARCHAR) LIKE '%nan') THEN NULL ELSE Annual_CO2_Saving_kg END AS s,
         CASE WHEN (CAST(Net_Zero_Progress_Pct AS VARCHAR) LIKE '%nan') THEN NULL ELSE Net_Zero_Progress_Pct END AS nz
  FROM carbon
), a AS (
  SELECT CAST(sum(CAST(b AS DECIMAL(38,10))) AS DOUBLE) AS b, CAST(sum(CAST(e AS DECIMAL(38,10))) AS DOUBLE) AS e,
         CAST(sum(CAST(s AS DECIMAL(38,10))) AS DOUBLE) AS s, CAST(sum(CAST(nz AS DECIMAL(38,10))) AS DOUBLE) AS nz_sum,
         count(nz) AS nz_n
  FROM c
)
SELECT round_even(b * 100, 0) / 100 AS total_baseline_co2_kg,
       round_even(e * 100, 0) / 100 AS total_ev_co2_kg,
       round_even(s * 100, 0) / 100 AS total_savings_kg,
       CASE WHEN b <> 0 THEN round_even((b - e) / b * CAST(100 AS DOUBLE) * 100, 0) / 100 END AS reduction_pct,
       CASE WHEN nz_n > 0 THEN round_even(nz_sum / nz_n * 100, 0) / 100 END AS mean_net_zero_pct
FROM a
