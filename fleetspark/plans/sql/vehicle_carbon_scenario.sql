-- What-if emissions per request, resolving the vehicle reference against carbon records.
WITH q AS (
  SELECT request_id, annual_distance_km AS km, fuel_type,
         regexp_replace(vehicle_ref, '^\s+|\s+$', '', 'g') AS t
  FROM carbon_requests
), k AS (
  SELECT request_id,
         CASE WHEN upper(t) LIKE 'VH-%' THEN
                CASE WHEN regexp_replace(t, '[^0-9]', '', 'g') <> '' THEN TRY_CAST(regexp_replace(t, '[^0-9]', '', 'g') AS BIGINT) END
              WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS id1,
         CASE WHEN regexp_matches(t, '^(0|-?[1-9][0-9]*)$') THEN TRY_CAST(t AS BIGINT) END AS id2
  FROM q
), v AS (
  SELECT Vehicle_ID, min(CASE WHEN (CAST(Fuel_Consumption_L100km AS VARCHAR) LIKE '%nan') THEN NULL ELSE Fuel_Consumption_L100km END) AS cons
  FROM carbon GROUP BY Vehicle_ID
), m AS (
  SELECT k.request_id, min(v.cons) AS cons, true AS found
  FROM k JOIN v ON v.Vehicle_ID = k.id1 OR v.Vehicle_ID = k.id2
  GROUP BY k.request_id
), j AS (
  SELECT q.request_id, coalesce(m.found, false) AS vehicle_found,
         CASE WHEN (CAST(q.km AS VARCHAR) LIKE '%nan') THEN NULL ELSE q.km END AS km,
         coalesce(m.cons, CAST(10.5 AS DOUBLE)) AS cons,
         CASE WHEN lower(coalesce(q.fuel_type, 'Diesel')) LIKE '%diesel%' THEN CAST(2.68 AS DOUBLE)
              WHEN lower(coalesce(q.fuel_type, 'Diesel')) LIKE '%cng%' THEN CAST(1.85 AS DOUBLE)
              ELSE CAST(2.31 AS DOUBLE) END AS factor
  FROM q LEFT JOIN m ON m.request_id = q.request_id
), c AS (
  SELECT *, km * cons / CAST(100 AS DOUBLE) * factor AS base, CAST(0.05 AS DOUBLE) * km AS ev,
         km IS NOT NULL AND km >= 0 AS ok
  FROM j
), d AS (
  SELECT *, CASE WHEN base - ev < 0 THEN CAST(0 AS DOUBLE) ELSE base - ev END AS sav FROM c
)
SELECT request_id, vehicle_found, CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN round_even(base * 100, 0) / 100 END AS baseline_co2_kg,
       CASE WHEN ok THEN round_even(ev * 100, 0) / 100 END AS ev_co2_kg,
       CASE WHEN ok THEN round_even(sav * 100, 0) / 100 END AS savings_kg,
       CASE WHEN ok THEN round_even((CASE WHEN base > 0 THEN sav / base * CAST(100 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) * 100, 0) / 100 END AS savings_pct
FROM d
