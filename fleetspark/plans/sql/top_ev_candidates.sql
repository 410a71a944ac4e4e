-- The three highest-scoring distinct fleet rows with score >= 0.6 and their electric replacement.
WITH d AS (SELECT DISTINCT * FROM fleet_readiness WHERE EV_Readiness_Score >= 0.6 AND NOT (CAST(EV_Readiness_Score AS VARCHAR) LIKE '%nan')),
r AS (
  SELECT *, row_number() OVER (ORDER BY EV_Readiness_Score DESC, Vehicle_ID ASC NULLS LAST, Vehicle_Type ASC NULLS LAST) AS rk
  FROM d
)
SELECT CAST(rk AS BIGINT) AS rank, Vehicle_ID, 'VH-' || lpad(CAST(Vehicle_ID AS VARCHAR), CAST(greatest(4, length(CAST(Vehicle_ID AS VARCHAR))) AS INTEGER), '0') AS vehicle_label,
       Vehicle_Type, EV_Readiness_Score,
       CASE WHEN lower(Vehicle_Type) LIKE '%truck%' THEN 'Rivian EDV' WHEN lower(Vehicle_Type) LIKE '%van%' THEN 'Ford E-Transit' ELSE 'Tata Ace EV' END AS recommended_ev,
       CAST(CASE WHEN lower(Vehicle_Type) LIKE '%truck%' THEN 72000 WHEN lower(Vehicle_Type) LIKE '%van%' THEN 45000 ELSE 15000 END AS BIGINT) AS estimated_cost_usd,
       CAST(CASE WHEN lower(Vehicle_Type) LIKE '%truck%' THEN 5 WHEN lower(Vehicle_Type) LIKE '%van%' THEN 3 ELSE 2 END AS BIGINT) AS lead_time_months
FROM r WHERE rk <= 3
