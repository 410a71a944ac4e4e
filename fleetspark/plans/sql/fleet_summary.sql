-- Readiness tiers of every fleet row; null and NaN scores count in no tier.
WITH s AS (
  SELECT CASE WHEN (CAST(EV_Readiness_Score AS VARCHAR) LIKE '%nan') THEN NULL ELSE EV_Readiness_Score END AS s FROM fleet_readiness
), a AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE s >= 0.6) AS hi,
         count(*) FILTER (WHERE s >= 0.4 AND s < 0.6) AS med,
         count(*) FILTER (WHERE s < 0.4) AS lo
  FROM s
)
SELECT CAST(total AS BIGINT) AS total_vehicles, CAST(hi AS BIGINT) AS high_ready,
       CAST(med AS BIGINT) AS medium_ready, CAST(lo AS BIGINT) AS low_ready,
       CASE WHEN total > 0 THEN round_even(CAST(hi AS DOUBLE) * CAST(100 AS DOUBLE) / total * 100, 0) / 100
            ELSE CAST(0 AS DOUBLE) END AS high_pct,
       CAST(hi + med AS BIGINT) AS transition_candidates
FROM a
