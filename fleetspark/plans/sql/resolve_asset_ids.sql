-- Free-text asset references resolved to stored ids; unmatched references kept with a null id.
WITH q AS (
  SELECT lookup_id, asset_kind, asset_ref, regexp_replace(asset_ref, '^\s+|\s+$', '', 'g') AS t,
         CASE asset_kind WHEN 'vehicle' THEN 'VH-' WHEN 'battery' THEN 'BAT-' END AS prefix
  FROM asset_lookups
), k AS (
  SELECT lookup_id, asset_kind,
         CASE WHEN prefix IS NOT NULL AND upper(t) LIKE prefix || '%' THEN
                CASE WHEN regexp_replace(t, '[^0-9]', '', 'g') <> '' THEN TRY_CAST(regexp_replace(t, '[^0-9]', '', 'g') AS BIGINT) END
              WHEN prefix IS NOT NULL AND regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS id1,
         CASE WHEN prefix IS NOT NULL AND regexp_matches(t, '^(0|-?[1-9][0-9]*)$') THEN TRY_CAST(t AS BIGINT) END AS id2
  FROM q
), ids AS (
  SELECT DISTINCT 'vehicle' AS asset_kind, Vehicle_ID AS id FROM fleet_readiness WHERE Vehicle_ID IS NOT NULL
  UNION
  SELECT DISTINCT 'battery', Battery_ID FROM battery WHERE Battery_ID IS NOT NULL
), hits AS (
  SELECT DISTINCT k.lookup_id, ids.id
  FROM k JOIN ids ON ids.asset_kind = k.asset_kind AND (ids.id = k.id1 OR ids.id = k.id2)
)
SELECT q.lookup_id, q.asset_kind, q.asset_ref, hits.id AS matched_id, hits.id IS NOT NULL AS matched
FROM q LEFT JOIN hits ON hits.lookup_id = q.lookup_id
