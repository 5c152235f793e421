-- Missing, unknown and absent zone weights per scenario and kind.
WITH k AS (
    SELECT s.sim_id, b.district_id, 'src' AS kind, s.src_weights AS w FROM scenarios s JOIN boxes b USING (box_id)
    UNION ALL
    SELECT s.sim_id, b.district_id, 'dst' AS kind, s.dst_weights AS w FROM scenarios s JOIN boxes b USING (box_id)
), keys AS (
    SELECT sim_id, kind, district_id, unnest(map_keys(w)) AS zone_id FROM k WHERE w IS NOT NULL
)
SELECT sim_id, kind, CAST(NULL AS VARCHAR) AS zone_id, 'absent' AS problem FROM k WHERE w IS NULL
UNION ALL
SELECT sim_id, kind, zone_id, 'unknown' AS problem FROM keys u
WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.zone_id = u.zone_id AND z.district_id = u.district_id)
UNION ALL
SELECT k.sim_id, k.kind, z.zone_id, 'missing' AS problem FROM k JOIN zones z USING (district_id)
WHERE k.w IS NOT NULL AND NOT list_contains(map_keys(k.w), z.zone_id)
