-- Zone weights spread evenly over each zone's edge tokens; the first zone id wins shared edges.
WITH k AS (
    SELECT s.sim_id, b.district_id, 'src' AS kind, s.src_weights AS w FROM scenarios s JOIN boxes b USING (box_id)
    UNION ALL
    SELECT s.sim_id, b.district_id, 'dst' AS kind, s.dst_weights AS w FROM scenarios s JOIN boxes b USING (box_id)
), e AS (
    SELECT sim_id, district_id, kind, unnest(map_keys(w)) AS zone_id, unnest(map_values(w)) AS weight
    FROM k WHERE w IS NOT NULL
), z AS (
    SELECT zone_id, district_id, list_filter(string_split_regex(trim(edges), ' +'), lambda x: x <> '') AS toks FROM zones
), spread AS (
    SELECT e.sim_id, e.kind, unnest(list_distinct(z.toks)) AS edge_id, e.zone_id, e.weight / len(z.toks) AS weight
    FROM e JOIN z ON z.zone_id = e.zone_id AND z.district_id = e.district_id
)
SELECT sim_id, kind, edge_id, min(zone_id) AS zone_id, arg_min(weight, zone_id) AS weight FROM spread GROUP BY ALL
