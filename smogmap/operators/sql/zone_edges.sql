-- One row per zone and distinct edge token, with the token count of the list.
WITH z AS (
    SELECT zone_id, district_id, list_filter(string_split_regex(trim(edges), ' +'), lambda e: e <> '') AS toks FROM zones
)
SELECT zone_id, district_id, edge_id, CAST(len(toks) AS BIGINT) AS list_length
FROM (SELECT *, unnest(list_distinct(toks)) AS edge_id FROM z)
