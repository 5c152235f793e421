-- One row per route position.
WITH r AS (SELECT *, list_filter(string_split_regex(trim(edges), ' +'), lambda x: x <> '') AS toks FROM routes)
SELECT sim_id, vehicle_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS seq, unnest(toks) AS edge_id, depart, type FROM r
