-- Vehicles whose route uses an edge of the scenario's box, with the number of such positions.
WITH r AS (
    SELECT r.sim_id, r.vehicle_id, list_filter(string_split_regex(trim(r.edges), ' +'), lambda x: x <> '') AS toks, b.edges AS box_edges
    FROM routes r JOIN scenarios s USING (sim_id) JOIN boxes b ON b.box_id = s.box_id
), h AS (SELECT sim_id, vehicle_id, CAST(len(list_filter(toks, lambda t: list_contains(box_edges, t))) AS BIGINT) AS hits FROM r)
SELECT * FROM h WHERE hits > 0
