-- Scenarios without simulator output.
SELECT sim_id, box_id, requested_at FROM scenarios WHERE sim_id NOT IN (SELECT DISTINCT sim_id FROM emission_steps)
