-- Emission samples: one per vehicle and second, positions projected back from the
-- network frame (UTM 32N offsets) with the fourth-order Krueger series.
WITH flat AS (
    SELECT sim_id, time AS time_s, unnest(vehicle, recursive := true)
    FROM emission_steps WHERE vehicle IS NOT NULL
), proj AS (
    SELECT *, (((y + 5560000.0 - 0.0) / 6364902.166165086) - 0.0008377321640600574 * sin(2 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(2 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 5.905869567933988e-08 * sin(4 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(4 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 1.6734888803548486e-10 * sin(6 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(6 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 2.1677377630220362e-13 * sin(8 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * cosh(8 * ((x + 440000.0 - 500000.0) / 6364902.166165086))) AS xi_p, (((x + 440000.0 - 500000.0) / 6364902.166165086) - 0.0008377321640600574 * cos(2 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(2 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 5.905869567933988e-08 * cos(4 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(4 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 1.6734888803548486e-10 * cos(6 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(6 * ((x + 440000.0 - 500000.0) / 6364902.166165086)) - 2.1677377630220362e-13 * cos(8 * ((y + 5560000.0 - 0.0) / 6364902.166165086)) * sinh(8 * ((x + 440000.0 - 500000.0) / 6364902.166165086))) AS eta_p FROM flat
), conf AS (
    SELECT *, asin(sin(xi_p) / cosh(eta_p)) AS chi FROM proj
), samples AS (
    SELECT sim_id, time_s, id AS vehicle_id, eclass,
           degrees(chi + 0.003356551469125213 * sin(2 * chi) + 6.571873083960133e-06 * sin(4 * chi) + 1.76465640047585e-08 * sin(6 * chi) + 5.4004820816935436e-11 * sin(8 * chi)) AS lat,
           9.0 + degrees(atan2(sinh(eta_p), cos(xi_p))) AS lng,
           CO2 AS co2, CO AS co, HC AS hc, NOx AS nox, PMx AS pmx, fuel, speed
    FROM conf
), grid AS (
    SELECT sim_id, CAST(floor(time_s / 60) AS BIGINT) AS minute, lat_cell, lng_cell,
           sum(co2) / 1000 AS co2, sum(co) / 1000 AS co, sum(nox) / 1000 AS nox, sum(pmx) / 1000 AS pmx, sum(fuel) AS fuel
    FROM (SELECT *, CAST(round_even(lat * 1000, 0) AS BIGINT) AS lat_cell, CAST(round_even(lng * 1000, 0) AS BIGINT) AS lng_cell FROM samples) GROUP BY ALL
), scored AS (
    SELECT *,
           CASE WHEN nox < 100 THEN nox / 2 WHEN nox > 200 THEN nox / 8 + 50 ELSE nox / 4 + 25 END AS nox_index,
           CASE WHEN pmx < 50 THEN pmx WHEN pmx > 90 THEN pmx * 5 / 18 + 50 ELSE pmx * 5 / 8 + 18.75 END AS pm_index,
           CASE WHEN co < 5000 THEN co / 200 WHEN co > 10000 THEN co / 400 + 50 ELSE co / 100 - 25 END AS co_index
    FROM grid
), caqi AS (SELECT *, greatest(nox_index, pm_index, co_index) AS caqi FROM scored), box_cells AS (
    SELECT s.sim_id, s.box_id, CAST(round_even(b.lat * 1000, 0) AS BIGINT) AS lat_cell,
           CAST(round_even(b.lng * 1000, 0) AS BIGINT) AS lng_cell
    FROM scenarios s JOIN boxes b USING (box_id)
)
SELECT c.sim_id, c.box_id, g.minute, g.nox_index, g.pm_index, g.co_index, g.caqi FROM caqi g JOIN box_cells c USING (sim_id, lat_cell, lng_cell)
