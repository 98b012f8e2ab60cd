-- Depots with every field present and an id that occurs once.
SELECT depot_id, town, state FROM depot_towns
WHERE depot_id IS NOT NULL AND town IS NOT NULL AND state IS NOT NULL
  AND depot_id IN (SELECT depot_id FROM depot_towns GROUP BY depot_id HAVING count(*) = 1)
