-- Channel share of each depot's labelled demand.
WITH c AS (
  SELECT depot_id, channel_id, sum(demand) AS demand_sum FROM deliveries WHERE demand >= 0 GROUP BY 1, 2
), t AS (
  SELECT depot_id, sum(demand_sum) AS total FROM c GROUP BY 1
)
SELECT c.depot_id, c.channel_id, c.demand_sum, CASE WHEN t.total <> 0 THEN c.demand_sum / t.total END AS share
FROM c JOIN t ON c.depot_id = t.depot_id
