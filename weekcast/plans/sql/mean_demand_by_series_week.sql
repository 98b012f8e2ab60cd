-- Row counts and mean labelled demand per series and week.
SELECT t.state AS segment, d.client_id, d.product_id, d.week,
       count(*) AS rows,
       count(*) FILTER (WHERE d.demand >= 0) AS labelled_rows,
       avg(d.demand) FILTER (WHERE d.demand >= 0) AS mean_demand
FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
GROUP BY 1, 2, 3, 4
