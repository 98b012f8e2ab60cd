-- Units and value returned per product and week.
SELECT product_id, week, sum(units_sold) AS units_sold, sum(units_returned) AS units_returned,
       CASE WHEN sum(units_sold) <> 0 THEN sum(units_returned) / sum(units_sold) END AS return_rate,
       sum(pesos_returned) AS pesos_returned
FROM deliveries GROUP BY 1, 2
