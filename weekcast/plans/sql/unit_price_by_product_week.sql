-- Price per unit over rows with a value and units sold.
SELECT product_id, week, count(*) AS rows, sum(units_sold) AS units, sum(pesos_sold) AS pesos,
       sum(pesos_sold) / sum(units_sold) AS unit_price
FROM deliveries WHERE pesos_sold IS NOT NULL AND units_sold > 0 GROUP BY 1, 2
