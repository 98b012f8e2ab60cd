-- Rows whose demand is missing, negative or inconsistent, per week and reason.
SELECT week, reason, count(*) AS rows FROM (
  SELECT week, CASE WHEN demand IS NULL THEN 'null' WHEN demand < 0 THEN 'negative'
                    WHEN demand <> greatest(units_sold - units_returned, 0) THEN 'mismatch' END AS reason
  FROM deliveries
) WHERE reason IS NOT NULL GROUP BY 1, 2
