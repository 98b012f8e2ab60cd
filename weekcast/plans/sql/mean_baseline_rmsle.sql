-- Error of the segment's week-8 mean log demand on its week-9 rows.
WITH lab AS (
  SELECT d.*, t.state AS segment
  FROM deliveries d JOIN depot_towns t ON d.depot_id = t.depot_id
  WHERE d.demand IS NOT NULL AND d.demand >= 0
), prev AS (
  SELECT segment, avg(ln(1 + demand)) AS m FROM lab WHERE week = 8 GROUP BY 1
)
SELECT l.segment, count(*) AS rows, sqrt(avg(power(p.m - ln(1 + l.demand), 2))) AS rmse
FROM lab l LEFT JOIN prev p ON l.segment = p.segment
WHERE l.week = 9
GROUP BY 1
