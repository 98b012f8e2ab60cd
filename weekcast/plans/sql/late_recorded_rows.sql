-- Rows recorded after their week ended, and the largest delay in whole days.
WITH r AS (
  SELECT week, recorded_at, TIMESTAMP '2026-01-05 00:00:00' + to_days(7 * (week - 2)) AS week_end FROM deliveries
)
SELECT week, count(*) AS rows, count(*) FILTER (WHERE recorded_at >= week_end) AS late_rows,
       CAST(max(floor(epoch(recorded_at - week_end) / 86400)) FILTER (WHERE recorded_at >= week_end) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1
