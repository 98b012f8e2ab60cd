-- Active and silent weeks of each depot.
WITH w AS (SELECT DISTINCT depot_id, week FROM deliveries),
s AS (SELECT depot_id, min(week) AS first_week, max(week) AS last_week, CAST(count(*) AS INTEGER) AS active_weeks,
             list(week) AS weeks FROM w GROUP BY 1)
SELECT depot_id, first_week, last_week, active_weeks,
       list_sort(list_filter(range(first_week + 1, last_week), lambda x: NOT list_contains(weeks, x))) AS missing_weeks
FROM s
