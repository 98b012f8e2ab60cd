-- Towns with depots in more than one state.
SELECT town, list_sort(list_distinct(list(state))) AS states, count(*) AS depots
FROM depot_towns GROUP BY 1 HAVING count(DISTINCT state) >= 2
