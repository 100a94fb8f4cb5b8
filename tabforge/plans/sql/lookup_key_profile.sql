SELECT column1, column2, count(*) AS rows, count(column3) AS distances,
  min(column3) AS min_distance, max(column3) AS max_distance
FROM distance_lookup GROUP BY column1, column2
