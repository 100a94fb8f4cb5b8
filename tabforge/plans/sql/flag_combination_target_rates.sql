WITH held AS (
  SELECT ID, Target, CAST(substr(feature, 8) AS INTEGER) AS place
  FROM (UNPIVOT flag_matrix ON COLUMNS('Column_.*') INTO NAME feature VALUE flag)
  WHERE flag <> 0 AND NOT isnan(flag)),
sets AS (
  SELECT [place] AS flags, count(*) AS members, count(*) FILTER (Target = 1) AS targets
  FROM held GROUP BY place
  UNION ALL
  SELECT [a.place, b.place], count(*), count(*) FILTER (a.Target = 1)
  FROM held a JOIN held b ON a.ID = b.ID AND a.place < b.place GROUP BY a.place, b.place
  UNION ALL
  SELECT [a.place, b.place, c.place], count(*), count(*) FILTER (a.Target = 1)
  FROM held a JOIN held b ON a.ID = b.ID AND a.place < b.place
  JOIN held c ON b.ID = c.ID AND b.place < c.place GROUP BY a.place, b.place, c.place),
asked AS (
  SELECT [x.range, y.range] AS flags, [[x.range], [y.range]] AS parts
  FROM range(1, 41) x JOIN range(1, 41) y ON x.range < y.range
  UNION ALL
  SELECT [x.range, y.range, z.range], [[x.range], [y.range], [z.range],
    [x.range, y.range], [x.range, z.range], [y.range, z.range]]
  FROM range(1, 41) x JOIN range(1, 41) y ON x.range < y.range
  JOIN range(1, 41) z ON y.range < z.range),
best AS (
  SELECT a.flags, max(s.targets / s.members) AS rate
  FROM (SELECT flags, unnest(parts) AS part FROM asked) a LEFT JOIN sets s ON a.part = s.flags
  GROUP BY a.flags)
SELECT 'Column_' || a.flags[1] AS flag_a, 'Column_' || a.flags[2] AS flag_b,
  'Column_' || a.flags[3] AS flag_c, coalesce(members, 0) AS members,
  coalesce(targets, 0) AS targets, targets / members AS target_rate,
  CASE WHEN abs(targets / members - rate) < 1e-12 THEN 0 ELSE targets / members - rate END AS gain
FROM asked a JOIN best USING (flags) LEFT JOIN sets s ON s.flags = a.flags
