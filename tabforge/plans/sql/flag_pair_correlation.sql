WITH flags AS (
  SELECT ID, CAST(substr(feature, 8) AS INTEGER) AS place, CAST(flag <> 0 AS INTEGER) AS flag
  FROM (UNPIVOT flag_matrix ON COLUMNS('Column_.*') INTO NAME feature VALUE flag)),
counts AS (
  SELECT a.place AS a, b.place AS b, count(*) AS n, sum(a.flag * b.flag) AS both_set,
    CASE WHEN min(a.flag) < max(a.flag) AND min(b.flag) < max(b.flag)
      THEN corr(a.flag, b.flag) END AS r
  FROM flags a JOIN flags b ON a.ID = b.ID AND a.place < b.place GROUP BY a.place, b.place)
SELECT 'Column_' || x.range AS feature_a, 'Column_' || y.range AS feature_b,
  coalesce(n, 0) AS rows, CAST(coalesce(both_set, 0) AS BIGINT) AS both_set,
  CASE WHEN abs(r) < 1e-12 THEN 0 ELSE r END AS correlation
FROM range(1, 41) x JOIN range(1, 41) y ON x.range < y.range
LEFT JOIN counts ON a = x.range AND b = y.range
