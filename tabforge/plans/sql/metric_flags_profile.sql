SELECT 'Column_1' AS column_name, count(Column_1) AS non_null,
  coalesce(CAST(sum(Column_1) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_1 <> 0) AS nonzero FROM metric_flags
UNION ALL
SELECT 'Column_2' AS column_name, count(Column_2) AS non_null,
  coalesce(CAST(sum(Column_2) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_2 <> 0) AS nonzero FROM metric_flags
UNION ALL
SELECT 'Column_3' AS column_name, count(Column_3) AS non_null,
  coalesce(CAST(sum(Column_3) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_3 <> 0) AS nonzero FROM metric_flags
UNION ALL
SELECT 'Column_4' AS column_name, count(Column_4) AS non_null,
  coalesce(CAST(sum(Column_4) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_4 <> 0) AS nonzero FROM metric_flags
UNION ALL
SELECT 'Column_5' AS column_name, count(Column_5) AS non_null,
  coalesce(CAST(sum(Column_5) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_5 <> 0) AS nonzero FROM metric_flags
UNION ALL
SELECT 'Column_6' AS column_name, count(Column_6) AS non_null,
  coalesce(CAST(sum(Column_6) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_6 <> 0) AS nonzero FROM metric_flags
UNION ALL
SELECT 'Column_7' AS column_name, count(Column_7) AS non_null,
  coalesce(CAST(sum(Column_7) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_7 <> 0) AS nonzero FROM metric_flags
