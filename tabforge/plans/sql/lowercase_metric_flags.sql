SELECT lower(Benchmark) AS Benchmark,
  lower(CAST(Column_1 AS VARCHAR)) AS Column_1,
  lower(CAST(Column_2 AS VARCHAR)) AS Column_2,
  lower(CAST(Column_3 AS VARCHAR)) AS Column_3,
  lower(CAST(Column_4 AS VARCHAR)) AS Column_4,
  lower(CAST(Column_5 AS VARCHAR)) AS Column_5,
  lower(CAST(Column_6 AS VARCHAR)) AS Column_6,
  lower(CAST(Column_7 AS VARCHAR)) AS Column_7
FROM metric_flags
