WITH pairs AS (
  SELECT 'Neighborhood' AS column_name, CAST(Neighborhood AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'Condition1' AS column_name, CAST(Condition1 AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'CentralAir' AS column_name, CAST(CentralAir AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'YearBuilt' AS column_name, CAST(YearBuilt AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'MoSold' AS column_name, CAST(MoSold AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'YrSold' AS column_name, CAST(YrSold AS VARCHAR) AS value FROM house_sales
), counts AS (
  SELECT column_name, value, count(*) AS rows FROM pairs WHERE value IS NOT NULL
  GROUP BY column_name, value
)
SELECT column_name, value, rows,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1
       AS INTEGER) AS idx
FROM counts
