WITH listing_pairs AS (
  SELECT 'Neighborhood' AS column_name, CAST(Neighborhood AS VARCHAR) AS value FROM house_listings
  UNION ALL SELECT 'Condition1' AS column_name, CAST(Condition1 AS VARCHAR) AS value FROM house_listings
  UNION ALL SELECT 'CentralAir' AS column_name, CAST(CentralAir AS VARCHAR) AS value FROM house_listings
  UNION ALL SELECT 'YearBuilt' AS column_name, CAST(YearBuilt AS VARCHAR) AS value FROM house_listings
  UNION ALL SELECT 'MoSold' AS column_name, CAST(MoSold AS VARCHAR) AS value FROM house_listings
  UNION ALL SELECT 'YrSold' AS column_name, CAST(YrSold AS VARCHAR) AS value FROM house_listings
  UNION ALL SELECT 'OverallQual' AS column_name, CAST(OverallQual AS VARCHAR) AS value FROM house_listings
  UNION ALL SELECT 'OverallCond' AS column_name, CAST(OverallCond AS VARCHAR) AS value FROM house_listings
), sale_pairs AS (
  SELECT 'Neighborhood' AS column_name, CAST(Neighborhood AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'Condition1' AS column_name, CAST(Condition1 AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'CentralAir' AS column_name, CAST(CentralAir AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'YearBuilt' AS column_name, CAST(YearBuilt AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'MoSold' AS column_name, CAST(MoSold AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'YrSold' AS column_name, CAST(YrSold AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'OverallQual' AS column_name, CAST(OverallQual AS VARCHAR) AS value FROM house_sales
  UNION ALL SELECT 'OverallCond' AS column_name, CAST(OverallCond AS VARCHAR) AS value FROM house_sales
)
SELECT column_name, value, count(*) AS listings FROM listing_pairs l
WHERE NOT EXISTS (SELECT 1 FROM sale_pairs s WHERE s.column_name = l.column_name
                  AND s.value IS NOT DISTINCT FROM l.value)
GROUP BY column_name, value
