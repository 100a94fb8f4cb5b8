SELECT 'passenger_manifest' AS table_name, 'PassengerID' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE PassengerID IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Survived' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Survived IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Pclass' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Pclass IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Name' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Name IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Name, '^[ \t\n\r\f\x0B]*$') OR Name = 'NA') AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Sex' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Sex IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Sex, '^[ \t\n\r\f\x0B]*$') OR Sex = 'NA') AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Age IS NULL) AS nulls, count(*) FILTER (WHERE isnan(Age)) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'SibSp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE SibSp IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Parch' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Parch IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Ticket' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Ticket IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Ticket, '^[ \t\n\r\f\x0B]*$') OR Ticket = 'NA') AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Fare' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Fare IS NULL) AS nulls, count(*) FILTER (WHERE isnan(Fare)) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Cabin' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Cabin IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Cabin, '^[ \t\n\r\f\x0B]*$') OR Cabin = 'NA') AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_manifest' AS table_name, 'Embarked' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Embarked IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Embarked, '^[ \t\n\r\f\x0B]*$') OR Embarked = 'NA') AS missing_text FROM passenger_manifest
UNION ALL
SELECT 'passenger_pending' AS table_name, 'PassengerID' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE PassengerID IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Pclass' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Pclass IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Name' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Name IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Name, '^[ \t\n\r\f\x0B]*$') OR Name = 'NA') AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Sex' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Sex IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Sex, '^[ \t\n\r\f\x0B]*$') OR Sex = 'NA') AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Age IS NULL) AS nulls, count(*) FILTER (WHERE isnan(Age)) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'SibSp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE SibSp IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Parch' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Parch IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Ticket' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Ticket IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Ticket, '^[ \t\n\r\f\x0B]*$') OR Ticket = 'NA') AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Fare' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Fare IS NULL) AS nulls, count(*) FILTER (WHERE isnan(Fare)) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Cabin' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Cabin IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Cabin, '^[ \t\n\r\f\x0B]*$') OR Cabin = 'NA') AS missing_text FROM passenger_pending
UNION ALL
SELECT 'passenger_pending' AS table_name, 'Embarked' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Embarked IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Embarked, '^[ \t\n\r\f\x0B]*$') OR Embarked = 'NA') AS missing_text FROM passenger_pending
UNION ALL
SELECT 'house_sales' AS table_name, 'Id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'LotFrontage' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE LotFrontage IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(LotFrontage, '^[ \t\n\r\f\x0B]*$') OR LotFrontage = 'NA') AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'LotArea' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE LotArea IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'Neighborhood' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Neighborhood IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Neighborhood, '^[ \t\n\r\f\x0B]*$') OR Neighborhood = 'NA') AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'Condition1' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Condition1 IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Condition1, '^[ \t\n\r\f\x0B]*$') OR Condition1 = 'NA') AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'OverallQual' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE OverallQual IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'OverallCond' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE OverallCond IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'YearBuilt' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE YearBuilt IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'TotalBsmtSF' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE TotalBsmtSF IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(TotalBsmtSF, '^[ \t\n\r\f\x0B]*$') OR TotalBsmtSF = 'NA') AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'CentralAir' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE CentralAir IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(CentralAir, '^[ \t\n\r\f\x0B]*$') OR CentralAir = 'NA') AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'GrLivArea' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE GrLivArea IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'PoolQC' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE PoolQC IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(PoolQC, '^[ \t\n\r\f\x0B]*$') OR PoolQC = 'NA') AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'MoSold' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE MoSold IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'YrSold' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE YrSold IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_sales' AS table_name, 'SalePrice' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE SalePrice IS NULL) AS nulls, count(*) FILTER (WHERE isnan(SalePrice)) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_sales
UNION ALL
SELECT 'house_listings' AS table_name, 'Id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'LotFrontage' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE LotFrontage IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(LotFrontage, '^[ \t\n\r\f\x0B]*$') OR LotFrontage = 'NA') AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'LotArea' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE LotArea IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'Neighborhood' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Neighborhood IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Neighborhood, '^[ \t\n\r\f\x0B]*$') OR Neighborhood = 'NA') AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'Condition1' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Condition1 IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(Condition1, '^[ \t\n\r\f\x0B]*$') OR Condition1 = 'NA') AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'OverallQual' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE OverallQual IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'OverallCond' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE OverallCond IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'YearBuilt' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE YearBuilt IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'TotalBsmtSF' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE TotalBsmtSF IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(TotalBsmtSF, '^[ \t\n\r\f\x0B]*$') OR TotalBsmtSF = 'NA') AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'CentralAir' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE CentralAir IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(CentralAir, '^[ \t\n\r\f\x0B]*$') OR CentralAir = 'NA') AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'GrLivArea' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE GrLivArea IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'PoolQC' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE PoolQC IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  count(*) FILTER (WHERE regexp_matches(PoolQC, '^[ \t\n\r\f\x0B]*$') OR PoolQC = 'NA') AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'MoSold' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE MoSold IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
UNION ALL
SELECT 'house_listings' AS table_name, 'YrSold' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE YrSold IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
  CAST(0 AS BIGINT) AS missing_text FROM house_listings
