SELECT 'labeled' AS side, 'Pclass' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Pclass IS NULL) AS missing, avg(Pclass) AS mean,
  stddev_pop(Pclass) AS stddev, CAST(max(Pclass) AS DOUBLE) AS max FROM passenger_manifest
UNION ALL
SELECT 'labeled' AS side, 'Age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS missing, avg(CASE WHEN NOT isnan(Age) THEN Age END) AS mean,
  stddev_pop(CASE WHEN NOT isnan(Age) THEN Age END) AS stddev, CAST(max(CASE WHEN NOT isnan(Age) THEN Age END) AS DOUBLE) AS max FROM passenger_manifest
UNION ALL
SELECT 'labeled' AS side, 'SibSp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE SibSp IS NULL) AS missing, avg(SibSp) AS mean,
  stddev_pop(SibSp) AS stddev, CAST(max(SibSp) AS DOUBLE) AS max FROM passenger_manifest
UNION ALL
SELECT 'labeled' AS side, 'Parch' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Parch IS NULL) AS missing, avg(Parch) AS mean,
  stddev_pop(Parch) AS stddev, CAST(max(Parch) AS DOUBLE) AS max FROM passenger_manifest
UNION ALL
SELECT 'labeled' AS side, 'Fare' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Fare IS NULL OR isnan(Fare)) AS missing, avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS mean,
  stddev_pop(CASE WHEN NOT isnan(Fare) THEN Fare END) AS stddev, CAST(max(CASE WHEN NOT isnan(Fare) THEN Fare END) AS DOUBLE) AS max FROM passenger_manifest
UNION ALL
SELECT 'pending' AS side, 'Pclass' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Pclass IS NULL) AS missing, avg(Pclass) AS mean,
  stddev_pop(Pclass) AS stddev, CAST(max(Pclass) AS DOUBLE) AS max FROM passenger_pending
UNION ALL
SELECT 'pending' AS side, 'Age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS missing, avg(CASE WHEN NOT isnan(Age) THEN Age END) AS mean,
  stddev_pop(CASE WHEN NOT isnan(Age) THEN Age END) AS stddev, CAST(max(CASE WHEN NOT isnan(Age) THEN Age END) AS DOUBLE) AS max FROM passenger_pending
UNION ALL
SELECT 'pending' AS side, 'SibSp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE SibSp IS NULL) AS missing, avg(SibSp) AS mean,
  stddev_pop(SibSp) AS stddev, CAST(max(SibSp) AS DOUBLE) AS max FROM passenger_pending
UNION ALL
SELECT 'pending' AS side, 'Parch' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Parch IS NULL) AS missing, avg(Parch) AS mean,
  stddev_pop(Parch) AS stddev, CAST(max(Parch) AS DOUBLE) AS max FROM passenger_pending
UNION ALL
SELECT 'pending' AS side, 'Fare' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE Fare IS NULL OR isnan(Fare)) AS missing, avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS mean,
  stddev_pop(CASE WHEN NOT isnan(Fare) THEN Fare END) AS stddev, CAST(max(CASE WHEN NOT isnan(Fare) THEN Fare END) AS DOUBLE) AS max FROM passenger_pending
