WITH r AS (
  SELECT Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS Sex,
    (Age IS NULL OR isnan(Age) OR Age = 999) AS miss,
    coalesce(CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END IN ('0', '1') AND Pclass IN (1, 2, 3), false) AS ruled
  FROM passenger_manifest
)
SELECT Pclass, Sex, count(*) AS passengers,
  count(*) FILTER (WHERE miss) AS missing_age,
  count(*) FILTER (WHERE miss AND ruled) AS filled,
  count(*) FILTER (WHERE miss AND NOT ruled) AS left_999
FROM r GROUP BY Pclass, Sex
