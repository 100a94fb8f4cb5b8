WITH raw AS (
  SELECT *,
    CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS sx,
    CASE WHEN Age IS NULL OR isnan(Age) THEN CAST(999 AS DOUBLE) ELSE Age END AS age0,
    coalesce(SibSp, 0) AS sib,
    coalesce(Parch, 0) AS par
  FROM passenger_manifest
), prepared AS (
  SELECT Survived, Pclass, sx AS Sex,
    CASE WHEN age0 = 999 THEN CASE
        WHEN sx = '0' AND Pclass = 1 THEN CAST(40 AS DOUBLE)
        WHEN sx = '0' AND Pclass = 2 THEN CAST(30 AS DOUBLE)
        WHEN sx = '0' AND Pclass = 3 THEN CAST(25 AS DOUBLE)
        WHEN sx = '1' AND Pclass = 1 THEN CAST(35 AS DOUBLE)
        WHEN sx = '1' AND Pclass = 2 THEN CAST(28 AS DOUBLE)
        WHEN sx = '1' AND Pclass = 3 THEN CAST(21 AS DOUBLE)
        ELSE CAST(999 AS DOUBLE) END
      ELSE age0 END AS Age,
    CASE WHEN Fare IS NULL OR isnan(Fare) THEN CAST(32 AS DOUBLE) ELSE Fare END AS Fare,
    CASE WHEN sib = 0 AND par = 0 THEN 1 ELSE 0 END AS IsAlone
  FROM raw
)
SELECT column_name, count, mean, stddev, min, max FROM (
  SELECT 'Survived' AS column_name, count(Survived) AS count, avg(Survived) AS mean,
    stddev_samp(Survived) AS stddev, CAST(min(Survived) AS DOUBLE) AS min,
    CAST(max(Survived) AS DOUBLE) AS max FROM prepared
  UNION ALL SELECT 'Pclass', count(Pclass), avg(Pclass), stddev_samp(Pclass),
    CAST(min(Pclass) AS DOUBLE), CAST(max(Pclass) AS DOUBLE) FROM prepared
  UNION ALL SELECT 'Age', count(Age), avg(Age), stddev_samp(Age), min(Age), max(Age)
    FROM prepared
  UNION ALL SELECT 'Fare', count(Fare), avg(Fare), stddev_samp(Fare), min(Fare), max(Fare)
    FROM prepared
  UNION ALL SELECT 'IsAlone', count(IsAlone), avg(IsAlone), stddev_samp(IsAlone),
    CAST(min(IsAlone) AS DOUBLE), CAST(max(IsAlone) AS DOUBLE) FROM prepared
) t
