WITH raw AS (
  SELECT *,
    CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS sx,
    CASE WHEN Age IS NULL OR isnan(Age) THEN CAST(999 AS DOUBLE) ELSE Age END AS age0,
    coalesce(SibSp, 0) AS sib,
    coalesce(Parch, 0) AS par
  FROM passenger_pending
), prepared AS (
  SELECT PassengerID, Pclass, sx AS Sex,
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
), doubles AS (
  SELECT PassengerID, CAST(Pclass AS DOUBLE) AS Pclass,
    CASE Sex WHEN '1' THEN CAST(1 AS DOUBLE) WHEN '0' THEN CAST(0 AS DOUBLE) END AS Sex,
    Age, Fare, CAST(IsAlone AS DOUBLE) AS IsAlone
  FROM prepared
), complete AS (
  SELECT * FROM doubles WHERE Pclass IS NOT NULL AND NOT isnan(Pclass)
    AND Sex IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age)
    AND Fare IS NOT NULL AND NOT isnan(Fare) AND IsAlone IS NOT NULL
)
SELECT PassengerID, 0 AS slot, 'Pclass' AS feature, Pclass AS value FROM complete
UNION ALL SELECT PassengerID, 1, 'Sex', Sex FROM complete
UNION ALL SELECT PassengerID, 2, 'Age', Age FROM complete
UNION ALL SELECT PassengerID, 3, 'Fare', Fare FROM complete
UNION ALL SELECT PassengerID, 4, 'IsAlone', IsAlone FROM complete
