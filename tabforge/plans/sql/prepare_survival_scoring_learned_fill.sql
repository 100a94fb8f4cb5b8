WITH medians AS (
  SELECT Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS Sex, quantile_disc(Age, 0.5) AS median_age
  FROM passenger_manifest WHERE Age IS NOT NULL AND NOT isnan(Age)
  GROUP BY Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END
), rows AS (
  SELECT PassengerID, Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS Sex, Age,
    CASE WHEN Fare IS NULL OR isnan(Fare) THEN CAST(32 AS DOUBLE) ELSE Fare END AS Fare,
    CASE WHEN coalesce(SibSp, 0) = 0 AND coalesce(Parch, 0) = 0 THEN 1 ELSE 0 END AS IsAlone
  FROM passenger_pending
)
SELECT r.PassengerID, r.Pclass, r.Sex,
  CASE WHEN r.Age IS NOT NULL AND NOT isnan(r.Age) THEN r.Age ELSE m.median_age END AS Age,
  r.Fare, r.IsAlone
FROM rows r LEFT JOIN medians m
  ON r.Pclass IS NOT DISTINCT FROM m.Pclass AND r.Sex IS NOT DISTINCT FROM m.Sex
