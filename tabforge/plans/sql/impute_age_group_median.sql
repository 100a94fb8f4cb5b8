WITH medians AS (
  SELECT Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS Sex, quantile_disc(Age, 0.5) AS median_age
  FROM passenger_manifest WHERE Age IS NOT NULL AND NOT isnan(Age)
  GROUP BY Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END
), pending AS (
  SELECT PassengerID, Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS Sex, Age FROM passenger_pending
)
SELECT p.PassengerID, p.Pclass, p.Sex,
  CASE WHEN p.Age IS NOT NULL AND NOT isnan(p.Age) THEN p.Age ELSE m.median_age END AS Age
FROM pending p LEFT JOIN medians m
  ON p.Pclass IS NOT DISTINCT FROM m.Pclass AND p.Sex IS NOT DISTINCT FROM m.Sex
