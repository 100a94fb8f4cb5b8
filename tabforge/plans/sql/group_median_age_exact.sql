SELECT Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END AS Sex, count(*) AS ages,
  quantile_disc(Age, 0.5) AS median_age
FROM passenger_manifest WHERE Age IS NOT NULL AND NOT isnan(Age)
GROUP BY Pclass, CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END
