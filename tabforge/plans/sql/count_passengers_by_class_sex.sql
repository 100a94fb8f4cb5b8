SELECT Pclass, Sex, count(*) AS passengers,
  count(*) FILTER (WHERE Survived = 1) AS survivors
FROM passenger_manifest GROUP BY Pclass, Sex
