SELECT Embarked, Pclass, count(*) FILTER (labeled) AS passengers,
  count(*) FILTER (Survived = 1) AS survivors, count(*) FILTER (NOT labeled) AS to_score
FROM (SELECT Embarked, Pclass, Survived, true AS labeled FROM passenger_manifest
      UNION ALL SELECT Embarked, Pclass, NULL, false FROM passenger_pending)
GROUP BY Embarked, Pclass
