SELECT DISTINCT PassengerID, reason FROM (
  SELECT PassengerID, 'sex' AS reason FROM passenger_manifest
    WHERE Sex IS NULL OR Sex NOT IN ('female', 'male')
  UNION ALL SELECT PassengerID, 'pclass' FROM passenger_manifest
    WHERE Pclass IS NULL OR Pclass NOT IN (1, 2, 3)
  UNION ALL SELECT PassengerID, 'survived' FROM passenger_manifest
    WHERE Survived IS NULL OR Survived NOT IN (0, 1)
  UNION ALL SELECT PassengerID, 'age' FROM passenger_manifest
    WHERE Age IS NOT NULL AND NOT isnan(Age) AND Age < 0
) t
