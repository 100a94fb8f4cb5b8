SELECT PassengerID, count(*) AS copies
FROM passenger_manifest GROUP BY PassengerID HAVING count(*) > 1
