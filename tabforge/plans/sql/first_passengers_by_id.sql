SELECT * FROM passenger_pending ORDER BY PassengerID LIMIT 20
