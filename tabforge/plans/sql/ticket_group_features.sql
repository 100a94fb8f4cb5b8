WITH everyone AS (
  SELECT DISTINCT 'labeled' AS side, PassengerID, Ticket, Survived FROM passenger_manifest
  UNION ALL SELECT 'pending', PassengerID, Ticket, NULL FROM passenger_pending),
groups AS (
  SELECT Ticket, count(*) AS passengers, count(Survived) AS labeled,
    count(*) FILTER (Survived = 1) AS survivors
  FROM everyone GROUP BY Ticket)
SELECT side, PassengerID, passengers AS group_size,
  labeled - (side = 'labeled')::INT AS labeled_companions,
  (survivors - coalesce(Survived = 1, false)::INT)
    / nullif(labeled - (side = 'labeled')::INT, 0) AS companion_survival
FROM everyone JOIN groups USING (Ticket)
