WITH reduced AS (
  SELECT column1, column2, min(column3) AS distance FROM distance_lookup
  WHERE column3 IS NOT NULL GROUP BY column1, column2
)
SELECT p.ID, p.column1, p.column2, r.distance
FROM distance_probes p LEFT JOIN reduced r
  ON p.column1 = r.column1 AND p.column2 = r.column2
