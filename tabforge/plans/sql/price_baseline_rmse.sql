WITH g AS (
  SELECT Neighborhood, count(*) AS n, var_pop(SalePrice) AS v FROM house_sales
  GROUP BY Neighborhood
)
SELECT (SELECT count(*) FROM house_sales) AS rows,
  (SELECT stddev_pop(SalePrice) FROM house_sales) AS overall_rmse,
  sqrt(sum(n * v) / sum(n)) AS neighborhood_rmse
FROM g
