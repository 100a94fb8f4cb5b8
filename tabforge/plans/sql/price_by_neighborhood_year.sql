SELECT Neighborhood, YrSold, count(*) AS sales,
  avg(SalePrice) AS mean_price, quantile_disc(SalePrice, 0.5) AS median_price,
  min(SalePrice) AS min_price, max(SalePrice) AS max_price
FROM house_sales GROUP BY Neighborhood, YrSold
