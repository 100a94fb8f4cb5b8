SELECT l.Id, CAST(row_number() OVER nearest AS INTEGER) AS rank, s.Id AS sale_id,
  abs(s.GrLivArea - l.GrLivArea) AS area_gap, s.SalePrice
FROM house_listings l JOIN house_sales s USING (Neighborhood, OverallQual)
WINDOW nearest AS (PARTITION BY l.Id ORDER BY abs(s.GrLivArea - l.GrLivArea), s.Id)
QUALIFY row_number() OVER nearest <= 5
