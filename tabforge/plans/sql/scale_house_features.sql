WITH s AS (
  SELECT stddev_samp(GrLivArea) AS g, stddev_samp(CASE WHEN regexp_matches(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$') THEN CAST(trunc(CAST(regexp_extract(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$', 1) AS DOUBLE)) AS INTEGER) END) AS b,
    stddev_samp(LotArea) AS l FROM house_sales
), x AS (
  SELECT Id, GrLivArea, coalesce(CASE WHEN regexp_matches(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$') THEN CAST(trunc(CAST(regexp_extract(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$', 1) AS DOUBLE)) AS INTEGER) END, 1046) AS TotalBsmtSF, LotArea
  FROM house_listings
)
SELECT Id,
  CASE WHEN s.g = 0 THEN 0 ELSE GrLivArea / s.g END AS GrLivArea_scaled,
  CASE WHEN s.b = 0 THEN 0 ELSE TotalBsmtSF / s.b END AS TotalBsmtSF_scaled,
  CASE WHEN s.l = 0 THEN 0 ELSE LotArea / s.l END AS LotArea_scaled
FROM x, s
