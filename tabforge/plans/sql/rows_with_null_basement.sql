SELECT 'sales' AS side, Id, TotalBsmtSF FROM house_sales
WHERE (CASE WHEN regexp_matches(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$') THEN CAST(trunc(CAST(regexp_extract(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$', 1) AS DOUBLE)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'listings' AS side, Id, TotalBsmtSF FROM house_listings
WHERE (CASE WHEN regexp_matches(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$') THEN CAST(trunc(CAST(regexp_extract(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$', 1) AS DOUBLE)) AS INTEGER) END) IS NULL
