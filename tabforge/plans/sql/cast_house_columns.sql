SELECT Id, coalesce(CASE WHEN regexp_matches(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$') THEN CAST(trunc(CAST(regexp_extract(TotalBsmtSF, '^[ \t\n\r\f\x0B]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\r\f\x0B]*$', 1) AS DOUBLE)) AS INTEGER) END, 1046) AS TotalBsmtSF
FROM house_listings
