SELECT 'Target' AS column_name, count(Target) AS non_null,
  coalesce(CAST(sum(Target) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Target <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_1' AS column_name, count(Column_1) AS non_null,
  coalesce(CAST(sum(Column_1) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_1 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_2' AS column_name, count(Column_2) AS non_null,
  coalesce(CAST(sum(Column_2) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_2 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_3' AS column_name, count(Column_3) AS non_null,
  coalesce(CAST(sum(Column_3) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_3 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_4' AS column_name, count(Column_4) AS non_null,
  coalesce(CAST(sum(Column_4) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_4 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_5' AS column_name, count(Column_5) AS non_null,
  coalesce(CAST(sum(Column_5) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_5 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_6' AS column_name, count(Column_6) AS non_null,
  coalesce(CAST(sum(Column_6) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_6 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_7' AS column_name, count(Column_7) AS non_null,
  coalesce(CAST(sum(Column_7) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_7 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_8' AS column_name, count(Column_8) AS non_null,
  coalesce(CAST(sum(Column_8) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_8 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_9' AS column_name, count(Column_9) AS non_null,
  coalesce(CAST(sum(Column_9) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_9 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_10' AS column_name, count(Column_10) AS non_null,
  coalesce(CAST(sum(Column_10) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_10 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_11' AS column_name, count(Column_11) AS non_null,
  coalesce(CAST(sum(Column_11) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_11 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_12' AS column_name, count(Column_12) AS non_null,
  coalesce(CAST(sum(Column_12) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_12 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_13' AS column_name, count(Column_13) AS non_null,
  coalesce(CAST(sum(Column_13) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_13 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_14' AS column_name, count(Column_14) AS non_null,
  coalesce(CAST(sum(Column_14) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_14 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_15' AS column_name, count(Column_15) AS non_null,
  coalesce(CAST(sum(Column_15) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_15 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_16' AS column_name, count(Column_16) AS non_null,
  coalesce(CAST(sum(Column_16) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_16 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_17' AS column_name, count(Column_17) AS non_null,
  coalesce(CAST(sum(Column_17) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_17 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_18' AS column_name, count(Column_18) AS non_null,
  coalesce(CAST(sum(Column_18) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_18 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_19' AS column_name, count(Column_19) AS non_null,
  coalesce(CAST(sum(Column_19) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_19 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_20' AS column_name, count(Column_20) AS non_null,
  coalesce(CAST(sum(Column_20) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_20 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_21' AS column_name, count(Column_21) AS non_null,
  coalesce(CAST(sum(Column_21) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_21 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_22' AS column_name, count(Column_22) AS non_null,
  coalesce(CAST(sum(Column_22) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_22 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_23' AS column_name, count(Column_23) AS non_null,
  coalesce(CAST(sum(Column_23) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_23 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_24' AS column_name, count(Column_24) AS non_null,
  coalesce(CAST(sum(Column_24) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_24 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_25' AS column_name, count(Column_25) AS non_null,
  coalesce(CAST(sum(Column_25) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_25 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_26' AS column_name, count(Column_26) AS non_null,
  coalesce(CAST(sum(Column_26) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_26 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_27' AS column_name, count(Column_27) AS non_null,
  coalesce(CAST(sum(Column_27) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_27 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_28' AS column_name, count(Column_28) AS non_null,
  coalesce(CAST(sum(Column_28) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_28 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_29' AS column_name, count(Column_29) AS non_null,
  coalesce(CAST(sum(Column_29) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_29 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_30' AS column_name, count(Column_30) AS non_null,
  coalesce(CAST(sum(Column_30) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_30 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_31' AS column_name, count(Column_31) AS non_null,
  coalesce(CAST(sum(Column_31) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_31 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_32' AS column_name, count(Column_32) AS non_null,
  coalesce(CAST(sum(Column_32) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_32 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_33' AS column_name, count(Column_33) AS non_null,
  coalesce(CAST(sum(Column_33) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_33 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_34' AS column_name, count(Column_34) AS non_null,
  coalesce(CAST(sum(Column_34) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_34 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_35' AS column_name, count(Column_35) AS non_null,
  coalesce(CAST(sum(Column_35) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_35 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_36' AS column_name, count(Column_36) AS non_null,
  coalesce(CAST(sum(Column_36) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_36 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_37' AS column_name, count(Column_37) AS non_null,
  coalesce(CAST(sum(Column_37) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_37 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_38' AS column_name, count(Column_38) AS non_null,
  coalesce(CAST(sum(Column_38) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_38 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_39' AS column_name, count(Column_39) AS non_null,
  coalesce(CAST(sum(Column_39) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_39 <> 0) AS nonzero FROM flag_matrix
UNION ALL
SELECT 'Column_40' AS column_name, count(Column_40) AS non_null,
  coalesce(CAST(sum(Column_40) AS DOUBLE), 0) AS total,
  count(*) FILTER (WHERE Column_40 <> 0) AS nonzero FROM flag_matrix
