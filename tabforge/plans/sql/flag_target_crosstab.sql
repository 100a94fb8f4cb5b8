SELECT feature, value, Target, count(*) AS rows FROM (
  SELECT 'Column_1' AS feature, Column_1 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_2' AS feature, Column_2 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_3' AS feature, Column_3 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_4' AS feature, Column_4 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_5' AS feature, Column_5 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_6' AS feature, Column_6 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_7' AS feature, Column_7 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_8' AS feature, Column_8 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_9' AS feature, Column_9 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_10' AS feature, Column_10 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_11' AS feature, Column_11 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_12' AS feature, Column_12 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_13' AS feature, Column_13 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_14' AS feature, Column_14 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_15' AS feature, Column_15 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_16' AS feature, Column_16 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_17' AS feature, Column_17 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_18' AS feature, Column_18 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_19' AS feature, Column_19 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_20' AS feature, Column_20 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_21' AS feature, Column_21 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_22' AS feature, Column_22 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_23' AS feature, Column_23 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_24' AS feature, Column_24 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_25' AS feature, Column_25 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_26' AS feature, Column_26 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_27' AS feature, Column_27 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_28' AS feature, Column_28 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_29' AS feature, Column_29 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_30' AS feature, Column_30 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_31' AS feature, Column_31 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_32' AS feature, Column_32 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_33' AS feature, Column_33 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_34' AS feature, Column_34 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_35' AS feature, Column_35 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_36' AS feature, Column_36 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_37' AS feature, Column_37 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_38' AS feature, Column_38 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_39' AS feature, Column_39 AS value, Target FROM flag_matrix
  UNION ALL SELECT 'Column_40' AS feature, Column_40 AS value, Target FROM flag_matrix
) t GROUP BY feature, value, Target
