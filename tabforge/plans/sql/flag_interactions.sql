SELECT ID, 'Column_1' AS feature, Column_1 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_2' AS feature, Column_2 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_3' AS feature, Column_3 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_4' AS feature, Column_4 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_5' AS feature, Column_5 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_6' AS feature, Column_6 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_7' AS feature, Column_7 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_8' AS feature, Column_8 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_9' AS feature, Column_9 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_10' AS feature, Column_10 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_11' AS feature, Column_11 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_12' AS feature, Column_12 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_13' AS feature, Column_13 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_14' AS feature, Column_14 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_15' AS feature, Column_15 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_16' AS feature, Column_16 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_17' AS feature, Column_17 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_18' AS feature, Column_18 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_19' AS feature, Column_19 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_20' AS feature, Column_20 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_21' AS feature, Column_21 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_22' AS feature, Column_22 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_23' AS feature, Column_23 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_24' AS feature, Column_24 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_25' AS feature, Column_25 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_26' AS feature, Column_26 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_27' AS feature, Column_27 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_28' AS feature, Column_28 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_29' AS feature, Column_29 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_30' AS feature, Column_30 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_31' AS feature, Column_31 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_32' AS feature, Column_32 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_33' AS feature, Column_33 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_34' AS feature, Column_34 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_35' AS feature, Column_35 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_36' AS feature, Column_36 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_37' AS feature, Column_37 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_38' AS feature, Column_38 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_39' AS feature, Column_39 * Column_4 AS product FROM flag_matrix
UNION ALL
SELECT ID, 'Column_40' AS feature, Column_40 * Column_4 AS product FROM flag_matrix
