SELECT ID, CAST((CASE WHEN Column_1 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_2 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_3 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_4 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_5 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_6 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_7 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_8 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_9 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_10 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_11 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_12 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_13 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_14 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_15 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_16 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_17 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_18 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_19 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_20 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_21 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_22 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_23 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_24 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_25 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_26 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_27 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_28 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_29 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_30 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_31 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_32 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_33 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_34 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_35 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_36 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_37 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_38 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_39 > 0 THEN 1 ELSE 0 END)
  + (CASE WHEN Column_40 > 0 THEN 1 ELSE 0 END) AS INTEGER) AS positives
FROM flag_matrix
