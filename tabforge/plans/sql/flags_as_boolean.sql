SELECT ID, CAST(Target AS BOOLEAN) AS Target,
  CAST(Column_1 AS BOOLEAN) AS Column_1,
  CAST(Column_2 AS BOOLEAN) AS Column_2,
  CAST(Column_3 AS BOOLEAN) AS Column_3,
  CAST(Column_4 AS BOOLEAN) AS Column_4,
  CAST(Column_5 AS BOOLEAN) AS Column_5,
  CAST(Column_6 AS BOOLEAN) AS Column_6,
  CAST(Column_7 AS BOOLEAN) AS Column_7,
  CAST(Column_8 AS BOOLEAN) AS Column_8,
  CAST(Column_9 AS BOOLEAN) AS Column_9,
  CAST(Column_10 AS BOOLEAN) AS Column_10,
  CAST(Column_11 AS BOOLEAN) AS Column_11,
  CAST(Column_12 AS BOOLEAN) AS Column_12,
  CAST(Column_13 AS BOOLEAN) AS Column_13,
  CAST(Column_14 AS BOOLEAN) AS Column_14,
  CAST(Column_15 AS BOOLEAN) AS Column_15,
  CAST(Column_16 AS BOOLEAN) AS Column_16,
  CAST(Column_17 AS BOOLEAN) AS Column_17,
  CAST(Column_18 AS BOOLEAN) AS Column_18,
  CAST(Column_19 AS BOOLEAN) AS Column_19,
  CAST(Column_20 AS BOOLEAN) AS Column_20,
  CAST(Column_21 AS BOOLEAN) AS Column_21,
  CAST(Column_22 AS BOOLEAN) AS Column_22,
  CAST(Column_23 AS BOOLEAN) AS Column_23,
  CAST(Column_24 AS BOOLEAN) AS Column_24,
  CAST(Column_25 AS BOOLEAN) AS Column_25,
  CAST(Column_26 AS BOOLEAN) AS Column_26,
  CAST(Column_27 AS BOOLEAN) AS Column_27,
  CAST(Column_28 AS BOOLEAN) AS Column_28,
  CAST(Column_29 AS BOOLEAN) AS Column_29,
  CAST(Column_30 AS BOOLEAN) AS Column_30,
  CAST(Column_31 AS BOOLEAN) AS Column_31,
  CAST(Column_32 AS BOOLEAN) AS Column_32,
  CAST(Column_33 AS BOOLEAN) AS Column_33,
  CAST(Column_34 AS BOOLEAN) AS Column_34,
  CAST(Column_35 AS BOOLEAN) AS Column_35,
  CAST(Column_36 AS BOOLEAN) AS Column_36,
  CAST(Column_37 AS BOOLEAN) AS Column_37,
  CAST(Column_38 AS BOOLEAN) AS Column_38,
  CAST(Column_39 AS BOOLEAN) AS Column_39,
  CAST(Column_40 AS BOOLEAN) AS Column_40
FROM flag_matrix
