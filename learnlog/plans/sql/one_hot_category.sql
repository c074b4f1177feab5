SELECT row_id, CAST(c = '1' AS INTEGER) AS cat_1, CAST(c = '2' AS INTEGER) AS cat_2, CAST(c = '3' AS INTEGER) AS cat_3,
  CAST(c = '4' AS INTEGER) AS cat_4, CAST(c = '5' AS INTEGER) AS cat_5, CAST(c = '6' AS INTEGER) AS cat_6,
  CAST(c = '7' AS INTEGER) AS cat_7, CAST(c = '8' AS INTEGER) AS cat_8, CAST(c = '9' AS INTEGER) AS cat_9
FROM (SELECT DISTINCT row_id, substr(test_id, 3, 1) AS c FROM scoring_log)
