WITH spine AS (SELECT 'train' AS split, NPLV, TST, C FROM target_train
               UNION ALL SELECT 'test' AS split, NPLV, TST, C FROM sample_submission)
SELECT split, count(*) AS heats, count(*) FILTER (WHERE TST IS NULL) AS tst_nulls,
  count(*) FILTER (WHERE C IS NULL) AS c_nulls, min(TST) AS tst_min, max(TST) AS tst_max, avg(TST) AS tst_avg,
  min(C) AS c_min, max(C) AS c_max, avg(C) AS c_avg
FROM spine GROUP BY split
