WITH spine AS (SELECT 'train' AS split, NPLV, TST, C FROM target_train
               UNION ALL SELECT 'test' AS split, NPLV, TST, C FROM sample_submission)
SELECT split, NPLV, TST, C FROM spine
WHERE NPLV NOT IN (511135) AND (split = 'test' OR (TST IS NOT NULL AND C IS NOT NULL))
