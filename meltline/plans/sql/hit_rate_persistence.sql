WITH r AS (
  SELECT NPLV, TST, C, lag(TST) OVER (ORDER BY NPLV) AS pt, lag(C) OVER (ORDER BY NPLV) AS pc
  FROM target_train WHERE TST IS NOT NULL AND C IS NOT NULL AND NPLV <> 511135)
SELECT count(*) AS heats,
  count(*) FILTER (WHERE abs(pt - TST) < 20) AS tst_hits,
  count(*) FILTER (WHERE abs(pc - C) < 0.02) AS c_hits,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE abs(pt - TST) < 20) + count(*) FILTER (WHERE abs(pc - C) < 0.02))
            / (2.0 * count(*)) END AS hit_rate
FROM r
