WITH spine AS (SELECT NPLV, TST, C FROM target_train WHERE NPLV <> 511135 AND TST IS NOT NULL AND C IS NOT NULL),
f AS (SELECT NPLV, CAST((row_number() OVER (ORDER BY h, NPLV) - 1) % 5 AS INTEGER) AS fold
      FROM (SELECT DISTINCT NPLV, ('0x' || substr(md5('42:' || CAST(NPLV AS VARCHAR)), 1, 8))::BIGINT AS h FROM spine))
SELECT NPLV, fold FROM f
