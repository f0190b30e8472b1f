WITH spine AS (SELECT NPLV, TST, C FROM target_train WHERE NPLV <> 511135 AND TST IS NOT NULL AND C IS NOT NULL),
f AS (SELECT NPLV, CAST((row_number() OVER (ORDER BY h, NPLV) - 1) % 5 AS INTEGER) AS fold
      FROM (SELECT DISTINCT NPLV, ('0x' || substr(md5('42:' || CAST(NPLV AS VARCHAR)), 1, 8))::BIGINT AS h FROM spine)),
m AS (SELECT s.NPLV, s.TST, s.C FROM spine s LEFT JOIN plavki p ON p.NPLV = s.NPLV LEFT JOIN chugun c ON c.NPLV = s.NPLV),
mf AS (SELECT m.*, f.fold FROM m JOIN f ON f.NPLV = m.NPLV),
means AS (SELECT k.fold, avg(mf.TST) AS mt, avg(mf.C) AS mc
          FROM (SELECT DISTINCT fold FROM mf) k JOIN mf ON mf.fold <> k.fold GROUP BY k.fold)
SELECT mf.fold, count(*) AS heats,
  count(*) FILTER (WHERE abs(means.mt - mf.TST) < 20) AS tst_hits,
  count(*) FILTER (WHERE abs(means.mc - mf.C) < 0.02) AS c_hits,
  (count(*) FILTER (WHERE abs(means.mt - mf.TST) < 20) + count(*) FILTER (WHERE abs(means.mc - mf.C) < 0.02))
    / (2.0 * count(*)) AS hit_rate
FROM mf LEFT JOIN means ON means.fold = mf.fold
GROUP BY mf.fold
