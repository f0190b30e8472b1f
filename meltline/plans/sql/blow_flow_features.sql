WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT r.* FROM produv r JOIN cut c ON r.NPLV = c.NPLV AND r.SEC < c.cutoff)
SELECT NPLV, count(*) AS blow_rows,
  min(RAS) AS min_ras, max(RAS) AS max_ras, avg(RAS) AS avg_ras, stddev_samp(RAS) AS std_ras,
  min(POL) AS min_pol, max(POL) AS max_pol, avg(POL) AS avg_pol, stddev_samp(POL) AS std_pol
FROM kept GROUP BY NPLV
