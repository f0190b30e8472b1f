WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT s.* FROM sip s JOIN cut c ON s.NPLV = c.NPLV AND s.DAT_OTD < c.cutoff)
SELECT NPLV, NMSYP, count(*) AS additions, sum(VSSYP) AS total_kg, avg(VSSYP) AS avg_kg,
       stddev_samp(VSSYP) AS std_kg, min(DAT_OTD) AS first_at, max(DAT_OTD) AS last_at
FROM kept GROUP BY NPLV, NMSYP
