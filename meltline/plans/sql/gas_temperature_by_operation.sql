WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT g.NPLV, g."Time", g.T FROM gas g JOIN cut c ON g.NPLV = c.NPLV AND g."Time" < c.cutoff),
pairs AS (SELECT k.NPLV, o.NOP, k.T FROM kept k JOIN chronom o
          ON k.NPLV = o.NPLV AND o.VR_NACH IS NOT NULL AND o.VR_KON IS NOT NULL
          AND k."Time" BETWEEN o.VR_NACH AND o.VR_KON)
SELECT NPLV, NOP, count(*) AS readings, avg(T) AS avg_t, stddev_samp(T) AS std_t, min(T) AS min_t,
       max(T) AS max_t, quantile_cont(T, 0.1) AS p10_t, quantile_cont(T, 0.9) AS p90_t
FROM pairs GROUP BY NPLV, NOP
