WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT g.NPLV, g."Time", g.T FROM gas g JOIN cut c ON g.NPLV = c.NPLV AND g."Time" < c.cutoff),
bl AS (SELECT NPLV, VR_NACH, VR_KON, O2 FROM chronom WHERE NOP = 'Продувка' AND VR_NACH IS NOT NULL AND VR_KON IS NOT NULL),
pairs AS (SELECT k.NPLV, k.T FROM kept k JOIN bl b ON k.NPLV = b.NPLV AND k."Time" BETWEEN b.VR_NACH AND b.VR_KON),
heats AS (SELECT DISTINCT NPLV FROM kept),
st AS (SELECT NPLV, avg(T) AS a, stddev_samp(T) AS s, min(T) AS m,
              quantile_cont(T, 0.1) AS p10, quantile_cont(T, 0.9) AS p90
       FROM pairs GROUP BY NPLV)
SELECT h.NPLV, st.a AS avg_t_produvka, st.s AS std_t_produvka, st.m AS min_t_produvka,
       st.p10 AS percentile_10_produvka, st.p90 AS percentile_90_produvka
FROM heats h LEFT JOIN st ON st.NPLV = h.NPLV
