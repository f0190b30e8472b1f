WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT g.NPLV, g."Time", g.CO, g.CO2, g.O2 FROM gas g JOIN cut c ON g.NPLV = c.NPLV AND g."Time" < c.cutoff),
bl AS (SELECT NPLV, VR_NACH, VR_KON FROM chronom WHERE NOP = 'Продувка' AND VR_NACH IS NOT NULL AND VR_KON IS NOT NULL),
pairs AS (SELECT k.* FROM kept k JOIN bl b ON k.NPLV = b.NPLV AND k."Time" BETWEEN b.VR_NACH AND b.VR_KON),
st AS (SELECT NPLV, count(*) AS n,
       min(CO) AS min_co_produvka,
       max(CO) AS max_co_produvka,
       avg(CO) AS avg_co_produvka,
       stddev_samp(CO) AS std_co_produvka,
       min(CO2) AS min_co2_produvka,
       max(CO2) AS max_co2_produvka,
       avg(CO2) AS avg_co2_produvka,
       stddev_samp(CO2) AS std_co2_produvka,
       min(O2) AS min_o2_produvka,
       max(O2) AS max_o2_produvka,
       avg(O2) AS avg_o2_produvka,
       stddev_samp(O2) AS std_o2_produvka
       FROM pairs GROUP BY NPLV)
SELECT h.NPLV, coalesce(st.n, 0) AS blow_readings,
       st.min_co_produvka, st.max_co_produvka, st.avg_co_produvka, st.std_co_produvka,
       st.min_co2_produvka, st.max_co2_produvka, st.avg_co2_produvka, st.std_co2_produvka,
       st.min_o2_produvka, st.max_o2_produvka, st.avg_o2_produvka, st.std_o2_produvka
FROM (SELECT DISTINCT NPLV FROM kept) h LEFT JOIN st ON st.NPLV = h.NPLV
