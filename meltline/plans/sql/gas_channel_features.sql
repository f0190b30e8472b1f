WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT g.* FROM gas g JOIN cut c ON g.NPLV = c.NPLV AND g."Time" < c.cutoff)
SELECT NPLV,
  min(V) AS min_v, max(V) AS max_v, avg(V) AS avg_v, stddev_samp(V) AS srd_v,
  min(T) AS min_t, max(T) AS max_t, avg(T) AS avg_t, stddev_samp(T) AS srd_t,
  min(AR) AS min_ar, max(AR) AS max_ar, avg(AR) AS avg_ar, stddev_samp(AR) AS srd_ar,
  min(CO) AS min_co, max(CO) AS max_co, avg(CO) AS avg_co, stddev_samp(CO) AS srd_co,
  min(CO2) AS min_co2, max(CO2) AS max_co2, avg(CO2) AS avg_co2, stddev_samp(CO2) AS srd_co2,
  min(H2) AS min_h2, max(H2) AS max_h2, avg(H2) AS avg_h2, stddev_samp(H2) AS srd_h2,
  min(O2) AS min_o2, max(O2) AS max_o2, avg(O2) AS avg_o2, stddev_samp(O2) AS srd_o2,
  min(N2) AS min_n2, max(N2) AS max_n2, avg(N2) AS avg_n2, stddev_samp(N2) AS srd_n2
FROM kept
GROUP BY NPLV
