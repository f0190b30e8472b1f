WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT s.* FROM sip s JOIN cut c ON s.NPLV = c.NPLV AND s.DAT_OTD < c.cutoff)
SELECT NPLV,
  count(*) FILTER (WHERE NMSYP = 'Уголь ТО') AS ugol_cnt,
  coalesce(sum(VSSYP) FILTER (WHERE NMSYP = 'Уголь ТО'), 0) AS ugol_sum,
  coalesce(avg(VSSYP) FILTER (WHERE NMSYP = 'Уголь ТО'), 0) AS ugol_avg,
  coalesce(stddev_samp(VSSYP) FILTER (WHERE NMSYP = 'Уголь ТО'), 0) AS ugol_std,
  count(*) FILTER (WHERE NMSYP = 'ФЛЮМАГ') AS flumag_cnt,
  coalesce(sum(VSSYP) FILTER (WHERE NMSYP = 'ФЛЮМАГ'), 0) AS flumag_sum,
  coalesce(avg(VSSYP) FILTER (WHERE NMSYP = 'ФЛЮМАГ'), 0) AS flumag_avg,
  coalesce(stddev_samp(VSSYP) FILTER (WHERE NMSYP = 'ФЛЮМАГ'), 0) AS flumag_std,
  count(*) FILTER (WHERE NMSYP = 'изв_ЦОИ') AS uzvcoi_cnt,
  coalesce(sum(VSSYP) FILTER (WHERE NMSYP = 'изв_ЦОИ'), 0) AS uzvcoi_sum,
  coalesce(avg(VSSYP) FILTER (WHERE NMSYP = 'изв_ЦОИ'), 0) AS uzvcoi_avg,
  coalesce(stddev_samp(VSSYP) FILTER (WHERE NMSYP = 'изв_ЦОИ'), 0) AS uzvcoi_std,
  count(*) FILTER (WHERE NMSYP = 'Флюс ФОМИ') AS flusfomi_cnt,
  coalesce(sum(VSSYP) FILTER (WHERE NMSYP = 'Флюс ФОМИ'), 0) AS flusfomi_sum,
  coalesce(avg(VSSYP) FILTER (WHERE NMSYP = 'Флюс ФОМИ'), 0) AS flusfomi_avg,
  coalesce(stddev_samp(VSSYP) FILTER (WHERE NMSYP = 'Флюс ФОМИ'), 0) AS flusfomi_std,
  first(NMSYP ORDER BY DAT_OTD ASC, NMSYP ASC) AS first_sip,
  first(NMSYP ORDER BY DAT_OTD DESC, NMSYP DESC) AS last_sip
FROM kept
GROUP BY NPLV
