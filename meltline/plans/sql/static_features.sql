WITH spine AS (SELECT NPLV, 'train' AS split FROM target_train
               UNION ALL SELECT NPLV, 'test' AS split FROM sample_submission)
SELECT s.NPLV, s.split,
  p.plavka_VR_NACH, p.plavka_VR_KON, p.plavka_NMZ, p.plavka_NAPR_ZAD, p.plavka_STFUT, p.plavka_TIPE_FUR,
  p.plavka_ST_FURM, p.plavka_TIPE_GOL, p.plavka_ST_GOL,
  c.VES, c.T, c.SI, c.MN, c.S, c.P, c.CR, c.NI, c.CU, c.V, c.TI, c.DATA_ZAMERA
FROM spine s LEFT JOIN plavki p ON p.NPLV = s.NPLV LEFT JOIN chugun c ON c.NPLV = s.NPLV
