WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT o.* FROM chronom o JOIN cut c ON o.NPLV = c.NPLV AND o.VR_KON < c.cutoff WHERE o.NOP = 'Продувка')
SELECT NPLV, count(*) AS blow_ops,
  CAST(sum(CAST(round_even((epoch_us(VR_KON) - epoch_us(VR_NACH)) / 1e6, 0) AS BIGINT)) AS BIGINT) AS blow_sec,
  sum(coalesce(O2, 0)) AS blow_o2
FROM kept GROUP BY NPLV
