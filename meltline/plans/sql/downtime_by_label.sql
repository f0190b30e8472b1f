WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT o.* FROM chronom o JOIN cut c ON o.NPLV = c.NPLV AND o.VR_KON < c.cutoff)
SELECT NPLV, NOP, count(*) AS operations,
  CAST(sum(date_sub('minute', VR_NACH, VR_KON)) AS BIGINT) AS total_minutes,
  CAST(sum(CAST(round_even((epoch_us(VR_KON) - epoch_us(VR_NACH)) / 1e6, 0) AS BIGINT)) AS BIGINT) AS total_seconds
FROM kept GROUP BY NPLV, NOP
