SELECT NPLV,
  CAST(sum(date_sub('minute', VR_NACH, VR_KON)) FILTER (WHERE NOP = 'Продувка') AS BIGINT) AS blow_minutes,
  CAST(sum(CAST(round_even((epoch_us(VR_KON) - epoch_us(VR_NACH)) / 1e6, 0) AS BIGINT))
       FILTER (WHERE NOP = 'Продувка') AS BIGINT) AS blow_seconds
FROM chronom GROUP BY NPLV
