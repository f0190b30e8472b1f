WITH d AS (SELECT a, NPLV, NOP, VR_NACH, VR_KON, epoch_us(VR_KON) - epoch_us(VR_NACH) AS us FROM chronom)
SELECT a, NPLV, NOP, VR_NACH, VR_KON,
  date_sub('minute', VR_NACH, VR_KON) AS elapsed_minutes,
  CAST(round_even(us / 1e6, 0) AS BIGINT) AS elapsed_seconds,
  CAST((us - us % 86400000000) // 86400000000 AS INTEGER) AS part_days,
  CAST((us % 86400000000 - us % 3600000000) // 3600000000 AS INTEGER) AS part_hours,
  CAST((us % 3600000000 - us % 60000000) // 60000000 AS INTEGER) AS part_minutes,
  (us % 60000000) / 1e6 AS part_seconds
FROM d
