WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
spine AS (SELECT NPLV FROM target_train UNION SELECT NPLV FROM sample_submission),
kept AS (
  SELECT o.NPLV, o.NOP, o.O2,
         date_sub('minute', o.VR_NACH, o.VR_KON) AS mins,
         CAST(round_even((epoch_us(o.VR_KON) - epoch_us(o.VR_NACH)) / 1e6, 0) AS BIGINT) AS secs
  FROM chronom o JOIN cut c ON o.NPLV = c.NPLV AND o.VR_KON < c.cutoff
  WHERE o.NPLV IN (SELECT NPLV FROM spine))
SELECT NPLV,
  sum(coalesce(O2, 0)) AS sum_O2,
  CAST(coalesce(sum(mins) FILTER (WHERE NOP = 'Нагрев лома'), 0) AS BIGINT) AS lom_nagrev_total_minutes,
  count(*) FILTER (WHERE NOP = 'Полусухое торкрет.') AS torcr_count,
  CAST(coalesce(sum(secs) FILTER (WHERE NOP = 'Слив шлака'), 0) AS BIGINT) AS sliv_shlaka_total_sec,
  count(*) FILTER (WHERE NOP = 'Наведение гарнисажа') AS garnisazh_cnt,
  CAST(coalesce(sum(secs) FILTER (WHERE NOP = 'Обрыв горловины'), 0) AS BIGINT) AS obr_gorl_total_sec,
  CAST(coalesce(sum(secs) FILTER (WHERE NOP = 'Отсутствие O2'), 0) AS BIGINT) AS ots_02_total_sec,
  CAST(coalesce(sum(mins) FILTER (WHERE NOP = 'Отсутствие чугуна'), 0) AS BIGINT) AS ots_chugun_total_sec,
  CAST(coalesce(sum(mins) FILTER (WHERE starts_with(NOP, 'Неиспр.')), 0) AS BIGINT) AS neispr_total_min,
  CAST(coalesce(sum(mins) FILTER (WHERE starts_with(NOP, 'Ожидание')), 0) AS BIGINT) AS ozhidanie_total_min,
  CAST(coalesce(sum(mins) FILTER (WHERE NOP = 'Замер положения фурм'), 0) AS BIGINT) AS zamer_furm_total_min
FROM kept
GROUP BY NPLV
