WITH heats AS (SELECT NPLV, min(plavka_VR_NACH) AS s, max(plavka_VR_KON) AS e FROM plavki GROUP BY NPLV
               HAVING s IS NOT NULL AND e IS NOT NULL),
gas_minutes AS (
  SELECT NPLV, s, e, floor(epoch_us("Time" - s) / 6e7)::BIGINT AS minute, count(*) AS readings, avg(V) AS avg_v,
         avg(T) AS avg_t, avg(CO) AS avg_co, avg(CO2) AS avg_co2, avg(O2) AS avg_o2
  FROM gas JOIN heats USING (NPLV) WHERE "Time" < e GROUP BY ALL),
blow_minutes AS (
  SELECT NPLV, floor(epoch_us(SEC - s) / 6e7)::BIGINT AS minute, avg(RAS) AS avg_ras, avg(POL) AS avg_pol
  FROM produv JOIN heats USING (NPLV) WHERE SEC < e GROUP BY ALL),
states AS (SELECT *, least(s + to_microseconds((minute + 1) * 60000000), e) AS as_of FROM gas_minutes),
added AS (SELECT g.NPLV, g.minute, sum(VSSYP) AS kg FROM states g JOIN sip x ON x.NPLV = g.NPLV AND x.DAT_OTD < g.as_of GROUP BY ALL),
blown AS (SELECT g.NPLV, g.minute, sum(x.O2) AS o2 FROM states g JOIN chronom x ON x.NPLV = g.NPLV AND x.VR_KON < g.as_of GROUP BY ALL)
SELECT g.NPLV, g.minute, as_of, readings, avg_v, avg_t, avg_co, avg_co2, avg_o2, avg_ras, avg_pol,
       coalesce(kg, 0) AS added_kg, coalesce(o2, 0) AS oxygen
FROM states g LEFT JOIN blow_minutes b ON b.NPLV = g.NPLV AND b.minute = g.minute
LEFT JOIN added a ON a.NPLV = g.NPLV AND a.minute = g.minute LEFT JOIN blown o ON o.NPLV = g.NPLV AND o.minute = g.minute
