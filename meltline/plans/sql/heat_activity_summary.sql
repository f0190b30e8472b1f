WITH ev AS (
  SELECT NPLV, 1 AS o, 0 AS a, 0 AS r, 0 AS b, least(VR_NACH, VR_KON) AS t1, greatest(VR_NACH, VR_KON) AS t2 FROM chronom
  UNION ALL SELECT NPLV, 0, 1, 0, 0, DAT_OTD, DAT_OTD FROM sip
  UNION ALL SELECT NPLV, 0, 0, 1, 0, "Time", "Time" FROM gas
  UNION ALL SELECT NPLV, 0, 0, 0, 1, SEC, SEC FROM produv)
SELECT NPLV, CAST(sum(o) AS BIGINT) AS operations, CAST(sum(a) AS BIGINT) AS additions,
  CAST(sum(r) AS BIGINT) AS readings, CAST(sum(b) AS BIGINT) AS blow_rows,
  min(t1) AS first_event, max(t2) AS last_event,
  NPLV IN (SELECT NPLV FROM plavki) AS has_header
FROM ev GROUP BY NPLV
