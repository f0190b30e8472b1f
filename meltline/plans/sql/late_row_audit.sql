WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV)
SELECT 'chronom' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE e.VR_KON IS NOT NULL AND c.cutoff IS NOT NULL AND e.VR_KON < c.cutoff) AS before,
  count(*) FILTER (WHERE e.VR_KON IS NOT NULL AND c.cutoff IS NOT NULL AND e.VR_KON >= c.cutoff) AS at_or_after,
  count(*) FILTER (WHERE e.VR_KON IS NULL) AS null_time,
  count(*) FILTER (WHERE e.VR_KON IS NOT NULL AND c.cutoff IS NULL) AS no_cutoff
FROM chronom e LEFT JOIN cut c ON c.NPLV = e.NPLV
UNION ALL
SELECT 'sip' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE e.DAT_OTD IS NOT NULL AND c.cutoff IS NOT NULL AND e.DAT_OTD < c.cutoff) AS before,
  count(*) FILTER (WHERE e.DAT_OTD IS NOT NULL AND c.cutoff IS NOT NULL AND e.DAT_OTD >= c.cutoff) AS at_or_after,
  count(*) FILTER (WHERE e.DAT_OTD IS NULL) AS null_time,
  count(*) FILTER (WHERE e.DAT_OTD IS NOT NULL AND c.cutoff IS NULL) AS no_cutoff
FROM sip e LEFT JOIN cut c ON c.NPLV = e.NPLV
UNION ALL
SELECT 'gas' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE e."Time" IS NOT NULL AND c.cutoff IS NOT NULL AND e."Time" < c.cutoff) AS before,
  count(*) FILTER (WHERE e."Time" IS NOT NULL AND c.cutoff IS NOT NULL AND e."Time" >= c.cutoff) AS at_or_after,
  count(*) FILTER (WHERE e."Time" IS NULL) AS null_time,
  count(*) FILTER (WHERE e."Time" IS NOT NULL AND c.cutoff IS NULL) AS no_cutoff
FROM gas e LEFT JOIN cut c ON c.NPLV = e.NPLV
UNION ALL
SELECT 'produv' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE e.SEC IS NOT NULL AND c.cutoff IS NOT NULL AND e.SEC < c.cutoff) AS before,
  count(*) FILTER (WHERE e.SEC IS NOT NULL AND c.cutoff IS NOT NULL AND e.SEC >= c.cutoff) AS at_or_after,
  count(*) FILTER (WHERE e.SEC IS NULL) AS null_time,
  count(*) FILTER (WHERE e.SEC IS NOT NULL AND c.cutoff IS NULL) AS no_cutoff
FROM produv e LEFT JOIN cut c ON c.NPLV = e.NPLV
