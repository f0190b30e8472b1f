WITH log AS (
  SELECT 'operation' AS source, NPLV, NOP AS spelling, VR_NACH AS started_at, VR_KON AS ended_at, O2 AS amount
  FROM (SELECT DISTINCT * FROM chronom)
  UNION ALL
  SELECT 'addition', NPLV, NMSYP, DAT_OTD, NULL, VSSYP FROM (SELECT DISTINCT * FROM sip)),
spellings AS (
  SELECT source, spelling, count(*) AS n,
         trim(regexp_replace(translate(upper(spelling), 'ABCEHKMOPTX', 'АВСЕНКМОРТХ'), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')) AS folded
  FROM log GROUP BY source, spelling),
labels AS (
  SELECT source, spelling, first_value(spelling) OVER (PARTITION BY source, folded ORDER BY n DESC, spelling) AS label
  FROM spellings)
SELECT log.source, log.NPLV, labels.label, log.spelling, started_at, ended_at, amount,
       CASE WHEN started_at IS NULL OR (log.source = 'operation' AND ended_at IS NULL) THEN 'missing time'
            WHEN log.NPLV NOT IN (SELECT NPLV FROM plavki WHERE NPLV IS NOT NULL) THEN 'no header'
            WHEN ended_at < started_at THEN 'ends before start' END AS problem
FROM log LEFT JOIN labels ON log.source = labels.source AND log.spelling = labels.spelling
