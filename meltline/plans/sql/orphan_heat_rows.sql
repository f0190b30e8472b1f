WITH spine AS (SELECT NPLV FROM target_train UNION SELECT NPLV FROM sample_submission)
SELECT 'plavki' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM spine)) AS not_in_spine,
  CAST(0 AS BIGINT) AS no_header
FROM plavki t
UNION ALL
SELECT 'chugun' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM spine)) AS not_in_spine,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM plavki)) AS no_header
FROM chugun t
UNION ALL
SELECT 'chronom' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM spine)) AS not_in_spine,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM plavki)) AS no_header
FROM chronom t
UNION ALL
SELECT 'sip' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM spine)) AS not_in_spine,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM plavki)) AS no_header
FROM sip t
UNION ALL
SELECT 'gas' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM spine)) AS not_in_spine,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM plavki)) AS no_header
FROM gas t
UNION ALL
SELECT 'produv' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM spine)) AS not_in_spine,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM plavki)) AS no_header
FROM produv t
UNION ALL
SELECT 'lom' AS "table", count(*) AS row_count,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM spine)) AS not_in_spine,
  count(*) FILTER (WHERE t.NPLV NOT IN (SELECT NPLV FROM plavki)) AS no_header
FROM lom t
