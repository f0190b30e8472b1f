SELECT 'plavki' AS "table", (SELECT count(*) FROM plavki) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM plavki)) AS distinct_rows,
  (SELECT count(*) FROM plavki) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plavki)) AS extra_copies
UNION ALL
SELECT 'chugun' AS "table", (SELECT count(*) FROM chugun) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM chugun)) AS distinct_rows,
  (SELECT count(*) FROM chugun) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chugun)) AS extra_copies
UNION ALL
SELECT 'chronom' AS "table", (SELECT count(*) FROM chronom) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM chronom)) AS distinct_rows,
  (SELECT count(*) FROM chronom) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chronom)) AS extra_copies
UNION ALL
SELECT 'sip' AS "table", (SELECT count(*) FROM sip) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM sip)) AS distinct_rows,
  (SELECT count(*) FROM sip) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sip)) AS extra_copies
UNION ALL
SELECT 'gas' AS "table", (SELECT count(*) FROM gas) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM gas)) AS distinct_rows,
  (SELECT count(*) FROM gas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gas)) AS extra_copies
UNION ALL
SELECT 'produv' AS "table", (SELECT count(*) FROM produv) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM produv)) AS distinct_rows,
  (SELECT count(*) FROM produv) - (SELECT count(*) FROM (SELECT DISTINCT * FROM produv)) AS extra_copies
UNION ALL
SELECT 'lom' AS "table", (SELECT count(*) FROM lom) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM lom)) AS distinct_rows,
  (SELECT count(*) FROM lom) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lom)) AS extra_copies
UNION ALL
SELECT 'target_train' AS "table", (SELECT count(*) FROM target_train) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM target_train)) AS distinct_rows,
  (SELECT count(*) FROM target_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM target_train)) AS extra_copies
UNION ALL
SELECT 'sample_submission' AS "table", (SELECT count(*) FROM sample_submission) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM sample_submission)) AS distinct_rows,
  (SELECT count(*) FROM sample_submission) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sample_submission)) AS extra_copies
