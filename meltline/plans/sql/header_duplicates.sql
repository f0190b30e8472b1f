SELECT 'plavki' AS "table", NPLV, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM plavki GROUP BY ALL) g GROUP BY NPLV HAVING sum(n) >= 2
UNION ALL
SELECT 'chugun' AS "table", NPLV, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM chugun GROUP BY ALL) g GROUP BY NPLV HAVING sum(n) >= 2
