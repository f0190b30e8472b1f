WITH heats AS (SELECT 'train' AS split, NPLV, TST, C FROM target_train WHERE TST IS NOT NULL AND C IS NOT NULL
               UNION ALL SELECT 'test', NPLV, TST, C FROM sample_submission),
metal AS (SELECT NPLV, avg(VES) AS ves, avg(T) AS t, avg(SI) AS si, avg(MN) AS mn, avg(S) AS s, avg(P) AS p,
                 avg(CR) AS cr, avg(NI) AS ni, avg(CU) AS cu, avg(V) AS v, avg(TI) AS ti
          FROM (SELECT DISTINCT * FROM chugun) GROUP BY NPLV),
scrap AS (SELECT NPLV, sum(VES) AS kg FROM lom GROUP BY NPLV),
charges AS (SELECT h.*, [m.ves, m.t, m.si, m.mn, m.s, m.p, m.cr, m.ni, m.cu, m.v, m.ti, coalesce(l.kg, 0)] AS traits
            FROM heats h JOIN metal m ON m.NPLV = h.NPLV LEFT JOIN scrap l ON l.NPLV = h.NPLV
            WHERE h.NPLV <> 511135),
finite AS (SELECT * FROM charges WHERE len(list_filter(traits, lambda x: isfinite(x))) = 12),
traits AS (SELECT split, NPLV, unnest(range(12)) AS i, unnest(traits) AS x FROM finite),
scales AS (SELECT i, var_samp(x) AS variance FROM traits WHERE split = 'train' GROUP BY i HAVING min(x) < max(x)),
pairs AS (SELECT a.NPLV, b.NPLV AS similar_heat, sqrt(sum((a.x - b.x) ** 2 / s.variance)) AS distance
          FROM traits a JOIN traits b ON a.i = b.i AND b.split = 'train' AND a.NPLV <> b.NPLV JOIN scales s ON s.i = a.i
          WHERE a.split = 'test' GROUP BY a.NPLV, b.NPLV),
ranked AS (SELECT *, row_number() OVER (PARTITION BY NPLV ORDER BY distance, similar_heat) AS rank FROM pairs)
SELECT r.NPLV, r.rank, r.similar_heat, r.distance, t.TST, t.C
FROM ranked r JOIN target_train t ON t.NPLV = r.similar_heat WHERE r.rank <= 10
