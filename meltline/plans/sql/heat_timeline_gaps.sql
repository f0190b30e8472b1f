WITH times AS (SELECT DISTINCT NPLV, "Time" AS t FROM gas WHERE "Time" IS NOT NULL),
pairs AS (SELECT NPLV, t AS gap_start, lead(t) OVER (PARTITION BY NPLV ORDER BY t) AS gap_end FROM times),
cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki GROUP BY NPLV)
SELECT p.NPLV, p.gap_start, p.gap_end, epoch_us(p.gap_end - p.gap_start) / 1e6 AS gap_seconds,
       coalesce(p.gap_start < c.cutoff, false) AS before_end
FROM pairs p LEFT JOIN cut c ON c.NPLV = p.NPLV
WHERE p.gap_end - p.gap_start > INTERVAL 3 SECOND
