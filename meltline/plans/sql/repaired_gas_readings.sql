WITH marked AS (SELECT *, coalesce(T IN (0, 9999) OR NOT isfinite(T), true) AS faulty FROM gas),
sound AS (SELECT NPLV, "Time" AS at, avg(DISTINCT T) AS v FROM marked
          WHERE NOT faulty AND "Time" IS NOT NULL GROUP BY NPLV, "Time")
SELECT m.*,
       CASE WHEN NOT m.faulty THEN m.T
            WHEN b.at = m."Time" THEN b.v
            WHEN a.at - b.at <= INTERVAL 10 SECOND
            THEN b.v + (a.v - b.v) * epoch_us(m."Time" - b.at) / epoch_us(a.at - b.at) END AS T_repaired
FROM marked m
ASOF LEFT JOIN sound b ON m.NPLV = b.NPLV AND m."Time" >= b.at
ASOF LEFT JOIN sound a ON m.NPLV = a.NPLV AND m."Time" <= a.at
