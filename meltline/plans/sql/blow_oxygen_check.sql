WITH blows AS (SELECT row_number() OVER () AS id, a, NPLV, VR_NACH, VR_KON, O2 FROM chronom
               WHERE NOP = 'Продувка' AND VR_NACH IS NOT NULL AND VR_KON IS NOT NULL),
instants AS (SELECT NPLV, SEC, avg(RAS) AS flow FROM produv WHERE SEC IS NOT NULL GROUP BY NPLV, SEC),
inside AS (
  SELECT b.id, i.SEC, i.flow, lag(i.SEC) OVER w AS last_sec, lag(i.flow) OVER w AS last_flow
  FROM blows b JOIN instants i ON i.NPLV = b.NPLV AND i.SEC BETWEEN b.VR_NACH AND b.VR_KON
  WINDOW w AS (PARTITION BY b.id ORDER BY i.SEC)),
sums AS (SELECT id, count(*) AS instants, sum((flow + last_flow) / 2 * epoch_us(SEC - last_sec) / 6e7) AS measured_o2
         FROM inside GROUP BY id)
SELECT a, NPLV, VR_NACH, VR_KON, O2, coalesce(instants, 0) AS instants, measured_o2,
       CASE WHEN O2 <> 0 THEN measured_o2 / O2 END AS ratio
FROM blows LEFT JOIN sums USING (id)
