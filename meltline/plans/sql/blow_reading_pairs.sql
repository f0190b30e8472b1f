WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT g.NPLV, g."Time", g.T FROM gas g JOIN cut c ON g.NPLV = c.NPLV AND g."Time" < c.cutoff),
bl AS (SELECT NPLV, VR_NACH, VR_KON, O2 FROM chronom WHERE NOP = 'Продувка' AND VR_NACH IS NOT NULL AND VR_KON IS NOT NULL)
SELECT k.NPLV, k."Time", k.T, b.VR_NACH, b.VR_KON, b.O2
FROM kept k JOIN bl b ON k.NPLV = b.NPLV AND k."Time" BETWEEN b.VR_NACH AND b.VR_KON
