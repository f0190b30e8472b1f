WITH cut AS (SELECT NPLV, max(plavka_VR_KON) AS cutoff FROM plavki WHERE plavka_VR_KON IS NOT NULL GROUP BY NPLV),
kept AS (SELECT s.* FROM sip s JOIN cut c ON s.NPLV = c.NPLV AND s.DAT_OTD < c.cutoff)
SELECT NPLV,
  CAST(row_number() OVER (PARTITION BY NPLV ORDER BY DAT_OTD, NMSYP, VSSYP, VDSYP) AS INTEGER) AS rank_first,
  CAST(count(*) OVER (PARTITION BY NPLV) - row_number() OVER (PARTITION BY NPLV ORDER BY DAT_OTD, NMSYP, VSSYP, VDSYP) + 1 AS INTEGER) AS rank_last,
  VDSYP, NMSYP, VSSYP, DAT_OTD
FROM kept
