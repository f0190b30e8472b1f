SELECT o.* FROM chronom o
WHERE EXISTS (SELECT 1 FROM plavki p WHERE p.NPLV = o.NPLV AND o.VR_KON < p.plavka_VR_KON)
