SELECT g.* FROM gas g
WHERE EXISTS (SELECT 1 FROM plavki p WHERE p.NPLV = g.NPLV AND g."Time" < p.plavka_VR_KON)
