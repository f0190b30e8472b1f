SELECT * FROM (
  SELECT a, NPLV, NOP, VR_NACH, VR_KON, O2,
    CASE WHEN NOP IN ('Продувка', 'Нагрев лома', 'Полусухое торкрет.', 'Слив шлака', 'Наведение гарнисажа',
                      'Обрыв горловины', 'Отсутствие O2', 'Отсутствие чугуна', 'Замер положения фурм') THEN NOP
         WHEN starts_with(NOP, 'Неиспр.') THEN 'Неиспр.'
         WHEN starts_with(NOP, 'Ожидание') THEN 'Ожидание' END AS rule
  FROM chronom) t
WHERE rule IS NOT NULL
