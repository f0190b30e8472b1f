SELECT NPLV, count(*) AS lom_rows, sum(VES) AS lom_total_kg, max(VES) AS lom_max_kg,
       count(DISTINCT NML) AS lom_kinds
FROM lom GROUP BY NPLV
