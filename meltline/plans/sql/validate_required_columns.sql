SELECT 'plavki' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_VR_NACH' AS "column", FALSE AS required, count(*) FILTER (WHERE "plavka_VR_NACH" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_VR_KON' AS "column", FALSE AS required, count(*) FILTER (WHERE "plavka_VR_KON" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_NMZ' AS "column", TRUE AS required, count(*) FILTER (WHERE "plavka_NMZ" IS NULL) AS null_count, count(*) FILTER (WHERE "plavka_NMZ" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_NAPR_ZAD' AS "column", TRUE AS required, count(*) FILTER (WHERE "plavka_NAPR_ZAD" IS NULL) AS null_count, count(*) FILTER (WHERE "plavka_NAPR_ZAD" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_STFUT' AS "column", TRUE AS required, count(*) FILTER (WHERE "plavka_STFUT" IS NULL) AS null_count, count(*) FILTER (WHERE "plavka_STFUT" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_TIPE_FUR' AS "column", TRUE AS required, count(*) FILTER (WHERE "plavka_TIPE_FUR" IS NULL) AS null_count, count(*) FILTER (WHERE "plavka_TIPE_FUR" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_ST_FURM' AS "column", TRUE AS required, count(*) FILTER (WHERE "plavka_ST_FURM" IS NULL) AS null_count, count(*) FILTER (WHERE "plavka_ST_FURM" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_TIPE_GOL' AS "column", TRUE AS required, count(*) FILTER (WHERE "plavka_TIPE_GOL" IS NULL) AS null_count, count(*) FILTER (WHERE "plavka_TIPE_GOL" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'plavki' AS "table", 'plavka_ST_GOL' AS "column", TRUE AS required, count(*) FILTER (WHERE "plavka_ST_GOL" IS NULL) AS null_count, count(*) FILTER (WHERE "plavka_ST_GOL" IS NULL) AS violations FROM plavki
UNION ALL
SELECT 'chugun' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'VES' AS "column", TRUE AS required, count(*) FILTER (WHERE "VES" IS NULL) AS null_count, count(*) FILTER (WHERE "VES" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'T' AS "column", TRUE AS required, count(*) FILTER (WHERE "T" IS NULL) AS null_count, count(*) FILTER (WHERE "T" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'SI' AS "column", TRUE AS required, count(*) FILTER (WHERE "SI" IS NULL) AS null_count, count(*) FILTER (WHERE "SI" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'MN' AS "column", TRUE AS required, count(*) FILTER (WHERE "MN" IS NULL) AS null_count, count(*) FILTER (WHERE "MN" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'S' AS "column", TRUE AS required, count(*) FILTER (WHERE "S" IS NULL) AS null_count, count(*) FILTER (WHERE "S" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'P' AS "column", TRUE AS required, count(*) FILTER (WHERE "P" IS NULL) AS null_count, count(*) FILTER (WHERE "P" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'CR' AS "column", TRUE AS required, count(*) FILTER (WHERE "CR" IS NULL) AS null_count, count(*) FILTER (WHERE "CR" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'NI' AS "column", TRUE AS required, count(*) FILTER (WHERE "NI" IS NULL) AS null_count, count(*) FILTER (WHERE "NI" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'CU' AS "column", TRUE AS required, count(*) FILTER (WHERE "CU" IS NULL) AS null_count, count(*) FILTER (WHERE "CU" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'V' AS "column", TRUE AS required, count(*) FILTER (WHERE "V" IS NULL) AS null_count, count(*) FILTER (WHERE "V" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'TI' AS "column", TRUE AS required, count(*) FILTER (WHERE "TI" IS NULL) AS null_count, count(*) FILTER (WHERE "TI" IS NULL) AS violations FROM chugun
UNION ALL
SELECT 'chugun' AS "table", 'DATA_ZAMERA' AS "column", FALSE AS required, count(*) FILTER (WHERE "DATA_ZAMERA" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM chugun
UNION ALL
SELECT 'chronom' AS "table", 'a' AS "column", TRUE AS required, count(*) FILTER (WHERE "a" IS NULL) AS null_count, count(*) FILTER (WHERE "a" IS NULL) AS violations FROM chronom
UNION ALL
SELECT 'chronom' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM chronom
UNION ALL
SELECT 'chronom' AS "table", 'TYPE_OPER' AS "column", TRUE AS required, count(*) FILTER (WHERE "TYPE_OPER" IS NULL) AS null_count, count(*) FILTER (WHERE "TYPE_OPER" IS NULL) AS violations FROM chronom
UNION ALL
SELECT 'chronom' AS "table", 'NOP' AS "column", TRUE AS required, count(*) FILTER (WHERE "NOP" IS NULL) AS null_count, count(*) FILTER (WHERE "NOP" IS NULL) AS violations FROM chronom
UNION ALL
SELECT 'chronom' AS "table", 'VR_NACH' AS "column", FALSE AS required, count(*) FILTER (WHERE "VR_NACH" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM chronom
UNION ALL
SELECT 'chronom' AS "table", 'VR_KON' AS "column", FALSE AS required, count(*) FILTER (WHERE "VR_KON" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM chronom
UNION ALL
SELECT 'chronom' AS "table", 'O2' AS "column", FALSE AS required, count(*) FILTER (WHERE "O2" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM chronom
UNION ALL
SELECT 'sip' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM sip
UNION ALL
SELECT 'sip' AS "table", 'VDSYP' AS "column", TRUE AS required, count(*) FILTER (WHERE "VDSYP" IS NULL) AS null_count, count(*) FILTER (WHERE "VDSYP" IS NULL) AS violations FROM sip
UNION ALL
SELECT 'sip' AS "table", 'NMSYP' AS "column", TRUE AS required, count(*) FILTER (WHERE "NMSYP" IS NULL) AS null_count, count(*) FILTER (WHERE "NMSYP" IS NULL) AS violations FROM sip
UNION ALL
SELECT 'sip' AS "table", 'VSSYP' AS "column", TRUE AS required, count(*) FILTER (WHERE "VSSYP" IS NULL) AS null_count, count(*) FILTER (WHERE "VSSYP" IS NULL) AS violations FROM sip
UNION ALL
SELECT 'sip' AS "table", 'DAT_OTD' AS "column", FALSE AS required, count(*) FILTER (WHERE "DAT_OTD" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM sip
UNION ALL
SELECT 'gas' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'Time' AS "column", FALSE AS required, count(*) FILTER (WHERE "Time" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'V' AS "column", TRUE AS required, count(*) FILTER (WHERE "V" IS NULL) AS null_count, count(*) FILTER (WHERE "V" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'T' AS "column", TRUE AS required, count(*) FILTER (WHERE "T" IS NULL) AS null_count, count(*) FILTER (WHERE "T" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'O2' AS "column", TRUE AS required, count(*) FILTER (WHERE "O2" IS NULL) AS null_count, count(*) FILTER (WHERE "O2" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'N2' AS "column", TRUE AS required, count(*) FILTER (WHERE "N2" IS NULL) AS null_count, count(*) FILTER (WHERE "N2" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'H2' AS "column", TRUE AS required, count(*) FILTER (WHERE "H2" IS NULL) AS null_count, count(*) FILTER (WHERE "H2" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'CO2' AS "column", TRUE AS required, count(*) FILTER (WHERE "CO2" IS NULL) AS null_count, count(*) FILTER (WHERE "CO2" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'CO' AS "column", TRUE AS required, count(*) FILTER (WHERE "CO" IS NULL) AS null_count, count(*) FILTER (WHERE "CO" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'AR' AS "column", TRUE AS required, count(*) FILTER (WHERE "AR" IS NULL) AS null_count, count(*) FILTER (WHERE "AR" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'T_furmy_1' AS "column", TRUE AS required, count(*) FILTER (WHERE "T_furmy_1" IS NULL) AS null_count, count(*) FILTER (WHERE "T_furmy_1" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'T_furmy_2' AS "column", TRUE AS required, count(*) FILTER (WHERE "T_furmy_2" IS NULL) AS null_count, count(*) FILTER (WHERE "T_furmy_2" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'gas' AS "table", 'O2_pressure' AS "column", TRUE AS required, count(*) FILTER (WHERE "O2_pressure" IS NULL) AS null_count, count(*) FILTER (WHERE "O2_pressure" IS NULL) AS violations FROM gas
UNION ALL
SELECT 'produv' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM produv
UNION ALL
SELECT 'produv' AS "table", 'SEC' AS "column", FALSE AS required, count(*) FILTER (WHERE "SEC" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM produv
UNION ALL
SELECT 'produv' AS "table", 'RAS' AS "column", TRUE AS required, count(*) FILTER (WHERE "RAS" IS NULL) AS null_count, count(*) FILTER (WHERE "RAS" IS NULL) AS violations FROM produv
UNION ALL
SELECT 'produv' AS "table", 'POL' AS "column", TRUE AS required, count(*) FILTER (WHERE "POL" IS NULL) AS null_count, count(*) FILTER (WHERE "POL" IS NULL) AS violations FROM produv
UNION ALL
SELECT 'lom' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM lom
UNION ALL
SELECT 'lom' AS "table", 'VDL' AS "column", TRUE AS required, count(*) FILTER (WHERE "VDL" IS NULL) AS null_count, count(*) FILTER (WHERE "VDL" IS NULL) AS violations FROM lom
UNION ALL
SELECT 'lom' AS "table", 'NML' AS "column", TRUE AS required, count(*) FILTER (WHERE "NML" IS NULL) AS null_count, count(*) FILTER (WHERE "NML" IS NULL) AS violations FROM lom
UNION ALL
SELECT 'lom' AS "table", 'VES' AS "column", TRUE AS required, count(*) FILTER (WHERE "VES" IS NULL) AS null_count, count(*) FILTER (WHERE "VES" IS NULL) AS violations FROM lom
UNION ALL
SELECT 'target_train' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM target_train
UNION ALL
SELECT 'target_train' AS "table", 'TST' AS "column", FALSE AS required, count(*) FILTER (WHERE "TST" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM target_train
UNION ALL
SELECT 'target_train' AS "table", 'C' AS "column", FALSE AS required, count(*) FILTER (WHERE "C" IS NULL) AS null_count, CAST(0 AS BIGINT) AS violations FROM target_train
UNION ALL
SELECT 'sample_submission' AS "table", 'NPLV' AS "column", TRUE AS required, count(*) FILTER (WHERE "NPLV" IS NULL) AS null_count, count(*) FILTER (WHERE "NPLV" IS NULL) AS violations FROM sample_submission
UNION ALL
SELECT 'sample_submission' AS "table", 'TST' AS "column", TRUE AS required, count(*) FILTER (WHERE "TST" IS NULL) AS null_count, count(*) FILTER (WHERE "TST" IS NULL) AS violations FROM sample_submission
UNION ALL
SELECT 'sample_submission' AS "table", 'C' AS "column", TRUE AS required, count(*) FILTER (WHERE "C" IS NULL) AS null_count, count(*) FILTER (WHERE "C" IS NULL) AS violations FROM sample_submission
