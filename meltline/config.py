"""Names and constant values the plant jobs match on.

Labels and material names are matched byte for byte, so they are kept here exactly as the plant writes them.
"""

KEY = "NPLV"
TARGETS = ("TST", "C")

# Hit tolerances per target: a prediction hits when |prediction - actual| is strictly below.
TOLERANCES = {"TST": 20.0, "C": 0.02}

# Heats removed from both spines before any feature work.
EXCLUDED_HEATS = (511135,)

# Operation label of the oxygen blow.
BLOW_LABEL = "Продувка"

# Tracked operations for the operation block: (output column, match kind, label or prefix, measure).
# measure is 'minutes', 'seconds' or 'count'. 'Отсутствие O2' uses a Latin O.
OPERATION_RULES = (
    ("lom_nagrev_total_minutes", "equals", "Нагрев лома", "minutes"),
    ("torcr_count", "equals", "Полусухое торкрет.", "count"),
    ("sliv_shlaka_total_sec", "equals", "Слив шлака", "seconds"),
    ("garnisazh_cnt", "equals", "Наведение гарнисажа", "count"),
    ("obr_gorl_total_sec", "equals", "Обрыв горловины", "seconds"),
    ("ots_02_total_sec", "equals", "Отсутствие O2", "seconds"),
    ("ots_chugun_total_sec", "equals", "Отсутствие чугуна", "minutes"),
    ("neispr_total_min", "prefix", "Неиспр.", "minutes"),
    ("ozhidanie_total_min", "prefix", "Ожидание", "minutes"),
    ("zamer_furm_total_min", "equals", "Замер положения фурм", "minutes"),
)

# Labels and prefixes selected by the tracked-operations filter, in this order.
TRACKED_LABELS = (
    "Продувка",
    "Нагрев лома",
    "Полусухое торкрет.",
    "Слив шлака",
    "Наведение гарнисажа",
    "Обрыв горловины",
    "Отсутствие O2",
    "Отсутствие чугуна",
    "Замер положения фурм",
)
TRACKED_PREFIXES = ("Неиспр.", "Ожидание")

# Tracked bulk materials: (column prefix, material name).
MATERIALS = (
    ("ugol", "Уголь ТО"),
    ("flumag", "ФЛЮМАГ"),
    ("uzvcoi", "изв_ЦОИ"),
    ("flusfomi", "Флюс ФОМИ"),
)

# Off-gas channels summarised per heat, in output order.
GAS_CHANNELS = ("V", "T", "AR", "CO", "CO2", "H2", "O2", "N2")

# Seed of the shuffled fold assignment and the learners.
SEED = 42
N_FOLDS = 5
