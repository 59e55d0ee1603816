"""Vocabulary and default parameters of the clinic reports.

The values below are the clinic chain's own codes and labels; they must match the stored data
exactly, so they are listed as plain text. Every job takes them as parameters with these
defaults, and the people-specific exclusions default to empty.
"""

from __future__ import annotations

# GLP-1 drugs, matched anywhere in the English medicine name, ignoring case.
GLP1_PATTERN = "Saxenda|Rybelsus|Ozempic|Wegovy|Mounjaro"
# Cohort brands, matched in the Chinese medicine name (Wegovy, Mounjaro), case-sensitive.
COHORT_PATTERN = "週纖達|猛健樂"
# Drug of the measurement timeline and its follow-up offset in days.
TIMELINE_DRUG = "Wegovy"
FOLLOWUP_DAYS = 28
FOLLOWUP_ROW_TYPE = "last_order_plus_28d"

# Reading providers: body composition and laboratory.
BODY_PROVIDER = "InBody"
LAB_PROVIDER = "soft_bio"
BODY_METRICS = ("weight", "body_fat_mass", "body_fat_mass_percentage",
                "waist_circumference", "bmi", "muscle_mass")
# Marker appended to lab values that need review ("to be clarified").
REVIEW_MARKER = "（待釐清）"

# Visit states: 1 booked and not checked in, 2 attended, 4 cancelled.
STATE_BOOKED, STATE_ATTENDED, STATE_CANCELLED = 1, 2, 4
# Titles excluded from medication-history visits: slot hold, placeholder, drip, EMBODY,
# pick-up only, nutrition advice.
HISTORY_TITLE_EXCLUDE = "卡位|東東|點滴|EMBODY|純拿藥|營養諮詢"
# Titles excluded from the funnel's attended visits: slot hold, placeholder, child growth.
FUNNEL_TITLE_EXCLUDE = "卡位|東東|兒童生長"
# Titles excluded from no-show counts: slot hold, placeholder.
NO_SHOW_TITLE_EXCLUDE = "卡位|東東"
SLOT_HOLD = "卡位"

# Service names: first visit, follow-up, report review; supplement and class follow-ups
# do not count as follow-ups.
FIRST_VISIT = "初診"
FOLLOW_UP = "回診"
REPORT = "報告"
NON_FOLLOWUP = "精準保健品回診|課程回診"

# Accounting categories.
CATEGORY_GROUP = "會計類別"
INITIAL_PACKAGE = "標準療程(初)"
RENEWAL_PACKAGE = "標準療程(續)"
RENEWAL_OFFLINE = "標準療程(續-無線上)"
LAB = "檢驗"
# The funnel's order of main categories, highest priority first.
FUNNEL_PRIORITY = ("標準療程(初)", "標準療程(續)", "標準療程(續-無線上)", "營養療程套組",
                   "營養療程套組(續)", "長期維持療程", "EMBODY", "檢驗", "門診")
# The renewal report's order of main categories.
RENEWAL_PRIORITY = ("標準療程(初)", "標準療程(續)", "標準療程(續-無線上)")
# Products for child growth, left out of the funnel's order categories.
GROWTH_PRODUCT = "成長"
# Label of package sales that no doctor referred.
UNATTRIBUTED_DOCTOR = "未經醫師轉單"

# Orders: void state and order-type labels.
VOID_ORDER_STATE = 900
ORDER_TYPE_LABELS = (("medical_prescription", "醫事處方"), ("nutrition_planning", "營養規劃"))
OTHER_ORDER_TYPE = "其他"
THERAPY_TYPE = "MedicalCare::Therapy"
ALLOWANCE_NOTE = " 折讓"

# Bill transactions: 0 receipt, 1 refund.
CASH_TRANSACTION_TYPES = (0, 1)
# Payment methods and their report columns: cash, in-person card, two card terminals,
# online card, bank transfer, promotional expense.
PAYMENT_METHODS = (("cash", "現金"), ("card_in_person", "實體刷卡"),
                   ("card_terminal_1", "綠界刷卡機"), ("card_terminal_2", "聯合刷卡機"),
                   ("online_card", "線上刷卡"), ("transfer", "匯款"), ("pr_expense", "公關費"))

# Settlement states.
SETTLED_FULL_RETURN = "已結清(全退)"
UNSETTLED_FULL_RETURN = "未結清(全退)"
ABNORMAL_FULL_RETURN = "異常(全退)"
SETTLED_ALLOWANCE = "已結清(有折讓)"
UNSETTLED_ALLOWANCE = "未結清(有折讓)"
SETTLED = "已結清"
UNSETTLED = "未結清"

# Branches left out of the funnel and of the renewal report.
FUNNEL_EXCLUDED_BRANCHES = (155, 164, 157)
RENEWAL_EXCLUDED_BRANCHES = (155, 164)

# Default report dates.
AS_OF = "2026-01-01"
FUNNEL_MONTHS = 5
ORDER_DETAIL_SINCE = "2024-08-31"
ORDER_DETAIL_BRANCH = 153
ORDER_DETAIL_START = "2025-09-01"
ORDER_DETAIL_END = "2025-10-01"
RENEWAL_SINCE = "2024-07-01"
RENEWAL_MAX_DEPTH = 6
RENEWAL_WINDOW_MONTHS = 6
FOLLOWUP_WINDOW_DAYS = 30
LATE_HOURS = 48
# Days after order creation from which an unpaid balance goes to collections follow-up.
STALE_AFTER_DAYS = 30
PDC_PERIOD_END = "2025-12-31"
# Days without supply after which a therapy counts as stopped.
SUPPLY_GRACE_DAYS = 28

# Visit forecast: first day and number of days forecast; the days before it that set a branch's level
# and its weekday shares; and the visits added to every weekday.
FORECAST_START = "2025-11-01"
FORECAST_DAYS = 28
FORECAST_LEVEL_DAYS = 84
FORECAST_SEASON_DAYS = 364
FORECAST_PRIOR = 20.0

# Refill recalls: the day they are made, and how near to it a client's supply ends.
RECALL_AS_OF = "2025-12-01"
RECALL_WINDOW_DAYS = 28
# Length of the periods of a weight loss curve.
CURVE_PERIOD_DAYS = 28

# Weight response: weights taken as real, in kg; how far from the follow-up day a reading may lie; the day
# from which dispensings are held out; and the weight penalty of the linear model.
PLAUSIBLE_WEIGHT = (20, 400)
RESPONSE_TOLERANCE_DAYS = 14
RESPONSE_LEARN_UNTIL = "2025-07-01"
RESPONSE_PENALTY = 0.01

# Body segments: their number, and the metrics that they are told apart by.
BODY_SEGMENTS = 5
SEGMENT_METRICS = ("bmi", "body_fat_mass_percentage", "muscle_mass")
