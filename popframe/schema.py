"""Names, domains and parameters shared by every module."""

from __future__ import annotations

# Key of the published wide table: one row per month-end date, region and gender.
KEY = ("date", "region", "gender")

# Single ages 0 .. 100; age 100 stands for "100 and over".
MIN_AGE = 0
MAX_AGE = 100
AGES = tuple(range(MIN_AGE, MAX_AGE + 1))
AGE_COLUMNS = tuple(f"age_{a}" for a in AGES)

# Gender values of the published table, the subtotal marker of raw files and
# the numeric codes some raw files use instead of the text values.
MALE = "男"
FEMALE = "女"
SUBTOTAL = "計"
GENDER_CODES = {"1": MALE, "2": FEMALE}

# Header of the optional row-total column of a raw monthly file.
TOTAL_HEADER = "總計"

# Former suffixes of district names (city, town, township) and the current one.
OLD_REGION_SUFFIXES = ("市", "鎮", "鄉")
REGION_SUFFIX = "區"

# Life-stage bands: (label, short name, first age, last age), inclusive.
BANDS = (
    ("幼年期", "child", 0, 14),
    ("青壯年期", "adult", 15, 64),
    ("老年期", "elder", 65, 100),
)

# First header of the region-by-month matrix ("region name").
REGION_NAME_HEADER = "區域名"

# Limits of the published key columns.
MAX_REGION_LENGTH = 20
MAX_GENDER_LENGTH = 5

# Defaults of the raw-file repair heuristics.
SHIFT_THRESHOLD = 200000

# Minguo (ROC) calendar: Gregorian year = ROC year + 1911.
ROC_YEAR_OFFSET = 1911
