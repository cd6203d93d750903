"""Parameters of the report jobs: table codes, section markers, band rules.

Each rule list is tried in order and the first case-sensitive substring that
occurs in a label decides its age group.  The four lists differ on purpose:
the uninsured table carries ``Under 19`` and ``19 to 64`` subtotals inside its
first thirty rows, which the cover rules would count twice.
"""

from __future__ import annotations

POVERTY = "S1701"
UNINSURED = "S2701"
PRIVATE = "S2703"
PUBLIC = "S2704"
REPORT_TABLES = (POVERTY, UNINSURED, PRIVATE, PUBLIC)

# Cells per line of each export: label, then estimate / margin pairs.
TABLE_WIDTH = {POVERTY: 7, PRIVATE: 7, PUBLIC: 7, UNINSURED: 11}

# Section headings after which the cover tables list their age bands.
PRIVATE_MARKER = "PRIVATE HEALTH INSURANCE ALONE OR IN COMBINATION"
PUBLIC_MARKER = "PUBLIC HEALTH INSURANCE ALONE OR IN COMBINATION"
SECTION_MARKERS = {PRIVATE: PRIVATE_MARKER, PUBLIC: PUBLIC_MARKER}

# The four common age groups, in display order (rank 1-4).
AGE_GROUPS = ("18 and under", "19-34", "35-64", "65+")

# Ordered (substring, age group) rules per source.
POVERTY_RULES = (
    ("Under 18 years", "18 and under"),
    ("18 to 34 years", "19-34"),
    ("35 to 64 years", "35-64"),
    ("65 years and over", "65+"),
)
PRIVATE_RULES = (
    ("Under 6", "18 and under"),
    ("6 to 18", "18 and under"),
    ("Under 19", "18 and under"),
    ("19 to 25", "19-34"),
    ("26 to 34", "19-34"),
    ("35 to 44", "35-64"),
    ("45 to 54", "35-64"),
    ("55 to 64", "35-64"),
    ("19 to 64", "35-64"),
    ("65 to 74", "65+"),
    ("75", "65+"),
)
PUBLIC_RULES = (
    ("Under 6", "18 and under"),
    ("6 to 18", "18 and under"),
    ("Under 19", "18 and under"),
    ("19 to 25", "19-34"),
    ("26 to 34", "19-34"),
    ("35 to 44", "35-64"),
    ("45 to 54", "35-64"),
    ("55 to 64", "35-64"),
    ("65 to 74", "65+"),
    ("75", "65+"),
)
UNINSURED_RULES = (
    ("Under 6", "18 and under"),
    ("6 to 18", "18 and under"),
    ("19 to 25", "19-34"),
    ("26 to 34", "19-34"),
    ("35 to 44", "35-64"),
    ("45 to 54", "35-64"),
    ("55 to 64", "35-64"),
    ("65 to 74", "65+"),
    ("75 years and older", "65+"),
)

# Cover tables keep only labels containing one of these words.
COVER_LABEL_WORDS = ("Under", "to", "years")

# Poverty rows whose percent cell holds one of these are skipped before the
# first sixteen rows are taken.
SUPPRESSED_TOKENS = ("-", "(X)")
POVERTY_HEAD_ROWS = 16
UNINSURED_HEAD_ROWS = 30

# Cell positions (1-based) of total, count and percent per source.
VALUE_CELLS = {
    POVERTY: ("c2", "c4", "c6"),
    PRIVATE: ("c2", "c4", "c6"),
    PUBLIC: ("c2", "c4", "c6"),
    UNINSURED: ("c2", "c8", "c10"),
}

# Source name used in column prefixes of the merged profile.
SOURCE_NAMES = {POVERTY: "poverty", PRIVATE: "private", PUBLIC: "public", UNINSURED: "uninsured"}

# Band rows checked by the consistency report, by label after the indent.
POVERTY_BANDS = ("Under 18 years", "18 to 34 years", "35 to 64 years", "65 years and over")
COVER_BAND_COUNT = 9
UNINSURED_FIRST_BAND = "Under 6 years"
UNINSURED_LAST_BAND = "75 years and older"

# Label of the row that closes each report table.
CLOSING_LABELS = {
    POVERTY: "Worked full-time, year-round in the past 12 months",
    UNINSURED: "$100,000 and over",
    PRIVATE: "Family income below $75,000",
    PUBLIC: "Family income below $75,000",
}
