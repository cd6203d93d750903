"""Small report exports built in the layout of the census tables.

The figures are those of one county's published poverty and insurance
tables; the margins of error are filler.  Labels carry the no-break-space
indent of the real exports, and the decoy rows that must not count are kept.
"""

from __future__ import annotations

from datetime import datetime

NB = "\u00a0"
BOM = "\ufeff"


def ind(level: int, label: str) -> str:
    return NB * (4 * level) + label


def _header(area: str, measures: list[str]) -> list[str]:
    cells = [BOM + "Label (Grouping)"]
    for m in measures:
        cells += [f"{area}!!{m}!!Estimate", f"{area}!!{m}!!Margin of Error"]
    return cells


def _row(label: str, *pairs: str) -> list[str]:
    cells = [label]
    for value in pairs:
        cells += [value, "±1"]
    return cells


def _heading(label: str, width: int) -> list[str]:
    return [label] + [""] * (width - 1)


def poverty_lines(area: str = "Dunmere County, Westland") -> list[list[str]]:
    rows = [
        _header(area, ["Total", "Below poverty level", "Percent below poverty level"]),
        _row("Population for whom poverty status is determined", "30,445", "4,596", "15.1%"),
        _heading(ind(1, "AGE"), 7),
        _row(ind(2, "Under 18 years"), "7,260", "1,902", "26.2%"),
        _row(ind(3, "Under 5 years"), "1,900", "600", "(X)"),
        _row(ind(3, "5 to 17 years"), "5,360", "1,302", "24.3%"),
        _row(ind(4, "Related children of householder under 18 years"), "7,100", "1,850", "26.1%"),
        _row(ind(2, "18 to 64 years"), "18,462", "2,069", "11.2%"),
        _row(ind(3, "18 to 34 years"), "6,396", "928", "14.5%"),
        _row(ind(3, "35 to 64 years"), "12,066", "1,141", "9.5%"),
        _row(ind(2, "60 years and over"), "6,000", "700", "-"),
        _row(ind(2, "65 years and over"), "4,723", "625", "13.2%"),
        _heading(ind(1, "SEX"), 7),
        _row(ind(2, "Under 18 years"), "1", "1", "1.0%"),
        _row(ind(2, "Male"), "14,900", "2,100", "14.1%"),
        _row(ind(2, "Female"), "15,545", "2,496", "16.1%"),
    ]
    rows += [_row(ind(2, f"Other group {i}"), "10", "1", "10.0%") for i in range(10)]
    rows.append(_row(ind(2, "65 years and over"), "2", "2", "2.0%"))
    return rows


_COVER_BANDS = [
    "Under 6",
    "6 to 18 years",
    "19 to 25 years",
    "26 to 34 years",
    "35 to 44 years",
    "45 to 54 years",
    "55 to 64 years",
    "65 to 74 years",
    "75 years and over",
]
_TOTALS = ["2,436", "5,249", "2,240", "3,699", "3,950", "4,096", "4,020", "2,715", "2,008"]
PRIVATE_VALUES = [
    ("1,087", "44.60%"),
    ("2,995", "57.10%"),
    ("1,718", "76.70%"),
    ("2,265", "61.20%"),
    ("2,825", "71.50%"),
    ("3,064", "74.80%"),
    ("2,327", "57.90%"),
    ("1,390", "51.20%"),
    ("1,167", "58.10%"),
]
PUBLIC_VALUES = [
    ("1,503", "61.70%"),
    ("2,367", "45.10%"),
    ("290", "12.90%"),
    ("696", "18.80%"),
    ("571", "14.50%"),
    ("259", "6.30%"),
    ("1,377", "34.30%"),
    ("2,593", "95.50%"),
    ("1,978", "98.50%"),
]


def cover_lines(kind: str, area: str = "Dunmere County, Westland") -> list[list[str]]:
    values = PRIVATE_VALUES if kind == "PRIVATE" else PUBLIC_VALUES
    whole = ("18,838", "61.90%") if kind == "PRIVATE" else ("11,634", "38.30%")
    rows = [
        _header(area, ["Total", "Number", "Percent"]),
        _row("Civilian noninstitutionalized population", "30,413", *whole),
        _heading(ind(1, "COVERAGE ALONE OR IN COMBINATION"), 7),
        _row(ind(2, "Employer-based health insurance alone or in combination"), "(X)", "16,225", "53.30%"),
        _row(ind(3, "Under 19"), "7,685", "3,713", "48.30%"),
        _row(ind(3, "19 to 64 years"), "18,005", "10,967", "60.90%"),
        _row(ind(3, "65 years and over"), "4,723", "1,545", "32.70%"),
        _heading(ind(1, f"{kind} HEALTH INSURANCE ALONE OR IN COMBINATION"), 7),
        _row(ind(2, "Below 138 percent of the poverty threshold"), "6,273", "1,749", "27.90%"),
        _row(ind(2, "Worked full-time, year-round (19-64 years)"), "10,096", "8,331", "82.50%"),
    ]
    rows += [_row(ind(2, b), t, c, p) for b, t, (c, p) in zip(_COVER_BANDS, _TOTALS, values)]
    rows += [
        _heading(ind(1, "COVERAGE ALONE"), 7),
        _row(ind(2, "Private health insurance alone"), "(X)", "14,418", "47.40%"),
    ]
    return rows


UNINSURED_VALUES = [
    ("3", "0.1%"),
    ("218", "4.2%"),
    ("312", "13.9%"),
    ("843", "22.8%"),
    ("710", "18.0%"),
    ("866", "21.1%"),
    ("650", "16.2%"),
    ("44", "1.6%"),
    ("4", "0.2%"),
]


def uninsured_lines(area: str = "Dunmere County, Westland") -> list[list[str]]:
    labels = ["Under 6 years", *_COVER_BANDS[1:8], "75 years and older"]
    rows = [
        _header(area, ["Total", "Insured", "Percent Insured", "Uninsured", "Percent Uninsured"]),
        _row("Civilian noninstitutionalized population", "30,413", "26,763", "88.0%", "3,650", "12.0%"),
        _heading(ind(1, "AGE"), 11),
    ]
    rows += [
        _row(ind(2, lab), tot, "1", "99%", c, p) for lab, tot, (c, p) in zip(labels, _TOTALS, UNINSURED_VALUES)
    ]
    rows += [
        _row(ind(2, "Under 19 years"), "7,685", "7,464", "97.1%", "221", "2.9%"),
        _row(ind(2, "19 to 64 years"), "18,005", "15,624", "86.8%", "2,381", "13.2%"),
        _row(ind(2, "65 years and older"), "4,723", "4,675", "99.0%", "48", "1.0%"),
    ]
    rows += [_row(ind(2, f"Other row {i}"), "10", "9", "90%", "1", "10%") for i in range(30)]
    return rows


def build_tables(spark, exports: list[tuple[int, int, str, int, datetime, list[list[str]]]]):
    """``report_files`` and ``report_lines`` frames from (id, geo, table, vintage, time, lines)."""
    files, lines = [], []
    for report_id, geo_id, table, vintage, exported_at, rows in exports:
        files.append((report_id, geo_id, table, vintage, f"{table}-{report_id}.csv", exported_at))
        for no, cells in enumerate(rows, start=1):
            padded = (list(cells) + [None] * 11)[:11]
            lines.append((report_id, no, *padded))
    rf = spark.createDataFrame(
        files,
        "report_id bigint, geo_id bigint, table_code string, vintage int, file_name string, exported_at timestamp",
    )
    cols = ", ".join(f"c{i} string" for i in range(1, 12))
    rl = spark.createDataFrame(lines, f"report_id bigint, line_no int, {cols}")
    return rf, rl


def county_exports(geo_id: int = 1, first_id: int = 100, when: datetime = datetime(2025, 4, 7)):
    return [
        (first_id, geo_id, "S1701", 2023, when, poverty_lines()),
        (first_id + 1, geo_id, "S2701", 2023, when, uninsured_lines()),
        (first_id + 2, geo_id, "S2703", 2023, when, cover_lines("PRIVATE")),
        (first_id + 3, geo_id, "S2704", 2023, when, cover_lines("PUBLIC")),
    ]


GOLDEN_PROFILE = [
    ("18 and under", 1, 7260, 1902, 26.2, 4082, 50.85, 3870, 53.4, 221, 2.15),
    ("19-34", 2, 6396, 928, 14.5, 3983, 68.95, 986, 15.85, 1155, 18.35),
    ("35-64", 3, 12066, 1141, 9.5, 8216, 68.0666666667, 2207, 18.3666666667, 2226, 18.4333333333),
    ("65+", 4, 4723, 625, 13.2, 2557, 54.65, 4571, 97.0, 48, 0.9),
]
