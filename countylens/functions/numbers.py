"""Parsing numbers out of report cells and typed edit text.

Report cells carry counts with thousands separators (``7,260``), percents
(``26.2%``) and non-values (``(X)``, ``-``, ``**``, ``±48``).  Edits carry
free text typed into a grid.  Both are parsed with built-in string functions
so the work stays inside whole-stage code generation; anything that is not a
plain decimal becomes null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  ASCII digits only, so hex, "Inf", "NaN",
# "1d" and full-width digits do not parse.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# ASCII white space at either end of a typed value.
_ASCII_EDGE_SPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"


def _decimal_or_null(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_report_number(cell: Column | str) -> Column:
    """Number in a report cell: drop the first ``%`` and every ``,``, then parse.

    ``15.1%`` gives 15.1, ``7,260`` gives 7260.0; ``(X)``, ``-``, ``±48``,
    ``5%%`` and empty cells give null.
    """
    c = F.col(cell) if isinstance(cell, str) else cell
    without_first_percent = F.regexp_replace(c, r"^([^%]*)%", "$1")
    return _decimal_or_null(F.regexp_replace(without_first_percent, ",", ""))


def parse_edit_number(text: Column | str) -> Column:
    """Number typed into a scorecard cell: ASCII-trimmed plain decimal or null.

    No separators or percent signs are removed: ``45%`` and ``1,110`` are null,
    as is anything that is not a plain decimal.
    """
    c = F.col(text) if isinstance(text, str) else text
    return _decimal_or_null(F.regexp_replace(c, _ASCII_EDGE_SPACE, ""))
