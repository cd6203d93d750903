"""Decision trees trained by Spark ML, as column expressions.

A small tree then runs inside any expression, such as the filter of an array,
without turning every element into a row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def tree_column(printed: str, values: list[Column]) -> Column:
    """Prediction of a tree, given its ``toDebugString`` and its features in order."""
    return _branch([line.strip() for line in printed.splitlines()[1:] if line.strip()], values)


def _branch(lines: list[str], values: list[Column]) -> Column:
    line = lines.pop(0)
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    number, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _branch(lines, values)
    lines.pop(0)  # the matching Else
    return F.when(values[int(number)] <= float(bound), low).otherwise(_branch(lines, values))
