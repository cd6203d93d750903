"""Preparing text for language-model training.

Each module holds one operator on a table of documents or pages: quality
rules, near duplicates, benchmark decontamination, secret and personal-data
scans, toxicity scores, main-text extraction, web-archive derivatives, shard
placement and packing into fixed-length sequences.  Nothing else in the
library imports this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
