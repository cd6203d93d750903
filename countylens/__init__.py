"""countylens: community health and census-report analytics on Spark.

The library turns census-style report exports, place-level health estimates,
policy targets and scorecard edit logs into area profiles, benchmark
comparisons and graded KPI scorecards.  Every job is a DataFrame (or
Structured Streaming) plan built from Spark's own functions, so one code path
serves a single county or every county of a nation.
"""

__version__ = "0.1.0"
