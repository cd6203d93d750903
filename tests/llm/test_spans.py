"""Text spans against Python's own regular expressions; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from countylens.llm import personal_data, secrets
from countylens.llm.spans import apart, describe, locate, redact, running

PARTS = ["a", "é", "\U0001f600", "﻿", " ", "12", "345", "x7", "\n", "-", "0"]


def python_spans(pattern, text):
    return [(m.start(), m.end(), m[0], m[1]) for m in re.finditer(pattern, text)]


def test_positions_and_redaction_match_brute_force(spark):
    pick = random.Random(9)
    texts = ["", "1", "a1", "1a", "a", "﻿1﻿"] + ["".join(pick.choices(PARTS, k=pick.choice([3, 50, 900]))) for _ in range(60)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("found", locate(F.col("text"), "([0-9])[0-9]*", {"first": 1}))
    for r in rows.select("text", "found", redact(F.col("text"), F.col("found"), "<>").alias("clean")).collect():
        assert [(s.start, s.end, s.match, s.first) for s in r.found] == python_spans("([0-9])[0-9]*", r.text)
        assert r.clean == re.sub("[0-9]+", "<>", r.text)


def test_overlapping_spans(spark):
    pick = random.Random(10)
    ranges = lambda n: sorted((a, a + pick.randrange(1, 9)) for a in (pick.randrange(3000) for _ in range(n)))
    cases = [([], []), ([(0, 3)], []), ([], [(0, 3)])] + [(ranges(pick.choice([1, 200])), ranges(pick.choice([1, 150]))) for _ in range(20)]
    kind = "array<struct<start:int,end:int>>"
    table = spark.createDataFrame([("x" * 3100, a, b) for a, b in cases], f"text string, own {kind}, others {kind}")
    for r in table.select("own", "others", apart(F.col("own"), F.col("others")).alias("free"), redact(F.col("text"), F.col("own"), "").alias("left")).collect():
        assert [tuple(s) for s in r.free] == [tuple(s) for s in r.own if not any(o.start < s.end and s.start < o.end for o in r.others)]
        assert len(r.left) == 3100 - len({i for s in r.own for i in range(s.start, s.end)})


def test_running_totals_of_long_arrays(spark):
    for n in (0, 1, 64, 65, 5000):
        total = spark.range(1).select(running(F.sequence(F.lit(1), F.lit(n)) if n else F.array().cast("array<int>"), lambda a, b: a + b).alias("t"))
        assert total.first().t == [i * (i + 1) // 2 for i in range(1, n + 1)]


def test_patterns_match_brute_force(spark):
    pick = random.Random(11)
    parts = ["password", " = ", ":", '"', "hunter2x", "api_key", "AKIA" + "Z9" * 7, "deadbeef" * 5, "a@b.co", "10.2.3.4", "4111 1111 1111 1111",
             "+49 30 1234567", " ", ".", "é", "-", "7", "\n", "TOKEN='"]
    texts = ["".join(pick.choices(parts, k=40)) for _ in range(150)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda text: re.sub("[^0-9]", "", text)
    secret = [
        (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    personal = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)]
    for found, kinds, patterns in [
        (secrets.scan(table).select("scanned", describe(F.col("base"), secrets.KINDS).alias("base")), secrets.KINDS, secret),
        (table.select(F.col("text").alias("scanned"), describe(personal_data.exact_spans(F.col("text")), personal_data.KINDS).alias("base")),
         personal_data.KINDS, personal)]:
        for r in found.collect():
            spans = sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(patterns)
                           for m in re.finditer(pattern, r.scanned) if holds(m))
            assert r.base == ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)


def test_many_spans_in_one_text(spark):
    """Two texts that took minutes when every match copied the ones before it."""
    keys = " ".join(f"{i:032x}" for i in range(50_000))
    numbers = ", ".join(str(10 + i % 89) for i in range(200_000))
    table = spark.createDataFrame([(1, keys), (2, numbers)], "doc_id long, text string")
    assert {r.doc.doc_id: len(r.base) for r in secrets.scan(table).select("doc", "base").collect()} == {1: 50_000, 2: 0}
    assert table.select(F.size(personal_data.exact_spans(F.col("text")))).collect()[1][0] == 0
