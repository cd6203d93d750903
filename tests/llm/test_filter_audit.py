"""The filter audit against a version that applies every order by itself; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from countylens.llm import filter_audit


def failures(doc_id, text, docs):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
    }
    return {name for name, fails in found.items() if fails}


def brute_force(docs, labels):
    rows = set()
    for part in {lang or "" for _, _, lang in docs}:
        own = [(i, failures(i, t, docs)) for i, t, lang in docs if (lang or "") == part]
        removed_by, steps = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(gone)
                failing = sum(name in f for _, f in own)
                steps.append((name, ("".join(order), step, len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in own),
                                     sum((i, 1) in labels["good"] for i, _ in gone), sum((i, 1) in labels["toxic"] for i, _ in gone))))
        rows |= {(part, *row, removed_by[name]) for name, row in steps}
    return rows


def test_every_order_matches_brute_force(spark):
    pick = random.Random(6)
    words = ["plain", "Word", "LOUD", "a#b", "x", "é", "longer", "other"] + [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(pick.sample(words, pick.choice([5, 100, 120])) + ["again"] * pick.choice([0, 0, 60])), pick.choice(["en", "de", None]))
            for i in range(120)]
    docs += [(200 + i, docs[i][1], pick.choice(["en", "", "fr"])) for i in range(0, 60, 2)]
    docs += [(300, None, "en"), (301, "", "de"), (302, " \n\t", None), (None, docs[0][1], "en"), (303, "W " * 30_000, "en")]
    marks = [(i, pick.randrange(2), pick.randrange(2)) for i in range(0, 260, 3)] + [(0, 0, 0), (None, 1, 1), (999, 1, 1)]
    labels = {"good": {(i, q) for i, q, _ in marks if i is not None}, "toxic": {(i, t) for i, _, t in marks if i is not None}}
    table = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, lang string, good int, part string")
    marked = spark.createDataFrame([(*row, "x") for row in marks], "doc_id long, quality int, toxic int, text string")
    found = filter_audit.audit(filter_audit.failed_filters(table, marked))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(docs, labels)
    assert filter_audit.audit(filter_audit.failed_filters(table.limit(0), marked)).count() == 0
    assert filter_audit.failed_filters(table, marked.limit(0)).where("good OR toxic").count() == 0


def test_paths_count_all_orders():
    edges = filter_audit.paths(4)
    assert len(edges) == 4 * 8 and sum(orders for _, bit, orders in edges if bit == 1) == 24
