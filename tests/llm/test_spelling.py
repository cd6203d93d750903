"""Spelling variants against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from countylens.llm import spelling


def near(a, b):
    """Whether one replaced, inserted or deleted letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts):
    lower = lambda run: re.sub("[A-Z]+", lambda m: m[0].lower(), run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    forms, rows = {}, set()
    beside = {word: [other for other in words if near(word, other)] for word in words}
    for word, n in words.items():
        best = min(beside[word], key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(beside[word]), words.get(forms[word])))
    return rows


def test_variants_match_brute_force(spark):
    pick = random.Random(7)
    letters = "abÀ"
    texts = [None, "", "Élan VITALITY vitality!", "short words only", "a" * 3000 + " " + "a" * 3000 + "b", "A" * 3000 + "-" + "a" * 3000 + "B"]
    for word, n in {"committee": 300, "comittee": 25, "comitte": 2, "committees": 3, "aaaaaaab": 20, "aaaaaaabb": 2, "resumées": 2}.items():
        texts += [f"the {word}, {word.upper() if word.isascii() else word}" for _ in range(n)]
    texts += [" ".join("".join(pick.choices(letters, k=pick.choice([7, 7, 7, 8]))) for _ in range(30)) for _ in range(60)]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    rows = [tuple(row) for row in spelling.variants(docs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(texts)
    found = {row[0]: row[1:3] for row in rows}
    assert found["comitte"] == ("comittee", "committee") and len(rows) > 200, len(rows)
    assert spelling.variants(docs.limit(0)).count() == 0
