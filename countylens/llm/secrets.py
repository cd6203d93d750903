"""Secret scans: known credential shapes, and strings too random to be words.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Every other long run of key characters is a candidate: a
window slides over it, and the Shannon entropy of the characters inside is kept
up to date from the count of the one that enters and the one that leaves.  A
candidate is a secret if some window exceeds the threshold of its character
class and no allow-list pattern explains the string.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.spans import SPAN, apart, count_kind, describe, let, locate, of_kind, redact
from countylens.sources.tables import table_path

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?:\G|(?<![0-9a-f]))[0-9a-f]{32,}+"
#: Runs of at least 20 key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ENTROPY_WINDOW = 20
#: Long candidates are scanned in parts of this length, each with the window before it.
PART = 200
#: Bits per character above which a window counts as random, by the first class that fits.  Nearly all random
#: strings of 20 characters exceed those with digits or mixed case; letters of one case must exceed long words.
HEX_ENTROPY, KEY_ENTROPY = 2.95, 3.75
UNSPOKEN_ENTROPY = [
    (r"^([A-Z]?[a-z]+|[A-Z]+)$", 3.6),
    (r"^[A-Z0-9]+=*$", 3.05),
    (r"^[a-z0-9]+=*$", 3.15),
    (r"^[A-Za-z0-9]+=*$", 3.4),
]
#: The classes of ``UNSPOKEN_ENTROPY`` hold for strings with at most this share of vowels, which words exceed.
MAX_VOWELS = 0.25
#: Strings that look random but are no secrets.
ALLOWED = [
    r"^[0-9_=+/-]+$",  # numbers, dates and rulers
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # universally unique ids
    r"(?i)example|sample|placeholder|changeme|your[_-]",  # documentation
    r"(?i)abcdefgh|0123456789|qwerty",  # keyboard and alphabet runs
    r"^[A-Za-z]+([_/-][A-Za-z]+)*[_/-]?[0-9]{1,4}$",  # numbered names and paths
    r"^[ACDEFGHIKLMNPQRSTVWY]+$",  # protein sequences
]


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(part: Column) -> Column:
    """Highest entropy, in bits per character, of any full window of a short string.

    The state holds how often each character occurs in the window, one digit
    (from ``A`` for none) per character from ``+`` to ``z``, and the sum of n log n
    over these counts.  A step changes both for the entering and the leaving
    character only.
    """
    width = ENTROPY_WINDOW
    code = lambda at: F.ascii(F.substring(part, at, F.lit(1))) - (ord("+") - 1)

    def change(state: Column, char: Column, by: int) -> Column:
        count = F.ascii(F.substring(state.counts, char, F.lit(1))) - ord("A")
        return F.struct(
            F.overlay(state.counts, F.char(count + (by + ord("A"))), char, F.lit(1)).alias("counts"),
            (state.total + _weight(count + by) - _weight(count)).alias("total"),
        )

    def slide(state: Column, at: Column) -> Column:
        entered = change(state, code(at), 1)
        moved = F.when(at > width, let(entered, lambda grown: change(grown, code(at - width), -1))).otherwise(entered)
        return let(moved, lambda now: F.struct(
            now.counts.alias("counts"), now.total.alias("total"),
            F.when(at >= width, F.greatest(state.best, math.log2(width) - now.total / width)).otherwise(state.best).alias("best")))

    start = F.struct(F.lit("A" * (ord("z") - ord("+") + 1)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(part)), start, slide, lambda state: state.best)


def is_random(candidate: Column) -> Column:
    """Whether some window of a candidate string is too random for its class."""
    overlapping = let(F.split(candidate, rf"(?<=\G.{{{PART}}})"), lambda parts: F.transform(
        parts,
        lambda part, i: F.concat(
            F.when(i > 0, F.right(F.get(parts, i - 1), F.lit(ENTROPY_WINDOW - 1))).otherwise(""), part
        ),
    ))
    vowels = F.length(F.regexp_replace(candidate, "[^aeiouAEIOU]", ""))
    unspoken = F.when(F.lit(False), 0.0)
    for pattern, bits in UNSPOKEN_ENTROPY:
        unspoken = unspoken.when(candidate.rlike(pattern), bits)
    # Without a digit, only strings that cannot be spoken are told from names and paths.
    threshold = F.when(candidate.rlike("^[0-9a-fA-F]+$"), HEX_ENTROPY).otherwise(F.coalesce(
        F.when(vowels <= MAX_VOWELS * F.length(candidate), unspoken),
        F.when(candidate.rlike("[0-9]") | candidate.rlike("[A-Z][a-z][A-Z].*[+/]|[+/].*[A-Z][a-z][A-Z]")
               & (vowels <= MAX_VOWELS * F.length(candidate)), KEY_ENTROPY),
        F.lit(float("inf")),
    ))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    return ~allowed & F.exists(overlapping, lambda part: window_entropy(part) >= threshold)


def scan(docs: DataFrame) -> DataFrame:
    """``doc``, the whole row, with the sorted spans found: ``base`` and ``spans``.

    ``base`` holds the three patterns' matches; ``spans`` adds random strings
    that overlap none of them.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(locate(text, ASSIGN, {"value": 2}), lambda s: F.length(s.value) >= 8)
    access = F.filter(locate(text, ACCESS), lambda s: F.length(s.match) >= 16)
    base = docs.select(
        F.struct("*").alias("doc"),
        text.alias("scanned"),
        F.array_sort(F.concat(of_kind(assign, 0), of_kind(access, 1), of_kind(locate(text, HEX), 2))).alias("base"),
        locate(text, CANDIDATE).alias("candidates"),
    )
    fresh = F.filter(apart(F.col("candidates"), F.col("base")), lambda c: is_random(c.match))
    added = F.when(F.size("candidates") > 0, of_kind(fresh, 3)).otherwise(F.array().cast(SPAN))
    return base.select("doc", "scanned", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; other columns stay.

    ``n_chars``, where there is one, follows the new text.
    """
    clean = F.when(F.size("spans") > 0, redact(F.col("scanned"), F.col("spans"), mark)).otherwise(F.col("doc.text"))
    found = scan(docs).select("doc", clean.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.coalesce(F.length("clean"), "doc.n_chars").cast("long")
               if "n_chars" in docs.columns else None}
    return found.select(*(
        changed[name].alias(name) if name in changed else F.col(f"doc.`{name}`") for name in docs.columns
    ))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the patterns' spans, and all spans."""
    found = scan(spark.read.parquet(table_path(data_dir, "documents")))
    counts = [count_kind("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])]
    return found.select(
        F.col("doc.doc_id").cast("long").alias("doc_id"), *counts,
        F.sha2(describe(F.col("base"), KINDS), 256).alias("base_sha256"), describe(F.col("spans"), KINDS).alias("spans"),
    )
