"""Personal data: exact patterns, and boosted trees for what only looks like it.

E-mail addresses, network addresses, payment cards and international phone
numbers have patterns strict enough to trust.  Local phone numbers, masked
addresses, national ids and bank accounts do not: generous generators propose
overlapping candidates, boosted trees judge each by its format and the words
before it, and a threshold per kind, calibrated on rows held out from training,
selects what to redact.

The trees are trained with Spark ML on labelled examples built from templates,
then turned into a column expression, so scanning text stays inside Spark's own
functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.llm.spans import SPAN, apart, count_kind, describe, let, locate, of_kind, redact, with_pieces
from countylens.llm.trees import tree_column
from countylens.sources.tables import table_path
from countylens.workspace import materialize

KINDS = ["email", "ip", "card", "phone", "local_phone", "masked_email", "national_id", "account"]
#: The exact patterns.  Possessive parts and the look-behind only save repeated attempts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
IP_PARTS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Candidate generators, in the order of ``KINDS[4:]``.
GENERATORS = [
    r"(?<![0-9+.-])(?:\(?[0-9]{3,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}|[0-9]{2}(?:[\x20.-][0-9]{2}){4}|[0-9]{3}[\x20.-][0-9]{4}|[0-9]{10,11})(?![0-9])",
    r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}\x20?[(\[]?\x20?at\x20?[)\]]?\x20?[a-z0-9-]{1,64}\x20?[(\[]?\x20?dot\x20?[)\]]?\x20?[a-z]{2,12}(?![a-z])",
    r"(?<![0-9-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9-])",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}|\x20(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
]
#: Words before a candidate that speak for and against personal data.
FOR = r"(?i)\b(call|phone|tel|mobile|fax|reach|contact|mail|write|ssn|social|tax|passport|iban|account|bank|pay)\b[^.]*$"
AGAINST = r"(?i)\b(order|part|isbn|version|page|invoice|serial|model|lot|ref|item|figure|look|table|chapter|key)\b[^.]*$"
CONTEXT = 32
TRAINING_ROWS = 4_000
TREES = 10
PRECISION = 0.95
FEATURES = ["supported", "opposed", "n_chars", "n_digits", "n_spaces", "n_dashes", "n_brackets", "n_dots", "n_distinct"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits carries a valid check digit."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at + 1, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def exact_spans(text: Column) -> Column:
    """Sorted spans of the four exact patterns."""
    none = F.array().cast(SPAN)
    n_digits = lambda s: F.length(_digits(s.match))
    cards = F.filter(locate(text, CARD), lambda s: n_digits(s).between(12, 19) & passes_luhn(_digits(s.match)))
    return F.array_sort(F.concat(
        F.when(F.contains(text, F.lit("@")), of_kind(locate(text, EMAIL), 0)).otherwise(none),
        of_kind(F.filter(locate(text, IP), lambda s: s.match.rlike(IP_PARTS)), 1),
        of_kind(cards, 2),
        F.when(F.contains(text, F.lit("+")), of_kind(F.filter(locate(text, PHONE), lambda s: n_digits(s).between(9, 15)), 3))
        .otherwise(none),
    ))


def features(match: Column, before: Column) -> list[Column]:
    """Format and context features of a candidate, in the order of ``FEATURES``."""
    count = lambda chars: F.length(match) - F.length(F.regexp_replace(match, f"[{chars}]", ""))
    distinct = F.size(F.array_distinct(F.split(match, "")))
    values = [before.rlike(FOR).cast("int"), before.rlike(AGAINST).cast("int"), F.length(match), count("0-9"),
              count(r"\x20"), count("-"), count(r"()\[\]"), count("."), distinct]
    return [value.cast("double").alias(name) for value, name in zip(values, FEATURES)]


def training_examples(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """``id, kind, match, before, label`` built from templates.

    The strings are invented.  A tenth of the contexts say nothing, so the trees
    have to weigh format against context.
    """
    pick = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    number = lambda salt, n: F.lpad(pick(salt, 10**n).cast("string"), n, "0")
    one_of = lambda salt, words: F.element_at(F.array(*map(F.lit, words)), (pick(salt, len(words)) + 1).cast("int"))
    real = F.col("label") == 1
    name = one_of("name", ["ann", "j.doe", "info", "sales.team", "maria", "office"])
    place = one_of("place", ["mail", "example", "post", "clinic", "uni"])
    mark = lambda word: F.when(real, one_of(word, [f" ({word}) ", f" [{word}] ", f"({word})"])).otherwise(f" {word} ")
    separator = one_of("separator", ["-", " ", "."])
    group = lambda salt: F.upper(F.substring(F.sha2(F.concat("id", F.lit(salt)), 256), 1, 4))
    form = lambda options: F.element_at(F.array(*options), (pick("form", len(options)) + 1).cast("int"))
    joined = lambda *parts: F.concat_ws("", *(F.lit(part) if isinstance(part, str) else part for part in parts))
    # Short, unseparated and pair-wise numbers look the same in phone numbers and orders: their context decides.
    alike = [joined(number("b", 3), "-", number("c", 4)), number("long", 10),
             F.concat_ws(" ", *(number(f"pair{i}", 2) for i in range(5)))]
    digits, code = number("long", 18), F.upper(F.substring(F.sha2(F.concat("id", F.lit("code")), 256), 1, 18))
    bank = joined(one_of("bank", ["NWBK", "ABNA", "BARC", "INGB"]), number("long", 14))
    body = F.substring(F.when(real, F.when(pick("lettered", 3) == 0, bank).otherwise(digits)).otherwise(code),
                       F.lit(1), one_of("length", ["11", "14", "18"]).cast("int"))
    head = joined(one_of("land", ["DE", "FR", "ES", "GB", "NL"]), number("a", 2))
    spaced = F.trim(F.regexp_replace(joined(head, body), "(.{4})", "$1 "))
    matches = [
        F.when(real, form([joined("(", number("a", 3), ") ", number("b", 3), "-", number("c", 4)), *alike]))
        .otherwise(form([joined(number("a", 4), separator, number("b", 4), separator, number("c", 4)), *alike])),
        F.concat(name, mark("at"), place, mark("dot"), one_of("end", ["org", "com", "net"])),
        F.concat(number("a", 3), F.when(real, F.lit("-")).otherwise(separator), number("b", 2), F.lit("-"), number("c", 4)),
        form([joined(head, " ", *(part for salt in "bc" for part in (F.when(real, number(salt, 4)).otherwise(group(salt)), " ")),
                     number("d", 4)), joined(head, body), spaced]),
    ]
    speaking = [["call ", "phone: ", "tel ", "reach us on "], ["write to ", "mail: ", "contact "],
                ["ssn ", "social security number ", "tax id "], ["iban ", "bank account ", "pay to account "]]
    other = [["order ", "isbn ", "invoice "], ["look ", "see table ", "figure "], ["part ", "lot ", "ref "],
             ["serial ", "key ", "model "]]
    choose = lambda options: F.element_at(F.array(*options), (F.col("kind") + 1).cast("int"))
    before = F.when(pick("silent", 10) == 0, "and ").when(
        real, choose([one_of("for", words) for words in speaking])).otherwise(choose([one_of("against", words) for words in other]))
    base = spark.range(0, rows, 1, 1).select("id", (F.col("id") % 4).alias("kind"))
    return base.withColumn("label", pick("label", 2).cast("double")).select(
        "id", "kind", choose(matches).alias("match"), before.alias("before"), "label")


class Judge:
    """Boosted trees over candidate features, with one threshold per kind."""

    def __init__(self, spark: SparkSession, precision: float = PRECISION):
        examples = materialize(
            training_examples(spark).select("id", "kind", "label", *features(F.col("match"), F.col("before"))))
        rows = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(examples)
        model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=3, seed=7).fit(
            rows.where("id % 10 < 7"))
        self.trees = [(weight, tree.toDebugString) for weight, tree in zip(model.treeWeights, model.trees)]
        scored = examples.where("id % 10 >= 7").withColumn("score", self.score([F.col(name) for name in FEATURES]))
        ranked = Window.partitionBy("kind").orderBy(F.desc("score"))
        accepted = scored.withColumn("right", F.avg("label").over(ranked)).where(F.col("right") >= precision)
        lowest = {row.kind: row.low for row in accepted.groupBy("kind").agg(F.min("score").alias("low")).collect()}
        self.thresholds = [lowest.get(kind, float("inf")) for kind in range(len(GENERATORS))]

    def score(self, values: list[Column]) -> Column:
        """Sum of the trees' weighted votes; positive for likely personal data."""
        total = F.lit(0.0)
        for weight, printed in self.trees:
            total = total + weight * tree_column(printed, values)
        return total

    def select(self, text: Column, kind: int) -> Column:
        """Accepted candidates of one generator."""

        def judge(found: Column) -> Column:
            judged = with_pieces(text, lambda piece: F.transform(found, lambda c: let(
                piece(F.greatest(c.start - CONTEXT, F.lit(0)), c.start), lambda before: F.struct(
                    c.start.alias("start"), c.end.alias("end"), *features(c.match, before)))))
            chosen = F.filter(judged, lambda c: self.score([c[name] for name in FEATURES]) >= self.thresholds[kind])
            return of_kind(chosen, len(KINDS) - len(GENERATORS) + kind)

        return let(locate(text, GENERATORS[kind]), lambda found: F.when(F.size(found) > 0, judge(found)).otherwise(
            F.array().cast(SPAN)))


def scan(docs: DataFrame, judge: Judge) -> DataFrame:
    """``doc``, the whole row, with the sorted spans found: ``base`` and ``spans``.

    ``base`` holds the exact patterns' matches; ``spans`` adds accepted
    candidates that overlap none of them.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    proposed = F.concat(*(judge.select(text, kind) for kind in range(len(GENERATORS))))
    found = docs.select(F.struct("*").alias("doc"), text.alias("scanned"), exact_spans(text).alias("base"),
                        proposed.alias("proposed"))
    added = apart(F.col("proposed"), F.col("base"))
    return found.select("doc", "scanned", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def redact_personal_data(docs: DataFrame, judge: Judge, mark: str = "[PERSONAL]") -> DataFrame:
    """The documents with personal data replaced by ``mark``; other columns stay."""
    found = scan(docs, judge)
    clean = F.when(F.size("spans") > 0, redact(F.col("scanned"), F.col("spans"), mark)).otherwise(F.col("doc.text"))
    return found.select(*(clean.alias(n) if n == "text" else F.col(f"doc.`{n}`") for n in docs.columns))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the exact spans, and all spans."""
    found = scan(spark.read.parquet(table_path(data_dir, "documents")), Judge(spark))
    return found.select(
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        *(count_kind("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])),
        F.sha2(describe(F.col("base"), KINDS), 256).alias("base_sha256"), describe(F.col("spans"), KINDS).alias("spans"),
    )
