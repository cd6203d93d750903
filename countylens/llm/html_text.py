"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags.  Every block is described by
its word count and link density, those of its neighbours, and the kind of
container it stands in; a decision tree trained on a small table of labelled
blocks tells article text from menus, notices and the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.trees import tree_column
from countylens.sources.tables import table_path

#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|noscript|template|svg|iframe|select|textarea|button|object|canvas"
#: A comment, a hidden element or a tag; the last may be cut off by the end of the page.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Containers of article text and of everything around it, by element name.
MAIN = frozenset(("article", "main"))
AROUND = frozenset("nav header footer aside form menu dialog fieldset".split())
#: Words in a class, id or role that mark an element as not part of the article.
HINTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related reply replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget"
    .split()
)
#: Marked elements that may still hold the article: those marked by a hint, and forms around a whole page.
MARKED, OUTSIDE = 1, 2
#: Elements that end where the next one of their kind starts.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)")
#: Unlinked words that a marked element with the page's heading, or without it, needs to be taken for
#: the article's container, and how many may then stand outside in the second case.
WITH_HEADING, WITHOUT_HEADING, LEFT_OUTSIDE = 30, 100, 20

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "around", "beside_main"]
BLOCK = "struct<text:string," + ",".join(f"{name}:double" for name in FEATURES) + ">"

#: Labelled pages: ``{n}`` stands for n words, ``data-main`` marks blocks of the article.
LABELLED_PAGES = [
    "<nav><a>{1}</a><a>{2}</a></nav><article><h1 data-main>{7}</h1><p data-main>{60}<p data-main>{2}<p data-main>{35}"
    "</article><footer>{12}</footer>",
    "<div class=menu><li><a>{2}</a><li><a>{1}</a></div><main><h1 data-main>{4}</h1><p data-main>{25}<p data-main>{90}"
    "<div class=share>{3}</div></main><aside>{30}</aside>",
    "<header>{5}</header><div><h2 data-main>{6}</h2><p data-main>{45}<p data-main>{70}<p data-main>{12}</div>"
    "<div class=comments><p>{40}<p>{25}</div><footer>{20}</footer>",
    "<div><a>{2}</a> <a>{1}</a> <a>{3}</a></div><div><h1 data-main>{8}</h1><p data-main>{33}<p data-main>{51}</div>"
    "<div><a>{4}</a></div><div>{4}</div><div><a>{5}</a><p>{2}<p><a>{3}</a></div>",
    "<div class=ad>{18}</div><article><p data-main>{1}<p data-main>{120}<p data-main>{3}<form>{9}</form><p data-main>{14}"
    "<div class=related><a>{6}</a></div></article><p>{8}",
    "<div class=cookie-notice>{28}</div><p data-main>{40}<p data-main>{22}<li data-main>{9}<li data-main>{11}"
    "<p data-main>{30}<div><a>{3}</a><a>{2}</a></div>",
    "<p>{3}</p><article><h1 data-main>{1}</h1></article><p>{50}<footer>{2}</footer>",
    "<div><h1 data-main>{3}</h1><p data-main>{20}<p data-main>{1}<p data-main>{17}<p data-main>{2}</div><footer>{6}</footer>",
    "<p data-main>{2}<p data-main>{4}<p data-main>{1}<p data-main>{3}",
    "<div class=right-sidebar><nav><a>{3}</a></nav><h1 data-main>{5}</h1><p data-main>{55}<p data-main>{38}"
    "<div class=sidebar>{24}</div></div>",
]


def page_blocks(html: str) -> list[dict]:
    """Text blocks of a page in order, with their features and ``main`` label if they carry one.

    Text of marked inline elements, such as icons and share links, makes blocks
    of its own and does not cut the paragraph it stands in.
    """
    blocks: list[dict] = []
    marked: list[dict] = []
    # Open elements with the innermost marked element and whether an article is open; inline ones with their depth.
    stack: list[tuple[str, int, bool]] = []
    inline: list[tuple[str, int, int]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    aside: list[str] = []
    linked = aside_linked = in_link = 0
    labelled = False

    def close_block() -> None:
        nonlocal pieces, aside, linked, aside_linked
        _, holder, in_main = stack[-1] if stack else ("", -1, False)
        for parts, n_linked, within in ((pieces, linked, holder), (aside, aside_linked, inline[-1][1] if inline else last_aside)):
            text = " ".join(unescape("".join(parts)).split()) if parts else ""
            if text:
                words = text.count(" ") + 1
                blocks.append({"text": text, "words": float(words), "links": min(n_linked / words, 1.0), "main": labelled,
                               "holder": within, "aside": parts is aside, "in_main": float(in_main)})
        pieces, aside, linked, aside_linked = [], [], 0, 0

    def add(text: str) -> None:
        nonlocal linked, aside_linked
        if inline:
            aside.append(text)
            aside_linked += len(text.split()) if in_link else 0
        else:
            pieces.append(text)
            linked += len(text.split()) if in_link else 0

    def mark(level: int) -> int:
        """A new marked element inside the innermost open one."""
        outer = inline[-1][1] if inline else stack[-1][1] if stack else -1
        marked.append({"level": level, "outer": outer, "words": 0.0, "own": 0.0, "heading": False, "main": False})
        return len(marked) - 1

    last_aside = -1
    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        if found[3] is None:
            continue
        name, closing, rest = found[3].lower(), bool(found[2]), found[4]
        if name == "a":
            in_link = int(not closing)
        if name == "br":
            add(" ")
        if name in INLINE:
            if name in VOID:
                continue
            if closing:
                if opened[name]:
                    while True:
                        last, last_aside, _ = inline.pop()
                        opened[last] -= 1
                        if last == name:
                            break
                    aside.append(" ")
            elif (level := _mark_level(name, rest)) or opened[name]:
                inline.append((name, mark(level) if level else inline[-1][1], len(stack)))
                opened[name] += 1
            continue
        close_block()
        labelled = not closing and "data-main" in rest
        if closing:
            if opened[name]:
                while True:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
        else:
            if stack and stack[-1][0] == "p":
                opened[stack.pop()[0]] -= 1
            while stack and stack[-1][0] in ENDS.get(name, ()):
                opened[stack.pop()[0]] -= 1
        while inline and inline[-1][2] > len(stack):
            opened[inline.pop()[0]] -= 1
        if closing or name in VOID:
            continue
        _, holder, in_main = stack[-1] if stack else ("", -1, False)
        level = _mark_level(name, rest)
        if level and not (name == "header" and in_main):
            holder = mark(level)
        if holder >= 0 and name in ("h1", "main"):
            marked[holder]["heading" if name == "h1" else "main"] = True
        stack.append((name, holder, in_main or name in MAIN))
        opened[name] += 1
    add(html[at:])
    close_block()
    around = _around(blocks, marked)
    has_main = float(any(block["in_main"] for block in blocks))
    for block in blocks:
        holder = block.pop("holder")
        block["around"] = float(holder >= 0 and around[holder])
        block |= {"words_before": 0.0, "links_before": 0.0, "words_after": 0.0, "links_after": 0.0,
                  "beside_main": has_main - block.pop("in_main")}
    flow = [block for block in blocks if not (block.pop("aside") and block["around"])]
    for before, after in zip(flow, flow[1:]):
        before |= {"words_after": after["words"], "links_after": after["links"]}
        after |= {"words_before": before["words"], "links_before": before["links"]}
    return blocks


def _mark_level(name: str, attributes: str) -> int:
    """``OUTSIDE`` for hidden elements and those named for what surrounds an article, ``MARKED`` for hinted ones."""
    if name in ("html", "body"):
        return 0
    level = 0 if name not in AROUND else MARKED if name in ("form", "fieldset") else OUTSIDE
    if len(attributes) < 3 or level == OUTSIDE:
        return level
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and HIDING_STYLE.search(value):
            return OUTSIDE
        if key in ("class", "id", "role", "aria-label") and name != "main" and not HINTS.isdisjoint(re.split(r"[^a-z]+", value)):
            level = MARKED
    return level


def _around(blocks: list[dict], marked: list[dict]) -> list[bool]:
    """Whether each marked element, given in opening order, stands around the article instead of holding it."""
    free = 0.0
    for block in blocks:
        words = block["words"] * (1 - block["links"])
        if block["holder"] < 0:
            free += words
        else:
            marked[block["holder"]]["own"] += words
    for element in reversed(marked):
        element["words"] += element["own"]
        if element["outer"] >= 0 and element["level"] == MARKED:
            outer = marked[element["outer"]]
            outer["words"] += element["words"]
            outer["heading"] |= element["heading"]
            outer["main"] |= element["main"]
    around: list[bool] = []
    for element in marked:
        words = element["words"]
        holds_article = element["level"] == MARKED and (
            element["main"]
            or element["heading"] and words >= WITH_HEADING and words > free
            or words >= WITHOUT_HEADING and free < LEFT_OUTSIDE
        )
        outside = element["outer"] >= 0 and around[element["outer"]]
        around.append(outside or not holds_article)
        if not around[-1]:
            free += element["own"]
    return around


def train_tree(spark: SparkSession) -> str:
    """A decision tree over ``FEATURES``, trained on the labelled blocks, as Spark ML prints it."""
    pages = [re.sub(r"\{(\d+)\}", lambda n: "word " * int(n[1]), page) for page in LABELLED_PAGES]
    rows = [[*(block[name] for name in FEATURES), float(block["main"])] for page in pages for block in page_blocks(page)]
    table = spark.createDataFrame(rows, [*FEATURES, "label"]).coalesce(1)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(table)
    return DecisionTreeClassifier(featuresCol="vector", labelCol="label", maxDepth=5, seed=7).fit(vectors).toDebugString


def blocks_of(pages: DataFrame) -> DataFrame:
    """``page_id, url, blocks`` of every page; a null page has none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("text", pa.string()), *((name, pa.float64()) for name in FEATURES)])
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                blocks = [page_blocks(html.as_py() or "") for html in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(blocks, pa.list_(kind))], ["page_id", "url", "blocks"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        cut, f"page_id long, url string, blocks array<{BLOCK}>")


def main_text(pages: DataFrame, tree: str) -> DataFrame:
    """``page_id, url, text``: the blocks that the tree takes for article text, one per line.

    A page without any gives an empty text.  Repeated rows each get their own.
    """

    def is_main(block: Column) -> Column:
        return tree_column(tree, [block[name] for name in FEATURES]) == 1

    kept = F.transform(F.filter("blocks", is_main), lambda block: block.text)
    return blocks_of(pages).select("page_id", "url", F.array_join(kept, "\n").alias("text"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = main_text(spark.read.parquet(table_path(data_dir, "pages")), train_tree(spark))
    return found.withColumn("n_chars", F.length("text").cast("long"))
