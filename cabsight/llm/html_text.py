"""Extract the main text of web pages from their markup and from what a host's pages share.

What markup itself names as menu, footer, advert or the like is removed. A long run of
tokens that also occurs in another page of the host is boilerplate, unless it stands
inside an article: articles may quote each other.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabsight.llm.arrow import add_columns, blocks, texts
from cabsight.llm.words import split_words, windows
from cabsight.session import fresh_dir

REPEATED_TOKENS = 8
DEEPEST = 512  # as in browsers, deeper elements stand beside each other
HOST_SLOTS = 1024  # hosts are told apart this finely when those without text to compare are left out

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    # A tag ends before the next one begins, so broken markup is not searched to the end of the page again and again.
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?>[^<>=]+|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>|<[!?][^<>]*>", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd label mark q s samp small span strong sub sup time tt u "
                    "var wbr".split())
# Elements that hold others and are always closed, so that nesting can be followed.
_NESTED = frozenset("article main nav header footer aside form div section ul ol table dialog figure button".split())
_MAIN = frozenset(["article", "main"])
_ASIDE = frozenset("nav footer aside form dialog button".split())
_NAMES = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav\w*|newsletter|notice|popup|"
          r"promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)")
_NAMED = re.compile(rf"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z]){_NAMES}(?![a-z])", re.I)
# Names that also describe content, as in related-work. In compounds they count only beside words for parts of a page.
_AMBIGUOUS = frozenset("banner comment comments menu notice related share social".split())
_PAGE_PARTS = frozenset(
    "area articles bar block box buttons container content cookie footer header icons inner item items left links list "
    "main media mobile more news page panel posts reading right section side site stories tools top widget wrapper".split())
_VALUE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_ADVERT = re.compile(r"(?:class|id)\s*=\s*[\"']?[^\"'>]*?(?<![a-z-])(?:ads?|advert\w*|sponsor\w*)(?![a-z])", re.I)
# Sections that may hold articles of their own. Names like has-sidebar or no-comments describe a layout instead.
_SECTIONS = frozenset("nav footer aside".split())
_SECTION = re.compile(
    rf"(?:class|id|role)\s*=\s*(?:[\"']\s*{_NAMES}\s*[\"']|{_NAMES}(?=[\s/]|\Z)|[\"']?[^\"'>]*?(?<![a-z])(?<!has-)(?<!no-)"
    r"(?<!with-)(?<!without-)(?:comments?|related)(?![a-z]|-(?:open|closed|on|off|enabled|disabled)))", re.I)


class Block(NamedTuple):
    text: str
    article: bool  # inside an article or main element
    aside: bool  # inside an element that markup names as no main text


class _Element(NamedTuple):
    name: str = ""
    main: bool = False  # it is or lies in an article or main element
    article: int = 0  # number of the outermost article around it
    section: bool = False  # it is or lies in a section that may hold articles of its own
    asides: tuple[int, ...] = ()  # numbers of the elements around it, itself included, that are named as no main text


def _is_named(attributes: str, main: bool) -> bool:
    """Whether a tag's class, id or role names no main text; inside an article, names of content are told apart."""
    if not _NAMED.search(attributes):
        return False
    if not main:
        return True
    for word in " ".join(a or b or c for a, b, c in _VALUE.findall(attributes)).lower().split():
        parts = re.split("[-_]+", word)
        names = {part for part in parts if re.fullmatch(_NAMES, part)}
        others = {part for part in parts if not part.isdigit()} - names - _PAGE_PARTS
        if names and not (others and names <= _AMBIGUOUS):
            return True
    return False


def _wrappers(holders: dict[int, _Element], found: list[tuple[str, _Element]]) -> set[int]:
    """Elements named as no main text that hold the page's main element or its longest article."""
    if not any(e.asides for e in holders.values()):
        return set()
    sizes = Counter()
    for text, element in found:
        if element.article and element.asides == holders[element.article].asides:
            sizes[element.article] += len(text)
    wrappers = {a for e in holders.values() if e.name == "main" for a in e.asides}
    articles = [n for n, e in holders.items() if e.name == "article" and not e.section]
    return wrappers.union(holders[max(articles, key=sizes.__getitem__)].asides if articles else ())


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text in order, with white space reduced to single spaces."""
    found: list[tuple[str, _Element]] = []
    text: list[str] = []
    open_ = [_Element()]
    holders: dict[int, _Element] = {}  # main elements and outermost articles

    advert = False  # a paragraph that markup names as no main text; it ends with the next block
    inline, unclosed = "", 0  # an advert inside a block, and how many elements of its name are open; it ends with the block

    def close():
        words = unescape("".join(text)).split()
        if words and not advert:
            found.append((" ".join(words), open_[-1]))
        text.clear()

    at = 0
    for number, part in enumerate(_PART.finditer(html), 1):
        if not unclosed:
            text.append(html[at:part.start()])
        at = part.end()
        name = (part[3] or "").lower()
        if not name or name in _INLINE:
            if unclosed and name == inline:
                unclosed += -1 if part[2] else 1
            elif name and not unclosed and not part[2] and _ADVERT.search(part[4]):
                inline, unclosed = name, 1
            continue
        close()
        unclosed = 0
        advert = name == "p" and not part[2] and _is_named(part[4], open_[-1].main)
        if name not in _NESTED:
            continue
        if part[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name), None)
            if depth:
                del open_[depth:]
        else:
            del open_[DEEPEST:]
            _, main, article, section, asides = open_[-1]
            main = main or name in _MAIN
            named = name not in _MAIN and _is_named(part[4], main)
            if named or name in _ASIDE or (name == "header" and not main):
                asides += (number,)
                section = section or name in _SECTIONS or (named and bool(_SECTION.search(part[4])))
            outermost = name == "article" and not article
            open_.append(_Element(name, main, number if outermost else article, section, asides))
            if outermost or name == "main":
                holders[number] = open_[-1]
    if not unclosed:
        text.append(html[at:])
    close()
    wrappers = _wrappers(holders, found)
    return [Block(text, e.main, not wrappers.issuperset(e.asides)) for text, e in found]


def _runs(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of ``REPEATED_TOKENS`` tokens, index of its first token, and number of tokens per page."""
    words = split_words(pa.array([" ".join(block.text for block in page) for page in pages], pa.string()))
    runs, at = windows(words.hashes, words.counts, REPEATED_TOKENS)
    return runs.view(np.int64), at, words.counts


def _is_loose(block: Block) -> bool:
    return not (block.article or block.aside)


def _identity(page: list[Block]) -> int:
    """Equal for pages with the same text, whatever menus or adverts stand around it."""
    text = "\n".join(block.text for block in page if not block.aside)
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _loose_runs(rows: DataFrame) -> DataFrame:
    """Runs with a token outside articles and named elements: ``host``, ``run``, ``row``."""
    def find(batches):
        for batch in blocks(batches):
            pages = [blocks_of(page) for page in texts(batch, "html")]
            own = np.flatnonzero([any(map(_is_loose, page)) for page in pages])
            if not len(own):
                continue
            pages = [pages[i] for i in own]
            runs, at, counts = _runs(pages)
            loose = [_is_loose(block) for page in pages for block in page for _ in block.text.split(" ")]
            before = np.cumsum([0, *loose])
            touched = before[at + REPEATED_TOKENS] > before[at]
            source = pa.array(np.repeat(own, counts)[at[touched]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(source), pa.array(runs[touched]), batch.column(1).take(source)],
                names=["host", "run", "row"])

    return rows.select("host", "row", "html").mapInArrow(find, "host long, run long, row long").distinct()


def _shared_runs(rows: DataFrame) -> DataFrame:
    """Runs that different pages of a host hold: ``host``, ``run``."""
    def find(batches):
        for batch in blocks(batches):
            pages = [blocks_of(page) for page in texts(batch, "html")]
            runs, at, counts = _runs(pages)
            source = np.repeat(np.arange(len(pages)), counts)[at]
            identities = np.array([_identity(page) for page in pages], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source)), pa.array(runs), pa.array(identities[source])],
                names=["host", "run", "page"])

    found = rows.select("host", "html").mapInArrow(find, "host long, run long, page long")
    ends = found.groupBy("host", "run").agg(F.min("page").alias("least"), F.max("page").alias("greatest"))
    return ends.where("least < greatest").select("host", "run")


def _main_text(page: list[Block], shared: list[int] | None) -> str:
    """The page's text without named elements and, outside articles, without the ``shared`` runs."""
    if not shared:
        return " ".join(block.text for block in page if not block.aside)
    runs, at, counts = _runs([page])
    starts = at[np.isin(runs, shared)]
    covered = np.zeros(counts[0], bool)
    for i in range(REPEATED_TOKENS):
        covered[starts + i] = True
    kept, i = [], 0
    for block in page:
        words = block.text.split(" ")
        if _is_loose(block):
            kept += [w for w, gone in zip(words, covered[i:i + len(words)].tolist(), strict=True) if not gone]
        elif not block.aside:
            kept.append(block.text)
        i += len(words)
    return " ".join(kept)


def _written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table: joins then know its size and can split a common run."""
    path = fresh_dir(df.sparkSession, "page-runs")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extract(df: DataFrame, html: str = "html", url: str = "url", main_text: str = "main_text") -> DataFrame:
    """Add ``main_text``, the text of each page without markup and boilerplate.

    Pages are compared with all others of their host, the part of ``url`` between
    ``//`` and the next ``/``; pages without a url form one host. Rows with the same
    text count as one page, so a page given twice keeps its text. A null or empty
    page, or one without main text, gives an empty text. An existing column named
    ``main_text`` is replaced.
    """
    host = F.xxhash64(F.coalesce(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    row = F.xxhash64(host, html)
    rows = df.select(host.alias("host"), row.alias("row"), F.col(html).alias("html"))
    loose = _written(_loose_runs(rows))
    slot = F.pmod("host", F.lit(HOST_SLOTS))
    slots = [r[0] for r in loose.select(slot).distinct().collect()]
    shared = _written(_shared_runs(rows.where(slot.isin(slots))))
    removed = _written(loose.join(shared, ["host", "run"]).groupBy(F.col("row").alias("_row"))
                       .agg(F.collect_list("run").alias("_shared")))

    def compute(batch):
        shared = batch.column(batch.schema.get_field_index("_shared")).to_pylist()
        return [[_main_text(blocks_of(page), own) for page, own in zip(texts(batch, html), shared, strict=True)]]

    joined = df.withColumn("_row", row).join(removed, "_row", "left")
    return add_columns(joined, f"`{main_text}` string", compute).drop("_row", "_shared")
