"""Main text of web pages, by comparing each page with its neighbour.

Pages of one site share their template. Each page is compared with the page of
the same host whose URL is nearest and that is another document. Both are read
as lines of text (one per block element), aligned by their longest common
subsequence, and the shared lines go. Copies, reprints and versions of a page
tell nothing about the template, so they are passed over: pages next to each
other in the order of their URLs count as one document if they have the same
path and query, the same lines, or more than half of their long lines (by
characters) in common.

What HTML itself marks as no part of the article (navigation, forms, scripts,
adverts, comments and so on) is left out, unless the page's only article lies in
it. Headings, paragraphs, lists and tables inside an element that the page
declares to be its article or main part are known to be content, so they stay
even where a neighbour holds the same line. Other lines in there go if they are
shared. On pages without such an element, a line that repeats the page's title
stays.

Null and empty pages have an empty text, and so have pages without any line of
their own. Pages of hosts that hold one document only, and pages without a URL,
keep what the markup leaves. The result does not depend on how the pages are
partitioned, unless rows agree in URL and ``page_id`` but not in their content.
Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import new_output_path

#: Elements that hold no article text.
IGNORED = frozenset(
    "head nav footer aside script style noscript template form button select textarea iframe object svg canvas dialog menu".split()
)
#: Whole class names, ids and roles of blocks that hold no article text.
IGNORED_NAMES = re.compile(
    r"(?:(?:site|page|main|primary|secondary|global|top|bottom|left|right|post|entry)[_-])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|footer|related|share|sharing|social|comments?|disqus|respond|popup|modal|complementary|contentinfo|search)"
    r"(?:[_-](?:area|list|section|box|bar|slot|unit|banner|notice|links?|posts?|articles?|buttons?|icons?|form|widget|menu|nav))?",
    re.IGNORECASE,
)
#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article blockquote body br caption center dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre"
    " section table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold content if they stand in an article.
CONTENT = frozenset("blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table ul".split())
#: What is known of a line: nothing, that it stands in an article, that it is
#: content.
UNKNOWN, DECLARED, KNOWN = range(3)
#: What becomes of a line: it goes, it goes if a neighbour shares it, it stays.
GOES, COMPARED, STAYS = range(3)
#: Characters from which a line is long. Menus and notices have few such lines.
LONG_LINE = 40
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


#: Elements whose content ends only with them, whatever end tags it holds.
SCOPES = frozenset("table td th caption button object template".split())
TABLE_PARTS = frozenset("table caption tbody thead tfoot tr td th".split())
IN_HEAD = frozenset("base link meta title script style template noscript".split())
#: Elements that may lack an end tag: what each start tag ends, and the
#: elements beyond which it ends nothing.
ENDED_BY = {
    "li": ({"li"}, SCOPES | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, SCOPES | {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"table", "tr"})),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
ENDS_PARAGRAPH = BLOCKS - set("body br caption html tbody td tfoot th thead tr".split()) | set("aside details dialog footer form menu nav search summary".split())


class Element(NamedTuple):
    tag: str
    #: The innermost ignored element around the content, by number, or -1.
    ignored: int
    #: What is known of the text inside.
    content: int


class PageLines(HTMLParser):
    """Collects a page's lines as (text, what is known of it)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._open = [Element("", -1, UNKNOWN)]
        self._count: Counter[str] = Counter()
        # Texts and ends of lines (None), each with the element around it.
        self._parts: list[tuple[str | None, Element]] = []
        # The ignored element around each ignored element and each article.
        self._around: list[int] = []
        self._articles: list[int] = []
        self.feed(html)
        self.close()
        self.lines = self._read_lines()
        titles = (text for text, element in self._parts if text and element.tag == "title")
        self.title = " ".join(next(titles, "").split())

    def _left_out(self) -> list[bool]:
        """Of each ignored element, whether its text is left out. If all
        articles lie in ignored elements, those around the outermost stay."""
        depth: list[int] = []
        for around in self._around:
            depth.append(1 if around < 0 else depth[around] + 1)
        depths = [0 if around < 0 else depth[around] for around in self._articles]
        least, stay = min(depths, default=0), set()
        for around in (around for around, own in zip(self._articles, depths) if own == least):
            while around >= 0 and around not in stay:
                stay.add(around)
                around = self._around[around]
        out: list[bool] = []
        for k, around in enumerate(self._around):
            out.append(k not in stay or (around >= 0 and out[around]))
        return out

    def _read_lines(self) -> list[tuple[str, int]]:
        out, lines, texts, content = self._left_out(), [], [], UNKNOWN
        for text, element in [*self._parts, (None, self._open[0])]:
            if element.ignored >= 0 and out[element.ignored]:
                continue
            if text is not None:
                texts.append(text)
                content = max(content, element.content)
                continue
            if line := " ".join("".join(texts).split()):
                lines.append((line, content))
            texts, content = [], UNKNOWN
        return lines

    def _close_from(self, place: int) -> None:
        self._count.subtract(element.tag for element in self._open[place:])
        del self._open[place:]

    def _end(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        """End the outermost open element of ``tags`` inside ``within``."""
        if not any(self._count[tag] > 0 for tag in tags):
            return
        found = None
        for place in range(len(self._open) - 1, 0, -1):
            tag = self._open[place].tag
            if tag in tags:
                found = place
            elif tag in within:
                break
        if found:
            self._close_from(found)

    def _end_line(self) -> None:
        self._parts.append((None, self._open[-1]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open[-1].tag == "head" and tag not in IN_HEAD:
            self._close_from(len(self._open) - 1)
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, SCOPES)
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag in BLOCKS:
            self._end_line()
        if tag in VOID:
            return
        _, ignored, content = self._open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).split()
        named = tag not in ("html", "body", "article", "main") and any(map(IGNORED_NAMES.fullmatch, names))
        if tag in IGNORED or (tag == "header" and not content) or named:
            self._around.append(ignored)
            ignored = len(self._around) - 1
        elif tag in ("article", "main"):
            self._articles.append(ignored)
            content = max(content, DECLARED)
        elif content and tag in CONTENT:
            content = KNOWN
        self._open.append(Element(tag, ignored, content))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._count[tag] > 0:
            block = tag in BLOCKS or tag in IGNORED
            for place in range(len(self._open) - 1, 0, -1):
                other = self._open[place].tag
                if other == tag:
                    if block:
                        self._close_from(place)
                    else:
                        # Blocks that began inside go on.
                        del self._open[place]
                        self._count[tag] -= 1
                    break
                if other in SCOPES and tag not in TABLE_PARTS:
                    break
        if tag in BLOCKS:
            self._end_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._close_from(len(self._open) - 1)
        if self._open[-1].tag not in ("script", "style"):
            self._parts.append((data, self._open[-1]))


def shared_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Each row of the usual table is one integer whose zero bits mark where the
    subsequence grows, so long pages cost little.
    """
    where: dict = {}
    for place, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << place
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        row = rows[-1]
        matches = row & where.get(line, 0)
        rows.append(((row + matches) | (row - matches)) & full)
    found, end = set(), len(b)
    for place in range(len(a), 0, -1):
        # A bit cleared by this line, and not before it, ends the subsequence.
        grown = rows[place - 1] & ~rows[place] & ((1 << end) - 1)
        top = (~rows[place] & ((1 << end) - 1)).bit_length() - 1
        if grown >> max(top, 0) & 1:
            found.add(place - 1)
            end = top
    return found


def line_fates(page: PageLines) -> list[int]:
    """What becomes of each line of a page, from what is known of the lines. An
    article without any line known to be content stays whole, and so does a
    line that repeats the page's title."""
    kinds = [kind for _, kind in page.lines]
    if KNOWN in kinds:
        return [{UNKNOWN: GOES, DECLARED: COMPARED, KNOWN: STAYS}[kind] for kind in kinds]
    if DECLARED in kinds:
        return [STAYS if kind == DECLARED else GOES for kind in kinds]
    return [STAYS if line == page.title else COMPARED for line, _ in page.lines]


def _read_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the lines of each page and what becomes of them."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            pages = [PageLines(html.as_py() or "") for html in part["html"]]
            lines = pa.array([[line for line, _ in page.lines] for page in pages], pa.list_(pa.string()))
            fates = pa.array([line_fates(page) for page in pages], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(part[name] for name in ("page_id", "url")), lines, fates], ["page_id", "url", "lines", "fates"])


def _find_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of the lines that each page shares with its neighbour."""
    for batch in batches:
        pairs = zip(batch["codes"].to_pylist(), batch["other_codes"].to_pylist())
        shared = pa.array([sorted(shared_lines(codes, other)) for codes, other in pairs], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["row"], shared], ["row", "shared"])


#: The order in which pages are neighbours.
ORDER = ("host", "path", "asked", "page_id", "row")


def _same_document(a: Column, b: Column) -> Column:
    """Whether two pages of one host are copies, reprints or versions."""

    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("bigint"), lambda total, line: total + line["size"])

    common = size(F.array_intersect(a["long_lines"], b["long_lines"]))
    same_url = (a["path"] == b["path"]) & (a["asked"] == b["asked"])
    alike = same_url | (a["codes"] == b["codes"]) | (2 * common > F.greatest(size(a["long_lines"]), size(b["long_lines"])))
    return F.coalesce((a["host"] == b["host"]) & alike, F.lit(False))


def _with_neighbour(pages: DataFrame, name: str, backwards: bool) -> DataFrame:
    """Add the last page before each page that is another document of its
    host (``row`` and ``path``), or the next one if ``backwards``.

    ``part`` numbers the ranges of pages. Each is searched on its own; what the
    first pages of a range need from earlier ranges is handed on in a table
    with one row per range.
    """

    def ordered(*columns: str) -> list[Column]:
        return [F.col(column).desc() if backwards else F.col(column).asc() for column in columns]

    def other(last: Column, here: Column) -> Column:
        return F.when(last["host"] == here["host"], F.struct(last["row"].alias("row"), last["path"].alias("path")))

    page = F.struct("host", "path", "asked", "row", "codes", "long_lines")
    within = Window.partitionBy("part").orderBy(*ordered(*ORDER))
    # A page that begins another document than the page before it has that one
    # as neighbour, and so have the pages of the same document after it.
    begins = F.when(
        ~_same_document(F.col("last"), page),
        F.struct(F.col("last").isNull().alias("from_earlier_range"), other(F.col("last"), page).alias("page")),
    )
    found = (
        pages.withColumn("last", F.lag(page).over(within))
        .withColumn("begins", begins)
        .withColumn("found", F.last("begins", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("last", "begins")
    )

    place = F.struct(*ORDER)
    first, last = (F.max_by, F.min_by) if backwards else (F.min_by, F.max_by)
    ranges = found.groupBy("part").agg(
        first(page, place).alias("first"), last(page, place).alias("last"), last("found", place).alias("last_found")
    )
    across = Window.orderBy(*ordered("part"))
    before = F.lag(F.struct("last", "last_found")).over(across)
    handed = F.when(
        ~_same_document(F.col("before.last"), F.col("first")), F.struct(other(F.col("before.last"), F.col("first")).alias("page"))
    ).when(~F.col("before.last_found.from_earlier_range"), F.struct(F.col("before.last_found.page").alias("page")))
    handed_on = (
        ranges.withColumn("before", before)
        .withColumn("handed", handed)
        .select("part", F.last("handed", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, 0)).alias("handed"))
    )
    return (
        found.join(F.broadcast(handed_on), "part")
        .withColumn(name, F.when(F.col("found.from_earlier_range"), F.col("handed.page")).otherwise(F.col("found.page")))
        .drop("found", "handed")
    )


def _common_start(a: Column, b: Column) -> Column:
    """How many characters two paths have in common at their start."""
    differs = F.array_position(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.length(a)).otherwise(differs - 1)


def _shared_with_neighbours(pages: DataFrame) -> DataFrame:
    """``row`` and the places of its ``shared`` lines for each page that has a
    neighbour and lines to compare."""
    found = _with_neighbour(_with_neighbour(pages, "before", backwards=False), "after", backwards=True)
    nearer = F.coalesce(_common_start(F.col("path"), F.col("after.path")), F.lit(-1)) > F.coalesce(
        _common_start(F.col("path"), F.col("before.path")), F.lit(-1)
    )
    asked = (
        found.where("compared")
        .select("part", "row", "codes", F.when(nearer, F.col("after.row")).otherwise(F.col("before.row")).alias("other"))
        .where("other is not null")
    )
    # Many versions of a page have the same neighbour, so each range of pages
    # gets a copy of its own.
    others = pages.select(F.col("row").alias("other"), F.col("codes").alias("other_codes"))
    copies = asked.select("part", "other").distinct().join(others, "other")
    return asked.join(copies, ["part", "other"]).select("row", "codes", "other_codes").mapInArrow(_find_shared, "row bigint, shared array<int>")


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page of
    ``pages`` (``page_id``, ``url``, ``html``).

    The lines of all pages are written once to the shared folder. Neighbours are
    chosen and compared by codes of lines, in ranges of host and path, so a host
    with many pages is spread over many tasks. Texts are only shuffled for pages
    on which the comparison decides.
    """
    spark = pages.sparkSession
    read = pages.select("page_id", "url", "html").mapInArrow(_read_pages, "page_id bigint, url string, lines array<string>, fates array<int>")
    lines_path, order_path = new_output_path(spark, "page-lines"), new_output_path(spark, "page-order")
    read.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(lines_path)
    lines = spark.read.parquet(lines_path).withColumn("compared", F.array_contains("fates", COMPARED))

    long_lines = F.filter("lines", lambda line: F.length(line) >= LONG_LINE)
    placed = lines.select(
        F.regexp_replace(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1)), r"^www\.", "").alias("host"),
        F.regexp_extract("url", r"^[A-Za-z]+://[^/?#]+([^?#]*)", 1).alias("path"),
        F.regexp_extract("url", r"^[^?#]*(\?[^#]*)", 1).alias("asked"),
        "page_id",
        "row",
        "compared",
        F.transform("lines", lambda line: F.xxhash64(line)).alias("codes"),
        F.array_distinct(F.transform(long_lines, lambda line: F.struct(F.xxhash64(line).alias("code"), F.length(line).alias("size")))).alias("long_lines"),
    ).where("host != ''")
    ranges = placed.repartitionByRange(*ORDER).withColumn("part", F.spark_partition_id())
    ranges.write.option("compression", "zstd").parquet(order_path)
    shared = _shared_with_neighbours(spark.read.parquet(order_path))

    def text(stays) -> Column:
        return F.array_join(F.zip_with("lines", stays, lambda line, stay: F.when(stay, line)), " ")

    alone = lines.where(~F.col("compared")).select("page_id", "url", text(F.transform("fates", lambda fate: fate == STAYS)).alias("text"))
    own = F.transform("fates", lambda fate, place: (fate == STAYS) | ((fate == COMPARED) & ~F.array_contains("places", place)))
    compared = (
        lines.where("compared")
        .join(shared, "row", "left")
        .withColumn("places", F.coalesce("shared", F.array().cast("array<int>")))
        .select("page_id", "url", text(own).alias("text"))
    )
    return alone.union(compared).withColumn("n_chars", F.length("text").cast("bigint"))
