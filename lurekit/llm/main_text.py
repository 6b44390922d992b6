"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element.  Each line is as long as
its own text, without links.  Sums over sliding windows of lines surge where
text begins and dive where it ends, measured by the page's own line lengths,
and everything between those points is kept.  Tags are hints: elements that are
page furniture by name count as empty lines, and paragraphs, list items and
articles as text however short they are.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches, texts
from lurekit.plans.tables import read_table

#: Lines in a window, and the most text that a window needs to count as text, in characters.
WINDOW, SURGE = 4, 80
#: What a character outside ``WRITTEN`` elements weighs on pages that are mostly made of them.
BARE = 0.125

#: Elements that never end a line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
FURNITURE = frozenset("aside button canvas datalist dialog footer form head iframe math menu nav noscript object select style script svg template textarea title".split())
#: Words in class, id or role that mark page furniture.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu menus modal nav navbar navigation newsletter notice notices popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
#: The same for elements outside the article only; inside, they hold its title.
OUTER_MARKS = frozenset("header masthead topbar".split())
#: Elements whose links are text; menus are made of other ones.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p".split())
#: Elements whose text without links belongs to an article however short it is.
WRITTEN = PROSE | frozenset("caption dd dt figcaption li pre td th".split())
PARAGRAPH_ENDS = "p li dt dd td th tr option".split()
UNFINISHED_TAG = re.compile(r"<(?:[a-zA-Z/!?][^>]*)?\Z")


class Lines(HTMLParser):
    """Collects lines as [text, length without links of menus, inside an article, written]; furniture leaves an empty line."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.parts: list[str] = []
        self.unlinked = 0
        self.skipped = ""  # name of the furniture element that is open
        self.depth = self.links = self.articles = 0
        self.prose = self.written = False

    def end_line(self, empty: bool = False) -> None:
        text = " ".join("".join(self.parts).split())
        if text or empty:
            self.lines.append([text, self.unlinked, self.articles > 0, self.written])
        self.parts, self.unlinked = [], 0

    def is_furniture(self, tag: str, attributes: list) -> bool:
        if tag in FURNITURE or tag == "header" and not self.articles:
            return True
        if tag in ("html", "body", "main") or not attributes:
            return False
        words = {w for name, value in attributes if value and name in ("class", "id", "role") for w in re.split(r"[^a-z]+", value.lower())}
        return bool(words & MARKS) or not self.articles and bool(words & OUTER_MARKS) or any(name == "hidden" for name, _ in attributes)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.skipped:
            if tag == self.skipped and tag in PARAGRAPH_ENDS:
                self.skipped = ""  # the next paragraph ends an unclosed one
            else:
                self.depth += tag == self.skipped
                return
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if self.is_furniture(tag, attributes):
            self.end_line()
            self.end_line(empty=True)
            self.skipped, self.depth = tag, 1
            return
        if tag not in INLINE:
            self.prose, self.written = tag in PROSE, tag in WRITTEN
        self.links += tag == "a"
        self.articles += tag in ("article", "main")

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        if not self.skipped and tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                self.skipped = self.skipped if self.depth else ""
            return
        if tag == "a":
            self.links = 0
        elif tag not in INLINE:
            self.end_line()
            self.prose = self.written = False
            self.articles = max(0, self.articles - (tag in ("article", "main")))

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.prose or not self.links:
                self.unlinked += len(data.strip())


def weigh(lines: list[list]) -> tuple[list[float], float]:
    """The weight of every line, and the sum at which a window of this page holds text.

    Half of a page's text lies in lines at least as long as its typical line.
    A window needs that length, or ``SURGE`` if the typical line is longer.
    """
    written = sum(unlinked for _, unlinked, inside, marked in lines if inside or marked)
    bare = BARE if 2 * written > sum(line[1] for line in lines) else 1
    weights = [len(text) if inside else unlinked * (1 if marked else bare) for text, unlinked, inside, marked in lines]
    rest, surge = sum(weights) / 2, 0.0
    for weight in sorted(weights, reverse=True):
        surge, rest = weight, rest - weight
        if rest <= 0:
            break
    surge = min(surge, SURGE)
    return [max(w, surge) if w and (inside or marked) else w for w, (_, _, inside, marked) in zip(weights, lines)], surge


def main_text(html: str) -> str:
    """The article of a page, blocks joined by one space.

    The sum over ``WINDOW`` lines surges where text begins and dives in menus,
    other lists of links, and scattered short lines.  From the windows that
    hold text, lines before the first and after the last that carries its
    share of a window are cut.
    """
    parser = Lines()
    parser.feed(UNFINISHED_TAG.sub("", html) if html.rfind("<") > html.rfind(">") else html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    weights, surge = weigh(lines)
    kept, end = [], 0  # ``end``: where the windows with text so far end
    region: list[int] = []
    for start in range(len(lines)):
        if surge and sum(weights[start : start + WINDOW]) >= surge:
            end = start + WINDOW
        if start < end:
            region.append(start)
        if start + 1 >= end or start + 1 == len(lines):
            loud = [i for i in region if weights[i] * WINDOW >= surge]
            kept += range(loud[0], loud[-1] + 1) if loud else []
            region = []
    return " ".join(lines[i][0] for i in kept if lines[i][0])


def extract_main_text(df: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace ``html_column`` by ``main_text``; the other columns stay.

    An earlier ``main_text`` column is replaced too.  Null, empty and text-free pages give an empty string.
    """
    others = [c for c in df.columns if c not in (html_column, "main_text")]

    def make():
        def extract(batch: pa.RecordBatch):
            *kept, html = batch.columns
            yield pa.RecordBatch.from_arrays([*kept, pa.array([main_text(h) for h in texts(html)], pa.string())], [*(f"c{i}" for i in range(len(kept))), "main_text"])

        return extract

    schema = "".join(f"c{i} {df.schema[c].dataType.simpleString()}, " for i, c in enumerate(others))
    out = map_batches(df.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)), F.col(html_column).alias("html")), make, f"{schema}main_text string")
    return out.toDF(*others, "main_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
