"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template. Each page scores its containers by the text they hold, less for text in
links, menus and the like, and votes for the tag-class path of the best one. Each host's most voted path is
then used to extract all of its pages; a page that lacks it uses its own best container.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.tables import read_corpus_table, stored, text_slices

CONTAINERS = frozenset("body main article section div td".split())
# Elements that never hold the main text, and words in their class or id that tell the same of any container.
ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
RAW = frozenset("script style noscript template iframe svg title textarea object canvas head".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu
 nav navbar navigation breadcrumb breadcrumbs header footer sidebar notice notices cookie cookies consent popup modal
 comment comments disqus reply replies share sharing social related newsletter subscribe login signup""".split())
# Words that may stand beside those in one name without changing its sense, as in "site-header" but not "post-header".
BESIDE = frozenset("""area bar block body bottom box center column container content fixed form global group inner item items
 left line link links list main meta mobile outer page panel primary reader right row secondary section site slot sticky
 text thread top unit user widget wrap wrapper zone""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
 ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their ids are mostly made from their own text, and "header" says what they are.
TITLES = frozenset("h1 h2 h3 h4 h5 h6 caption thead tr th dt".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# End tags may be missing. A new element of these kinds ends an open one of its group, but none outside the list or table.
_LISTS, _TABLE = frozenset("ul ol menu dir table".split()), frozenset(["table"])
_GROUPS = {tag: (frozenset(group.split()), within) for group, within in (
    ("li", _LISTS), ("dt dd", frozenset(["dl", "table"])), ("td th", _TABLE), ("tr", _TABLE), ("thead tbody tfoot", _TABLE))
    for tag in group.split()}
_PARAGRAPH = frozenset(["p"])
_ENDS_PARAGRAPH = HEADINGS | frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset
 figcaption figure footer form header hgroup hr li main menu nav ol p pre search section summary table ul""".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)
                      ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""", re.DOTALL | re.VERBOSE)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_WORD = re.compile(r"[a-z]+")
_LONG_PATH = 2000  # characters; what is longer is shortened to a checksum, so that deep nesting takes little memory


class _Open:
    """An open element; ``marked`` if it is left out itself, ``aside`` if it or one around it is."""

    __slots__ = ("tag", "path", "number", "marked", "aside", "title")

    def __init__(self, tag: str, path: str, number: int, marked: bool, aside: bool, title: bool):
        self.tag, self.path, self.number, self.marked, self.aside, self.title = tag, path, number, marked, aside, title


class Page:
    """The text blocks of a page and the containers around them."""

    def __init__(self, source: str):
        self.paths = [""]  # by container number; 0 is the whole page
        self.parents = [0]
        self.blocks: list[tuple[int, str]] = []  # with the innermost container
        self.text: dict[int, int] = defaultdict(int)
        self.noise: dict[int, int] = defaultdict(int)
        self._stack = [_Open("", "", 0, False, False, False)]
        self._open: dict[str, int] = defaultdict(int)  # open elements by tag
        self._around = [0]  # open containers
        self._pieces: list[str] = []
        self._left_out: list[str] = []
        self._links = 0
        self._parse(source)
        for number in range(len(self.paths) - 1, 0, -1):  # what a container holds belongs to those around it too
            for held in (self.text, self.noise):
                if number in held:
                    held[self.parents[number]] += held[number]

    def _parse(self, source: str) -> None:
        at, in_link, n = 0, False, len(source)
        while at < n:
            found = _MARKUP.search(source, at)
            piece = source[at:found.start() if found else n]
            if piece:
                if self._stack[-1].aside:
                    self._left_out.append(piece)
                else:
                    self._pieces.append(piece)
                    self._links += len(piece) if in_link else 0
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag, closing = found[2].lower(), bool(found[1])
            if tag in RAW and not closing:
                if tag == "svg" and found[3].endswith("/"):
                    continue  # closed already; other elements here stay open in spite of a slash
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else at if tag == "head" else n
                continue
            if tag not in INLINE:
                self._end_block()
                in_link = False
            elif tag == "br" and not self._stack[-1].aside:
                self._pieces.append(" ")
            elif tag == "a":
                in_link = not closing
            if closing:
                self._close(tag)
            else:
                self._enter(tag, found[3])
        self._end_block()

    def _enter(self, tag: str, attributes: str) -> None:
        if tag in _GROUPS:
            self._end(*_GROUPS[tag])
        if tag in _ENDS_PARAGRAPH:
            self._end(_PARAGRAPH)
        elif tag == "a":
            self._close(tag)
        if tag in VOID:
            return
        top = self._stack[-1]
        named: dict[str, str] = {}
        if attributes:
            for m in _ATTRIBUTE.finditer(attributes):
                named.setdefault(m[1].lower(), (m[2] or m[3] or m[4] or "").lower())
        title = tag in TITLES or top.title and tag in INLINE
        marked = "hidden" in named or self._named_aside(tag, named, title)
        path, number = top.path, -1
        if tag in CONTAINERS or tag in ASIDE:
            path += "/" + ".".join([tag, *re.sub(r"\d+", "#", named.get("class", "")).split()[:1]])
            if len(path) > _LONG_PATH:
                path = f"#{zlib.crc32(path.encode('utf-8', 'replace'))}"
        if tag in CONTAINERS:
            number = len(self.paths)
            self.paths.append(path)
            self.parents.append(self._around[-1])
            self._around.append(number)
        self._stack.append(_Open(tag, path, number, marked, top.aside or marked, title))
        self._open[tag] += 1

    def _named_aside(self, tag: str, named: dict[str, str], title: bool) -> bool:
        """Whether an element's tag, class, id or role tells that it doesn't belong to the main text."""
        own_header = tag == "header" and (self._open["article"] or self._open["main"])  # an article's own heading
        if tag in ASIDE and not own_header:
            return True
        if not named or tag in ("html", "body", "main", "article"):
            return False
        if self._open["pre"] or self._open["code"]:
            return False  # classes name parts of the syntax there, such as comments
        telling = ASIDE_WORDS - {"header"} if own_header or title else ASIDE_WORDS
        for name in " ".join(named.get(k, "") for k in (("class", "role") if title else ("class", "id", "role"))).split():
            words = set(_WORD.findall(name))
            if words & telling and words <= ASIDE_WORDS | BESIDE:
                return True
        return False

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._end(HEADINGS if tag in HEADINGS else frozenset([tag]), _GROUPS[tag][1] if tag in _GROUPS else frozenset())
        elif self._open[tag]:
            # Only the element itself ends. Blocks that were opened in it stay open.
            i = next(i for i in range(len(self._stack) - 1, 0, -1) if self._stack[i].tag == tag)
            marked = self._stack.pop(i).marked
            self._open[tag] -= 1
            for j in range(i, len(self._stack)) if marked else ():
                self._stack[j].aside = self._stack[j - 1].aside or self._stack[j].marked

    def _end(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element with one of the tags and all in it, unless one of ``within`` lies between."""
        if not any(self._open[t] for t in tags):
            return
        for i in range(len(self._stack) - 1, 0, -1):
            if self._stack[i].tag in tags:
                for e in self._stack[i:]:
                    self._open[e.tag] -= 1
                    if e.number >= 0:
                        self._around.pop()
                del self._stack[i:]
                return
            if self._stack[i].tag in within:
                return

    def _end_block(self) -> None:
        if self._left_out:
            left_out = len(" ".join(html.unescape("".join(self._left_out)).split()))
            self._left_out = []
            if left_out:
                self.noise[self._around[-1]] += left_out
        text = " ".join(html.unescape("".join(self._pieces)).split()) if self._pieces else ""
        links, self._pieces, self._links = min(self._links, len(text)), [], 0
        if not text:
            return
        self.text[self._around[-1]] += len(text) - links
        self.noise[self._around[-1]] += links
        self.blocks.append((self._around[-1], text))

    def best(self) -> tuple[str, float]:
        """Path and score of the container with the most text and the least else, the innermost on ties."""
        depths = [0] * len(self.paths)
        for number in range(1, len(depths)):
            depths[number] = depths[self.parents[number]] + 1
        scores = [(n ** 2 / (n + self.noise.get(c, 0)), depths[c], self.paths[c]) for c, n in self.text.items() if n]
        score, _, path = max(scores, default=(0.0, 0, ""))
        return path, score

    def extract(self, path: str | None) -> str:
        """The blocks inside all containers with this path, or inside the best one where there is none."""
        for wanted in (path, self.best()[0]):
            inside = [p == wanted for p in self.paths]
            for number in range(1, len(inside)):
                inside[number] |= inside[self.parents[number]]
            found = [text for number, text in self.blocks if inside[number]]
            if found:
                return "\n\n".join(found)
        return ""


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        votes: dict[tuple[str, str], list] = defaultdict(lambda: [0, 0.0])
        for host, source in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True):
            path, score = Page(source).best()
            if score:
                votes[host, path][0] += 1
                votes[host, path][1] += score
        if votes:
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in votes]), pa.array([p for _, p in votes]),
                 pa.array([n for n, _ in votes.values()], pa.int64()), pa.array([round(s) for _, s in votes.values()],
                                                                                pa.int64())],
                ["host", "path", "pages", "score"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        texts = [Page(source).extract(path) for source, path in zip(
            part.column("html").to_pylist(), part.column("path").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def host_paths(pages: DataFrame) -> DataFrame:
    """The path that most pages of each host voted for, the one with the higher total score on ties."""
    votes = pages.mapInArrow(_votes, "host string, path string, pages long, score long")
    return votes.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("score").alias("score")).groupBy(
        "host").agg(F.max(F.struct("pages", "score", "path"))["path"].alias("path"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row.

    Blocks are trimmed, white space inside them is one space, and a blank line parts them, in page order.
    A null page has an empty text. Pages without a host vote together. Repeated rows each give a row.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"))
    # Stored, the table of paths has a known size, so Spark broadcasts it only if it is small.
    paths = stored(host_paths(rows.select("host", "html")), "host-paths").withColumnRenamed("host", "voted_host")
    return rows.join(paths, rows["host"] == paths["voted_host"], "left").select("page_id", "url", "html", "path").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_corpus_table(spark, data_dir, "pages"))
