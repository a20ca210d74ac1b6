"""The main text of web pages, chosen by tag-path ratios.

A page is read as a sequence of text blocks, each at the end of a path of tags (and their classes) from
the root. For each path, the text length and the punctuation per block are fused into one ratio and
smoothed along the page. Paths of at least `SHARE` of the best ratio are content. With them go the other
blocks of the same container, such as headings and short paragraphs; the container is the article or main
element around a content path, or else its parent element.

Names are evidence that shifts the ratios. Paths inside an article or main element count `ARTICLE` times.
Paths through elements that announce themselves as something else (navigation, adverts, forms, readers'
comments and so on, by tag, role, class or id) count nothing. But an element with such a name that holds
most of the page's text, or an article and most of the text, is a wrapper, whatever it is called.

Defined cases: a null page, or one without text, has an empty text; markup that is cut off or never
closed ends with its surroundings; each page is judged by itself, so repeated pages have equal texts.
Work grows in proportion to a page's length, also where tags are nested deeply or never closed.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crowdsift.llm import tables

SHARE = 0.3
ARTICLE = 5
# Elements that never hold main text; those that may also wrap a whole page; those whose content isn't
# markup; those without an end tag; and those that are part of a line of text.
OTHER = set("head nav footer aside script style noscript template iframe svg math object button select textarea dialog menu".split())
LOOSE = {"form", "header"}
RAW = set("script style textarea title noscript iframe template".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# An element of the first kind ends open ones of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
SCOPES = set("ul ol dl table article section div main body".split())
LINES = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# Words in a class, id or role that mark readers' comments; other parts than main text; and the same outside
# of articles only. Then those before them in a name that only tell whether the element has such a part ("no-sidebar").
REPLIES = re.compile(r"(?<![a-z])(?:comments?|disqus|replies)(?![a-z])")
MARKS = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer"
    r"|menu|modal|nav(?:bar|igation)?|newsletter|notices?|pagination|popup|promo[a-z]*|related|search|share|sharing|sidebar|signup"
    r"|social|sponsor[a-z]*|subscribe|toolbar)(?![a-z])"
)
TOPS = re.compile(r"(?<![a-z])(?:banner|header|masthead)(?![a-z])")
ABOUT = re.compile(r"(?<![a-z])(?:no|not|has|have|with|without|hide|hides|show|shows)[-_]+[^\s\"']*")
# A quote only opens a value right after "="; anywhere else it is part of a name or value.
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>]*)"""
_NAMED = re.compile(rf"""(?<![^\s/"'])(?:class|id|role)\s*=\s*({_VALUE})""", re.IGNORECASE)
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[\s/]++|=?[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+|=)*+)(?:>|\Z)", re.DOTALL
)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")


@dataclass
class Paths:
    """The tag paths of a page as a tree; path 0 is the root, and parents come before their children."""

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    mark: list[str] = field(default_factory=lambda: [""])
    article: list[int] = field(default_factory=lambda: [0])  # the outermost article or main element, or 0
    known: dict[tuple[int, str, str], int] = field(default_factory=dict)

    def step(self, path: int, tag: str, names: str) -> int:
        """The path that leads one element further."""
        found = self.known.setdefault((path, tag, names), len(self.tag))
        if found == len(self.tag):
            self.parent.append(path)
            self.tag.append(tag)
            self.mark.append(_mark(tag, names, self.article[path] > 0))
            self.article.append(self.article[path] or (found if tag in ("article", "main") else 0))
        return found

    def totals(self, own: Counter) -> list[int]:
        """Sums over each path and all that lead further."""
        total = [own[i] for i in range(len(self.tag))]
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += total[i]
        return total


def _mark(tag: str, names: str, in_article: bool) -> str:
    """What an element's tag and names say it is: "replies", "other", "loose" (other, or a wrapper) or ""."""
    if tag in OTHER:
        return "other"
    if tag in ("html", "body", "article", "main"):
        return ""
    names = ABOUT.sub("", names)
    if tag == "header" and in_article:
        return ""
    if REPLIES.search(names):
        return "replies"
    if MARKS.search(names):
        return "other"
    return "loose" if tag in LOOSE or (not in_article and TOPS.search(names)) else ""


def text_blocks(page: str) -> tuple[Paths, list[tuple[int, str]]]:
    """The page's tag paths, and the path and text of each block."""
    paths, stack, opened = Paths(), [0], Counter()
    blocks, parts, at = [], [], 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((stack[-1], text))

    def close(depth: int) -> None:
        opened.subtract(paths.tag[i] for i in stack[depth:])
        del stack[depth:]

    while match := _TAG.search(page, at):
        parts.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        finish()
        if match[1]:
            if opened[tag] > 0:
                depth = len(stack) - 1
                while paths.tag[stack[depth]] != tag:
                    depth -= 1
                close(depth)
            continue
        ended = ENDS.get(tag, set()) | {"p"}
        if any(opened[x] > 0 for x in ended):
            for depth in range(len(stack) - 1, 0, -1):
                if paths.tag[stack[depth]] in ended:
                    close(depth)
                    break
                if paths.tag[stack[depth]] in SCOPES:
                    break
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        names = " ".join(m[1] for m in _NAMED.finditer(match[3])).lower() if match[3] else ""
        stack.append(paths.step(stack[-1], tag, names))
        opened[tag] += 1
    parts.append(page[at:])
    finish()
    return paths, blocks


def _excluded(paths: Paths, blocks: list[tuple[int, str]]) -> list[bool]:
    """Whether each path goes through an element that is another part than main text."""
    length, in_article, in_main = Counter(), Counter(), Counter()
    for path, text in blocks:
        length[path] += len(text)
        article = paths.article[path]
        in_article[path] += len(text) * (article > 0)
        in_main[path] += len(text) * (paths.tag[article] == "main")
    size, articles, mains = paths.totals(length), paths.totals(in_article), paths.totals(in_main)

    def through(marks: dict[str, list[int]], whole: int) -> list[bool]:
        """Paths through a marked element, unless what counts for its mark is most of the whole."""
        out = [False]
        for i in range(1, len(paths.tag)):
            held = marks.get(paths.mark[i])
            inside = paths.article[i] > 0  # articles around an element don't make it a wrapper
            out.append(out[paths.parent[i]] or (held is not None and (inside or 2 * held[i] <= whole)))
        return out

    other = through({"other": articles, "replies": mains}, size[0])
    rest = paths.totals(Counter({i: n for i, n in length.items() if not other[i]}))
    loose = [False]
    for i in range(1, len(paths.tag)):
        loose.append(loose[paths.parent[i]] or (paths.mark[i] == "loose" and 2 * rest[i] <= rest[0]))
    return [a or b for a, b in zip(other, loose)]


def path_ratios(paths: Paths, blocks: list[tuple[int, str]]) -> dict[int, float]:
    """Each path's text length and punctuation per block, fused, and smoothed along the page."""
    count, length, marks = Counter(), Counter(), Counter()
    for path, text in blocks:
        count[path] += 1
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
    ratio = {p: length[p] / n * (1 + marks[p] / n) * (ARTICLE if paths.article[p] else 1) for p, n in count.items()}
    along = [ratio[path] for path, _ in blocks]
    smooth = dict.fromkeys(ratio, 0.0)
    for i, (path, _) in enumerate(blocks):
        near = along[max(0, i - 1) : i + 2]
        smooth[path] += math.sqrt(along[i] * sum(near) / len(near)) / count[path]
    return smooth


def main_text(page: str | None, share: float = SHARE) -> str:
    """Main text of a page, one line per block."""
    paths, blocks = text_blocks(page or "")
    excluded = _excluded(paths, blocks)
    blocks = [b for b in blocks if not excluded[b[0]]]
    ratios = path_ratios(paths, blocks)
    least = share * max(ratios.values(), default=0.0)
    chosen = {path for path, ratio in ratios.items() if ratio >= least}
    around = {paths.article[p] or paths.parent[p] for p in chosen}
    pages = {p for p in around if paths.tag[p] in ("", "html", "body")}  # of these, only lines of text belong to it
    around -= pages
    content = [False] * len(paths.tag)
    for i, (parent, tag) in enumerate(zip(paths.parent, paths.tag)):
        content[i] = i in around or (i > 0 and content[parent]) or i in chosen or (parent in pages and tag in LINES)
    return "\n".join(text for path, text in blocks if content[path])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch["html"].to_pylist()]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and its length in characters, for every page."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(tables.read(spark, folder, "pages"))
