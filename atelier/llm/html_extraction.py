"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share templates. Every page scores its containers by the plain text they
hold and votes for the path of the article around the best one, written as tags and classes
without numbers. The path that most pages of a host vote for then decides where each of them is read.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.text import read_table
from atelier.session import materialize

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SPACE = re.compile(r"\s+")

# Elements without content of their own, and those whose content is not markup.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea noscript iframe template".split())
# Elements that start and end a block of text.
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_CONTAINER = frozenset("article body div main section table td".split())
_ARTICLE = frozenset(("article", "main"))
# What is never part of an article: by element, by role, and by a word of its class or id.
_DROPPED = frozenset("aside button dialog footer head menu nav select svg object canvas audio video".split())
_DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog navigation search".split())
_DROPPED_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_WORDS = frozenset(("header", "masthead"))
# What others wrote below an article can be longer than the article.
_REPLY_WORDS = frozenset("comment comments disqus replies".split())
# Class names such as has-sidebar or ad-free tell what an element has or lacks, not what it is,
# and those such as share-price what its text is about.
_TRAIT = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_][a-z]+|[a-z]+[-_]free(?![a-z])"
    r"|(?<![a-z])(?:share[-_](?:price|holder|capital|value)|ad[-_]hoc|menu[-_]plan|notice[-_]period|social[-_](?:security|policy|work))s?(?![a-z])"
)
# Elements that end when the next of their kind opens, up to the element around them all.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "p": ({"p"}, _BLOCK - {"p"}),
}


class Block(NamedTuple):
    path: str
    text: str
    link_chars: int


class Marked(NamedTuple):
    """An article, or an element whose class or id speaks against it."""

    article: bool
    suspect: bool
    replies: bool
    scope: int  # the innermost article around it, 0 for the page
    form: bool = False
    heads: str | None = None  # the path of the container that a header outside articles stands in


def _dropped(name: str, attributes: dict[str, str]) -> bool:
    if name in _DROPPED or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if attributes.get("role", "").lower() in _DROPPED_ROLES:
        return True
    return "display:none" in attributes.get("style", "").replace(" ", "").lower()


def _mark(name: str, attributes: dict[str, str], scope: int, in_entry: bool) -> Marked | None:
    """What the words of an element's class and id make of it; ``in_entry`` is inside an article element."""
    if name in ("body", "html"):
        return None
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower() if attributes else ""
    words = set(re.split(r"[^a-z]+", _TRAIT.sub(" ", names)))
    replies = bool(words & _REPLY_WORDS)
    suspect = bool(words & _DROPPED_WORDS) or not scope and bool(words & _HEADER_WORDS)
    if name in _ARTICLE and not (in_entry and suspect):
        return Marked(not replies, False, replies, scope)
    if name == "form" and not suspect:
        return Marked(False, False, False, scope, form=True)
    return Marked(False, True, replies, scope) if suspect else None


def _unwanted(marked: list[Marked], runs: list[tuple[str, list[tuple[str, bool, tuple[int, ...]]]]]) -> set[int]:
    """Numbers of the suspect elements to drop.

    Inside an article these are the ones with less than half of its plain text; outside, those
    with less than half of the text that the page has in articles, or none. So an element around
    the article stays. Replies go first, whatever their length, unless nothing else is there.

    Some frameworks wrap the whole page in a form, so a form goes only if it has less than half of
    the plain text left around it. A header outside articles is the site's, unless the container
    it stands in, other than the page's body, has plain text of its own.
    """
    gone: set[int] = set()
    for replies in (True, False):
        held = [0] * len(marked)
        for _, pieces in runs:
            for text, linked, inside in pieces:
                if linked or not inside or not gone.isdisjoint(inside):
                    continue
                size = len(text.strip())
                in_article = any(marked[m].article for m in inside)
                held[0] += size * in_article
                for m in inside:
                    held[m] += size * (in_article or marked[m].scope > 0)
        for m, mark in enumerate(marked):
            if mark.suspect and mark.replies == replies:
                part, whole = held[m], held[mark.scope]
                if not part or (part < whole if replies else 2 * part < whole):
                    gone.add(m)

    headers = {m for m, mark in enumerate(marked) if mark.heads is not None}
    held, own = [0] * len(marked), set()
    for path, pieces in runs:
        for text, linked, inside in pieces:
            if linked or not text.strip() or not gone.isdisjoint(inside):
                continue
            if headers.isdisjoint(inside):
                own.add(path)
            for m in {0, *inside}:
                held[m] += len(text.strip())
    for m, mark in enumerate(marked):
        if mark.form and 2 * held[m] < held[mark.scope]:
            gone.add(m)
        if mark.heads is not None and (mark.heads.rpartition(">")[2].partition(".")[0] in ("", "body") or mark.heads not in own):
            gone.add(m)
    return gone


def read_blocks(page: str | None) -> list[Block]:
    """The page's blocks of text outside dropped elements, each with its container's path."""
    if not page:
        return []
    # Text up to the end of each block: the container's path, and pieces with whether they are
    # linked and the numbers of the marked elements around them.
    runs: list[tuple[str, list[tuple[str, bool, tuple[int, ...]]]]] = []
    pieces: list[tuple[str, bool, tuple[int, ...]]] = []
    marked = [Marked(False, False, False, 0)]  # the page
    # Open elements: name, whether inside a dropped one, the container's path, the innermost article's
    # number, inside an article element, inside a link, the marked elements around.
    stack: list[tuple[str, bool, str, int, bool, bool, tuple[int, ...]]] = [("", False, "", 0, False, False, ())]

    def close_block() -> None:
        if pieces:
            runs.append((stack[-1][2], pieces.copy()))
            pieces.clear()

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not stack[-1][1]:
            pieces.append((text, *stack[-1][5:]))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCK:
            close_block()
        elif name == "br" and not stack[-1][1]:
            pieces.append((" ", False, stack[-1][6]))
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _VOID or tag[3].endswith("/") and name not in _BLOCK:
            continue
        ends, around = _ENDS.get(name, ((), ()))
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth][0] in ends:
                del stack[depth:]
                break
            if stack[depth][0] in around:
                break
        _, dropped, path, scope, in_entry, in_link, inside = stack[-1]
        attributes = {
            k.lower(): entities.unescape(a or b or c) for k, a, b, c in _ATTRIBUTE.findall(tag[3])
        } if tag[3] else {}
        if name in _CONTAINER:
            kinds = sorted(re.sub(r"[0-9]+", "", attributes.get("class", "").lower()).split())
            path = f"{path}>{'.'.join([name, *kinds])}"
        dropped = dropped or _dropped(name, attributes)
        mark = None if dropped else _mark(name, attributes, scope, in_entry)
        if not dropped and name == "header" and not scope and not (mark and mark.suspect):
            mark = Marked(False, False, False, 0, heads=path)
        if mark:
            inside = (*inside, len(marked))
            scope = len(marked) if name in _ARTICLE and not mark.suspect else scope
            marked.append(mark)
        stack.append((name, dropped, path, scope, in_entry or name == "article", in_link or name == "a", inside))
    close_block()

    gone = _unwanted(marked, runs) if any(m.suspect or m.form or m.heads is not None for m in marked) else set()
    blocks = []
    for path, parts in runs:
        if gone:
            parts = [p for p in parts if gone.isdisjoint(p[2])]
        text = _SPACE.sub(" ", entities.unescape("".join([p[0] for p in parts]))).strip()
        if text:
            blocks.append(Block(path, text, min(sum([len(p[0]) for p in parts if p[1]]), len(text))))
    return blocks


def best_container(blocks: list[Block]) -> tuple[str, float]:
    """Path and score of the container with most plain text.

    A container scores the unlinked characters of its own blocks and half the score of
    what it encloses. Ties go to the path that sorts first.
    """
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        path, share = block.path, float(len(block.text) - block.link_chars)
        while True:
            scores[path] += share
            if not path:
                break
            path, share = path.rpartition(">")[0], share / 2
    return min(scores.items(), key=lambda s: (-s[1], s[0]), default=("", 0.0))


def article_container(blocks: list[Block]) -> tuple[str, float]:
    """Path of the whole article around the best container, and the best one's score.

    It is the outermost article or main element around it. Without any, it is the outermost
    container with plain text of its own or with the best one in a section, since headlines,
    paragraphs and sections beside a long part belong to the same article.
    """
    best, score = best_container(blocks)
    steps = best.split(">")
    around = [">".join(steps[:n]) for n in range(1, len(steps) + 1)]
    kinds = [step.partition(".")[0] for step in steps]
    for path, kind in zip(around, kinds):
        if kind in _ARTICLE:
            return path, score
    own = {b.path for b in blocks if len(b.text) > b.link_chars}
    for path, part in zip(around, kinds[1:]):
        if path in own or part == "section":
            return path, score
    return best, score


def main_text(blocks: list[Block], path: str | None) -> str:
    """The blocks in containers of ``path``, one a line; without any, those of the page's own article."""
    inside = [b.text for b in blocks if path is not None and (b.path == path or b.path.startswith(f"{path}>"))]
    if not inside and blocks:
        own, _ = article_container(blocks)
        inside = [b.text for b in blocks if b.path == own or b.path.startswith(f"{own}>")]
    return "\n".join(inside)


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of each host vote for: ``site`` and ``path``.

    Ties go to the higher summed score, then to the path that sorts first. Votes are
    counted per host and path before they are compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [article_container(read_blocks(page.as_py())) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("site"), pa.array([p for p, _ in best], pa.string()), pa.array([s for _, s in best], pa.float64())],
                ["site", "path", "score"],
            )

    votes = pages.select("site", "html").mapInArrow(run, "site string, path string, score double")
    tally = votes.where("score > 0").groupBy("site", "path").agg(
        F.count(F.lit(1)).alias("votes"), F.sum(F.round("score").cast("bigint")).alias("score")
    )
    order = Window.partitionBy("site").orderBy(F.desc("votes"), F.desc("score"), "path")
    return tally.withColumn("place", F.row_number().over(order)).where("place = 1").select("site", "path")


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page of ``page_id, url, html``.

    The text has one line per block, white space inside a block made single spaces and
    character references decoded. A null or empty page gives an empty text. Pages
    without a readable host share one.
    """
    site = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", site.alias("site"))
    paths = materialize(host_paths(pages), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(read_blocks(page.as_py()), path.as_py())
                for page, path in zip(batch.column("html"), batch.column("path"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(paths, "site", "left").select("page_id", "url", "html", "path").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, root, "pages"))
