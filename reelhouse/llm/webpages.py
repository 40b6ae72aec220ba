"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Each page becomes a tree of slots, in which
repeated siblings such as paragraphs share one. The trees of a host are aligned by
simple tree matching into a wrapper that tells the lines that every page has in a slot,
the template, from those that vary, the content. A page's text is then its varying lines,
without lists of links and containers that are named for something else, such as menus.
``<article>`` and ``<main>`` are hints where in the varying lines the text is.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import store
from reelhouse.llm.urls import url_host

# Pages of a host that must agree on a text before it counts as template.
AGREE = 5
# Share of a slot's text in links from which it is a list of links, if pages have two lines or more there.
LINKS = 0.6
# Elements nested deeper belong to the one at this depth.
DEPTH = 60

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/<>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^<>"'])*+)>""", re.S
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)

# Elements whose content is not markup, without content, and that start a block of text.
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot "
    "th thead tr ul".split()
)
# An element closes open ones of these kinds, as far up as the container.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
_MAIN = ("article", "main")

# Names that say which other parts a page has, not what the element is.
_LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without|hide|show)-\S*")

# Elements, and words in class, id and role, of what is not main text.
_APART = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
_WORDS = set(
    "ad ads advert advertisement adverts banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "header masthead cookie cookies consent notice popup modal newsletter subscribe comment comments respond replies share social "
    "related search complementary contentinfo".split()
)


class Slot:
    """A place in a page's tree: its key, elements, digests of its lines, and slots below it by key, in order."""

    __slots__ = ("key", "below", "digests", "chars", "linked", "apart", "elements", "links")

    def __init__(self, key: str, apart: bool):
        self.key, self.apart = key, apart
        self.below: dict[str, Slot] = {}
        self.digests: list[str] = []
        self.chars = self.linked = self.elements = 0
        self.links = False  # here or below

    @property
    def name(self) -> str:
        return self.key.split(" ")[0]

    @property
    def card(self) -> bool:
        """Whether these are articles in a row that link elsewhere, as teasers do."""
        return self.name == "article" and self.elements > 1 and self.links


class Line(NamedTuple):
    """A block's text, and the slots it lies in, outermost first."""

    slots: tuple[Slot, ...]
    text: str
    digest: str


def _key(name: str, rest: str, inside: bool) -> tuple[str, set[str]]:
    """An element's key, and the words that it is named by.

    In an article an id is often made of a heading, so only an id of one word counts there.
    """
    found = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMED.findall(rest)] if "=" in rest else []
    named = " ".join(value for _, value in found)
    words = " ".join(value for kind, value in found if not inside or kind != "id" or value.isalpha())
    return f"{name} {re.sub('[0-9]+', '#', named)}".strip(), set(re.split(r"[^a-z]+", _LAYOUT.sub("", words)))


def parse(html: str) -> tuple[Slot, list[Line]]:
    """A page's tree of slots, and its lines in order, without those in containers named for something else."""
    root = Slot("", False)
    path, names, open_names = [root], [""], Counter()
    texts, block, at = [], 0, 0

    def close(upto: int) -> None:
        while len(names) > upto:
            open_names[names.pop()] -= 1
            if len(path) > len(names):
                path.pop()

    def text(raw: str) -> None:
        if raw:
            texts.append((tuple(path), block, unescape(raw)))

    while m := _TAG.search(html, at):
        text(html[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            texts.append((tuple(path), block, " "))
            continue
        block += name in _BLOCK
        if m["end"]:
            if open_names[name]:
                close(len(names) - 1 - names[::-1].index(name))
            continue
        if name in _VOID:
            continue
        if name in _RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if name in _BLOCK and open_names["p"]:
            close(len(names) - 1 - names[::-1].index("p"))
        for k in range(len(names) - 1, 0, -1) if name in _CLOSES and any(open_names[x] for x in _CLOSES[name]) else ():
            if names[k] in _CLOSES[name]:
                close(k)
            elif names[k] in _HOLDS[name]:
                break
        names.append(name)
        open_names[name] += 1
        if len(path) < DEPTH:
            inside = any(open_names[x] for x in _MAIN)  # a header in an article is its own
            key, words = _key(name, m["rest"], inside)
            over = path[-1]
            slot = over.below.get(key)
            if slot is None:
                apart = name in _APART or name == "header" and not inside
                if name not in (*_MAIN, "body", "html"):
                    apart |= bool(words & (_WORDS - {"header", "banner"} if inside else _WORDS))
                # Whatever the elements around the main part are named, they are not apart from it.
                slot = over.below[key] = Slot(key, (over.apart or apart) and name != "main")
            slot.elements += 1
            path.append(slot)
    text(html[at:])
    blocks: dict[int, list[tuple[tuple[Slot, ...], str]]] = {}
    for slots, block, raw in texts:
        if not slots[-1].apart:
            blocks.setdefault(block, []).append((slots, raw))
    lines = []
    for parts in blocks.values():
        if line := " ".join("".join(raw for _, raw in parts).split()):
            slots = min((slots for slots, _ in parts), key=len)
            digest = blake2b(line.encode("utf-8", "replace"), digest_size=8).hexdigest()
            linked = sum(len(" ".join(raw.split())) for over, raw in parts if any(s.name == "a" for s in over))
            slots[-1].digests.append(digest)
            slots[-1].chars += len(line)
            slots[-1].linked += linked
            for slot in slots if linked else ():
                slot.links = True
            lines.append(Line(slots, line, digest))
    return root, lines


def as_wrapper(slot: Slot) -> list:
    """A page as a wrapper of its own: key, pages with text here, digests of the lines they share, characters, linked ones, slots below, lines."""
    below = [as_wrapper(x) for x in slot.below.values()]
    return [slot.key, int(bool(slot.digests)), slot.digests, slot.chars, slot.linked, below, len(slot.digests)]


def align(a: list[str], b: list[str], score) -> list[tuple[int, int]]:
    """Pairs of places in order whose scores add up to the most; only equal keys pair."""
    if a == b:
        return [(k, k) for k in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            pair = best[i][j] + score(i, j) if a[i] == b[j] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], pair)
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def match(a: list, b: list) -> int:
    """The number of nodes that two wrappers have in common, by simple tree matching."""
    pairs = align([x[0] for x in a[5]], [x[0] for x in b[5]], lambda i, j: match(a[5][i], b[5][j]))
    return 1 + sum(match(a[5][i], b[5][j]) for i, j in pairs)


def merge(a: list, b: list) -> list:
    """One wrapper for the pages of both."""
    pairs = align([x[0] for x in a[5]], [x[0] for x in b[5]], lambda i, j: match(a[5][i], b[5][j]))
    below, i, j = [], 0, 0
    for x, y in [*pairs, (len(a[5]), len(b[5]))]:
        below += a[5][i:x] + b[5][j:y]
        if x < len(a[5]):
            below.append(merge(a[5][x], b[5][y]))
        i, j = x + 1, y + 1
    if a[1] and b[1]:
        other = set(b[2])
        shared = [x for x in a[2] if x in other]
    else:
        shared = a[2] or b[2]
    return [a[0], a[1] + b[1], shared, a[3] + b[3], a[4] + b[4], below, a[6] + b[6]]


def settled(a: list) -> list:
    """The wrapper of all pages, without lines that too few pages share to be template."""
    return [*a[:2], a[2] if a[1] >= AGREE else [], *a[3:5], [settled(x) for x in a[5]], a[6]]


def main_text(html: str | None, wrapper: list | None = None) -> str:
    """The page's main text, one line per block; empty for null and for pages without any."""
    root, lines = parse(html or "")
    places: dict[Slot, list] = {}

    def compare(slot: Slot, known: list) -> None:
        places[slot] = known
        below = list(slot.below.values())
        pairs = align([s.key for s in below], [k[0] for k in known[5]], lambda i, j: 1 + len(below[i].below))
        for i, j in pairs:
            compare(below[i], known[5][j])

    def listed(line: Line) -> bool:
        """Whether the line is one of a list of links."""
        known = places.get(line.slots[-1])
        return known is not None and known[4] > LINKS * known[3] and known[6] >= 2 * known[1]

    def varies(line: Line) -> bool:
        known = places.get(line.slots[-1])
        return known is None or known[1] < AGREE or line.digest not in known[2]

    def size(some: list[Line]) -> int:
        return sum(len(x.text) for x in some)

    if wrapper:
        compare(root, wrapper)
    found = [x for x in lines if not listed(x)]
    # Pages that share most of their text are copies of an article; a template's lines are fewer.
    own = [x for x in found if varies(x)]
    found = (own if 3 * size(own) >= size(found) else found) or lines
    # Teasers beside a longer text are not part of it; an article with less text than the rest may be a teaser itself.
    rest = [x for x in found if not any(s.card for s in x.slots)]
    if 2 * size(rest) > size(found):
        found = rest
    inside = [x for x in found if any(s.name in _MAIN and not s.card for s in x.slots)]
    if 2 * size(inside) >= size(found):
        found = inside
    return "\n".join(x.text for x in found)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers: dict[str, list] = {}
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = as_wrapper(parse(html.as_py() or "")[0])
            wrappers[host] = merge(wrappers[host], page) if host in wrappers else page
        made = [json.dumps(w) for w in wrappers.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(made, pa.string())], names=["host", "wrapper"])


def _merged(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = None
    for batch in batches:
        for one in batch.column("wrapper"):
            one = json.loads(one.as_py())
            whole = merge(whole, one) if whole else one
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.string()), pa.array([json.dumps(settled(whole))])], names=["host", "wrapper"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str | None, list | None] = {None: None}
        texts = []
        for html, wrapper in zip(batch.column(1), batch.column(2).to_pylist()):
            if wrapper not in known:
                known[wrapper] = json.loads(wrapper)
            texts.append(main_text(html.as_py(), known[wrapper]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page", "text"])


def extract_text(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """Each page's main text, learned from all pages of its host.

    Null html gives an empty text; pages of a null URL or one without a host share one
    wrapper. Pages are read one by one, repeated rows too; an empty table gives an empty
    result. Returns ``page``, a struct of all columns but the html, and ``text``.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html_column]).alias("page")
    pages = pages.select(rest, url_host(url_column).alias("host"), F.col(html_column).alias("html"))
    parts = pages.select("host", "html").mapInArrow(_learn, "host string, wrapper string")
    wrappers = store(parts.groupBy("host").applyInArrow(_merged, "host string, wrapper string"), "wrappers")
    rows = pages.join(wrappers, "host", "left").select("page", "html", "wrapper")
    schema = rows.select("page", F.col("html").cast("string").alias("text")).schema
    return rows.mapInArrow(_extract, schema)
