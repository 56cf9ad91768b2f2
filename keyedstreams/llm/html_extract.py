"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text.  A linear classifier gives each block evidence for
being content or boilerplate, which becomes its capacity to the source or the sink of a
flow network.  Blocks that follow each other or have the same parent are tied by
smoothness edges.  The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from keyedstreams.llm.batches import append_columns

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # What these hold is no markup, so only their own end tag ends them.
    r"|<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])(?!(?:[^>]*[\s\"'])?/>)"
    r"[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no part of the page's.
_SKIPPED = frozenset("button iframe noscript object script select style svg template textarea "
                     "title".split())
#: Tags that can't stand in a button, list of options or drawing: one left open ends there.
_ENDS_SKIPPED = frozenset("article blockquote dl h1 h2 h3 h4 h5 h6 main ol p section table ul".split())
#: Elements that end when one of the same kind begins.
_CLOSES = {"p": "p", "li": "li", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd",
           "dd": "dt dd", "option": "option"}

#: The classifier's weights: positive for content.  Each kind counts once for a block.
ELEMENTS = {"article": 3.0, "main": 2.0, "nav": -9.0, "footer": -9.0, "aside": -9.0,
            "form": -9.0, "dialog": -9.0, "menu": -9.0, "header": -4.0}
GOOD_NAMES = frozenset("article content entry main post story".split())
BAD_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted related reply replies respond share sharing "
    "sidebar social sponsor sponsored subscribe subscription toolbar widget".split())
#: Names that begin or end like this tell what an element has or does, not what it is.
STATE_STARTS = frozenset("has have hide is no not with without".split())
STATE_ENDS = frozenset("active closed collapsed disabled enabled expanded hidden off on open "
                       "visible".split())
NAMED_GOOD, NAMED_BAD, HEADING, LINKED, PER_WORD, PLAIN = 1.5, -9.0, 2.0, -4.0, 0.05, -0.5
MOST_WORDS = 40
#: Smoothness between neighbours, times the shared part of their places in the page,
#: and between following blocks of one parent.
NEIGHBOURS, SIBLINGS = 1.0, 0.5


@dataclass
class Element:
    """A block element, with the evidence of its own tag and names, and in the end of all around it."""

    tag: str
    parent: Element | None
    own: dict[str, float] = field(default_factory=dict)
    #: Whether what speaks against it is a form or a word that doesn't end its name.
    weak: bool = False
    depth: int = 0
    kinds: dict[str, float] = field(default_factory=dict)
    #: Words outside links in it.
    words: float = 0.0


@dataclass
class Block:
    element: Element
    text: str
    linked: int   # characters inside links


def find_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, with character references decoded."""
    blocks: list[Block] = []
    here = Element("", None)
    elements = [here]
    parts: list[str] = []
    linked, links, at = 0, 0, 0
    skipped: list[str] = []   # the open elements from a skipped one inwards

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(here, text, linked))
        parts.clear()
        linked = 0

    def add(data: str) -> None:
        nonlocal linked
        if data and not skipped:
            parts.append(unescape(data))
            if links:
                linked += len(data.strip())

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if (skipped and not token["end"] and skipped[0] in ("button", "select", "svg")
                and (tag in _ENDS_SKIPPED and not {"div", "foreignobject"} & set(skipped)
                     or tag == skipped[0] != "svg")):
            skipped.clear()
        if skipped:
            if not token["end"]:
                if tag not in _EMPTY and not _self_closed(token["attributes"]):
                    skipped.append(tag)
                continue
            if tag in skipped:
                while skipped.pop() != tag:
                    pass
                continue
            if tag in _EMPTY:
                continue
            skipped.clear()   # the end of an element around it
        if tag in _SKIPPED:
            if not token["end"]:
                skipped[:] = [] if _self_closed(token["attributes"]) else [tag]
            continue
        if tag == "a":
            links = 0 if token["end"] else 1
        if tag in _INLINE:
            continue
        finish()
        links = 0
        if tag in _EMPTY:
            continue
        if token["end"]:
            here = _closed(here, (tag,))
        else:
            if tag in _CLOSES:
                here = _closed(here, _CLOSES[tag].split(), within=True)
            here = Element(tag, here, *_evidence(tag, token["attributes"]), here.depth + 1)
            elements.append(here)
    add(html[at:])
    finish()
    for block in blocks:
        block.element.words += (block.text.count(" ") + 1) * max(
            0.0, 1 - block.linked / len(block.text))
    _spread_evidence(elements)
    return blocks


def _spread_evidence(elements: list[Element]) -> None:
    """Give every element the evidence of all elements around it.

    What holds most of a page's text is no mere form, nor a sidebar because its name
    mentions one.  So weak evidence against an element shrinks with the share of the
    text that it holds.
    """
    for element in reversed(elements[1:]):
        element.parent.words += element.words
    for element in elements[1:]:
        share = element.words / elements[0].words if element.words else 0.0
        trust = max(0.0, 1 - 2 * share) if element.weak else 1.0
        # What is around a page's main part says nothing about it.
        element.kinds = {} if element.tag == "main" else dict(element.parent.kinds)
        for kind, weight in element.own.items():
            if weight < 0:
                weight = min(weight * trust, element.kinds.get(kind, 0.0))
            element.kinds[kind] = weight


def _self_closed(attributes: str) -> bool:
    """Whether a tag ends with a slash that isn't part of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    last = attributes.split()[-1]
    return "=" not in last or last[-2] in "\"'"


def _closed(here: Element, tags: Sequence[str], within: bool = False) -> Element:
    """The element around the nearest open one of ``tags``; the same if there is none."""
    element = here
    while element.parent is not None:
        if element.tag in tags:
            return element.parent
        if within and element.tag in ("ul", "ol", "table", "dl", "div", "article", "section"):
            return here
        element = element.parent
    return here


def _evidence(tag: str, attributes: str) -> tuple[dict[str, float], bool]:
    """What an element's tag and names say about it, and whether what is against it is weak."""
    found, weak = {}, tag == "form"
    if tag in ELEMENTS:
        found[tag] = ELEMENTS[tag]
    if tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        found["heading"] = HEADING
    if attributes and tag not in ("html", "body"):
        named, partly = _named(attributes, tag in ("article", "main"))
        if named:
            found["good" if named > 0 else "bad"] = named
            weak |= partly
    return found, weak


def _named(attributes: str, good: bool) -> tuple[float, bool]:
    """The evidence of an element's names, and whether it is weak.

    ``good`` tells that the element's tag already speaks for content.

    A name made up of bad words alone decides.  A bad word that is only part of a name,
    as in ``tag-social``, counts if nothing else about the element is good.  The last
    word says what an element is: ``site-footer`` is a footer, ``footer-fixed`` may not be.
    What follows ``with`` is only in it.
    """
    named_good = part_bad = is_bad = False
    for groups in _NAMES.findall(attributes):
        for name in " ".join(groups).split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if not parts or len(parts) > 1 and (parts[0] in STATE_STARTS or parts[-1] in STATE_ENDS):
                continue
            parts = parts[:parts.index("with")] if "with" in parts else parts
            bad = [part in BAD_NAMES for part in parts]
            if all(bad):
                return NAMED_BAD, False
            part_bad |= any(bad)
            is_bad |= bad[-1]
            named_good |= not any(bad) and not GOOD_NAMES.isdisjoint(parts)
    if named_good:
        return NAMED_GOOD, False
    return (NAMED_BAD, not is_bad) if part_bad and not good else (0.0, False)


def evidence(block: Block) -> float:
    """The classifier's score of a block: positive for content, negative for boilerplate.

    Links speak against a block only outside an article or main part, which can hold
    lists of them, such as its sources.
    """
    words = min(block.text.count(" ") + 1, MOST_WORDS)
    kinds = block.element.kinds
    linked = 0.0 if "article" in kinds or "main" in kinds else block.linked / len(block.text)
    return PLAIN + PER_WORD * words + sum(kinds.values()) + LINKED * min(1.0, linked)


def smoothness(blocks: Sequence[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbouring blocks and between following blocks of one parent."""
    edges = []
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        parent = block.element.parent or block.element
        if i:
            a, b = blocks[i - 1].element, block.element
            most = max(a.depth, b.depth, 1)
            while a is not b:
                if a.depth >= b.depth:
                    a = a.parent
                else:
                    b = b.parent
            edges.append((i - 1, i, NEIGHBOURS * a.depth / most))
        before = last.get(id(parent), i - 1)
        if before < i - 1:
            edges.append((before, i, SIBLINGS))
        last[id(parent)] = i
    return edges


def minimum_cut(scores: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the source's side of the minimum cut.

    A positive score is a node's capacity from the source, a negative one its
    capacity to the sink; edges carry their weight both ways.  Flow is sent along
    shortest paths, searched backwards from the nodes that can still drain.  Nodes
    that no surplus reaches are never looked at again.
    """
    left = [round(1000 * s) for s in scores]
    room: list[dict[int, int]] = [{} for _ in left]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0) + round(1000 * weight)
        room[b][a] = room[b].get(a, 0) + round(1000 * weight)
    dead = [False] * len(left)
    for sink in range(len(left)):
        while left[sink] < 0 and not dead[sink]:
            towards = {sink: sink}
            queue = deque([sink])
            source = None
            while queue and source is None:
                node = queue.popleft()
                for other in room[node]:
                    if other not in towards and not dead[other] and room[other][node] > 0:
                        towards[other] = node
                        if left[other] > 0:
                            source = other
                            break
                        queue.append(other)
            if source is None:
                for node in towards:
                    dead[node] = True
                break
            path = [source]
            while path[-1] != sink:
                path.append(towards[path[-1]])
            steps = list(zip(path, path[1:]))
            flow = min(left[source], -left[sink], *(room[a][b] for a, b in steps))
            left[source] -= flow
            left[sink] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    reached = [x > 0 for x in left]
    queue = deque(i for i, r in enumerate(reached) if r)
    while queue:
        node = queue.popleft()
        for other, free in room[node].items():
            if free > 0 and not reached[other]:
                reached[other] = True
                queue.append(other)
    return reached


def main_text(html: str | None) -> str:
    """The page's content blocks, joined by single spaces."""
    blocks = find_blocks(html or "")
    content = minimum_cut([evidence(b) for b in blocks], smoothness(blocks))
    return " ".join(b.text for b, kept in zip(blocks, content) if kept)


def extract_text(pages: DataFrame, html_col: str = "html",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``text``, the main text of each whole page.

    It is empty for a null or empty page and for one without content.  Repeated
    rows get equal texts; an input column named ``text`` is replaced.
    """
    return append_columns(pages, html_col, StructType([StructField("text", StringType())]),
                          lambda pages: [[main_text(p) for p in pages]], keep)
