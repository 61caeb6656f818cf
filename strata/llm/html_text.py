"""Main text of web pages by composite text density.

Every block of the page's tree gets a density: characters per tag, adjusted for the share
that links have in both.  The subtree whose children's densities sum highest holds the main
text; the lowest density on the path from it to the body is the threshold above which other
parts of the page belong to it too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
# For pages with a quote that never closes.
LOOSE_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements without an end tag, inline elements, and elements that are never main text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
RAW = set("script style textarea title noscript iframe template xmp noembed noframes".split())
DROPPED = RAW | set("head nav header footer aside form button select svg canvas object audio video dialog menu".split())
# Words in class, id or role that mark menus, notices, adverts and reader comments; a page
# wrapper such as "has-sidebar" only tells of one.
MARKED = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
WHOLE = {"article", "main"}
CLOSED_BY_BLOCK = {"p"}
CLOSED_BY_SAME = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


class Node:
    """A block of the page: what it holds in order (texts and blocks), and counts over its subtree."""

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent, self.parts, self.marked = tag, parent, [], False
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0

    def blocks(self) -> list[Node]:
        return [x for x in self.parts if isinstance(x, Node)]


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree of blocks below the body without dropped parts, and its nodes, parents first."""
    body = Node("body", None)
    node, nodes, at, links = body, [body], 0, 0
    opened: Counter[str] = Counter()  # blocks open now, by tag
    skipped: list[str] = []  # open elements inside a dropped one
    inside: Counter[str] = Counter()  # the same, by tag
    pattern, last = TAG, page.rfind(">")

    def text(until: int) -> None:
        if until > at and not skipped:
            found = html.unescape(page[at:until])
            node.parts.append(found)
            size = len("".join(found.split()))
            node.chars += size
            node.link_chars += size * (links > 0)

    def up_to(above: Node) -> Node:
        """Close all blocks from the current one up to ``above``."""
        for x in path(node):
            opened[x.tag] -= 1
            if x is above:
                return x.parent

    start = page.find("<")
    while 0 <= start <= last:
        found = pattern.match(page, start)
        if not found and pattern is TAG and page[start + 1 : start + 2] not in " \t\n=<":
            pattern = LOOSE_TAG  # each tag is scanned once, however broken the page
            found = pattern.match(page, start)
        if not found:
            start = page.find("<", start + 1)
            continue
        text(start)
        at = found.end()
        closing, tag, rest = found[1], (found[2] or "").lower(), found[3] or ""
        single = tag in VOID or rest.endswith("/")
        if not tag:
            pass
        elif skipped:
            if closing and inside[tag]:
                while (x := skipped.pop()) != tag:
                    inside[x] -= 1
                inside[tag] -= 1
            elif not closing and not single and (tag in DROPPED or tag == skipped[0]):
                skipped.append(tag)
                inside[tag] += 1
        elif closing:
            if tag == "a":
                links = max(0, links - 1)
            elif tag not in INLINE and opened[tag] > 0:
                node, links = up_to(next(x for x in path(node) if x.tag == tag)), 0
        elif tag in DROPPED and not (tag == "header" and any(opened[x] > 0 for x in WHOLE)):
            if not single:
                skipped.append(tag)
                inside[tag] += 1
        elif tag not in WHOLE | {"html", "body"} and any(MARKED.search(" ".join(x)) for x in NAMES.findall(rest)):
            if tag in INLINE and not single:
                skipped.append(tag)
                inside[tag] += 1
            elif not single:
                node.parts.append(child := Node(tag, node))
                node, links, child.marked = child, 0, True
                opened[tag] += 1
                nodes.append(child)
        elif tag in INLINE or tag in VOID:
            node.tags += 1
            if tag == "a":
                links, node.link_tags = links + 1, node.link_tags + 1
            elif tag in ("br", "hr"):
                node.parts.append(" ")
        elif tag not in ("html", "body"):
            if opened["p"] > 0 or tag in CLOSED_BY_SAME and opened[tag] > 0:
                for above in path(node):
                    if above.tag in CLOSED_BY_BLOCK or above.tag == tag and tag in CLOSED_BY_SAME:
                        node = up_to(above)
                        break
                    if above.tag in CLOSED_BY_SAME.get(tag, ()) or tag not in CLOSED_BY_SAME:
                        break
            node.parts.append(child := Node(tag, node))
            node, links = child, 0
            opened[tag] += 1
            nodes.append(child)
        if not closing and tag in RAW and skipped:  # its content is no markup
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            inside[skipped.pop()] -= 1
        start = page.find("<", at)
    text(len(page))
    return body, without_marked(body, nodes)


def without_marked(body: Node, nodes: list[Node]) -> list[Node]:
    """Remove marked blocks from the tree; the nodes left.

    A block that holds most of the page's text, and every article on it, is the page's wrapper and stays.
    """
    sizes, articles = {id(x): x.chars for x in nodes}, {id(x): int(x.tag in WHOLE) for x in nodes}
    for node in reversed(nodes[1:]):
        for counts in (sizes, articles):
            counts[id(node.parent)] += counts[id(node)]
    wraps = lambda x: 2 * sizes[id(x)] > sizes[id(body)] and articles[id(x)] == articles[id(body)]
    gone: set[int] = set()
    for node in nodes[1:]:
        if id(node.parent) in gone or node.marked and not wraps(node):
            gone.add(id(node))
    for node in nodes:
        node.parts = [x for x in node.parts if id(x) not in gone]
    return [x for x in nodes if id(x) not in gone]


def path(node: Node | None):
    """The node and its ancestors up to the body."""
    while node is not None:
        yield node
        node = node.parent


def density(node: Node, share: float) -> float:
    """Characters per tag, adjusted for links; ``share`` is the part of the page's characters that is linked."""
    if not node.chars:
        return 0.0
    ratio = node.chars * max(1, node.tags) / (max(1, node.link_chars) * max(1, node.link_tags))
    base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + share * node.chars + math.e)
    return node.chars / max(1, node.tags) * math.log(max(1.0, ratio)) / math.log(max(base, math.e))


def weigh(body: Node, nodes: list[Node]) -> float:
    """Composite density of every node and the sum over its children; returns the share of linked characters."""
    for node in reversed(nodes):
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        node.density = density(node, share)
        if node.parent:
            node.parent.total += node.density
    return share


def pieces(node: Node, share: float) -> list[Node]:
    """The node's blocks, and a block of its own for each run of text between them."""
    found: list[Node] = []
    for part in node.parts:
        if isinstance(part, Node):
            found.append(part)
            continue
        if not found or found[-1].tag:
            found.append(Node("", node))
        found[-1].parts.append(part)
        found[-1].chars += len("".join(part.split()))
    for x in found:
        x.density = x.density if x.tag else density(x, share)
    return found


def main_blocks(body: Node, nodes: list[Node], share: float) -> list[Node]:
    """The subtrees that hold the main text, in page order."""
    best = max([x for x in nodes if x.blocks()] or [body], key=lambda x: x.total)
    above = {id(x): x for x in path(best)}
    least, chosen, todo = min(x.density for x in above.values()), [], [body]
    while todo:
        node = todo.pop()
        if node is best or id(node) not in above and node.density >= least:
            chosen.append(node)
        elif id(node) in above:
            todo += reversed(pieces(node, share))
    return chosen


def main_text(page: str) -> str:
    """The page's main text: blocks in page order, separated by an empty line."""
    body, nodes = parse(page)
    share = weigh(body, nodes)
    texts, run = [], []
    todo: list = [x for node in reversed(main_blocks(body, nodes, share)) for x in (None, node)]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        texts.append(" ".join("".join(run).split()))
        run = []
        if part is not None:
            todo += [None, *reversed(part.parts)]
    texts.append(" ".join("".join(run).split()))
    return "\n\n".join(filter(None, texts))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    White space inside a block becomes one space.  A null or empty page, or one without
    text, gives an empty text; markup that is never closed ends with its parent; repeated
    rows return as often as they came; other columns are ignored.
    """
    extract = F.pandas_udf(_extract, "string")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def _extract(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(x or "") for x in pages], dtype=object)
