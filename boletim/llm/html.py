"""Main text of web pages by scoring the element tree.

A page is read into a tree of elements. Every paragraph earns points for its
length and its commas and passes them to its ancestors, less with each
level. An element's score is what it received, less the share of its text
that stands in links. The best element is the article. On a page that marks
its article, siblings that score nearly as well, or read like running text,
belong to it too; on other pages, all text beside it that is not mostly links.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from boletim.llm.arrow import map_texts

# Elements whose content is never part of an article.
DROPPED = frozenset(
    "aside button canvas datalist dialog embed footer form head iframe input math menu nav noscript object option "
    "script select style svg template textarea".split()
)
# Those of them that can be wrapped around a whole article.
WRAPPERS = frozenset("aside dialog footer form menu nav".split())
# Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text stands on lines of its own.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag on the left ends an open element on the right.
ENDS = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]),
    "td": frozenset(["td", "th"]),
    "th": frozenset(["td", "th"]),
    "option": frozenset(["option"]),
}
# Elements inside which such an end is looked for, and no further.
SCOPES = frozenset("article body div dl main ol section table td th ul".split())
# Words in an element's class or id that say it is not article text.
FURNITURE = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|recommend\w*|related|replies|respond|"
    r"share|sharing|sidebar|side-bar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])"
)

# Quotation marks only mean something right after an equals sign; elsewhere in a
# tag they are ordinary characters. A tag cut off by the end of the page is no text.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)|[^>=]+)*+)(?:>|$)|[^<]+|<""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
# Elements whose content is text up to their own end tag.
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "iframe", "noscript")}

# A sibling joins a marked article at this share of the best score.
SIBLING_SHARE = 0.2
# A marked article with less than this share of the page's text is a teaser.
TEASER_SHARE = 0.1
# Points reach this many ancestors; the n-th gets 1/n of them.
LEVELS = 4


class Element:
    """An element with its children: elements and decoded strings."""

    __slots__ = ("chars", "children", "furniture", "holds", "links", "name", "parent", "points", "text")

    def __init__(self, name: str, parent: Element | None, furniture: bool = False):
        self.name, self.parent, self.furniture = name, parent, furniture
        self.children: list[Element | str] = []
        self.points = 0.0
        self.chars = self.links = self.text = 0
        self.holds = False


def _closed(node: Element, names: frozenset[str]) -> Element:
    """Where the tree goes on after open elements of ``names`` have ended."""
    at = node
    while at.parent is not None and at.name not in names:
        if at.name in SCOPES:
            return node
        at = at.parent
    return at.parent or node


def _is_furniture(attributes: str) -> bool:
    """Whether an element's attributes name furniture or hide it."""
    said = {}
    for name, double, single, bare in _ATTRIBUTE.findall(attributes):
        said.setdefault(name.lower(), double or single or bare)
    return (
        "hidden" in said
        or said.get("aria-hidden", "").lower() == "true"
        or bool(_INVISIBLE.search(said.get("style", "")))
        or bool(FURNITURE.search(" ".join(said.get(name, "") for name in ("class", "id", "role")).lower()))
    )


def parse(html: str) -> Element:
    """The tree of a page. Missing end tags are implied as browsers do for
    paragraphs, list items and table cells; an end tag that matches no open
    element is ignored."""
    root = node = Element("html", None)
    position, size = 0, len(html)
    while position < size:
        token = _TOKEN.match(html, position)
        position = token.end()
        name = token.group(2)
        if name is None:
            text = token.group()
            if text[0] != "<" or text == "<":
                node.children.append(unescape(text) if "&" in text else text)
            continue
        name = name.lower()
        if token.group(1):
            at = node
            while at is not None and at.name != name:
                at = at.parent
            if at is not None and at.parent is not None:
                node = at.parent
            continue
        if name in BLOCKS:
            # A block ends an open paragraph, with the inline elements in it.
            at = node
            while at.parent is not None and at.name != "p" and at.name not in BLOCKS:
                at = at.parent
            if at.name == "p":
                node = at.parent
        if name in ENDS:
            node = _closed(node, ENDS[name])
        attributes = token.group(3)
        child = Element(name, node, bool(attributes) and _is_furniture(attributes))
        node.children.append(child)
        if name in _RAW:
            end = _RAW[name].search(html, position)
            position = end.end() if end else size
        elif name not in VOID and not attributes.endswith("/"):
            node = child
    return root


def _find_holders(root: Element) -> None:
    """Marks the elements that hold the article, whatever they are called: all
    around the longest ``<main>`` and ``<article>``, and those with most of its
    text. On a page without them it is most of the page's text."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        for child in node.children:
            if isinstance(child, str):
                node.text += len(child.strip())
            elif child.name != "a" and (child.name not in DROPPED or child.name in WRAPPERS):
                stack.append(child)
    for node in reversed(order):
        if node.parent is not None:
            node.parent.text += node.text
    top = root
    for name in ("main", "article"):
        longest = max((n for n in order if n.name == name), key=lambda n: n.text, default=root)
        if longest is not root and longest.text > TEASER_SHARE * root.text:
            top = at = longest
            while at is not None:
                at.holds = True
                at = at.parent
    stack = [top]
    while stack:
        node = stack.pop()
        node.holds = True
        stack += [c for c in node.children if isinstance(c, Element) and 2 * c.text > top.text]


def _skipped(node: Element) -> bool:
    if node.holds:
        return False
    if node.name in DROPPED:
        return True
    if node.name == "header":  # an article's own header holds its title
        at = node.parent
        while at is not None and at.name not in ("article", "main"):
            at = at.parent
        return at is None
    return node.furniture and node.name not in ("html", "body", "article", "main")


def _blocks(top: Element) -> list[tuple[Element, str, int]]:
    """The text blocks below ``top`` in page order: the block element that
    holds the text directly, the text, and how much of it is in links."""
    out: list[tuple[Element, str, int]] = []
    words: list[str] = []
    linked = 0
    owner = top

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(words).split()):
            out.append((owner, text, min(linked, len(text))))
        words.clear()
        linked = 0

    stack: list[tuple[Element, int, bool, Element]] = [(top, 0, False, top)]
    while stack:
        node, index, in_link, outer = stack.pop()
        while index < len(node.children):
            child = node.children[index]
            index += 1
            if isinstance(child, str):
                words.append(child)
                linked += len(child) if in_link else 0
            elif child.name in ("br", "wbr"):
                words.append(" " if child.name == "br" else "")
            elif not _skipped(child):
                stack.append((node, index, in_link, outer))
                if child.name in BLOCKS:
                    close()
                    stack.append((child, 0, in_link, owner))
                    owner = child
                else:
                    stack.append((child, 0, in_link or child.name == "a", outer))
                break
        else:
            if node.name in BLOCKS:
                close()
                owner = outer
    close()
    return out


def _score(node: Element) -> float:
    return node.points * (1 - node.links / max(node.chars, 1))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by two line
    breaks, with character references decoded and white space collapsed.
    Empty when the page has no text outside its furniture; what holds most of
    a page's text is not furniture."""
    if not html:
        return ""
    root = parse(html)
    _find_holders(root)
    blocks = _blocks(root)
    if not blocks:
        return ""
    scored: dict[int, Element] = {}
    for owner, text, linked in blocks:
        own = 0.0 if owner.name in HEADINGS else 1 + text.count(",") + len(text) / 100
        at = owner
        if owner.name in ("p", "pre", "li", "td", "blockquote", *HEADINGS) and owner.parent is not None:
            owner.chars += len(text)
            owner.links += linked
            at = owner.parent
        level = 1
        while at is not None:
            at.chars += len(text)
            at.links += linked
            if level <= LEVELS:
                at.points += own * (1 - linked / len(text)) / level
                scored[id(at)] = at
            level += 1
            at = at.parent
    best = max(scored.values(), key=_score)
    at = best
    while at is not None and at.name not in ("article", "main"):
        at = at.parent
    marked, best = at is not None, at or best  # a page that marks its article itself is taken at its word
    kept, around = {id(best)}, set()
    if not marked:
        at = best
        while at.parent is not None:
            around.add(id(at.parent))
            kept |= {id(c) for c in at.parent.children if isinstance(c, Element) and c is not at and 2 * c.links < c.chars}
            at = at.parent
    elif best.parent is not None:
        for sibling in best.parent.children:
            if isinstance(sibling, Element) and id(sibling) in scored and _score(sibling) >= SIBLING_SHARE * _score(best):
                kept.add(id(sibling))
        # The title, and paragraphs that read like running text, beside it.
        kept |= {
            id(o)
            for o, t, linked in blocks
            if o.parent is best.parent and (o.name == "h1" or o.name == "p" and len(t) > 80 and linked < len(t) / 4)
        }

    def within(node: Element | None) -> bool:
        while node is not None:
            if id(node) in kept:
                return True
            node = node.parent
        return False

    return "\n\n".join(text for owner, text, linked in blocks if within(owner) or id(owner) in around and 2 * linked < len(text))


def extract(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns of every page with ``text`` (see :func:`main_text`)
    and ``n_chars``, its length in code points. Null and empty pages have an
    empty text; repeated rows get equal results."""

    def make():
        def work(sources: list[str | None]) -> list[pa.Array]:
            texts = [main_text(s) for s in sources]
            return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

        return work

    return map_texts(pages, html, keep, "text string, n_chars long", make)
