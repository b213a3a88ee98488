"""Parse possibly malformed HTML into trees of block elements with text blocks as leaves."""

import copy
import re
from collections.abc import Iterable
from html import unescape

import numpy as np

# Markup cues. FURNITURE marks boilerplate; the last three are content landmarks, weakest first.
NO_CUE, FURNITURE, HEADER, NAMED_CONTENT, MAIN, ARTICLE = range(6)
# Tag kinds.
OTHER, PARAGRAPH, HEADLINE, HEADING, LIST, TABLE = range(6)

_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link
    mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
# Tags that separate text blocks without creating an element node.
_BREAK_TAGS = frozenset("area base body col embed head hr html param track".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_TAG_KINDS = {
    **dict.fromkeys("p pre blockquote".split(), PARAGRAPH),
    "h1": HEADLINE,
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("ul ol li dl dt dd".split(), LIST),
    **dict.fromkeys("table thead tbody tr td th".split(), TABLE),
}
_TAG_CUES = {
    **dict.fromkeys(
        "aside button dialog footer form menu nav select svg".split(), FURNITURE
    ),
    "header": HEADER,
    "main": MAIN,
    "article": ARTICLE,
}

# Keywords in class, id and role attributes that indicate boilerplate, headers and content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar trending widget""".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Prefixes of class names that describe an element's state or topic rather than its role.
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Character references outside the Unicode range that may exceed Python's int parsing digit limit.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{20,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _classify_attributes(attributes: str) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    names = [name for name in names if not name.startswith(_STATE_PREFIXES)]
    words = {word.lower() for name in names for word in _NAME_PART.findall(name)}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden or words & _BOILERPLATE_WORDS:
        return FURNITURE
    if words & _HEADER_WORDS:
        return HEADER
    return NAMED_CONTENT if words & _CONTENT_WORDS else NO_CUE


class Forest:
    """DOM trees of multiple pages, stored page by page as parallel arrays in preorder.

    Each page has a root with parent -1. ``ends`` holds the exclusive end index of each subtree.
    ``texts`` is empty for elements; a text block has decoded, whitespace-normalized text and
    inherits its parent element's kind.
    """

    def __init__(self, pages: Iterable[str]):
        self.texts: list[str] = []
        self._nodes: list[list[int]] = []
        self._cues: dict[str, int] = {"": NO_CUE}
        for html in pages:
            self._read(html)
        columns = np.array(self._nodes, np.intp).reshape(-1, 6).T
        self.parents, depths, self.kinds, self.cues, self.link_chars, self.ends = (
            columns
        )
        self.chars = np.array([len(text) for text in self.texts], np.intp)
        self.roots = np.flatnonzero(self.parents < 0)
        self.pages = np.cumsum(self.parents < 0) - 1
        by_depth = np.argsort(depths, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(depths))[:-1])

    def disguised(self, **overrides: np.ndarray) -> "Forest":
        """Return a shallow copy with ``cues``, ``kinds``, ``chars`` or ``link_chars`` replaced."""
        forest = copy.copy(self)
        vars(forest).update(overrides)
        return forest

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def is_within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in ``mask``."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def _read(self, html: str) -> None:
        nodes, texts = self._nodes, self.texts
        node_stack, tag_stack, open_counts = [], [], {}
        pending, link_chars, in_link = [], 0, False

        def add_node(tag: str, cue: int, text: str = "", n_link_chars: int = 0) -> int:
            parent = node_stack[-1] if node_stack else -1
            kind = _TAG_KINDS.get(tag, OTHER)
            nodes.append(
                [parent, len(node_stack), kind, cue, n_link_chars, len(nodes) + 1]
            )
            texts.append(text)
            return len(nodes) - 1

        def push(tag: str, cue: int) -> None:
            node_stack.append(add_node(tag, cue))
            tag_stack.append(tag)
            open_counts[tag] = open_counts.get(tag, 0) + 1

        def pop() -> str:
            nodes[node_stack.pop()][-1] = len(nodes)
            open_counts[tag_stack[-1]] -= 1
            return tag_stack.pop()

        def flush_block() -> None:
            nonlocal link_chars
            if text := " ".join("".join(pending).split()):
                add_node(tag_stack[-1], NO_CUE, text, min(link_chars, len(text)))
            pending.clear()
            link_chars = 0

        push("", NO_CUE)
        parts = iter([*_MARKUP.split(html), None, None, None, None])
        for text, _, is_end_tag, tag, attributes in zip(*[parts] * 5):
            if text and (pending or not text.isspace()):
                pending.append(
                    unescape(_OVERLONG_CHAR_REF.sub("&#0;", text))
                    if "&" in text
                    else text
                )
                link_chars += len(text) * in_link
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                pending.append(" ")
                continue
            if attributes not in self._cues:
                self._cues[attributes] = _classify_attributes(attributes)
            cue = self._cues[attributes]
            # Inline boilerplate becomes an element only between blocks, never inside running text.
            if tag in _INLINE_TAGS and not (
                tag_stack[-1] == tag
                if is_end_tag
                else cue == FURNITURE
                and tag in ("a", "ins", "small", "span")
                and not (pending or tag_stack[-1] in _TAG_KINDS)
            ):
                continue
            if pending:
                flush_block()
            if is_end_tag:
                while open_counts.get(tag) and pop() != tag:
                    pass
                in_link = in_link and tag in _TAG_KINDS and _TAG_KINDS[tag] != LIST
            elif tag not in _BREAK_TAGS:
                while tag_stack[-1] == "p" or tag_stack[-1] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    pop()
                if not (
                    attributes.endswith("/")
                    and (tag == "svg" or open_counts.get("svg"))
                ):
                    push(tag, cue if cue == FURNITURE else _TAG_CUES.get(tag, cue))
        flush_block()
        while node_stack:
            pop()
