"""Parse HTML into a tree of block elements and text nodes, and extract per-node features."""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is never rendered as page text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Inline elements, which do not start a new text node.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>, <head> and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
ROOT, TEXT = "#page", "#text"
PAGE_TAGS = (ROOT, "html", "body")

_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references this long are not valid code points and can exceed Python's int() limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")
_STEM_CHARS = 5
_SENTENCE_ENDS = tuple(".!?…。\"”'")


@dataclass(slots=True)
class Node:
    """An element or text node. Counts include all descendants."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    titles: int = 0


class _TreeBuilder(HTMLParser):
    """Collects nodes in document order, parents first, tolerating missing or unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(ROOT, -1)]
        self._open, self._open_tags = [0], Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False
        self._unshown, self._unshown_depth = None, 0

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self._open[-1], [], text, len(text), link_chars)
            )
        self._run, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def _open_block(self, tag: str, attributes: list, is_hidden: bool) -> None:
        tags_to_close = {"p", "head", *HEADING_TAGS, *IMPLIED_END_TAGS.get(tag, ())}
        while self.nodes[self._open[-1]].tag in tags_to_close:
            self._close_innermost()
        attr_text = " ".join(
            value or "" for name, value in attributes if name in _NAMING_ATTRIBUTES
        )
        names = [part.lower() for part in _NAME_PART_PATTERN.findall(attr_text)] + [
            "hidden"
        ] * is_hidden
        self.nodes.append(Node(tag, self._open[-1], names, titles=int(tag == "h1")))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_hidden = any(
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
            for name, value in attrs
        )
        if self._unshown and tag != "body":
            self._unshown_depth += tag == self._unshown
        elif tag in NON_TEXT_TAGS or is_hidden and tag in INLINE_TAGS - VOID_TAGS:
            self._unshown, self._unshown_depth = tag, 1
        elif tag == "br":
            self._run.append(" ")
        elif tag in INLINE_TAGS:
            self._in_link = (
                self._in_link or tag == "a" and any(name == "href" for name, _ in attrs)
            )
        else:
            self._unshown = None
            self._end_run()
            if tag not in VOID_TAGS:
                self._open_block(tag, attrs, is_hidden)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            self._unshown_depth -= tag == self._unshown
            self._unshown = self._unshown if self._unshown_depth else None
        elif tag == "a":
            self._in_link = False
        elif tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self._end_run()
            self._in_link = False
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._run.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Flush pending text, discarding any unterminated tag or comment in a truncated page."""
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_run()


def parse_page(html: str) -> list[Node]:
    """Return the root and every node that contains text, in document order."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()

    for node in reversed(builder.nodes[1:]):
        parent = builder.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.titles += node.titles
    nodes, index_map = [], {-1: -1}
    for index, node in enumerate(builder.nodes):
        if node.chars or not index:
            node.parent, index_map[index] = index_map[node.parent], len(nodes)
            nodes.append(node)
    return nodes


def _ratio_bucket(count: int, total: int) -> int:
    """Bucket ``count / total``: 0 for 0%, 6 for 100%, and 1 to 5 for the 20% bins in between."""
    return 6 if count == total > 0 else math.ceil(5 * count / max(total, 1))


def node_features(node: Node, page: list[Node]) -> list[str]:
    """Return the model's structural features for a node. The words in its text are not used."""
    if node.tag in PAGE_TAGS:
        return ["page"]
    root, parent = page[0], page[node.parent]
    kind = (
        node.tag
        if node.tag in (TEXT, "p")
        else "heading" if node.tag in HEADING_TAGS else "box"
    )
    non_link_chars = node.chars - node.link_chars
    features = [
        kind,
        f"tag {node.tag}",
        f"{node.tag} in {parent.tag}",
        f"{kind} length {min(node.chars.bit_length(), 11)}",
        f"{kind} links {_ratio_bucket(node.link_chars, node.chars)}",
    ]
    if node.tag == TEXT:
        return [
            *features,
            f"sentence {node.text.endswith(_SENTENCE_ENDS)} in {parent.tag}",
        ]
    if kind == "box":
        features.append(
            f"share {_ratio_bucket(non_link_chars, root.chars - root.link_chars)}"
        )
        features.append(f"title {node.titles > 0} of {min(root.titles, 2)}")
    return features + sorted({f"name {name[:_STEM_CHARS]}" for name in node.names})
