"""Parse web pages into block-level trees and compute per-node features for main-content extraction."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that identify main content and boilerplate.
MAIN_TAGS = frozenset({"article", "main"})
MAIN_WORDS = frozenset("article articlebody entry post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)

_WORD = re.compile(r"[a-z]+")
# Modifier classes such as `has-sidebar` or `tag-social` describe related content, not the element's own role.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class MarkupHint(IntEnum):
    """Markup-based classification of an element or its subtree (zone). `FURNITURE` is boilerplate; `UNSEEN`, hidden."""

    NONE = 0
    MAIN = 1
    FURNITURE = 2
    UNSEEN = 3


def get_markup_hint(
    tag: str, attributes: dict[str, str | None], zone: MarkupHint
) -> MarkupHint:
    """Classify an element that starts inside `zone`. An article's header holds its title, so it is not boilerplate."""
    if (
        tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        return MarkupHint.UNSEEN
    if tag in ("html", "body"):
        return MarkupHint.NONE
    attr_text = (
        " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        if attributes
        else ""
    )
    words = set(_WORD.findall(_MODIFIER.sub("", attr_text.lower())))
    boilerplate_markers = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    if boilerplate_markers - ({"header"} if zone == MarkupHint.MAIN else set()):
        return MarkupHint.FURNITURE
    is_main = (
        tag in MAIN_TAGS
        or attributes.get("role") == "main"
        or tag in BLOCK_TAGS
        and words & MAIN_WORDS
    )
    return MarkupHint.MAIN if is_main else MarkupHint.NONE


class _Node(NamedTuple):
    parent: int
    depth: int
    page: int
    block: int
    zone: MarkupHint
    prose: bool


class _TreeBuilder(HTMLParser):
    """Parser that appends one page's nodes: the root, block elements, inline elements with a markup hint, and text."""

    def __init__(
        self,
        nodes: list[_Node],
        texts: dict[int, list[str]],
        linked_chars: Counter[int],
        page: int,
    ):
        super().__init__()
        self._nodes = nodes
        self._texts = texts
        self._linked_chars = linked_chars
        self._page = page
        self._open: list[tuple[str, int, MarkupHint]] = [
            ("", len(nodes), MarkupHint.NONE)
        ]
        self._open_tags: Counter[str] = Counter()
        self._block, self._run = 0, None
        nodes.append(_Node(-1, 0, page, 0, MarkupHint.NONE, False))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self._open[-1][2] != MarkupHint.UNSEEN:
            self._end_implied(tag)
            self._block, self._run = self._block + 1, None
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        _, node, zone = self._open[-1]
        hint = get_markup_hint(tag, dict(attrs), zone)
        # Some pages are entirely wrapped in a form or a layout class, so `main` overrides the inherited zone.
        zone = hint if tag == "main" and zone != MarkupHint.UNSEEN else max(zone, hint)
        if zone != MarkupHint.UNSEEN and (hint or tag in BLOCK_TAGS):
            node, self._run = self._add(zone, tag in PROSE_TAGS), None
        self._open.append((tag, node, zone))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag, node, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if node != self._open[-1][1]:
                self._block, self._run = self._block + (closed_tag in BLOCK_TAGS), None
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        _, node, zone = self._open[-1]
        if zone == MarkupHint.UNSEEN or self._run is None and data.isspace():
            return
        if self._run is None:
            self._run = self._add(zone, self._nodes[node].prose)
        self._texts.setdefault(self._run, []).append(data)
        if self._open_tags["a"]:
            self._linked_chars[self._run] += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def _add(self, zone: MarkupHint, is_prose: bool) -> int:
        parent = self._open[-1][1]
        self._nodes.append(
            _Node(
                parent,
                self._nodes[parent].depth + 1,
                self._page,
                self._block,
                zone,
                is_prose,
            )
        )
        return len(self._nodes) - 1

    def _end_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1][0])


class Forest:
    """Parse trees for a batch of pages, stored as per-node arrays in page order. Only leaves contain text."""

    def __init__(self, pages: Iterable[str]):
        nodes = []
        text_parts = {}
        linked_chars = Counter()
        self.n_pages = 0
        for html in pages:
            builder = _TreeBuilder(nodes, text_parts, linked_chars, self.n_pages)
            builder.feed(html)
            builder.close()
            self.n_pages += 1
        columns = np.array(nodes, np.int64).reshape(-1, len(_Node._fields)).T
        self.parent, self.depth, self.page, self.block, self.zone, self.prose = columns
        self.texts = {node: "".join(parts) for node, parts in text_parts.items()}
        self.chars, self._linked = np.zeros((2, len(nodes)))
        self._linked[list(linked_chars)] = list(linked_chars.values())
        self.chars[list(self.texts)] = [
            len(text.strip()) for text in self.texts.values()
        ]
        self.is_text = self.chars > 0
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels: list[np.ndarray] = np.split(
            by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1
        )[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def features(
        self, masked_hints: tuple[MarkupHint, ...] = ()
    ) -> dict[str, np.ndarray]:
        """Compute per-node features in [0, 1], treating the zones in `masked_hints` as unmarked."""
        zone = np.where(np.isin(self.zone, masked_hints), MarkupHint.NONE, self.zone)
        n_chars = self.subtree_sums(self.chars)
        n_text_nodes = self.subtree_sums(self.is_text)
        page_has_main = (
            np.bincount(
                self.page, self.chars * (zone == MarkupHint.MAIN), self.n_pages
            )[self.page]
            > 0
        )
        return {
            "element": ~self.is_text,
            "text": self.is_text,
            "prose_tag": self.prose,
            "run_length": np.minimum(
                np.log1p(n_chars / np.maximum(n_text_nodes, 1)) / 6, 1
            ),
            "link_share": self.subtree_sums(self._linked) / np.maximum(n_chars, 1),
            "page_share": n_chars / np.maximum(n_chars[self.parent < 0][self.page], 1),
            "in_main": zone == MarkupHint.MAIN,
            "beside_main": (zone == MarkupHint.NONE) & page_has_main,
            "in_furniture": zone == MarkupHint.FURNITURE,
        }

    def blocks(self, mask: np.ndarray) -> Iterator[tuple[int, list[int], str]]:
        """Yield `(page, nodes, text)` per block from the text nodes selected by `mask`, with whitespace collapsed."""
        nodes_by_block: dict[tuple[int, int], list[int]] = {}
        selected = np.flatnonzero(mask & self.is_text)
        for node, page, block in zip(
            selected.tolist(),
            self.page[selected].tolist(),
            self.block[selected].tolist(),
        ):
            nodes_by_block.setdefault((page, block), []).append(node)
        for (page, _), nodes in nodes_by_block.items():
            yield page, nodes, " ".join(" ".join(map(self.texts.get, nodes)).split())

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return the text selected by `mask` for each page, one block per line."""
        lines: list[list[str]] = [[] for _ in range(self.n_pages)]
        for page, _, text in self.blocks(mask):
            lines[page].append(text)
        return ["\n".join(page) for page in lines]
