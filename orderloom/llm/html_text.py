"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

Body text has many characters per tag and few of them in links. Each node gets a density score that
measures this, along with the sum of its children's densities. The node with the highest sum is
content. The minimum density on the path from that node to the body is the threshold that other
nodes must reach to count as content. A sibling title, which is never dense, is kept as well.

Density alone misclassifies long notices and comments as content, so nodes whose markup identifies
them as boilerplate are removed first. For the same reason, an ``article`` or ``main`` enclosing the
densest node bounds the content: everything outside it is excluded, and its title and shortest
paragraphs are kept. Within the content, the threshold removes containers that are mostly link text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import make_text_udf

# Matches a tag, comment or declaration. Each may run to the end of the page, to avoid rescanning.
_MARKUP_PATTERN = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    |<!--(?:-?>|.*?(?:--!?>|\Z))
    |<[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
# End tag patterns for elements whose content is raw text rather than markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# HTML elements that start a new block of text, and those that have no end tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": _HEADING_TAGS,
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

# Elements that are never rendered as page text.
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the content and do not mark boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null HTML, or HTML without content, yields an empty string.
    Malformed markup and arbitrarily deep nesting are supported. All rows, including duplicates, and
    all other columns are preserved. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_texts(documents: pa.Array) -> pa.Array:
        return pa.array(map(main_text, documents.to_pylist()), pa.string())

    text = make_text_udf(pages.sparkSession, extract_texts, "string")("html")
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    nodes = _PageParser().parse(html)
    _accumulate_subtree_counts(nodes)
    page_link_share = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    nodes = _remove_boilerplate(nodes)
    _accumulate_subtree_counts(nodes)
    for node in reversed(nodes):
        node.rate(page_link_share)
    threshold = _min_density_to_root(nodes[0].densest)
    content_nodes = set(_find_content_roots(nodes, threshold))
    for node in nodes:
        is_link_container = (
            node.tag in ("div", "section") and 2 * node.link_chars > node.chars
        )
        if node.parent in content_nodes and (
            node.density >= threshold or not is_link_container
        ):
            content_nodes.add(node)
    return "\n\n".join(
        node.text for node in nodes if node.text and node in content_nodes
    )


class _Node:
    """A block element, or an untagged leaf representing a run of text and its inline markup."""

    def __init__(self, tag: str, parent: "_Node | None", is_boilerplate: bool = False):
        self.tag = tag
        self.parent = parent
        self.furniture = is_boilerplate
        self.article = parent and parent.article or (self if tag == "article" else None)
        self.main = parent and parent.main or (self if tag == "main" else None)
        self.text = ""
        self.own_links = 0
        self.own_link_chars = 0
        self.chars = self.tags = self.links = self.link_chars = 0
        self.holds_main = self.holds_title = False
        self.density = self.density_sum = 0.0
        self.densest = None

    def rate(self, page_link_share: float) -> None:
        """Compute this node's density and update its parent. All children must be scored first."""
        if self.chars:
            num_tags = max(self.tags, 1)
            num_links = max(self.links, 1)
            link_chars = max(self.link_chars, 1)
            link_penalty = (
                self.chars * link_chars / max(self.chars - self.link_chars, 1)
            )
            log_base = math.log(link_penalty + page_link_share * self.chars + math.e)
            inverse_link_ratio = self.chars / link_chars * num_tags / num_links
            self.density = (
                self.chars / num_tags * math.log(inverse_link_ratio, log_base)
            )
        if self.densest is None or self.density_sum >= self.densest.density_sum:
            self.densest = self
        if parent := self.parent:
            # Skip a lone text leaf, so a paragraph's container is selected, not the paragraph.
            if self.tag or parent.chars > self.chars:
                parent.density_sum += self.density
            if (
                parent.densest is None
                or self.densest.density_sum >= parent.densest.density_sum
            ):
                parent.densest = self.densest


def _accumulate_subtree_counts(nodes: list[_Node]) -> None:
    """Aggregate counts over each node's subtree. Parents must precede children in ``nodes``."""
    for node in nodes:
        node.chars, node.link_chars = len(node.text), node.own_link_chars
        node.tags = node.links = node.own_links
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        parent.tags += node.tags + bool(node.tag)
        parent.holds_main |= node.holds_main or node.tag == "main"
        parent.holds_title |= node.holds_title or node.tag == "h1"


def _remove_boilerplate(nodes: list[_Node]) -> list[_Node]:
    """Drop link lists and boilerplate nodes, unless they wrap the page content, as a form may."""
    body = nodes[0]
    retained_nodes = {body: None}
    for node in nodes[1:]:
        non_link_chars = node.chars - node.link_chars
        wraps_page = node.holds_main or (
            node.holds_title
            and node.tag != "header"
            and 2 * non_link_chars > body.chars - body.link_chars
        )
        is_menu = (
            node.tag not in ("", "p")
            and node.links > 1
            and non_link_chars < 0.25 * node.chars
        )
        if node.parent in retained_nodes and (
            wraps_page or not (node.furniture or is_menu)
        ):
            retained_nodes[node] = None
    return list(retained_nodes)


def _min_density_to_root(node: _Node) -> float:
    min_density = node.density
    while node := node.parent:
        min_density = min(min_density, node.density)
    return min_density


def _find_content_roots(nodes: list[_Node], threshold: float) -> Iterator[_Node]:
    densest_node = nodes[0].densest
    if semantic_root := densest_node.article or densest_node.main:
        yield semantic_root
        return
    dense_nodes = {None}
    for node in nodes:
        if node.parent in dense_nodes and node.density >= threshold:
            dense_nodes.add(node)
            yield node.densest
        elif node.tag == "h1" and node.parent is densest_node.parent:
            yield node


class _PageParser:
    """Parses a page's block structure into a list of nodes in document order under one body."""

    def __init__(self):
        self.nodes = [_Node("body", None)]
        # Stack of open elements, each as (tag, block node, is_hidden, in_link).
        self.open = [("", self.nodes[0], False, False)]
        self.open_tags = Counter()
        self.pieces = []
        self.link_pieces = []
        self.links = 0

    def parse(self, html: str) -> list[_Node]:
        html = _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html)
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            tag = (markup["tag"] or "").lower()
            position = markup.end()
            if markup["slash"]:
                self._close(tag)
            elif tag:
                self._start(tag, markup["attributes"])
                if tag in _HIDDEN_TAGS and markup["attributes"].endswith("/"):
                    self._close(tag)
                elif tag in _RAW_TEXT_END_PATTERNS:
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    )
        self._add_text(html[position:])
        self._end_text()
        return self.nodes

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            while (
                block_tag := self.open[-1][1].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, node, is_hidden, in_link = self.open[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_link = tag == "a" and "href" in attributes
        # In a code block, a class such as "comment" is only used for syntax highlighting.
        in_code = tag not in _BLOCK_TAGS and (
            self.open_tags["pre"] or self.open_tags["code"]
        )
        is_boilerplate = not in_code and _is_boilerplate(
            tag, attributes, node.article is not None
        )
        if tag in _BLOCK_TAGS:
            node = _Node(tag, node, is_boilerplate)
            self.nodes.append(node)
        is_hidden = (
            is_hidden
            or _is_hidden(tag, attributes)
            or is_boilerplate
            and tag not in _BLOCK_TAGS
        )
        self.links += is_link and not is_hidden
        self.open.append((tag, node, is_hidden, in_link or is_link))
        self.open_tags[tag] += 1

    def _add_text(self, raw_text: str) -> None:
        _, _, is_hidden, in_link = self.open[-1]
        if raw_text and not is_hidden:
            self.pieces.append(unescape(raw_text))
            if in_link:
                self.link_pieces.append(self.pieces[-1])

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if (closed_tag := self.open[-1][0]) in _BLOCK_TAGS:
                self._end_text()
            self.open.pop()
            self.open_tags[closed_tag] -= 1

    def _end_text(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            leaf = _Node("", self.open[-1][1])
            leaf.text, leaf.own_links = text, self.links
            leaf.own_link_chars = min(
                len(" ".join(" ".join(self.link_pieces).split())), len(text)
            )
            self.nodes.append(leaf)
        self.pieces, self.link_pieces, self.links = [], [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    hidden_style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return (
        tag in _HIDDEN_TAGS or "hidden" in attributes or hidden_style_match is not None
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    # A heading's id is generated from its text, so it does not indicate boilerplate.
    attribute_names = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    attribute_text = " ".join(attributes.get(name, "") for name in attribute_names)
    tokens = _NAME_TOKEN_PATTERN.findall(
        _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
    )
    markers = _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, tokens)
    ) | _BOILERPLATE_TAGS & {tag}
    if tag in ("th", "thead", "tr"):
        markers -= {"header"}
    # An article's own header contains its title, and a nested article is a user comment.
    return bool(markers - {"header"} or tag == "article" if in_article else markers)
