"""Parse HTML into an element tree with text and link counts, using the standard library parser."""

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Block-level elements: containers of other blocks, and text blocks.
CONTAINER_TAGS = _tag_set(
    """article aside body center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol section table tbody td tfoot thead tr ul"""
)
BLOCK_TAGS = CONTAINER_TAGS | _tag_set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary th"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _tag_set(
    "audio canvas iframe noscript object script select style svg template textarea title video"
)

# End tags may be omitted. Maps a start tag to (tags it implicitly closes, scope boundary tags).
# An element is not closed while a scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, (_tag_set("p"), _NON_TEXT_TAGS)),
    "a": (_tag_set("a"), _tag_set("table")),
    "li": (_tag_set("li"), _tag_set("menu ol ul")),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _tag_set("dl"))),
    **dict.fromkeys(("td", "th"), (_tag_set("td th"), _tag_set("table"))),
    "tr": (_tag_set("tr"), _tag_set("table")),
}


class Element:
    """An HTML element with its ``children`` (including text nodes) and subtree counts."""

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        self.elements: list[Element] = []
        self.is_link = tag == "a" and "href" in attributes
        self.in_link = self.is_link or bool(parent and parent.in_link)
        self.in_article = tag in ("article", "main") or bool(
            parent and parent.in_article
        )
        self.holds_main = tag == "main"
        self.holds_headline = tag == "h1"
        self.own_chars = self.chars = self.link_chars = self.tags = self.link_tags = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent

    def loose_text(self) -> "Element":
        """Return a synthetic element with the counts of this element's direct text nodes."""
        text = Element("", {}, self)
        text.chars, text.link_chars = self.own_chars, self.own_chars * self.in_link
        return text

    def finish(self) -> None:
        """Finalize this element's counts and add them to its parent's."""
        self.chars += self.own_chars
        self.link_chars += self.own_chars * self.in_link
        parent = self.parent
        if parent and self.tag not in _NON_TEXT_TAGS:
            parent.children.append(self)
            parent.elements.append(self)
            parent.chars += self.chars
            parent.link_chars += self.link_chars
            parent.tags += self.tags + 1
            parent.link_tags += self.link_tags + self.is_link
            parent.holds_main |= self.holds_main
            parent.holds_headline |= self.holds_headline


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("body", {}, None)]
        self._depths = defaultdict(list)

    def _innermost(self, tags: frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def end_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            del self._depths[element.tag][-1:]
            element.finish()

    def _follows_line_break(self) -> bool:
        recent = self.open[-1].children[-3:]
        non_blank = [
            child for child in recent if not isinstance(child, str) or child.strip()
        ]
        return bool(non_blank) and getattr(non_blank[-1], "tag", None) == "br"

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self.end_from(depth)
        if tag == "br":
            # Treat two consecutive <br> tags as a block separator, like <hr>.
            tag = "hr" if self._follows_line_break() else tag
            self.handle_data(" ")
        self._depths[tag].append(len(self.open))
        self.open.append(
            Element(tag, {name: value or "" for name, value in attrs}, self.open[-1])
        )
        if tag in _VOID_TAGS:
            self.end_from(len(self.open) - 1)

    def handle_endtag(self, tag):
        if self._depths[tag]:
            self.end_from(self._depths[tag][-1])

    def handle_data(self, data):
        self.open[-1].children.append(data)
        self.open[-1].own_chars += len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Skip ``<![...]>`` like a comment; some Python versions raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> Element:
    """Parse a page and return its body, without scripts, styles and other non-text elements."""
    builder = _TreeBuilder()
    body = builder.open[0]
    builder.feed(html)
    builder.close()
    builder.end_from(0)
    return body
