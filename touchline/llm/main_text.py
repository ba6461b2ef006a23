"""Extract a page's main text using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, scaled down by its share of links. Body text is a
sequence of dense elements, so the element with the highest sum of child densities contains the
article. The minimum density on its path to the body is the threshold that decides which siblings
along that path are included, and which link-heavy containers within the text are dropped.

Density separates text from menus, but not an article from a long notice or comment. Markup that
indicates such boilerplate therefore discounts an element's density sum and excludes it from the
output. It never excludes the selected subtree's root or any of its ancestors.
"""

import math
import re
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from touchline.llm.batches import map_text_slices
from touchline.llm.columns import sanitize_text, with_struct_fields
from touchline.llm.html_tree import BLOCK_TAGS, CONTAINER_TAGS, Element, parse

# Tags, ARIA roles, and class or id keywords that indicate boilerplate text.
_ASIDE_KINDS = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer header".split()
)
_ASIDE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner comment comments consent cookie
    cookies footer gdpr header masthead modal newsletter notice popup promo replies reply sidebar
    signup sponsor sponsored subscribe widget""".split()
)
# The same for UI controls, which density alone detects unless they have few links.
_CONTROL_KINDS = frozenset("button form menu nav navigation search".split())
_CONTROL_WORDS = frozenset(
    """breadcrumb breadcrumbs menu nav navbar navigation pagination related share sharing
    social""".split()
)
# Class or id keywords, and schema.org properties, that indicate live blog entries.
_ENTRY_WORDS = frozenset("live liveblog ticker timeline update updates".split())
_ENTRY_PROPERTIES = frozenset(("hasPart", "liveBlogUpdate"))
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Multiplier for density sums inside an element with a boilerplate score of 1.
_DISCOUNT = 1 / 50
# Elements with at least this boilerplate score are excluded from the surrounding text.
_SUSPECTED_BOILERPLATE_SCORE = 0.5
# Modifier classes such as "has-sidebar" or "comments-open" don't identify an element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:has|no|with|tag|category)[-_].+|.+[-_](?:open|closed|enabled|disabled)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def composite_density(element: Element, body: Element) -> float:
    """Return characters per tag, log-scaled by inverse link density. Zero divisors count as 1."""
    chars = element.chars
    link_chars = element.link_chars
    tags = max(element.tags, 1)
    if not chars:
        return 0.0
    link_weight = chars / max(chars - link_chars, 1) * link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * chars
    inv_link_ratio = chars / max(link_chars, 1) * tags / max(element.link_tags, 1)
    return (
        chars
        / tags
        * math.log(inv_link_ratio, math.log(link_weight + expected_link_chars + math.e))
    )


def _declared(
    element: Element, tags_or_roles: frozenset[str], keywords: frozenset[str]
) -> float:
    """Return 1 for a matching tag or role, else the highest keyword fraction in a class or id."""
    attributes, score = element.attributes, 0.0
    if not tags_or_roles.isdisjoint((element.tag, attributes.get("role"))):
        return 1.0
    for attribute in ("class", "id") if element.tag not in _HEADINGS else ():
        for name in attributes.get(attribute, "").split():
            matches = [
                word.lower() in keywords for word in _NAME_WORD.findall(name)
            ] or [False]
            # A section's id is often its title, so it only counts if the last word matches.
            is_title = (element.tag, attribute) == ("section", "id") and not matches[-1]
            if not is_title and not _DESCRIPTIVE_NAME.fullmatch(name):
                score = max(score, sum(matches) / len(matches))
    return score


def _entries(post: Element) -> Iterator[Element]:
    """Yield nested articles that are part of a post, such as live blog entries, but not comments.

    An article qualifies if it is marked up as an entry, or if the post has no text to comment on.
    """
    body = _walk(
        post, lambda el: el.tag not in ("article", "footer", "header", *_HEADINGS)
    )
    has_text = any(el.own_chars and not el.in_link for el in body)
    for parent in _walk(post, lambda el: el.tag != "article"):
        for article in (el for el in parent.elements if el.tag == "article"):
            candidates = {article, parent} - {post}
            has_hint = any(
                _declared(el, frozenset(), _ENTRY_WORDS) for el in candidates
            )
            if (
                has_hint
                or article.attributes.get("itemprop") in _ENTRY_PROPERTIES
                or not has_text
            ):
                yield article


def _boilerplate_score(element: Element, is_secondary_article: bool) -> float:
    """Return the confidence, from 0 to 1, that an element is boilerplate."""
    attributes = element.attributes
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return 1.0
    if _HIDDEN_STYLE.search(attributes.get("style", "")):
        return 1.0
    if element.holds_main or element.holds_headline and element.in_article:
        return 0.0
    if is_secondary_article:
        return 1.0
    # A site header is a direct child of the body or contains a menu. Any other header with a
    # headline belongs to a post.
    is_nested = bool(element.parent and element.parent.parent)
    is_post_header = is_nested and element.holds_headline and element.link_tags < 3
    exempt_names = {"header"} if element.in_article or is_post_header else set()
    return _declared(element, _ASIDE_KINDS - exempt_names, _ASIDE_WORDS - exempt_names)


def _walk(root: Element, should_visit: Callable[[Element], bool]) -> Iterator[Element]:
    """Yield the root and its descendants in document order, pruning where ``should_visit`` fails."""
    stack = [root]
    while stack:
        element = stack.pop()
        yield element
        stack.extend(filter(should_visit, reversed(element.elements)))


class Page:
    """A parsed page with per-element densities and density sums, ``main`` subtree and threshold."""

    def __init__(self, html: str):
        body = self.body = parse(html)
        elements = list(_walk(body, lambda _: True))
        articles = {el for el in elements if el.tag == "article"}
        posts = {el for el in articles if el.holds_headline}
        self._entries = {entry for post in posts for entry in _entries(post)} - posts
        secondary_articles = articles - posts - self._entries if posts else set()
        self.density = {el: composite_density(el, body) for el in elements}
        self.doubt = {
            el: _boilerplate_score(el, el in secondary_articles) for el in elements
        }
        weight, self.sum = {None: 1.0}, {None: 0.0}
        for el in elements:
            weight[el] = min(weight[el.parent], _DISCOUNT ** self.doubt[el])
            own_text_density = el.own_chars and composite_density(el.loose_text(), body)
            self.sum[el] = weight[el] * own_text_density
            self.sum[el.parent] += (
                weight[el]
                * self.density[el]
                * (self.doubt[el] < _SUSPECTED_BOILERPLATE_SCORE)
            )
        self.main = max(
            (el for el in elements if el.tag in CONTAINER_TAGS), key=self.sum.get
        )
        self._path = set(self.main.lineage())
        self._path_classes = {el.attributes.get("class") for el in self._path} - {
            None,
            "",
        }
        self.threshold = min(map(self.density.get, self._path))

    def _is_link_box(self, element: Element) -> bool:
        """Check whether a container off the main path is mostly links and below the threshold."""
        if element in self._path or element.tag not in CONTAINER_TAGS:
            return False
        if 3 * element.link_chars <= 2 * element.chars:
            return False
        return (
            element.link_chars == element.chars
            or self.density[element] < self.threshold
        )

    def _is_shown(self, element: Element) -> bool:
        if element in self._path:
            return True
        if element.attributes.get("class") in self._path_classes:
            return not self._is_link_box(element)
        control_score = _declared(element, _CONTROL_KINDS, _CONTROL_WORDS)
        is_control = (
            control_score == 1
            or control_score
            and 3 * element.link_chars > element.chars
        )
        return (
            not is_control
            and self.doubt[element] < _SUSPECTED_BOILERPLATE_SCORE
            and not self._is_link_box(element)
        )

    def _headline(self) -> Element | None:
        """Find the last ``h1`` up to the main subtree's end, else the first top-ranked heading."""
        headings = []
        last = list(_walk(self.main, self._is_shown))[-1]
        for element in _walk(self.body, self._is_shown):
            if element.tag in _HEADINGS and element.link_chars < element.chars:
                headings.append(element)
            if element is last:
                break
        titles = [heading for heading in headings if heading.tag == "h1"]
        return (
            titles[-1] if titles else min(headings, key=lambda el: el.tag, default=None)
        )

    def _continuing(
        self, child: Element, headline_path: set[Element]
    ) -> list[Element | str]:
        """Return ``child`` with the sibling elements and text nodes that continue its content.

        The range spans the first to the last sibling that meets the density threshold, extended to
        the next link-heavy container. Outside an article, nodes before the headline are dropped.
        """
        parent = child.parent
        nodes = parent.children
        if not parent.in_article:
            starts = (
                i
                for i, node in enumerate(nodes)
                if node is child or node in headline_path
            )
            nodes = nodes[next(starts) :] if parent in headline_path else nodes

        def is_link_heavy(node: Element | str) -> bool:
            return isinstance(node, Element) and self._is_link_box(node)

        def is_dense(node: Element | str) -> bool:
            if node is child or node in headline_path:
                return True
            return self.density.get(node, -1) >= self.threshold and self._is_shown(node)

        runs = [
            list(run)
            for link_heavy, run in groupby(nodes, is_link_heavy)
            if not link_heavy
        ]
        dense_idx = [i for i, run in enumerate(runs) if any(map(is_dense, run))]
        return [
            node
            for run in runs[dense_idx[0] : dense_idx[-1] + 1]
            for node in (*run, None)
        ]

    def _parts(self) -> list[Element | str | None]:
        """Return the main subtree and adjacent content in document order; None ends a block.

        The selection expands through the ancestors until it includes the headline and has reached
        other text. Inside an article, it always expands to the article boundary.
        """
        headline = self._headline()
        headline_path = set(headline.lineage()) if headline else set()
        before, after = [], []
        for child, parent in pairwise(self.main.lineage()):
            has_headline = not headline or child in headline_path
            is_complete = (
                has_headline and child.chars > self.main.chars and not parent.in_article
            )
            if (
                is_complete
                or child.tag in ("article", "main")
                and child not in self._entries
            ):
                before += [] if has_headline or headline.tag != "h1" else [headline]
                break
            nodes = self._continuing(child, headline_path)
            index = nodes.index(child)
            before += [*reversed(nodes[:index]), None]
            after += nodes[index + 1 :]
        return [*reversed(before), self.main, *after]

    def blocks(self) -> Iterator[str]:
        """Yield the text of the selected nodes, split at block boundaries."""
        stack = [None, *reversed(self._parts())]
        texts = []
        while stack:
            node = stack.pop()
            if node is None:
                yield " ".join("".join(texts).split())
                texts = []
            elif isinstance(node, str):
                texts.append(node)
            else:
                boundary = [None] * (node.tag in BLOCK_TAGS)
                stack += [
                    *boundary,
                    *reversed(node.children if self._is_shown(node) else ()),
                    *boundary,
                ]


def page_text(html: str) -> str:
    """Extract the main text of a single page; see ``extract_main_text``."""
    return "\n\n".join(filter(None, Page(html).blocks()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text extracted from ``html``, and ``n_chars``, without a shuffle.

    The text includes the subtree with the highest density sum, its headline, dense siblings along
    its path and all blocks between them. Link-heavy containers and elements marked up as
    boilerplate are dropped, as are other ``article`` elements when one contains the headline.
    Articles nested in that one are kept if they are marked up as entries, or if it has no other
    text. Unmarked boilerplate, such as an ad with a neutral class between two paragraphs, is kept.
    Character references are decoded, whitespace and single ``br`` tags within a block collapse to
    one space, and blocks are joined in document order by a blank line.

    Null, empty and menu-only pages produce an empty text. There is no limit on page length or
    depth, and unclosed or unmatched tags are tolerated. Ties on density sum go to the outer subtree,
    then the earlier one. Duplicate rows get the same result. Existing ``text`` and ``n_chars``
    columns are overwritten; others are kept, including nulls. Empty input returns an empty
    DataFrame.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array([page_text(html) for html in batch.to_pylist()], pa.string())

    text = map_text_slices(extract, sanitize_text("html"), "string")
    extracted = with_struct_fields(pages, struct(text.alias("text")))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
