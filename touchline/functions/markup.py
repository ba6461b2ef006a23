"""Extract HTML elements and their text at any nesting depth using built-in Spark functions.

Call ``normalize_html`` once per page to pair its start and end tags. ``elements`` then extracts
*fragments*, which can be searched in turn. A fragment is an element's markup without the leading
``<``, so that searching it matches only its descendants.
"""

import re
from dataclasses import dataclass
from html.entities import html5
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    conv,
    decode,
    expr,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from touchline.functions.expressions import bind, collection_literal
from touchline.functions.text import first_capture, trimmed

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""=\s*(?:"[^"]*"|'[^']*')?"""
_TAG_REST = rf"(?:[^>=]+|{_ATTRIBUTE_VALUE})*+>"
_NON_CONTENT_PATTERN = (
    r"<(?is:!--.*?(?:-->|\z)|(script|style)[\s>](?:[^<]+|<(?!/\1))*+[^>]*>?)"
)
_ENTITY = r"\A(?:#[0-9]{1,8}|#[xX]\p{XDigit}{1,7}|\p{Alnum}+);?"
# Spark map lookups are linear scans, so sort the entities for ASCII and Latin letters first.
_NAMED_ENTITIES = dict(sorted(html5.items(), key=lambda entity: entity[1]))
# Reserved HTML characters. They stay escaped until tags have been stripped.
_ESCAPES = {"<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;", "&": "&amp;"}

# Capture the name and remainder of any tag, except void elements, which can't have content.
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_PAIRED_TAG = rf"<(?!(?i:{_VOID_TAGS}){_NAME_END})(/?[A-Za-z][^\s/>]*+)({_TAG_REST})"
# A page is split into tokens on "&;", and "&:" ends each token's tag name. Neither delimiter can
# occur once entities are decoded, because every ampersand then starts one of the escapes.
_INNERMOST_PAIR = r"&;([^/&][^&]*+)&:([^&]*+(?:&(?!;)[^&]*+)*+)&;/\1&:"
# Most elements are shallow and well formed, and a regex pairs them faster than the stack-based
# parser. The regex handles this many innermost levels; the parser pairs the rest, at any depth.
_PATTERN_PASSES = 4
_NUMBER_TAG_LAMBDA = f"""(piece, place) -> named_struct(
    'is_end', startswith(piece, '/'),
    'end_tag', if(startswith(piece, '/'), '<', '</e' || place || '></')
        || translate(substring_index(piece, '&:', 1), '{ascii_uppercase}', '{ascii_lowercase}')
        || '>',
    'markup', '<' || replace(piece, '&:', if(startswith(piece, '/'), '', ' e' || place)))"""
# `unclosed` is a stack of pending end tags, innermost first. An end tag closes its element and
# any open descendants. An unmatched end tag closes nothing.
_TAG_STACK_LAMBDA = """(walk, tag) -> CASE
    WHEN NOT tag.is_end THEN named_struct(
        'unclosed', tag.end_tag || walk.unclosed, 'page', walk.page || tag.markup)
    WHEN contains(walk.unclosed, tag.end_tag) THEN named_struct(
        'unclosed', substr(walk.unclosed, instr(walk.unclosed, tag.end_tag) + length(tag.end_tag)),
        'page', walk.page || substring_index(walk.unclosed, tag.end_tag, 1) || tag.markup)
    ELSE named_struct('unclosed', walk.unclosed, 'page', walk.page || tag.markup)
    END"""
# Appending to a string copies it, so a page is assembled in chunks of this many tags.
_TAGS_PER_RUN = 64


def _any_of(words: tuple[str, ...]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"


def _attribute_prefix_pattern(attribute_name: str) -> str:
    other_attributes = (
        rf"(?:(?!\s(?i:{attribute_name})\s*=)(?:\s|[^>=\s]+|{_ATTRIBUTE_VALUE}))*+"
    )
    return rf"{other_attributes}\s(?i:{attribute_name})\s*=\s*"


def _attribute_contains_pattern(attribute_name: str, words: tuple[str, ...]) -> str:
    value_prefix = r"""(?:"(?:[^"]*\s)?|'(?:[^']*\s)?)?"""
    return rf"""{_attribute_prefix_pattern(attribute_name)}{value_prefix}{_any_of(words)}[\s"'>]"""


@dataclass(frozen=True)
class Selector:
    """Criteria for matching elements by tag and, optionally, by class or ``data-testid``."""

    tags: tuple[str, ...]
    classes: tuple[str, ...] = ()
    one_of_classes: tuple[str, ...] = ()
    none_of_classes: tuple[str, ...] = ()
    one_of_test_ids: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """Regex that captures a matching element, up to its numbered end tag, as group 1."""
        lookaheads = [
            f"(?={_attribute_contains_pattern('class', (name,))})"
            for name in self.classes
        ]
        if self.one_of_classes:
            lookaheads.append(
                f"(?={_attribute_contains_pattern('class', self.one_of_classes)})"
            )
        if self.none_of_classes:
            lookaheads.append(
                f"(?!{_attribute_contains_pattern('class', self.none_of_classes)})"
            )
        if self.one_of_test_ids:
            lookaheads.append(
                f"(?={_attribute_contains_pattern('data-testid', self.one_of_test_ids)})"
            )
        start_tag = (
            rf"(?i:{'|'.join(self.tags)}) (e\d++){''.join(lookaheads)}{_TAG_REST}"
        )
        return rf"<(?=({start_tag}(?:[^<]+|<(?!/\2>))*+))"


def _decode_numeric_entity(entity: Column) -> Column:
    code_point = coalesce(
        conv(first_capture(entity, r"#[xX](\w+)"), 16, 10),
        first_capture(entity, r"#(\d+)"),
    ).cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    code_point = when(is_valid, code_point).when(code_point.isNotNull(), 0xFFFD)
    return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")


def _decode_after_ampersand(segment: Column) -> Column:
    entity = regexp_extract(segment, _ENTITY, 0)
    named_character = try_element_at(
        collection_literal(_NAMED_ENTITIES, "map<string, string>"), entity
    )
    escapes = collection_literal(_ESCAPES, "map<string, string>")
    decoded = bind(
        coalesce(_decode_numeric_entity(entity), named_character),
        lambda character: coalesce(try_element_at(escapes, character), character),
    )
    return coalesce(
        concat(decoded, regexp_replace(segment, _ENTITY, "")),
        concat(lit("&amp;"), segment),
    )


def _pair_tags(page: Column) -> Column:
    """Pair tags by number: ``<p>a<b>c</p>`` becomes ``<p e1>a<b e2>c</e2></b></e1></p>``.

    An element never shares its number with any of its descendants.
    """

    def make_state(unclosed: Column, output: Column) -> Column:
        return struct(unclosed.alias("unclosed"), output.alias("page"))

    def process_tags(tags: Column) -> Column:
        def process_chunk(acc: Column, chunk_start: Column) -> Column:
            chunk = F.slice(tags, chunk_start, _TAGS_PER_RUN)
            initial_state = make_state(acc["unclosed"], lit(""))
            chunk_state = call_function(
                "aggregate", chunk, initial_state, expr(_TAG_STACK_LAMBDA)
            )
            return bind(
                chunk_state,
                lambda state: make_state(
                    state["unclosed"], concat(acc["page"], state["page"])
                ),
            )

        chunk_starts = sequence(lit(1), array_size(tags), lit(_TAGS_PER_RUN))
        return aggregate(chunk_starts, make_state(lit(""), lit("")), process_chunk)[
            "page"
        ]

    delimited = regexp_replace(page, _PAIRED_TAG, "&;$1&:$2")
    for level in range(_PATTERN_PASSES):
        delimited = regexp_replace(
            delimited, _INNERMOST_PAIR, f"<$1 e0{level}$2</e0{level}></$1"
        )
    tokens = split(concat(lit("page&:>"), delimited), "&;")
    return bind(
        call_function("transform", tokens, expr(_NUMBER_TAG_LAMBDA)), process_tags
    )


def normalize_html(html: Column | str) -> Column:
    """Strip comments, scripts and styles from a page, decode its entities and pair its tags."""
    segments = split(regexp_replace(html, _NON_CONTENT_PATTERN, ""), "&")
    decoded = transform(
        segments,
        lambda segment, index: when(
            index > 0, _decode_after_ampersand(segment)
        ).otherwise(segment),
    )
    return _pair_tags(array_join(decoded, ""))


def elements(fragment: Column, selector: Selector) -> Column:
    """Return all elements in a page or fragment that match the selector, in document order."""
    return regexp_extract_all(fragment, lit(selector.pattern), 1)


def find_element(fragment: Column, *path: Selector) -> Column:
    """Descend into the first match of each selector in ``path``; return null if any has none."""
    for selector in path:
        first_match = regexp_extract(fragment, selector.pattern, 1)
        fragment = bind(first_match, lambda x: when(x != "", x))
    return fragment


def _unescape(escaped: Column) -> Column:
    for character, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(escape), lit(character))
    return escaped


def text(fragment: Column) -> Column:
    """Return the trimmed text content of an element and its descendants."""
    return trimmed(
        _unescape(regexp_replace(fragment, rf"(?:\A|<[/!?]?)[A-Za-z]{_TAG_REST}", ""))
    )


def attribute(fragment: Column, name: str) -> Column:
    """Return the value of an attribute on the element itself, or null if it is absent."""
    value_pattern = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return _unescape(
        first_capture(fragment, rf"\A{_attribute_prefix_pattern(name)}{value_pattern}")
    )


def has_tag(fragment: Column, tag: str) -> Column:
    return fragment.rlike(rf"\A(?i:{tag}){_NAME_END}")


def has_class(fragment: Column, name: str) -> Column:
    return fragment.rlike(rf"\A{_attribute_contains_pattern('class', (name,))}")
