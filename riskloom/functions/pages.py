"""Extract links and article fields from HTML pages.

Links are extracted with built-in functions. Finding the end of a nested element requires depth
tracking, which the built-ins lack, so article pages are parsed in a Python Arrow UDF.
"""

import html
import html.entities
import re
import sys
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.functions.markup import MARKUP, decode_entities
from riskloom.functions.text import WHITE_SPACE

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each output field to the meta property it is read from.
META_PROPERTIES = {
    "meta_title": "og:title",
    "meta_description": "og:description",
    "meta_image": "og:image",
    "meta_published": "article:published_time",
    "meta_updated": "og:updated_time",
}

# Elements inside an article's body that hold advertising, navigation or captions.
BOILERPLATE_TAGS = ("aside", "nav", "figure")

# Paragraphs of at most this many characters are treated as credits or buttons and dropped.
SHORT_PARAGRAPH_LENGTH = 30

_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In a complete ``a`` tag, skip other attributes and capture the ``href`` value with its quotes.
_ATTRIBUTE_VALUE = r"""'[^']*'|"[^"]*"|[^\s>]*"""
_FIRST_HREF = (
    rf"(?i)^<a(?:[\s/=]*+(?!href[\s/=>])[^\s/=]++(?:\s*=\s*(?:{_ATTRIBUTE_VALUE}))?+)*+"
    rf"[\s/=]*+href\s*=\s*({_ATTRIBUTE_VALUE})"
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|\w+[;=]?)", re.ASCII)


class _Tag(NamedTuple):
    """A tag (``p``, ``/p``, or unnamed for a comment or script) and the text that follows it."""

    name: str
    attributes: str
    text: str


def extract_anchor_tags(page: Column) -> Column:
    """Return an array of ``a`` tags in document order, ignoring comments, scripts and styles."""
    tags = regexp_extract_all(coalesce(page, lit("")), lit(MARKUP.pattern), 0)
    return F.filter(tags, lambda tag: tag.rlike(r"^<[aA][\s/]"))


def extract_hrefs(anchors: Column) -> Column:
    """Return the entity-decoded ``href`` values of the tags from ``extract_anchor_tags``."""

    def extract_href(tag: Column) -> Column:
        value = regexp_extract(tag, _FIRST_HREF, 1)
        return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")

    return decode_entities(anchors, extract_href, _decode_attribute)


def extract_article_parts(page: Column, body_class: str) -> Column:
    """Parse an article page into a struct, leaving missing fields empty.

    The struct contains ``heading`` (the first ``h1``), ``paragraphs`` (from the first ``div`` whose
    class contains ``body_class``), ``time_value`` and ``time_text`` (from the first ``time``), and
    the fields of ``META_PROPERTIES``.
    """
    string_fields = ("heading", "time_value", "time_text", *META_PROPERTIES)
    schema_ddl = ", ".join(
        [*(f"{name} string" for name in string_fields), "paragraphs array<string>"]
    )
    result_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def parse_pages(batch: pa.Array) -> pa.Array:
        parts = [
            _parse_article_parts(_parse_tags(page_html.as_py() or ""), body_class)
            for page_html in batch
        ]
        return pa.array(parts, arrow_type)

    return parse_pages(page)


def _parse_article_parts(tags: list[_Tag], body_class: str) -> dict:
    meta_tags = {
        _get_attribute(tag, "property"): tag
        for tag in reversed(tags)
        if tag.name == "meta"
    }
    time_element = _find_first_element(tags, "time")
    return {
        "heading": " ".join(_extract_texts(_find_first_element(tags, "h1"))),
        "paragraphs": _extract_paragraphs(_find_first_element(tags, "div", body_class)),
        "time_value": (
            _get_attribute(time_element[0], "datetime") if time_element else ""
        ),
        "time_text": " ".join(_extract_texts(time_element)),
        **{
            field: (
                _get_attribute(meta_tags[name], "content") if name in meta_tags else ""
            )
            for field, name in META_PROPERTIES.items()
        },
    }


def _parse_tags(page_html: str) -> list[_Tag]:
    tokens, tags = MARKUP.split(page_html), []
    for slash, name, attributes, text in zip(
        *(tokens[group::5] for group in (2, 3, 4, 5))
    ):
        if name is None:
            tags.append(_Tag("", "", text))
        elif attributes.endswith("/") and not slash:
            tags += _Tag(name.lower(), attributes, ""), _Tag(
                f"/{name.lower()}", "", text
            )
        else:
            tags.append(_Tag(slash + name.lower(), attributes, text))
    return tags


def _get_attribute(tag: _Tag, attribute_name: str) -> str:
    for name, *values in _ATTRIBUTE.findall(tag.attributes):
        if name.lower() == attribute_name:
            return _decode_attribute("".join(values))
    return ""


def _decode_attribute(value: str) -> str:
    return _ATTRIBUTE_ENTITY.sub(_decode_whole_entity, value)


def _decode_whole_entity(match: re.Match) -> str:
    """Decode only complete entities, so a parameter like ``&region=4`` is not read as ``&reg``."""
    is_entity = match[1].startswith("#") or match[1] in html.entities.html5
    return html.unescape(match[0]) if is_entity else match[0]


def _find_first_element(
    tags: list[_Tag], name: str, class_substring: str = ""
) -> list[_Tag]:
    """Return the first matching element's tags, excluding its closing tag, or an empty list."""
    for start, tag in enumerate(tags):
        if tag.name == name and class_substring in _get_attribute(tag, "class"):
            return tags[start : _find_element_end(tags, start)]
    return []


def _find_element_end(tags: list[_Tag], start: int) -> int:
    depth_deltas = {tags[start].name: 1, f"/{tags[start].name}": -1}
    depth = 0
    for index in range(start, len(tags)):
        depth += depth_deltas.get(tags[index].name, 0)
        if depth == 0:
            return index
    return len(tags)


def _extract_texts(tags: list[_Tag]) -> list[str]:
    return [
        text for tag in tags if (text := html.unescape(tag.text).strip(WHITE_SPACE))
    ]


def _extract_paragraphs(body_tags: list[_Tag]) -> list[str]:
    """Extract paragraph text, skipping boilerplate and short paragraphs.

    As in a browser, an unclosed paragraph ends where the next one starts.
    """
    paragraphs, in_paragraph, index = [], False, 0
    while index < len(body_tags):
        tag = body_tags[index]
        if tag.name in BOILERPLATE_TAGS:
            index = _find_element_end(body_tags, index)
            continue
        if tag.name == "p":
            paragraphs.append([])
        in_paragraph = tag.name == "p" or (in_paragraph and tag.name != "/p")
        if in_paragraph:
            paragraphs[-1].append(tag)
        index += 1
    texts = map(_extract_texts, paragraphs)
    return [
        " ".join(fragments)
        for fragments in texts
        if sum(map(len, fragments)) > SHORT_PARAGRAPH_LENGTH
    ]
