"""Convert text containing HTML to plain text.

Markup and whitespace are handled by built-in functions. Spark has no HTML entity decoder, so
only the strings that contain an ampersand are sent to a Python Arrow UDF.
"""

import html
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    regexp_replace,
    split,
    transform,
    when,
    zip_with,
)

from riskloom.functions.text import collapse_white_space

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARAGRAPH_BREAK = "\n\n"

# Matches a comment, a whole script or style element, a tag or a declaration; valid in both Python
# and Java. The groups capture the script or style name, then a tag's closing slash, name and
# attributes. Only quoted values may contain '<' or '>', so a '<' that does not open a tag fails to
# match quickly and is preserved as text.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP = re.compile(
    r"(?is)<(?:!--.*?(?:-->|(?!.))"
    rf"|(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|(?!.))"
    rf"|(/?)([a-z][^\s/<>]*+)(?!<)({_ATTRIBUTES})>"
    r"|[!?][^<>]*+>)",
    re.ASCII,
)


def clean_text(text: Column) -> Column:
    """Return single-line plain text, replacing markup with spaces and decoding entities once."""
    return _to_plain_text(array(coalesce(text, lit(""))))[0]


def clean_paragraphs(text: Column) -> Column:
    """Clean each paragraph as in ``clean_text`` and join the non-empty ones with a blank line."""
    paragraphs = _to_plain_text(split(coalesce(text, lit("")), PARAGRAPH_BREAK))
    return array_join(array_remove(paragraphs, ""), PARAGRAPH_BREAK)


def decode_entities(
    texts: Column, preprocess: Callable[[Column], Column], decode: Callable[[str], str]
) -> Column:
    """Apply ``preprocess`` to each array element, then ``decode`` to those with an ampersand."""

    @arrow_udf("array<string>")
    def decode_batch(batch: pa.Array) -> pa.Array:
        dict_array = batch.values.dictionary_encode()
        decoded_values = pa.array(
            list(map(decode, dict_array.dictionary.to_pylist())), pa.string()
        )
        return pa.ListArray.from_arrays(
            batch.offsets, decoded_values.take(dict_array.indices)
        )

    encoded = transform(texts, lambda text: when(text.contains("&"), preprocess(text)))
    return zip_with(
        decode_batch(encoded),
        texts,
        lambda decoded, text: coalesce(decoded, preprocess(text)),
    )


def _to_plain_text(texts: Column) -> Column:
    def strip_markup(text: Column) -> Column:
        stripped = regexp_replace(text, MARKUP.pattern, " ")
        return when(text.contains("<"), stripped).otherwise(text)

    return transform(
        decode_entities(texts, strip_markup, html.unescape), collapse_white_space
    )
