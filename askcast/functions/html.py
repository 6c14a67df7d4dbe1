"""Seven cleaning rules that convert an HTML body into classifier input text.

The rules are plain, case-sensitive replacements rather than an HTML parser, and their order
matters. Saved models were trained on exactly this output, so its quirks are intentional: words are
joined across line feeds and hyphens, entities stay encoded and unlisted tags are preserved. Null
input returns null.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from askcast.functions.binding import bind

# Placeholder that replaces each code span.
CODE_MARKER = " code shown here "

# Characters that terminate a URL: Unicode White_Space and U+001C to U+001F.
WHITESPACE = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Prefixes of tags that are removed along with their attributes, in removal order.
ATTRIBUTE_TAGS = ("<a href", "<img src", "<pre class")

# Names of tags that are removed when they have no attributes, in removal order.
BARE_TAG_NAMES = (
    "a b p pre blockquote del dd dl dt em h1 h2 h3 i img kbd li ol s sup sub strong ul br hr"
).split()
BARE_TAGS = [tag for name in BARE_TAG_NAMES for tag in (f"<{name}>", f"</{name}>")]

# Symbols removed by the final rule.
SYMBOLS = "$#="

_LONG_TEXT_BYTES = 8192


def _apply_if_contains(
    html: Column, substring: str, rule: Callable[[Column], Column]
) -> Column:
    """Apply ``rule`` to texts containing ``substring``. Others pass through without decoding."""
    return bind(
        html, lambda text: when(text.contains(substring), rule(text)).otherwise(text)
    )


def _replace_spans(
    html: Column, opening: str, closing: str, replacement: str = ""
) -> Column:
    """Replace each non-greedy match from ``opening`` through ``closing``.

    For long texts, the search skips everything after the last closing delimiter. Otherwise each
    unclosed opening delimiter would trigger a scan to the end of the text, and a single
    pathological input could stall its task for hours.
    """

    def replace_all(text: Column) -> Column:
        return regexp_replace(text, f"{opening}(?s).*?{closing}", replacement)

    def replace_with_length_guard(text: Column) -> Column:
        tail = substring_index(text, closing, -1)
        head = left(text, length(text) - length(tail))
        is_long = octet_length(text) > _LONG_TEXT_BYTES
        return when(is_long, concat(replace_all(head), tail)).otherwise(
            replace_all(text)
        )

    return _apply_if_contains(html, opening, replace_with_length_guard)


def _remove_sequentially(html: Column, before: str = "", after: str = "") -> Column:
    """Remove the characters in ``before``, then each bare tag, then the characters in ``after``.

    Order matters only when a removal forms a new tag, as in ``<<b>p>`` or ``<e-m>``. Texts with
    such a split tag take one pass per literal. For all others, a single pass gives the same
    result several times faster.
    """
    literals = split(lit(" ".join([*before, *BARE_TAGS, *after])), " ")
    split_tag_pattern = f"</?[a-z0-9]*+[<{re.escape(before)}]"
    tag_suffix_pattern = f"/?(?:{'|'.join(BARE_TAG_NAMES)})>"
    combined_pattern = f"[<{re.escape(before + after)}](?:(?<!<)|{tag_suffix_pattern})"

    def remove_literals(text: Column) -> Column:
        multi_pass = aggregate(
            literals, text, lambda acc, literal: replace(acc, literal)
        )
        single_pass = regexp_replace(text, combined_pattern, "")
        return when(text.rlike(split_tag_pattern), multi_pass).otherwise(single_pass)

    return bind(html, remove_literals)


def mask_code(html: Column) -> Column:
    """Replace each non-greedy ``<code>...</code>`` match with ``CODE_MARKER``."""
    return _replace_spans(html, "<code>", "</code>", CODE_MARKER)


def strip_urls(html: Column) -> Column:
    """Remove URLs, from ``http`` up to the next whitespace. A bare ``http`` is preserved."""
    url_pattern = f"http[^{WHITESPACE}]+"
    return _apply_if_contains(
        html, "http", lambda text: regexp_replace(text, url_pattern, "")
    )


def strip_attribute_tags(html: Column) -> Column:
    """Remove the opening tags of links, images and code blocks, through the next ``>``."""
    for tag_prefix in ATTRIBUTE_TAGS:
        html = _replace_spans(html, tag_prefix, ">")
    return html


def strip_newlines(html: Column) -> Column:
    """Remove line feeds without inserting a space. Carriage returns are preserved."""
    return replace(html, lit("\n"))


def strip_hyphens(html: Column) -> Column:
    """Remove ASCII hyphens."""
    return replace(html, lit("-"))


def strip_bare_tags(html: Column) -> Column:
    """Remove each tag in ``BARE_TAGS``, in order."""
    return _remove_sequentially(html)


def strip_symbols(html: Column) -> Column:
    """Remove ``$``, ``#`` and ``=``."""
    return regexp_replace(html, f"[{SYMBOLS}]", "")


RULES = (
    mask_code,
    strip_urls,
    strip_attribute_tags,
    strip_newlines,
    strip_hyphens,
    strip_bare_tags,
    strip_symbols,
)


def clean_html(html: Column) -> Column:
    """Apply all seven rules in order. The last four only remove literals, and share one pass."""
    without_spans = strip_attribute_tags(strip_urls(mask_code(html)))
    return _remove_sequentially(without_spans, before="\n-", after=SYMBOLS)
