"""Text casing and templating. Casing follows Unicode's default mappings; whitespace is preserved."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    initcap,
    instr,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"

# Characters to escape in HTML text and attributes. The ampersand is first to avoid double escaping.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest: "ANN-LI MAY" becomes "Ann-li may"."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def capitalize_words(text: Column) -> Column:
    """Capitalize each alphanumeric token: "ANN-LI'S 4TH" becomes "Ann-Li'S 4th"."""
    tokens = regexp_extract_all(text, lit(f"{_WORD_PATTERN}|{_SEPARATOR_PATTERN}"), 0)
    capitalized = transform(
        tokens,
        lambda token: when(token.rlike(_WORD_PATTERN), capitalize(token)).otherwise(
            token
        ),
    )
    # `initcap` only splits on spaces, so insert a temporary tab-space marker after each punctuation mark.
    padded = regexp_replace(text, r"\p{Punct}", "$0\t ")
    return _with_ascii_fast_path(
        text, array_join(capitalized, ""), replace(initcap(padded), lit("\t "))
    )


def capitalize_pieces(text: Column) -> Column:
    """Capitalize each space-delimited token: "ANN-LI'S 4TH" becomes "Ann-li's 4th"."""
    capitalized = transform(split(text, " "), capitalize)
    return _with_ascii_fast_path(text, array_join(capitalized, " "), initcap(text))


def _with_ascii_fast_path(
    text: Column, unicode_expr: Column, ascii_expr: Column
) -> Column:
    """Use `ascii_expr` for printable ASCII, where `initcap` gives the same result several times faster."""
    return when(text.rlike(r"\A[ -~]*+\z"), ascii_expr).otherwise(unicode_expr)


def prefix_through_first_space(text: Column) -> Column:
    """Return the text up to and including the first space, or an empty string if there is none."""
    return left(text, instr(text, " "))


def fill_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name.

    Nulls render as empty strings, so the result is never null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat_ws("", *parts)


def escape_html(text: Column) -> Column:
    for character, entity in _HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text
