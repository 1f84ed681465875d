"""Column expressions that parse the page type, title and links from wiki markup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive markers that identify the page type, matched anywhere in the text.
REDIRECT_MARKER = "#REDIRECT"
DISAMBIGUATION_MARKER = "may refer to:"

# Match a bold span, and a link up to the end of its target. With (?d), only LF terminates a line.
BOLD_SPAN_PATTERN = r"(?d)'''(.*?)'''"
LINK_PATTERN = r"\[\[([^\]|\n]*+)[\]|]"


def is_redirect(text: Column) -> Column:
    return text.contains(REDIRECT_MARKER)


def is_article(text: Column) -> Column:
    """Return whether the page has non-null text and is not a redirect. Never null."""
    return text.isNotNull() & ~is_redirect(text)


def is_disambiguation(text: Column) -> Column:
    """Return whether the page is a disambiguation page listing the meanings of a keyword."""
    return text.contains(DISAMBIGUATION_MARKER)


def title(text: Column) -> Column:
    """Extract the contents of the first bold span verbatim, or null if there is none."""
    return F.regexp_extract(
        F.regexp_substr(text, F.lit(BOLD_SPAN_PATTERN)), BOLD_SPAN_PATTERN, 1
    )


def link_targets(text: Column) -> Column:
    """Extract all link targets in order of appearance, including duplicates."""
    return F.regexp_extract_all(text, F.lit(LINK_PATTERN), 1)
