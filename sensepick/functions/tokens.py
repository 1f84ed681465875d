"""Tokenizers and feature hashing."""

import re
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any function from a string column to an array<string> column, including a pandas UDF.
Tokenizer = Callable[[Column], Column]

# Matches a run of ASCII letters (group 1) or a tag, for which group 1 is the empty string.
WORD_OR_TAG_PATTERN = r"(?d)(\p{Alpha}+)|<.+?>"


class EnglishTokenizer:
    """Split text into lowercase runs of ASCII letters, skipping tags and stop words."""

    def __init__(self, stop_words: Iterable[str] = ()) -> None:
        self.stop_words = sorted(set(stop_words))

    def __call__(self, text: Column) -> Column:
        words = F.transform(
            F.regexp_extract_all(text, F.lit(WORD_OR_TAG_PATTERN), 1), F.lower
        )
        # Only lowercase ASCII words can match a token, so the SQL literals need no escaping.
        excluded = [
            "",
            *(word for word in self.stop_words if re.fullmatch("[a-z]+", word)),
        ]
        excluded_sql = ", ".join(f"'{word}'" for word in excluded)
        return F.call_function(
            "filter", words, F.expr(f"word -> word NOT IN ({excluded_sql})")
        )


def unicode_words(text: Column) -> Column:
    """Split text in any language into lowercase runs of Unicode letters."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), F.lower)


def describe_tokenizer(tokenizer: Tokenizer) -> dict:
    """Return the qualified name and stop words that identify a tokenizer across runs."""
    func_or_cls = tokenizer if hasattr(tokenizer, "__qualname__") else type(tokenizer)
    stop_words = sorted(getattr(tokenizer, "stop_words", ()))
    return {
        "name": f"{func_or_cls.__module__}.{func_or_cls.__qualname__}",
        "stop_words": stop_words,
    }


def hash_token(token: Column) -> Column:
    """Return the token's hash bucket: the first five hex digits of its MD5 digest, as an int."""
    return F.conv(F.substring(F.md5(token), 1, 5), 16, 10).cast("int")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
