"""The original 1980 Porter stemmer, implemented as a sequence of regex replacements.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.

A "y" that acts as a consonant is first rewritten as "Y". Vowels and consonants then become plain
character classes, so each of the paper's stem conditions can be expressed as a pattern.
"""

from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensepick.functions.tokens import Tokenizer

# Suffixes and their replacements for steps 2, 3 and 4 of the paper. Step 4 only removes suffixes.
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent (?<=[st])ion ou ism ate iti ous ive ize"

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy-]"
_HAS_VOWEL = f"(?>.*?{_VOWEL})"
_MEASURE_1 = f"(?>.*?{_VOWEL}{_CONSONANT})"
_MEASURE_2 = _MEASURE_1 * 2
# A stem of measure 1 ending in consonant-vowel-consonant, where the last is not w, x or y.
_SHORT_STEM = f"{_CONSONANT}+{_VOWEL}[^aeiouywxY]"


def porter_stem(term: Column) -> Column:
    """Return the stem of a lowercase ASCII word. Words of one or two letters are unchanged."""
    stem = term
    for pattern, replacement in _build_rewrite_rules():
        stem = F.regexp_replace(stem, pattern, replacement)
    return F.when(F.length(term) > 2, F.lower(stem)).otherwise(term)


def with_stemming(tokenizer: Tokenizer) -> Tokenizer:
    """Wrap an English tokenizer so that it stems each token."""
    return lambda text: F.transform(tokenizer(text), porter_stem)


def _build_rewrite_rules() -> list[tuple[str, str]]:
    return [
        (f"(^|{_VOWEL})y", "$1Y"),
        # Step 1a: plurals.
        ("(ss|i)es$|(?<!s)s$", "$1"),
        # Step 1b: participles. A hyphen marks a stem whose ending may need adjusting.
        (f"^({_HAS_VOWEL}.*)(?:(?<!e)ed|ing)$", "$1-"),
        (f"^({_MEASURE_1}.*)eed$", "$1ee"),
        (f"(at|bl|iz|^{_SHORT_STEM})-", "$1e"),
        (r"([^aeiouylsz])\1-|(y)Y-|-", "$1$2"),
        # Step 1c.
        (f"^({_HAS_VOWEL}.*)[yY]$", "$1i"),
        *_build_suffix_rules(STEP_2, _MEASURE_1),
        *_build_suffix_rules(STEP_3, _MEASURE_1),
        *_build_suffix_rules(dict.fromkeys(STEP_4.split(), ""), _MEASURE_2),
        # Step 5: remove a trailing "e" and reduce a trailing "ll" to "l".
        (f"^(?!{_SHORT_STEM}e$)({_MEASURE_1}.*)e$", "$1"),
        (f"^(?={_MEASURE_2})(.*l)l$", "$1"),
    ]


def _build_suffix_rules(
    rules: dict[str, str], min_measure: str
) -> list[tuple[str, str]]:
    """Build rules that mark the longest matching suffix, then replace it.

    The mark is removed and the suffix kept if the stem does not satisfy `min_measure`.
    """
    by_replacement = defaultdict(list)
    for suffix, replacement in rules.items():
        by_replacement[replacement].append(suffix)
    return [
        (f"({'|'.join(rules)})$", "-$1"),
        (f"^(?!{min_measure}.*-)(.*)-", "$1"),
        *(
            (f"-(?:{'|'.join(suffixes)})$", repl)
            for repl, suffixes in by_replacement.items()
            if repl
        ),
        ("-.*", ""),
    ]
