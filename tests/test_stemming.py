"""Test the stemmer against the Porter paper's examples and a rule-by-rule reference version."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from sensepick.functions.stemming import STEP_2, STEP_3, porter_stem, with_stemming
from sensepick.functions.tokens import EnglishTokenizer
from sensepick.plans.indexing import stemmed_vocabulary
from tests.support import run_reference_query, collect_sorted_rows

EXAMPLES = """
    caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan
    falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
    relational:relat conditional:condit rational:ration valenci:valenc hesitanci:hesit
    digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile
    analogousli:analog vietnamization:vietnam predication:predic operator:oper feudalism:feudal
    decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
    sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr
    electrical:electr goodness:good revival:reviv adoption:adopt probate:probat rate:rate
    cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil as:as
"""
LAST_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)


def shape(word: str) -> str:
    """Return the word's pattern, with "v" for each vowel and "c" for each consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def measure(word: str) -> int:
    return shape(word).count("vc")


def is_short(word: str) -> bool:
    return measure(word) == 1 and shape(word).endswith("cvc") and word[-1] not in "wxy"


def apply_longest_suffix_rule(
    word: str, rules: dict[str, str], min_measure: int
) -> str:
    suffix = max(
        (suffix for suffix in rules if word.endswith(suffix)), key=len, default=None
    )
    if suffix is None or measure(stem := word.removesuffix(suffix)) < min_measure:
        return word
    return word if suffix == "ion" and stem[-1] not in "st" else stem + rules[suffix]


def strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return apply_longest_suffix_rule(word, {"eed": "ee"}, 1)
    stem = apply_longest_suffix_rule(word, {"ed": "", "ing": ""}, 0)
    if stem == word or "v" not in shape(stem):
        return word
    if stem[-2:] == stem[-1] * 2 and shape(stem)[-1] == "c" and stem[-1] not in "lsz":
        return stem[:-1]
    return stem + "e" if stem.endswith(("at", "bl", "iz")) or is_short(stem) else stem


def reference_stem(word: str) -> str:
    if len(word) <= 2:
        return word
    word = strip_participle(
        apply_longest_suffix_rule(
            word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, 0
        )
    )
    if word.endswith("y") and "v" in shape(word[:-1]):
        word = word[:-1] + "i"
    word = apply_longest_suffix_rule(
        apply_longest_suffix_rule(word, STEP_2, 1), STEP_3, 1
    )
    word = apply_longest_suffix_rule(word, dict.fromkeys(LAST_SUFFIXES.split(), ""), 2)
    if not is_short(word[:-1]):
        word = apply_longest_suffix_rule(word, {"e": ""}, 1)
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def stem_with_spark(spark, words) -> dict[str, str]:
    words_df = spark.createDataFrame(pa.table({"word": list(words)}))
    return dict(words_df.select("word", porter_stem(F.col("word"))).collect())


def test_stems_match_porter_paper_examples(spark):
    expected = dict(example.split(":") for example in EXAMPLES.split())
    assert stem_with_spark(spark, expected) == expected


def test_stop_words_are_removed_before_stemming(spark):
    tokenizer = with_stemming(EnglishTokenizer(["be", "the"]))
    assert spark.range(1).select(tokenizer(F.lit("The beings, running"))).first()[
        0
    ] == ["be", "run"]


def test_stems_match_reference_for_random_words(spark):
    rng = random.Random(0)
    suffixes = [
        *STEP_2,
        *STEP_3,
        *LAST_SUFFIXES.split(),
        *"s ies sses eed ed ing y e ll".split() * 3,
    ]
    words = {
        "".join(
            rng.choices("aeiyybltswz", k=length) + rng.choices(suffixes, k=n_suffixes)
        )
        for length in range(7)
        for n_suffixes in (1, 2)
        for _ in range(800)
    }
    assert stem_with_spark(spark, words) == {
        word: reference_stem(word) for word in words
    }


def test_stemmed_vocabulary_counts(spark, small_dir):
    term_counts = Counter()
    doc_frequencies = Counter()
    doc_ids_by_stem = defaultdict(set)
    for doc_id, term, _, n in collect_sorted_rows(
        run_reference_query(small_dir, "article_terms")
    ):
        term_counts[term] += n
        doc_frequencies[term] += 1
        doc_ids_by_stem[reference_stem(term)].add(doc_id)
    assert collect_sorted_rows(stemmed_vocabulary(spark, small_dir)) == [
        (
            term,
            stem := reference_stem(term),
            n,
            doc_frequencies[term],
            len(doc_ids_by_stem[stem]),
        )
        for term, n in sorted(term_counts.items())
    ]
