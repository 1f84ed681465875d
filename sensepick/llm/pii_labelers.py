"""Candidate spans of personal data, and the weak labelers that vote on them inside a task."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensepick.llm.pii_lexicon import (
    CONTEXT_CUES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    NON_PII_CUES,
    KNOWN_PREFIXES,
    COMMON_WORDS,
)

# Spans that start at the same place are listed in this order.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name", "address")
# Kinds with a definition by rule. A span that meets it is personal data whatever the votes say.
RULE_BASED_KINDS = PII_KINDS[:4]
FOR, ABSTAIN, AGAINST = 1, 0, -1

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_STREET = "(?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St)"
_AREA_CODE = r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
_OBFUSCATED_AT = r" ?[(\[]at[)\]] ?"
_OBFUSCATED_DOMAIN = r"(?:[\w-]{1,63}(?: ?[(\[]dot[)\]] ?|\.)){1,8}\w{2,24}"
# Forms that may be personal data. The first group is the span.
_LOOSE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        ("email", rf"\b([\w.+-]{{1,64}}{_OBFUSCATED_AT}{_OBFUSCATED_DOMAIN})"),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("phone", rf"(?<![\w.-])({_AREA_CODE}[0-9]{{3,4}}[ .-]?[0-9]{{3,5}})\b"),
        ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        (
            "secret",
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])([A-Za-z0-9_-]{16,}+)",
        ),
        ("name", rf"\b(?=({_CAPITALISED} {_CAPITALISED})\b)"),
        ("name", rf"\b(?:Dr|Mr|Mrs|Ms|Prof)\.? ({_CAPITALISED})\b(?! [A-Z])"),
        ("address", rf"\b([0-9]{{1,5}} (?:{_CAPITALISED} ){{1,3}}{_STREET})\b"),
    ]
]
# No span crosses a line break, and only a line that has one of these can hold any.
_PREFILTER_PATTERN = (
    rf"[0-9@]|[(\[]at[)\]]|{_CAPITALISED} {_CAPITALISED}|(Dr|Mr|Mrs|Ms|Prof)\.|:\w+:"
)
_TYPICAL_PATTERNS = {
    "email": re.compile(r".*\b(?:com|de|edu|es|fr|gov|io|net|org|uk)"),
    "ip": re.compile(r"[23][0-9A-Fa-f]{3}:.*"),
    "phone": re.compile(r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "address": re.compile(r"[1-9].*"),
}
_PLACEHOLDER = re.compile(r"(\w)(?:\W*+\1)++|(\w++) \2|.*(?:xxxx|XXXX).*")
_CONTEXT_WORD = re.compile(r"[^\W_]+")
_NON_DIGIT = re.compile(r"[^0-9]")
_CONTEXT_WINDOW_CHARS = 48


class Candidate(NamedTuple):
    """A span by code points, with the lower-cased words around it in its line."""

    kind: str
    start: int
    end: int
    text: str
    by_rule: bool
    before: list[str]
    after: list[str]


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """All candidates of a batch, each with the position of its text. Time is linear in the text."""
    per_text = pc.split_pattern(texts, "\n")
    lines = per_text.flatten()
    owners = pc.list_parent_indices(per_text).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(lengths) - lengths
    offsets = starts - starts[np.searchsorted(owners, owners)]
    for number in np.flatnonzero(pc.match_substring_regex(lines, _PREFILTER_PATTERN)):
        line = lines[number].as_py()
        offset = int(offsets[number])
        for kind, start, end, by_rule in _find_spans(line):
            lead_in = line[max(0, start - _CONTEXT_WINDOW_CHARS) : start]
            before = _CONTEXT_WORD.findall(lead_in.lower())
            after = _CONTEXT_WORD.findall(
                line[end : end + _CONTEXT_WINDOW_CHARS].lower()
            )
            span = kind, offset + start, offset + end, line[start:end], by_rule
            yield int(owners[number]), Candidate(*span, before[-3:], after[:1])


def _find_spans(line: str) -> Iterator[tuple[str, int, int, bool]]:
    """The spans that meet a rule, then those of a looser form that touch none of them."""
    ruled = [("email", *span) for span in _find_email_addresses(line)]
    loose = [
        (kind, *found.span(1))
        for kind, form in _LOOSE_PATTERNS
        for found in form.finditer(line)
    ]
    for kind, form in _STRICT_NUMBER_PATTERNS.items():
        for found in form.finditer(line):
            if _is_valid(kind, found[0]):
                ruled.append((kind, *found.span()))
            elif (
                kind == "ip"
                or kind == "card"
                and 13 <= len(_extract_digits(found[0])) <= 19
            ):
                loose.append((kind, *found.span()))
    taken = bytearray(len(line))
    for kind, start, end in ruled:
        taken[start:end] = b"\1" * (end - start)
        yield kind, start, end, True
    for kind, start, end in loose:
        if not any(taken[start:end]):
            yield kind, start, end, False


def _find_email_addresses(line: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap. Searching from the @ avoids quadratic backtracking."""
    free = 0
    for domain in _EMAIL_DOMAIN.finditer(line):
        start = free + len(line[free : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()
        else:
            free = domain.start() + 1


def _extract_digits(text: str) -> str:
    return _NON_DIGIT.sub("", text)


def _is_valid(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = (part.lstrip("0") for part in text.split("."))
        return all((len(part), part) <= (3, "255") for part in parts)
    digits = _extract_digits(text)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def typical_form(span: Candidate) -> int:
    """Regex: the span is written as values of its kind usually are."""
    form = _TYPICAL_PATTERNS.get(span.kind)
    return FOR if span.by_rule or form and form.fullmatch(span.text) else ABSTAIN


def placeholder(span: Candidate) -> int:
    """Regex: the span only repeats one character or word, or is masked already."""
    return AGAINST if _PLACEHOLDER.fullmatch(span.text) else ABSTAIN


def check_digits(span: Candidate) -> int:
    """Arithmetic: the number is a possible one of its kind."""
    if span.kind == "iban":
        compact = span.text.replace(" ", "")
        holds = (
            int("".join(str(int(sign, 36)) for sign in compact[4:] + compact[:4])) % 97
            == 1
        )
    elif span.kind == "card":
        holds = _passes_luhn(_extract_digits(span.text))
    elif span.kind == "ip" and "." in span.text:
        holds = span.by_rule
    else:
        return ABSTAIN
    return FOR if holds else AGAINST


def known_beginning(span: Candidate) -> int:
    """Gazetteer: the span starts with a card issuer, a country or the mark of an access key."""
    if span.text.lower().startswith(KNOWN_PREFIXES.get(span.kind, ())):
        return FOR
    return AGAINST if span.kind in ("card", "iban") else ABSTAIN


def given_name(span: Candidate) -> int:
    """Gazetteer: a name starts with a known given name."""
    return (
        FOR
        if span.kind == "name" and span.text.lower().split()[0] in GIVEN_NAMES
        else ABSTAIN
    )


def family_name(span: Candidate) -> int:
    """Gazetteer: a name ends with a known family name."""
    return (
        FOR
        if span.kind == "name" and span.text.lower().split()[-1] in FAMILY_NAMES
        else ABSTAIN
    )


def ordinary_word(span: Candidate) -> int:
    """Gazetteer: a name holds a word that no person is called."""
    is_ordinary = span.kind == "name" and not COMMON_WORDS.isdisjoint(
        span.text.lower().split()
    )
    return AGAINST if is_ordinary else ABSTAIN


def personal_cue(span: Candidate) -> int:
    """Context: the words before announce a value of this kind."""
    return ABSTAIN if CONTEXT_CUES[span.kind].isdisjoint(span.before) else FOR


def impersonal_cue(span: Candidate) -> int:
    """Context: the words before announce the number of a thing."""
    return ABSTAIN if NON_PII_CUES.isdisjoint(span.before[-2:]) else AGAINST


LABELERS = (
    typical_form,
    placeholder,
    check_digits,
    known_beginning,
    given_name,
    family_name,
    ordinary_word,
    personal_cue,
    impersonal_cue,
)


def votes(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]
