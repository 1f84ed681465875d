"""Synthetic edge-case rows for each input table."""

import math
from datetime import UTC, datetime, timedelta

BASE_ID = 9_000_000_000
SPECIAL_CHARS_TITLE = ' a, "b" \\ c\r~*+é '

_TEXTS = [
    None,
    "",
    " \t\n",
    "the 123 of",
    "#redirect [[Mole]] is kept",
    "dropped for a #REDIRECT in mid-text '''Gone'''",
    "'''Mole''' may refer to: [[Mole (animal)]] [[Mole (unit)|unit]] [[Mole (animal)]] [[]] "
    f"[[Mole]] [[Spy]] [[mole (unit)]] [[Mole (unit)#s]] [[{SPECIAL_CHARS_TITLE}]] [[Void]] [[open",
    "'''Mole''' may refer to: [[Second page only]]",
    "'''Mole (animal)''' digs tunnels, soil soil fur [[Mole]] [[Mole (animal)]] [[Spy]]",
    "'''Mole (animal)''' digs tunnels, soil soil fur [[Mole]] [[Mole (animal)]] [[Spy]]",
    "'''Mole (animal)''' digs tunnels, soil soil fur [[Mole]] [[Mole (animal)]] [[Spy]]",
    "'''Mole (unit)''' counts atoms <ref>atoms\r</ref> in chemistry, x < y and z > W2nd",
    "'''''' has an empty title, and atoms",
    f"'''{SPECIAL_CHARS_TITLE}''' soil chemistry\u2028\u212aelvin café",
    "'''Spy''' may refer to: [[Agent]] [[Mole]] [[Spy]]",
    "'''Agent''' may refer to: [[Spy]] [[Secret agent]]",
    "'''Secret agent''' hides in tunnels",
    "'''Second page only''' fur",
    "'''Dead end''' may refer to: [[Nothing at all]]",
    "'''No links''' may refer to: nothing",
    "may refer to: [[Mole]] but has no title",
    "<'''Void'''>",
    "'''MOLE''' shouts, '''''five''''' <a\nb>c [[File:x|see [[Mole]]]]",
    "'''Long''' " + "soil atoms tunnels " * 12_000 + "lastword [[Mole]]",
    "'''broken\nspan''' lastword",
]
_REQUESTS = [
    ("Mole", "soil"),
    ("Mole", "SOIL"),
    ("Mole", "soil"),
    ("Mole", "atoms chemistry"),
    ("Mole", None),
    ("Mole", ""),
    ("Mole", "the 42"),
    ("Mole", "soil fur atoms chemistry tunnels digs mole lastword #REDIRECT"),
    ("Mole ", "soil"),
    ("mole", "atoms"),
    ("Spy", "tunnels"),
    ("Dead end", "soil"),
    ("No links", "soil"),
    ("", "atoms"),
    (None, "soil"),
    (None, None),
    (SPECIAL_CHARS_TITLE, "soil"),
    ("C++ & co", "soil"),
    ("soil tunnels", "fur"),
    ("soil neverseenword", "fur"),
]


def _make_timestamp(**offset: float) -> datetime:
    return datetime(2024, 3, 5, 23, tzinfo=UTC) + timedelta(**offset)


# (visitor ID, user input, offset in seconds). Several searches fall within the same minute.
_SEARCHES = [
    (1, "Mole", 0),
    (1, "Mole in soil", 0),
    (1, "Mole", 10),
    (1, "Mole\tin  atoms ", 20),
    (1, "Mole", 59),
    (1, "Mole in soil", 59 + 1800),
    (1, "Mole", 3599),
    (1, "Mole in fur", 3599 + 1801),
    (2, None, 5),
    (2, " \x0b\x0c", 6),
    (2, "a in in b", 7),
    (2, "plug in", 8),
    (2, "a IN b\u00a0c", 9),
    (None, "mole", 3600),
    (None, "man in black in film", 3600),
    (3, "Dead end", 1),
]
_LOG = [
    (
        BASE_ID + i,
        visitor_id,
        user_input,
        _make_timestamp(seconds=seconds),
        _make_timestamp(seconds=seconds, hours=i),
    )
    for i, (visitor_id, user_input, seconds) in enumerate(_SEARCHES)
]
_EDITS = [
    (
        BASE_ID,
        BASE_ID + 8,
        "delete",
        None,
        _make_timestamp(hours=2),
        _make_timestamp(hours=2),
    ),
    (
        BASE_ID + 1,
        BASE_ID + 8,
        "put",
        "'''Late and older'''",
        _make_timestamp(hours=1),
        _make_timestamp(days=2),
    ),
    (
        BASE_ID + 2,
        BASE_ID + 11,
        "put",
        "#REDIRECT [[Mole]]",
        _make_timestamp(),
        _make_timestamp(),
    ),
    (
        BASE_ID + 4,
        BASE_ID + 5,
        "put",
        "'''Nothing at all''' soil",
        _make_timestamp(),
        _make_timestamp(),
    ),
    (
        BASE_ID + 3,
        BASE_ID + 5,
        "put",
        "'''Same second, lower id'''",
        _make_timestamp(),
        _make_timestamp(days=1),
    ),
    (BASE_ID + 5, BASE_ID + 900, "delete", None, _make_timestamp(), _make_timestamp()),
    (BASE_ID + 6, BASE_ID + 901, "put", None, _make_timestamp(), _make_timestamp()),
    (BASE_ID + 7, BASE_ID + 902, "put", "", _make_timestamp(), _make_timestamp()),
    (
        BASE_ID + 8,
        BASE_ID + 14,
        "delete",
        "'''Deleted with text'''",
        _make_timestamp(),
        _make_timestamp(),
    ),
]

EDGE_CASE_ROWS = {
    "articles": [
        (BASE_ID + i, "a b+é%.txt", 7 * i, text) for i, text in enumerate(_TEXTS)
    ]
    + [(-5, "", -1, "'''Negative id''' fur")],
    "search_requests": [(BASE_ID + i, *request) for i, request in enumerate(_REQUESTS)],
    "search_log": _LOG + _LOG[:3],
    "article_edits": _EDITS + _EDITS[:2],
    "topic_labels": [
        (BASE_ID, 3),
        (BASE_ID + 1, 3),
        (BASE_ID + 5, 3),
        (BASE_ID + 8, -7),
        (BASE_ID + 11, 2_000_000_000),
        (BASE_ID + 12, None),
        (BASE_ID + 23, -7),
        (BASE_ID + 999, 3),
    ],
    "relevance_votes": [
        (BASE_ID, BASE_ID, BASE_ID + 8, True),
        (BASE_ID + 1, BASE_ID, BASE_ID + 8, None),
        (BASE_ID + 2, BASE_ID + 3, BASE_ID + 11, True),
        (BASE_ID + 3, BASE_ID + 3, BASE_ID + 11, False),
        (BASE_ID + 4, BASE_ID + 11, BASE_ID + 999, True),
        (BASE_ID + 5, BASE_ID + 999, BASE_ID + 8, True),
    ],
    "stop_words": [("Soil",), ("o'er",), ("back\\slash",)],
    "documents": [
        (BASE_ID, None),
        (BASE_ID + 1, ""),
        (BASE_ID + 2, "Été ÉTÉ e\u0301te"),
        (BASE_ID + 3, "été"),
    ],
    "embeddings": [
        (BASE_ID, None),
        (BASE_ID + 1, []),
        (BASE_ID + 2, [None, math.nan]),
        (BASE_ID + 3, [-0.0, 0.0, -1.0]),
        (BASE_ID + 4, [math.nan, None, -math.inf, -3.0, -3.0]),
        (BASE_ID + 5, [1.0, math.inf]),
    ],
}
