"""A small edge-case dataset for the tests. All rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import random

from tests.support import utc

NBSP = "\N{NO-BREAK SPACE}"
KELVIN = "\N{KELVIN SIGN}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
SAVED_AT = utc(2013, 1, 1)

_rng = random.Random(7)
_LONG_TEXT = " ".join(
    _rng.choices("trade markets peace the border filler padding other".split(), k=400)
)
_PLURALS = "axes leaves glasses news data buses wolves quizzes churches dishes geese"

MOTIONS = [
    (-70, "nothing.xml", "of an EU 2004", 1, utc(1969, 12, 31, 23, 59, 59), SAVED_AT),
    (-1, "a.xml", "Trade trade tariff market.", 1, utc(2001, 1, 1), SAVED_AT),
    (1, "b.xml", "peace treatytail", 1, utc(2001, 12, 31, 23, 59), SAVED_AT),
    (3, "c.xml", None, None, utc(2002, 1, 1, 0, 1), SAVED_AT),
    (4, "e.xml", "The peace trade treaty", 2, utc(2002, 6, 30, 23, 30), SAVED_AT),
    (5, "m5.xml", "Energy tariff trade", None, None, SAVED_AT),
    (63, "m63.xml", "Energy tariff trade", 2, utc(2004, 3, 1), SAVED_AT),
    (64, "m64.xml", "", 2, utc(2006, 3, 1), SAVED_AT),
    (
        65,
        "m65.xml",
        f"Don't café B6-0123 İstanbul {KELVIN}elvin &amp; under_score",
        3,
        None,
        SAVED_AT,
    ),
    (
        66,
        "m66.xml",
        "MEMBERS member calls oxen countries women taxes children developing",
        3,
        utc(2004, 3, 2),
        SAVED_AT,
    ),
    (67, "m67.xml", _PLURALS, 3, utc(2004, 4, 2), SAVED_AT),
    (
        68,
        "m68.xml",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z} peace",
        4,
        utc(2005, 1, 1),
        SAVED_AT,
    ),
    (70, "m70.xml", "\N{GRINNING FACE} border", 4, utc(2005, 1, 1), SAVED_AT),
    (69, "m69.xml", "\N{GRINNING FACE} border", 4, utc(2005, 1, 1), SAVED_AT),
    (2**40, "long.xml", _LONG_TEXT, 1, utc(2005, 1, 9), SAVED_AT),
]


def _make_delivery(
    delivery_id: int, path: str, raw_content: str | None, day: int = 1
) -> tuple:
    return delivery_id, path, raw_content, utc(2013, 2, day), utc(2013, 3, 1)


MOTION_FILES = [
    _make_delivery(1, "a.xml", "<CONTENT>superseded borders</CONTENT>"),
    _make_delivery(
        2,
        "a.xml",
        '<DOC>\r\n<p s:margin-bottom="1">Free <b>trade</b></p>\r\n\r\n <CONTENT>indented</CONTENT>\r'
        f"<CONTENT>Rule{NBSP}one &amp; two</CONTENT>\n</DOC>\n",
        day=3,
    ),
    _make_delivery(3, "a.xml", "<CONTENT>late but older</CONTENT>", day=2),
    _make_delivery(4, "b.xml", "<DOC>head<CORPUS>peace\n treaty</CORPUS>tail</DOC>"),
    _make_delivery(4, "b.xml", "<DOC>head<CORPUS>peace\n treaty</CORPUS>tail</DOC>"),
    _make_delivery(4, "b.xml", "<DOC>head<CORPUS>peace\n treaty</CORPUS>tail</DOC>"),
    _make_delivery(5, "c.xml", '<DOC>head<p s:margin-left="2">energy market</p></DOC>'),
    _make_delivery(6, "d.xml", "\n\n<CORPUS>lost</CORPUS><CORPUS>too</CORPUS>"),
    _make_delivery(7, "e.xml", "<CONTENT>withdrawn words</CONTENT>"),
    _make_delivery(8, "e.xml", "<DOC>nothing</DOC>"),
    _make_delivery(9, "null.xml", None),
    _make_delivery(10, "empty.xml", ""),
    _make_delivery(11, "hollow (1).xml", "<CONTENT></CONTENT>"),
    _make_delivery(
        12, "marked.xml", f"{BOM}<CORPUS>free\x85trade\N{LINE SEPARATOR}<CONTENT>zone"
    ),
    _make_delivery(
        13, "wrapped.xml", "x<COR\nPUS>tra\nde <a\nb>in <\n> a<b and <>c <unclosed"
    ),
    _make_delivery(14, "cut.xml", "<CONTENT>peace <b\n<CONTENT>talks < < <"),
    _make_delivery(15, "old/a.xml", "<CONTENT>nested</CONTENT>"),
    _make_delivery(16, "folder.xml/inner.xml", "<CONTENT>nested</CONTENT>"),
    _make_delivery(17, "upper.XML", "<CONTENT>skipped</CONTENT>"),
    _make_delivery(18, "notes.txt", "<CONTENT>skipped</CONTENT>"),
]

_RUN_TERMS = "trade peace energy market tariff treaty border filler padding member woman tax unused".split()
RUN_VOCAB = [(2**33 - 7 * index, term) for index, term in enumerate(_RUN_TERMS)]

# Topics 4 and 9 have no tokens, the last term is never used, and positions have gaps.
RUN_TOKENS = [
    (doc_id, 3 * pos, RUN_VOCAB[(topic + _rng.randrange(5)) % 12][0], topic)
    for doc_id, length in zip(
        [-5, 0, 1, 2, 3, 64, 65, 2**35, 2**35 + 1], [1, 1, 5, 5, 10, 25, 40, 150, 2]
    )
    for doc_topics in [_rng.sample([0, 1, 2, 3, 5, 6, 7, 8], 3)]
    for pos, topic in enumerate(_rng.choices(doc_topics, [6, 3, 1], k=length))
]

TABLES = {
    "motions": MOTIONS,
    "motion_files": MOTION_FILES,
    "run_tokens": RUN_TOKENS,
    "run_vocab": RUN_VOCAB,
    "stop_words": [
        *((word, "english") for word in ["the", "the", "and", "of", "don", "other"]),
        *((word, "english") for word in ["don't", "Peace", "back\\slash", ""]),
        *((word, "domain") for word in ["member", "calls", "other"]),
    ],
    "noun_lexicon": [
        (lemma,)
        for lemma in (
            "member country woman women child tax taxe ox ax axe axis leaf leave glass glasses new news "
            "data datum bus wolf quizz church dish market border gander goose"
        ).split()
    ],
    "noun_exceptions": [
        ("children", "child"),
        ("children", "child"),
        ("oxen", "ox"),
        ("axes", "axis"),
        ("axes", "axe"),
        ("news", "news"),
        ("data", "datum"),
        ("buses", "omnibus"),
        ("geese", "goose"),
        ("geese", "gander"),
    ],
    "topic_lists": [
        (1, ["trade", "border", "market"]),
        (2, ["peace", "trade", "treaty"]),
        (3, ["peace", "trade", "treaty"]),
        (4, None),
        (5, []),
        (6, [None, "energy", "energy"]),
        (
            7,
            [
                "absent",
                "Trade",
                "tariff ",
                None,
                "tariff",
                "filler",
                "market",
                "padding",
                "border",
                "peace",
                "trade",
            ],
        ),
        (8, ["axe", "goose", "dish"]),
        (2**40, ["member", "ox", "woman"]),
    ],
    "documents": [
        (1, "Été ÉTÉ étés straße ΟΔΟΣ İstanbul", "fr"),
        (2, "cafe\N{COMBINING ACUTE ACCENT}teria 𝐀𝐁 𝐀𝐁𝐂 the trade", None),
        (3, None, "de"),
        (4, "the trade, the peace", "en"),
        (5, "the trade, the peace", "EN"),
    ],
    "pages": [
        (1, f"<p>one<b>two</b>{NBSP}three &amp; <a\nhref='{NBSP}'>four</p>"),
        (2, "a <> b < c"),
        (3, "<<x>> <>> \N{GRINNING FACE}> <"),
        (4, None),
        (5, ""),
    ],
}
