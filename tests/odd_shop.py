"""A small shop dataset of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

BRAND = "MFG Brand Name"


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(hours=hours)


RATED = [
    (1, 1, "Acme Red Bolt 1/2 in.", "red bolts", 3.0),
    (2, 1, "Acme Red Bolt 1/2 in.", "Red  Bolts ", 2.5),
    (3, 1, "ACME red bolt", "red bolts", 2.33),
    (4, 2, "Zeta Works Garden Hose", " zeta works hose", 2.67),
    (5, 2, "Zeta Works Garden Hose", "acme hsoe", 1.33),
    (6, 3, 'Café 3" Pipe, Steel\\', "CAFÉ\u00a0pipe", 2.0),
    (7, 4, None, "paint 1 pt", 1.0),
    (8, 5, "", "paint 1 pt", 1.0),
    (9, None, "Lost\tLadder\r\n6 ft.", "ladder", 1.67),
    (10, 99, "Unknown  Lamp", None, 2.0),
    (11, 6, "Nut", "", 1.5),
    (12, 6, "Nut", " \t", None),
    (13, 6, " nut nut", "nut nut in the\x1fbox", 2.5),
    (14, 2, "Zeta Garden Hose", "red bolts", 2.5),
    (15, 3, "Steel Pipe", "ladder", 1.67),
    (16, None, None, None, None),
    (17, 7, "Saw", "saw", 3.5),
    (-18, 1, "Acme Red Bolt 1/2 in.", "red bolts", 1.0),
]

UNRATED = [
    (1, 1, "Acme Red Bolt 1/2 in.", "0.5 inch bolt"),
    (21, 2, "Zeta Garden Hose", "zeta works zeta"),
    (22, 3, "Steel Pipe", "stel pipes cafe"),
    (23, 7, "Saw", "Paint 1 PT"),
    (24, 4, "Paint", "paint 1 pt"),
    (25, None, "Saw", "acme saw"),
    (26, 8, "電動ドリル 🔨", "ドリル\u2003🔨"),
    (27, 9, "#1 Hose\r", "the in"),
    (28, 10, "Hose Garden Zeta", "the hose"),
    (29, None, None, None),
    *[(100 + offset, 1, "Acme Red Bolt 1/2 in.", "acme bolt") for offset in range(12)],
]

DESCRIPTIONS = [
    (1, "The red bolt is  in the box.\nA bolt, in. red"),
    (1, "The red bolt is  in the box.\nA bolt, in. red"),
    (1, "Second text about bolts"),
    (2, 'Hose for the "garden",\r\nwith a \\ and a tab\t '),
    (3, None),
    (4, ""),
    (5, "the in a"),
    (6, "N/A"),
    (50, "Nobody asks for this décor ladder"),
]

ATTRIBUTES = [
    (1, BRAND, "Zeta"),
    (1, BRAND, "Acme"),
    (1, BRAND, "Acme"),
    (1, BRAND, " ACME "),
    (1, "Color", "Red"),
    (1, "Color", "Red"),
    (1, "Head COLOR / Material", "red steel"),
    (1, "Width (in.)", "0.5"),
    (2, BRAND, "Zeta  Works"),
    (2, "Fits Brand", ""),
    (2, "Material", "garden rubber hose"),
    (3, BRAND, None),
    (3, "Material", None),
    (3, None, "steel"),
    (4, "mfg brand name", "Bolt Co"),
    (4, BRAND + " ", "Bolt Co"),
    (5, BRAND, ""),
    (6, BRAND, "Empty"),
    (60, "Unfilled", None),
    (61, None, None),
    (None, BRAND, "Saw"),
    (None, None, None),
    (None, None, None),
]

RESULTS = [
    (
        1,
        1,
        "live",
        "red bolts",
        2,
        "Zeta Garden Hose",
        timestamp_at(1),
        timestamp_at(1),
    ),
    (1, 2, "live", "red bolts", 1, "Acme Red Bolt", timestamp_at(1), timestamp_at(1)),
    (1, 2, "live", "red bolts", 1, "Acme Red Bolt", timestamp_at(1), timestamp_at(1)),
    (1, 5, "live", "red bolts", 1, "Acme Red Bolt", timestamp_at(1), timestamp_at(1)),
    (1, 6, "live", None, 6, "Nut", timestamp_at(1), timestamp_at(1)),
    (1, 11, "live", "red bolts", 3, None, timestamp_at(1), timestamp_at(1)),
    (
        2,
        1,
        "trial_a",
        "RED  bolts",
        1,
        "Acme Red Bolt",
        timestamp_at(23.99),
        timestamp_at(80),
    ),
    (
        2,
        3,
        "trial_a",
        "RED  bolts",
        None,
        "Bolt",
        timestamp_at(23.99),
        timestamp_at(80),
    ),
    (
        2,
        4,
        "trial_a",
        "RED  bolts",
        3,
        "Steel Pipe",
        timestamp_at(23.99),
        timestamp_at(80),
    ),
    (
        3,
        12,
        "trial_a",
        "red bolts",
        2,
        "Zeta Garden Hose",
        timestamp_at(24),
        timestamp_at(24),
    ),
    (4, 1, "live", "paint 1 pt", 7, "Saw", timestamp_at(30), timestamp_at(30)),
    (5, 1, "trial_b", "paint 1 pt", 4, "Paint", timestamp_at(31), timestamp_at(31)),
    (6, 1, "trial_b", "краска", 4, "Paint", timestamp_at(32), timestamp_at(32)),
    (7, 1, "trial_c", " ", 4, "Paint", timestamp_at(33), timestamp_at(33)),
    (8, 14, "live", "saw", 7, "Saw", timestamp_at(34), timestamp_at(34)),
    (9, 10, "trial_a", "saw", 7, "Saw", timestamp_at(35), timestamp_at(35)),
]

CHANGES = [
    (5, 1, BRAND, "Red Star", False, timestamp_at(10), timestamp_at(10)),
    (9, 1, BRAND, "Too Late", False, timestamp_at(9), timestamp_at(70)),
    (6, 2, BRAND, "Lost", False, timestamp_at(10), timestamp_at(10)),
    (7, 2, BRAND, "Ignored", True, timestamp_at(10), timestamp_at(10)),
    (7, 2, BRAND, "Ignored", True, timestamp_at(10), timestamp_at(10)),
    (1, 3, BRAND, None, False, timestamp_at(11), timestamp_at(11)),
    (2, 6, BRAND, "Empty", False, timestamp_at(12), timestamp_at(12)),
    (3, 7, BRAND, "Saw Co", False, timestamp_at(13), timestamp_at(13)),
    (4, 1, "Color", None, True, timestamp_at(14), timestamp_at(14)),
    (8, 70, BRAND, None, True, timestamp_at(15), timestamp_at(15)),
    (10, 2, "Material", None, False, timestamp_at(16), timestamp_at(16)),
]

FILES = [
    (
        1,
        "rated",
        b"ID,PRODUCT_UID,PRODUCT_TITLE,SEARCH_TERM,RELEVANCE\r\n"
        b'1,7.0,"caf\xe9 3"" pipe, steel", pipe ,2.33\r\n\r\n'
        b'2,,"two\r\nlines\n\nmore","N/A",\r\n'
        b'3,8,"c:\\",\\,.5\r\n'
        b"4,12.5,a,b,1\r\n5,#REF,a,b,1\r\n6,8,a,b,good\r\n7,8,a,b,1e0\r\n,8,a,b,1\r\n 8,8,a,b,1\r\n"
        b"9223372036854775807,-9223372036854775808,a,b,+3.\r\n9223372036854775808,1,a,b,1\r\n"
        b',,,,\r\nNA,"",null,None,nan\r\n,,\r\n \r\n1,2,3,4,5,6\r\n'
        b'1,7,"caf\xe9 3"" pipe, steel", pipe ,2.33',
    ),
    (
        2,
        "unrated",
        b'\nid,product_uid,product_title,search_term\n1,7,"""",""""""\n+2,07.00,\x85,na\n1,7,"""",""""""\n',
    ),
    (3, "unrated", b"id,product_uid,product_title,search_term\n"),
    (
        4,
        "descriptions",
        b'"product_uid","product\ndescription"\n7,"'
        + b'long ""text"",\n' * 3000
        + b'"\n8,NaN\n9\n""\n',
    ),
    (
        5,
        "attributes",
        b"product_uid,name,value\n7.0,MFG Brand Name,007\n,,\n8,,\n,Color,Red\n9,Size,1.50\n.,a,b\n",
    ),
    (6, "attributes", b"product_uid,name,value"),
]

EDGE_CASE_TABLES = {
    "rated_pairs": RATED,
    "unrated_pairs": UNRATED,
    "product_descriptions": DESCRIPTIONS,
    "product_attributes": ATTRIBUTES,
    "search_results": RESULTS,
    "attribute_changes": CHANGES,
    "input_files": FILES,
    "stop_words": [(word,) for word in ("a", "for", "in", "is", "it's", "the")],
    "word_vectors": [
        ("red", [1.0, 0, 0, 0.5, 0, 0, 0, 0, 0, 0.25]),
        ("bolt", [0, 1.0, 0.5, 0, 0, 0, 0, 0, 0, 0]),
        ("bolts", [0, 0.75, 0.5, 0, 0, 0, 0, 0, 0.125, 0]),
        ("acme", [-1.0, 0.5, None, 0, 0, 2.0, 0, 0, 0, 0]),
        ("zeta", [0.5, -0.5, 0.25]),
        ("works", [0.25, 0.5, 0.25]),
        ("hose", [0, 0, 0, 0, 1.0, 0, -0.5, 0, 0, 0]),
        ("garden", [0.0] * 10),
        ("nut", []),
        ("pipe", [0, 0, 0, 0, 0.75, 0, 0, 1.0, 0, 0]),
    ],
}
