"""Tests for PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from shelfscore.llm import queries
from shelfscore.llm.personal_data import PII_KINDS, find_personal_data
from tests.llm.corpus import make_corpus
from tests.support import assert_rows_equal, read_rows


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def plain_seeds(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


def collect_spans(extraction, is_seed: bool) -> list[tuple]:
    rows = extraction.spans.collect()
    return [
        (doc_id, [tuple(span[:3]) for span in spans if span.is_seed == is_seed])
        for doc_id, spans in rows
    ]


def test_seeds_match_reference_rules_on_fuzzed_text(spark):
    fragments = [*"_.@-+  \n🔨é7x", "a@b.c", "1.2.3.4", "256", "0001"]
    fragments += ["4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-0199"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    assert {span[0] for text in texts for span in plain_seeds(text)} == set(PII_KINDS)
    assert_rows_equal(
        collect_spans(find_personal_data(make_corpus(spark, texts), 1), True),
        enumerate(map(plain_seeds, texts)),
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seed_texts = [f"Please call me at +1 555 010 01{n:02d} soon" for n in range(30)]
    local_number_texts = [f"or call me at 555-01{n:02d}" for n in range(8)]
    hotline_texts = [f"Hotline: 555-01{n:02d}" for n in range(8)]
    unrelated_texts = [f"see order 77001{n}" for n in range(20)] + [
        "see order +1 555 010 0100",
        "call me at noon",
    ]
    texts = [
        "HOTLINE 020 7946 0000.",
        *seed_texts,
        *local_number_texts,
        *hotline_texts,
        *unrelated_texts,
    ]

    def collect_discovered(extraction) -> set[tuple]:
        return {
            (kind, texts[doc_id][start:end])
            for doc_id, spans in collect_spans(extraction, False)
            for kind, start, end in spans
        }

    first_round = {("phone", f"555-01{n:02d}") for n in range(8)}
    assert (
        collect_discovered(find_personal_data(make_corpus(spark, texts), 1, 0.75))
        == first_round
    )
    extraction = find_personal_data(make_corpus(spark, texts), 2, 0.75)
    assert collect_discovered(extraction) == first_round | {("phone", "020 7946 0000")}
    patterns = {row.pattern for row in extraction.patterns.collect()}
    assert {"me at _", "hotline _"} <= patterns and "order _" not in patterns


def test_handles_edge_case_rows(spark):
    long_text = "a" * 200_000 + " " + "1" * 200_000 + " x" + " 10.0.0.1;" * 5000
    rows = [
        (0, None),
        (1, ""),
        (2, "a@b.c"),
        (2, "a@b.c"),
        (None, "a@b.c"),
        (3, long_text),
    ]
    ip_spans = [
        ("ip", start, start + 8) for start in range(400_004, len(long_text), 10)
    ]
    expected = [
        (0, []),
        (1, []),
        *[(doc_id, [("email", 0, 5)]) for doc_id in (2, 2, None)],
        (3, ip_spans),
    ]
    assert_rows_equal(
        collect_spans(find_personal_data(make_corpus(spark, rows)), True), expected
    )
    assert find_personal_data(make_corpus(spark, [])).spans.count() == 0


def test_job_counts_and_hashes_seed_spans(spark, shop):
    expected = []
    for doc_id, text, *_ in read_rows(shop, "documents"):
        seeds = plain_seeds(text)
        serialized = ",".join(":".join(map(str, seed)) for seed in seeds)
        counts = [sum(seed[0] == kind for seed in seeds) for kind in PII_KINDS]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_rows_equal(queries.personal_data_spans(spark, shop), expected)
