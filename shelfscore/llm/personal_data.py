"""Detect personal data (PII) by bootstrapped contextual extraction (based on Agichtein and Gravano, 2000).

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. Their context words
become patterns, which form a bipartite graph with the values they match. Confidence is propagated iteratively:
a pattern is accepted if it mostly matches known entities of one kind, and an unlabelled identifier is labelled
if an accepted pattern matches it. This detects, for example, a local phone number after "call me at".
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.columns import running_totals
from shelfscore.llm.steps import store
from shelfscore.runtime.scratch import delete_materialized
from shelfscore.runtime.sizing import spread

# Seed regex for each PII kind. Lookbehinds and possessive quantifiers do not change the matches, but keep
# matching linear and avoid stack overflows on long runs of letters or digits.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(SEED_REGEXES)

# Candidate identifiers: a whole token containing a digit or an at sign, plus any trailing digit groups.
IDENTIFIER_REGEX = (
    r"(?<![\p{L}0-9_@])(?=[\p{L}_.:/+-]{0,64}+[0-9@])"
    r"[\p{L}0-9_@]++(?:[.:/+-]{1,2}+[\p{L}0-9_@]++|(?<=[0-9])\)? [0-9]++(?!\p{L}))*+"
)
MIN_IDENTIFIER_LENGTH = 6

# Patterns are built from the words within this many characters of a mention.
CONTEXT_LENGTH = 48

# An unlabelled value may be new PII or a false positive, so it counts against a pattern with reduced weight.
UNKNOWN_WEIGHT = 0.25


class ExtractionResult(NamedTuple):
    """``spans`` has (doc_id, spans) for every document, and ``patterns`` has (pattern, kind, confidence)."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, iterations: int = 3, min_confidence: float = 0.8
) -> ExtractionResult:
    """Return the PII spans in each document and the context patterns learned from the whole corpus.

    A span is (kind, start, end, is_seed, confidence), with code-point offsets and an exclusive end. Spans are sorted
    by kind in ``PII_KINDS`` order, then by start. Seeds are always kept and may overlap seeds of other kinds;
    inferred spans never overlap another span. Duplicate values count once per pattern. Ties between equally
    likely kinds go to the name that sorts last.

    Returns one result per input row, including duplicates and rows with a null doc_id. Null and empty texts have no
    spans, long texts are not truncated, and other columns are ignored. Empty input produces empty output.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    doc_mentions = store(
        _find_mentions(spread(docs.select("doc_id", "text"))), "mentions"
    )
    mentions = doc_mentions.select("row", F.inline("mentions"))
    graph = store(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct(),
        "pattern-graph",
    )
    seeds = mentions.filter("kind IS NOT NULL").select(
        "value", "kind", F.lit(1.0).alias("confidence")
    )
    entities, patterns = _bootstrap(graph, seeds, iterations, min_confidence)

    inferred = (
        mentions.filter("kind IS NULL")
        .drop("kind")
        .join(entities, "value")
        .groupBy("row")
        .agg(
            F.collect_list(
                _build_span(
                    F.struct("kind", "start", "end"), False, F.col("confidence")
                )
            ).alias("discovered")
        )
    )
    seed_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: _build_span(seed, True, F.lit(1.0)),
    )
    sorted_spans = F.sort_array(
        F.concat(seed_spans, F.coalesce("discovered", F.array()))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("place"))
    result = store(
        doc_mentions.join(inferred, "row", "left").select(
            "doc_id", spans.alias("spans")
        ),
        "personal-data",
    )
    delete_materialized(doc_mentions, graph, entities)
    return ExtractionResult(result, patterns)


def _build_span(mention: Column, is_seed: bool, confidence: Column) -> Column:
    return F.struct(
        F.array_position(F.lit(list(PII_KINDS)), mention["kind"]).alias("place"),
        *[mention[field].alias(field) for field in ("kind", "start", "end")],
        F.lit(is_seed).alias("is_seed"),
        confidence.alias("confidence"),
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and values; return the entities (value, kind, confidence) and accepted patterns."""
    entities = store(_select_most_likely_kind(seeds), "entities")
    superseded = []
    for _ in range(iterations):
        patterns = store(
            _score_patterns(graph, entities).filter(
                F.col("confidence") >= min_confidence
            ),
            "patterns",
        )
        if not superseded and patterns.isEmpty():
            break
        delete_materialized(entities, *superseded)
        candidates = graph.join(patterns, "pattern").select(
            "value", "kind", "confidence"
        )
        entities = store(_select_most_likely_kind(seeds.union(candidates)), "entities")
        superseded = [patterns]
    return entities, patterns


def _select_most_likely_kind(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _score_patterns(graph: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each pattern's dominant kind and its precision. One negative pseudocount penalizes rare patterns."""
    by_kind = (
        graph.join(entities, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            F.sum(F.col("confidence").cast("decimal(20, 9)"))
            .cast("double")
            .alias("support"),
            (
                F.count("confidence")
                + UNKNOWN_WEIGHT * F.count_if(F.isnull("confidence"))
            ).alias("trials"),
        )
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"),
        F.sum("trials").alias("trials"),
    )
    return scored.select(
        "pattern",
        "best.kind",
        (F.col("best.support") / (F.col("trials") + 1)).alias("confidence"),
    )


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return (doc_id, row, mentions) with all seeds, plus identifiers (null kind) that do not overlap a seed."""
    # Every regex requires a digit or an at sign, so this prefilter means most texts are scanned only once.
    text = F.col("text")
    prefiltered = docs.select(
        "doc_id", F.when(text.rlike("[0-9@]"), text).otherwise("").alias("text")
    )
    regexes = {**SEED_REGEXES, "identifier": IDENTIFIER_REGEX}
    segments = {
        name: F.struct(
            F.regexp_extract_all(text, F.lit(regex), 0).alias("values"),
            F.split(text, regex).alias("gaps"),
        )
        for name, regex in regexes.items()
    }
    matches = prefiltered.withColumns(segments).withColumns(
        {name: _locate_matches(F.col(name)) for name in regexes}
    )
    seeds = [
        _with_kind(F.filter(kind, _get_validator(kind)), kind) for kind in PII_KINDS
    ]
    candidates = F.filter(
        "identifier",
        lambda mention: F.length(mention["value"]) >= MIN_IDENTIFIER_LENGTH,
    )
    ordered = matches.select(
        "doc_id",
        F.sort_array(F.concat(*seeds, _with_kind(candidates, None))).alias("mentions"),
    )
    return _drop_overlapping_unknowns(ordered).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _locate_matches(segments: Column) -> Column:
    """Return (start, end, value, patterns) for each match, given a text split into matches and surrounding gaps."""
    values = segments["values"]
    gaps = segments["gaps"]
    end_offsets = running_totals(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    )
    return F.transform(
        end_offsets,
        lambda end, i: F.struct(
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            _extract_context_patterns(gaps[i], gaps[i + 1]).alias("patterns"),
        ),
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Extract a mention's "a _", "a b _", "a _ c" and "_ c d" patterns, where those words exist on the same line."""

    def extract_words(context: Column, regex: str) -> Column:
        matched = F.regexp_extract(F.lower(context), regex, 1)
        return F.nullif(F.regexp_replace(matched, r"\P{L}+", " "), F.lit(""))

    left = F.right(before, F.lit(CONTEXT_LENGTH))
    right = F.left(after, F.lit(CONTEXT_LENGTH))
    word, sep = r"\p{L}++", r"[^\p{L}0-9\n]++"
    prev_word, prev_bigram = (
        extract_words(left, rf"({regex}){sep}\z") for regex in (word, word + sep + word)
    )
    next_word, next_bigram = (
        extract_words(right, rf"\A{sep}({regex})")
        for regex in (word, word + sep + word)
    )
    return F.array_compact(
        F.array(
            F.concat(prev_word, F.lit(" _")),
            F.concat(prev_bigram, F.lit(" _")),
            F.concat(prev_word, F.lit(" _ "), next_word),
            F.concat(F.lit("_ "), next_bigram),
        )
    )


def _with_kind(mentions: Column, kind: str | None) -> Column:
    return F.transform(
        mentions, lambda mention: mention.withField("kind", F.lit(kind).cast("string"))
    )


def _drop_overlapping_unknowns(df: DataFrame) -> DataFrame:
    """Drop unlabelled mentions that overlap a seed. They never overlap each other, so any overlap is with a seed."""
    mentions = F.col("mentions")

    def should_keep(mention: Column, i: Column) -> Column:
        no_overlap_before = F.coalesce(
            F.get("reach", i - 1) <= mention["start"], F.lit(True)
        )
        no_overlap_after = F.coalesce(
            F.get(mentions, i + 1)["start"] >= mention["end"], F.lit(True)
        )
        return mention["kind"].isNotNull() | (no_overlap_before & no_overlap_after)

    # Wrap in explode so the running maximum end offset is computed once per row rather than once per mention.
    with_max_end = df.withColumn(
        "reach", F.explode(F.array(running_totals(mentions["end"], F.greatest)))
    )
    return with_max_end.select(
        "doc_id", F.filter(mentions, should_keep).alias("mentions")
    )


def _get_validator(kind: str) -> Callable[[Column], Column]:
    def is_valid(mention: Column) -> Column:
        digits = F.regexp_replace(mention["value"], "[^0-9]", "")
        if kind == "ip":
            return F.forall(
                F.split(mention["value"], r"\."),
                lambda octet: octet.try_cast("double") <= 255,
            )
        if kind == "card":
            return F.length(digits).between(13, 19) & _passes_luhn(digits)
        if kind == "phone":
            return F.length(digits).between(9, 15)
        return F.lit(True)

    return is_valid


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: digit.try_cast("int") * (1 + i % 2),
    )
    checksum = F.aggregate(
        doubled,
        F.lit(0),
        lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
    )
    return checksum % 10 == 0
