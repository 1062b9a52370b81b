"""Extract sizes such as '1-1/2 in.', '0.5 inch', '12in' or '2x4' from text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

INCHES_PER_FOOT = 12

# Units used for hardware products, as (canonical unit, conversion factor, aliases).
UNITS = (
    ("in", 1, ("in", "inch", "inches", '"', "''", "”", "″")),
    ("in", INCHES_PER_FOOT, ("ft", "foot", "feet", "'", "′")),
    ("in", 36, ("yd", "yard", "yards")),
    ("in", 1 / 25.4, ("mm", "millimeter", "millimeters")),
    ("in", 1 / 2.54, ("cm", "centimeter", "centimeters")),
    ("in", 1 / 0.0254, ("m", "meter", "meters")),
    ("sq ft", 1, ("sq ft", "square foot", "square feet")),
    ("cu ft", 1, ("cu ft", "cubic foot", "cubic feet")),
    ("gal", 1, ("gal", "gallon", "gallons")),
    ("gal", 1 / 4, ("qt", "quart", "quarts")),
    ("gal", 1 / 8, ("pt", "pint", "pints")),
    ("gal", 1 / 128, ("fl oz",)),
    ("gal", 1 / 3.785411784, ("l", "liter", "liters")),
    ("lb", 1, ("lb", "lbs", "pound", "pounds")),
    ("lb", 1 / 16, ("oz", "ounce", "ounces")),
    ("lb", 1 / 0.45359237, ("kg",)),
    ("volt", 1, ("v", "volt", "volts")),
    ("amp", 1, ("a", "amp", "amps")),
    ("watt", 1, ("w", "watt", "watts")),
    ("watt", 1000, ("kw",)),
    ("btu", 1, ("btu", "btus")),
    ("lumen", 1, ("lumen", "lumens")),
    ("piece", 1, ("pc", "pcs", "piece", "pieces")),
    ("pack", 1, ("pk", "pack")),
    ("tier", 1, ("tier", "tiers")),
)
UNICODE_FRACTIONS = {
    "¼": "1/4",
    "½": "1/2",
    "¾": "3/4",
    "⅛": "1/8",
    "⅜": "3/8",
    "⅝": "5/8",
    "⅞": "7/8",
}

# Relative tolerance for comparing sizes, since converted sizes are often rounded (19 mm for 3/4 in.).
TOLERANCE = 0.005

_UNIT_ALIASES = {
    alias: (unit, factor) for unit, factor, aliases in UNITS for alias in aliases
}
_NUMBER = r"(?>(?:\d+[- ]+)?\d+/\d+|\d{1,3}(?:,\d{3})+|\d*\.\d+|\d+)"
_UNIT = "|".join(
    alias.replace(" ", r"\.? ?")
    for alias in sorted(_UNIT_ALIASES, key=len, reverse=True)
)
# A size may directly follow a word or an 'x', but digits in a model code like 'TH80581' or a gauge
# like '#8' must not match.
_START = r"(?=[\d.])(?:(?<![\p{L}\d./#])|(?<=\p{L}{3})|(?<=\p{L}\.)|(?<=[^\p{L}]x))"
_EXTRA_DIMENSION = rf"(?: ?x ?{_NUMBER})"
# Exclude false unit matches: the 'in' of '3-in-1', the 'w' of 'w/' (with), and a standalone 'a'.
_FALSE_UNIT_GUARD = r"(?!in[- ]1(?![\d/.-])|w/|(?<= )a(?!mp))"
# Only an inch mark may be directly followed by a word, though any unit may be followed by an 'x'.
# The single-letter units 'a', 'm' and 'l' must not be followed by a digit.
_END = r'(?:(?<=")|(?![\p{L}&&[^x]])(?!(?<=\P{L}[aml])\d))'
_SIZE = rf"{_START}({_NUMBER})(?=({_EXTRA_DIMENSION}*+)[- ]?{_FALSE_UNIT_GUARD}({_UNIT}){_END})"
_DIMENSIONS_WITHOUT_UNIT = rf"{_START}{_NUMBER}{_EXTRA_DIMENSION}++(?![- ]?{_FALSE_UNIT_GUARD}(?:{_UNIT}){_END})"
# A count before the word 'in', as in 'pack of 4 in white'.
_COUNT_BEFORE_IN = r"(?<= of )\d+(?= in \p{L})"


def _normalize_size_text(text: Column | str) -> Column:
    normalized = F.lower(text)
    for symbol, fraction in UNICODE_FRACTIONS.items():
        normalized = F.replace(normalized, F.lit(symbol), F.lit(f" {fraction}"))
    normalized = F.regexp_replace(
        F.regexp_replace(normalized, r"(?U)\s+", " "), _COUNT_BEFORE_IN, ""
    )
    return F.regexp_replace(normalized, _DIMENSIONS_WITHOUT_UNIT, '$0"')


def _parse_amount(number: Column) -> Column:
    def add_part(total: Column, part: Column) -> Column:
        numerator = F.substring_index(part, "/", 1).try_cast("double")
        denominator = F.when(
            part.contains("/"), F.substring_index(part, "/", -1).try_cast("double")
        ).otherwise(1.0)
        return total + F.try_divide(numerator, denominator)

    return F.aggregate(
        F.split(F.replace(number, F.lit(",")), "[- ]+"), F.lit(0.0), add_part
    )


def _unit_conversion_map() -> Column:
    entries = ";".join(
        f"{alias.replace(' ', '')}={unit}:{factor}"
        for alias, (unit, factor) in _UNIT_ALIASES.items()
    )
    return F.str_to_map(F.lit(entries), F.lit(";"), F.lit("="))


def _parse_size(number: Column, extra_dimensions: Column, unit_alias: Column) -> Column:
    conversion = _unit_conversion_map()[F.translate(unit_alias, ". ", "")]
    unit = F.substring_index(conversion, ":", 1)
    factor = F.substring_index(conversion, ":", -1).cast("double")
    may_be_inches = (
        (extra_dimensions != "") & (unit == "in") & (factor == INCHES_PER_FOOT)
    )
    return F.struct(
        unit.alias("unit"),
        F.round(_parse_amount(number) * factor, 6).alias("amount"),
        F.when(may_be_inches, F.round(_parse_amount(number), 6)).alias("alternative"),
    )


def extract_sizes(text: Column | str) -> Column:
    """Extract the distinct sizes in a text as ``array<struct<unit, amount, alternative>>`` in canonical units.

    All dimensions of '12 x 24 in.' use the trailing unit, and dimensions with no unit default to inches. If the
    trailing unit is feet, earlier dimensions also get an ``alternative`` amount read as inches: '4 x 8 ft' is a
    sheet measured in feet, but '2 x 4 x 8 ft' is a stud with a 2 x 4 in. cross-section.
    """

    def parse_sizes(normalized: Column) -> Column:
        matches = F.arrays_zip(
            *[
                F.regexp_extract_all(normalized, F.lit(_SIZE), group)
                for group in (1, 2, 3)
            ]
        )
        sizes = F.transform(
            matches, lambda match: _parse_size(match["0"], match["1"], match["2"])
        )
        return F.filter(sizes, lambda size: size["amount"] > 0)

    has_number = F.rlike(text, F.lit(f"[0-9{''.join(UNICODE_FRACTIONS)}]"))
    return F.when(
        has_number,
        F.array_distinct(
            F.transform(F.array(_normalize_size_text(text)), parse_sizes)[0]
        ),
    ).otherwise(F.array())


def is_same_size(size: Column, other: Column) -> Column:
    """Check whether two sizes in the same unit match within tolerance, including their alternative amounts."""

    def candidate_amounts(measure: Column) -> list[Column]:
        return [
            measure["amount"],
            F.coalesce(measure["alternative"], measure["amount"]),
        ]

    return reduce(
        or_,
        [
            F.abs(a - b) <= TOLERANCE * F.greatest(a, b)
            for a in candidate_amounts(size)
            for b in candidate_amounts(other)
        ],
    )
