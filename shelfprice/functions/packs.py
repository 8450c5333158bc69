"""Pack sizes read from product names, as native Column expressions.

``parse_pack_size`` returns ``struct<value double, unit string, count bigint>``
and applies, in priority order, the first rule that matches (searches are
leftmost, case-sensitive and have no word boundaries; ``N`` is an integer,
``D`` an integer or decimal with a point, optional white space between parts):

1. piece count: ``N`` then un, pieces, dozen, unit, meia dúzia, par, rolos or
   doses (tried in that order) -> (12·N for dozen and meia dúzia, word, N);
2. length, only when the name holds an ``m`` but no ``ml``: ``N`` then mt or m
   -> (null, word, N);
3. volume multipack ``N x N`` then cl or ml -> (second N, unit, first N);
4. weight multipack ``N x D`` then kg, g, l or ml -> (D, unit, N);
5. single measure ``D`` then kg, g, l or ml -> (D, unit, null).

``standardize_pack_size`` turns that into ``struct<amount, amount_unit,
pieces>``: kg and l become g and ml times 1000, g and ml stay; piece words give
a count; anything else gives nothing.  A multipack keeps its single-item amount.

The ``corrected`` reading fixes the known misreadings: it ignores case, takes
``×`` for ``x`` and a decimal comma for a point, requires word boundaries (a
number may not follow a letter or digit, a unit may not be followed by a
letter), reads ``cl`` as 10 ml everywhere, multiplies multipacks out (4x125g is
500 g) and counts 6 pieces per half dozen and 12 per dozen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit words of the piece-count rule, in the order they are tried.
PIECE_WORDS = ("un", "pieces", "dozen", "unit", r"meia\s*dúzia", "par", "rolos", "doses")
# Parsed units that standardise to a piece count.
PIECE_UNITS = ("unit", "un", "par", "pieces", "dozen", "meia dúzia", "rolos", "doses")
# Grams and millilitres per parsed unit.
MASS_FACTORS = {"kg": 1000.0, "g": 1.0}
VOLUME_FACTORS = {"l": 1000.0, "ml": 1.0}

DEFAULT_RULES = {
    "piece": rf"(?U)(\d+)\s*({'|'.join(PIECE_WORDS)})",
    "length": rf"(?U)(\d+)\s*(mt|m)",
    "volume_pack": rf"(?U)(\d+)\s*x\s*(\d+)\s*(cl|ml)",
    "weight_pack": rf"(?U)(\d+)\s*x\s*(\d+(?:\.\d+)?)\s*(kg|g|l|ml)",
    "single": rf"(?U)(\d+(?:\.\d+)?)\s*(kg|g|l|ml)",
}

# Corrected reading: case-insensitive, word-bounded, decimal comma, × sign, cl.
_NUM_START = r"(?<![\p{L}\p{Nd}])"
_UNIT_END = r"(?!\p{L})"
_DEC = r"(\d+(?:[.,]\d+)?)"
CORRECTED_RULES = {
    "half_dozen": rf"(?iU){_NUM_START}(?:(\d+)\s*)?(meia\s*dúzia){_UNIT_END}",
    "piece": rf"(?iU){_NUM_START}(\d+)\s*(un|pieces|dozen|unit|par|rolos|doses){_UNIT_END}",
    "length": rf"(?iU){_NUM_START}(\d+)\s*(mt|m){_UNIT_END}",
    "volume_pack": rf"(?iU){_NUM_START}(\d+)\s*[x×]\s*{_DEC}\s*(cl|ml){_UNIT_END}",
    "weight_pack": rf"(?iU){_NUM_START}(\d+)\s*[x×]\s*{_DEC}\s*(kg|g|l){_UNIT_END}",
    "single": rf"(?iU){_NUM_START}{_DEC}\s*(kg|g|l|ml|cl){_UNIT_END}",
}


def _grab(name: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(name, pattern, group)


def _count(text: Column) -> Column:
    return text.try_cast("bigint")


def _triple(value, unit, count) -> Column:
    return F.struct(
        value.cast("double").alias("value"),
        unit.cast("string").alias("unit"),
        count.cast("bigint").alias("count"),
    )


def parse_pack_size(name: Column) -> Column:
    """Default reading of a name: ``struct<value, unit, count>``, all null
    when no rule matches or the name is null."""
    r = DEFAULT_RULES
    null = F.lit(None)
    piece_n = _count(_grab(name, r["piece"], 1))
    piece_unit = _grab(name, r["piece"], 2)
    piece_value = F.when(piece_unit.isin("dozen", "meia dúzia"), piece_n * 12)
    has_length = name.contains("m") & ~name.contains("ml") & name.rlike(r["length"])
    return (
        F.when(name.rlike(r["piece"]), _triple(piece_value, piece_unit, piece_n))
        .when(
            has_length,
            _triple(null, _grab(name, r["length"], 2), _count(_grab(name, r["length"], 1))),
        )
        .when(
            name.rlike(r["volume_pack"]),
            _triple(
                _grab(name, r["volume_pack"], 2).try_cast("double"),
                _grab(name, r["volume_pack"], 3),
                _count(_grab(name, r["volume_pack"], 1)),
            ),
        )
        .when(
            name.rlike(r["weight_pack"]),
            _triple(
                _grab(name, r["weight_pack"], 2).try_cast("double"),
                _grab(name, r["weight_pack"], 3),
                _count(_grab(name, r["weight_pack"], 1)),
            ),
        )
        .when(
            name.rlike(r["single"]),
            _triple(_grab(name, r["single"], 1).try_cast("double"), _grab(name, r["single"], 2), null),
        )
        .otherwise(_triple(null, null, null))
    )


def _standard(amount, unit, pieces) -> Column:
    return F.struct(
        amount.cast("double").alias("amount"),
        unit.cast("string").alias("amount_unit"),
        pieces.cast("bigint").alias("pieces"),
    )


def standardize_pack_size(parsed: Column) -> Column:
    """``struct<value, unit, count>`` to ``struct<amount, amount_unit, pieces>``."""
    value, unit, count = parsed["value"], parsed["unit"], parsed["count"]
    null = F.lit(None)
    factor = F.when(unit == "kg", 1000.0).when(unit == "l", 1000.0).otherwise(1.0)
    return (
        F.when(unit.isin(*MASS_FACTORS), _standard(value * factor, F.lit("g"), null))
        .when(unit.isin(*VOLUME_FACTORS), _standard(value * factor, F.lit("ml"), null))
        .when(unit.isin(*PIECE_UNITS), _standard(null, null, count))
        .otherwise(_standard(null, null, null))
    )


def _decimal(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).try_cast("double")


def _amount(value: Column, unit_text: Column) -> Column:
    """Amount of a corrected single measure, with its standard unit."""
    unit = F.lower(unit_text)
    grams = F.when(unit == "kg", value * 1000.0).when(unit == "g", value)
    millis = (
        F.when(unit == "l", value * 1000.0)
        .when(unit == "ml", value)
        .when(unit == "cl", value * 10.0)
    )
    return F.when(
        unit.isin("kg", "g"), _standard(grams, F.lit("g"), F.lit(None))
    ).otherwise(_standard(millis, F.lit("ml"), F.lit(None)))


def corrected_pack_amount(name: Column) -> Column:
    """Corrected reading of a name, already standardised:
    ``struct<amount, amount_unit, pieces>``."""
    r = CORRECTED_RULES
    null = F.lit(None)
    half_n = F.coalesce(_count(_grab(name, r["half_dozen"], 1)), F.lit(1))
    piece_n = _count(_grab(name, r["piece"], 1))
    piece_word = F.lower(_grab(name, r["piece"], 2))
    pieces = F.when(piece_word == "dozen", piece_n * 12).otherwise(piece_n)
    lower = F.lower(name)
    has_length = lower.contains("m") & ~lower.contains("ml") & name.rlike(r["length"])

    def whole_pack(rule: str) -> Column:
        item = _amount(_decimal(_grab(name, rule, 2)), _grab(name, rule, 3))
        return _standard(item["amount"] * _count(_grab(name, rule, 1)).cast("double"), item["amount_unit"], null)

    single = _amount(_decimal(_grab(name, r["single"], 1)), _grab(name, r["single"], 2))
    # The piece rule takes the leftmost piece word of either kind.
    half_start = F.regexp_instr(name, F.lit(r["half_dozen"]))
    piece_start = F.regexp_instr(name, F.lit(r["piece"]))
    half_first = (half_start > 0) & ((piece_start == 0) | (half_start < piece_start))
    return (
        F.when(half_first, _standard(null, null, half_n * 6))
        .when(piece_start > 0, _standard(null, null, pieces))
        .when(has_length, _standard(null, null, null))
        .when(name.rlike(r["volume_pack"]), whole_pack(r["volume_pack"]))
        .when(name.rlike(r["weight_pack"]), whole_pack(r["weight_pack"]))
        .when(name.rlike(r["single"]), single)
        .otherwise(_standard(null, null, null))
    )


def unit_price(price: Column, amount: Column) -> Column:
    """Price per gram or millilitre; null when the amount is null or zero."""
    return F.when(amount != 0, F.try_divide(price, amount))
