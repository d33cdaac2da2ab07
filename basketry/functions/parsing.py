"""Typed parsing of raw text fields with Spark's built-in expressions.

All functions return ``Column`` expressions, so they run inside whole-stage
codegen. Invalid text yields NULL instead of failing the job, whatever the
session's ANSI setting, because every cast is a ``try_cast`` behind a
pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer id: optional sign and digits only ('1.5', '7.0', 'TX7' are not ids).
ID_PATTERN = r"^[+-]?[0-9]+$"

# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A bare JSON number as it appears in the text, used to keep its literal form.
JSON_NUMBER = r"(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)"


# What may stand inside an object that holds no other: anything but braces, and strings with any content.
_OBJECT_BODY = r'(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+'

# The pieces of a line: a string, the start of an object that is a value, a brace or lone quote, other text.
_PIECE = r'"(?:[^"\\]++|\\.)*+"|[:,\[]\s*+\{|[{}"]|[:,\[]|[^{}":,\[]++'

# A line as the logs nearly always have it: one object of strings, without blanks, escapes or further braces.
PLAIN_LINE = r'^\{"[^"\\{}]*+":"[^"\\{}]*+"(?:,"[^"\\{}]*+":"[^"\\{}]*+")*+\}\z'

# A text that is one object with no other in it.
ONE_OBJECT = r"^\{" + _OBJECT_BODY + r"\}\z"


def parse_id(text: Column | str) -> Column:
    """Text to BIGINT: trimmed sign-and-digits that fit 64 bits, else NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Text to DECIMAL(precision, scale), rounded half up; NULL when invalid or too large."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def round_half_up(value: Column, scale: int, precision: int = 18) -> Column:
    """Round a decimal expression half up and fix its type to DECIMAL(precision, scale)."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def mean_half_up(total: Column, count: Column, scale: int = 2, precision: int = 18) -> Column:
    """``total / count`` rounded half up to ``scale`` places, NULL when ``count`` is 0.

    The division runs in decimal with 20 fractional digits, so rounding the
    quotient once gives the exactly rounded mean.
    """
    quotient = F.try_divide(total.cast("decimal(20,2)"), count.cast("decimal(20,0)"))
    return round_half_up(quotient, scale, precision)


def _without_inner_objects(text: Column) -> Column:
    """``text`` with ``null`` for every object that is a value in another, however deep they nest.

    A brace or quote out of place leaves a brace, so that the result is no complete object either.
    """
    def step(seen: Column, piece: Column) -> Column:
        depth, opens = seen["depth"], piece.endswith("{")
        inner = opens & (F.length(piece) > 1)
        shown = (F.when(depth < 1, piece).when(piece.isin("{", '"'), F.lit("{"))
                 .when(depth == 1, F.when(inner, F.concat(F.substring(piece, 1, 1), F.lit("null"))).otherwise(piece))
                 .otherwise(F.lit("")))
        deeper = F.when(opens, 1).when(piece == "}", -1).otherwise(0)
        return F.struct((depth + deeper).alias("depth"), F.concat(seen["text"], shown).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), start, step, lambda seen: seen["text"])


def select_json_fields(df: DataFrame, line: str, keys: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per input row with the named top-level JSON fields of ``line`` as text.

    A string value gives its unescaped text; a bare number gives its literal
    text exactly as written (``98.610`` stays ``98.610``); a missing key or
    JSON ``null`` gives NULL. A line that is not one complete JSON object
    (empty, truncated, ``null``, an array, plain text) gives NULL for every key.

    The line is parsed once by ``json_tuple``. Its values are final for a line that one
    pattern finds to be plain, as nearly all are. Only other lines are examined further: the generator re-renders bare
    numbers through a double, so for a value that is not a quoted string the
    literal is read back from the line with a regular expression.
    """
    keep = keep or []
    tmp = [f"_json_{i}" for i in range(len(keys))]
    parsed = df.select(F.col(line), *keep, F.json_tuple(F.col(line), *keys).alias(*tmp))
    parsed = parsed.withColumn("_plain", F.coalesce(F.col(line).rlike(PLAIN_LINE), F.lit(False)))
    text = F.when(~F.col("_plain"), F.btrim(F.col(line), F.lit(" \t\r\n")))
    is_object = text.startswith("{") & text.endswith("}")
    # Keys of inner objects must not be taken for the line's own, and nothing may follow the object. Few lines have further braces:
    # one that opens after the first character, or one that closes before the last.
    has_more = is_object & ((F.locate("{", text, 2) > 0) | (F.instr(text, "}") < F.length(text)))
    parsed = parsed.select("*", F.when(has_more, _without_inner_objects(text)).otherwise(text).alias("_flat"), has_more.alias("_more"),
                           is_object.alias("_object"))
    text = F.col("_flat")
    is_object = F.col("_object") & (~F.col("_more") | text.rlike(ONE_OBJECT))
    out = []
    for key, name in zip(keys, tmp):
        value = F.col(name)
        literal = F.regexp_extract(text, rf'(?<!\\)"{key}"\s*:\s*{JSON_NUMBER}\s*[,}}]', 1)
        fixed = (F.when(text.contains(f'"{key}":"'), value)
                 .otherwise(F.coalesce(F.nullif(literal, F.lit("")), value)))
        out.append(F.when(F.col("_plain"), value).when(is_object & value.isNotNull(), fixed).alias(key))
    return parsed.select(*out, *keep)
