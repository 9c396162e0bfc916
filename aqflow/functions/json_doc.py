"""Strict JSON decoding on the JVM, built on Spark's VARIANT type.

Topic messages and lookup responses are JSON text. The service accepts a text only
when it holds exactly one JSON value: white space may surround it, anything else
after it is an error, and the bare number literals NaN, Infinity and -Infinity are
allowed (as Python's json module allows them). Spark's own readers are looser
(`from_json` ignores trailing text and accepts single quotes unless told not to),
so the rules are composed here from built-in expressions:

* The text is parsed as the only element of a JSON array, ``'[' || text || ']'``.
  Trailing text then lands inside the array and fails the strict Variant parser,
  and a second top-level value shows up as a second element.
* A text with an unmatched ``]`` could close that array early; such texts are also
  parsed inside an object wrapper, where the stray bracket fails.
* Only when the strict parse fails is the text retried with each bare non-finite
  literal rewritten to a marked string, which the field accessors turn back into
  the floating-point value.

Telling the type of every value costs far more than parsing the text. Most messages are
flat objects with the expected types, which `flat_object` reads in one typed pass; it
gives up on all others, and they go the way above.

Everything stays in Catalyst expressions: no Python runs per record.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# A bare non-finite literal standing where a JSON value may stand, and not inside a
# string: only whole strings follow it.
_NONFINITE_LITERAL = r"(?<=[\[:,])([ \t\n\r]*)(NaN|Infinity|-Infinity)(?=[ \t\n\r]*[,\]}](?:[^\"]++|\"(?:[^\"\\]++|\\.)*+\")*+\z)"
# Non-finite literals are rewritten to strings that start with this mark.
NONFINITE_MARK = "\u0000non-finite number\u0000"
_NONFINITE_REPLACEMENT = r'$1"\\u0000non-finite number\\u0000$2"'

# One object and nothing after it, its values all strings, numbers or words, its keys written
# without escapes. The keys put in for %s hold strings. Left out is a negative zero, whose sign
# the parser of typed values keeps and VARIANT drops. Other errors are left to the parser.
_FLAT_OBJECT = (
    r"\A\s*+\{(?:\s*+\"(?!(?:%s)\"\s*+:\s*+[^\"\s])[^\"\\]*+\"\s*+:\s*+"
    r"(?:\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\"|(?!-0[.0]*+[^0-9])[^\"\s,:\[\]{}\\]++)\s*+,?)*+\}[ \t\n\r]*+\z"
)
# The typed parser as strict as the VARIANT parser.
_BROKEN = "_broken"
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it.

    Unlike a projection of its own, it runs only for rows that need the result: inside a
    condition or `coalesce`, say.
    """
    return F.get(F.transform(F.array(value), lambda held: use(held)), F.lit(0))


def _relaxed(text: Column) -> Column:
    return F.regexp_replace(text, _NONFINITE_LITERAL, _NONFINITE_REPLACEMENT)


def _wrapped(text: Column) -> Column:
    strict = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    relaxed = F.try_parse_json(F.concat(F.lit("["), _relaxed(text), F.lit("]")))
    return F.coalesce(strict, relaxed)


def _is_single(text: Column, wrapped: Column) -> Column:
    single = wrapped.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull()
    no_stray_closer = (F.instr(text, "]") == 0) | F.try_parse_json(
        F.concat(F.lit('{"k":'), _relaxed(text), F.lit("}"))
    ).isNotNull()
    return single & no_stray_closer


def starts_object(text: Column) -> Column:
    """True when the first non-white-space character of `text` opens an object."""
    return F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1) == F.lit("{")


def json_value(text: Column) -> Column:
    """The single JSON value held by `text`, wrapped in a one-element array.

    Null when `text` is null, empty, not JSON, followed by anything but white
    space, or more than one value. The value stays inside the parsed array (so it
    is not copied); read it with `member`, whose paths step into element 0.
    """
    return bound(_wrapped(text), lambda wrapped: F.when(_is_single(text, wrapped), wrapped))


def json_object(text: Column) -> Column:
    """The JSON object held by `text` (wrapped, see `json_value`); else null."""
    return F.when(starts_object(text), json_value(text))


def with_json_object(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add `out_col`: the JSON object held by column `text_col` (see `json_value`).

    The text is parsed once, in its own projection, and the checks read the
    parsed value.
    """
    text = F.col(text_col)
    parsed = df.select("*", F.when(starts_object(text), _wrapped(text)).alias("_wrapped"))
    wrapped = F.col("_wrapped")
    return parsed.select(*df.columns, F.when(_is_single(text, wrapped), wrapped).alias(out_col))


def flat_object(text: Column, layout: T.StructType) -> Column:
    """The members `layout` names of the flat JSON object in `text`, read in one typed pass.

    `layout` holds strings, doubles and integers. The struct's last field, `_broken`, is null
    when every value had its type; an absent key gives null, like a null value. The whole struct
    is null for texts that are no flat object or have another type where a string belongs. Neither
    says that the text is wrong: `json_object` tells.
    """
    strings = "|".join(re.escape(f.name) for f in layout if isinstance(f.dataType, T.StringType))
    typed = T.StructType([*layout, T.StructField(_BROKEN, T.StringType())])
    return F.when(text.rlike(_FLAT_OBJECT % strings), F.from_json(text, typed, _STRICT))


def with_text_member(df: DataFrame, text_col: str, key: str, out_col: str) -> DataFrame:
    """Add `out_col`: the string under `key` of the JSON object held by `text_col`, or null.

    The text is parsed once, also when the result is filtered: the column comes out of a
    one-row generator, below which Catalyst pushes no filter.
    """
    docs = with_json_object(df, text_col, "_doc")
    values = docs.select(*df.columns, member(F.col("_doc"), key).alias("_value"))
    text = F.when(kind(F.col("_value")) == "string", as_string(F.col("_value")))
    return values.select(*df.columns, F.inline_outer(F.array(F.struct(text.alias(out_col)))))


def object_keys(text: Column) -> Column:
    """The top-level keys of the JSON object in `text`, in text order.

    Meant for texts already known to hold one object (see `json_object`).
    """
    return F.json_object_keys(_relaxed(text))


def member_path(*keys: str | int) -> str:
    """The Variant path of nested members of a wrapped document (see `json_value`).

    Text keys name object members, integers array elements.
    """
    steps = [f"[{k}]" if isinstance(k, int) else "['" + k.replace("'", "\\'") + "']" for k in keys]
    return "$[0]" + "".join(steps)


def member(doc: Column, *keys: str | int) -> Column:
    """The VARIANT under `keys` in `doc`; SQL null when a key is absent."""
    return F.variant_get(doc, member_path(*keys), "variant")


def members(doc: Column, keys: tuple[str, ...]) -> Column:
    """The top-level members `keys` of a wrapped document, as a struct of VARIANTs.

    One pass over the object reads them all. A member is SQL null when its key is
    absent and a VARIANT null when the JSON value is null.
    """
    fields = ", ".join("`" + k.replace("`", "``") + "`: variant" for k in keys)
    return F.try_variant_get(doc, "$[0]", f"struct<{fields}>")


def kind_of(schema: Column, value: Column) -> Column:
    """Classify a VARIANT from its `schema_of_variant` text.

    One of: absent (no such key), null, string, integer (a JSON number written
    without fraction or exponent), number (any other finite number), nonfinite
    (a bare NaN or infinity), other (boolean, array, object).
    """
    marked = F.try_variant_get(value, "$", "string").startswith(NONFINITE_MARK)
    return (
        F.when(schema.isNull(), F.lit("absent"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.when(marked, F.lit("nonfinite")).otherwise(F.lit("string")))
        .when(schema.isin(*_INTEGRAL_KINDS), F.lit("integer"))
        .when(
            (schema == "DOUBLE") | (schema == "FLOAT") | schema.startswith("DECIMAL"),
            F.lit("number"),
        )
        .otherwise(F.lit("other"))
    )


def kind(value: Column) -> Column:
    """`kind_of` for a VARIANT (computes its schema text on the spot)."""
    return kind_of(F.schema_of_variant(value), value)


def as_double(value: Column, value_kind: Column | None = None) -> Column:
    """A JSON number as a 64-bit float, non-finite literals included.

    Given the value's kind, only the matching conversion runs.
    """
    plain = F.try_variant_get(value, "$", "double")
    nonfinite = F.substring(F.try_variant_get(value, "$", "string"), len(NONFINITE_MARK) + 1, 16).try_cast("double")
    if value_kind is None:
        return F.coalesce(plain, F.when(kind(value) == "nonfinite", nonfinite))
    return F.when(value_kind == "nonfinite", nonfinite).otherwise(plain)


def as_string(value: Column) -> Column:
    """A JSON string's text."""
    return F.try_variant_get(value, "$", "string")


def as_int(value: Column) -> Column:
    """A JSON integer as a 32-bit integer; null when it does not fit."""
    return F.try_variant_get(value, "$", "int")
