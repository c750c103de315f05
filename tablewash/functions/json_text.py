"""Strict JSON parsing on top of Spark's lenient built-in functions."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_MARKER = "~"
# Spark's parser has a nesting depth limit of 1000.
_MAX_NESTING_DEPTH = 900

# Regexes for JSON tokens, and for containers that hold only scalars and empty containers.
_WHITESPACE = r"[ \t\n\r]*+"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_LEAF = rf"{_WHITESPACE}(?:{_VALID_STRING}|{_NUMBER}|true|false|null|\[{_WHITESPACE}]|\{{{_WHITESPACE}}}){_WHITESPACE}"
_MEMBER = rf"{_WHITESPACE}{_VALID_STRING}{_WHITESPACE}:{_LEAF}"
_FLAT_CONTAINER = rf"(\[){_LEAF}(?:,{_LEAF})*+(])|(\{{){_MEMBER}(?:,{_MEMBER})*+(}})"


def strip_code_fences(text: Column) -> Column:
    """Remove Markdown code fences and surrounding whitespace."""
    stripped = F.replace(F.replace(text, F.lit("```json")), F.lit("```"))
    return F.btrim(stripped, F.lit(string.whitespace))


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one JSON value; never null.

    Spark ignores anything after the first value. To force a full parse, the text is wrapped in an
    array and followed by a sentinel: its own hash, which it cannot contain.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), _add_type_markers(text), F.lit(","), sentinel, F.lit("]")
    )
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def limit_nesting_depth(text: Column) -> Column:
    """Empty the inner containers of JSON nested too deeply for Spark; leave other text unchanged.

    Only well-formed containers are emptied, innermost first, so malformed JSON stays malformed.
    """

    def empty_innermost(state: Column, _: Column) -> Column:
        pattern = rf'("{_STRING_BODY}")|(?!\A)(?:{_FLAT_CONTAINER})'
        next_state = F.array(
            F.regexp_replace(state[0], pattern, "$1$2$3$4$5"), state[0]
        )
        return F.when(state[0] == state[1], state).otherwise(next_state)

    n_containers = F.regexp_count(text, F.lit(r"[\[{]"))
    iterations = F.sequence(F.lit(1), n_containers)
    final_state = F.aggregate(iterations, F.array(text, F.lit("")), empty_innermost)
    may_exceed_depth = (F.octet_length(text) > _MAX_NESTING_DEPTH) & (
        n_containers > _MAX_NESTING_DEPTH
    )
    return F.when(may_exceed_depth & ~is_json(text), final_state[0]).otherwise(text)


def with_json_members(
    df: DataFrame, text: Column, names: Sequence[str], result: str
) -> DataFrame:
    """Add a ``result`` struct of top-level members, null unless the text is a single JSON object.

    Duplicate keys take the last value. Spark returns the same value for the number 7 and the string
    "7", and rounds decimals to doubles. To preserve type and precision, strings get a trailing
    marker and numbers are quoted with a leading one. Read members with the ``json_*`` functions.
    """
    # The sentinel object confirms a full parse. Input keys are marked, so none can collide with it.
    wrapped = F.concat(F.lit("["), _add_type_markers(text), F.lit(',{"end":true}]'))
    fields = ", ".join(f"`{name}{_TYPE_MARKER}`: string" for name in names)
    objects = F.from_json(
        wrapped, f"array<struct<{fields}, end: boolean>>", _STRICT_JSON_OPTIONS
    )
    members = F.get(result, 0).cast(
        f"struct<{fields.replace(_TYPE_MARKER, '')}, end: boolean>"
    )
    return df.withColumn(result, objects).withColumn(
        result, F.when(F.get(result, 1)["end"], members)
    )


def json_string(member: Column) -> Column:
    """Return the member's value if it is a string, otherwise null."""
    return F.when(member.endswith(_TYPE_MARKER), F.left(member, F.length(member) - 1))


def json_bigint(member: Column) -> Column:
    """Return the member as a bigint if it is a quoted or unquoted 64-bit integer, otherwise null.

    The check operates on the digit string to avoid floating-point rounding.
    """
    number_pattern = r"([+-]?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?"
    pattern = rf"\A(?!{_TYPE_MARKER}.*{_TYPE_MARKER}){_TYPE_MARKER}?{number_pattern}{_TYPE_MARKER}?\z"
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(member, pattern, i) for i in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    n_zeros = (
        F.length(integer_part)
        - F.length(digits)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), n_zeros.try_cast("int")))
    value = F.when(digits == "", 0).when(
        n_zeros.between(0, 18), expanded.try_cast("long")
    )
    is_plain_int = member.rlike(rf"\A{_TYPE_MARKER}\d+\z")
    plain_int = F.substr(member, F.lit(2)).try_cast("long")
    return F.when(is_plain_int, plain_int).when(member.rlike(pattern), value)


def json_any_value(member: Column) -> Column:
    """Return the value of a string member, or the JSON text of any other type."""
    return (
        F.when(member.endswith(_TYPE_MARKER), json_string(member))
        .when(member.startswith(_TYPE_MARKER), F.substr(member, F.lit(2)))
        .otherwise(_remove_type_markers(member))
    )


def _add_type_markers(json: Column) -> Column:
    scalar_pattern = rf'"({_STRING_BODY})"|(?<![\d.])({_NUMBER})(?!{_WHITESPACE}:)'
    return F.regexp_replace(json, scalar_pattern, f'"$1{_TYPE_MARKER}$2"')


def _remove_type_markers(json: Column) -> Column:
    string_pattern = (
        rf'("(?:[^"\\{_TYPE_MARKER}]++|\\.|{_TYPE_MARKER}(?!"))*+){_TYPE_MARKER}(")'
    )
    return F.regexp_replace(
        json, rf'{string_pattern}|"{_TYPE_MARKER}({_NUMBER})"', "$1$2$3"
    )
