"""Parsing and validation of potentially malformed JSON.

``from_json`` is permissive: it returns the leading fields of truncated input and ignores anything after the first
value. The expressions here detect such input. It also converts decimals to doubles when reading them as strings, which
can lose precision, so the few records that contain decimals have them masked as strings during parsing.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Field of the parsed struct that is populated on a syntax error or type mismatch.
CORRUPT_RECORD_FIELD = "_fault"

_LENIENT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
    "allowNonNumericNumbers": "false",
}
_STRICT_JSON_OPTIONS = {**_LENIENT_JSON_OPTIONS, "allowSingleQuotes": "false"}
_END_SENTINEL = '{"_end":"reached"}'

# Masked numbers are delimited by a Unicode noncharacter, which is reserved for internal use.
_MASK_CHAR = "\ufdd0"
_MASKED_DECIMAL_PATTERN = rf"{_MASK_CHAR}([-+.\deE]+){_MASK_CHAR}"
# Matches a semicolon-delimited double as Spark serializes it, or the start of an object or array that may contain one.
_SERIALIZED_DOUBLE_PATTERN = r';(?:[\[{]|(?:-?\d++\.[-\dE]++|"-?Infinity"|0);)'
_DECIMAL_PREFILTER_PATTERN = r"[-.eE]\+?\d++\s*+[,}\]]"
_DECIMAL_PATTERN = r"(?<=[:,\[\s])(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?|-0)(?=\s*+[,}\]])"
_STRING_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NEXT_DECIMAL_PATTERN = rf"""(?s)\G((?:{_STRING_PATTERN}|(?!{_DECIMAL_PATTERN})[^"'])*+)({_DECIMAL_PATTERN})"""


def mask_decimals(text: Column) -> Column:
    """Replace each unquoted decimal with a delimited string, without affecting the validity of the JSON."""
    masked = F.regexp_replace(
        text, _NEXT_DECIMAL_PATTERN, f'$1"{_MASK_CHAR}$2{_MASK_CHAR}"'
    )
    return F.when(text.rlike(_DECIMAL_PREFILTER_PATTERN), masked).otherwise(text)


def unmask_decimals(text: Column) -> Column:
    """Restore the original decimal literals in a string parsed from ``mask_decimals`` output."""
    return F.when(
        text.contains(_MASK_CHAR),
        F.regexp_replace(text, f'"?{_MASKED_DECIMAL_PATTERN}"?', "$1"),
    ).otherwise(text)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object as ``schema`` plus ``CORRUPT_RECORD_FIELD``, allowing single quotes and trailing text."""
    return F.from_json(
        text,
        StructType(list(schema)).add(CORRUPT_RECORD_FIELD, "string"),
        _LENIENT_JSON_OPTIONS,
    )


def parse_object_lossless(text: Column, schema: StructType) -> Column:
    """Parse like ``parse_object``, but preserve numeric literals in string fields exactly. This is slower."""
    masked = F.to_json(parse_object(mask_decimals(text), schema))
    return parse_object(
        F.regexp_replace(masked, rf'(?:\\")?{_MASKED_DECIMAL_PATTERN}(?:\\")?', "$1"),
        schema,
    )


def may_be_rounded(fields: Iterable[str]) -> Column:
    """Check whether any of these parsed string fields may have lost precision through conversion to double."""
    prefixes = ", ".join(f"left(string({field}), 25)" for field in fields)
    return F.expr(f"concat_ws(';', '', {prefixes}, '')").rlike(
        _SERIALIZED_DOUBLE_PATTERN
    )


def is_complete_object(text: Column) -> Column:
    """Check that the text is valid UTF-8 and starts with a complete JSON object of any schema. Never null."""
    is_well_formed = parse_object(text, StructType().add("_any", "string"))[
        CORRUPT_RECORD_FIELD
    ].isNull()
    return (
        text.isNotNull() & F.is_valid_utf8(text) & text.contains("{") & is_well_formed
    )


def is_single_value(text: Column) -> Column:
    """Check that the text is valid UTF-8 and is one JSON value of any type with no trailing content. Never null."""
    parsed = _parse_with_sentinel(text, "string", _LENIENT_JSON_OPTIONS)
    is_complete = F.exists(
        F.array(parsed),
        lambda x: _reached_sentinel(x) & (F.get(x["_items"], 1) == _END_SENTINEL),
    )
    return F.coalesce(is_complete & F.is_valid_utf8(text), F.lit(False))


def extract_array_field(text: Column, field_name: str) -> Column:
    """Extract an array field as strings. Return null unless the text is a strictly valid JSON object containing it.

    String elements are unquoted, and JSON nulls become SQL nulls.
    """
    parsed = _parse_with_sentinel(
        text,
        f"struct<`{field_name}`: array<string>, _end: string>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_field(wrapper: Column) -> Column:
        items = wrapper["_items"]
        return F.when(
            _reached_sentinel(wrapper) & F.get(items, 1)["_end"].isNotNull(),
            F.get(items, 0)[field_name],
        )

    return F.get(F.transform(F.array(parsed), extract_field), 0)


def quoted(text: Column) -> Column:
    """Encode the text as a JSON string literal."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)\A\[(.*)\]\z", 1)


def _parse_with_sentinel(
    text: Column, item_type: str, options: dict[str, str]
) -> Column:
    """Parse the array ``[text, sentinel]``. The sentinel is reached only if the text is exactly one JSON value."""
    wrapped = F.concat(F.lit('{"_items":['), text, F.lit(f",{_END_SENTINEL}]}}"))
    return F.from_json(
        wrapped, f"_items array<{item_type}>, {CORRUPT_RECORD_FIELD} string", options
    )


def _reached_sentinel(parsed: Column) -> Column:
    return parsed[CORRUPT_RECORD_FIELD].isNull() & (F.array_size(parsed["_items"]) == 2)
