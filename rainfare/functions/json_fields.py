"""Strictly typed access to the fields of a JSON object.

``from_json`` with a fixed schema coerces types (``1`` and ``"1"`` give the same string) and ignores trailing
text, and the variant type rejects duplicate keys. Instead, every string literal is prefixed with a one-letter marker
and the object is parsed as a map of strings, so the first character of a value identifies its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_object(text: Column | str) -> Column:
    """Parse ``text`` into a field map for the accessors below; null unless it is exactly one JSON object."""
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    # No marked key can equal "end", so finding this sentinel in the second element proves that
    # the input was a single value with no trailing content.
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"end":""}]'))
    values = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        F.array(values), lambda parsed: F.get(parsed, 1)["end"].isNotNull()
    )
    return F.get(F.get(validated, 0), 0)


def get_field(fields: Column, name: Column | str) -> Column:
    """Return the last value for a case-sensitive field name; null if the field is missing or JSON null."""
    marked_name = (
        F.lit(_STRING_MARKER + name)
        if isinstance(name, str)
        else F.concat(F.lit(_STRING_MARKER), name)
    )
    position_from_end = F.array_position(F.reverse(F.map_keys(fields)), marked_name)
    return F.get(F.map_values(fields), (F.size(fields) - position_from_end).cast("int"))


def field_names(fields: Column) -> Column:
    """Return the object's distinct top-level field names."""
    return F.transform(F.array_distinct(F.map_keys(fields)), as_string)


def json_type(value: Column) -> Column:
    """Return the value's JSON type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    type_expr = F.when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def as_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def as_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for anything else, including ``1.0``."""
    return value.try_cast("long")


def as_number(value: Column) -> Column:
    """Cast any JSON number to a double. Quotes are stripped because Spark quotes numbers that overflow to infinity."""
    return F.btrim(value, F.lit('"')).try_cast("double")


def as_object(value: Column) -> Column:
    """Return the field map of a nested object, or null for any other type."""
    return F.from_json(F.when(value.startswith("{"), value), "map<string,string>")
