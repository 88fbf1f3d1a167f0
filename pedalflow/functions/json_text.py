"""Strict JSON parsing for untrusted input lines.

A line is first parsed with its expected schema. On a type mismatch it is parsed again *untyped*:
every value is read as a string, and JSON strings get a marker to distinguish ``"1"`` from ``1``.
The ``json_*`` functions convert these untyped values. In both modes, a duplicate key takes its
last value.
"""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName

STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_KEY = f"seal{uuid.uuid4().hex[:12]}"
_BYTE_ORDER_MARK = "\ufeff"
_STRING_MARKER = "="
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_STRING_VALUE_PATTERN = rf'\G((?:[^"]++|"{_STRING_BODY_PATTERN}"\s*+:)*+")'


def strip_bom(line: ColumnOrName) -> Column:
    """Strip a leading byte-order mark, which file readers only remove at the start of a file."""
    return F.ltrim(line, F.lit(_BYTE_ORDER_MARK))


def parse_object(line: ColumnOrName, fields: str) -> Column:
    """Parse a line into a struct of the DDL ``fields``; null unless it is one matching object.

    ``from_json`` stops after the first value, so it accepts concatenated records and trailing
    garbage. To reject these, the line is wrapped in an envelope where a sentinel object must
    immediately follow it. Input cannot spoof the envelope or the sentinel, as their key is random.
    """
    prefix = F.lit(f'{{"{_SENTINEL_KEY}":[')
    suffix = F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    envelope = F.concat(prefix, strip_bom(line), suffix)
    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY}: boolean>>, fault string"
    parsed = F.from_json(
        envelope, schema, {**STRICT_SYNTAX, "columnNameOfCorruptRecord": "fault"}
    )

    def unwrap_record(result: Column) -> Column:
        items = result[_SENTINEL_KEY]
        is_valid = (
            result["fault"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_SENTINEL_KEY]
        )
        return F.when(is_valid, F.get(items, 0).dropFields(_SENTINEL_KEY))

    # Binding the result to a lambda variable guarantees a single parse, even inside a CASE branch.
    return F.transform(F.array(parsed), unwrap_record)[0]


def parse_untyped_object(line: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse a line into a struct of untyped values for ``keys``; null unless it is one object."""
    marked = F.regexp_replace(
        line,
        rf'{_NEXT_STRING_VALUE_PATTERN}({_STRING_BODY_PATTERN}")',
        f"$1{_STRING_MARKER}$2",
    )
    return parse_object(marked, _string_fields_ddl(keys))


def keep_first_array_item(line: ColumnOrName, key: str) -> Column:
    """Truncate the array at ``key`` to its first object, to avoid deserializing the rest.

    The remaining items move to an unused key. Their syntax is still checked, so the line's validity
    does not change. The line is only rewritten if all values before the array are strings and its
    first item is a flat object.
    """
    string = f'"{_STRING_BODY_PATTERN}"'
    leading_fields = (
        rf"\A{_BYTE_ORDER_MARK}*+\s*+\{{(?:\s*+{string}\s*+:\s*+{string}\s*+,)*+"
    )
    first_item = (
        rf'\s*+"{re.escape(key)}"\s*+:\s*+\[\s*+\{{(?:[^"{{}}\[\]]++|{string})*+\}}'
    )
    return F.regexp_replace(
        line, leading_fields + first_item, f'$0],"after{_SENTINEL_KEY}":[0'
    )


def extract_number_literal(line: ColumnOrName, key: str) -> Column:
    """Extract a top-level number from a valid line verbatim, so ``1.50`` stays ``1.50``."""
    string_or_number = rf'"({_STRING_BODY_PATTERN})"|(-?\d[\d.eE+-]*)'
    quoted = F.regexp_replace(strip_bom(line), string_or_number, '"$1$2"')
    return F.from_json(quoted, _string_fields_ddl([key]))[key]


def json_members(value: Column, keys: Iterable[str]) -> Column:
    """Return the untyped values of a JSON object's ``keys``, or null for any other type."""
    return F.when(
        value.startswith("{"),
        F.from_json(value, _string_fields_ddl(keys), STRICT_SYNTAX),
    )


def json_items(value: Column) -> Column:
    """Return the untyped elements of a JSON array, or null for any other type."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def json_string(value: Column) -> Column:
    """Convert an untyped value to a string; null unless it is a JSON string."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def json_text(value: Column) -> Column:
    """Convert an untyped value to a string, returning non-string types as JSON text."""
    marked_string = (
        rf'{_NEXT_STRING_VALUE_PATTERN}{_STRING_MARKER}?({_STRING_BODY_PATTERN}")'
    )
    unmarked = F.regexp_replace(value, marked_string, "$1$2")
    return F.coalesce(json_string(value), unmarked)


def json_integer(value: Column, sql_type: str) -> Column:
    """Cast an untyped value to ``sql_type``; null unless it is an unquoted integer in range."""
    return F.when(value.rlike(r"^-?\d+\z"), value.try_cast(sql_type))


def json_number(value: Column) -> Column:
    """Cast an untyped value to double; null unless it is an unquoted number."""
    return value.try_cast("double")


def _string_fields_ddl(keys: Iterable[str]) -> str:
    return ", ".join(f"`{key}` string" for key in keys)
