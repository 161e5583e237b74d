"""Strict schema validation: allow missing fields, reject undeclared fields and wrong types."""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from filmloom.schemas import DOCUMENT_SCHEMAS, TEXT, record

OK = "ok"
UNKNOWN_INDEX = "unknown_index"
MALFORMED = "malformed"
BAD_ID = "bad_id"
UNDECLARED_FIELD = "undeclared_field"
WRONG_TYPE = "wrong_type"

# Schemas for a decoded message from any collection and for its validation result.
_MERGED_DOCUMENT_SCHEMA = record(
    **{f.name: f.dataType for schema in DOCUMENT_SCHEMAS.values() for f in schema}
)
_VALIDATION_RESULT_SCHEMA = record(
    doc_id=TEXT, verdict=TEXT, document=_MERGED_DOCUMENT_SCHEMA
)

# JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
_SURROGATE_CHARACTER = re.compile("[\ud800-\udfff]")
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")

_JSON_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', re.DOTALL)
_SAFE_DEPTH = 100


class SchemaValidationError(ValueError):
    """Raised when documents do not match their collection's strict schema."""


def find_type_mismatches(actual: DataType, expected: DataType, path: str) -> list[str]:
    """List mismatches between the actual and expected Spark types, including nested fields."""
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        mismatches = []
        for field in actual:
            field_path = f"{path}.{field.name}"
            if field.name in expected.names:
                mismatches += find_type_mismatches(
                    field.dataType, expected[field.name].dataType, field_path
                )
            else:
                mismatches.append(f"{UNDECLARED_FIELD} {field_path}")
        return mismatches
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return find_type_mismatches(actual.elementType, expected.elementType, path)
    accepted_type = NumericType if isinstance(expected, NumericType) else type(expected)
    return (
        []
        if isinstance(actual, (accepted_type, NullType))
        else [f"{WRONG_TYPE} {path}"]
    )


def _collect_violations(
    value: object, expected: DataType, violations: set[str]
) -> None:
    type_class = type(expected)
    if value is None or (type_class is StringType and isinstance(value, str)):
        return
    if type_class is StructType and isinstance(value, dict):
        for name, field_value in value.items():
            if name in expected.names:
                _collect_violations(field_value, expected[name].dataType, violations)
            else:
                violations.add(UNDECLARED_FIELD)
    elif type_class is ArrayType and isinstance(value, list):
        for element in value:
            _collect_violations(element, expected.elementType, violations)
    elif not (issubclass(type_class, NumericType) and type(value) in (int, float)):
        violations.add(WRONG_TYPE)


def validate_document(document: object, schema: StructType) -> str:
    """Return the most severe violation in a decoded document, or ``ok`` if it is valid."""
    if not isinstance(document, dict):
        return MALFORMED
    doc_id = document.get("id")
    if not (isinstance(doc_id, str) and doc_id) or _SURROGATE_CHARACTER.search(doc_id):
        return BAD_ID
    violations: set[str] = set()
    _collect_violations(document, schema, violations)
    return next(
        (code for code in (UNDECLARED_FIELD, WRONG_TYPE) if code in violations), OK
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _prune_deep_json(text: str, decode: Callable[[str], object]) -> str:
    """Check the syntax of deeply nested JSON values separately and replace them with empty arrays.

    No schema is nested that deeply, so the validation result is unchanged.
    """
    tokens, open_positions = [], []
    for token in _JSON_TOKEN.findall(text):
        if token in ("[", "{"):
            open_positions.append(len(tokens))
        tokens.append(token)
        if token in ("]", "}") and open_positions:
            start = open_positions.pop()
            if open_positions and len(open_positions) % _SAFE_DEPTH == 0:
                decode("".join(tokens[start:]))
                tokens[start:] = ["[]"]
    return "".join(tokens) if not open_positions else ""


def _validate_message_batch(index_names: pa.Array, texts: pa.Array) -> pa.Array:
    decode = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant).decode

    def decode_any_depth(text: str) -> object:
        try:
            return decode(text)
        except RecursionError:
            return decode(_prune_deep_json(text, decode))

    def validate_message(
        index_name: str, text: str | None
    ) -> tuple[str | None, str, dict | None]:
        if index_name not in DOCUMENT_SCHEMAS:
            return None, UNKNOWN_INDEX, None
        try:
            document = decode_any_depth(text or "")
        except ValueError:
            return None, MALFORMED, None
        verdict = validate_document(document, DOCUMENT_SCHEMAS[index_name])
        if verdict != OK:
            return (
                None if verdict in (MALFORMED, BAD_ID) else document["id"],
                verdict,
                None,
            )
        if _SURROGATE_ESCAPE.search(text):
            serialized = json.dumps(document, ensure_ascii=False)
            document = json.loads(
                _SURROGATE_CHARACTER.sub("\N{REPLACEMENT CHARACTER}", serialized)
            )
        return document["id"], OK, document

    results = list(map(validate_message, index_names.to_pylist(), texts.to_pylist()))
    return pa.array(results, to_arrow_type(_VALIDATION_RESULT_SCHEMA))


def validate_json(index_name: Column | str, text: Column | str) -> Column:
    """Validate JSON against a collection's schema and return ``(doc_id, verdict, document)``.

    Spark's JSON readers are too permissive for this: they skip unknown fields, coerce numbers to
    strings and ignore text after the closing brace. One parser both validates the text and builds
    the typed ``document``, so the two are always consistent. A lone surrogate invalidates an id
    and is replaced with U+FFFD in other strings.
    """
    return arrow_udf(_validate_message_batch, _VALIDATION_RESULT_SCHEMA)(
        index_name, text
    )
