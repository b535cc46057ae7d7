"""Strict JSON parsing, canonical serialization (RFC 8785) and JSON Schema validation."""

import json
import math
import operator
import re
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from json.encoder import encode_basestring
from typing import Any
from urllib.parse import unquote

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# JSON Schema limit keywords, mapped to the type they apply to and the comparison for the value or its length.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
# JSON Schema constraint keywords that this validator does not implement.
_UNSUPPORTED_KEYWORDS = frozenset(
    """$dynamicRef $recursiveRef additionalItems dependencies dependentSchemas maxContains minContains
    unevaluatedItems unevaluatedProperties""".split()
)


def parse(text: str) -> Any:
    """Parse a JSON string, raising ValueError on duplicate keys, non-finite numbers or lone surrogates."""

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("an object repeats a key")
        return members

    def parse_finite(number: str) -> float | int:
        if not math.isfinite(value := float(number)):
            raise ValueError(f"{number} is not finite")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_float=parse_finite,
            parse_constant=parse_finite,
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: no whitespace, keys in UTF-16 order, numbers in shortest form.

    Unlike in RFC 8785, integers beyond 2^53 keep full precision.
    """
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        keys = sorted(
            value,
            key=(
                None
                if "".join(value).isascii()
                else lambda key: key.encode("utf-16-be")
            ),
        )
        return (
            "{"
            + ",".join(
                [f"{encode_basestring(key)}:{canonical(value[key])}" for key in keys]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([canonical(element) for element in value]) + "]"
    if isinstance(value, float):
        return (
            format(
                Decimal(repr(value)).normalize(),
                "f" if 1e-6 <= abs(value) < 1e21 else "e",
            )
            if value
            else "0"
        )
    return json.dumps(value)


def iter_violations(
    value: Any, schema: dict | bool, path: str = "$", root: dict | None = None
) -> Iterator[str]:
    """Each place and keyword at which a parsed value breaks a schema, such as ``$.days: maximum``.

    A ``$ref`` is followed within ``root``, which is the schema itself at first. One that leads elsewhere raises a
    ValueError, as does an unsupported keyword, so no demand is passed over. Unknown keywords are annotations.
    """
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    if unsupported := _UNSUPPORTED_KEYWORDS & schema.keys():
        raise ValueError(f"{min(unsupported)} is not supported")
    root = root or schema
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_keyword(value, keyword, schema[keyword], root)
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
    for instance, subschema, path_suffix in _iter_subschemas(value, schema, root):
        yield from iter_violations(instance, subschema, path + path_suffix, root)


def _iter_subschemas(
    value: Any, schema: dict, root: dict
) -> Iterator[tuple[Any, dict | bool, str]]:
    """Yield (instance, subschema, path suffix) for recursive validation of the value and its children."""
    if "$ref" in schema:
        yield value, _resolve_ref(root, schema["$ref"]), ""
    if "if" in schema:
        yield value, schema.get(
            "then" if _matches_schema(value, schema["if"], root) else "else", True
        ), ""
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        pattern_properties = schema.get("patternProperties", {})
        for key in sorted(value):
            subschemas = [properties[key]] if key in properties else []
            subschemas += [
                subschema
                for pattern, subschema in pattern_properties.items()
                if re.search(pattern, key)
            ]
            yield from (
                (value[key], subschema, f".{key}")
                for subschema in subschemas
                or [schema.get("additionalProperties", True)]
            )
    elif isinstance(value, list):
        prefix_items = schema.get("prefixItems", ())
        for index, element in enumerate(value):
            yield element, (
                prefix_items[index]
                if index < len(prefix_items)
                else schema.get("items", True)
            ), f"[{index}]"


def _resolve_ref(root: dict, reference: str) -> dict | bool:
    base, *segments = unquote(reference).split("/")
    if base != "#":
        raise ValueError(f"{reference} lies outside the schema")
    for segment in segments:
        root = root[
            (
                int(segment)
                if isinstance(root, list)
                else segment.replace("~1", "/").replace("~0", "~")
            )
        ]
    return root


def _matches_schema(value: Any, schema: dict | bool, root: dict) -> bool:
    return not any(iter_violations(value, schema, root=root))


def _satisfies_keyword(value: Any, keyword: str, constraint: Any, root: dict) -> bool:
    types = _TYPE_NAMES[type(value)]
    match keyword:
        case "type":
            return not types.isdisjoint(
                [constraint] if isinstance(constraint, str) else constraint
            )
        case "enum" | "const":
            return canonical(value) in map(
                canonical, constraint if keyword == "enum" else [constraint]
            )
        case "allOf" | "anyOf" | "oneOf":
            n_matches = sum(
                _matches_schema(value, subschema, root) for subschema in constraint
            )
            return {
                "allOf": n_matches == len(constraint),
                "anyOf": n_matches > 0,
                "oneOf": n_matches == 1,
            }[keyword]
        case "not":
            return not _matches_schema(value, constraint, root)
        case "pattern" if "string" in types:
            return re.search(constraint, value) is not None
        case "multipleOf" if "number" in types:
            return Fraction(repr(value)) % Fraction(repr(constraint)) == 0
        case "uniqueItems" if "array" in types:
            return not constraint or len(set(map(canonical, value))) == len(value)
        case "contains" if "array" in types:
            return any(_matches_schema(element, constraint, root) for element in value)
        case "propertyNames" if "object" in types:
            return all(_matches_schema(key, constraint, root) for key in value)
        case "dependentRequired" if "object" in types:
            return all(
                required_key in value
                for key in value
                for required_key in constraint.get(key, ())
            )
        case _ if keyword in _LIMIT_KEYWORDS:
            json_type, compare = _LIMIT_KEYWORDS[keyword]
            return json_type not in types or compare(
                value if json_type == "number" else len(value), constraint
            )
    return True
