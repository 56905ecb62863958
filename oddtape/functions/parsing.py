"""Strict number and JSON parsers that return null for malformed input Spark would accept."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.functions.expressions import evaluate_once
from oddtape.kernels.strict_json import normalize_json

# Spark's cast alone would also accept `NaN`, `inf`, `12d` and hexadecimal.
_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Fast path for common formats, which cannot overflow and need no further validation.
_PLAIN_NUMBER = r"\A-?\d{1,18}+(\.\d*+)?\z"
_PLAIN_INTEGER = r"\A-?\d{1,18}+(\.0*+)?\z"


def number(text: str) -> str:
    """Parse `text` in decimal notation as a finite double; null if invalid."""
    parsed = f"try_cast({text} AS double)"
    return f"""CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}'
        OR {text} RLIKE r'{_DECIMAL_NUMBER}' AND abs({parsed}) < double('inf') THEN {parsed} END"""


def whole_number(text: str) -> str:
    """Parse `text` as a bigint, accepting forms like `1200.0` and `1.2e3`; null if fractional.

    A number is an integer if and only if rounding leaves its significant digits unchanged.
    """
    digits = f"trim(BOTH '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', ''))"
    rounded = f"try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_INTEGER}' THEN bigint(substring_index({text}, '.', 1))
        WHEN {text} NOT RLIKE r'{_DECIMAL_NUMBER}' THEN NULL
        WHEN {text} NOT RLIKE '^[^eE]*[1-9]' THEN 0
        WHEN abs(try_cast({text} AS double)) >= 1
            AND {digits} = trim(BOTH '-0' FROM string({rounded})) THEN {rounded} END"""


def get_json_double(variant: str, key: str) -> str:
    """Extract a JSON field as a double; null unless it is a JSON number."""
    return f"try_cast({_get_json_text(variant, key)} AS double)"


def get_json_bigint(variant: str, key: str) -> str:
    """Extract a JSON field as a bigint; null unless it is an integer within range."""
    return whole_number(_get_json_text(variant, key))


def _get_json_text(variant: str, key: str) -> str:
    # Serializing to JSON keeps strings quoted, so "12" and true are not coerced to numbers.
    return f"to_json(variant_get({variant}, '$.{key}'))"


def with_parsed_payload(df: DataFrame, whole_keys: Sequence[str] = ()) -> DataFrame:
    """Parse `payload` into a `document` variant column, which is null for invalid JSON.

    Spark's parser stops after the first complete value and ignores trailing content. The payload
    is therefore wrapped in an array with its hash as a sentinel, and is valid if that hash is
    parsed as the next element.

    A payload falls back to the Python `strict_json.normalize_json` only if Spark's parser rejects
    it or would round a number under one of `whole_keys` to a double.
    """

    @F.arrow_udf("string")
    def normalize_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [normalize_json(text, whole_keys) for text in payloads.to_pylist()],
            pa.string(),
        )

    wrapped_expr = "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    is_intact_expr = "try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(payload)"
    if whole_keys:
        lossy_number_pattern = (
            rf'"(?:{"|".join(whole_keys)})"\s*+:\s*+-?[\d.]{{1,38}}+[\d.eE]'
        )
        is_intact_expr += f" AND payload NOT RLIKE r'{lossy_number_pattern}'"
    document_expr = (
        "IF(is_intact, variant_get(sealed, '$[0]'), try_parse_json(rewritten))"
    )
    return (
        df.selectExpr("*", f"{evaluate_once(wrapped_expr)} AS sealed")
        .selectExpr("*", f"{evaluate_once(is_intact_expr)} AS is_intact")
        .withColumn(
            "rewritten", normalize_payloads(F.expr("IF(is_intact, NULL, payload)"))
        )
        .selectExpr("*", f"{evaluate_once(document_expr)} AS document")
        .drop("sealed", "is_intact", "rewritten")
    )
