"""Request inputs: JSON payloads and positional feature arrays.

JSON bodies are parsed once with ``from_json`` into one text field per
measurement; a malformed body gives no fields at all, which tells it apart from
one that lacks a field. Taking every field as text keeps a
JSON number and a numeric string equal ("5.1" and 5.1), and the decimal pattern
then rejects booleans, nested objects, "NaN", "Infinity", "5.1cm" and empty text.

The parsed text and the measurement values become ordinary columns
(``_t_<feature>``, ``_x_<feature>``) in their own projection, so the checks and
the scoring that follow refer to them instead of repeating the parse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.functions.numeric import any_of, decimal_text_to_double, is_finite
from tabclass.schemas import FEATURES

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
END = "_end"


def parse_payload(payload: Column, features: Sequence[str] = FEATURES) -> Column:
    """The raw text of every measurement field; null unless the whole body is one JSON object.

    A parser stops after the first value, so text behind it would pass. The body is
    therefore read as the first of two elements of an array. The second holds the body's
    own digest, which no body can contain, so anything after the object breaks the pair.
    """
    digest = F.md5(payload)
    element = T.StructType([T.StructField(name, T.StringType()) for name in (*features, END)])
    pair = F.concat(F.lit("["), payload, F.lit(f',{{"{END}":"'), digest, F.lit('"}]'))
    parsed = F.from_json(pair, T.ArrayType(element), JSON_OPTIONS)
    return F.transform(F.array(parsed), lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[END] == digest), F.get(found, F.lit(0))))[0]


def text_col(feature: str) -> Column:
    return F.col(f"_t_{feature}")


def value_col(feature: str) -> Column:
    return F.col(f"_x_{feature}")


def value_inputs(features: Sequence[str] = FEATURES) -> dict[str, Column]:
    return {f: value_col(f) for f in features}


def array_value(values: Column, feature: str) -> Column:
    """Element of a positional array: positions follow FEATURES whatever the model."""
    return F.try_element_at(values, F.lit(FEATURES.index(feature) + 1))


def with_request_inputs(df: DataFrame, payload: str = "payload", values: str = "features") -> DataFrame:
    """Add ``_malformed``, ``_t_<f>`` (JSON field text) and ``_x_<f>`` (the value
    from the JSON body when there is one, else from the array)."""
    # The parse is produced by a one-element generator: filters on the parsed
    # fields then stay above it instead of being rewritten into one JSON parse
    # per reference.
    parsed = df.select("*", F.inline(F.array(F.struct(parse_payload(F.col(payload)).alias("_p")))))
    texts = parsed.select(
        *df.columns,
        F.col("_p").isNull().alias("_malformed"),
        *[F.col("_p")[f].alias(f"_t_{f}") for f in FEATURES],
    )
    has_body = F.col(payload).isNotNull()
    return texts.select(
        "*",
        *[
            F.when(has_body, decimal_text_to_double(text_col(f))).otherwise(array_value(F.col(values), f)).alias(f"_x_{f}")
            for f in FEATURES
        ],
    )


def _any_fault(check, features: Sequence[str], uses: Mapping[str, Column] | None) -> Column:
    """Whether ``check`` holds for a feature the model uses; ``uses`` gives a
    per-row flag for every feature when the model is only known per row."""
    if uses is None:
        return any_of(check(f) for f in features)
    return any_of(uses[f] & check(f) for f in features)


def payload_error(features: Sequence[str], uses: Mapping[str, Column] | None = None) -> Column:
    """First fault of a JSON body for the given features, else null."""
    missing = _any_fault(lambda f: text_col(f).isNull(), features, uses)
    invalid = _any_fault(lambda f: ~is_finite(value_col(f)), features, uses)
    return (
        F.when(F.col("_malformed"), F.lit("malformed_json"))
        .when(missing, F.lit("missing_feature"))
        .when(invalid, F.lit("invalid_number"))
    )


def array_error(values: Column, features: Sequence[str], uses: Mapping[str, Column] | None = None) -> Column:
    """First fault of a positional feature array for the given features, else null."""
    missing = _any_fault(lambda f: value_col(f).isNull(), features, uses)
    invalid = _any_fault(lambda f: ~is_finite(value_col(f)), features, uses)
    return (
        F.when(values.isNull(), F.lit("missing_input"))
        .when(F.size(values) != len(FEATURES), F.lit("wrong_length"))
        .when(missing, F.lit("missing_feature"))
        .when(invalid, F.lit("invalid_number"))
    )


def request_error(
    features: Sequence[str],
    payload: str = "payload",
    values: str = "features",
    uses: Mapping[str, Column] | None = None,
) -> Column:
    """First input fault of a request; with ``uses``, ``features`` is every
    feature and each check applies only where the row's model uses it."""
    return F.when(F.col(payload).isNotNull(), payload_error(features, uses)).otherwise(
        array_error(F.col(values), features, uses)
    )
