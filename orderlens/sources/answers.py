"""Classifying raw API answers kept as text: which ones can be used, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only double quotes and plain numbers are JSON; Spark's reader is more lenient by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """True when the text is one JSON value and nothing else; an object may repeat a key.

    The text is read inside a list and inside an object. Text after the value spoils at least one of them:
    what closes the list early does not close the object.
    """
    in_list = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "value string, _corrupt_record string", STRICT_JSON)
    return F.coalesce((F.size(in_list) == 1) & in_object["_corrupt_record"].isNull(), F.lit(False))


def has_errors_member(body: Column) -> Column:
    """True when the JSON object has a top-level ``errors`` member, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), "errors"), F.lit(False))


def first_error_message(body: Column) -> Column:
    return F.get_json_object(body, "$.errors[0].message")


def failure_reason(status: Column, body: Column, fetcher: str, null_body_reason: str | None) -> Column:
    """Why an answer is unusable, first match wins; null when it is usable.

    ``null_body_reason`` names a 200 answer without a body; ``None`` means such an answer is
    usable (its records were unpacked elsewhere).
    """
    fetcher_value = F.get_json_object(body, f"$.data.{fetcher}")
    reason = F.when(status != 200, F.lit("http_error"))
    if null_body_reason is not None:
        reason = reason.when(body.isNull(), F.lit(null_body_reason))
    else:
        reason = reason.when(body.isNull(), F.lit(None).cast("string"))
    return (
        reason.when(~is_json(body), F.lit("not_json"))
        .when(has_errors_member(body), F.lit("errors"))
        .when(fetcher_value.isNull(), F.lit("no_fetcher"))
        .otherwise(F.lit(None).cast("string"))
    )


def failure_message(reason: Column, body: Column) -> Column:
    return F.when(reason == "errors", first_error_message(body))
