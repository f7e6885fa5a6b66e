"""Scoring requests: decode raw bodies, reject invalid ones, format responses.

A valid body is a JSON object with a member named exactly ``text`` whose
value is a string (possibly empty); extra members are allowed and the declared
content type is ignored.  Invalid bodies get one reason:

* ``not_json``: null, empty or unparsable (including trailing data);
* ``not_object``: valid JSON that is not an object;
* ``missing_text``: an object without a ``text`` member;
* ``text_not_string``: ``text`` is null, a number, a boolean, an array or an object.

Parsing uses Spark's VARIANT type, so it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_TEXT = "missing_text"
TEXT_NOT_STRING = "text_not_string"


def request_fields(body: Column | str) -> tuple[Column, Column]:
    """(text, reason) expressions for a raw body column.

    The parser ignores whatever follows the first JSON value.  So the body is
    parsed inside an array that ends with a marker made from the body's hash:
    only a body that is exactly one value leaves the marker in second and last
    place.
    """
    b = F.col(body) if isinstance(body, str) else body
    marker = F.concat(F.lit("end "), F.xxhash64(b).cast("string"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), b, F.lit('\n,"'), marker, F.lit('"]')))
    value = F.try_variant_get(wrapped, "$[0]", "variant")
    whole = F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(marker) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    is_object = b.rlike("^[ \\t\\n\\r]*\\{")
    member = F.try_variant_get(value, "$.text", "variant")
    member_is_string = F.schema_of_variant(member) == F.lit("STRING")
    reason = (
        F.when(wrapped.isNull() | value.isNull() | ~whole, F.lit(NOT_JSON))
        .when(~is_object, F.lit(NOT_OBJECT))
        .when(member.isNull(), F.lit(MISSING_TEXT))
        .when(~member_is_string, F.lit(TEXT_NOT_STRING))
    )
    text = F.when(reason.isNull(), F.try_variant_get(value, "$.text", "string"))
    return text, reason


def parse_requests(requests: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Add ``valid``, ``text`` (unescaped, when valid) and ``reason`` (when invalid)."""
    text, reason = request_fields(body)
    keep = keep if keep is not None else requests.columns
    return requests.select(*keep, reason.alias("_reason"), text.alias("_text")).select(
        *keep,
        F.col("_reason").isNull().alias("valid"),
        F.col("_text").alias("text"),
        F.col("_reason").alias("reason"),
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid"))


def rejected_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid"))


def format_responses(df: DataFrame, normal: str = "normal_probability", hate: str = "hate_probability",
                     label: str = "label") -> DataFrame:
    """Add ``response``: the service's JSON object {normal_probability, hate_probability, label}, in that order."""
    return df.withColumn(
        "response",
        F.to_json(F.struct(F.col(normal).alias("normal_probability"), F.col(hate).alias("hate_probability"),
                           F.col(label).alias("label"))),
    )
