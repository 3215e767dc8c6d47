"""Parse price service responses, JSON like ``{"<feed id>": {"usd": 1.25}}``, into one row per entry.

Bodies are parsed as variants rather than with a fixed schema, so an invalid entry does not affect the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.decimals import parse_decimal
from ledgerloom.tables import REFUSED_PAYLOADS, USD

# Spark parses a number with an exponent or over 38 digits as a double, which may lose precision, and rejects
# one with over 1,000 digits. Outside string literals, such numbers are therefore quoted and prefixed with a marker.
_INEXACT_NUMBER_PATTERN = r"-?+(?:[0-9.]++[eE]|[0-9.]{39})"
_INEXACT_NUMBER_PREFIX = (
    rf'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_INEXACT_NUMBER_PATTERN})[0-9.-]++)*+'
)
_JSON_NUMBER = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?=\s*+(?:[,}\]]|\z))"
)


def parse_price_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per entry with its ``feed_id`` and ``price_usd`` (null if invalid). Supports streaming input.

    A payload without entries yields one row with a null ``feed_id``. If the payload was
    rejected, ``reason`` is NO_ANSWER, BAD_STATUS, NOT_JSON or NOT_AN_OBJECT.
    """
    rejection_reason = (
        F.when(F.col("http_status").isNull(), "NO_ANSWER")
        .when(~F.col("http_status").between(200, 299), "BAD_STATUS")
        .when(
            ~F.try_variant_get("_parsed", "$[1]", "string").eqNullSafe(
                F.col("_marker")
            ),
            "NOT_JSON",
        )
        .when(~F.col("body").rlike(r"\A\s*+\{"), "NOT_AN_OBJECT")
    )
    document = F.when(
        F.col("reason").isNull(), F.try_variant_get("_parsed", "$[0]", "variant")
    )
    usd = F.col("_usd")
    marker_prefix = F.concat(F.lit('"'), "_marker")
    price_text = F.when(
        usd.startswith(marker_prefix),
        F.btrim(F.replace(usd, marker_prefix), F.lit('"')),
    ).otherwise(usd)
    return (
        payloads.withColumn("_marker", F.sha2(F.coalesce("body", F.lit("")), 256))
        .withColumn("_parsed", _parse_json_body(F.col("body"), F.col("_marker")))
        .withColumn("reason", rejection_reason)
        .select(*REFUSED_PAYLOADS.columns, "_marker", document.alias("_document"))
        .lateralJoin(
            payloads.sparkSession.tvf.variant_explode_outer(F.col("_document").outer())
        )
        .withColumn("_usd", F.to_json(F.try_variant_get("value", "$.usd", "variant")))
        .withColumn("_text", price_text)
        .withColumns(
            {"feed_id": F.col("key"), "price_usd": parse_decimal("_text", USD)}
        )
        .select(*REFUSED_PAYLOADS.columns, "feed_id", "price_usd")
    )


def refused_payloads(entries: DataFrame) -> DataFrame:
    """Return the distinct rejected payloads from the parsed entries."""
    return (
        entries.filter("reason is not null")
        .select(*REFUSED_PAYLOADS.columns)
        .distinct()
    )


def _parse_json_body(body: Column, marker: Column) -> Column:
    """Parse ``[body, marker]`` as a variant array, preserving numeric precision.

    Spark ignores content after the first JSON value. The array exposes it: the second element is the marker
    only if there is no trailing content. The marker is a hash of the body, so the body cannot contain it.
    """
    number_pattern = F.lit(rf"\G({_INEXACT_NUMBER_PREFIX})({_JSON_NUMBER})")
    lossless_body = F.regexp_replace(
        body, number_pattern, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    return F.try_parse_json(
        F.concat(F.lit("["), lossless_body, F.lit(',"'), marker, F.lit('"]'))
    )
