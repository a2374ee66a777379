"""Archived video search responses: parse each body once with a fixed schema.

A body is usable when the response has status 200 and the body is a JSON object;
everything else is quarantined with a reason. The body is parsed with
``from_json`` and a corrupt-record column, so a truncated body is recognised in
the same pass that reads the good ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

# Items stay VARIANT values, so that one odd item does not cost its whole response.
BODY = T.StructType([T.StructField("kind", _S), T.StructField("etag", _S), T.StructField("items", T.ArrayType(T.VariantType()))])
# The body is parsed as the one member of an object: text after it is then an error.
_WRAPPED = T.StructType([T.StructField("body", BODY), T.StructField("_corrupt_record", _S)])

ITEM_COLUMNS = (
    "response_id", "keyword", "fetched_at", "position", "etag", "item_kind", "video_id",
    "title", "description", "channel_title", "published_at",
)


def _is_object_text(body: Column) -> Column:
    return F.ltrim(body).startswith("{")


def with_outcome(responses: DataFrame) -> DataFrame:
    """Parse every response body once and classify it.

    Adds ``parsed`` (the body as a struct, NULL unless usable) and ``reason``:
    NULL for a usable body, else ``http_<status>``, ``null_body`` or
    ``invalid_json``.
    """
    parsed = F.from_json(
        F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")), _WRAPPED,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
         "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    staged = responses.withColumn("__p", parsed)
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(
            ~_is_object_text(F.col("body")) | F.col("__p").isNull()
            | F.col("__p._corrupt_record").isNotNull(),
            F.lit("invalid_json"),
        )
    )
    return staged.withColumn("reason", reason).withColumn(
        "parsed", F.when(F.col("reason").isNull(), F.col("__p.body"))
    ).drop("__p")


def usable(responses: DataFrame) -> DataFrame:
    """Responses whose body parsed, with the ``parsed`` struct."""
    return with_outcome(responses).where(F.col("reason").isNull())


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses the analysis cannot use: ``response_id, keyword, fetched_at, reason``."""
    return with_outcome(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "keyword", "fetched_at", "reason"
    )


def item_text(item: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    value = F.try_variant_get(item, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(item, path, "string"))


def items(parsed: DataFrame) -> DataFrame:
    """One row per element of each usable response's items, in array order."""
    # posexplode_outer plus a NULL filter keeps the optimizer from inferring a
    # size(items) > 0 filter that would parse the body a second time.
    exploded = parsed.select(
        "response_id", "keyword", "fetched_at",
        F.posexplode_outer("parsed.items").alias("position", "item"),
    ).where(F.col("position").isNotNull())
    return exploded.select(
        "response_id", "keyword", "fetched_at",
        F.col("position").cast("int").alias("position"),
        item_text(F.col("item"), "$.etag").alias("etag"),
        item_text(F.col("item"), "$.id.kind").alias("item_kind"),
        item_text(F.col("item"), "$.id.videoId").alias("video_id"),
        item_text(F.col("item"), "$.snippet.title").alias("title"),
        item_text(F.col("item"), "$.snippet.description").alias("description"),
        item_text(F.col("item"), "$.snippet.channelTitle").alias("channel_title"),
        item_text(F.col("item"), "$.snippet.publishedAt").alias("published_at"),
    )


def parse_items(responses: DataFrame) -> DataFrame:
    """Items of every usable response (``ITEM_COLUMNS``)."""
    return items(usable(responses))
