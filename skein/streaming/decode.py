"""Topic records to posts.

A record's value is one post as compact JSON, or a collector message wrapping
the post under ``data``. Both forms are parsed in a single ``from_json`` against
a schema holding the post fields and a ``data`` post. The value is parsed as the only
element of an array, since the parser would overlook text after a bare value, and ids
keep their JSON type, since only text names a post. A record that yields no post
(null, empty, truncated JSON, an error message) is set apart with its partition and
offset instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein import schemas
from skein.functions import cast_string

POST_COLUMNS = [name for name, _ in schemas.POST_FIELDS] + ["username"]
_POST_FIELDS = ", ".join(
    f"{name}: {'VARIANT' if name == 'id' else kind}" for name, kind in [*schemas.POST_FIELDS, ("username", "STRING")]
)
_ENVELOPE = f"STRUCT<only: ARRAY<STRUCT<{_POST_FIELDS}, data: STRUCT<{_POST_FIELDS}>>>, complete: BOOLEAN>"
RECORD_COLUMNS = ["partition", "offset", "key", "timestamp"]


def _post_of(value: Column) -> Column:
    wrapped = F.concat(F.lit('{"only":['), value, F.lit('],"complete":true}'))
    parsed = F.from_json(wrapped, _ENVELOPE, {"mode": "PERMISSIVE"})
    message = F.when(parsed["complete"] & (F.size(parsed["only"]) == 1), F.get(parsed["only"], 0))

    def has_id(post: Column) -> Column:
        return F.schema_of_variant(post["id"]) == "STRING"

    def with_text_id(post: Column) -> Column:
        text_id = F.try_variant_get(post["id"], "$", "string")
        return F.struct(*[(text_id if c == "id" else post[c]).alias(c) for c in POST_COLUMNS])

    return F.when(has_id(message), with_text_id(message)).when(has_id(message["data"]), with_text_id(message["data"]))


def parse_records(records: DataFrame) -> DataFrame:
    """Every record with its text key, raw text value and the post it yields (or null)."""
    value = cast_string("value")
    return records.select(
        "partition",
        "offset",
        cast_string("key").alias("key"),
        "timestamp",
        value.alias("value"),
        _post_of(value).alias("post"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Records that yield a post: record coordinates plus every post field."""
    # A record gives one post or none. Spark would parse each value twice for a filter on the parsed post.
    post = F.explode(F.array_compact(F.array("post"))).alias("post")
    return parse_records(records).select(*RECORD_COLUMNS, post).select(*RECORD_COLUMNS, "post.*")


def quarantine(records: DataFrame) -> DataFrame:
    """Records that yield no post, with why."""
    parsed = parse_records(records)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.trim("value") == "", F.lit("empty_value"))
        .otherwise(F.lit("not_a_post"))
    )
    return parsed.where(F.col("post").isNull()).select(*RECORD_COLUMNS, "value", reason.alias("reason"))
