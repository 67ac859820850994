"""Declared schemas of every input.

Posts, users, media and places follow the search API's v2 JSON objects. Reading
with these schemas (never inference) keeps a field that is missing from one
day's files present as a null column, so reports never fail on a quiet day.
"""

from __future__ import annotations

PUBLIC_METRICS = (
    "STRUCT<like_count: BIGINT, quote_count: BIGINT, reply_count: BIGINT, retweet_count: BIGINT>"
)

ENTITIES = (
    "STRUCT<"
    "annotations: ARRAY<STRUCT<end: BIGINT, normalized_text: STRING, probability: DOUBLE, start: BIGINT, type: STRING>>, "
    "cashtags: ARRAY<STRUCT<end: BIGINT, start: BIGINT, tag: STRING>>, "
    "hashtags: ARRAY<STRUCT<end: BIGINT, start: BIGINT, tag: STRING>>, "
    "mentions: ARRAY<STRUCT<end: BIGINT, id: STRING, start: BIGINT, username: STRING>>, "
    "urls: ARRAY<STRUCT<description: STRING, display_url: STRING, end: BIGINT, expanded_url: STRING, "
    "images: ARRAY<STRUCT<height: BIGINT, url: STRING, width: BIGINT>>, media_key: STRING, start: BIGINT, "
    "status: BIGINT, title: STRING, unwound_url: STRING, url: STRING>>>"
)

CONTEXT_ANNOTATIONS = (
    "ARRAY<STRUCT<domain: STRUCT<description: STRING, id: STRING, name: STRING>, "
    "entity: STRUCT<description: STRING, id: STRING, name: STRING>>>"
)

GEO = "STRUCT<coordinates: STRUCT<coordinates: ARRAY<DOUBLE>, type: STRING>, place_id: STRING>"

# Post fields in the order the API returns them.
POST_FIELDS = [
    ("id", "STRING"),
    ("text", "STRING"),
    ("author_id", "STRING"),
    ("created_at", "STRING"),
    ("conversation_id", "STRING"),
    ("in_reply_to_user_id", "STRING"),
    ("lang", "STRING"),
    ("source", "STRING"),
    ("possibly_sensitive", "BOOLEAN"),
    ("reply_settings", "STRING"),
    ("public_metrics", PUBLIC_METRICS),
    ("entities", ENTITIES),
    ("context_annotations", CONTEXT_ANNOTATIONS),
    ("geo", GEO),
    ("referenced_tweets", "ARRAY<STRUCT<id: STRING, type: STRING>>"),
    ("attachments", "STRUCT<media_keys: ARRAY<STRING>, poll_ids: ARRAY<STRING>>"),
    ("withheld", "STRUCT<copyright: BOOLEAN, country_codes: ARRAY<STRING>>"),
]


def _ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


def _struct(fields: list[tuple[str, str]]) -> str:
    return "STRUCT<" + ", ".join(f"`{name}`: {kind}" for name, kind in fields) + ">"


POST = _ddl(POST_FIELDS)
POST_STRUCT = _struct(POST_FIELDS)

# A stored copy of a post: the post plus the modification time (epoch ms as text)
# of the response file it came from.
RAW_POST = _ddl(POST_FIELDS + [("last_modified", "STRING")])

# A post as it travels on the live topic; ``username`` is filled by enrichment.
STREAM_POST = _ddl(POST_FIELDS + [("username", "STRING")])
STREAM_POST_STRUCT = _struct(POST_FIELDS + [("username", "STRING")])

USER_FIELDS = [
    ("created_at", "STRING"),
    ("description", "STRING"),
    (
        "entities",
        "STRUCT<description: STRUCT<"
        "cashtags: ARRAY<STRUCT<end: BIGINT, start: BIGINT, tag: STRING>>, "
        "hashtags: ARRAY<STRUCT<end: BIGINT, start: BIGINT, tag: STRING>>, "
        "mentions: ARRAY<STRUCT<end: BIGINT, start: BIGINT, username: STRING>>, "
        "urls: ARRAY<STRUCT<display_url: STRING, end: BIGINT, expanded_url: STRING, start: BIGINT, url: STRING>>>, "
        "url: STRUCT<urls: ARRAY<STRUCT<display_url: STRING, end: BIGINT, expanded_url: STRING, start: BIGINT, url: STRING>>>>",
    ),
    ("id", "STRING"),
    ("location", "STRING"),
    ("name", "STRING"),
    ("pinned_tweet_id", "STRING"),
    ("profile_image_url", "STRING"),
    ("protected", "BOOLEAN"),
    (
        "public_metrics",
        "STRUCT<followers_count: BIGINT, following_count: BIGINT, listed_count: BIGINT, tweet_count: BIGINT>",
    ),
    ("url", "STRING"),
    ("username", "STRING"),
    ("verified", "BOOLEAN"),
    ("withheld", "STRUCT<country_codes: ARRAY<STRING>>"),
]
USER_STRUCT = _struct(USER_FIELDS)
USER_COLUMNS = [name for name, _ in USER_FIELDS]

MEDIA_FIELDS = [
    ("alt_text", "STRING"),
    ("duration_ms", "BIGINT"),
    ("height", "BIGINT"),
    ("media_key", "STRING"),
    ("preview_image_url", "STRING"),
    ("public_metrics", "STRUCT<view_count: BIGINT>"),
    ("type", "STRING"),
    ("url", "STRING"),
    ("variants", "ARRAY<STRUCT<bit_rate: BIGINT, url: STRING>>"),
    ("width", "BIGINT"),
]
MEDIA_STRUCT = _struct(MEDIA_FIELDS)
MEDIA_COLUMNS = [name for name, _ in MEDIA_FIELDS]

PLACE_FIELDS = [
    ("country", "STRING"),
    ("country_code", "STRING"),
    ("full_name", "STRING"),
    ("geo", "STRUCT<bbox: ARRAY<DOUBLE>, type: STRING>"),
    ("id", "STRING"),
    ("name", "STRING"),
    ("place_type", "STRING"),
]
PLACE_STRUCT = _struct(PLACE_FIELDS)

REFERENCED_POST_STRUCT = (
    f"STRUCT<author_id: STRING, created_at: STRING, id: STRING, lang: STRING, "
    f"public_metrics: {PUBLIC_METRICS}, text: STRING>"
)

INCLUDES_FIELDS = [
    ("media", f"ARRAY<{MEDIA_STRUCT}>"),
    ("places", f"ARRAY<{PLACE_STRUCT}>"),
    ("tweets", f"ARRAY<{REFERENCED_POST_STRUCT}>"),
    ("users", f"ARRAY<{USER_STRUCT}>"),
]

# One stored response file's side objects.
PAGE_INCLUDES = _ddl([("page_id", "STRING")] + INCLUDES_FIELDS)

# One whole search response.
SEARCH_PAGE = _ddl(
    [
        ("response_id", "STRING"),
        ("fetched_at", "TIMESTAMP"),
        ("data", f"ARRAY<{POST_STRUCT}>"),
        ("includes", _struct(INCLUDES_FIELDS)),
        ("meta", "STRUCT<newest_id: STRING, next_token: STRING, oldest_id: STRING, result_count: BIGINT>"),
    ]
)

# A record of the live topic, as the Kafka source presents it.
TOPIC_RECORD = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# A file written by the live collector.
LANDING_FILE = "path STRING, modified_at TIMESTAMP, length BIGINT, content STRING"

# The message inside a landing file: a post and the stream rules it matched.
LANDING_MESSAGE = (
    f"STRUCT<data: {STREAM_POST_STRUCT}, matching_rules: ARRAY<STRUCT<id: STRING, tag: STRING>>>"
)

# Filter rules of the live stream, held as structured terms.
FILTER_RULE = (
    "rule_id STRING, value STRING, tag STRING, words ARRAY<STRING>, hashtags ARRAY<STRING>, "
    "has_geo BOOLEAN, has_images BOOLEAN"
)

TABLE_SCHEMAS = {
    "raw_posts": RAW_POST,
    "page_includes": PAGE_INCLUDES,
    "post_records": TOPIC_RECORD,
    "landing_files": LANDING_FILE,
    "search_pages": SEARCH_PAGE,
    "filter_rules": FILTER_RULE,
}
