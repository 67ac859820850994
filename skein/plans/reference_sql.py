"""Reference SQL (DuckDB dialect) for the deterministic reports.

Each constant states, independently of the Spark code, what one named job of
``catalog`` returns, over the stored tables registered as views under their
names. Tests run both and compare. Jobs whose result depends on a free choice
(which copy of a user, estimates, streams, models) have no entry.
"""

from __future__ import annotations

# Clean posts: rows at the greatest numeric version per numeric id, with the
# author's username and name from the page side objects.
CLEAN_POSTS_CTE = r"""
WITH versioned AS (
    SELECT r.*,
        CASE WHEN regexp_full_match(r.id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(r.id) AS BIGINT) END AS k_,
        CASE WHEN regexp_full_match(r.last_modified, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(r.last_modified) AS BIGINT) END AS v_
    FROM raw_posts r
),
readable AS (SELECT * FROM versioned WHERE k_ IS NOT NULL AND v_ IS NOT NULL),
newest AS (SELECT k_, max(v_) AS v_ FROM readable GROUP BY k_),
user_copies AS (SELECT unnest(users) AS u FROM page_includes),
authors AS (
    SELECT u.id AS uid_, min(u.username) AS username, min(u.name) AS name
    FROM user_copies WHERE u.id IS NOT NULL GROUP BY u.id
),
clean AS (
    SELECT x.* EXCLUDE (k_, v_), a.username, a.name, x.k_ AS k_, x.v_ AS v_
    FROM readable x
    JOIN newest n ON x.k_ = n.k_ AND x.v_ = n.v_
    JOIN authors a ON x.author_id = a.uid_
)
"""

CLEAN_POSTS = CLEAN_POSTS_CTE + """
SELECT id, last_modified, author_id, created_at, lang, text, username, name FROM clean
"""

HASHTAG_REPORT = CLEAN_POSTS_CTE + """
SELECT h.tag AS tag, count(*)::BIGINT AS count
FROM (SELECT unnest(entities.hashtags) AS h FROM clean)
GROUP BY 1 ORDER BY count DESC, tag
"""

DOMAIN_COUNTS = CLEAN_POSTS_CTE + """
SELECT d.domain.description AS description, d.domain.name AS name, count(*)::BIGINT AS count
FROM (SELECT unnest(context_annotations) AS d FROM clean)
GROUP BY 1, 2
"""

ENTITY_COUNTS = CLEAN_POSTS_CTE + """
SELECT d.entity.name AS name, count(*)::BIGINT AS count
FROM (SELECT unnest(context_annotations) AS d FROM clean)
GROUP BY 1
"""

ANNOTATION_COUNTS = CLEAN_POSTS_CTE + """
SELECT a."type" AS "type", a.normalized_text AS normalized_text, count(*)::BIGINT AS count
FROM (SELECT unnest(entities.annotations) AS a FROM clean)
GROUP BY 1, 2
"""

CASHTAG_COUNTS = CLEAN_POSTS_CTE + """
SELECT c.tag AS tag, count(*)::BIGINT AS count
FROM (SELECT unnest(entities.cashtags) AS c FROM clean)
GROUP BY 1
"""

MENTION_COUNTS = CLEAN_POSTS_CTE + """
SELECT m.username AS username, count(*)::BIGINT AS count
FROM (SELECT unnest(entities.mentions) AS m FROM clean)
GROUP BY 1
"""

GEO_POINTS = CLEAN_POSTS_CTE + """
SELECT DISTINCT username, text,
    clean.geo.coordinates.coordinates[1] AS longitude,
    clean.geo.coordinates.coordinates[2] AS latitude
FROM clean WHERE clean.geo.coordinates.coordinates IS NOT NULL
"""

REFERENCE_TYPE_COUNTS = CLEAN_POSTS_CTE + """
SELECT list_transform(referenced_tweets, lambda r: r."type") AS "type", count(*)::BIGINT AS count
FROM clean WHERE referenced_tweets IS NOT NULL
GROUP BY 1
"""

SOURCE_COUNTS = CLEAN_POSTS_CTE + """
SELECT source, count(*)::BIGINT AS count FROM clean WHERE source IS NOT NULL GROUP BY 1
"""

LANGUAGE_COUNTS = CLEAN_POSTS_CTE + """
SELECT lang, count(*)::BIGINT AS count FROM clean WHERE lang IS NOT NULL GROUP BY 1
"""

ENGAGEMENT_METRICS = CLEAN_POSTS_CTE + """
SELECT username, text,
    public_metrics.like_count AS likes_count, public_metrics.quote_count AS quotes_count,
    public_metrics.reply_count AS replies_count, public_metrics.retweet_count AS retweets_count
FROM clean WHERE public_metrics IS NOT NULL
"""

POSTS_BY_LIKES = CLEAN_POSTS_CTE + """
SELECT username, text, public_metrics.like_count AS likes_count
FROM clean WHERE public_metrics IS NOT NULL
ORDER BY likes_count DESC NULLS LAST, username NULLS FIRST, text NULLS FIRST
"""

POSTS_BY_QUOTES = CLEAN_POSTS_CTE + """
SELECT username, text, public_metrics.quote_count AS quotes_count
FROM clean WHERE public_metrics.quote_count > 0
ORDER BY quotes_count DESC, username NULLS FIRST, text NULLS FIRST
"""

POSTS_BY_REPLIES = CLEAN_POSTS_CTE + """
SELECT username, text, public_metrics.reply_count AS replies_count
FROM clean WHERE public_metrics.reply_count > 0
ORDER BY replies_count DESC, username NULLS FIRST, text NULLS FIRST
"""

POSTS_BY_RETWEETS = CLEAN_POSTS_CTE + """
SELECT DISTINCT username, text, public_metrics.retweet_count AS retweets_count
FROM clean WHERE public_metrics.retweet_count > 0
ORDER BY retweets_count DESC, username NULLS FIRST, text NULLS FIRST
"""

MEDIA_OBJECTS_CTE = """
WITH media_objects AS (SELECT unnest(media) AS m FROM page_includes)
"""

EXTRACT_MEDIA = MEDIA_OBJECTS_CTE + """
SELECT DISTINCT m.alt_text AS alt_text, m.duration_ms AS duration_ms, m.height AS height,
    m.media_key AS media_key, m.preview_image_url AS preview_image_url, m.public_metrics AS public_metrics,
    m."type" AS "type", m.url AS url, m.variants AS variants, m.width AS width
FROM media_objects
"""

VIDEO_VIEWS = MEDIA_OBJECTS_CTE + """
SELECT preview_image_url, view_count, url FROM (
    SELECT DISTINCT m.preview_image_url AS preview_image_url, m.public_metrics.view_count AS view_count,
        list_transform(m.variants, lambda x: x.url) AS url, m
    FROM media_objects
    WHERE m."type" IS NOT NULL AND m."type" <> 'photo' AND m.public_metrics IS NOT NULL
)
"""

MEDIA_ENGAGEMENT_BY_TYPE = MEDIA_OBJECTS_CTE + """
SELECT "type", count(*)::BIGINT AS media, count(views)::BIGINT AS with_views,
    sum(views)::BIGINT AS total_views, max(views)::BIGINT AS max_views
FROM (
    SELECT m."type" AS "type", m.media_key, max(m.public_metrics.view_count) AS views
    FROM media_objects WHERE m.media_key IS NOT NULL GROUP BY 1, 2
)
GROUP BY 1
"""

DUPLICATE_PROFILE = """
SELECT count(*)::BIGINT AS rows,
    (count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_ids,
    (count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_texts
FROM raw_posts
"""

GEO_POINTS_BY_ID = """
SELECT DISTINCT id, text,
    raw_posts.geo.coordinates.coordinates[1] AS longitude,
    raw_posts.geo.coordinates.coordinates[2] AS latitude
FROM raw_posts WHERE raw_posts.geo.coordinates.coordinates IS NOT NULL
"""

MAX_VERSION_PER_POST = CLEAN_POSTS_CTE + """
SELECT k_ AS id, max(v_) AS last_modified, count(*)::BIGINT AS copies FROM readable GROUP BY k_
"""

VALIDATE_RAW_POSTS = CLEAN_POSTS_CTE + """
SELECT id, last_modified, author_id,
    CASE WHEN k_ IS NULL THEN 'bad_id'
         WHEN v_ IS NULL THEN 'bad_version'
         WHEN author_id IS NULL THEN 'no_author'
         ELSE 'unknown_author' END AS reason
FROM versioned
WHERE k_ IS NULL OR v_ IS NULL OR author_id IS NULL
   OR author_id NOT IN (SELECT uid_ FROM authors)
"""

POST_METRIC_GROWTH = CLEAN_POSTS_CTE + """
, span AS (SELECT k_, count(*) AS copies, min(v_) AS first_v, max(v_) AS last_v FROM readable GROUP BY k_)
SELECT s.k_::VARCHAR AS id, s.copies::BIGINT AS copies, s.first_v AS first_version, s.last_v AS last_version,
    max(CASE WHEN r.v_ = s.first_v THEN r.public_metrics.like_count END) AS first_likes,
    max(CASE WHEN r.v_ = s.last_v THEN r.public_metrics.like_count END) AS last_likes,
    max(CASE WHEN r.v_ = s.last_v THEN r.public_metrics.like_count END)
      - max(CASE WHEN r.v_ = s.first_v THEN r.public_metrics.like_count END) AS like_gain
FROM span s JOIN readable r ON r.k_ = s.k_
GROUP BY s.k_, s.copies, s.first_v, s.last_v
"""

URL_HOST_COUNTS = CLEAN_POSTS_CTE + r"""
, links AS (
    SELECT id, lower(regexp_extract(u.expanded_url,
        '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)) AS host
    FROM (SELECT id, unnest(entities.urls) AS u FROM clean)
)
SELECT host, count(*)::BIGINT AS links, count(DISTINCT id)::BIGINT AS posts
FROM links WHERE host IS NOT NULL AND host <> '' GROUP BY 1
"""

HOURLY_POST_VOLUME = CLEAN_POSTS_CTE + """
SELECT date_trunc('hour', TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS hour, lang,
    count(DISTINCT id)::BIGINT AS posts
FROM clean GROUP BY 1, 2
"""

WITHHELD_COUNTRY_COUNTS = CLEAN_POSTS_CTE + """
SELECT country_code, count(DISTINCT id)::BIGINT AS posts
FROM (SELECT id, unnest(clean.withheld.country_codes) AS country_code FROM clean)
GROUP BY 1
"""

HASHTAG_DAILY_TREND = CLEAN_POSTS_CTE + """
SELECT CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, h.tag AS tag,
    count(*)::BIGINT AS count
FROM (SELECT created_at, unnest(entities.hashtags) AS h FROM clean)
GROUP BY 1, 2
"""

HASHTAG_COOCCURRENCE = CLEAN_POSTS_CTE + """
, tags AS (
    SELECT DISTINCT id, lower(h.tag) AS tag
    FROM (SELECT id, unnest(entities.hashtags) AS h FROM clean) WHERE h.tag IS NOT NULL
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS posts
FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2
"""

TOP_HASHTAGS_PER_LANGUAGE = CLEAN_POSTS_CTE + """
, counted AS (
    SELECT lang, h.tag AS tag, count(*)::BIGINT AS count
    FROM (SELECT lang, unnest(entities.hashtags) AS h FROM clean WHERE lang IS NOT NULL)
    GROUP BY 1, 2
)
SELECT lang, rank::INTEGER AS rank, tag, count FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY count DESC, tag NULLS FIRST) AS rank FROM counted
) WHERE rank <= 10
"""

MENTION_GRAPH = CLEAN_POSTS_CTE + """
SELECT author_id, m.id AS mentioned_id, count(*)::BIGINT AS edges
FROM (SELECT author_id, unnest(entities.mentions) AS m FROM clean)
WHERE m.id IS NOT NULL AND m.id <> author_id
GROUP BY 1, 2
"""

USER_FOLLOWER_GROWTH = """
WITH u AS (SELECT unnest(users) AS u FROM page_includes)
SELECT u.id AS id, count(*)::BIGINT AS copies,
    min(u.public_metrics.followers_count) AS min_followers,
    max(u.public_metrics.followers_count) AS max_followers,
    max(u.public_metrics.followers_count) - min(u.public_metrics.followers_count) AS growth
FROM u WHERE u.id IS NOT NULL GROUP BY 1
"""

CONVERSATION_SIZES = CLEAN_POSTS_CTE + """
SELECT conversation_id, count(DISTINCT id)::BIGINT AS posts, count(DISTINCT author_id)::BIGINT AS authors,
    min(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS first_at,
    max(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS last_at
FROM clean WHERE conversation_id IS NOT NULL GROUP BY 1
"""

SPLIT_SEARCH_PAGES = """
SELECT response_id, p.id AS id, p.text AS text, p.author_id AS author_id, p.created_at AS created_at,
    epoch_ms(fetched_at)::VARCHAR AS last_modified
FROM (SELECT response_id, fetched_at, unnest(data) AS p FROM search_pages)
"""

VALIDATE_SEARCH_PAGES = """
WITH pages AS (
    SELECT response_id, meta, coalesce(len(data), 0) AS n, data FROM search_pages
),
ordered AS (
    SELECT response_id, bool_and(coalesce(
        TRY_CAST(data[i + 1].id AS BIGINT) < TRY_CAST(data[i].id AS BIGINT), false)) AS ok
    FROM (SELECT response_id, data, unnest(range(1, n)) AS i FROM pages WHERE n > 1)
    GROUP BY 1
)
SELECT response_id, 'count' AS problem FROM pages WHERE meta.result_count IS DISTINCT FROM n
UNION ALL
SELECT response_id, 'newest' FROM pages WHERE meta.newest_id IS DISTINCT FROM data[1].id
UNION ALL
SELECT response_id, 'oldest' FROM pages WHERE meta.oldest_id IS DISTINCT FROM data[n].id
UNION ALL
SELECT response_id, 'order' FROM ordered WHERE NOT ok
"""

AUTHOR_ENGAGEMENT = CLEAN_POSTS_CTE + """
, per_post AS (
    SELECT id, arg_max(struct_pack(
            likes := public_metrics.like_count, quotes := public_metrics.quote_count,
            replies := public_metrics.reply_count, retweets := public_metrics.retweet_count,
            author_id := author_id,
            rt := coalesce(list_bool_or(list_transform(referenced_tweets, lambda r: r."type" = 'retweeted')), false)),
        struct_pack(a := coalesce(public_metrics.like_count, -1), b := coalesce(public_metrics.quote_count, -1),
            c := coalesce(public_metrics.reply_count, -1), d := coalesce(public_metrics.retweet_count, -1),
            e := author_id,
            f := coalesce(list_bool_or(list_transform(referenced_tweets, lambda r: r."type" = 'retweeted')), false)))
        AS p
    FROM clean GROUP BY id
)
SELECT p.author_id AS author_id, count(*)::BIGINT AS posts,
    sum(coalesce(p.likes, 0))::BIGINT AS likes, sum(coalesce(p.quotes, 0))::BIGINT AS quotes,
    sum(coalesce(p.replies, 0))::BIGINT AS replies, sum(coalesce(p.retweets, 0))::BIGINT AS retweets,
    avg(CASE WHEN p.rt THEN 1.0 ELSE 0.0 END)::DOUBLE AS retweet_share
FROM per_post GROUP BY 1
"""

RETWEET_CASCADES = CLEAN_POSTS_CTE + """
, refs AS (
    SELECT DISTINCT r.id AS ref_id, r."type" AS "type", id
    FROM (SELECT id, unnest(referenced_tweets) AS r FROM clean) WHERE r.id IS NOT NULL
)
SELECT ref_id AS id,
    count(*) FILTER (WHERE "type" = 'retweeted')::BIGINT AS retweets,
    count(*) FILTER (WHERE "type" = 'quoted')::BIGINT AS quotes,
    count(*) FILTER (WHERE "type" = 'replied_to')::BIGINT AS replies,
    ref_id IN (SELECT id FROM clean) AS known
FROM refs GROUP BY ref_id
"""

TOP_LIKED_POSTS_PER_DAY = CLEAN_POSTS_CTE + """
, per_post AS (
    SELECT id, max(public_metrics.like_count) AS like_count,
        arg_max(created_at, coalesce(public_metrics.like_count, -1)) AS created_at
    FROM clean GROUP BY id
),
dated AS (
    SELECT id, like_count, CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM per_post WHERE like_count IS NOT NULL
)
SELECT day, rank::INTEGER AS rank, id, like_count FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY like_count DESC, TRY_CAST(id AS BIGINT), id) AS rank
    FROM dated
) WHERE rank <= 10
"""

HASHTAG_FIRST_SEEN = CLEAN_POSTS_CTE + """
, tagged AS (
    SELECT id, TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts, h.tag AS tag
    FROM (SELECT id, created_at, unnest(entities.hashtags) AS h FROM clean)
),
firsts AS (SELECT tag, min(ts) AS first_at FROM tagged GROUP BY tag)
SELECT f.tag, f.first_at,
    (SELECT t.id FROM tagged t WHERE t.tag IS NOT DISTINCT FROM f.tag AND t.ts = f.first_at
     ORDER BY TRY_CAST(t.id AS BIGINT), t.id LIMIT 1) AS first_id,
    (SELECT count(DISTINCT t.id) FROM tagged t WHERE t.tag IS NOT DISTINCT FROM f.tag)::BIGINT AS posts
FROM firsts f
"""

EXPAND_REFERENCES = CLEAN_POSTS_CTE + """
, pointers AS (
    SELECT DISTINCT id, relation, target_id, kind FROM (
        SELECT id, 'author' AS relation, author_id AS target_id, 'user' AS kind FROM clean
        UNION ALL SELECT id, 'mention', m.id, 'user' FROM (SELECT id, unnest(entities.mentions) AS m FROM clean)
        UNION ALL SELECT id, 'reply_user', in_reply_to_user_id, 'user' FROM clean
        UNION ALL SELECT id, 'media', k, 'media' FROM (SELECT id, unnest(attachments.media_keys) AS k FROM clean)
        UNION ALL SELECT id, 'place', clean.geo.place_id, 'place' FROM clean
        UNION ALL SELECT id, r."type", r.id, 'post' FROM (SELECT id, unnest(referenced_tweets) AS r FROM clean)
    ) WHERE target_id IS NOT NULL
),
known AS (
    SELECT DISTINCT kind, target_id FROM (
        SELECT 'user' AS kind, u.id AS target_id FROM (SELECT unnest(users) AS u FROM page_includes)
        UNION ALL SELECT 'media', m.media_key FROM (SELECT unnest(media) AS m FROM page_includes)
        UNION ALL SELECT 'place', p.id FROM (SELECT unnest(places) AS p FROM page_includes)
        UNION ALL SELECT 'post', t.id FROM (SELECT unnest(tweets) AS t FROM page_includes)
        UNION ALL SELECT 'post', id FROM clean
    ) WHERE target_id IS NOT NULL
)
SELECT p.id, p.relation, p.target_id, (k.target_id IS NOT NULL) AS found
FROM pointers p LEFT JOIN known k ON p.kind = k.kind AND p.target_id = k.target_id
"""

BY_NAME = {
    "clean_posts": CLEAN_POSTS,
    "hashtag_report": HASHTAG_REPORT,
    "domain_counts": DOMAIN_COUNTS,
    "entity_counts": ENTITY_COUNTS,
    "annotation_counts": ANNOTATION_COUNTS,
    "cashtag_counts": CASHTAG_COUNTS,
    "mention_counts": MENTION_COUNTS,
    "geo_points": GEO_POINTS,
    "reference_type_counts": REFERENCE_TYPE_COUNTS,
    "source_counts": SOURCE_COUNTS,
    "language_counts": LANGUAGE_COUNTS,
    "engagement_metrics": ENGAGEMENT_METRICS,
    "posts_by_likes": POSTS_BY_LIKES,
    "posts_by_quotes": POSTS_BY_QUOTES,
    "posts_by_replies": POSTS_BY_REPLIES,
    "posts_by_retweets": POSTS_BY_RETWEETS,
    "extract_media": EXTRACT_MEDIA,
    "video_views": VIDEO_VIEWS,
    "media_engagement_by_type": MEDIA_ENGAGEMENT_BY_TYPE,
    "duplicate_profile": DUPLICATE_PROFILE,
    "geo_points_by_id": GEO_POINTS_BY_ID,
    "max_version_per_post": MAX_VERSION_PER_POST,
    "validate_raw_posts": VALIDATE_RAW_POSTS,
    "post_metric_growth": POST_METRIC_GROWTH,
    "url_host_counts": URL_HOST_COUNTS,
    "hourly_post_volume": HOURLY_POST_VOLUME,
    "withheld_country_counts": WITHHELD_COUNTRY_COUNTS,
    "hashtag_daily_trend": HASHTAG_DAILY_TREND,
    "hashtag_cooccurrence": HASHTAG_COOCCURRENCE,
    "top_hashtags_per_language": TOP_HASHTAGS_PER_LANGUAGE,
    "mention_graph": MENTION_GRAPH,
    "user_follower_growth": USER_FOLLOWER_GROWTH,
    "conversation_sizes": CONVERSATION_SIZES,
    "split_search_pages": SPLIT_SEARCH_PAGES,
    "validate_search_pages": VALIDATE_SEARCH_PAGES,
    "author_engagement": AUTHOR_ENGAGEMENT,
    "retweet_cascades": RETWEET_CASCADES,
    "top_liked_posts_per_day": TOP_LIKED_POSTS_PER_DAY,
    "hashtag_first_seen": HASHTAG_FIRST_SEEN,
    "expand_references": EXPAND_REFERENCES,
}
