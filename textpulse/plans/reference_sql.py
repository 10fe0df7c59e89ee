"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is one standalone query over the stored tables registered as views under their
own names (``statuses``, ``lexicon_lines``, ``post_labels``, ``watchlist``). The tests compare
the Spark jobs with these statements. They restate the rules row by row - tokens by regular
expression, scores by join, one row number per input row - with none of the Spark plan's
shortcuts, so they check the plan rather than repeat it.
"""

from __future__ import annotations

# Word-list entries (valid lines, duplicates kept), the one-score-per-word list and the
# matched-mode word table (all entries of a word summed).
LEXICON_CTES = r"""
lex AS (
  SELECT line_no, parts[1] AS word, TRY_CAST(parts[2] AS INTEGER) AS score
  FROM (SELECT line_no, string_split(line, chr(9)) AS parts FROM lexicon_lines)
  WHERE len(parts) >= 2 AND parts[1] <> '' AND regexp_full_match(parts[2], '[+-]?[0-9]+')
    AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL
),
uniq AS (SELECT word, arg_max(score, line_no) AS score FROM lex GROUP BY word),
mword AS (SELECT word, SUM(score) AS score FROM lex GROUP BY word)
"""

# Flat posts of statuses with a place, one numbered row per input row.
POSTS_CTE = r"""
posts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid,
    CAST(id AS VARCHAR) AS id, (ts AT TIME ZONE 'UTC') AS ts, text, retweet_count,
    "user".followers_count AS follower_count, "user".lang AS lang,
    list_sort(list_distinct(list_transform(hashtag_entities, lambda h: h.text))) AS hashtags,
    is_retweet AS retweet, coalesce(place.country, '') AS country_code,
    CASE WHEN ok THEN parts[2] ELSE '' END AS state_code,
    CASE WHEN ok THEN parts[1] ELSE '' END AS city
  FROM (
    SELECT *, len(parts) = 2 AND parts[1] = coalesce(place.name, '')
              AND coalesce(place.place_type, '') = 'city' AS ok
    FROM (SELECT *, string_split_regex(
            regexp_replace(coalesce(place.full_name, ''), '(\s*,\s*)+$', ''), '\s*,\s*') AS parts
          FROM statuses WHERE place IS NOT NULL)
  )
)
"""

POST_COLUMNS_SQL = ("id, ts, text, retweet_count, follower_count, lang, hashtags, retweet, "
                    "country_code, state_code, city")

# Every status row, numbered, with its all-mode sentiment and passion.
STATUS_SCORES_CTE = r"""
st AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM statuses),
st_tok AS (SELECT rid, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token FROM st),
st_sc AS (
  SELECT rid, SUM(u.score) AS sentiment, SUM(abs(u.score)) AS passion, COUNT(*) AS matches
  FROM st_tok JOIN uniq u ON u.word = st_tok.token GROUP BY rid
),
scored AS (
  SELECT st.*, coalesce(st_sc.sentiment, 0)::BIGINT AS sentiment,
         coalesce(st_sc.passion, 0)::BIGINT AS passion, coalesce(st_sc.matches, 0) AS matches
  FROM st LEFT JOIN st_sc USING (rid)
)
"""

# All-mode scores of every flat post row.
POST_SCORES_CTE = r"""
p_tok AS (SELECT rid, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token FROM posts),
p_sc AS (
  SELECT rid, SUM(u.score) AS sentiment, SUM(abs(u.score)) AS passion
  FROM p_tok JOIN uniq u ON u.word = p_tok.token GROUP BY rid
),
post_scores AS (
  SELECT posts.*, coalesce(p_sc.sentiment, 0)::BIGINT AS sentiment,
         coalesce(p_sc.passion, 0)::BIGINT AS passion
  FROM posts LEFT JOIN p_sc USING (rid)
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


POSTS_FROM_STATUS_SQL = _with(POSTS_CTE) + f"SELECT {POST_COLUMNS_SQL} FROM posts"

POSTS_ORIGINALS_SQL = (_with(POSTS_CTE)
                       + f"SELECT {POST_COLUMNS_SQL} FROM posts WHERE retweet = false")

POSTS_BY_LANGUAGE_SQL = (_with(POSTS_CTE) + f"SELECT {POST_COLUMNS_SQL} FROM posts "
                         "WHERE lang IS NULL OR lang <> 'en'")

POSTS_WITH_LOCATION_SQL = (_with(POSTS_CTE) + f"SELECT {POST_COLUMNS_SQL} FROM posts "
                           "WHERE country_code <> '' AND state_code <> '' AND city <> ''")

POSTS_WITH_COUNTRY_SQL = (_with(POSTS_CTE) + f"SELECT {POST_COLUMNS_SQL} FROM posts "
                          "WHERE country_code <> ''")

POSTS_HASHTAGS_SQL = """
SELECT id, coalesce(list_sort(list_distinct(list_transform(hashtag_entities, lambda h: h.text))),
                    []::VARCHAR[]) AS hashtags
FROM statuses
"""

POSTS_CITY_STATE_SQL = _with(POSTS_CTE).replace("CAST(id AS VARCHAR) AS id", "id") + \
    "SELECT id, city, state_code FROM posts"

TEXT_TOKENS_SQL = """
SELECT id, unnest(generate_series(0, len(toks) - 1))::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS toks FROM statuses)
"""

TEXT_SENTIMENT_SQL = _with(LEXICON_CTES, STATUS_SCORES_CTE) + "SELECT id, sentiment FROM scored"
TEXT_PASSION_SQL = _with(LEXICON_CTES, STATUS_SCORES_CTE) + "SELECT id, passion FROM scored"
TEXT_EMOTION_SQL = (_with(LEXICON_CTES, STATUS_SCORES_CTE)
                    + "SELECT id, sentiment, passion, 1::BIGINT AS count FROM scored")

POST_SENTIMENT_MATCHED_SQL = _with(LEXICON_CTES, POSTS_CTE, r"""
kept AS (SELECT * FROM posts WHERE lang IS NULL OR lang <> 'en'),
k_tok AS (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token FROM kept),
per_id AS (SELECT id, SUM(m.score)::BIGINT AS sentiment FROM k_tok JOIN mword m
           ON m.word = k_tok.token GROUP BY id)
""") + f"SELECT {POST_COLUMNS_SQL}, per_id.sentiment FROM kept JOIN per_id USING (id)"

POST_SENTIMENT_ALL_SQL = (_with(LEXICON_CTES, POSTS_CTE, POST_SCORES_CTE)
                          + f"SELECT {POST_COLUMNS_SQL}, sentiment FROM post_scores")

TOKEN_SCORES_SQL = _with(LEXICON_CTES, POSTS_CTE, r"""
kept AS (SELECT * FROM posts WHERE lang IS NULL OR lang <> 'en'),
occ AS (SELECT id, unnest(generate_series(0, len(toks) - 1))::INTEGER AS pos, unnest(toks) AS token
        FROM (SELECT id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS toks FROM kept))
""") + "SELECT occ.id, occ.pos, lex.word, lex.line_no, lex.score FROM occ JOIN lex ON lex.word = occ.token"

EMOTION_ROLLUP_SQL = (_with(LEXICON_CTES, POSTS_CTE, POST_SCORES_CTE)
                      + "SELECT lang, SUM(sentiment)::BIGINT AS sentiment, "
                        "SUM(passion)::BIGINT AS passion, COUNT(*)::BIGINT AS count "
                        "FROM post_scores GROUP BY lang")

EMOTION_MEANS_SQL = (_with(LEXICON_CTES, POSTS_CTE, POST_SCORES_CTE)
                     + "SELECT lang, COUNT(*)::BIGINT AS count, "
                       "SUM(passion)::DOUBLE / COUNT(*) AS mean_passion, "
                       "SUM(sentiment)::DOUBLE / COUNT(*) AS mean_sentiment "
                       "FROM post_scores GROUP BY lang")

SENTIMENT_BY_COUNTRY_SQL = (_with(LEXICON_CTES, POSTS_CTE, POST_SCORES_CTE)
                            + "SELECT country_code, COUNT(*)::BIGINT AS posts, "
                              "SUM(sentiment)::BIGINT AS sentiment, SUM(passion)::BIGINT AS passion, "
                              "SUM(sentiment)::DOUBLE / COUNT(*) AS mean_sentiment "
                              "FROM post_scores GROUP BY country_code")

SENTIMENT_BY_CITY_STATE_SQL = (_with(LEXICON_CTES, POSTS_CTE, POST_SCORES_CTE)
                               + "SELECT country_code, state_code, city, COUNT(*)::BIGINT AS posts, "
                                 "SUM(sentiment)::BIGINT AS sentiment, "
                                 "SUM(passion)::BIGINT AS passion FROM post_scores "
                                 "WHERE country_code <> '' AND state_code <> '' AND city <> '' "
                                 "GROUP BY country_code, state_code, city")

SENTIMENT_BY_HASHTAG_SQL = (_with(LEXICON_CTES, POSTS_CTE, POST_SCORES_CTE)
                            + "SELECT hashtag, COUNT(*)::BIGINT AS posts, "
                              "SUM(sentiment)::BIGINT AS sentiment, SUM(passion)::BIGINT AS passion, "
                              "SUM(sentiment)::DOUBLE / COUNT(*) AS mean_sentiment "
                              "FROM (SELECT unnest(hashtags) AS hashtag, sentiment, passion "
                              "FROM post_scores) WHERE hashtag <> '' GROUP BY hashtag")

SENTIMENT_BY_HOUR_SQL = (_with(LEXICON_CTES, STATUS_SCORES_CTE)
                         + "SELECT date_trunc('hour', (ts AT TIME ZONE 'UTC')) AS hour_start, "
                           "COUNT(*)::BIGINT AS posts, COUNT(*) FILTER (WHERE matches > 0)::BIGINT "
                           "AS scored, SUM(sentiment)::BIGINT AS sentiment, "
                           "SUM(passion)::BIGINT AS passion FROM scored GROUP BY 1")

LATE_ARRIVAL_REPORT_SQL = """
SELECT date_trunc('hour', (ts AT TIME ZONE 'UTC')) AS hour_start, COUNT(*)::BIGINT AS rows,
  COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 300000000)::BIGINT AS late_rows,
  MAX(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM statuses GROUP BY 1
"""

TAG_USES_CTE = r"""
uses AS (
  SELECT DISTINCT rid, ts, tag FROM (
    SELECT rid, ts, unnest(list_transform(hashtag_entities, lambda h: h.text)) AS tag
    FROM (SELECT row_number() OVER () AS rid, * FROM statuses))
  WHERE tag IS NOT NULL AND tag <> ''
)
"""

TOP_HASHTAGS_DAILY_SQL = _with(TAG_USES_CTE, r"""
daily AS (SELECT CAST((ts AT TIME ZONE 'UTC') AS DATE) AS day, tag AS hashtag, COUNT(*)::BIGINT AS posts
          FROM uses GROUP BY 1, 2),
ranked AS (SELECT *, (rank() OVER (PARTITION BY day ORDER BY posts DESC))::INTEGER AS rank
           FROM daily)
""") + "SELECT day, hashtag, posts, rank FROM ranked WHERE rank <= 10"

HASHTAG_COOCCURRENCE_SQL = _with(TAG_USES_CTE) + """
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*)::BIGINT AS posts
FROM uses a JOIN uses b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2
"""

APPROX_TOP_HASHTAGS_SQL = _with(TAG_USES_CTE) + """
SELECT tag AS hashtag, COUNT(*)::BIGINT AS posts_estimate FROM uses GROUP BY tag
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM statuses)
"""

APPROX_DISTINCT_USERS_BY_COUNTRY_SQL = """
SELECT coalesce(place.country, '') AS country, COUNT(DISTINCT "user".id)::DOUBLE AS users_estimate
FROM statuses WHERE place IS NOT NULL GROUP BY 1
"""

COMPANY_POST_SENTIMENT_SQL = _with(LEXICON_CTES, STATUS_SCORES_CTE, r"""
mentions AS (
  SELECT DISTINCT rid, upper(tag) AS symbol FROM (
    SELECT rid, unnest(list_transform(hashtag_entities, lambda h: h.text)) AS tag FROM st)
  WHERE tag IS NOT NULL AND tag <> ''
),
per_symbol AS (
  SELECT m.symbol, COUNT(*) AS posts, SUM(s.sentiment) AS sentiment, SUM(s.passion) AS passion
  FROM mentions m JOIN scored s USING (rid) GROUP BY m.symbol
)
""") + """
SELECT w.symbol, coalesce(p.posts, 0)::BIGINT AS posts, coalesce(p.sentiment, 0)::BIGINT AS sentiment,
       coalesce(p.passion, 0)::BIGINT AS passion
FROM watchlist w LEFT JOIN per_symbol p ON p.symbol = upper(w.symbol)
"""

LEXICON_LOAD_SQL = _with(LEXICON_CTES) + "SELECT line_no, word, score FROM lex"

LEXICON_UNIQUE_SQL = _with(LEXICON_CTES) + "SELECT word, score FROM uniq"

LEXICON_QUALITY_REPORT_SQL = _with(LEXICON_CTES, r"""
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY word) AS n FROM lex)
""") + r"""
SELECT line_no, 'duplicate' AS issue, word, score FROM counted WHERE n > 1
UNION ALL
SELECT line_no, 'unmatchable', word, score FROM lex WHERE NOT regexp_full_match(word, '[a-z0-9_]+')
UNION ALL
SELECT line_no, 'out_of_range', word, score FROM lex WHERE score < -5 OR score > 5
"""

LEXICON_COVERAGE_BY_LANGUAGE_SQL = _with(LEXICON_CTES, r"""
toks AS (SELECT "user".lang AS lang, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token
         FROM statuses),
langs AS (SELECT DISTINCT "user".lang AS lang FROM statuses),
counts AS (SELECT lang, COUNT(*) AS tokens, COUNT(u.word) AS matched
           FROM toks LEFT JOIN uniq u ON u.word = toks.token GROUP BY lang)
""") + """
SELECT l.lang, coalesce(c.tokens, 0)::BIGINT AS tokens, coalesce(c.matched, 0)::BIGINT AS matched,
       CASE WHEN coalesce(c.tokens, 0) = 0 THEN NULL ELSE c.matched::DOUBLE / c.tokens END AS share
FROM langs l LEFT JOIN counts c ON l.lang IS NOT DISTINCT FROM c.lang
"""

UNMATCHED_WORD_FREQUENCY_SQL = _with(LEXICON_CTES, r"""
toks AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token FROM statuses),
counts AS (SELECT token, COUNT(*)::BIGINT AS occurrences FROM toks
           WHERE token NOT IN (SELECT word FROM uniq) GROUP BY token)
""") + """
SELECT token, occurrences, rank FROM (
  SELECT *, (row_number() OVER (ORDER BY occurrences DESC, token))::INTEGER AS rank FROM counts)
WHERE rank <= 100
"""

POSTS_LATEST_SNAPSHOT_SQL = """
SELECT id, (ts AT TIME ZONE 'UTC') AS ts, (received_at AT TIME ZONE 'UTC') AS received_at, text, retweet_count,
       "user".followers_count AS followers_count, "user".id AS user_id, "user".lang AS lang
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
                                   retweet_count DESC) AS rn FROM statuses)
WHERE rn = 1
"""

USER_EMOTION_SUMMARY_SQL = _with(LEXICON_CTES, r"""
latest AS MATERIALIZED (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
                                              retweet_count DESC) AS rn FROM statuses)
  WHERE rn = 1),
l_tok AS (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token FROM latest),
l_sc AS (SELECT id, SUM(u.score) AS sentiment, SUM(abs(u.score)) AS passion
         FROM l_tok JOIN uniq u ON u.word = l_tok.token GROUP BY id)
""") + """
SELECT "user".id AS user_id, COUNT(*)::BIGINT AS posts,
       COUNT(*) FILTER (WHERE is_retweet)::BIGINT AS retweets,
       SUM(coalesce(s.sentiment, 0))::BIGINT AS sentiment,
       SUM(coalesce(s.passion, 0))::BIGINT AS passion,
       SUM(coalesce(s.sentiment, 0))::DOUBLE / COUNT(*) AS mean_sentiment
FROM latest LEFT JOIN l_sc s USING (id) GROUP BY 1
"""

ANNOTATOR_AGREEMENT_SQL = """
WITH l AS (SELECT DISTINCT status_id, annotator, polarity FROM post_labels)
SELECT a.annotator, COUNT(*)::BIGINT AS pairs,
       COUNT(*) FILTER (WHERE a.polarity = b.polarity)::BIGINT AS agree,
       (COUNT(*) FILTER (WHERE a.polarity = b.polarity))::DOUBLE / COUNT(*) AS agreement
FROM l a JOIN l b ON a.status_id = b.status_id AND a.annotator <> b.annotator
GROUP BY a.annotator
"""

LEXICON_LABEL_ACCURACY_SQL = _with(LEXICON_CTES, r"""
lab AS (
  SELECT status_id, polarity AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY labeled_at DESC, annotator) AS rn
    FROM post_labels) WHERE rn = 1),
latest AS MATERIALIZED (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
                                              retweet_count DESC) AS rn FROM statuses)
  WHERE rn = 1 AND id IN (SELECT status_id FROM lab)),
l_tok AS (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token FROM latest),
l_sc AS (SELECT id, SUM(u.score) AS sentiment FROM l_tok JOIN uniq u ON u.word = l_tok.token
         GROUP BY id)
""") + """
SELECT latest."user".lang AS lang, COUNT(*)::BIGINT AS labelled,
       COUNT(*) FILTER (WHERE sign(coalesce(s.sentiment, 0)) = lab.label)::BIGINT AS agree,
       (COUNT(*) FILTER (WHERE sign(coalesce(s.sentiment, 0)) = lab.label))::DOUBLE / COUNT(*)
         AS accuracy
FROM latest JOIN lab ON lab.status_id = latest.id LEFT JOIN l_sc s ON s.id = latest.id
GROUP BY 1
"""

LEXICON_LABEL_EVIDENCE_SQL = _with(LEXICON_CTES, r"""
lab AS (
  SELECT status_id, polarity AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY labeled_at DESC, annotator) AS rn
    FROM post_labels) WHERE rn = 1),
support AS (
  SELECT DISTINCT id, "user".lang AS lang,
         unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM statuses)
""") + """
SELECT lang, word, COUNT(*)::BIGINT AS posts,
       COUNT(*) FILTER (WHERE label = 1)::BIGINT AS positive,
       COUNT(*) FILTER (WHERE label = -1)::BIGINT AS negative,
       AVG(label)::DOUBLE AS mean_label, any_value(uniq.score) AS score
FROM support JOIN lab ON lab.status_id = support.id LEFT JOIN uniq USING (word)
GROUP BY lang, word
"""

# --- JSON ingest ------------------------------------------------------------------------

def _no_repeated_keys(doc: str, *paths: str) -> str:
    """SQL condition: the object at each path (the top level for '$') repeats no key."""
    checks = []
    for path in paths:
        keys = f"json_keys({doc}, '{path}')"
        checks.append(f"(json_type({doc}, '{path}') IS DISTINCT FROM 'OBJECT' "
                      f"OR len({keys}) = len(list_distinct({keys})))")
    return " AND ".join(checks)


def _json_is(doc: str, path: str, kind: str) -> str:
    """SQL condition: the JSON value at ``path`` has type ``kind`` (integers must fit 64 bits)."""
    t = f"json_type({doc}, '{path}')"
    if kind == "INTEGER":
        return (f"({t} IN ('BIGINT', 'UBIGINT') "
                f"AND TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) IS NOT NULL)")
    return f"({t} = '{kind}')"


RAW_REQUIRED = (("$.id_str", "VARCHAR"), ("$.text", "VARCHAR"), ("$.retweeted", "BOOLEAN"),
                ("$.retweet_count", "INTEGER"), ("$.user.followers_count", "INTEGER"),
                ("$.user.lang", "VARCHAR"), ("$.place.country_code", "VARCHAR"),
                ("$.place.place_type", "VARCHAR"), ("$.place.full_name", "VARCHAR"),
                ("$.place.name", "VARCHAR"))

# Every raw line, numbered, with the first reason it fails (null for a valid post).
RAW_CLASSIFIED_CTE = f"""
raw AS MATERIALIZED (SELECT row_number() OVER () AS rid, received_at, json AS j FROM raw_posts),
classified AS (
  SELECT rid, j, CASE
    WHEN NOT json_valid(j) THEN 'malformed'
    WHEN NOT ({_no_repeated_keys("j", "$", "$.user", "$.place", "$.entities")}) THEN 'malformed'
    WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(j, '$.delete') IS NOT NULL OR json_type(j, '$.limit') IS NOT NULL THEN 'notice'
    WHEN {" OR ".join(f"coalesce(json_type(j, '{p}'), 'NULL') = 'NULL'" for p, _ in RAW_REQUIRED)}
      THEN 'missing_field'
    WHEN NOT ({" AND ".join(_json_is("j", p, k) for p, k in RAW_REQUIRED)}) THEN 'wrong_type'
  END AS reason
  FROM raw
)
"""

# Typed posts of the valid raw lines.
RAW_POSTS_CTE = r"""
raw_fields AS (
  SELECT rid, j,
    string_split_regex(regexp_replace(json_extract_string(j, '$.place.full_name'),
                                      '(\s*,\s*)+$', ''), '\s*,\s*') AS parts
  FROM classified WHERE reason IS NULL
),
json_posts AS MATERIALIZED (
  SELECT rid,
    json_extract_string(j, '$.id_str') AS id,
    (try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')
       AT TIME ZONE 'UTC') AS ts,
    json_extract_string(j, '$.text') AS text,
    json_extract_string(j, '$.retweet_count')::BIGINT AS retweet_count,
    json_extract_string(j, '$.user.followers_count')::BIGINT AS follower_count,
    json_extract_string(j, '$.user.lang') AS lang,
    coalesce(list_sort(list_distinct(list_filter(list_transform(
      list_filter(json_extract(j, '$.entities.hashtags[*].text'),
                  lambda x: json_type(x) = 'VARCHAR'),
      lambda x: json_extract_string(x, '$')), lambda t: t <> ''))), []::VARCHAR[]) AS hashtags,
    json_extract(j, '$.retweeted')::BOOLEAN AS retweet,
    json_extract_string(j, '$.place.country_code') AS country_code,
    CASE WHEN ok THEN parts[2] ELSE '' END AS state_code,
    CASE WHEN ok THEN parts[1] ELSE '' END AS city
  FROM (SELECT *, len(parts) = 2 AND parts[1] = json_extract_string(j, '$.place.name')
                  AND json_extract_string(j, '$.place.place_type') = 'city' AS ok
        FROM raw_fields)
)
"""

POSTS_FROM_JSON_SQL = (_with(RAW_CLASSIFIED_CTE, RAW_POSTS_CTE)
                       + f"SELECT {POST_COLUMNS_SQL} FROM json_posts")

STREAM_POST_WITHDRAWALS_SQL = _with(RAW_CLASSIFIED_CTE, RAW_POSTS_CTE, r"""
withdrawn AS (
  SELECT json_extract_string(j, '$.delete.status.id_str') AS id FROM classified
  WHERE reason = 'notice' AND json_type(j, '$.delete.status.id_str') = 'VARCHAR')
""") + f"SELECT {POST_COLUMNS_SQL} FROM json_posts WHERE id NOT IN (SELECT id FROM withdrawn)"

RAW_POST_REJECTS_SQL = (_with(RAW_CLASSIFIED_CTE)
                        + "SELECT reason, COUNT(*)::BIGINT AS lines FROM classified "
                          "WHERE reason IS NOT NULL GROUP BY reason")

POST_ARCHIVE_SENTIMENT_SQL = _with(LEXICON_CTES, RAW_CLASSIFIED_CTE, RAW_POSTS_CTE, r"""
kept AS (SELECT * FROM json_posts WHERE retweet IS DISTINCT FROM true
                                    AND lang IS DISTINCT FROM 'en'),
k_tok AS (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token FROM kept),
per_id AS (SELECT id, SUM(m.score)::BIGINT AS sentiment FROM k_tok JOIN mword m
           ON m.word = k_tok.token GROUP BY id)
""") + f"SELECT {POST_COLUMNS_SQL}, per_id.sentiment FROM kept JOIN per_id USING (id)"

KEYED_REQUIRED = (("$.id", "VARCHAR"), ("$.text", "VARCHAR"), ("$.retweet_count", "INTEGER"),
                  ("$.followerCount", "INTEGER"), ("$.lang", "VARCHAR"),
                  ("$.retweet", "BOOLEAN"), ("$.countryCode", "VARCHAR"),
                  ("$.stateCode", "VARCHAR"), ("$.city", "VARCHAR"))

POSTS_FROM_KEYED_JSON_SQL = f"""
WITH v AS (SELECT value AS j FROM keyed_posts),
fit AS (
  SELECT j FROM v
  WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND {_no_repeated_keys("j", "$")}
    AND {" AND ".join(_json_is("j", p, k) for p, k in KEYED_REQUIRED)}
    AND json_type(j, '$.hashtags') = 'ARRAY'
    AND len(list_filter(json_extract(j, '$.hashtags[*]'),
                        lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0
)
SELECT json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.text') AS text,
  json_extract_string(j, '$.retweet_count')::BIGINT AS retweet_count,
  json_extract_string(j, '$.followerCount')::BIGINT AS follower_count,
  json_extract_string(j, '$.lang') AS lang,
  coalesce(list_sort(list_distinct(list_transform(
    list_filter(json_extract(j, '$.hashtags[*]'), lambda x: json_type(x) = 'VARCHAR'),
    lambda x: json_extract_string(x, '$')))), []::VARCHAR[]) AS hashtags,
  json_extract(j, '$.retweet')::BOOLEAN AS retweet,
  json_extract_string(j, '$.countryCode') AS country_code,
  json_extract_string(j, '$.stateCode') AS state_code,
  json_extract_string(j, '$.city') AS city
FROM fit
"""


# --- articles -------------------------------------------------------------------------

def _doc_text(path: str) -> str:
    return (f"CASE WHEN json_type(d, '{path}') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL "
            f"ELSE json_extract_string(d, '{path}') END")


ARTICLES_CTE = f"""
replies AS (
  SELECT request_id, requested_at, json AS j FROM search_responses
  WHERE json_valid(json) AND json_type(json) = 'OBJECT'
),
docs AS (
  SELECT request_id, requested_at,
    CASE WHEN json_type(j, '$.docs') IS NOT NULL THEN json_extract(j, '$.docs')
         ELSE json_extract(j, '$.response.docs') END AS docs
  FROM replies
),
elements AS (
  SELECT request_id, requested_at,
    unnest(generate_series(0, json_array_length(docs)::BIGINT - 1))::INTEGER AS pos,
    unnest(json_extract(docs, '$[*]')) AS d
  FROM docs WHERE json_type(docs) = 'ARRAY'
),
articles AS MATERIALIZED (
  SELECT request_id, (requested_at AT TIME ZONE 'UTC') AS requested_at, pos,
    {_doc_text("$._id")} AS article_id,
    CAST(try_strptime({_doc_text("$.pub_date")}, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
         AS DATE) AS pub_date,
    {_doc_text("$.headline.main")} AS headline,
    {_doc_text("$.abstract")} AS abstract,
    {_doc_text("$.lead_paragraph")} AS lead_paragraph,
    {_doc_text("$.news_desk")} AS news_desk,
    {_doc_text("$.byline.original")} AS byline
  FROM elements
),
latest AS MATERIALIZED (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id
                  ORDER BY requested_at DESC, request_id DESC, pos) AS rn
                 FROM articles WHERE article_id IS NOT NULL)
  WHERE rn = 1
)
"""

ARTICLE_FIELDS_SQL = "article_id, pub_date, headline, abstract, lead_paragraph, news_desk, byline"

ARTICLES_FROM_JSON_SQL = (_with(ARTICLES_CTE) + "SELECT request_id, requested_at, pos, "
                          f"{ARTICLE_FIELDS_SQL} FROM articles")

STREAM_ARTICLE_UPSERT_SQL = _with(ARTICLES_CTE) + f"SELECT {ARTICLE_FIELDS_SQL} FROM latest"

ARTICLE_SEARCH_SQL = _with(ARTICLES_CTE, r"""
queries AS (
  SELECT q, list_distinct(regexp_extract_all(lower(q), '[a-z0-9_]+')) AS q_tokens
  FROM (SELECT DISTINCT q FROM search_responses)
),
texts AS (
  SELECT *, regexp_extract_all(lower(concat_ws(' ', headline, abstract, lead_paragraph)),
                               '[a-z0-9_]+') AS doc_tokens
  FROM latest WHERE pub_date BETWEEN DATE '2024-03-06' AND DATE '2024-03-07'
)
""") + f"""
SELECT q, {ARTICLE_FIELDS_SQL}
FROM queries, texts
WHERE len(q_tokens) > 0 AND list_has_all(doc_tokens, q_tokens)
"""

ARTICLE_SENTIMENT_BY_DESK_SQL = _with(LEXICON_CTES, ARTICLES_CTE, r"""
a_tok AS (SELECT article_id, unnest(regexp_extract_all(lower(lead_paragraph), '[a-z0-9_]+'))
                 AS token FROM latest),
a_sc AS (SELECT article_id, SUM(m.score) AS sentiment FROM a_tok JOIN mword m
         ON m.word = a_tok.token GROUP BY article_id)
""") + """
SELECT news_desk, COUNT(*)::BIGINT AS articles, COUNT(a_sc.article_id)::BIGINT AS scored,
       coalesce(SUM(a_sc.sentiment), 0)::BIGINT AS sentiment
FROM latest LEFT JOIN a_sc USING (article_id) GROUP BY news_desk
"""

COMPANY_ARTICLE_SENTIMENT_SQL = _with(LEXICON_CTES, ARTICLES_CTE, r"""
texts AS (
  SELECT article_id, lead_paragraph,
         regexp_extract_all(lower(concat_ws(' ', headline, abstract, lead_paragraph)),
                            '[a-z0-9_]+') AS doc_tokens FROM latest),
names AS (SELECT symbol, regexp_extract_all(lower(company_name), '[a-z0-9_]+') AS name_tokens
          FROM watchlist),
about AS (SELECT symbol, article_id FROM names JOIN texts
          ON len(name_tokens) > 0 AND list_has_all(doc_tokens, name_tokens)),
a_tok AS (SELECT article_id, unnest(regexp_extract_all(lower(lead_paragraph), '[a-z0-9_]+'))
                 AS token FROM latest),
a_sc AS (SELECT article_id, SUM(m.score) AS sentiment FROM a_tok JOIN mword m
         ON m.word = a_tok.token GROUP BY article_id)
""") + """
SELECT symbol, COUNT(about.article_id)::BIGINT AS articles, COUNT(a_sc.article_id)::BIGINT AS scored,
       coalesce(SUM(a_sc.sentiment), 0)::BIGINT AS sentiment
FROM watchlist LEFT JOIN about USING (symbol) LEFT JOIN a_sc USING (article_id) GROUP BY symbol
"""


# --- stream jobs over the whole status table ---------------------------------------------

STREAM_POSTS_CTE = r"""
stream_posts AS MATERIALIZED (
  SELECT * FROM posts WHERE retweet = false AND text IS NOT NULL AND lang IS NOT NULL
)
"""

POST_STREAM_INGEST_SQL = (_with(POSTS_CTE, STREAM_POSTS_CTE)
                          + f"SELECT {POST_COLUMNS_SQL} FROM stream_posts")

POST_STREAM_KEYED_ROUNDTRIP_SQL = (
    _with(POSTS_CTE, STREAM_POSTS_CTE)
    + f"SELECT {POST_COLUMNS_SQL.replace('ts, ', '')} FROM stream_posts")

STREAM_MATCHES_CTE = r"""
s_kept AS (SELECT * FROM stream_posts WHERE lang <> 'en'),
s_tok AS (SELECT rid, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token
          FROM s_kept),
s_row AS (SELECT rid, SUM(m.score)::BIGINT AS s FROM s_tok JOIN mword m ON m.word = s_tok.token
          GROUP BY rid)
"""

POST_STREAM_RUNNING_TOTAL_SQL = (_with(LEXICON_CTES, POSTS_CTE, STREAM_POSTS_CTE,
                                       STREAM_MATCHES_CTE)
                                 + "SELECT coalesce(SUM(s), 0)::BIGINT AS total_sentiment "
                                   "FROM s_row")

POST_STREAM_INTERVAL_SENTIMENT_SQL = _with(LEXICON_CTES, POSTS_CTE, STREAM_POSTS_CTE,
                                           STREAM_MATCHES_CTE) + """
SELECT make_timestamp(epoch_us(ts) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end,
       COUNT(*)::BIGINT AS scored_posts, SUM(s)::BIGINT AS sentiment
FROM s_kept JOIN s_row USING (rid) GROUP BY 1, 2
"""

# With the whole table as one micro-batch, every row of an id pools with all its rows.
POST_STREAM_SENTIMENT_SQL = _with(LEXICON_CTES, POSTS_CTE, STREAM_POSTS_CTE,
                                  STREAM_MATCHES_CTE) + f"""
SELECT {POST_COLUMNS_SQL}, per_id.sentiment
FROM s_kept JOIN (SELECT k.id, SUM(r.s)::BIGINT AS sentiment FROM s_kept k JOIN s_row r
                  USING (rid) GROUP BY k.id) per_id USING (id)
"""

STREAM_POST_DEDUP_SQL = """
SELECT id, (ts AT TIME ZONE 'UTC') AS ts, (received_at AT TIME ZONE 'UTC') AS received_at,
       text, retweet_count
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM statuses)
WHERE rn = 1
"""

STREAM_HASHTAG_WINDOW_COUNTS_SQL = _with(TAG_USES_CTE) + """
SELECT make_timestamp(start) AS window_start, make_timestamp(start + 3600000000) AS window_end,
       tag AS hashtag, COUNT(*)::BIGINT AS posts
FROM (SELECT tag, epoch_us(ts) // 900000000 * 900000000 - k * 900000000 AS start
      FROM uses, (SELECT unnest([0, 1, 2, 3]::BIGINT[]) AS k))
GROUP BY 1, 2, 3
"""

STREAM_COUNTRY_EMOTION_SQL = (_with(LEXICON_CTES, POSTS_CTE, POST_SCORES_CTE)
                              + "SELECT country_code, SUM(sentiment)::BIGINT AS sentiment, "
                                "SUM(passion)::BIGINT AS passion, COUNT(*)::BIGINT AS count "
                                "FROM post_scores WHERE retweet = false AND text IS NOT NULL "
                                "AND lang IS NOT NULL GROUP BY country_code")


AUTHOR_BURST_REPORT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
                                              retweet_count DESC) AS rn FROM statuses)
  WHERE rn = 1),
hourly AS (SELECT "user".id AS user_id, date_trunc('hour', (ts AT TIME ZONE 'UTC')) AS hour_start,
                  COUNT(*)::BIGINT AS posts FROM latest GROUP BY 1, 2),
usual AS (SELECT user_id, quantile_disc(posts, 0.5)::BIGINT AS median_hourly,
                 COUNT(*)::BIGINT AS active_hours FROM hourly GROUP BY user_id)
SELECT user_id, hour_start, posts, median_hourly, active_hours,
       posts::DOUBLE / median_hourly AS ratio
FROM hourly JOIN usual USING (user_id)
WHERE posts >= 5 AND posts > 3 * median_hourly
"""

# The value of rank ceil(q * n) in the sorted group.
APPROX_SENTIMENT_QUANTILES_SQL = _with(LEXICON_CTES, STATUS_SCORES_CTE) + """
SELECT "user".lang AS lang,
  list_sort(list(sentiment))[CAST(ceil(0.5 * COUNT(*)) AS INTEGER)]::BIGINT AS p50,
  list_sort(list(sentiment))[CAST(ceil(0.9 * COUNT(*)) AS INTEGER)]::BIGINT AS p90,
  list_sort(list(sentiment))[CAST(ceil(0.99 * COUNT(*)) AS INTEGER)]::BIGINT AS p99
FROM scored GROUP BY 1
"""

REFERENCE_SQL = {
    "posts_from_status": POSTS_FROM_STATUS_SQL,
    "posts_originals": POSTS_ORIGINALS_SQL,
    "posts_by_language": POSTS_BY_LANGUAGE_SQL,
    "posts_with_location": POSTS_WITH_LOCATION_SQL,
    "posts_with_country": POSTS_WITH_COUNTRY_SQL,
    "posts_hashtags": POSTS_HASHTAGS_SQL,
    "posts_city_state": POSTS_CITY_STATE_SQL,
    "text_tokens": TEXT_TOKENS_SQL,
    "text_sentiment": TEXT_SENTIMENT_SQL,
    "text_passion": TEXT_PASSION_SQL,
    "text_emotion": TEXT_EMOTION_SQL,
    "post_sentiment_matched": POST_SENTIMENT_MATCHED_SQL,
    "post_sentiment_all": POST_SENTIMENT_ALL_SQL,
    "token_scores": TOKEN_SCORES_SQL,
    "emotion_rollup": EMOTION_ROLLUP_SQL,
    "emotion_means": EMOTION_MEANS_SQL,
    "sentiment_by_country": SENTIMENT_BY_COUNTRY_SQL,
    "sentiment_by_city_state": SENTIMENT_BY_CITY_STATE_SQL,
    "sentiment_by_hashtag": SENTIMENT_BY_HASHTAG_SQL,
    "sentiment_by_hour": SENTIMENT_BY_HOUR_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "top_hashtags_daily": TOP_HASHTAGS_DAILY_SQL,
    "hashtag_cooccurrence": HASHTAG_COOCCURRENCE_SQL,
    "approx_top_hashtags": APPROX_TOP_HASHTAGS_SQL,
    "approx_distinct_users_by_country": APPROX_DISTINCT_USERS_BY_COUNTRY_SQL,
    "company_post_sentiment": COMPANY_POST_SENTIMENT_SQL,
    "lexicon_load": LEXICON_LOAD_SQL,
    "lexicon_unique": LEXICON_UNIQUE_SQL,
    "lexicon_quality_report": LEXICON_QUALITY_REPORT_SQL,
    "lexicon_coverage_by_language": LEXICON_COVERAGE_BY_LANGUAGE_SQL,
    "unmatched_word_frequency": UNMATCHED_WORD_FREQUENCY_SQL,
    "posts_latest_snapshot": POSTS_LATEST_SNAPSHOT_SQL,
    "user_emotion_summary": USER_EMOTION_SUMMARY_SQL,
    "annotator_agreement": ANNOTATOR_AGREEMENT_SQL,
    "lexicon_label_accuracy": LEXICON_LABEL_ACCURACY_SQL,
    "lexicon_label_evidence": LEXICON_LABEL_EVIDENCE_SQL,
    "posts_from_json": POSTS_FROM_JSON_SQL,
    "raw_post_rejects": RAW_POST_REJECTS_SQL,
    "stream_raw_posts_ingest": POSTS_FROM_JSON_SQL,
    "stream_post_withdrawals": STREAM_POST_WITHDRAWALS_SQL,
    "post_archive_sentiment": POST_ARCHIVE_SENTIMENT_SQL,
    "posts_from_keyed_json": POSTS_FROM_KEYED_JSON_SQL,
    "articles_from_json": ARTICLES_FROM_JSON_SQL,
    "stream_article_upsert": STREAM_ARTICLE_UPSERT_SQL,
    "article_search": ARTICLE_SEARCH_SQL,
    "article_sentiment_by_desk": ARTICLE_SENTIMENT_BY_DESK_SQL,
    "company_article_sentiment": COMPANY_ARTICLE_SENTIMENT_SQL,
    "post_stream_ingest": POST_STREAM_INGEST_SQL,
    "post_stream_keyed_roundtrip": POST_STREAM_KEYED_ROUNDTRIP_SQL,
    "post_stream_running_total": POST_STREAM_RUNNING_TOTAL_SQL,
    "post_stream_interval_sentiment": POST_STREAM_INTERVAL_SENTIMENT_SQL,
    "post_stream_sentiment": POST_STREAM_SENTIMENT_SQL,
    "stream_post_dedup": STREAM_POST_DEDUP_SQL,
    "stream_hashtag_window_counts": STREAM_HASHTAG_WINDOW_COUNTS_SQL,
    "stream_country_emotion": STREAM_COUNTRY_EMOTION_SQL,
    "author_burst_report": AUTHOR_BURST_REPORT_SQL,
    "approx_sentiment_quantiles": APPROX_SENTIMENT_QUANTILES_SQL,
}

# Queries whose reference is only approximately equal (an estimate within a stated bound).
APPROXIMATE = {"approx_distinct_users_by_country": 0.05}


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
