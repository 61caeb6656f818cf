"""DuckDB statements that state what the jobs return, over the input tables as views.

Each statement is a second formulation of a job, in DuckDB's dialect, used to check the
Spark plans: the views are the input tables under their own names (``bronze_posts``,
``bronze_votes``, ...).  Jobs whose rows carry the run time as ``load_date`` have
statements for every other column, named ``..._WITHOUT_LOAD_DATE``; those are not
listed in ``STATEMENTS``, since no outside statement can know the run time.
"""

from __future__ import annotations

from strata import rules


def _utc(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')"


def _in(values) -> str:
    return ", ".join(str(v) for v in values)


# UTF-8 repair without a decoder: the bytes as hex are cut into tokens, each a valid
# sequence, a maximal prefix of one, or a single byte; every token that is not a valid
# sequence becomes U+FFFD (EF BF BD).
_VALID_UTF8_HEX = (
    "[0-7][0-9A-F]"
    "|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_PARTIAL_UTF8_HEX = (
    "E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F]([89AB][0-9A-F])?|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?|F48[0-9A-F]([89AB][0-9A-F])?"
    "|C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|F[0-4]"
)


def _decoded(col: str) -> str:
    tokens = f"regexp_extract_all(hex({col}), '({_VALID_UTF8_HEX}|{_PARTIAL_UTF8_HEX}|..)')"
    repaired = (
        f"decode(unhex(array_to_string(list_transform({tokens}, "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_VALID_UTF8_HEX}') THEN t ELSE 'EFBFBD' END), '')))"
    )
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN try(decode({col})) IS NOT NULL THEN decode({col}) ELSE {repaired} END"


_VOTE_COLUMNS = "id, post_id, vote_type_id, creation_date, user_id, bounty_amount, source_year"
_POST_RAW = [f.name for f in rules.BRONZE_POSTS_SCHEMA.fields if f.name != "source_year"]

_BOUNTY_MEDIAN = f"""
bounty_values AS (
    SELECT source_year, bounty_amount,
           count(*) OVER (PARTITION BY source_year ORDER BY bounty_amount
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
           count(*) OVER (PARTITION BY source_year) AS n
    FROM bronze_votes
    WHERE vote_type_id IN ({_in(rules.BOUNTY_TYPES)}) AND bounty_amount IS NOT NULL
),
bounty_median AS (
    SELECT source_year, max(n) AS bounties, min(bounty_amount) AS median
    FROM bounty_values WHERE 2 * at_or_below >= n GROUP BY source_year
)"""

_LATEST_VOTE = f"""
latest_vote AS (
    SELECT {_VOTE_COLUMNS} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_year, id
            ORDER BY creation_date DESC NULLS LAST, vote_type_id DESC NULLS LAST, post_id DESC NULLS LAST,
                     user_id DESC NULLS LAST, bounty_amount DESC NULLS LAST) AS rn
        FROM bronze_votes WHERE id IS NOT NULL AND creation_date IS NOT NULL)
    WHERE rn = 1
)"""

_CLEAN_VOTES = f"""{_BOUNTY_MEDIAN},{_LATEST_VOTE},
clean_votes AS (
    SELECT CAST(l.source_year AS INTEGER) AS source_year, l.id,
           coalesce(l.post_id, -1) AS post_id_clean,
           CAST(coalesce(l.vote_type_id, -1) AS INTEGER) AS vote_type_id_clean,
           l.creation_date AS creation_ts,
           strftime({_utc('l.creation_date')}, '%Y-%m-%d') AS creation_date_str,
           CAST(year({_utc('l.creation_date')}) AS INTEGER) AS creation_year,
           CASE WHEN l.vote_type_id IN ({_in(rules.USER_KEEPING_TYPES)}) THEN coalesce(l.user_id, -1) ELSE -1 END AS user_id_clean,
           CASE WHEN l.vote_type_id IN ({_in(rules.BOUNTY_TYPES)}) THEN coalesce(l.bounty_amount, m.median, 0) END AS bounty_amount_clean
    FROM latest_vote l LEFT JOIN bounty_median m ON l.source_year = m.source_year
)"""

_SILVER_VOTES = f"""{_CLEAN_VOTES},
silver_votes AS (
    SELECT id, post_id_clean, vote_type_id_clean, creation_ts, creation_date_str, creation_year,
           user_id_clean, bounty_amount_clean, 1 AS rank
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY creation_ts DESC, source_year DESC, vote_type_id_clean DESC, post_id_clean DESC,
                     user_id_clean DESC, bounty_amount_clean DESC NULLS LAST) AS rn
        FROM clean_votes WHERE month({_utc('creation_ts')}) BETWEEN {rules.FIRST_MONTH} AND {rules.LAST_MONTH})
    WHERE rn = 1
),
valid_votes AS (
    SELECT post_id_clean AS post_id, vote_type_id_clean AS vote_type, creation_ts,
           CAST(year({_utc('creation_ts')}) AS INTEGER) AS year, CAST(month({_utc('creation_ts')}) AS INTEGER) AS month
    FROM silver_votes WHERE post_id_clean <> -1 AND vote_type_id_clean <> -1
),
vote_summary AS (
    SELECT post_id, year, month,
           count(*) FILTER (WHERE vote_type IN ({_in(rules.UPVOTE_TYPES)})) AS upvotes,
           count(*) FILTER (WHERE vote_type IN ({_in(rules.DOWNVOTE_TYPES)})) AS downvotes,
           count(*) AS total_votes
    FROM valid_votes GROUP BY post_id, year, month
)"""


def _conformed(source: str) -> str:
    parts = []
    for src, dst, kind in rules.POST_CONFORM_RULES:
        if kind == "int":
            parts.append(f"TRY_CAST({src} AS INTEGER) AS {dst}")
        elif kind == "text":
            parts.append(f"CAST({src} AS VARCHAR) AS {dst}")
        elif kind == "utf8":
            parts.append(f"{_decoded(src)} AS {dst}")
        else:
            parts.append(f"{src} AS {dst}")
    return f"SELECT CAST(source_year AS INTEGER) AS source_year, {', '.join(parts)} FROM {source}"


_POST_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in _POST_RAW)

_LATEST_POST = f"""
latest_post AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_year, id
            ORDER BY coalesce(last_activity_date, creation_date) DESC NULLS LAST, {_POST_TIE}) AS rn
        FROM bronze_posts WHERE id IS NOT NULL)
    WHERE rn = 1
)"""

_CLEAN_POSTS = f"""{_LATEST_POST},
clean_posts AS (
    SELECT *, strftime({_utc('CreationDate')}, '%Y-%m-%d') AS creation_date_str,
           CAST(year({_utc('CreationDate')}) AS INTEGER) AS year
    FROM ({_conformed(f"latest_post WHERE id NOT IN ({_in(rules.ARTIFICIAL_POST_IDS)})")})
)"""

_SILVER_POSTS = f"""{_CLEAN_POSTS},
silver_posts AS (
    SELECT * EXCLUDE (rn, source_year), 1 AS rank FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC NULLS LAST, source_year DESC) AS rn
        FROM clean_posts WHERE month({_utc('CreationDate')}) BETWEEN {rules.FIRST_MONTH} AND {rules.LAST_MONTH})
    WHERE rn = 1
)"""


def _label(col: str) -> str:
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in rules.POST_TYPE_LABELS.items())
    return f"CASE {col} {arms} ELSE '{rules.OTHER_LABEL}' END"


def _share(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN CAST((2000 * {part} + {total}) // (2 * {total}) AS DOUBLE) / 1000 ELSE 0.0 END"


def _gold_cte(year: int | None, name: str = "gold") -> str:
    cond = "" if year is None else f"WHERE s.year = {year}"
    return f"""
{name} AS (
    SELECT p.Id AS post_id, {_label('p.PostTypeId')} AS post_type, s.year, s.month,
           p.ViewCount, p.AnswerCount, p.CommentCount, p.FavoriteCount,
           s.upvotes, s.downvotes, s.total_votes,
           p.Score + s.upvotes - s.downvotes AS score,
           {_share('s.upvotes', 's.total_votes')} AS upvote_pct,
           {_share('s.downvotes', 's.total_votes')} AS downvote_pct
    FROM silver_posts p JOIN vote_summary s ON p.Id = s.post_id {cond}
)"""


_BOTH = f"WITH {_SILVER_VOTES},{_SILVER_POSTS}"
_GOLD_COLUMNS = ", ".join(c for c in rules.GOLD_COLUMNS if c != "load_date")

BOUNTY_MEDIAN_EXACT = f"""
WITH {_BOUNTY_MEDIAN},
slices AS (SELECT DISTINCT CAST(source_year AS INTEGER) AS source_year FROM bronze_votes)
SELECT s.source_year, coalesce(m.bounties, 0) AS bounties, coalesce(m.median, 0) AS median
FROM slices s LEFT JOIN bounty_median m ON s.source_year = m.source_year
"""

LATEST_VOTE = f"WITH {_LATEST_VOTE} SELECT * FROM latest_vote"

LATEST_POST = f"""WITH {_LATEST_POST}
SELECT CAST(source_year AS INTEGER) AS source_year, id, creation_date, last_activity_date, score FROM latest_post"""

CONFORM_POSTS = _conformed("bronze_posts")

CLEAN_VOTES_WITHOUT_LOAD_DATE = f"WITH {_CLEAN_VOTES} SELECT * FROM clean_votes"
CLEAN_POSTS_WITHOUT_LOAD_DATE = f"WITH {_CLEAN_POSTS} SELECT * FROM clean_posts"
SILVER_VOTES_WITHOUT_LOAD_DATE = f"WITH {_SILVER_VOTES} SELECT * FROM silver_votes"
SILVER_POSTS_WITHOUT_LOAD_DATE = f"WITH {_SILVER_POSTS} SELECT * FROM silver_posts"
VOTE_STATS_PER_POST_WITHOUT_LOAD_DATE = f"{_BOTH},{_gold_cte(rules.REPORT_YEAR)} SELECT * FROM gold"
VOTE_STATS_ALL_YEARS_WITHOUT_LOAD_DATE = f"{_BOTH},{_gold_cte(None)} SELECT * FROM gold"
GOLD_PREVIEW_WITHOUT_LOAD_DATE = f"{VOTE_STATS_PER_POST_WITHOUT_LOAD_DATE} ORDER BY post_id, year, month LIMIT 20"

VOTE_SUMMARY = f"WITH {_SILVER_VOTES} SELECT * FROM vote_summary"

MONTHLY_VOTE_TOTALS = f"""WITH {_SILVER_VOTES}
SELECT year, month,
       count(*) FILTER (WHERE vote_type IN ({_in(rules.UPVOTE_TYPES)})) AS upvotes,
       count(*) FILTER (WHERE vote_type IN ({_in(rules.DOWNVOTE_TYPES)})) AS downvotes,
       count(*) AS total_votes, count(DISTINCT post_id) AS posts
FROM valid_votes GROUP BY year, month"""

BOUNTY_SUMMARY = f"""WITH {_SILVER_VOTES}
SELECT CAST(year({_utc('creation_ts')}) AS INTEGER) AS year, CAST(month({_utc('creation_ts')}) AS INTEGER) AS month,
       vote_type_id_clean AS vote_type_id, count(*) AS votes,
       CAST(sum(bounty_amount_clean) AS BIGINT) AS total_bounty, max(bounty_amount_clean) AS max_bounty
FROM silver_votes WHERE vote_type_id_clean IN ({_in(rules.BOUNTY_TYPES)})
GROUP BY ALL"""

FAVORITE_VOTERS = f"""WITH {_SILVER_VOTES}
SELECT user_id_clean AS user_id, count(*) AS favorites,
       count(DISTINCT post_id_clean) FILTER (WHERE post_id_clean <> -1) AS posts
FROM silver_votes WHERE vote_type_id_clean = {rules.FAVORITE_TYPE} AND user_id_clean <> -1
GROUP BY user_id_clean"""

TOP_VOTED_POSTS = f"""WITH {_SILVER_VOTES},
per_post AS (SELECT post_id, count(*) AS votes FROM valid_votes GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY votes DESC, post_id) AS INTEGER) AS rank, post_id, votes,
       votes / (SELECT count(*) FROM valid_votes) AS share
FROM per_post ORDER BY votes DESC, post_id LIMIT 20"""


_ANSWERS = f"""answers AS (
    SELECT ParentId_clean AS parent, count(*) AS answers FROM silver_posts
    WHERE PostTypeId = {rules.ANSWER_TYPE} AND ParentId_clean IS NOT NULL GROUP BY ParentId_clean
)"""

QUESTION_ANSWER_STATS = f"""{_BOTH},{_ANSWERS}
SELECT q.Id, coalesce(a.answers, 0) AS answers, q.AcceptedAnswerId_clean IS NOT NULL AS has_accepted
FROM silver_posts q LEFT JOIN answers a ON a.parent = CAST(q.Id AS VARCHAR)
WHERE q.PostTypeId = {rules.QUESTION_TYPE}"""

UNANSWERED_QUESTIONS = f"""{_BOTH},{_ANSWERS}
SELECT q.Id, q.CreationDate, q.Title, q.AnswerCount
FROM silver_posts q WHERE q.PostTypeId = {rules.QUESTION_TYPE}
  AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.parent = CAST(q.Id AS VARCHAR))"""

ACCEPTED_ANSWER_CHECK = f"""{_BOTH}
SELECT q.Id, q.AcceptedAnswerId_clean,
       CASE WHEN a.Id IS NULL THEN 'missing'
            WHEN a.PostTypeId = {rules.ANSWER_TYPE} AND a.ParentId_clean = CAST(q.Id AS VARCHAR) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM silver_posts q LEFT JOIN silver_posts a ON CAST(a.Id AS VARCHAR) = q.AcceptedAnswerId_clean
WHERE q.AcceptedAnswerId_clean IS NOT NULL"""

TAG_POST_COUNTS = f"""{_BOTH},
split AS (SELECT year, Id, string_split(Tags, '<') AS parts FROM silver_posts WHERE Tags IS NOT NULL),
suffixes AS (SELECT year, Id, unnest(list_transform(range(2, len(parts) + 1), lambda i: array_to_string(parts[i:], '<'))) AS s FROM split),
tags AS (SELECT year, Id, CASE WHEN strpos(s, '>') > 0 THEN substr(s, 1, strpos(s, '>') - 1) END AS tag FROM suffixes)
SELECT year, tag, count(DISTINCT Id) AS posts FROM tags WHERE tag IS NOT NULL AND tag <> '' GROUP BY year, tag"""

TAG_VOTE_STATS = f"""{_BOTH},
split AS (SELECT Id, string_split(Tags, '<') AS parts FROM silver_posts WHERE Tags IS NOT NULL AND PostTypeId = 1),
suffixes AS (SELECT Id, unnest(list_transform(range(2, len(parts) + 1), lambda i: array_to_string(parts[i:], '<'))) AS s FROM split),
tags AS (SELECT DISTINCT Id, substr(s, 1, strpos(s, '>') - 1) AS tag FROM suffixes WHERE strpos(s, '>') > 1),
carried AS (
    SELECT Id AS post_id, tag, 1 AS question FROM tags
    UNION ALL
    SELECT a.Id, t.tag, 0 FROM silver_posts a JOIN tags t ON a.ParentId_clean = CAST(t.Id AS VARCHAR) WHERE a.PostTypeId = 2
)
SELECT c.tag, s.year, s.month, count(DISTINCT CASE WHEN question = 1 THEN post_id END) AS questions,
       count(DISTINCT CASE WHEN question = 0 THEN post_id END) AS answers,
       CAST(sum(s.upvotes) AS BIGINT) AS upvotes, CAST(sum(s.downvotes) AS BIGINT) AS downvotes,
       CAST(sum(s.total_votes) AS BIGINT) AS total_votes
FROM carried c JOIN vote_summary s USING (post_id) GROUP BY c.tag, s.year, s.month"""

AUTHOR_PROFILES = f"""{_BOTH},
marked AS (
    SELECT *, PostTypeId = 2 AND CAST(Id AS VARCHAR) IN (
        SELECT AcceptedAnswerId_clean FROM silver_posts WHERE PostTypeId = 1 AND AcceptedAnswerId_clean IS NOT NULL) AS accepted
    FROM silver_posts WHERE OwnerUserId_clean IS NOT NULL
),
votes_on AS (
    SELECT m.OwnerUserId_clean, sum(s.upvotes) AS up, sum(s.downvotes) AS down, sum(s.total_votes) AS total
    FROM marked m JOIN vote_summary s ON s.post_id = m.Id GROUP BY m.OwnerUserId_clean
)
SELECT OwnerUserId_clean, count(*) AS posts, count(*) FILTER (WHERE PostTypeId = 1) AS questions,
       count(*) FILTER (WHERE PostTypeId = 2) AS answers, count(*) FILTER (WHERE accepted) AS accepted_answers,
       CAST(coalesce(any_value(up), 0) AS BIGINT) AS upvotes, CAST(coalesce(any_value(down), 0) AS BIGINT) AS downvotes,
       CAST(coalesce(any_value(total), 0) AS BIGINT) AS total_votes
FROM marked LEFT JOIN votes_on USING (OwnerUserId_clean) GROUP BY OwnerUserId_clean"""

_YEAR_ROUND_POSTS = _SILVER_POSTS.replace(f"BETWEEN {rules.FIRST_MONTH} AND {rules.LAST_MONTH}", "BETWEEN 1 AND 12")

ANSWER_WAIT_TIMES = f"""WITH {_YEAR_ROUND_POSTS},
waits AS (
    SELECT q.Id, any_value(q.CreationDate) AS asked,
           (epoch_us(min(a.CreationDate)) - epoch_us(any_value(q.CreationDate))) // 1000000 AS wait
    FROM silver_posts q LEFT JOIN silver_posts a
      ON a.PostTypeId = 2 AND a.ParentId_clean = CAST(q.Id AS VARCHAR) AND a.CreationDate >= q.CreationDate
    WHERE q.PostTypeId = 1 GROUP BY q.Id
)
SELECT CAST(year({_utc('asked')}) AS INTEGER) AS year, CAST(month({_utc('asked')}) AS INTEGER) AS month,
       count(*) AS questions, count(wait) AS answered, quantile_disc(wait, 0.5) AS median_wait_seconds
FROM waits GROUP BY ALL"""

POSTS_BY_TYPE = f"""{_BOTH}
SELECT {_label('PostTypeId')} AS post_type, count(*) AS posts FROM silver_posts GROUP BY ALL"""

ORPHAN_VOTES = f"""{_BOTH}
SELECT post_id, count(*) AS votes, min(creation_ts) AS first_vote, max(creation_ts) AS last_vote
FROM valid_votes v WHERE NOT EXISTS (SELECT 1 FROM silver_posts p WHERE p.Id = v.post_id)
GROUP BY post_id"""

POSTS_WITHOUT_VOTES = f"""{_BOTH}
SELECT Id, PostTypeId, CreationDate FROM silver_posts p
WHERE NOT EXISTS (SELECT 1 FROM valid_votes v WHERE v.post_id = p.Id)"""

TOP_POSTS_BY_MONTH = f"""{_BOTH},{_gold_cte(None)}
SELECT year, month, CAST(rank AS INTEGER) AS rank, post_id, net_votes FROM (
    SELECT year, month, post_id, upvotes - downvotes AS net_votes,
           row_number() OVER (PARTITION BY year, month ORDER BY upvotes - downvotes DESC, post_id) AS rank
    FROM gold)
WHERE rank <= 10"""

POST_SCORE_HISTORY = f"""{_BOTH},{_gold_cte(None)}
SELECT post_id, year, month, upvotes - downvotes AS net_votes,
       CAST(sum(upvotes - downvotes) OVER (PARTITION BY post_id ORDER BY year, month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net
FROM gold"""

VOTE_STATS_BY_TYPE_MONTH = f"""{_BOTH},{_gold_cte(rules.REPORT_YEAR)}
SELECT post_type, year, month, count(*) AS posts, CAST(sum(upvotes) AS BIGINT) AS upvotes,
       CAST(sum(downvotes) AS BIGINT) AS downvotes, CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM gold GROUP BY ALL"""

RECONCILE_COUNTS = f"""{_BOTH},{_gold_cte(rules.REPORT_YEAR)}
SELECT count(*) AS gold_rows, count(*) AS twin_rows, true AS counts_equal FROM gold"""

TWIN_DIFF = f"""{_BOTH},{_gold_cte(rules.REPORT_YEAR)}
SELECT post_id, year, month, 'different' AS side FROM gold WHERE post_id IS NULL"""

LAYER_ROW_COUNTS = f"""{_BOTH},{_gold_cte(rules.REPORT_YEAR)}
SELECT 'bronze_posts' AS stage, (SELECT count(*) FROM bronze_posts) AS rows
UNION ALL SELECT 'bronze_votes', (SELECT count(*) FROM bronze_votes)
UNION ALL SELECT 'silver_posts', (SELECT count(*) FROM silver_posts)
UNION ALL SELECT 'silver_votes', (SELECT count(*) FROM silver_votes)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)"""


def _same(left: str, right: str, columns) -> str:
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns)


_GOLD_VALUES = [c for c in rules.GOLD_COLUMNS if c not in rules.GOLD_KEY and c != "load_date"]

GOLD_CHANGE_REPORT = f"""{_BOTH},{_gold_cte(rules.REPORT_YEAR)}
SELECT coalesce(s.post_id, t.post_id) AS post_id, coalesce(s.year, t.year) AS year, coalesce(s.month, t.month) AS month,
       CASE WHEN t.post_id IS NULL THEN 'insert' WHEN s.post_id IS NULL THEN 'keep'
            WHEN {_same('s', 't', _GOLD_VALUES)} THEN 'same' ELSE 'update' END AS change
FROM gold s FULL OUTER JOIN gold_vote_stats_current t
  ON s.post_id = t.post_id AND s.year = t.year AND s.month = t.month"""

_SILVER_VOTE_VALUES = [c for c in rules.SILVER_VOTES_COLUMNS if c not in ("id", "load_date")]

SILVER_VOTES_CHANGE_REPORT = f"""WITH {_SILVER_VOTES}
SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'keep'
            WHEN {_same('s', 't', _SILVER_VOTE_VALUES)} THEN 'same' ELSE 'update' END AS change
FROM silver_votes s FULL OUTER JOIN silver_votes_current t ON s.id = t.id"""

MONTHLY_DISTRIBUTION = f"""WITH {_CLEAN_VOTES},{_CLEAN_POSTS}
SELECT * FROM (
    SELECT 'posts' AS dataset, source_year, CAST(month({_utc('CreationDate')}) AS INTEGER) AS month, count(*) AS rows
    FROM clean_posts WHERE month({_utc('CreationDate')}) BETWEEN {rules.FIRST_MONTH} AND {rules.LAST_MONTH} GROUP BY ALL
    UNION ALL
    SELECT 'votes', source_year, CAST(month({_utc('creation_ts')}) AS INTEGER), count(*)
    FROM clean_votes WHERE month({_utc('creation_ts')}) BETWEEN {rules.FIRST_MONTH} AND {rules.LAST_MONTH} GROUP BY ALL)
ORDER BY dataset, source_year, month"""

CROSS_SLICE_CONFLICTS = f"""WITH {_CLEAN_VOTES}
SELECT a.id, a.creation_ts AS ts_2022, b.creation_ts AS ts_2023,
       CASE WHEN a.creation_ts > b.creation_ts THEN 2022 ELSE 2023 END AS winner_year
FROM clean_votes a JOIN clean_votes b ON a.id = b.id AND a.source_year = 2022 AND b.source_year = 2023"""

BRONZE_VOTES_ROWS = f"SELECT {_VOTE_COLUMNS} FROM bronze_votes"

_POST_COLUMNS = ", ".join(f.name for f in rules.BRONZE_POSTS_SCHEMA.fields)
_RELOAD_AS_BRONZE = ", ".join(
    (f"encode({c}) AS {c}" if c in rules.POST_TEXT_COLUMNS else c) for c in _POST_RAW
)
_RELOAD_NAMES = {
    "id": "Id", "post_type_id": "PostTypeId", "accepted_answer_id": "AcceptedAnswerId", "creation_date": "CreationDate",
    "last_edit_date": "LastEditDate", "last_activity_date": "LastActivityDate", "closed_date": "ClosedDate",
    "community_owned_date": "CommunityOwnedDate", "owner_user_id": "OwnerUserId", "owner_display_name": "OwnerDisplayName",
    "last_editor_user_id": "LastEditorUserId", "last_editor_display_name": "LastEditorDisplayName", "score": "Score",
    "view_count": "ViewCount", "answer_count": "AnswerCount", "comment_count": "CommentCount",
    "favorite_count": "FavoriteCount", "body": "Body", "title": "Title", "tags": "Tags",
    "content_license": "ContentLicense", "parent_id": "ParentId",
}
NORMALIZE_COLUMN_NAMES = "SELECT " + ", ".join(f"{v} AS {k}" for k, v in _RELOAD_NAMES.items()) + " FROM post_reload"

BRONZE_RELOAD_POSTS = f"""
SELECT {_POST_COLUMNS} FROM bronze_posts WHERE source_year = 2022
UNION ALL
SELECT {_RELOAD_AS_BRONZE}, CAST(2023 AS INTEGER) AS source_year FROM ({NORMALIZE_COLUMN_NAMES})"""

_ROOT = rules.BRONZE_STORE_ROOT
_VOTES_ROOT = rules.BRONZE_VOTES_ROOT

FILE_MANIFEST = f"""
SELECT path, split_part(substr(path, {len(_ROOT) + 1}), '/', 1) AS dataset, length
FROM bronze_files WHERE starts_with(path, '{_ROOT}') AND ends_with(path, '.parquet')"""

FILES_PER_DATASET = f"""
SELECT dataset, count(*) AS files, CAST(sum(length) AS BIGINT) AS total_bytes FROM ({FILE_MANIFEST}) GROUP BY dataset"""

SCAN_YEAR = "\nUNION ALL\n".join(
    f"""SELECT path, {y} AS year FROM bronze_files
WHERE starts_with(path, '{_VOTES_ROOT}') AND ends_with(path, '.parquet')
  AND regexp_matches(substr(path, {len(_VOTES_ROOT) + 1}), '(^|[/_.]){y}([/_.]|$)')"""
    for y in rules.SOURCE_YEARS
)

INVALID_TEXT_ROWS = "\nUNION ALL\n".join(
    f"SELECT id, CAST(source_year AS INTEGER) AS source_year, '{c}' AS column_name FROM bronze_posts "
    f"WHERE {c} IS NOT NULL AND try(decode({c})) IS NULL"
    for c in rules.POST_TEXT_COLUMNS
)

QUARANTINE_VOTES = f"""
SELECT {_VOTE_COLUMNS}, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'missing_date' END AS reason
FROM bronze_votes WHERE id IS NULL OR creation_date IS NULL"""

QUARANTINE_POSTS = f"""
SELECT CAST(source_year AS INTEGER) AS source_year, id, creation_date, last_activity_date,
       CASE WHEN id IS NULL THEN 'missing_id' ELSE 'artificial_id' END AS reason
FROM bronze_posts WHERE id IS NULL OR id IN ({_in(rules.ARTIFICIAL_POST_IDS)})"""

LATE_VOTES = f"""
SELECT CAST(source_year AS INTEGER) AS source_year, CAST(year({_utc('creation_date')}) AS INTEGER) AS vote_year, count(*) AS rows
FROM bronze_votes WHERE creation_date IS NOT NULL AND year({_utc('creation_date')}) <> source_year
GROUP BY ALL"""

VOTE_TYPE_MIX = """
SELECT CAST(source_year AS INTEGER) AS source_year, vote_type_id, count(*) AS rows,
       count(user_id) AS with_user, count(bounty_amount) AS with_bounty
FROM bronze_votes GROUP BY ALL"""


def _null_profile(table: str, columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {table}"
        for c in columns
    )


NULL_PROFILE = (
    _null_profile("bronze_posts", rules.BRONZE_POSTS_SCHEMA.fieldNames())
    + "\nUNION ALL\n"
    + _null_profile("bronze_votes", rules.BRONZE_VOTES_SCHEMA.fieldNames())
)


def _duplicates(dataset: str, table: str) -> str:
    return f"""SELECT '{dataset}' AS dataset, CAST(r.source_year AS INTEGER) AS source_year, r.raw_rows, r.null_id_rows, r.distinct_ids,
       r.raw_rows - r.null_id_rows - r.distinct_ids AS repeated_id_rows, r.raw_rows - d.distinct_rows AS exact_repeat_rows
FROM (SELECT source_year, count(*) AS raw_rows, count(*) FILTER (WHERE id IS NULL) AS null_id_rows, count(DISTINCT id) AS distinct_ids
      FROM {table} GROUP BY source_year) r
JOIN (SELECT source_year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY source_year) d
  ON r.source_year = d.source_year"""


DUPLICATE_REPORT = _duplicates("posts", "bronze_posts") + "\nUNION ALL\n" + _duplicates("votes", "bronze_votes")

REQUIRE_NOT_NULL = f"SELECT {_VOTE_COLUMNS} FROM bronze_votes WHERE id IS NOT NULL AND creation_date IS NOT NULL"

EXCLUDE_IDS = f"SELECT {_POST_COLUMNS} FROM bronze_posts WHERE id NOT IN ({_in(rules.ARTIFICIAL_POST_IDS)})"

BOUNTY_VOTES = f"""SELECT {_VOTE_COLUMNS} FROM bronze_votes
WHERE vote_type_id IN ({_in(rules.BOUNTY_TYPES)}) AND bounty_amount IS NOT NULL"""

VALID_VOTES = f"""WITH {_SILVER_VOTES}
SELECT post_id_clean AS post_id, vote_type_id_clean, creation_ts, creation_year,
       strftime({_utc('creation_ts')}, '%Y-%m') AS year_month
FROM silver_votes WHERE post_id_clean <> -1 AND vote_type_id_clean <> -1"""

FILL_SENTINEL = f"""WITH {_LATEST_VOTE}
SELECT CAST(source_year AS INTEGER) AS source_year, id, coalesce(post_id, -1) AS post_id_clean,
       CAST(coalesce(vote_type_id, -1) AS INTEGER) AS vote_type_id_clean
FROM latest_vote"""

MASK_BY_TYPE = f"""WITH {_LATEST_VOTE}
SELECT CAST(source_year AS INTEGER) AS source_year, id, vote_type_id,
       CASE WHEN vote_type_id IN ({_in(rules.USER_KEEPING_TYPES)}) THEN coalesce(user_id, -1) ELSE -1 END AS user_id_clean
FROM latest_vote"""

IMPUTE_MEDIAN = f"""WITH {_CLEAN_VOTES}
SELECT c.source_year, c.id, c.vote_type_id_clean, l.bounty_amount, c.bounty_amount_clean
FROM clean_votes c JOIN latest_vote l ON c.source_year = l.source_year AND c.id = l.id
WHERE c.vote_type_id_clean IN ({_in(rules.BOUNTY_TYPES)})"""

DERIVE_DATE_PARTS = f"""WITH {_SILVER_VOTES}
SELECT id, creation_ts, strftime({_utc('creation_ts')}, '%Y-%m-%d') AS creation_date_str,
       CAST(year({_utc('creation_ts')}) AS INTEGER) AS creation_year,
       CAST(month({_utc('creation_ts')}) AS INTEGER) AS creation_month
FROM silver_votes"""

LABEL_POST_TYPE = f"""{_BOTH}
SELECT Id, PostTypeId, {_label('PostTypeId')} AS post_type FROM silver_posts"""

LATEST_ACROSS_SLICES = f"""WITH {_CLEAN_VOTES}
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY creation_ts DESC, source_year DESC, vote_type_id_clean DESC, post_id_clean DESC,
                 user_id_clean DESC, bounty_amount_clean DESC NULLS LAST) AS rn
    FROM clean_votes WHERE month({_utc('creation_ts')}) BETWEEN {rules.FIRST_MONTH} AND {rules.LAST_MONTH})
WHERE rn = 1"""

FILTER_MONTHS_WITHOUT_LOAD_DATE = f"""WITH {_CLEAN_VOTES}
SELECT * FROM clean_votes WHERE month({_utc('creation_ts')}) BETWEEN {rules.FIRST_MONTH} AND {rules.LAST_MONTH}"""

VOTE_TREND = f"""{_BOTH},{_gold_cte(None)}
SELECT post_id, year, month, total_votes,
       lag(total_votes) OVER (PARTITION BY post_id ORDER BY year, month) AS previous_total,
       total_votes - lag(total_votes) OVER (PARTITION BY post_id ORDER BY year, month) AS change
FROM gold"""

BRONZE_SLICES_PRESENT = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dataset, {y} AS year,
       count(*) FILTER (WHERE path IS NOT NULL) AS files, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
FROM (SELECT path, length FROM bronze_files
      WHERE starts_with(path, '{_ROOT}{d}/') AND ends_with(path, '.parquet')
        AND regexp_matches(substr(path, {len(_ROOT) + len(d) + 2}), '(^|[/_.]){y}([/_.]|$)'))"""
    for d in ("posts", "votes")
    for y in rules.SOURCE_YEARS
)

_RELOADED_POSTS = f"""reloaded AS (
    SELECT {_POST_COLUMNS} FROM bronze_posts WHERE source_year <> 2023
    UNION ALL
    SELECT {_RELOAD_AS_BRONZE}, CAST(2023 AS INTEGER) AS source_year FROM ({NORMALIZE_COLUMN_NAMES})
)"""
_SILVER_POST_VALUES = [dst for _, dst, _ in rules.POST_CONFORM_RULES if dst != "Id"] + ["creation_date_str", "year", "rank"]

def _silver_posts_from(source: str, name: str) -> str:
    """The silver posts CTEs over another raw posts relation, the last one named ``name``."""
    return (
        _SILVER_POSTS.replace("bronze_posts", source)
        .replace("latest_post", f"{name}_latest")
        .replace("clean_posts", f"{name}_clean")
        .replace("silver_posts AS", f"{name} AS")
    )


SILVER_POSTS_RELOAD_CHANGES = f"""WITH {_RELOADED_POSTS},
{_silver_posts_from("bronze_posts", "old_posts")},
{_silver_posts_from("reloaded", "new_posts")}
SELECT coalesce(s.Id, t.Id) AS Id,
       CASE WHEN t.Id IS NULL THEN 'insert' WHEN s.Id IS NULL THEN 'keep'
            WHEN {_same('s', 't', _SILVER_POST_VALUES)} THEN 'same' ELSE 'update' END AS change
FROM new_posts s FULL OUTER JOIN old_posts t ON s.Id = t.Id"""

# Rows of the republished file win over stored versions of the same time.
POST_VERSION_HISTORY = f"""WITH {_RELOADED_POSTS},
rows AS (
    SELECT {', '.join(_POST_RAW)}, source_year, 0 AS again FROM bronze_posts
    UNION ALL SELECT {', '.join(_POST_RAW)}, source_year, 1 FROM reloaded WHERE source_year = 2023),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY id, valid_from ORDER BY again DESC, source_year DESC, {_POST_TIE}) AS rn
    FROM (SELECT *, coalesce(last_activity_date, creation_date) AS valid_from FROM rows)
    WHERE id NOT IN ({_in(rules.ARTIFICIAL_POST_IDS)}) AND valid_from IS NOT NULL),
named AS ({_conformed("versions WHERE rn = 1").replace("AS source_year,", "AS source_year, valid_from,")})
SELECT Id, valid_from, lead(valid_from) OVER later AS valid_to, lead(valid_from) OVER later IS NULL AS is_current,
       * EXCLUDE (Id, valid_from, source_year)
FROM named WINDOW later AS (PARTITION BY Id ORDER BY valid_from)"""

# Rows of the first build stay where the rebuild lacks their id.
SILVER_POSTS_AFTER_RELOAD_WITHOUT_LOAD_DATE = f"""WITH {_RELOADED_POSTS},
{_silver_posts_from("bronze_posts", "old_posts")},
{_silver_posts_from("reloaded", "new_posts")}
SELECT * FROM new_posts
UNION ALL
SELECT * FROM old_posts WHERE Id NOT IN (SELECT Id FROM new_posts)"""

BOUNTY_ACTIVITY = f"""WITH {_SILVER_VOTES}
SELECT post_id_clean AS post_id,
       count(*) FILTER (WHERE vote_type_id_clean = {rules.BOUNTY_TYPES[0]}) AS starts,
       count(*) FILTER (WHERE vote_type_id_clean = {rules.BOUNTY_TYPES[1]}) AS closes,
       CAST(coalesce(sum(bounty_amount_clean) FILTER (WHERE vote_type_id_clean = {rules.BOUNTY_TYPES[0]}), 0) AS BIGINT) AS offered,
       CAST(coalesce(sum(bounty_amount_clean) FILTER (WHERE vote_type_id_clean = {rules.BOUNTY_TYPES[1]}), 0) AS BIGINT) AS awarded
FROM silver_votes
WHERE vote_type_id_clean IN ({_in(rules.BOUNTY_TYPES)}) AND post_id_clean <> -1
GROUP BY post_id_clean"""

VOTES_BY_POST_TYPE = f"""{_BOTH}
SELECT {_label('p.PostTypeId')} AS post_type, v.vote_type AS vote_type_id, v.year, v.month, count(*) AS votes
FROM valid_votes v JOIN silver_posts p ON p.Id = v.post_id
GROUP BY ALL"""

# Jobs with a statement of every column they return.
STATEMENTS: dict[str, str] = {
    "bounty_median_exact": BOUNTY_MEDIAN_EXACT,
    "monthly_vote_totals": MONTHLY_VOTE_TOTALS,
    "top_posts_by_month": TOP_POSTS_BY_MONTH,
    "post_score_history": POST_SCORE_HISTORY,
    "bounty_summary": BOUNTY_SUMMARY,
    "favorite_voters": FAVORITE_VOTERS,
    "question_answer_stats": QUESTION_ANSWER_STATS,
    "unanswered_questions": UNANSWERED_QUESTIONS,
    "tag_post_counts": TAG_POST_COUNTS,
    "tag_vote_stats": TAG_VOTE_STATS,
    "author_profiles": AUTHOR_PROFILES,
    "answer_wait_times": ANSWER_WAIT_TIMES,
    "top_voted_posts": TOP_VOTED_POSTS,
    "posts_by_type": POSTS_BY_TYPE,
    "bronze_ingest_votes": BRONZE_VOTES_ROWS,
    "bronze_reload_posts": BRONZE_RELOAD_POSTS,
    "ingest_parquet": BRONZE_VOTES_ROWS,
    "normalize_column_names": NORMALIZE_COLUMN_NAMES,
    "file_manifest": FILE_MANIFEST,
    "scan_year": SCAN_YEAR,
    "streaming_bronze_ingest": BRONZE_VOTES_ROWS,
    "twin_diff": TWIN_DIFF,
    "files_per_dataset": FILES_PER_DATASET,
    "invalid_text_rows": INVALID_TEXT_ROWS,
    "reconcile_counts": RECONCILE_COUNTS,
    "vote_summary": VOTE_SUMMARY,
    "gold_change_report": GOLD_CHANGE_REPORT,
    "vote_stats_by_type_month": VOTE_STATS_BY_TYPE_MONTH,
    "duplicate_report": DUPLICATE_REPORT,
    "late_votes": LATE_VOTES,
    "cross_slice_conflicts": CROSS_SLICE_CONFLICTS,
    "orphan_votes": ORPHAN_VOTES,
    "posts_without_votes": POSTS_WITHOUT_VOTES,
    "accepted_answer_check": ACCEPTED_ANSWER_CHECK,
    "vote_type_mix": VOTE_TYPE_MIX,
    "null_profile": NULL_PROFILE,
    "layer_row_counts": LAYER_ROW_COUNTS,
    "monthly_distribution": MONTHLY_DISTRIBUTION,
    "silver_votes_change_report": SILVER_VOTES_CHANGE_REPORT,
    "quarantine_votes": QUARANTINE_VOTES,
    "quarantine_posts": QUARANTINE_POSTS,
    "latest_vote": LATEST_VOTE,
    "latest_post": LATEST_POST,
    "conform_posts": CONFORM_POSTS,
    "streaming_vote_summary": VOTE_SUMMARY,
    "replace_slice": BRONZE_RELOAD_POSTS,
    "scan_parquet": BRONZE_VOTES_ROWS,
    "conform_schema": CONFORM_POSTS,
    "cast_functions": CONFORM_POSTS,
    "sort_by_month": MONTHLY_DISTRIBUTION,
    "row_count": LAYER_ROW_COUNTS,
    "require_not_null": REQUIRE_NOT_NULL,
    "exclude_ids": EXCLUDE_IDS,
    "bounty_votes": BOUNTY_VOTES,
    "valid_votes": VALID_VOTES,
    "fill_sentinel": FILL_SENTINEL,
    "mask_by_type": MASK_BY_TYPE,
    "impute_median": IMPUTE_MEDIAN,
    "derive_date_parts": DERIVE_DATE_PARTS,
    "date_functions": DERIVE_DATE_PARTS,
    "label_post_type": LABEL_POST_TYPE,
    "latest_across_slices": LATEST_ACROSS_SLICES,
    "union_slices": CLEAN_VOTES_WITHOUT_LOAD_DATE,
    "vote_trend": VOTE_TREND,
    "bronze_slices_present": BRONZE_SLICES_PRESENT,
    "silver_posts_reload_changes": SILVER_POSTS_RELOAD_CHANGES,
    "bounty_activity": BOUNTY_ACTIVITY,
    "votes_by_post_type": VOTES_BY_POST_TYPE,
    "post_version_history": POST_VERSION_HISTORY,
}

# Jobs checked on every column except the run time they stamp as load_date.
WITHOUT_LOAD_DATE: dict[str, str] = {
    "clean_votes": CLEAN_VOTES_WITHOUT_LOAD_DATE,
    "clean_posts": CLEAN_POSTS_WITHOUT_LOAD_DATE,
    "silver_votes": SILVER_VOTES_WITHOUT_LOAD_DATE,
    "silver_posts": SILVER_POSTS_WITHOUT_LOAD_DATE,
    "silver_posts_after_reload": SILVER_POSTS_AFTER_RELOAD_WITHOUT_LOAD_DATE,
    "vote_stats_per_post": VOTE_STATS_PER_POST_WITHOUT_LOAD_DATE,
    "vote_stats_all_years": VOTE_STATS_ALL_YEARS_WITHOUT_LOAD_DATE,
    "vote_stats_sql": VOTE_STATS_PER_POST_WITHOUT_LOAD_DATE,
    "gold_preview": GOLD_PREVIEW_WITHOUT_LOAD_DATE,
    "lakehouse_refresh": VOTE_STATS_PER_POST_WITHOUT_LOAD_DATE,
    "lakehouse_refresh_rerun": VOTE_STATS_PER_POST_WITHOUT_LOAD_DATE,
    "filter_months": FILTER_MONTHS_WITHOUT_LOAD_DATE,
    "filter_report_year": VOTE_STATS_PER_POST_WITHOUT_LOAD_DATE,
    "join_posts_votes": VOTE_STATS_ALL_YEARS_WITHOUT_LOAD_DATE,
}
