"""Domain constants of the posts-and-votes lake, shipped as overridable defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# Yearly source slices and the months silver keeps (inclusive).
SOURCE_YEARS: tuple[int, ...] = (2022, 2023)
FIRST_MONTH = 1
LAST_MONTH = 4
REPORT_YEAR = 2023

# Placeholder post ids the publisher inserts; they are not real posts.
ARTIFICIAL_POST_IDS: tuple[int, ...] = (1000000001, 1000000010)

# Vote type codes counted as up and down votes.
UPVOTE_TYPES: tuple[int, ...] = (2, 18, 20, 21, 32)
DOWNVOTE_TYPES: tuple[int, ...] = (3, 33)

# Vote types whose voter is kept (favourite, bounty start) and that carry a bounty
# (bounty start, bounty close).
FAVORITE_TYPE = 5
USER_KEEPING_TYPES: tuple[int, ...] = (5, 8)
BOUNTY_TYPES: tuple[int, ...] = (8, 9)

# Marker for an unknown post, vote type or user in silver votes.
UNKNOWN = -1

# Post type code to label; every other code, and NULL, is labelled OTHER_LABEL.
POST_TYPE_LABELS: dict[int, str] = {
    1: "Question",
    2: "Answer",
    3: "Orphaned Tag Wiki",
    4: "Tag Wiki Excerpt",
    5: "Tag Wiki",
    6: "Moderator Nomination",
    7: "Wiki Placeholder",
    8: "Privilege Wiki",
    9: "Article",
    10: "Help Article",
    12: "Collection",
    13: "Moderator Questionnaire Response",
    14: "Announcement",
    15: "Collective Discussion",
    17: "Collective Collection",
}
OTHER_LABEL = "Other"
QUESTION_TYPE = 1
ANSWER_TYPE = 2

# Rank error the approximate bounty median honours.
MEDIAN_RANK_ERROR = 0.1

# Largest number of rows per bronze file.
MAX_ROWS_PER_FILE = 50_000

# Root of the bronze object store, and of its votes dataset, in store listings.
BRONZE_STORE_ROOT = "s3a://lake-bronze/"
BRONZE_VOTES_ROOT = "s3a://lake-bronze/votes/"

# Raw column layouts of the bronze datasets, in table order.
BRONZE_VOTES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("vote_type_id", T.IntegerType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("bounty_amount", T.LongType()),
        T.StructField("source_year", T.IntegerType()),
    ]
)

BRONZE_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("post_type_id", T.LongType()),
        T.StructField("accepted_answer_id", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("last_edit_date", T.TimestampType()),
        T.StructField("last_activity_date", T.TimestampType()),
        T.StructField("closed_date", T.TimestampType()),
        T.StructField("community_owned_date", T.TimestampType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("owner_display_name", T.BinaryType()),
        T.StructField("last_editor_user_id", T.LongType()),
        T.StructField("last_editor_display_name", T.BinaryType()),
        T.StructField("score", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("answer_count", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("title", T.BinaryType()),
        T.StructField("tags", T.BinaryType()),
        T.StructField("content_license", T.BinaryType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("source_year", T.IntegerType()),
    ]
)

# Raw post text columns, stored as UTF-8 bytes in bronze.
POST_TEXT_COLUMNS: tuple[str, ...] = (
    "owner_display_name",
    "last_editor_display_name",
    "body",
    "title",
    "tags",
    "content_license",
)

# Raw post column -> (silver name, conversion).  Conversions: "int" narrows to a 32-bit
# integer, "text" renders an id as decimal text, "utf8" decodes bytes, "keep" copies.
POST_CONFORM_RULES: tuple[tuple[str, str, str], ...] = (
    ("id", "Id", "keep"),
    ("post_type_id", "PostTypeId", "int"),
    ("accepted_answer_id", "AcceptedAnswerId_clean", "text"),
    ("creation_date", "CreationDate", "keep"),
    ("last_edit_date", "LastEditDate", "keep"),
    ("last_activity_date", "LastActivityDate", "keep"),
    ("closed_date", "ClosedDate", "keep"),
    ("community_owned_date", "CommunityOwnedDate", "keep"),
    ("owner_user_id", "OwnerUserId_clean", "text"),
    ("owner_display_name", "OwnerDisplayName", "utf8"),
    ("last_editor_user_id", "LastEditorUserId", "text"),
    ("last_editor_display_name", "LastEditorDisplayName", "utf8"),
    ("score", "Score", "keep"),
    ("view_count", "ViewCount", "keep"),
    ("answer_count", "AnswerCount", "keep"),
    ("comment_count", "CommentCount", "keep"),
    ("favorite_count", "FavoriteCount", "keep"),
    ("body", "Body", "utf8"),
    ("title", "Title", "utf8"),
    ("tags", "Tags", "utf8"),
    ("content_license", "ContentLicense", "utf8"),
    ("parent_id", "ParentId_clean", "text"),
)

SILVER_VOTES_COLUMNS: tuple[str, ...] = (
    "id",
    "post_id_clean",
    "vote_type_id_clean",
    "creation_ts",
    "creation_date_str",
    "creation_year",
    "load_date",
    "user_id_clean",
    "bounty_amount_clean",
    "rank",
)

GOLD_COLUMNS: tuple[str, ...] = (
    "post_id",
    "post_type",
    "year",
    "month",
    "ViewCount",
    "AnswerCount",
    "CommentCount",
    "FavoriteCount",
    "upvotes",
    "downvotes",
    "total_votes",
    "score",
    "upvote_pct",
    "downvote_pct",
    "load_date",
)
GOLD_KEY: tuple[str, ...] = ("post_id", "year", "month")
