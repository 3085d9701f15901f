"""Column names and declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the medals table, in export order.
MEDAL_COLUMNS = [
    "Year", "Sport", "Discipline",
    "Gold_Medalist", "Silver_Medalist", "Bronze_Medalist",
    "Gold_Nation", "Silver_Nation", "Bronze_Nation",
]
KEY_COLUMNS = ["Year", "Sport", "Discipline"]
MEDALIST_COLUMNS = ["Gold_Medalist", "Silver_Medalist", "Bronze_Medalist"]
NATION_COLUMNS = ["Gold_Nation", "Silver_Nation", "Bronze_Nation"]
SLOT_COLUMNS = MEDALIST_COLUMNS + NATION_COLUMNS
TEXT_COLUMNS = MEDAL_COLUMNS[1:]

# Result lines as exported: every field is text.
RESULT_LINES = T.StructType([T.StructField(c, T.StringType()) for c in MEDAL_COLUMNS])

# The normalised medals table.
MEDALS = T.StructType(
    [T.StructField("Year", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
)

AWARD_ROWS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Sport", T.StringType()),
    T.StructField("Discipline", T.StringType()),
    T.StructField("place", T.IntegerType()),
    T.StructField("tie_pos", T.IntegerType()),
    T.StructField("medalist", T.StringType()),
    T.StructField("nation", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SITE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])

SPORT_CODES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

SAVED_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("term1", T.StringType()),
    T.StructField("term2", T.StringType()),
    T.StructField("term3", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CUSTOM_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("criteria", T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("term", T.StringType())]))),
    T.StructField("formula", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("sort_field", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

WINNER = T.StructType([
    T.StructField("medalist", T.StringType()),
    T.StructField("nation", T.StringType()),
])

# Medal rows extracted from pages carry the page and row they came from.
PAGE_MEDALS_COLUMNS = ["page_key", "row_pos"] + MEDAL_COLUMNS

TABLE_SCHEMAS = {
    "result_lines": RESULT_LINES,
    "award_rows": AWARD_ROWS,
    "site_pages": SITE_PAGES,
    "fetch_log": FETCH_LOG,
    "sport_codes": SPORT_CODES,
    "saved_searches": SAVED_SEARCHES,
    "custom_searches": CUSTOM_SEARCHES,
}

PAGE_MEDALS_DDL = "page_key string, row_pos int, Year int, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
