"""Park-index records from saved leaderboard pages.

Each page embeds its records as a JavaScript array, ``var data = [{...}, ...];``,
in the first ``script`` element inside ``div.article-template``.  Extraction is
a regular expression and ``from_json`` per page, then ``posexplode``: all
built-in expressions, so a page never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first script element after the opening tag of the article-template div.
FIRST_SCRIPT_IN_ARTICLE = (
    r"(?is)<div\b[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?article-template(?:\s[^\"']*)?[\"'][^>]*>"
    r".*?<script\b[^>]*>(.*?)</script>"
)
# The JSON array assigned to ``data`` inside that script. Quoted texts are
# matched as units, so a bracket and semicolon inside a name do not end it.
DATA_ARRAY = r"(?s)\bvar\s+data\s*=\s*(\[(?:[^\"\]]++|\"(?:[^\"\\]++|\\.)*+\"|\](?!\s*;))*+\])\s*;"

RECORD_SCHEMA = (
    "array<struct<name_display_club:string, venue_name:string, index_1b:string, "
    "index_2b:string, index_3b:string, index_hr:string, index_bb:string>>"
)

INDEX_COLUMNS: tuple[str, ...] = ("index_1b", "index_2b", "index_3b", "index_hr", "index_bb")


def latest_page_per_year(pages: DataFrame) -> DataFrame:
    """One page per year: repeated copies count once; a re-fetch supersedes."""
    latest = F.max_by(F.struct("fetched_at", "html"), F.col("fetched_at"))
    return pages.groupBy("year").agg(latest.alias("_p")).select("year", "_p.fetched_at", "_p.html")


def park_page_extract(pages: DataFrame) -> DataFrame:
    """One row per embedded record: year, 0-based position, club, venue, five int indexes.

    A page without a readable array fails the job with its year: left out, all
    its teams would read as neutral parks.
    """
    one = latest_page_per_year(pages)
    script = F.regexp_extract(F.col("html"), FIRST_SCRIPT_IN_ARTICLE, 1)
    array_text = F.regexp_extract(script, DATA_ARRAY, 1)
    parsed = one.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(
            F.from_json(F.when(array_text != "", array_text), RECORD_SCHEMA),
            F.raise_error(F.concat(F.lit("no park records on the page of "), F.col("year").cast("string"))),
        ).alias("records"),
    )
    exploded = parsed.select("year", F.posexplode("records").alias("pos", "r"))
    return exploded.select(
        "year",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.name_display_club").alias("club"),
        F.col("r.venue_name").alias("venue"),
        *[F.trim(F.col(f"r.{c}")).cast("int").alias(c) for c in INDEX_COLUMNS],
    )
