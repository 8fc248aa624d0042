"""Removal of boilerplate lines by how often a site repeats them.

For every host, the pages that contain a line are divided by all pages of the host;
lines above the ratio are dropped from the host's pages. Near-duplicate pages count as
one page, so a page copied many times, edited or not, does not turn its own text into
boilerplate.

Pages written independently hardly ever agree in a whole line, while a menu or banner may
belong to one section of a site only. A line on more than a hundredth of the pages is
therefore taken as the site's own; on small sites the least number of pages decides.
Menus and banners also keep their place: at the top or end of a page, or beside the same
other line. A line whose neighbours differ from page to page, such as ``else:`` in code, is content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iolens.llm.neardup import text_groups
from iolens.session import stored

BOILERPLATE_RATIO = 0.01
LEAST_PAGES = 5
# The share of a line's pages on which it has the same neighbour, above or below.
STEADY_SHARE = 0.5
_LINE_END = "\n"


def _line_keys(text):
    """One hash per line that isn't blank."""
    return F.transform(F.filter(F.split(text, _LINE_END), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(F.trim(line)))


def _neighbours(keys):
    """(key, side, beside) for every line: the lines above and below it, null at the edges of the page."""
    beside = lambda side, step: F.transform(
        keys, lambda key, i: F.struct(key.alias("key"), F.lit(side).alias("side"), F.get(keys, i + step).alias("beside"))
    )
    return F.array_distinct(F.concat(beside("above", -1), beside("below", 1)))


def boilerplate_lines(pages: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, line_keys): the hashes of the lines found on more than `ratio` of a host's pages, in a steady place.

    pages needs doc_id and text. A line must also be on `least_pages` pages that are no near
    duplicates of each other. Null hosts and texts are left out, and so are blank lines.
    """
    known = pages.where(F.col(host).isNotNull() & F.col("text").isNotNull())
    groups = text_groups(known.select("doc_id", "text")).withColumnRenamed("text_key", "page")
    distinct = (
        known.select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), _line_keys(F.col("text")).alias("keys"))
        .groupBy("host", "page")
        .agg(F.first("keys").alias("keys"))
    )
    grouped = stored(distinct.join(groups, "page").select("host", "group", "keys"))
    totals = grouped.groupBy("host").agg(F.count_distinct("group").alias("pages"))
    counted = grouped.select("host", "group", F.explode(F.array_distinct("keys")).alias("key")).groupBy("host", "key").agg(F.count_distinct("group").alias("on_pages"))
    frequent = stored(counted.where(F.col("on_pages") >= least_pages).join(totals, "host").where(F.col("on_pages") > ratio * F.col("pages")))

    places = grouped.select("host", "group", F.inline(_neighbours(F.col("keys")))).join(frequent.select("host", "key", "on_pages"), ["host", "key"])
    steady = places.groupBy("host", "key", "on_pages", "side", "beside").agg(F.count_distinct("group").alias("there")).where(F.col("there") >= STEADY_SHARE * F.col("on_pages"))
    return steady.groupBy("host").agg(F.collect_set("key").alias("line_keys"))


def drop_site_lines(pages: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """pages with boilerplate lines taken out of text, and the number taken out as lines_dropped.

    All rows and other columns stay as they are; a page that is all boilerplate keeps its
    row with an empty text. Rows with a null host or a null text are not changed.
    """
    found = boilerplate_lines(pages, host, ratio, least_pages).select(F.col("host").alias("__host"), F.col("line_keys").alias("__keys"))
    joined = pages.join(found, F.col(host) == F.col("__host"), "left")
    lines = F.split("text", _LINE_END)
    own = lambda line: F.coalesce(~F.array_contains("__keys", F.xxhash64(F.trim(line))), F.lit(True)) | (F.trim(line) == "")
    kept = F.when(F.col("__keys").isNotNull() & F.col("text").isNotNull(), F.filter(lines, own))
    joined = joined.withColumn("__kept", kept)
    return joined.withColumns(
        {
            "lines_dropped": F.when(F.col("__kept").isNotNull(), F.size(lines) - F.size("__kept")).otherwise(F.lit(0)),
            "text": F.when(F.col("__kept").isNotNull(), F.array_join("__kept", _LINE_END)).otherwise(F.col("text")),
        }
    ).select(*[c for c in pages.columns if c != "lines_dropped"], "lines_dropped")
