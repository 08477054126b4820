"""Remove boilerplate lines, such as menus and footers, that repeat across the pages of a site.

Line frequency is measured per site, so a sentence that is common across the web is kept, while the footer of
a small site is removed. Counts are aggregated map-side and joined back. A site's pages and lines are never
collected in one place, so the corpus can be heavily skewed to one site. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import fingerprint, unwrap_rows, wrap_rows
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize

_WHITESPACE = " \t\r\v\f"


def remove_boilerplate(
    pages: DataFrame,
    site: Column,
    max_share: float = 0.05,
    min_pages: int = 3,
    count_copies: bool = True,
) -> DataFrame:
    """Remove every line that appears on more than ``max_share`` of its site's pages.

    Text is split on line feeds, and lines are trimmed for comparison. A line is counted once per page and
    removed from every page of the site, including its first occurrence. Blank lines and lines exactly at the
    threshold are kept.

    Every row counts as a page of its site, including duplicates and rows with null or empty text. Null and
    empty text is returned unchanged, and long text is never truncated. Pages with a null site are grouped as
    one site. Empty input returns an empty result.

    Args:
        pages: DataFrame with a ``text`` column.
        site: Grouping key that identifies a page's site, such as the URL host.
        max_share: Maximum fraction of a site's pages that a line can appear on and still be kept.
        min_pages: Lines on fewer pages are always kept. Otherwise small sites would lose all their content.
        count_copies: If false, rows with the same site and text count as one page, so a heavily duplicated
            page is not mistaken for boilerplate. All duplicates are still cleaned and returned.

    Returns:
        Every input row, with the cleaned ``text`` and a ``removed_lines`` count. These replace input columns
        of the same names.
    """
    text = F.col("text").cast("string")
    site = F.xxhash64(site.isNull(), site)
    wrapped_df = wrap_rows(pages, site=site, page=fingerprint(site, text))
    lines = F.split(F.col("row.text").cast("string"), "\n")
    hashed_df = wrapped_df.select(
        "site", "page", F.transform(lines, _line_hash).alias("lines")
    )
    hashed_df = materialize(hashed_df if count_copies else hashed_df.distinct())

    page_counts = hashed_df.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_counts = (
        hashed_df.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .filter(F.col("line") != _line_hash(F.lit("")))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    boilerplate = join_lookup(line_counts, page_counts, "site").filter(
        F.col("pages") / F.col("site_pages") > max_share
    )
    occurrences = hashed_df.select(
        "site", "page", F.posexplode("lines").alias("place", "line")
    )
    removals = (
        join_lookup(occurrences, boilerplate, ["site", "line"], "left_semi")
        .groupBy("page")
        .agg(F.collect_set("place").alias("removed"))
    )

    content_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(content_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    cleaned_df = (
        join_lookup(wrapped_df, removals, "page", "left")
        .withColumn("lines", F.when(F.col("removed").isNotNull(), lines))
        .withColumn(
            "text",
            F.when(F.col("removed").isNotNull(), cleaned_text).otherwise(
                F.col("row.text")
            ),
        )
        .withColumn(
            "removed_lines", F.coalesce(F.array_size("removed"), F.lit(0)).cast("long")
        )
    )
    return unwrap_rows(cleaned_df, "text", "removed_lines")


def _line_hash(line: Column) -> Column:
    """Hash a trimmed line. 64 bits are enough, as it is only compared with the few frequent lines of its site."""
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))
