"""Hero catalog and advantage rows extracted from crawled statistics-site pages.

Index pages list one link per hero after a fixed number of navigation links; each
hero's matchup page holds one table row per opponent with the advantage in its
third cell.  Extraction is per page and runs where the page is stored: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions import html as H
from pickwise.session import ship_package

HERO_MARKER = "/heroes/"
# Links on an index page that precede the hero grid (site navigation sections).
NAV_LINKS = 10

# URL shapes of the two page kinds.
INDEX_PATH = "/heroes"
MATCHUP_URL = r"/heroes/([^/]+)/matchups$"
URL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"

# An advantage cell, less its last character: optional sign, digits, optional fraction.
ADV_NUMBER = r"^[\s\x{00A0}]*([+-]?[0-9]+(?:\.[0-9]+)?)[\s\x{00A0}]*$"
# The attribute that marks a row of the advantage table, and the index of its advantage cell.
ROW_LINK, ADV_CELL = "data-link-to", 2


def fetched_ok(pages: DataFrame) -> DataFrame:
    """Pages that were fetched: status 200 with a body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def spread(pages: DataFrame) -> DataFrame:
    """Spread pages over the cluster's task slots before their tags are read.

    A crawl lands as few, large-row files, so a scan yields fewer partitions than
    there are cores; the extraction costs far more CPU per byte than the shuffle.
    """
    return pages.repartition(2 * pages.sparkSession.sparkContext.defaultParallelism, "page_id")


def fetch_failed() -> Column:
    return (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("html").isNull()


def is_index_page() -> Column:
    return F.regexp_extract(F.col("url"), URL_PATH, 1) == INDEX_PATH


def matchup_page_name() -> Column:
    """NAME of a ``.../heroes/NAME/matchups`` url, or the empty string."""
    return F.regexp_extract(F.col("url"), MATCHUP_URL, 1)


def hero_links(pages: DataFrame, marker: str = HERO_MARKER, skip: int = NAV_LINKS,
               index_only: bool = True) -> DataFrame:
    """``(page_id, pos, hero)`` for every hero link of every fetched index page.

    Links are the ``<a>`` tags whose href contains ``marker`` anywhere, numbered from
    0 in document order after that filter; the first ``skip`` are navigation and are
    dropped.  ``hero`` is the href with every ``marker`` removed; repeats stay and
    nothing is lower-cased or trimmed.
    """
    ship_package(pages.sparkSession)
    src = fetched_ok(pages)
    if index_only:
        src = src.where(is_index_page())
    links = spread(src).select(
        "page_id",
        F.filter(H.page_hrefs("html"), lambda h: F.instr(h, marker) > 0).alias("links"))
    return (links.select("page_id", F.posexplode("links").alias("pos", "href"))
            .where(F.col("pos") >= skip)
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    F.replace(F.col("href"), F.lit(marker), F.lit("")).alias("hero")))


def newest_index_page(pages: DataFrame) -> DataFrame:
    """One row: the newest fetched index page, latest ``fetched_at`` then highest ``page_id``.

    A max over a struct aggregates partially in every task before a one-row merge.
    """
    idx = fetched_ok(pages).where(is_index_page())
    return (idx.agg(F.max(F.struct("fetched_at", "page_id")).alias("k"))
            .where(F.col("k").isNotNull())
            .select(F.col("k.page_id").alias("page_id")))


def index_catalog(pages: DataFrame, marker: str = HERO_MARKER, skip: int = NAV_LINKS) -> DataFrame:
    """Distinct hero slugs linked from the newest fetched index page (empty when none)."""
    chosen = pages.join(F.broadcast(newest_index_page(pages)), "page_id", "left_semi")
    return hero_links(chosen, marker, skip).select("hero").distinct()


def crawl_catalogs(pages: DataFrame) -> DataFrame:
    """``(crawl_id, hero)``: the catalog of each crawl, from its own newest fetched index page."""
    newest = (fetched_ok(pages).where(is_index_page()).groupBy("crawl_id")
              .agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")))
    return hero_links(pages).join(newest, "page_id").select("crawl_id", "hero").distinct()


def page_matchup_rows(pages: DataFrame, marker: str = HERO_MARKER) -> DataFrame:
    """Every advantage row of every fetched matchup page, unreadable rows flagged.

    Gives ``(page_id, pos, name, other, adv, error, fetched_at, crawl_id, url)``.
    Rows are the ``<tr>`` elements with a ``data-link-to`` attribute, numbered from 0
    per page.  ``adv`` is the third cell's text (nested tags' text included, entities
    decoded) less its last character, read as a plain decimal number, so ``2.57%``
    reads 2.57 and a bare ``25`` reads 2.  ``error``, checked in this order:
    ``truncated`` (no ``</tr>`` closes the row), ``short_row`` (fewer
    than three cells), ``bad_number``; null when ``adv`` was read.
    """
    ship_package(pages.sparkSession)
    rows = (spread(fetched_ok(pages).where(matchup_page_name() != ""))
            .select("page_id", "url", "fetched_at", "crawl_id", matchup_page_name().alias("name"),
                    F.posexplode(H.page_table_rows(ROW_LINK, ADV_CELL)("html")).alias("pos", "tr")))
    text = F.col("tr.text")
    number = F.regexp_extract(text.substr(F.lit(1), F.length(text) - 1), ADV_NUMBER, 1)
    error = (F.when(~F.col("tr.closed"), F.lit("truncated"))
             .when(F.col("tr.cells") <= ADV_CELL, F.lit("short_row"))
             .when(number == "", F.lit("bad_number")))
    return (rows.withColumn("error", error)
            .select("page_id", F.col("pos").cast("int").alias("pos"), "name",
                    F.replace(F.col("tr.value"), F.lit(marker), F.lit("")).alias("other"),
                    F.when(F.col("error").isNull(), number.cast("double")).alias("adv"),
                    "error", "fetched_at", "crawl_id", "url"))
