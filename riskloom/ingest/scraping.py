"""Extract article records from listing and article pages fetched from news sites."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    posexplode,
    regexp_extract,
)

from riskloom.functions.markup import PARAGRAPH_BREAK
from riskloom.functions.pages import (
    extract_anchor_tags,
    extract_article_parts,
    extract_hrefs,
)
from riskloom.functions.text import collapse_white_space, null_if_empty, strip
from riskloom.ingest.articles import store_articles, filter_valid_records
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.sizing import with_pushdown_barrier
from riskloom.sources.landing import LandingZone
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Article paths have a section and a long slug, unlike section and pagination links.
ARTICLE_PATH_PATTERN = "^/actualites/actualites-[a-z-]+/[a-z0-9][a-z0-9-]{10,}"

# CSS class substring that identifies the article body element.
BODY_CLASS = "article-content"

# Lowercase titles of error pages that the sites serve with HTTP 200 (soft 404s).
ERROR_TITLES = ("page introuvable", "erreur 404")

LINKS_PER_LISTING = 15

RECORD_COLUMNS = (
    "url_source",
    "nom_source",
    "titre",
    "resume",
    "image_url",
    "date_publication_str",
)

_SCHEME = "^[a-zA-Z][a-zA-Z0-9+.-]*://"


@dataclass(frozen=True)
class ScrapeReport:
    """Counts of links found and of extracted, valid and inserted records for one scrape."""

    links: int
    extracted: int
    valid: int
    inserted: int


def extract_article_links(
    pages_df: DataFrame, path_pattern: str = ARTICLE_PATH_PATTERN
) -> DataFrame:
    """Return each listing page's distinct absolute article URLs, ranked by first appearance."""
    paths = F.filter(
        extract_hrefs(col("anchors")), lambda href: href.rlike(path_pattern)
    )
    listings_df = with_pushdown_barrier(
        _filter_successful_fetches(pages_df, "liste"),
        "anchors",
        extract_anchor_tags(col("html")),
    ).select(
        "page_id",
        "visite_id",
        regexp_extract("url", f"{_SCHEME}[^/?#]+", 0).alias("site"),
        array_distinct(paths).alias("paths"),
    )
    return (
        listings_df.dropDuplicates(["page_id"])
        .select("*", posexplode("paths").alias("place", "path"))
        .selectExpr(
            "page_id", "place + 1 AS rang", "visite_id", "site || path AS url_article"
        )
    )


def extract_articles(pages_df: DataFrame, body_class: str = BODY_CLASS) -> DataFrame:
    """Return a raw record for each distinct article page, excluding error and untitled pages."""
    records_df = _extract_page_records(pages_df, body_class).filter(_is_article_page())
    return records_df.select("page_id", *RECORD_COLUMNS).dropDuplicates(["page_id"])


def extract_linked_articles(
    pages_df: DataFrame, links_df: DataFrame, body_class: str = BODY_CLASS
) -> DataFrame:
    """Extract a raw record from the first successful fetch of each link in the same visit.

    Pages are selected using their key columns, and only the selected pages are parsed.
    """
    join_keys = ["visite_id", "url"]
    linked_urls_df = links_df.selectExpr("visite_id", "url_article AS url").distinct()
    first_fetches_df = (
        _filter_successful_fetches(pages_df, "article")
        .groupBy(*join_keys)
        .agg(F.min("page_id").alias("page_id"))
    )
    page_ids_df = materialize(
        first_fetches_df.join(linked_urls_df, join_keys).select("page_id")
    )
    linked_pages_df = pages_df.join(
        broadcast_if_small(page_ids_df), "page_id", "left_semi"
    )
    return (
        _extract_page_records(linked_pages_df, body_class)
        .filter(_is_article_page())
        .select(col("page_id").alias("brut_id"), "date_collecte", *RECORD_COLUMNS)
        .dropDuplicates(["brut_id"])
    )


def scrape(
    warehouse: Warehouse,
    pages_df: DataFrame,
    links_per_listing: int = LINKS_PER_LISTING,
) -> ScrapeReport:
    """Write records for each listing's first links to the landing zone, then store new articles."""
    links_df = materialize(extract_article_links(pages_df))
    records_df = extract_linked_articles(
        pages_df, links_df.filter(col("rang") <= links_per_listing)
    )
    landed_df = LandingZone(warehouse.spark, warehouse.root, "articles_bruts").land(
        records_df
    )
    inserted_count = store_articles(warehouse, landed_df).count
    report = ScrapeReport(
        links_df.count(),
        landed_df.count(),
        filter_valid_records(landed_df).count(),
        inserted_count,
    )
    logger.info("%s", report)
    return report


def _filter_successful_fetches(pages_df: DataFrame, page_type: str) -> DataFrame:
    return pages_df.filter((col("genre") == page_type) & (col("statut_http") == 200))


def _extract_page_records(pages_df: DataFrame, body_class: str) -> DataFrame:
    parts = extract_article_parts(col("html"), body_class)
    host_pattern = rf"{_SCHEME}(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return with_pushdown_barrier(
        _filter_successful_fetches(pages_df, "article"), "parts", parts
    ).select(
        "page_id",
        "visite_id",
        "date_collecte",
        col("url").alias("url_source"),
        regexp_extract("url", host_pattern, 1).alias("nom_source"),
        _first_non_empty(
            collapse_white_space(col("parts.heading")), strip("parts.meta_title")
        ).alias("titre"),
        _first_non_empty(
            array_join("parts.paragraphs", PARAGRAPH_BREAK),
            strip("parts.meta_description"),
        ).alias("resume"),
        strip("parts.meta_image").alias("image_url"),
        _first_non_empty(
            "parts.meta_published",
            "parts.meta_updated",
            "parts.time_value",
            "parts.time_text",
        ).alias("date_publication_str"),
    )


def _first_non_empty(*columns: Column | str) -> Column:
    return coalesce(*map(null_if_empty, columns), lit(""))


def _is_article_page() -> Column:
    return ~lower("titre").isin("", *ERROR_TITLES)
