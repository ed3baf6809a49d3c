"""Jobs that process web pages and article records from health news sites."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.ingest import articles, scraping, weekly
from riskloom.operators.selection import MAX_PAGE_SIZE
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Warehouse


def harvest_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated, absolute article URLs from each listing page, in page order."""
    return scraping.extract_article_links(read_table(spark, data_dir, "pages_web"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article page's title, body, image and date text, falling back to meta tags."""
    return scraping.extract_articles(read_table(spark, data_dir, "pages_web"))


def scrape_news(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    links_per_listing: int = scraping.LINKS_PER_LISTING,
) -> DataFrame:
    """Follow listing page links and insert articles with new URLs; return the stored articles."""
    warehouse = Warehouse(spark, warehouse_dir)
    scraping.scrape(
        warehouse, read_table(spark, data_dir, "pages_web"), links_per_listing
    )
    articles_df = warehouse.read(articles.ARTICLES_TABLE).drop("article_id")
    return articles_df.withColumnRenamed("brut_id", "page_id")


def load_articles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest and clean raw article records, deduplicating by URL; return the stored articles."""
    warehouse = Warehouse(spark, warehouse_dir)
    articles.load_records(warehouse, read_table(spark, data_dir, "articles_bruts"))
    return warehouse.read(articles.ARTICLES_TABLE).drop("article_id")


def parse_publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date text to a timestamp, or null if it is ambiguous or unparseable."""
    return articles.publication_dates(read_table(spark, data_dir, "articles_bruts"))


def article_feed(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    offset: int = 0,
    size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return a page of each source's feed, with excerpts and the total count before pagination."""
    return articles.feed(
        read_table(spark, data_dir, "articles_bruts"), source, offset, size
    )


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_week: date | None = None,
    last_week: date | None = None,
) -> DataFrame:
    """Run the article load and then the weather load; return each load's weekly insert counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    weekly.refresh(
        warehouse, partial(read_table, spark, data_dir), first_week, last_week
    )
    return weekly.weekly_counts(warehouse.read(weekly.RUN_LOG_TABLE))
