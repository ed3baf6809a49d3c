"""Clean scraped news articles, store them deduplicated by URL, and build the news feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, substring

from riskloom.functions.dates import parse_publication_date
from riskloom.functions.markup import clean_paragraphs, clean_text
from riskloom.functions.text import null_if_empty, truncate_text, strip
from riskloom.ingest.reports import LoadReport, report_load
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import with_unique_id
from riskloom.operators.selection import MAX_PAGE_SIZE, first_per_key, paginate
from riskloom.operators.sizing import with_pushdown_barrier
from riskloom.sources.landing import LandingZone
from riskloom.sources.warehouse import Warehouse, WriteResult
from riskloom.sources.workspace import materialize

ARTICLES_TABLE = "articles"

MAX_TITLE_LENGTH = 500
EXCERPT_LENGTH = 120


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Trim URLs, convert titles to plain text, and keep records where both are non-empty."""
    with_url_df = _with_trimmed_url(records_df).filter("url_source != ''")
    valid_df = with_pushdown_barrier(
        with_url_df, "titre", clean_text(col("titre"))
    ).filter("titre != ''")
    return valid_df.withColumns(
        {
            "titre": substring("titre", 1, MAX_TITLE_LENGTH),
            "nom_source": coalesce("nom_source", lit("")),
        }
    )


def publication_dates(records_df: DataFrame) -> DataFrame:
    """Return the parsed publication date of each distinct record."""
    published_at = parse_publication_date(col("date_publication_str"))
    return records_df.select(
        "brut_id", published_at.alias("date_publication")
    ).distinct()


def store_articles(
    warehouse: Warehouse,
    records_df: DataFrame,
    precedence: Sequence[str] = ("brut_id",),
) -> WriteResult:
    """Clean and append the first valid record for each new URL, assigning it a new ID.

    Existing URLs are dropped before any cleaning, and bodies are cleaned only after deduplication.
    """
    with warehouse.transaction():
        new_df = warehouse.unseen(
            _with_trimmed_url(records_df), "url_source", ARTICLES_TABLE
        )
        deduplicated_df = first_per_key(
            filter_valid_records(new_df), ["url_source"], precedence
        )
        output_columns = {
            "resume": null_if_empty("resume"),
            "image_url": null_if_empty("image_url"),
            "date_publication": parse_publication_date(col("date_publication_str")),
            "date_scraping": col("date_collecte"),
        }
        cleaned_df = with_pushdown_barrier(
            deduplicated_df, "resume", clean_paragraphs(col("resume"))
        )
        articles_df = materialize(cleaned_df.withColumns(output_columns))
        with_ids_df = with_unique_id(
            articles_df, "article_id", start=warehouse.next_id(ARTICLES_TABLE)
        )
        return warehouse.append(ARTICLES_TABLE, with_ids_df)


def load_records(warehouse: Warehouse, records_df: DataFrame) -> LoadReport:
    """Write a batch of scraped records to the landing zone, then store its new articles."""
    landed_df = LandingZone(warehouse.spark, warehouse.root, "articles_bruts").land(
        records_df
    )
    write_result = store_articles(warehouse, landed_df)
    return report_load(warehouse, ARTICLES_TABLE, write_result.count, rejected=0)


def feed(
    records_df: DataFrame,
    source: str | None = None,
    offset: int = 0,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return one page of articles per source in arrival order, with the source's ``total``.

    The first valid record for each URL is kept. Pagination runs without the article bodies, so
    only the bodies on the requested page are cleaned.
    """
    metadata_df = filter_valid_records(records_df.drop("resume", "image_url"))
    entries_df = materialize(first_per_key(metadata_df, ["url_source"], ["brut_id"]))
    if source is not None:
        entries_df = entries_df.filter(col("nom_source") == source)
    totals_df = entries_df.groupBy("nom_source").agg(count("*").alias("total"))
    page_df = paginate(entries_df, ["brut_id"], offset, page_size, within="nom_source")
    page_with_totals_df = materialize(page_df.join(totals_df, "nom_source"))
    articles_df = records_df.select("brut_id", "resume").join(
        broadcast_if_small(page_with_totals_df), "brut_id"
    )
    cleaned_body = clean_paragraphs(col("resume"))
    published_at = parse_publication_date(col("date_publication_str"))
    return with_pushdown_barrier(
        articles_df.dropDuplicates(["brut_id"]), "resume", cleaned_body
    ).select(
        "nom_source",
        col("rang").cast("int"),
        "total",
        "url_source",
        "titre",
        truncate_text(col("resume"), EXCERPT_LENGTH).alias("extrait"),
        published_at.cast("date").alias("jour_publication"),
    )


def _with_trimmed_url(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("url_source", strip("url_source"))
