"""Compare the news jobs with plain Python reference implementations. All data is synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from riskloom.functions.literals import small_table
from riskloom.functions.markup import clean_text
from riskloom.ingest import articles, scraping, weather, weekly
from riskloom.plans import news
from riskloom.plans import weather as weather_jobs
from tests import plain_news
from tests.results import assert_same_rows, collect_by_key, collect_dicts, values
from tests.rows import (
    make_weather_response,
    make_dataframe,
    make_raw_article,
    read_stored_rows,
    make_web_page,
    write_tables,
)

SITE = "https://www.news.example"
PROSE = "A sentence that is long enough to count as prose."


def path(slug):
    return f"/actualites/actualites-sante/article-number-{slug}"


def make_listing_page(page_id, *slugs, **overrides):
    anchors = "".join(f'<a href="{path(slug)}">more</a>' for slug in slugs)
    return make_web_page(
        page_id, anchors, genre="liste", url=f"{SITE}/actualites", **overrides
    )


def make_article_page(page_id, slug, title, **overrides):
    return make_web_page(
        page_id, f"<h1>{title}</h1>", url=SITE + path(slug), **overrides
    )


# Deliberately irregular markup to exercise parser edge cases.
EDGE_CASE_PAGES = [
    *2 * [make_listing_page(1, "a", "b", "a", "c", "d", "e")],
    make_listing_page(2, "a", "c", visite_id=2),
    make_listing_page(3, "unreached", statut_http=500),
    make_web_page(4, None, genre="liste"),
    make_web_page(
        5,
        f"""<A\nTITLE='a > b' HREF='{path("f")}?x=1&amp;region=2&y=3#top'></A>
        <a href={path("g")}>bare</a> <a href=" {path("padded")}"> <a data-href="{path("data")}">
        <abbr href="{path("abbr")}"> <!-- <a href="{path("comment")}"> --> <a href> <a>
        <SCRIPT>"<a href='{path("script")}'>"</SCRIPT > <a href="{path("h").upper()}">
        <a title="<!--" href = "&#47;{path("i")[1:]}"/>""",
        genre="liste",
        url="listing without host",
    ),
    make_article_page(11, "a", "Second fetch"),
    *2 * [make_article_page(10, "a", "First &lt;b&gt;fetch&lt;/b&gt; &amp;amp; more")],
    make_article_page(12, "b", "ERREUR  404"),
    make_article_page(13, "b", "Hidden by the error page"),
    make_article_page(14, "c", "&lt;br&gt;"),
    make_article_page(15, "c", "Found by a later visit", visite_id=2),
    make_article_page(16, "a", "Never overwrites", visite_id=2),
    make_article_page(17, "d", "Fetched in another visit", visite_id=3),
    make_article_page(18, "e", "Failed fetch", statut_http=None),
    make_article_page(19, "unreached", "No link leads here"),
    make_web_page(20, None),
    make_web_page(
        21,
        f"""<meta property="og:image"><meta property="og:image" content="second">
        <META CONTENT=" Fall  back " PROPERTY='og:title'><h1>&nbsp;<!-- x --></h1><h1>Second</h1>
        <meta property="og:description" content=" Summary ">
        <time datetime="">3 <b>mai</b>\n2026</time>
        <meta property="article:published_time" content="">
        <section class="article-content"><p>{PROSE}</p></section>
        <div class="article-content"/><p>{PROSE}</p>""",
        url="https://user@www.www.news.example:8080/21",
    ),
    make_web_page(
        22,
        f"""<h1> 2 <3 and<br/>a < b <style>h1 {{}}</style></h1><div><p>Before. {PROSE}</p>
        <DIV class="x my-article-content-y"><div><div></div><p>Nested. {PROSE}</p></div>
        <aside><aside></aside><p>Aside. {PROSE}</p></aside><pre>{PROSE}</pre>
        <p>{"x" * 15} <b>{"y" * 15}</b></p><p>{"x" * 30}&eacute;</p>
        <p>Caption<figure>dropped</figure>gone.  {PROSE}<script>"</div>"</script></p>
        </DIV><p>After. {PROSE}</p></div><meta property="og:updated_time" content=" 2026-01-02">""",
    ),
]

EDGE_CASE_RECORDS = [
    make_raw_article(5, url_source="u", titre="Later"),
    *2
    * [
        make_raw_article(
            3,
            url_source="\xa0u\n",
            titre="First valid",
            date_collecte=datetime(2025, 3, 3),
        )
    ],
    make_raw_article(2, url_source="u", titre="<b> </b>&nbsp;<!-- title -->"),
    make_raw_article(
        6, url_source="U", titre="😀" * 499 + " cut here", image_url="", nom_source=None
    ),
    make_raw_article(7, url_source=None),
    make_raw_article(8, titre=None),
    make_raw_article(
        9,
        titre='<a title="a > b">IMC</a> < 25 <3 &amp;lt; &eacute &#x2026; &nope;',
        nom_source="",
    ),
    make_raw_article(
        10,
        resume="<p>One</p>\n\n\n<br>\n\nTwo&#10;&#10;lines\n \nmore\n\n",
        image_url=" ",
    ),
    make_raw_article(
        11, resume="<script>gone</script>", date_publication_str="3 déc 2025"
    ),
    make_raw_article(12, resume="é" * 120),
    make_raw_article(13, resume="word " * 50_000),
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    tmp_dir = tmp_path_factory.mktemp("news")
    responses = [
        make_weather_response(1),
        make_weather_response(2, statut_http=500, date_collecte=datetime(2024, 6, 2)),
    ]
    return write_tables(
        tmp_dir,
        pages_web=EDGE_CASE_PAGES,
        articles_bruts=EDGE_CASE_RECORDS,
        meteo_brute=responses,
    )


def test_link_extraction_matches_reference(spark, data_dir):
    expected = list(plain_news.extract_links(read_stored_rows(data_dir, "pages_web")))
    assert_same_rows(
        collect_dicts(news.harvest_article_links(spark, data_dir)), expected
    )


def test_article_extraction_matches_reference(spark, data_dir):
    expected = list(
        plain_news.extract_articles(read_stored_rows(data_dir, "pages_web"))
    )
    assert_same_rows(collect_dicts(news.extract_articles(spark, data_dir)), expected)


@pytest.mark.parametrize("links", [15, 2])
def test_scrape_matches_reference(spark, data_dir, links):
    expected = plain_news.scrape_articles(
        read_stored_rows(data_dir, "pages_web"), links
    )
    assert_same_rows(
        collect_dicts(news.scrape_news(spark, data_dir, links_per_listing=links)),
        expected,
    )


def test_article_load_matches_reference(spark, data_dir):
    expected = plain_news.deduplicate_articles(
        read_stored_rows(data_dir, "articles_bruts")
    )
    assert_same_rows(collect_dicts(news.load_articles(spark, data_dir)), expected)


def test_publication_dates_match_reference(spark, data_dir):
    records = read_stored_rows(data_dir, "articles_bruts")
    date_strings = {row["brut_id"]: row["date_publication_str"] for row in records}
    expected = sorted(
        (key, plain_news.parse_publication_date(text))
        for key, text in date_strings.items()
    )
    parsed_df = news.parse_publication_dates(spark, data_dir)
    assert values(parsed_df, "brut_id", "date_publication") == expected


@pytest.mark.parametrize(("source", "offset", "size"), [(None, 0, 100), ("", 1, 2)])
def test_article_feed_matches_reference(spark, data_dir, source, offset, size):
    by_source = defaultdict(list)
    for article in plain_news.deduplicate_articles(
        read_stored_rows(data_dir, "articles_bruts")
    ):
        by_source[article["nom_source"]].append(article)
    expected = [
        {
            "nom_source": name,
            "rang": rank,
            "total": len(entries),
            "url_source": entry["url_source"],
            "titre": entry["titre"],
            "extrait": (body := entry["resume"] or "")[:120]
            + "..." * (len(body) > 120),
            "jour_publication": entry["date_publication"]
            and entry["date_publication"].date(),
        }
        for name, entries in by_source.items()
        for rank, entry in enumerate(entries, 1)
        if source in (None, name) and offset < rank <= offset + size
    ]
    assert_same_rows(
        collect_dicts(news.article_feed(spark, data_dir, source, offset, size)),
        expected,
    )


def test_weekly_counts_match_reference(spark, data_dir):
    def get_week_start(timestamp):
        return timestamp.date() - timedelta(days=timestamp.weekday())

    records, responses = (
        read_stored_rows(data_dir, name) for name in ("articles_bruts", "meteo_brute")
    )
    earliest_articles = plain_news.deduplicate_articles(
        records, order=lambda row: row["date_collecte"]
    )
    article_counts = Counter(
        get_week_start(row["date_scraping"]) for row in earliest_articles
    )
    history_df = weather_jobs.load_weather(spark, data_dir)
    weather_counts = Counter(map(get_week_start, values(history_df, "date_collecte")))
    expected = [
        {
            "semaine": week,
            "articles_inseres": article_counts[week],
            "articles_total": sum(
                n for load_week, n in article_counts.items() if load_week <= week
            ),
            "meteo_inseres": weather_counts[week],
            "meteo_total": sum(
                n for load_week, n in weather_counts.items() if load_week <= week
            ),
        }
        for week in {
            get_week_start(row["date_collecte"]) for row in records + responses
        }
    ]
    assert_same_rows(collect_dicts(news.weekly_refresh(spark, data_dir)), expected)


def test_clean_text_preserves_unclosed_tags_in_linear_time(spark):
    text = " ".join(200_000 * ['<a b="c"'])
    cleaned_df = small_table(spark, [(text,)], "text string").select(
        clean_text(col("text"))
    )
    assert cleaned_df.first()[0] == text


def test_query_parameter_with_html_entity_prefix_is_not_unescaped(spark):
    slug = "a?x=1&region=2&copy=3"
    links_df = scraping.extract_article_links(
        make_dataframe(spark, "pages_web", [make_listing_page(1, slug)])
    )
    assert values(links_df, "url_article") == [SITE + path(slug)]


def test_unclosed_paragraph_ends_at_next_paragraph(spark):
    html = f'<h1>T</h1><div class="article-content"><p>1 {PROSE}<p>2 {PROSE}</div><p>3 {PROSE}'
    [row] = collect_dicts(
        scraping.extract_articles(
            make_dataframe(spark, "pages_web", [make_web_page(1, html)])
        )
    )
    assert row["resume"] == f"1 {PROSE}\n\n2 {PROSE}"


def test_scrape_writes_to_landing_zone_and_rerun_inserts_nothing(spark, warehouse):
    pages_df = make_dataframe(spark, "pages_web", EDGE_CASE_PAGES)
    assert scraping.scrape(warehouse, pages_df) == scraping.ScrapeReport(10, 4, 3, 2)
    assert scraping.scrape(warehouse, pages_df) == scraping.ScrapeReport(10, 4, 3, 0)
    assert spark.read.text(f"{warehouse.root}/landing/articles_bruts/*").count() == 8


def test_article_load_is_insert_only_and_assigns_new_ids(spark, warehouse):
    first_report = articles.load_records(
        warehouse,
        make_dataframe(
            spark, "articles_bruts", [make_raw_article(5), make_raw_article(6)]
        ),
    )
    second_batch = [
        make_raw_article(1, url_source="https://news.example/5"),
        make_raw_article(2),
    ]
    second_report = articles.load_records(
        warehouse, make_dataframe(spark, "articles_bruts", second_batch)
    )
    assert [
        (report.inserted, report.total) for report in (first_report, second_report)
    ] == [(2, 2), (1, 3)]
    assert values(warehouse.read("articles"), "article_id", "brut_id") == [
        (1, 5),
        (2, 6),
        (3, 2),
    ]


class TestWeeklyRefresh:
    WEEKS = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 1, 27)]

    @pytest.fixture
    def data_dir(self, tables):
        week1_ts, week2_ts, week3_ts = (datetime(2025, 1, day) for day in (12, 13, 28))
        return tables(
            articles_bruts=[
                make_raw_article(1, url_source="u", date_collecte=week2_ts),
                make_raw_article(2, url_source="u", date_collecte=week1_ts),
                make_raw_article(3, date_collecte=week3_ts),
            ],
            meteo_brute=[
                make_weather_response(1, date_collecte=week2_ts),
                make_weather_response(2, date_collecte=week3_ts, donnees=""),
            ],
        )

    def test_backfill_matches_incremental_runs(self, spark, data_dir, warehouse):
        for week in self.WEEKS:
            incremental_df = news.weekly_refresh(
                spark, data_dir, warehouse.root, week, week
            )
        assert_same_rows(
            collect_dicts(incremental_df),
            collect_dicts(news.weekly_refresh(spark, data_dir)),
        )
        assert values(warehouse.read("articles"), "article_id", "brut_id") == [
            (1, 2),
            (2, 3),
        ]

    def test_missing_input_fails_only_the_affected_load(
        self, spark, data_dir, warehouse
    ):
        Path(data_dir, "articles_bruts.parquet").unlink()
        with pytest.raises(weekly.RefreshFailed, match="articles"):
            news.weekly_refresh(spark, data_dir, warehouse.root)
        assert warehouse.count(weather.HISTORY_TABLE) == 1

    def test_failed_load_is_isolated_and_recovers_on_retry(
        self, spark, data_dir, warehouse, fail_once
    ):
        fail_once("articles")
        with pytest.raises(weekly.RefreshFailed, match="articles"):
            news.weekly_refresh(spark, data_dir, warehouse.root)
        assert (
            warehouse.count("articles"),
            warehouse.count(weather.HISTORY_TABLE),
        ) == (0, 1)
        errors_df = warehouse.read(weekly.RUN_LOG_TABLE).dropna(subset=["erreur"])
        assert (
            "injected" in collect_by_key(errors_df, "chargement")["articles"]["erreur"]
        )

        counts_df = news.weekly_refresh(spark, data_dir, warehouse.root)
        last_week = collect_by_key(counts_df, "semaine")[self.WEEKS[-1]]
        assert (last_week["articles_total"], last_week["meteo_total"]) == (2, 1)
        assert (
            warehouse.count("articles"),
            warehouse.count(weather.HISTORY_TABLE),
        ) == (2, 1)
