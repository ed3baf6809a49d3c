"""Row-by-row Python reference implementation of the news jobs, using the stdlib HTML parser."""

import re
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser
from urllib.parse import urlsplit

from riskloom.functions.dates import MONTH_NAMES
from riskloom.ingest.scraping import ARTICLE_PATH_PATTERN

BOILERPLATE_TAGS = ("aside", "nav", "figure")


@dataclass
class Element:
    name: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def descendants(self, skip_tags=()):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.name not in ("script", "style", *skip_tags):
                yield child
                yield from child.descendants(skip_tags)

    def all(self, name, skip_tags=()):
        return [
            node
            for node in self.descendants(skip_tags)
            if getattr(node, "name", "") == name
        ]

    def first(self, name, predicate=bool):
        return next(filter(predicate, self.all(name)), Element())

    def get(self, attribute):
        return self.attributes.get(attribute) or ""

    def texts(self, skip_tags=()):
        nodes = self.descendants(skip_tags)
        return [node.strip() for node in nodes if type(node) is str and node.strip()]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(element := Element(tag, dict(reversed(attrs))))
        if tag not in ("meta", "br", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        open_tags = [element.name for element in self.open]
        if tag in open_tags:
            del self.open[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
        self.handle_comment("")

    def handle_comment(self, data):
        self.open[-1].children.append(Element())

    def handle_data(self, data):
        siblings = self.open[-1].children
        siblings.append(
            (siblings.pop() if siblings and type(siblings[-1]) is str else "") + data
        )


def parse(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def plain_text(html):
    return " ".join(" ".join(parse(html).texts()).split())


def parse_publication_date(text):
    text = (text or "").strip()
    months = {name: month for month, names in MONTH_NAMES.items() for name in names}
    if len(words := text.lower().split()) == 3:
        text = f"{words[0]}/{months.get(words[1])}/{words[2]}"
    for date_format in ("%d/%m/%Y", "%Y-%m-%d", "%Y-%m-%dT%X", "%Y-%m-%dT%X%z"):
        with suppress(ValueError):
            return datetime.strptime(text, date_format).replace(tzinfo=None)
    return None


def get_fetched_pages(pages, page_type):
    fetched = (
        page
        for page in pages
        if page["genre"] == page_type and page["statut_http"] == 200
    )
    return [
        page for _, page in sorted({page["page_id"]: page for page in fetched}.items())
    ]


def extract_links(pages):
    for page in get_fetched_pages(pages, "liste"):
        url = urlsplit(page["url"])
        base_url = f"{url.scheme}://{url.netloc}" if url.scheme and url.netloc else ""
        hrefs = dict.fromkeys(
            anchor.get("href") for anchor in parse(page["html"]).all("a")
        )
        paths = [href for href in hrefs if re.match(ARTICLE_PATH_PATTERN, href)]
        for rank, path in enumerate(paths, 1):
            yield {
                "page_id": page["page_id"],
                "rang": rank,
                "visite_id": page["visite_id"],
                "url_article": base_url + path,
            }


def extract_articles(pages):
    for page in get_fetched_pages(pages, "article"):
        root = parse(page["html"])
        metadata = {
            tag.get("property"): tag.get("content")
            for tag in reversed(root.all("meta"))
        }
        get_meta = Element(attributes=metadata).get
        time_tag = root.first("time")
        body = root.first("div", lambda div: "article-content" in div.get("class"))
        paragraph_texts = [
            p.texts(BOILERPLATE_TAGS) for p in body.all("p", BOILERPLATE_TAGS)
        ]
        paragraphs = [
            " ".join(texts) for texts in paragraph_texts if len("".join(texts)) > 30
        ]
        title = (
            " ".join(" ".join(root.first("h1").texts()).split())
            or get_meta("og:title").strip()
        )
        raw_date = (
            get_meta("article:published_time")
            or get_meta("og:updated_time")
            or time_tag.get("datetime")
        )
        if title.lower() not in ("", "page introuvable", "erreur 404"):
            yield {
                "page_id": page["page_id"],
                "url_source": page["url"],
                "nom_source": (urlsplit(page["url"]).hostname or "").removeprefix(
                    "www."
                ),
                "titre": title,
                "resume": "\n\n".join(paragraphs) or get_meta("og:description").strip(),
                "image_url": get_meta("og:image").strip(),
                "date_publication_str": raw_date or " ".join(time_tag.texts()),
            }


def deduplicate_articles(records, id_column="brut_id", order=None):
    articles = {}
    for record in sorted(records, key=order or (lambda row: row[id_column])):
        url = (record["url_source"] or "").strip()
        title = plain_text(record["titre"])
        paragraphs = map(plain_text, (record["resume"] or "").split("\n\n"))
        if url and title and url not in articles:
            articles[url] = {
                "url_source": url,
                id_column: record[id_column],
                "titre": title[:500],
                "nom_source": record["nom_source"] or "",
                "resume": "\n\n".join(filter(None, paragraphs)) or None,
                "image_url": record["image_url"] or None,
                "date_publication": parse_publication_date(
                    record["date_publication_str"]
                ),
                "date_scraping": record["date_collecte"],
            }
    return list(articles.values())


def scrape_articles(pages, links_per_listing=15):
    first_fetch = {
        (p["visite_id"], p["url"]): p
        for p in reversed(get_fetched_pages(pages, "article"))
    }
    top_links = [
        link for link in extract_links(pages) if link["rang"] <= links_per_listing
    ]
    article_pages = filter(
        None,
        (
            first_fetch.get((link["visite_id"], link["url_article"]))
            for link in top_links
        ),
    )
    records = [
        {**page, **record}
        for page in article_pages
        for record in extract_articles([page])
    ]
    return deduplicate_articles(records, "page_id")
