"""Stored company news feeds (RSS 2.0 or Atom documents) to one news row per item.

Documents are parsed with Spark's built-in ``from_xml``: entities are decoded, CDATA is kept
verbatim, HTML inside text is kept and nothing is trimmed (``ignoreSurroundingSpaces`` off).
A document that is not well-formed lands in ``_corrupt_record``; one whose root element is
neither ``rss`` nor ``feed`` (for example an HTML error page) is not a feed either. Both
count as unparsed and give no items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.text import has_visible_char, utc_timestamp, with_value_once
from textpulse.session import checkpoint_root

# The corrupt-record field must come last: placed first, it shifts the other fields.
FEED_SCHEMA = (
    "channel struct<item: array<struct<title: string, link: string, description: string, "
    "pubDate: string>>>, "
    "entry array<struct<title: string, link: array<struct<_href: string, _rel: string>>, "
    "summary: string, "
    "updated: string>>, "
    "_corrupt_record string"
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# One piece of what may stand before the root element: an XML declaration or other processing
# instruction, a comment, or a doctype with or without declarations of its own. Pieces are taken
# off one by one, so their number doesn't matter.
BEFORE_ROOT = ("(?s)\\G\\s*+(?:<\\?.*?\\?>|<!--.*?-->|"
               "<!DOCTYPE[^>\\[]*+(?:\\[.*?\\]\\s*+)?>)")
ROOT_ELEMENT = "^\\s*+<([A-Za-z_][-A-Za-z0-9_.:]*)"

# What may follow the root element.
AFTER_ROOT = "(?s)<!--.*?-->|<\\?.*?\\?>"

# RSS dates look like "Sun, 03 Mar 2024 18:18:49 GMT", or end in an offset such as "+0000";
# seconds may be missing. The day name is cut off first, because Spark parses no day-of-week names.
# Years may have two digits.
RFC822_FORMATS = ("d MMM yyyy HH:mm[:ss] z", "d MMM yyyy HH:mm[:ss] Z",
                  "d MMM yy HH:mm[:ss] z", "d MMM yy HH:mm[:ss] Z")

ITEM_TYPE = ("array<struct<title: string, link: string, description: string, "
             "published: timestamp>>")

NEWS_COLUMNS = ("id", "fetch_id", "pos", "company", "fetched_at", "title", "link",
                "description", "published")


def company_symbol(col: Column) -> Column:
    """Ticker symbol as stored by the fetcher, with spaces trimmed and upper-cased."""
    return F.upper(F.trim(col))


def _rfc822(col: Column) -> Column:
    stripped = F.regexp_replace(col, "^\\s*[A-Za-z]{3},\\s*", "")
    return F.coalesce(*(F.try_to_timestamp(stripped, F.lit(f)) for f in RFC822_FORMATS))


def _without_prefix(xml: Column, root: Column) -> Column:
    """The document with the root's namespace prefix taken off every tag that has it. CDATA
    sections hold text, so they stay as they are."""
    tag = F.concat(F.lit("(?s)(<!\\[CDATA\\[.*?\\]\\]>)|(</?)"), F.substring_index(root, ":", 1),
                   F.lit(":"))
    return F.when(root.contains(":"), F.regexp_replace(xml, tag, F.lit("$1$2"))).otherwise(xml)


def _ends_at_root(xml: Column, root: Column) -> Column:
    """Whether nothing but comments and white space follows the root element."""
    last = F.regexp_replace(F.substring_index(xml, "</", -1), AFTER_ROOT, "")
    closed = F.rtrim(F.regexp_replace(last, "\\s+", " "))
    return F.when(xml.contains("</"), F.replace(closed, F.lit(" "), F.lit(""))
                  == F.concat(root, F.lit(">"))).otherwise(closed.endswith("/>"))


def _link(links: Column) -> Column:
    """The entry's own page: the link without a relation or with ``alternate``, else the first."""
    own = F.filter(links, lambda x: F.coalesce(x["_rel"], F.lit("alternate")) == "alternate")
    return F.coalesce(F.get(own, 0), F.get(links, 0))["_href"]


def _kind(doc: Column, root: Column) -> Column:
    well_formed = doc["_corrupt_record"].isNull()
    return (F.when(well_formed & (root == "rss") & doc["channel"].isNotNull(), F.lit("rss"))
            .when(well_formed & (root == "feed"), F.lit("atom")))


def _rss_item(item: Column) -> Column:
    return F.struct(item["title"].alias("title"), item["link"].alias("link"),
                    item["description"].alias("description"),
                    _rfc822(item["pubDate"]).alias("published"))


def _atom_item(entry: Column) -> Column:
    return F.struct(entry["title"].alias("title"), _link(entry["link"]).alias("link"),
                    entry["summary"].alias("description"),
                    utc_timestamp(entry["updated"]).alias("published"))


def _items(doc: Column, kind: Column) -> Column:
    rss_items = F.transform(doc["channel"]["item"], _rss_item)
    atom_items = F.transform(doc["entry"], _atom_item)
    empty = F.array().cast(ITEM_TYPE)
    return (F.when(kind == "rss", F.coalesce(rss_items, empty))
            .when(kind == "atom", F.coalesce(atom_items, empty))
            .otherwise(empty))


def parse_feed_docs(feed_docs: DataFrame) -> DataFrame:
    """One row per stored document with ``kind`` (rss, atom or null) and its ``items``.

    Each item is ``(title, link, description, published)``; ``description`` is null when the
    element is missing. Unparsed documents have a null ``kind`` and no items. Each document
    is parsed once (see :func:`textpulse.functions.text.with_value_once`).
    """
    keyed = feed_docs.select(
        "fetch_id", company_symbol(F.col("company")).alias("company"), "fetched_at",
        F.regexp_extract(F.regexp_replace(F.col("xml"), BEFORE_ROOT, ""), ROOT_ELEMENT, 1)
        .alias("_name"), "xml")
    keyed = keyed.select(
        "fetch_id", "company", "fetched_at",
        F.when(_ends_at_root(F.col("xml"), F.col("_name")),
               F.substring_index("_name", ":", -1)).alias("_root"),
        _without_prefix(F.col("xml"), F.col("_name")).alias("xml"))
    docs = with_value_once(keyed, F.from_xml(F.col("xml"), FEED_SCHEMA, XML_OPTIONS), "_doc")
    kind = _kind(F.col("_doc"), F.col("_root"))
    with_kind = docs.withColumn("kind", kind)
    return with_kind.select("fetch_id", "company", "fetched_at", "kind",
                            _items(F.col("_doc"), F.col("kind")).alias("items"))


#: Per element that holds an item: its fields, and how they become an item.
ITEM_ELEMENTS = {
    "item": ("title string, link string, description string, pubDate string", _rss_item),
    "entry": ("title string, link array<struct<_href: string, _rel: string>>, summary string, "
              "updated string", _atom_item),
}


def feed_items(feed_docs: DataFrame) -> DataFrame:
    """News rows plus ``description_element`` (the raw element, null when missing)."""
    return items_of(parse_feed_docs(feed_docs))


def items_of(docs: DataFrame) -> DataFrame:
    """News rows of documents already parsed by :func:`parse_feed_docs`."""
    return _news_rows(docs.select("fetch_id", "company", "fetched_at",
                                  F.posexplode("items").alias("pos", "item")))


def _news_rows(placed: DataFrame) -> DataFrame:
    item = F.col("item")
    return placed.select(
        F.sha2(F.concat_ws(":", F.col("fetch_id").cast("string"), F.col("pos").cast("string")),
               256).alias("id"),
        "fetch_id", "pos", "company", "fetched_at",
        item["title"].alias("title"),
        item["link"].alias("link"),
        F.coalesce(item["description"], item["title"], F.lit("")).alias("description"),
        item["published"].alias("published"),
        item["description"].alias("description_element"))


def news_from_feeds(feed_docs: DataFrame) -> DataFrame:
    """One news row per RSS item or Atom entry of every parsed document.

    ``id`` is the lower-case hex SHA-256 of ``"<fetch_id>:<pos>"``, so identical items in
    different fetches stay distinct and a re-run gives the same ids. A missing description
    falls back to the title, or '' when that is missing too; an empty one stays ''.
    """
    return feed_items(feed_docs).select(*NEWS_COLUMNS)


def news_from_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """News rows of feed files stored as ``<folder>/company=<symbol>/<fetch_id>.xml``, as
    :func:`news_from_feeds` gives them for a table. A file's time of change is its ``fetched_at``.

    Items are read one after another, so a file may be larger than a task's memory. Files that
    are not well-formed give no rows. Items count wherever they stand in a file; Atom elements
    must have no namespace prefix.
    """
    checkpoint_root(spark)
    parsed = None
    for tag, (fields, item) in ITEM_ELEMENTS.items():
        rows = (spark.read.schema(f"{fields}, _corrupt_record string, company string")
                .options(**XML_OPTIONS, rowTag=tag, multiLine="true").xml(folder))
        names = [name for name in rows.columns if name not in ("_corrupt_record", "company")]
        rows = rows.select(
            F.col("_metadata.file_path").alias("file"),
            company_symbol(F.col("company")).alias("company"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.monotonically_increasing_id().alias("place"),
            F.col("_corrupt_record").isNotNull().alias("broken"),
            F.struct(*names).alias("item")).withColumn("item", item(F.col("item")))
        parsed = rows if parsed is None else parsed.unionByName(rows)
    parsed = parsed.checkpoint()
    # A file is read by one task, so its items have consecutive places.
    files = (parsed.groupBy("file").agg(F.min("place").alias("first"), F.max("broken").alias("bad"))
             .where("NOT bad"))
    name = F.regexp_extract("file", "([0-9]+)\\.xml$", 1)
    return _news_rows(parsed.join(files, "file").select(
        name.try_cast("bigint").alias("fetch_id"), "company", "fetched_at",
        (F.col("place") - F.col("first")).cast("int").alias("pos"), "item")).select(*NEWS_COLUMNS)


def feed_parse_report(feed_docs: DataFrame) -> DataFrame:
    """Per company: fetches, unparsed, empty documents, items, and items lacking a usable
    description (element missing, or holding no character above U+0020)."""
    docs = parse_feed_docs(feed_docs)
    items = F.col("items")
    per_doc = docs.select(
        "company",
        F.col("kind").isNull().alias("unparsed"),
        (F.col("kind").isNotNull() & (F.size(items) == 0)).alias("empty"),
        F.size(items).alias("n_items"),
        F.size(F.filter(items, lambda i: i["description"].isNull())).alias("n_missing"),
        F.size(F.filter(items, lambda i: i["description"].isNotNull()
                        & ~has_visible_char(i["description"]))).alias("n_blank"))
    return per_doc.groupBy("company").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("unparsed").alias("unparsed"),
        F.count_if("empty").alias("empty"),
        F.sum("n_items").cast("bigint").alias("items"),
        F.sum("n_missing").cast("bigint").alias("no_description"),
        F.sum("n_blank").cast("bigint").alias("blank_description"))


def news_descriptions(news: DataFrame) -> DataFrame:
    """``(id, company, description)`` of items whose description has a visible character;
    the description is returned exactly, untrimmed."""
    return (news.where(has_visible_char(F.col("description")))
            .select("id", "company", "description"))


def docs_for_company(feed_docs: DataFrame, symbols: DataFrame | list[str]) -> DataFrame:
    """Stored documents fetched for the given symbols, compared trimmed and upper-cased.

    Documents are selected before they are parsed. A list becomes a filter; a one-column frame
    ``symbol`` is deduplicated and joined."""
    company = company_symbol(F.col("company"))
    if isinstance(symbols, list):
        return feed_docs.where(company.isin([s.strip(" ").upper() for s in symbols]))
    wanted = symbols.select(company_symbol(F.col("symbol")).alias("_symbol")).distinct()
    return feed_docs.join(wanted, company == wanted["_symbol"], "left_semi")
