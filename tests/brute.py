"""Plain-Python restatements of the ingest rules, used to check the Spark parsers.

They parse every stored document with the standard library one at a time - slow, but
independent of Spark's parsers.
"""

from __future__ import annotations

import datetime as dt
import email.utils
import hashlib
import json
import re
import xml.etree.ElementTree as ET

ATOM = "{http://www.w3.org/2005/Atom}"
TOKEN = re.compile(r"[a-z0-9_]+")


def tokens(text):
    return [] if text is None else TOKEN.findall(text.lower())


def _text(el):
    if el is None:
        return None
    return "".join(el.itertext())


def feed_items(fetch_id, xml):
    """(kind, items) of one stored feed document; kind is None when it does not parse."""
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return None, []
    items = []
    if root.tag == "rss":
        channel = root.find("channel")
        if channel is None:
            return None, []
        for item in channel.findall("item"):
            desc = item.find("description")
            pub = _text(item.find("pubDate"))
            try:
                published = (email.utils.parsedate_to_datetime(pub).astimezone(dt.timezone.utc)
                             .replace(tzinfo=None)) if pub else None
            except (TypeError, ValueError):
                published = None
            items.append((_text(item.find("title")), _text(item.find("link")),
                          None if desc is None else _text(desc), published))
        return "rss", items
    if root.tag in (f"{ATOM}feed", "feed"):
        ns = ATOM if root.tag.startswith(ATOM) else ""
        for entry in root.findall(f"{ns}entry"):
            link = entry.find(f"{ns}link")
            summary = entry.find(f"{ns}summary")
            upd = _text(entry.find(f"{ns}updated"))
            try:
                published = (dt.datetime.fromisoformat(upd.replace("Z", "+00:00"))
                             .astimezone(dt.timezone.utc).replace(tzinfo=None)) if upd else None
            except ValueError:
                published = None
            items.append((_text(entry.find(f"{ns}title")),
                          None if link is None else link.get("href"),
                          None if summary is None else _text(summary), published))
        return "atom", items
    return None, []


def news_rows(feed_docs):
    """News rows ``(id, fetch_id, pos, company, title, link, description, published)``."""
    rows = []
    for fetch_id, company, fetched_at, xml in feed_docs:
        _, items = feed_items(fetch_id, xml)
        for pos, (title, link, desc, published) in enumerate(items):
            description = desc if desc is not None else (title if title is not None else "")
            rows.append((hashlib.sha256(f"{fetch_id}:{pos}".encode()).hexdigest(), fetch_id, pos,
                         company.strip(" ").upper(), title, link, description, published))
    return rows


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_json(text):
    """The parsed value, or raises ValueError for malformed text or a repeated key."""
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)


def _get(obj, path):
    for part in path:
        if not isinstance(obj, dict) or part not in obj:
            return None, False
        obj = obj[part]
    return obj, True


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


REQUIRED = (
    (("id_str",), str), (("text",), str), (("retweeted",), bool), (("retweet_count",), int),
    (("user", "followers_count"), int), (("user", "lang"), str),
    (("place", "country_code"), str), (("place", "place_type"), str),
    (("place", "full_name"), str), (("place", "name"), str),
)


def city_state(place_type, name, full_name):
    full = re.sub(r"(\s*,\s*)+\Z", "", full_name or "")
    parts = re.split(r"\s*,\s*", full)
    if len(parts) == 2 and parts[0] == (name or "") and (place_type or "") == "city":
        return parts[0], parts[1]
    return "", ""


def raw_post(line):
    """(post tuple, None) for a valid line, else (None, reason)."""
    try:
        v = parse_json(line)
    except (ValueError, RecursionError):
        return None, "malformed"
    if not isinstance(v, dict):
        return None, "not_object"
    if "delete" in v or "limit" in v:
        return None, "notice"
    values = []
    for path, typ in REQUIRED:
        value, present = _get(v, path)
        if not present or value is None:
            return None, "missing_field"
        values.append((value, typ))
    for value, typ in values:
        ok = _is_int(value) if typ is int else (
            isinstance(value, bool) if typ is bool else isinstance(value, str))
        if not ok:
            return None, "wrong_type"
    place = v["place"]
    city, state = city_state(place["place_type"], place["name"], place["full_name"])
    created = v.get("created_at")
    try:
        ts = (dt.datetime.strptime(created, "%a %b %d %H:%M:%S %z %Y")
              .astimezone(dt.timezone.utc).replace(tzinfo=None)) if isinstance(created, str) else None
    except ValueError:
        ts = None
    tags = []
    entities = v.get("entities")
    hashtags = entities.get("hashtags") if isinstance(entities, dict) else None
    if isinstance(hashtags, list):
        for h in hashtags:
            t = h.get("text") if isinstance(h, dict) else None
            if isinstance(t, str) and t != "":
                tags.append(t)
    post = (v["id_str"], ts, v["text"], v["retweet_count"], v["user"]["followers_count"],
            v["user"]["lang"], tuple(sorted(set(tags))), v["retweeted"], place["country_code"],
            state, city)
    return post, None


def article_rows(responses):
    """Article rows of stored replies, as articles_from_json defines them."""
    rows = []
    for request_id, requested_at, _q, text in responses:
        try:
            v = parse_json(text)
        except (ValueError, RecursionError):
            continue
        if not isinstance(v, dict):
            continue
        docs = v["docs"] if "docs" in v else (
            v["response"].get("docs") if isinstance(v.get("response"), dict) else None)
        if not isinstance(docs, list):
            continue
        for pos, d in enumerate(docs):
            def field(*path):
                value, _ = _get(d, path)
                if value is None or isinstance(value, (dict, list)):
                    return None
                return value if isinstance(value, str) else json.dumps(value)

            pub = field("pub_date")
            try:
                day = (dt.datetime.strptime(pub, "%Y-%m-%dT%H:%M:%S%z")
                       .astimezone(dt.timezone.utc).date()) if pub else None
            except ValueError:
                day = None
            rows.append((request_id, requested_at, pos, field("_id"), day, field("headline", "main"),
                         field("abstract"), field("lead_paragraph"), field("news_desk"),
                         field("byline", "original")))
    return rows
