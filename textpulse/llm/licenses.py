"""Licence notices in text, found by an ordered table of signature rules.

A text is read as words: runs of digits, letters and non-ASCII characters, with ASCII letters in
lower case. Every rule has a keyword, and its expression is tried only around places of that
word, so texts without licence words cost no more than splitting them. Rules overlap on purpose:
"licensed under the Apache License 2.0" holds a grant, a name and a version. A detection that
lies inside another one of equal or higher priority is dropped. Everything is a DataFrame plan,
without Python on the executors.
"""

from __future__ import annotations

import json
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import with_value_once
from textpulse.llm.tables import corpus_table
from textpulse.operators.scoring import repeated

#: What separates words, once ASCII letters are in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words before and after a keyword that its rules can see.
BEFORE, AFTER = 10, 24

#: Label, identifier and name of each licence, in words. Each name starts with a plain word.
LICENSES = (
    ("0bsd", "0bsd", "zero clause bsd(?: license)?"),
    ("afl-3.0", "afl 3 0", "academic free license(?: version)?(?: 3 0)?"),
    ("agpl", "agpl", "gnu affero general public license"),
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("apache-1.1", "apache 1 1", "apache (?:software )?licen[cs]e (?:version )?1 1"),
    ("apache-2.0", "apache 2 0", "apache (?:software )?licen[cs]e (?:version |v)?2(?: 0)?"),
    ("apsl-2.0", "apsl 2 0", "apple public source license(?: version)?(?: 2 0)?"),
    ("artistic", "artistic", "artistic license"),
    ("artistic-2.0", "artistic 2 0", "artistic license (?:version )?2 0"),
    ("beerware", "beerware", "beer ware license"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("bsd-2-clause", "bsd 2 clause", "simplified bsd license"),
    ("bsd-2-clause", "freebsd", "bsd 2 clause(?: simplified)? license"),
    ("bsd-3-clause", "bsd 3 clause", "new bsd license"),
    ("bsd-3-clause", "bsd new", "bsd 3 clause(?: new| revised)? license"),
    ("bsd-4-clause", "bsd 4 clause", "bsd 4 clause(?: original)? license"),
    ("bsl-1.0", "bsl 1 0", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "busl 1 1", "business source license(?: version)?(?: 1 1)?"),
    ("cc0-1.0", "cc0 1 0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl", "cddl 1 0", "common development and distribution license"),
    ("cecill", "cecill 2 1", "cecill(?: free software)? license"),
    ("cpl-1.0", "cpl 1 0", "common public license(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "ecl 2 0", "educational community license"),
    ("elastic-2.0", "elastic 2 0", "elastic license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "epl 1 0", "eclipse public license (?:version |v ?)?1 0"),
    ("epl-2.0", "epl 2 0", "eclipse public license(?: version| v)?(?: 2 0)?"),
    ("eupl-1.2", "eupl 1 2", "european union public licen[cs]e"),
    ("gfdl", "gfdl", "gnu free documentation license"),
    ("gpl", "gpl", "gnu general public license"),
    ("hpnd", "hpnd", "historical permission notice and disclaimer"),
    ("ijg", "ijg", "independent jpeg group license"),
    ("isc", "isc", "isc license"),
    ("lgpl", "lgpl", "gnu (?:lesser|library) general public license"),
    ("lppl", "lppl 1 3c", "latex project public license"),
    ("mit", "mit", "mit licen[cs]e"),
    ("mit", "expat", "expat license"),
    ("mit-0", "mit 0", "mit no attribution"),
    ("mpl-1.1", "mpl 1 1", "mozilla public license (?:version |v ?)?1 1"),
    ("mpl-2.0", "mpl 2 0", "mozilla public license(?: version| v)?(?: 2 0)?"),
    ("ms-pl", "ms pl", "microsoft public license"),
    ("ms-rl", "ms rl", "microsoft reciprocal license"),
    ("ncsa", "ncsa", "university of illinois(?: ncsa)? open source license"),
    ("odbl-1.0", "odbl 1 0", "open database license"),
    ("odc-by-1.0", "odc by 1 0", "open data commons attribution license"),
    ("ofl-1.1", "ofl 1 1", "sil open font license"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "osl 3 0", "open software license(?: version)?(?: 3 0)?"),
    ("php-3.01", "php 3 01", "php license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "psf 2 0", "python software foundation license"),
    ("qpl-1.0", "qpl 1 0", "q public license"),
    ("ruby", "ruby", "ruby license"),
    ("sspl-1.0", "sspl 1 0", "server side public license"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "upl 1 0", "universal permissive license"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c software(?: notice and)? license"),
    ("wtfpl", "wtfpl", "do what the fuck you want to public license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zpl 2 1", "zope public license"),
)

#: Versions of the licences whose names differ only by them.
GNU_VERSIONS = {"gpl": ("1.0", "2.0", "3.0"), "lgpl": ("2.0", "2.1", "3.0"), "agpl": ("1.0", "3.0"),
                "gfdl": ("1.1", "1.2", "1.3")}
CREATIVE_COMMONS = {"by": "attribution", "by-sa": "attribution share ?alike",
                    "by-nc": "attribution non ?commercial",
                    "by-nd": "attribution no ?deriv(?:ative)?s",
                    "by-nc-sa": "attribution non ?commercial share ?alike",
                    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: How a licence is referred to: priority (0 is highest), confidence, whether by identifier or by
#: name, and what surrounds it. The line break stands before the keyword.
FORMS = (
    (0, 1.0, "identifier", "spdx license identifier \n{}"),
    (1, 0.9, "identifier", "(?:opensource|spdx) org licenses? \n{}"),
    (1, 0.9, "name", "(?:licensed|released|distributed|published|available|provided|covered) "
                     "under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?\n{}"),
    (2, 0.7, "name", "\n{}"),
)

#: Phrases of licence texts and notices that name no licence themselves.
PHRASES = (
    ("mit", 1, 0.9, "permission is \nhereby granted free of charge to any person obtaining a copy"),
    ("isc", 1, 0.9, "permission to use copy modify and or \ndistribute this software for any "
                    "purpose with or without fee"),
    ("bsd", 1, 0.8, "\nredistribution and use in source and binary forms with or without "
                    "modification are permitted"),
    ("apache-2.0", 1, 0.9, "www \napache org licenses license 2 0"),
    ("gpl", 1, 0.8, "www \ngnu org (?:licenses|copyleft)(?: gpl)?"),
    ("unlicense", 1, 0.9, "free and \nunencumbered software released into the public domain"),
    ("public-domain", 2, 0.6, "(?:in|into|to) the public \ndomain"),
    ("proprietary", 2, 0.6, "\nproprietary and confidential"),
    ("copyright", 3, 0.4, "\ncopyright (?:c )?(?:19|20)[0-9][0-9]"),
    ("copyright", 3, 0.4, "\ncopyrighted (?:by|material)"),
)

#: Phrases whose every place is reported, whatever stands around them.
BASE = (
    ("cc-by", 3, 0.6, "\ncc by"),
    ("gpl", 3, 0.6, "general \npublic license"),
    ("reserved", 3, 0.4, "all \nrights reserved"),
)

RULES = ("array<struct<rule int, label string, priority int, confidence double, keyword string, "
         "literal string, pattern string, base boolean>>")

ROW = ("key", "h1", "h2")


def versioned_licenses() -> list[tuple[str, str, str]]:
    """The licences of ``LICENSES`` and one more entry for each version of a family."""
    found = list(LICENSES)
    names = {label: name for label, _, name in LICENSES}
    for family, versions in GNU_VERSIONS.items():
        for version in versions:
            words = version.replace(".", " ").removesuffix(" 0")
            number = words + ("(?: 0)?" if version.endswith(".0") else "")
            found += [(f"{family}-{version}", f"{family} {number}",
                       f"{names[family]} (?:as published by the free software foundation )?"
                       f"(?:either )?(?:version |v ?)?{number}"),
                      (f"{family}-{version}", f"{family}v{words}",
                       f"{family} (?:version |v ?)?{number}")]
    for kind, name in CREATIVE_COMMONS.items():
        short = "cc " + kind.replace("-", " ")
        for version in CREATIVE_COMMONS_VERSIONS:
            number = version.replace(".", " ")
            found += [(f"cc-{kind}-{version}", f"{short} {number}", f"{short} {number}"),
                      (f"cc-{kind}-{version}", f"{short} {number}",
                       f"creative commons {name}(?: license)? {number}")]
    return found


def signature_rules() -> list[dict]:
    """Every rule, in order, with the fields of ``RULES``. ``literal`` is the plain text that the
    pattern needs from its keyword on."""
    signatures = [(label, priority, confidence, pattern, True)
                  for label, priority, confidence, pattern in BASE]
    signatures += [(label, priority, confidence, pattern, False)
                   for label, priority, confidence, pattern in PHRASES]
    for label, identifier, name in versioned_licenses():
        words = {"identifier": identifier, "name": name}
        signatures += [(label, priority, confidence, around.format(words[by]), False)
                       for priority, confidence, by, around in FORMS]
    rules = dict.fromkeys(signatures)
    return [{"rule": number, "label": label, "priority": priority, "confidence": confidence,
             "keyword": re.search(r"\n([a-z0-9]+)", pattern)[1],
             "literal": re.search(r"\n[a-z0-9 ]*(?![?*])", pattern)[0],
             "pattern": f"(?<![^ ]){pattern}(?= )", "base": base}
            for number, (label, priority, confidence, pattern, base) in enumerate(rules)]


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules as a table with one row per rule; its size is that of the code."""
    rules = F.from_json(F.lit(json.dumps(signature_rules())), RULES)
    return spark.range(1).select(F.inline(rules))


def word_count(text: Column) -> Column:
    """Spaces in a string."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def keyword_places(documents: DataFrame, text: str, key: str) -> DataFrame:
    """One row per place of a keyword, with the words around it, and one without a keyword for
    each text itself."""
    keywords = sorted({rule["keyword"] for rule in signature_rules()})
    lowered = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    keyed = documents.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("h1"),
        F.xxhash64(F.lit("second"), text).alias("h2"), lowered.alias("_text"))
    split = with_value_once(keyed, F.coalesce(
        F.array_remove(F.split("_text", BETWEEN_WORDS), ""), F.array().cast("array<string>")),
        "words")
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(keywords), i)),
                      lambda i: i.isNotNull())

    def seen(i: Column) -> Column:
        before = F.slice("words", F.greatest(i - BEFORE, F.lit(0)) + 1, F.least(i, F.lit(BEFORE)))
        after = F.slice("words", i + 1, F.lit(AFTER))
        return F.struct(i.alias("at"), F.get("words", i).alias("keyword"), F.concat(
            F.array_join(before, " "), F.lit(" \n"), F.array_join(after, " "), F.lit(" ")
        ).alias("around"))

    itself = F.array(F.struct(F.lit(None).cast("int").alias("at"),
                              F.lit(None).cast("string").alias("keyword"),
                              F.lit(None).cast("string").alias("around")))
    return split.select(*ROW, F.size("words").cast("bigint").alias("n_words"),
                        F.inline(F.concat(itself, F.transform(places, seen))))


def license_detections(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, h1, h2, copies, n_words, found)`` for each different row of key and text.

    ``found`` lists ``(start, end, label, confidence, base, kept)`` by start, in words from 0 with
    the end left out. ``kept`` is false for detections inside another one of equal or higher
    priority; of equal intervals the rule listed first stays. The hashes tell apart rows that
    share a key, ``copies`` is the number of equal rows. Null and empty texts have no detections.
    """
    rules = F.broadcast(rule_table(documents.sparkSession))
    places = keyword_places(documents, text, key)
    likely = (places["keyword"] == rules["keyword"]) & F.contains("around", "literal")
    match = F.regexp_substr("around", F.col("pattern"))
    placed = (with_value_once(places.join(rules, likely, "left"), match, "match")
              .where("at IS NULL OR match IS NOT NULL")
              .withColumn("start", F.col("at") - word_count(F.substring_index("match", "\n", 1)))
              .withColumn("end", F.col("at") + 1 + word_count(F.substring_index("match", "\n", -1)))
              .groupBy(*ROW, "n_words", "start", "end", "rule", "label", "priority", "confidence",
                       "base").agg(F.count("*").alias("copies")))
    earlier = (Window.partitionBy(*ROW).orderBy("start", F.desc("end"), "priority", "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.lit(False)
    for level in range(4):
        reach = F.max(F.when(F.col("priority") <= level, F.col("end"))).over(earlier)
        inside = F.when(F.col("priority") == level,
                        F.coalesce(reach >= F.col("end"), F.lit(False))).otherwise(inside)
    detection = F.struct("start", "end", "label", "confidence", "base", "kept")
    return placed.withColumn("kept", ~inside).groupBy(*ROW).agg(
        F.max("n_words").alias("n_words"),
        F.max(F.when(F.col("start").isNull(), F.col("copies"))).alias("copies"),
        F.array_sort(F.collect_list(F.when(F.col("start").isNotNull(), detection))).alias("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every stored document: words, places of the fixed phrases, labels, and
    how sure the surest detection is (0 without any)."""
    found = license_detections(corpus_table(spark, data_dir, "documents"))
    base = F.filter("found", lambda d: d["base"])
    kept = F.filter("found", lambda d: d["base"] | d["kept"])
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    starts = base["start"].cast("array<bigint>")
    return repeated(found.select(
        F.col("key").alias("doc_id"), "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"), listed(kept).alias("labels"),
        F.coalesce(F.array_max(kept["confidence"]), F.lit(0.0)).alias("score"), "copies"),
        "copies").drop("copies")
