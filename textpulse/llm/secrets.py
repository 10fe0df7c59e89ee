"""Secrets in text, with weak candidates confirmed by the other parts of a credential.

A long random-looking string, an account name or a web address means little alone. Where an
identifier and a secret stand close together, they are most likely a working credential, and
so is the address beside them. Every part is an interval of its text; parts are joined with
those that lie within ``SCOPE`` characters of them. Everything is a DataFrame plan, without Python
on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table

#: Longest gap, in characters, between a part and one that completes it.
SCOPE = 300

VALUE = "A-Za-z0-9+/_.=-"
TOKEN = "A-Za-z0-9+/_=-"

#: Kinds that are reported wherever they are found. Longer values are tried first in ``assign``
#: so that a short one still uses up its text, as a match that is dropped does.
CERTAIN = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              rf"[{VALUE}]+",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}

#: Kinds that are reported only beside the parts that complete them.
WEAK = {
    "identifier": r"""(?i:client_?id|account_?id|app_?id|username|login)["']?\x20*[:=]\x20*["']?"""
                  r"[A-Za-z0-9@._-]{4,}",
    "secret": rf"(?<![{TOKEN}])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[{TOKEN}]{{20,}}",
    "endpoint": r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[A-Za-z0-9._~%/-]*)?",
}

KINDS = (*CERTAIN, *WEAK)

#: Keyword and sign before the value of an ``assign`` match, and the value's least length.
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
LEAST_VALUE = 12

#: What stands for a removed secret.
MASK = "[secret]"


def text_rows(documents: DataFrame, text: str, key: str) -> DataFrame:
    """Key, text and two hashes of the text, which tell apart rows that share a key."""
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                            F.xxhash64(text).alias("h1"),
                            F.xxhash64(F.lit("second"), text).alias("h2"))


ROW = ("key", "h1", "h2")


def kind_parts(kind: str, pattern: str):
    """The matches in column ``kind`` with what lies between them, as an array of parts."""
    gaps = F.split("text", F.lit(pattern), -1)

    def part(pair, number):
        value = F.length(F.regexp_replace(pair["match"], ASSIGNED, ""))
        valid = value >= LEAST_VALUE if kind == "assign" else F.lit(True)
        return F.struct(F.lit(kind).alias("kind"), number.alias("number"),
                        F.length(pair["gap"]).alias("gap"),
                        F.length(pair["match"]).alias("length"), valid.alias("valid"))

    pairs = F.zip_with(kind, F.slice(gaps, 1, F.size(kind)), lambda match, gap: F.struct(
        match.alias("match"), gap.alias("gap")))
    return F.when(F.size(kind) > 0, F.transform(pairs, part)).otherwise(F.array())


def parts(rows: DataFrame) -> DataFrame:
    """Every part in every text: its kind, number within the kind, the length of the text since
    the last one and its own length. Each text also gives one row without a kind."""
    patterns = CERTAIN | WEAK
    found = rows.select(*ROW, "text", *(
        F.coalesce(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.array()).alias(kind)
        for kind, pattern in patterns.items()))
    text_itself = F.array(F.struct(
        F.lit(None).cast("string").alias("kind"), F.lit(0).alias("number"), F.lit(0).alias("gap"),
        F.lit(0).alias("length"), F.lit(True).alias("valid")))
    return found.select(*ROW, F.inline(F.concat(text_itself, *(
        kind_parts(kind, pattern) for kind, pattern in patterns.items()))))


def secret_spans(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, h1, h2, copies, spans)`` for each different row of key and text.

    ``spans`` lists ``(start, kind, end)`` by start, then by kind in the order of ``KINDS``, in
    characters from 0 with the end left out. The hashes are those of ``text_rows``; ``copies``
    is the number of equal rows. Null and empty texts have no spans.

    A weak secret needs an identifier in its scope, a weak identifier a secret, and an endpoint
    both. Weak parts that overlap a certain one are left out, as they say nothing new.
    """
    in_text = Window.partitionBy(*ROW)
    placed = (parts(text_rows(documents, text, key)).repartition(*ROW)
              .groupBy(*ROW, "kind", "number", "gap", "length", "valid")
              .agg(F.count("*").alias("copies"))
              .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(
                  Window.partitionBy(*ROW, "kind").orderBy("number")))
              .withColumn("start", F.col("end") - F.col("length"))
              .where("valid"))
    certain = F.col("kind").isin(*CERTAIN)
    before = in_text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = in_text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    last_end = lambda which: F.max(F.when(which, F.col("end"))).over(before)
    next_start = lambda which: F.min(F.when(which, F.col("start"))).over(after)
    near = lambda which: (
        F.coalesce(last_end(which) >= F.col("start") - SCOPE, F.lit(False))
        | F.coalesce(next_start(which) <= F.col("end") + SCOPE, F.lit(False)))
    free = (F.coalesce(last_end(certain) <= F.col("start"), F.lit(True))
            & F.coalesce(next_start(certain) >= F.col("end"), F.lit(True)))
    linked = (placed.withColumn("free", free)
              .withColumn("by_identifier", near(F.col("kind").isin("access", "identifier")))
              .withColumn("own_secret", F.col("free") & (F.col("kind") == "secret"))
              .withColumn("by_secret", near(F.col("kind").isin("assign", "hex")
                                            | F.col("own_secret"))))
    kept = certain | F.col("free") & (
        F.when(F.col("kind") == "secret", F.col("by_identifier"))
        .when(F.col("kind") == "identifier", F.col("by_secret"))
        .when(F.col("kind") == "endpoint", F.col("by_identifier") & F.col("by_secret")))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "kind", "end")
    return linked.groupBy(*ROW).agg(
        F.max(F.when(F.col("kind").isNull(), F.col("copies"))).alias("copies"),
        F.transform(F.array_sort(F.collect_list(F.when(kept, span))),
                    lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                       s["end"].alias("end"))).alias("spans"))


def mask_secrets(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with ``MASK`` in place of every secret; spans that overlap get one.

    Addresses and identifiers stay, as they open nothing alone. Texts without secrets, null
    ones too, are unchanged.
    """
    hidden = F.filter("spans", lambda s: ~s["kind"].isin("identifier", "endpoint"))
    spans = (secret_spans(documents, text, key).withColumn("_spans", hidden)
             .where(F.size("_spans") > 0)
             .select(F.col("key").alias("_key"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2"),
                     "_spans"))
    whole = F.col(text)

    def cut(done, span):
        gap = F.substring(whole, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            F.concat(done["text"], gap, F.lit(MASK)).alias("text"), span["end"].alias("at"))
        ).otherwise(F.struct(done["text"].alias("text"),
                             F.greatest(done["at"], span["end"]).alias("at")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))
    masked = F.aggregate("_spans", start, cut, lambda done: F.concat(
        done["text"], F.substring(whole, done["at"] + 1, F.length(whole))))
    same = (F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_h1"))
            & (F.xxhash64(F.lit("second"), text) == F.col("_h2")))
    return documents.join(spans, same, "left").select(
        *(F.when(F.col("_spans").isNull(), F.col(c)).otherwise(masked).alias(c)
          if c == text else F.col(c) for c in documents.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every stored document: counts by kind, a digest of the certain ones and the
    places of all."""
    found = secret_spans(corpus_table(spark, data_dir, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return (found.select(
        F.col("key").alias("doc_id"), number("assign").alias("n_assign"),
        number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))
