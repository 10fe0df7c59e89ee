"""Inputs and plain helpers shared by the corpus tests."""

from __future__ import annotations

import random
import re

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
BENCHMARK = "item_id bigint, text string"


def ascii_words(text: str | None) -> list[str]:
    """Runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def odd_texts(seed: int, count: int) -> list[str | None]:
    """Null, empty, repeated and very long texts among random ones over a few words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "K", "x_y", "A-B", "ſ", "\U0001f600"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(count)]
    return [None, "", " \n", "...", "One", "one", *texts, *texts[:5], " ".join(texts * 3)]


def stored(spark, folder, documents, benchmark) -> str:
    """A data folder holding the two tables."""
    (spark.createDataFrame([(i, t, "en", "web") for i, t in documents], DOCUMENTS)
     .repartition(5).write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame(benchmark, BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)
