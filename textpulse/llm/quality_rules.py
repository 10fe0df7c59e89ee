"""Quality rules kept as a ledger: every rule is measured once per document, its failures are
stored as bits, and keep-or-drop policies are applied to the stored bits afterwards.

A policy is a version name and the set of rules that reject. Changing a policy, or asking what
one of its rules costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from textpulse.llm.tables import corpus_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_upper", "n_letters")

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER + UPPER.lower()

#: Rule name and the condition on the measures that fails a document. The bit of a rule is its
#: position, so new rules are appended and old ones never move.
RULES = (
    ("too_few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbol_heavy", "10 * n_symbols > n_words"),
    ("duplicate_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("mostly_capitals", "2 * n_upper > n_letters"),
)

#: Policy versions: the rules that reject a document.
POLICIES = {
    "basic": ("too_few_words", "repeated_phrases"),
    "full": tuple(name for name, _ in RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice in the list."""
    if len(words) < 4:
        return 0
    vocabulary: dict[bytes, int] = {}
    ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int64)
    size = len(vocabulary)
    windows = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    without = lambda characters: len(data) - len(data.translate(None, characters))
    return (len(words), len(text or "") - without(SPACES), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            without(UPPER), without(LETTERS))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    columns = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.T], list(MEASURES))


def rule_ledger(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, the measures, and ``failed``, a bit per failed rule.

    Null and empty texts fail for having too few words. Repeated rows each get their own row;
    other columns of the input are left out, so their names cannot clash.
    """
    measured = documents.select(F.col(key), measures(F.col(text)).alias("m")).select(key, "m.*")
    failed = F.lit(0).cast("bigint")
    for bit, (_, condition) in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0))
    return measured.withColumn("failed", failed)


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the given rules; an unknown rule raises ``ValueError``."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in set(rules))


def passes(policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES):
    """Condition on a ledger: no rule of the policy failed."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policies[policy]))) == 0


def rule_ablation(ledger: DataFrame,
                  policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that only this rule rejects,
    which the policy would keep without it. One pass over the stored bits."""
    names = [name for name, _ in RULES]
    counts, labels = [], []
    for policy, rules in policies.items():
        active = F.col("failed").bitwiseAND(F.lit(policy_mask(rules)))
        for rule in rules:
            bit = 1 << names.index(rule)
            labels.append((policy, rule))
            counts += [F.count_if(active.bitwiseAND(F.lit(bit)) != 0), F.count_if(active == bit)]
    totals = ledger.agg(*(c.alias(f"c{i}") for i, c in enumerate(counts)))
    return totals.select(F.inline(F.array(*(
        F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                 F.col(f"c{2 * i}").alias("n_failed"), F.col(f"c{2 * i + 1}").alias("n_only"))
        for i, (policy, rule) in enumerate(labels)))))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and keep-or-drop verdicts of every stored document, to filter a corpus and to
    see which rule rejects what."""
    ledger = rule_ledger(corpus_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", (~passes("basic")).alias("base_failed"),
                         passes("full").alias("kept"), "failed")
