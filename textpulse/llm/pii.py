"""Personal data in text: fixed patterns, and a skip-chain random field for what they miss.

Patterns find well-formed addresses and numbers. The same number often returns in another form,
without its country code, say. So every token with a digit or an @ becomes a node with a label.
Neighbouring tokens are joined, as a number may be written in groups, and so are tokens with
equal digits or letters anywhere in the document, by a node that they share. Messages along these
links let a sure label spread to all of its repeats. The potentials are fitted on counts of what the patterns find in the
whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@][A-Za-z0-9._%+@-]*")

#: Links between nodes: neighbours, and a token with the node that all its repeats share.
CHAIN, SKIP = 1, 2

#: Most characters between neighbours.
GAP = 2

#: Probability from which a label counts, rounds of messages, and weight of a pattern's label.
SURE = 0.8
ROUNDS = 12
CLAMP = 12.0

#: Fewest digits of a number that is found without a pattern.
LEAST_DIGITS = 7

Span = tuple[int, int, int]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    values = [int(d) for d in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Places of addresses. Goes from @ to @, so a long run of letters costs nothing."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all well-formed personal data, kinds numbered as in ``KINDS``.
    Matches of a kind don't overlap, and one that fails its check is not tried again."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                     for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if 12 <= len(number := digits(m[0])) <= 19 and luhn(number)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
              if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


@dataclass
class Graph:
    """Tokens of a document: places, shapes, labels that patterns give (0: none), and
    links as rows of ``(type, node, node)``. Nodes that repeats share have only a label and come
    after the tokens."""

    places: list[tuple[int, int]]
    shapes: list[int]
    labels: list[int]
    links: list[tuple[int, int, int]]


def shape(text: str, start: int, end: int) -> int:
    """What a token looks like, as bits. A leading + is left out: repeats often lack it."""
    token = text[start:end]
    count, dots = len(digits(token)), token.count(".")
    marks = ["@" in token, any(c.isalpha() for c in token), "-" in token, dots == 1, dots == 3,
             start > 0 and text[start - 1] == "(", text[end:end + 1] == ")",
             count in (3, 4), 5 <= count <= 8, 9 <= count <= 11, count >= 12]
    return sum(1 << i for i, mark in enumerate(marks) if mark)


SHAPE_BITS = 11


def token_graph(text: str, spans: list[Span]) -> Graph:
    """Nodes and links of a text. Repeats are linked to a node that they share, so the links grow
    with their number and each is as near to a sure label as any other."""
    graph, repeats, end, at = Graph([], [], [], []), defaultdict(list), 0, 0
    for match in MARKED.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        end = match.end()
        stop = end
        while text[stop - 1] in "._%+-":
            stop -= 1
        while text[start] in "._%+-":
            start += 1
        node = len(graph.places)
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        inside = [kind for a, kind, b in spans[at:at + len(KINDS)] if a <= start and stop <= b]
        if node and start - graph.places[-1][1] <= GAP:
            graph.links.append((CHAIN, node - 1, node))
        token = text[start:stop]
        key = token.lower() if "@" in token else digits(token)[-LEAST_DIGITS:]
        if len(key) >= 4:
            repeats[key].append(node)
        graph.places.append((start, stop))
        graph.shapes.append(shape(text, start, stop))
        graph.labels.append(inside[0] + 1 if inside else 0)
    for nodes in repeats.values():
        if len(nodes) > 1:
            known = Counter(graph.labels[n] for n in nodes if graph.labels[n])
            graph.links += [(SKIP, n, len(graph.labels)) for n in nodes]
            graph.labels.append(known.most_common(1)[0][0] if known else 0)
    return graph


@dataclass(frozen=True)
class RandomField:
    """Log potentials: of a label for each shape bit and a constant, and of two labels at the
    ends of a chain or a skip link. ``shared`` has those of a label for nodes that repeats share:
    without it, rare labels would count as much as common ones there."""

    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    shared: Sequence[float] = (0.0,) * len(LABELS)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Label probabilities of each node by loopy sum-product messages. Nodes with a label from
        a pattern send messages but take none, so many unsure repeats can't outvote it."""
        bits = np.array(graph.shapes)[:, None] >> np.arange(SHAPE_BITS) & 1
        labels = np.array(graph.labels)
        own = np.tile(np.array(self.shared, float), (len(labels), 1))
        own[:len(bits)] = np.concatenate([bits, np.ones((len(bits), 1))], axis=1) @ self.shapes
        fixed = np.flatnonzero(labels)
        own[fixed, labels[fixed]] += CLAMP
        total = own
        if graph.links:
            kind, a, b = np.array(graph.links).T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            back = np.roll(np.arange(2 * len(a)), len(a))
            pairs = np.where((np.tile(kind, 2) == CHAIN)[:, None, None], self.chain, self.skip)
            messages = np.zeros((len(source), len(LABELS)))
            for _ in range(ROUNDS):
                sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + pairs,
                                           axis=1)
                sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
                sent[labels[target] > 0] = 0
                messages = 0.5 * messages + 0.5 * sent
                total = own.copy()
                np.add.at(total, target, messages)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Spans found by patterns, and those that the field adds outside of them. A null text
        counts as empty."""
        text = text or ""
        base = pattern_spans(text)
        graph = token_graph(text, base)
        if 0 not in graph.labels[:len(graph.places)]:
            return base, []
        chances = self.marginals(graph)
        added: list[Span] = []
        for node, (start, end) in enumerate(graph.places):
            label = int(chances[node].argmax())
            if graph.labels[node] or not label or chances[node, label] < SURE:
                continue
            if added and added[-1][1] == label - 1 and start - added[-1][2] <= GAP:
                added[-1] = (added[-1][0], label - 1, end)
            else:
                added.append((start, label - 1, end))
        ends = np.array([b for *_, b in base] or [0])
        starts = np.array([a for a, *_ in base] or [0])
        return base, [(a, kind, b) for a, kind, b in added
                      if (kind == 0 or len(digits(text[a:b])) >= LEAST_DIGITS)
                      and not ((starts < b) & (ends > a)).any()]


def observations(text: str | None) -> list[tuple[int, int, int]]:
    """What a text shows about the field: ``(0, shape, label)`` of its nodes and
    ``(type, label, label)`` of its neighbours and of successive repeats.

    A token that repeats labelled data but fits no pattern has an unknown label, not none, so it
    and its links are left out.
    """
    graph = token_graph(text or "", pattern_spans(text or ""))
    labels = graph.labels
    unknown = {a if labels[b] else b for kind, a, b in graph.links
               if kind == SKIP and (labels[a] == 0) != (labels[b] == 0)}
    nodes = [(0, look, labels[n]) for n, look in enumerate(graph.shapes) if n not in unknown]
    links, last = [], {}
    for kind, a, b in graph.links:
        if kind == CHAIN and not unknown & {a, b}:
            links.append((CHAIN, labels[a], labels[b]))
        elif kind == SKIP and a not in unknown:
            if b in last:
                links.append((SKIP, last[b], labels[a]))
            last[b] = labels[a]
    return nodes + links


def fit_field(documents: DataFrame, text: str = "text", steps: int = 500) -> RandomField:
    """Potentials from all documents, each part of the field fitted on its own counts: shapes by
    logistic regression, links by how much likelier two labels meet than by chance."""
    @F.arrow_udf("array<struct<type:int,a:int,b:int>>")
    def observed(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("type", pa.int32()), ("a", pa.int32()), ("b", pa.int32())])
        return pa.array([observations(t.as_py()) for t in texts], pa.list_(kind))

    counts = (documents.select(F.inline(observed(F.col(text)))).groupBy("type", "a", "b").count()
              .collect())
    size = len(LABELS)
    # Counts to start from. Repeats are taken to share a label until the corpus says otherwise.
    links = {CHAIN: np.full((size, size), 0.5), SKIP: np.full((size, size), 0.1) + 5 * np.eye(size)}
    for row in counts:
        if row.type:
            links[row.type][row.a, row.b] += row["count"] / 2
            links[row.type][row.b, row.a] += row["count"] / 2
    repeated = links[SKIP].sum(axis=1)
    for kind, pairs in links.items():
        share = pairs / pairs.sum()
        links[kind] = np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0)))
    nodes = [row for row in counts if not row.type]
    weights = np.zeros((SHAPE_BITS + 1, size))
    if nodes:
        bits = np.array([row.a for row in nodes])[:, None] >> np.arange(SHAPE_BITS) & 1
        x = np.concatenate([bits, np.ones((len(nodes), 1))], axis=1)
        labels = np.eye(size)[[row.b for row in nodes]]
        n = np.array([row["count"] for row in nodes], float)
        for _ in range(steps):
            z = x @ weights
            chance = np.exp(z - np.logaddexp.reduce(z, axis=1, keepdims=True))
            slope = x.T @ ((chance - labels) * (n / n.sum())[:, None])
            weights -= slope + 1e-4 * weights
    return RandomField(weights, links[CHAIN], links[SKIP], np.log(repeated / repeated.sum()))


def personal_spans(documents: DataFrame, field: RandomField, text: str = "text",
                   spans: str = "spans") -> DataFrame:
    """The documents with their personal data in column ``spans``, which replaces one of that
    name: an array of ``(start, kind, end, added)`` by start, then kind, in characters from 0
    with the end left out. ``added`` tells spans of the field from those of a pattern."""
    @F.arrow_udf("array<struct<start:int,kind:string,end:int,added:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            base, added = field.spans(value.as_py())
            listed = sorted([(*s, False) for s in base] + [(*s, True) for s in added])
            rows.append([{"start": a, "kind": KINDS[kind], "end": b, "added": new}
                         for a, kind, b, new in listed])
        return pa.array(rows, pa.list_(pa.struct([
            ("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()),
            ("added", pa.bool_())])))

    return documents.withColumn(spans, found(F.col(text)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every stored document: counts by kind, a digest of what the patterns
    find and the places of all."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_spans(documents, fit_field(documents)).drop("text")
    base = F.filter("spans", lambda s: ~s["added"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
