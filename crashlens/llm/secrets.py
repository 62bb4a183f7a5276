"""Secrets in texts: credentials that plain patterns find, and others that look and read like them.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal keys.
What they leave of every run of twelve or more key-like characters is a candidate, long words included, and so
is any value of six characters or more behind an assignment sign. A convolutional network over its bytes and those around it says whether it is a secret.

The network is to find what the patterns don't. So it learns from confirmed secrets without the
keyword or prefix that gave them away, and from the same spelled in other alphabets, against
forms known to be harmless: mail addresses, links, card numbers, plain words and names made of
them. Candidates of any other form teach nothing.

All findings count. A fifth of them, by their hash, sets the threshold. The others are dealt into
shards. Each shard trains a copy of a network that already knows some of every form, and the copies are averaged.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.byte_network import ByteNetwork, mean_weights
from crashlens.llm.texts import blocks, documents, materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "network")

KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
SHORTEST_CANDIDATE = 12
KEY_RUN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{SHORTEST_CANDIDATE},}}")
JOINTS = "+/_.=-"
ASSIGNED = re.compile(r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]{6,})""")
CONTEXT = 24
FINDING = ["form", "before", "value", "after"]
RECALL = 0.97
SHARD_FINDINGS = 20_000
SCORE_STEPS = 10_000
QUOTES = "\"'"

PREFIX = "AKIA"
CARD = re.compile(r"[0-9](?:-?[0-9]){12,18}")
PLAIN_WORD = re.compile(r"(?<=[a-z,]\x20)[A-Za-z][a-z]{5,}(?=[\x20,.])")
_WORD = "(?:[A-Za-z]?[a-z]{1,19}|[A-Z]{2,20})"
LONG_WORDS = re.compile(rf"{_WORD}(?:[-/.]+{_WORD})*[-.]*")
HARMLESS = ("mail", "link", "card", "word", "long")
SIGNS = ("", "=", ": ", ' = "')
ALPHABETS = tuple(KEY_CHARACTERS[a:b] for a, b in ((0, 62), (0, 64), (26, 62))) + (KEY_CHARACTERS[:26] + "0123456789",)
LETTERS = KEY_CHARACTERS[:52]

Span = tuple[int, int, int]
"""Start, kind (an index into KINDS) and end, in code points; spans sort by start and kind."""


def base_spans(text: str) -> list[Span]:
    """What the three patterns find."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans)


def outside(runs: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of ``runs`` that no span in ``taken`` covers; both are sorted, and runs don't overlap."""
    parts, first = [], 0
    for start, end in runs:
        while first < len(taken) and taken[first][1] <= start:
            first += 1
        at = first
        while at < len(taken) and taken[at][0] < end:
            if taken[at][0] > start:
                parts.append((start, taken[at][0]))
            start, at = max(start, taken[at][1]), at + 1
        if start < end:
            parts.append((start, end))
    return parts


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """What may be a secret outside the patterns' ``spans``: assigned values, and all long runs of key characters."""
    taken, assigned = [(a, b) for a, _, b in spans], []
    if "=" in text or ":" in text:
        assigned = [(a, b) for a, b in outside([m.span(1) for m in ASSIGNED.finditer(text)], taken) if b - a >= 6]
    runs = outside([m.span() for m in KEY_RUN.finditer(text)], sorted(taken + assigned))
    return sorted(assigned + [(a, b) for a, b in runs if b - a >= SHORTEST_CANDIDATE and text[a:b].strip(JOINTS)])


def in_context(text: str, start: int, end: int) -> bytes:
    """A candidate as the network reads it, marked off from what surrounds it."""
    return marked(text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT])


def marked(before: str, value: str, after: str) -> bytes:
    return f"{before[-CONTEXT:]}\x01{value}\x02{after}".encode()


class Detector(NamedTuple):
    """``recall`` and ``false_alarms`` are the shares of secrets and of harmless examples, none learned from, that pass the threshold.

    ``learned`` and ``judged`` are the numbers of findings that trained the network and that set the threshold.
    """

    network: ByteNetwork
    threshold: float
    recall: float = 0.0
    false_alarms: float = 0.0
    learned: int = 0
    judged: int = 0

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """All spans of each text; those of the patterns always stay."""
        found = [base_spans(t) for t in texts]
        new = [(i, a, b) for i, t in enumerate(texts) for a, b in candidates(t, found[i])]
        scores = self.network.probabilities([in_context(texts[i], a, b) for i, a, b in new])
        for (i, a, b), score in zip(new, scores, strict=True):
            if score >= self.threshold:
                found[i].append((a, 3, b))
        return [sorted(spans) for spans in found]


def confirmed(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Kind, start and end of each secret that a pattern confirms, without its keyword or prefix, and where that begins."""
    done = 0
    for start, kind, end in base_spans(text):
        if start >= done:
            value = ASSIGN.match(text, start).start(2) if kind == 0 else start
            yield KINDS[kind], value + len(PREFIX) * text.startswith(PREFIX, value), end, start
            done = end


def harmless_form(text: str, start: int, end: int) -> str | None:
    """Which of the forms known to be harmless a candidate has, if any."""
    if text[start - 1 : start] == "@" or text[end : end + 1] == "@":
        return "mail"
    if text.startswith("//", start) and "=" not in text[start:end]:
        return "link"
    if CARD.fullmatch(text, start, end):
        return "card"
    return "long" if LONG_WORDS.fullmatch(text, start, end) else None


def examples(text: str) -> Iterator[tuple[str, str, str, str]]:
    """What a text teaches: form, and what stands before, in and after the example."""
    spans = base_spans(text)
    for kind, a, b, begin in confirmed(text):
        yield kind, text[max(0, begin - CONTEXT) : begin].rstrip(QUOTES), text[a:b], text[b : b + CONTEXT].lstrip(QUOTES)
    found = [(harmless_form(text, a, b), a, b) for a, b in candidates(text, spans)]
    # Every text has many long words, and two of them are enough.
    long = [f for f in found if f[0] == "long"]
    found = [f for f in found if f[0] != "long"] + long[len(long) // 2 :][:2]
    if word := PLAIN_WORD.search(text, len(text) // 3):
        found.append(("word", *word.span()))
    for form, a, b in found:
        if form:
            yield form, text[max(0, a - CONTEXT) : a], text[a:b], text[b : b + CONTEXT]


def findings(docs: DataFrame) -> DataFrame:
    """(form, before, value, after): all confirmed secrets and known harmless forms in ``docs``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(batch, "text"):
                rows = [row for text in texts for row in examples(text.decode())]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(4)], FINDING)

    return docs.select("text").mapInArrow(find, ", ".join(f"{n} string" for n in FINDING))


def respelled(rng: random.Random) -> str:
    """A made-up key in one of several alphabets and sizes; short ones have a digit, and some long ones only letters."""
    size = rng.randint(8, 48)
    if size >= SHORTEST_CANDIDATE and rng.random() < 0.2:
        return "".join(rng.choices(LETTERS, k=size))
    made = rng.choices(rng.choice(ALPHABETS), k=size)
    made[rng.randrange(size)] = rng.choice("0123456789")
    return "".join(made)


def composed(rng: random.Random, words: list[str]) -> list[str]:
    """A made-up link and a made-up name of a file or version, both harmless."""
    number = str(rng.randint(1, 9999))
    name = rng.choice("-_.").join(rng.sample([*words, number], 4))
    return [f"//www.{words[0]}.com/{words[1]}/{number}/{words[2]}".lower(), name + rng.choice(("", ".pdf", ".html"))]


def new_network() -> ByteNetwork:
    return ByteNetwork(chunk=128, overlap=64, filters=24, width=6, stride=1, combine="max")


def lessons(found: Sequence[Sequence[str]], copies: dict[str, int], seed: int) -> tuple[list[bytes], np.ndarray]:
    """What the network reads of ``findings``, and which of it is secret.

    Each secret is joined by respelled ones, as many as ``copies`` says for its form, and each plain word by composed names.
    """
    rng, texts, secret = random.Random(seed), [], []
    words = [value for form, _, value, _ in found if form == "word"]
    for i, (form, left, value, right) in enumerate(found):
        values = [value, *(respelled(rng) for _ in range(copies.get(form, 0)))]
        if form == "word":
            values += composed(rng, rng.choices(words, k=3))
        for k, made in enumerate(values):
            # Signs stand before secrets and words alike, so that they alone prove nothing.
            sign = "" if form in ("mail", "link") else "https:" if made.startswith("//") else SIGNS[(i + k) % len(SIGNS)]
            # Texts may begin or end right beside a candidate.
            before, after = (rng.randint(1, CONTEXT) for _ in range(2))
            texts.append(marked(left[-before:] + sign, made, QUOTES[0] * sign.endswith(QUOTES[0]) + right[:after]))
            secret.append(form not in HARMLESS)
    return texts, np.array(secret, dtype=int)


def _first_network(found: DataFrame, per_form: int) -> ByteNetwork | None:
    """A network to start from: it knows ``per_form`` findings of each form, and four times as many long words; None if a side has none."""
    rows, copies = [], {}
    for form in (*KINDS[:3], *HARMLESS):
        most = 4 * per_form if form == "long" else per_form
        some = found.where(F.col("form") == form).orderBy("hash", *FINDING).limit(most).select(*FINDING).collect()
        if some and form not in HARMLESS:
            copies[form] = -(-per_form // len(some))
        rows += some
    texts, secret = lessons(rows, copies, 5)
    return new_network().fit(texts, secret, epochs=16) if len(set(secret)) == 2 else None


def fit_detector(found: DataFrame, per_form: int = 1000) -> Detector:
    """Learn from all ``findings`` and from respelled secrets, ``per_form`` of each form or more.

    A fifth of the findings is kept apart to set the threshold: the highest at which the share ``RECALL``
    of the secrets is found, in steps of 1 / ``SCORE_STEPS``. Without secrets or harmless forms, only the patterns count.
    """
    found = materialize(found.distinct().withColumn("hash", F.xxhash64(*FINDING)))
    sizes = {r["form"]: r["count"] for r in found.groupBy("form").count().collect()}
    apart = F.pmod("hash", F.lit(5)) == 0
    network = _first_network(found.where(~apart), per_form)
    if network is None:
        return Detector(new_network(), np.inf)
    n_shards = -(-sum(sizes.values()) // SHARD_FINDINGS)
    dealt = found.withColumn("shard", F.pmod(F.xxhash64("hash"), F.lit(n_shards)))
    # Secrets are rare, so respelled ones make up for it where the network learns.
    harmless = sum(sizes.get(form, 0) for form in HARMLESS)
    most = {form: -(-max(per_form, harmless // 12) // sizes[form]) for form in KINDS[:3] if form in sizes}
    few = {form: -(-per_form // sizes[form]) for form in most}
    start = network.vector()

    def taught(shard: pa.Table, copies: dict[str, int]) -> tuple[list[bytes], np.ndarray]:
        # In one order, so that every run learns the same.
        return lessons(sorted(zip(*(shard[c].to_pylist() for c in FINDING), strict=True)), copies, shard["shard"][0].as_py())

    def train(shard: pa.Table) -> pa.Table:
        local = new_network().with_vector(start).fit(*taught(shard, most), epochs=1, rate=0.001)
        return pa.table({"seen": [len(shard)], "weights": pa.array([local.vector()], pa.list_(pa.float32()))})

    mean, learned = mean_weights(dealt.where(~apart).groupBy("shard").applyInArrow(train, "seen long, weights array<float>"))
    end = network.with_vector(mean).vector()

    def judge(shard: pa.Table) -> pa.Table:
        texts, secret = taught(shard, few)
        steps = (new_network().with_vector(end).probabilities(texts) * SCORE_STEPS).astype(np.int64)
        (secret, steps), n = np.unique(np.stack((secret, steps)), axis=1, return_counts=True)
        return pa.table({"secret": secret, "step": steps, "n": n})

    scores = dealt.where(apart).groupBy("shard").applyInArrow(judge, "secret long, step long, n long")
    n = np.zeros((2, SCORE_STEPS + 1))
    for r in scores.groupBy("secret", "step").agg(F.sum("n").alias("n")).collect():
        n[r["secret"], r["step"]] = r["n"]
    # How many of the harmless examples and of the secrets reach each step.
    reach = n[:, ::-1].cumsum(axis=1)[:, ::-1]
    if not reach[:, 0].all():
        return Detector(network, np.inf)
    step = int(np.flatnonzero(reach[1] >= RECALL * reach[1, 0])[-1])
    false_alarms, recall = reach[:, step] / reach[:, 0]
    return Detector(network, step / SCORE_STEPS, float(recall), float(false_alarms), learned, sum(sizes.values()) - learned)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, detector: Detector) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_spans, spans) for every row; a null text counts as empty.

    Spans are written kind:start:end in code points and joined by commas.
    """
    counts = [T.StructField(n, T.LongType()) for n in ("n_assign", "n_access", "n_hex")]
    schema = T.StructType([docs.schema["doc_id"], *counts, T.StructField("base_spans", T.StringType()), T.StructField("spans", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                found = detector.spans([t.decode() for t in texts])
                columns = [pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64()) for kind in range(3)]
                columns += [pa.array([listed([s for s in spans if s[1] < 3]) for spans in found], pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(map(listed, found), pa.string())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def redacted(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """The text with every span, overlapping ones together, replaced by ``mark``."""
    pieces, done = [], 0
    for start, _, end in spans:
        if start >= done:
            pieces += [text[done:start], mark]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all other columns and rows stay as they are."""
    place = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                decoded = [t.decode() for t in texts]
                cleaned = [redacted(t, s) for t, s in zip(decoded, detector.spans(decoded), strict=True)]
                kept = [t if known else None for t, known in zip(cleaned, part.column(place).is_valid().to_pylist(), strict=True)]
                yield part.set_column(place, part.schema.field(place), pa.array(kept, part.schema.field(place).type))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Find secrets in every document."""
    docs = documents(spark, data_dir)
    found = find_secrets(docs, fit_detector(findings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
