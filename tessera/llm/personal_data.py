"""Find personal data by labelers that vote on spans.

Strict patterns give the base spans. Looser patterns propose further ones
(addresses written with *at* and *dot*, phone numbers without a country code,
numbers that fail a check). On every span, labelers vote for, against or not
at all: the strict pattern, a check of the digits, the word before the span
and the spans around it. Spark counts the combinations of votes over all
documents; expectation-maximisation estimates from these counts how reliable
each labeler is, and a classifier over the combinations decides on the spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds keep the search linear in the length of
# the text; the matches are those of the plain patterns.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")

_LOOSE = {
    "email": re.compile(r"(?<![\w.])[\w.+-]{2,64} ?[\[(] ?at ?[\])] ?[\w-]{2,64}(?: ?[\[(] ?dot ?[\])] ?[\w-]{2,24})+", re.I),
    "phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
}
#: Words that stand before a datum of the kind.
GAZETTEER = {
    "email": {"email", "e-mail", "mail", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "from"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "tarjeta", "carte", "karte"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "teléfono", "téléphone"},
}
LABELERS = ("pattern", "check", "gazetteer", "context")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        # The part before the next @ starts after this address or this sign.
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all strict matches, in order."""
    spans = [(a, 0, b) for a, b in emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))]
        spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def loose_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates, which touch no base span."""
    found = []
    if "at" in text and ("(" in text or "[" in text):
        found += [(m.start(), 0, m.end()) for m in _LOOSE["email"].finditer(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 3, m.end()) for m in _LOOSE["phone"].finditer(text)]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(_digits(m[0])) <= 19]
    taken, kept, i = base, [], 0
    for span in sorted(found):
        while i < len(taken) and taken[i][2] <= span[0]:
            i += 1
        if (i == len(taken) or taken[i][0] >= span[2]) and (not kept or kept[-1][2] <= span[0]):
            kept.append(span)
    return kept


def votes(text: str, span: tuple[int, int, int], strict: bool, near: bool) -> tuple[int, ...]:
    """1 for, 0 against or -1 for no opinion, by each of ``LABELERS``."""
    start, kind, end = span
    digits = _digits(text[start:end])
    check = (-1, -1, int(luhn(digits)), int(10 <= len(digits) <= 15 and len(set(digits)) > 2))[kind]
    before = re.findall(r"[\w-]+", text[max(0, start - 40) : start].lower())[-2:]
    return int(strict), check, 1 if GAZETTEER[KINDS[kind]] & set(before) else -1, 1 if near else -1


def _judged(text: str) -> tuple[list, list, list]:
    """Base spans, further candidates, and the votes on all of them."""
    base = base_spans(text)
    more = loose_spans(text, base)
    spans = sorted([(s, True) for s in base] + [(s, False) for s in more])
    ballots = []
    for i, (span, strict) in enumerate(spans):
        # Data of different kinds often stand together, as in a signature.
        near = (i > 0 and span[0] - spans[i - 1][0][2] < 40 and spans[i - 1][0][1] != span[1]) or (
            i + 1 < len(spans) and spans[i + 1][0][0] - span[2] < 40 and spans[i + 1][0][1] != span[1])
        ballots.append((span[1], *votes(text, span, strict, near)))
    return base, spans, ballots


def label_reliability(counts: dict[tuple, int], steps: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal data, by kind and votes.

    ``counts`` says how often each combination occurred. Labelers vote
    independently given the truth; their rates and the share of true spans are
    estimated for each kind by expectation-maximisation.
    """
    result = {}
    for kind in range(len(KINDS)):
        keys = [key for key in counts if key[0] == kind]
        if not keys:
            continue
        ballots, n = np.array([key[1:] for key in keys]), np.array([counts[key] for key in keys], float)
        values = (-1, 0, 1)
        cast = np.stack([ballots == v for v in values], 2).astype(float)  # combination, labeler, vote
        true = np.clip(np.where(ballots[:, 0] == 1, 0.9, 0.2), 0, 1)
        for _ in range(steps):
            rate = [np.einsum("c,clv->lv", n * w, cast) + 0.5 for w in (true, 1 - true)]
            rate = [r / r.sum(1, keepdims=True) for r in rate]
            share = ((n * true).sum() + 1) / (n.sum() + 2)
            log = [np.einsum("clv,lv->c", cast, np.log(r)) + np.log(s) for r, s in zip(rate, (share, 1 - share))]
            true = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        result |= dict(zip(keys, true.tolist()))
    return result


def train_classifier(probability: dict[tuple, float], counts: dict[tuple, int], steps: int = 300) -> np.ndarray:
    """Weights of a logistic classifier fitted to the estimated probabilities."""
    keys = list(probability)
    if not keys:
        return np.zeros(_features((0, 0, 0, 0, 0)).size)
    x, y = np.array([_features(key) for key in keys]), np.array([probability[key] for key in keys])
    n = np.sqrt([counts[key] for key in keys])
    n, weights = n / n.sum(), np.zeros(x.shape[1])
    for _ in range(steps):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + 1e-4 * weights
        weights -= np.linalg.solve((x.T * (n * p * (1 - p) + 1e-6)) @ x + 1e-4 * np.eye(x.shape[1]), slope)
    return weights


def _features(key: tuple) -> np.ndarray:
    return np.array([key[0] == kind for kind in range(len(KINDS))] + [vote == v for vote in key[1:] for v in (0, 1)], float)


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in each document.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. Returns
    ``doc_id``, ``base`` and ``spans``, arrays of (kind, start, end) in code
    points by start and kind. ``spans`` holds every base span, and those
    further candidates that the classifier takes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, int] = {}
        for batch in batches:
            for text in batch["text"].to_pylist():
                for ballot in _judged(text or "")[2]:
                    found[ballot] = found.get(ballot, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(list(map(list, found)), pa.list_(pa.int64())), pa.array(found.values(), pa.int64())],
                                         names=["ballot", "n"])

    rows = docs.select("text").mapInArrow(count, "ballot array<bigint>, n bigint").groupBy("ballot").agg(F.sum("n").alias("n")).collect()
    counts = {tuple(row["ballot"]): row["n"] for row in rows}
    weights = train_classifier(label_reliability(counts), counts)
    accepted = {key for key in product(range(len(KINDS)), *[(-1, 0, 1)] * len(LABELERS))
                if 1 / (1 + np.exp(-np.clip(_features(key) @ weights, -30, 30))) >= threshold}

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            base, every = [], []
            for text in batch["text"].to_pylist():
                strict, spans, ballots = _judged(text or "")
                kept = [span for (span, sure), ballot in zip(spans, ballots) if sure or ballot in accepted]
                for out, those in ((base, strict), (every, kept)):
                    out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in those])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(base, kind), pa.array(every, kind)], names=["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, f"doc_id bigint, base {spans}, spans {spans}")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the base spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    joined = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for c in ("base", "spans")}
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined["base"], 256).alias("base_sha256"), joined["spans"].alias("spans"))
