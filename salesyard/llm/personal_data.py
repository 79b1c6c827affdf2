"""Find personal data by patterns and by the contexts that known values occur in.

Plain patterns find e-mail addresses, IP addresses, payment cards and phone numbers. These
seeds then teach contexts: the word before them, the word after them, and both together.
Spark scores contexts and values in turns. A context is as good as the share of its values that are known to be of a
kind; a value is as good as its best context. Values that no plain pattern accepts are added
when they stand in a good context: numbers such as a phone number without its country code,
e-mail addresses at a host without a dot or with (at) for @, and IP addresses of version 6.

Null and empty texts have no personal data. Positions count characters, ends exclusive.
"""

from __future__ import annotations

import re
from ipaddress import AddressValueError, IPv6Address
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.llm.shared import saved
from salesyard.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9][0-9() .-]{5,30}[0-9](?![\w-])")
_ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+")
_IP6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f:]{3,39}+(?![\w:])")
_BEFORE = re.compile(r"(\S{1,30})\s{0,3}$")
_AFTER = re.compile(r"\s{0,3}(\S{1,30})")

#: What only addresses of each kind hold when no plain pattern accepts them.
SIGNS = {"email": "@", "ip": ":"}
#: Digits that a number of each kind may have when only its context speaks for it.
DIGITS = {"card": (13, 19), "phone": (7, 12)}


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(x), 10)) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is found from its @, so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        host = _HOST.match(text, at + 1)
        start = at
        while host and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield start, host.end()
            free = host.end()
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all values that plain patterns find, by kind and start."""
    spans = [("email", *x) for x in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _is_ip6(text: str) -> bool:
    try:
        return bool(IPv6Address(text))
    except AddressValueError:
        return False


def _value(text: str, kind: str) -> str:
    """Digits of numbers; addresses with @ and dots, lower-cased."""
    if kind in DIGITS:
        return _digits(text)
    return re.sub(r" ?[(\[]dot[)\]] ?", ".", re.sub(r" ?[(\[]at[)\]] ?", "@", text.lower()))


def _mentions(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Known values and others that may be of a kind, each with the contexts it stands in."""
    found = [(kind, a, b, _value(text[a:b], kind)) for kind, a, b in spans]
    for form, pattern in (("email", _ADDRESS), ("ip", _IP6), ("phone", _NUMBER)):
        taken, k = sorted((a, b) for _, a, b, _ in found), 0
        for m in pattern.finditer(text):
            while k < len(taken) and taken[k][1] <= m.start():
                k += 1
            if (k == len(taken) or taken[k][0] >= m.end()) and (form != "ip" or _is_ip6(m[0])):
                found.append((None, *m.span(), _value(m[0], form)))
    mentions = []
    for kind, a, b, value in found:
        before, after = _BEFORE.search(text[max(0, a - 34) : a]), _AFTER.match(text, b)
        left, right = (re.sub("[0-9]", "0", x[1].lower()) if x else "" for x in (before, after))
        contexts = [f"{left} _ {right}", *([f"{left} _"] if left else []), *([f"_ {right}"] if right else [])]
        mentions.append({"kind": kind, "start": a, "end": b, "value": value, "contexts": contexts})
    return mentions


_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_MENTION = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "value": pa.string(), "contexts": pa.list_(pa.string())})
_SCANNED = """doc_id long, spans array<struct<kind: string, start: long, end: long>>,
    mentions array<struct<kind: string, start: long, end: long, value: string, contexts: array<string>>>"""


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts = [x or "" for x in batch.column("text").to_pylist()]
        spans = [plain_spans(x) for x in texts]
        named = [[dict(zip(("kind", "start", "end"), x)) for x in own] for own in spans]
        columns = [batch.column("doc_id"), pa.array(named, pa.list_(_SPAN)), pa.array(map(_mentions, texts, spans), pa.list_(_MENTION))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "mentions"])


def learn_values(mentions: DataFrame, rounds: int = 3, least_score: float = 0.8, least_values: int = 5) -> DataFrame:
    """(value, found_kind): values that good contexts mark as personal data.

    `mentions` has kind (NULL if unknown), value and context. A context counts only with
    at least `least_values` different known values of the kind.
    """
    edges = saved(mentions.groupBy("context", "value").agg(F.max("kind").alias("kind")), "contexts")
    seeds = edges.where("kind is not null").groupBy("value").agg(F.max("kind").alias("found_kind")).withColumn("score", F.lit(1.0))
    known = seeds
    totals = edges.groupBy("context").agg(F.count("*").alias("total"))
    for _ in range(rounds):
        support = edges.join(known, "value").groupBy("context", "found_kind").agg(F.sum("score").alias("sure"), F.count("*").alias("n"))
        contexts = support.where(F.col("n") >= least_values).join(totals, "context").withColumn("score", F.col("sure") / F.col("total"))
        good = contexts.where(F.col("score") >= least_score).select("context", "found_kind", "score")
        reached = edges.where("kind is null").join(good, "context").groupBy("value").agg(F.max(F.struct("score", "found_kind")).alias("best"))
        fits = F.lit(False)
        for kind, (fewest, most) in DIGITS.items():
            fits = fits | ((F.col("best.found_kind") == kind) & F.length("value").between(fewest, most) & F.col("value").rlike("^[0-9]+$"))
        for kind, sign in SIGNS.items():
            fits = fits | ((F.col("best.found_kind") == kind) & F.col("value").contains(sign))
        reached = reached.where(fits).select("value", "best.found_kind", "best.score").join(seeds, "value", "left_anti")
        known = saved(seeds.unionByName(reached), "known-values")
    return known.join(seeds, "value", "left_anti").select("value", "found_kind")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans, added) for every document: what plain patterns find, and what only
    contexts give away."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = saved(documents.mapInArrow(_scan, _SCANNED).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    mentions = scanned.select("row", F.inline("mentions"))
    values = learn_values(mentions.select("kind", "value", F.explode("contexts").alias("context")))
    new = mentions.where("kind is null").join(values, "value").groupBy("row")
    new = new.agg(F.collect_list(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("added"))
    return scanned.join(new, "row", "left").select("doc_id", "spans", F.coalesce("added", F.expr("slice(spans, 1, 0)")).alias("added"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, by kind and start, joined by commas."""
    place = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(place(x.kind).alias("place"), x.start.alias("start"), x.end.alias("end"), x.kind.alias("kind"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
