"""Finding personal data in text: fixed patterns, widened by weak supervision.

Four patterns with their checks (mail and internet addresses, card and phone numbers) give the base
spans, which always stand. Looser patterns propose further candidates, such as a mail address
written out with "at" and "dot". Labelers of three sorts vote on each candidate: regular
expressions on its form, gazetteers of known endings, codes and everyday words, and the words before
it. A labeler may also abstain. Expectation-maximisation estimates, for each kind of data on its own,
how reliable each labeler is and how likely each pattern of votes is personal data; the base spans
serve as known examples. A logistic span classifier is trained on these likelihoods and decides which
candidates become spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import kept, read_table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a number starts at its first digit, so a long run of digits is not tried from every digit again
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def luhn_valid(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _mail_spans(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            last = domain.end()
            yield Span(start, last, 0)
        at = text.find("@", max(last, at + 1))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in order of start and kind; those of different kinds may overlap."""
    spans = list(_mail_spans(text))
    if _DIGIT.search(text):
        spans += [Span(*m.span(), 1) for m in _IP.finditer(text) if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                spans.append(Span(*m.span(), 2))
        spans += [Span(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s.start, s.kind))


# Looser forms that propose candidates, by kind. All need a digit or an "at" to start from.
_WRITTEN_AT = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64}\x20?(?:\[at\]|\(at\)|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:\[dot\]|\(dot\)|\x20dot\x20|\.)\x20?[A-Za-z0-9-]{2,63}){1,4}", re.IGNORECASE)
#: Every match of the pattern above holds one of these.
_WRITTEN_HINTS = "[at]", "(at)", " at "
_LOCAL_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?[\x20./-]{1,2}[0-9]{3,4}(?:[\x20.-][0-9]{2,5}){1,3}(?![\w-])")
_LOOSE_CARD = re.compile(r"(?<![\w.+-])[0-9]{4}(?:[\x20./_-]{1,2}[0-9]{4}){3}(?![\w-])")

# Gazetteers: common endings of mail domains, words that stand before "at" in ordinary sentences, and the
# trunk, toll-free and card issuer prefixes in wide use.
_DOMAIN_ENDINGS = frozenset(("com", "net", "org", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "ch", "at", "eu"))
_EVERYDAY_WORDS = frozenset((
    "me", "him", "her", "us", "them", "you", "it", "is", "are", "was", "were", "be", "been", "not", "and", "or", "look", "looking", "looked",
    "meet", "met", "arrive", "arrived", "stay", "stayed", "work", "worked", "live", "lived", "sold", "available", "held", "home", "people",
))
_PHONE_PREFIX = re.compile(r"\(?(?:0|1[\x20.-]|8(?:00|33|44|55|66|77|88)\b)")
_CARD_PREFIXES = ("4", "34", "37", "51", "52", "53", "54", "55", "6011", "65")
_ABOUT = (
    re.compile(r"\b(?:e-?mails?|mailto|mail|courriel|correo|contact|write|address)\b", re.IGNORECASE),
    None,
    re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b", re.IGNORECASE),
    re.compile(r"\b(?:phones?|tel|telephone|telefon|tel[eé]fono|call|fax|mobile|mobil|handy|whatsapp)\b", re.IGNORECASE),
)
_NOT_ABOUT = re.compile(
    r"\b(?:isbn|issn|doi|order|invoice|version|serial|part|model|pages?|chapters?|total|price|ratio|scores?|scored|results?|from|between)\b|[$€£#=]\s*$",
    re.IGNORECASE)
_DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}")
_BRACKETED_SIGN = re.compile(r"[\[(](?:at|dot)[\])]", re.IGNORECASE)
_WRITTEN_DOT = re.compile(r"\bdot\b", re.IGNORECASE)
_THREE_GROUPS = re.compile(r"(?:1[\x20.-])?\(?([0-9])[0-9]{2}\)?[\x20.-]{1,2}([0-9])[0-9]{2}[\x20.-][0-9]{4}")
_FOUR_GROUPS = re.compile(r"[0-9]{4}([\x20./_-]{1,2})[0-9]{4}\1[0-9]{4}\1[0-9]{4}")


def _form_vote(kind: int, found: str, before: str) -> int:
    """Regular expression on the whole candidate: a well-formed value, or clearly something else."""
    if kind == 0:  # a full stop followed by a space ends a sentence
        return 1 if _BRACKETED_SIGN.search(found) else -1 if ". " in found else 0
    if _DATE.search(found):
        return -1
    if kind == 2:
        return 1 if _FOUR_GROUPS.fullmatch(found) else 0
    groups = _THREE_GROUPS.fullmatch(found)  # neither an area nor an exchange starts with 0 or 1
    return 0 if not groups else 1 if min(groups.groups()) > "1" else -1


def _value_vote(kind: int, found: str, before: str) -> int:
    """The check digit of a card, the number of digits of a phone number, the name in an address.

    Many numbers have as many digits as a phone number, so only a wrong count is a vote.
    """
    if kind == 0:
        return -1 if re.split(r"[\x20\[(]", found, maxsplit=1)[0].lower() in _EVERYDAY_WORDS else 0
    digits = "".join(_DIGIT.findall(found))
    if kind == 2:
        return 1 if luhn_valid(digits) else -1
    return 0 if 9 <= len(digits) <= 11 else -1


def _gazetteer_vote(kind: int, found: str, before: str) -> int:
    if kind == 0:
        ending = re.split(r"[^A-Za-z0-9-]+", found)[-1]
        if (ending.lower() if ending.isupper() else ending) not in _DOMAIN_ENDINGS:
            return -1
        return 1 if _WRITTEN_DOT.search(found) else 0
    if kind == 2:
        return 1 if found.startswith(_CARD_PREFIXES) else -1
    return 1 if _PHONE_PREFIX.match(found) else 0


def _topic_vote(kind: int, found: str, before: str) -> int:
    """A word before the candidate that announces such a value."""
    return 1 if _ABOUT[kind] and _ABOUT[kind].search(before) else 0


def _other_topic_vote(kind: int, found: str, before: str) -> int:
    """A word or sign before a number that announces another sort of number."""
    return -1 if kind and _NOT_ABOUT.search(before) else 0


_CONTEXT_LABELERS = (_topic_vote, _other_topic_vote)
LABELERS: tuple[Callable[[int, str, str], int], ...] = (_form_vote, _value_vote, _gazetteer_vote, *_CONTEXT_LABELERS)
CONTEXT_CHARS = 30


def votes_on(text: str, span: Span, labelers: tuple[Callable[[int, str, str], int], ...] = LABELERS) -> int:
    """The kind of a span and the votes on it as one number, with a digit to base three for each labeler.

    Labelers that are not asked abstain. There are fewer than a thousand such numbers.
    """
    value, before = text[span.start : span.end], text[max(0, span.start - CONTEXT_CHARS) : span.start]
    votes = span.kind
    for labeler in LABELERS:
        votes = votes * 3 + 1 + (labeler(span.kind, value, before) if labeler in labelers else 0)
    return votes


def candidate_spans(text: str, taken: list[Span]) -> list[Span]:
    """Loosely matching spans that touch none of those taken.

    Numbers do not overlap each other, nor do addresses; but both are proposed in "call me at 415-555-0133. Thanks".
    """
    folded = text.lower()
    found = [Span(*m.span(), 0) for m in _WRITTEN_AT.finditer(text)] if any(hint in folded for hint in _WRITTEN_HINTS) else []
    if _DIGIT.search(text):
        found += [Span(*m.span(), 2) for m in _LOOSE_CARD.finditer(text)] + [Span(*m.span(), 3) for m in _LOCAL_NUMBER.finditer(text)]
    free, reached = [], {True: 0, False: 0}
    for span in sorted(found, key=lambda s: (s.start, -s.end, s.kind)):
        if span.start >= reached[span.kind == 0] and not any(t.start < span.end and span.start < t.end for t in taken):
            free.append(span)
            reached[span.kind == 0] = span.end
    return free


def _votes_of(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    votes = np.stack([patterns // 3 ** (len(LABELERS) - 1 - i) % 3 - 1 for i in range(len(LABELERS))], axis=1)
    return patterns // 3 ** len(LABELERS), votes


def estimate_labels(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, share: float = 0.25, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over patterns of votes (-1, 0, 1) on one kind of data.

    ``counts`` says how often each pattern occurs and ``known`` which of them are certainly positive;
    together these weigh no more than the others. Returns how likely each pattern is positive, and how
    often each labeler is right when it votes. This starts at 8 in 10, as after ten votes, and never
    falls to one half, so a vote is never taken for its opposite. ``share`` is the part of candidates
    taken to be positive before any vote; it is not estimated, since candidates without votes would then
    follow whichever side is larger.
    """
    free = counts[~known].sum()
    counts = np.where(known, counts * min(1.0, free / max(counts[known].sum(), 1.0)), counts)
    right = np.full(votes.shape[1], 0.8)
    for _ in range(rounds):
        evidence = np.log(share / (1 - share)) + votes @ np.log(right / (1 - right))
        likely = np.where(known, 1.0, 1 / (1 + np.exp(-evidence)))
        agreeing = (votes > 0) * likely[:, None] + (votes < 0) * (1 - likely[:, None])
        right = np.clip((counts @ agreeing + 8) / (counts @ (votes != 0) + 10), 0.55, 0.98)
    return likely, right


def train_span_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton steps with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (likely - guess)) - weights
        curve = (features * (counts * guess * (1 - guess))[:, None]).T @ features + np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def _features(votes: np.ndarray) -> np.ndarray:
    return np.concatenate([votes > 0, votes < 0, np.ones((len(votes), 1))], axis=1).astype(float)


def accepted_patterns(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, least: float = 0.5) -> set[int]:
    """The patterns of votes whose candidates become spans; ``known`` marks those of base spans."""
    accepted: set[int] = set()
    kinds, votes = _votes_of(patterns)
    for kind in np.unique(kinds[~known]):
        own = kinds == kind
        likely, _ = estimate_labels(votes[own], counts[own], known[own])
        free, features = ~known[own], _features(votes[own])
        weights = train_span_classifier(features[free], likely[free], np.minimum(counts[own][free], 1000.0))
        stands = free & (1 / (1 + np.exp(-features @ weights)) >= least)
        accepted |= set(patterns[own][stands].tolist())
    return accepted


_SPANS = "array<struct<start: int, end: int, kind: int, votes: int, base: boolean>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (start, end, kind, votes, and whether it is a base span) of every row of ``docs``.

    Offsets count code points and the end is exclusive. A null or empty text has no spans; repeated rows
    and rows without a doc_id each have their own. Only how often each pattern of votes occurs reaches the
    driver; there are fewer than two thousand patterns.
    """
    span_type = pa.struct([*((n, pa.int32()) for n in ("start", "end", "kind", "votes")), ("base", pa.bool_())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                found = [(*s, votes_on(text, s, _CONTEXT_LABELERS), True) for s in base]
                found += [(*s, votes_on(text, s), False) for s in candidate_spans(text, base)]
                rows.append([dict(zip(("start", "end", "kind", "votes", "base"), s, strict=True)) for s in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span_type))], ["doc_id", "spans"])

    found = kept(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, f"doc_id long, spans {_SPANS}"))
    seen = found.select(F.inline("spans")).groupBy("votes", "base").count().toPandas()
    accepted = accepted_patterns(seen["votes"].to_numpy(dtype=np.int64), seen["count"].to_numpy(dtype=float), seen["base"].to_numpy(dtype=bool))
    stands = lambda s: s["base"] | s["votes"].isin(sorted(accepted)) if accepted else s["base"]
    return found.select("doc_id", F.array_sort(F.filter("spans", stands), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])).alias("spans"))


def _written(spans: Column | str) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many base spans of each kind, a digest of them, and all spans."""
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written("spans").alias("spans")
    )
