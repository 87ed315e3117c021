"""Personal data in texts: fixed patterns, and a span classifier trained without labels.

Mail and network addresses, payment cards and phone numbers have patterns that
always count. Credentials, names after a title and numbers after contact words
have none that is certain. For these, simple labelers vote on each candidate:
patterns, word lists and the words before it. Expectation maximisation over the
counts of all vote patterns in the corpus estimates how reliable each labeler
is, and the resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.storage import saved
from tripwire.session import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
FOUND_KINDS = ("secret", "name", "contact")
KINDS = BASE_KINDS + FOUND_KINDS

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digits are only tried from the start of their run, which finds the same matches in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")

Span = tuple[int, int, int]  # start, index in KINDS, end


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_LETTERS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


_DIGIT = re.compile("[0-9]")

# Word lists of the labelers, in the languages of the corpus.
CREDENTIAL_WORDS = frozenset("apikey auth bearer clave contraseña credential key kennwort login passwd passwort "
                             "password pwd schlüssel secret token".split())
CONTACT_WORDS = frozenset("appel call contact fax handy llame mobil mobile móvil phone portable rufnummer tel "
                          "telefon teléfono telephone téléphone whatsapp".split())
HARMLESS_WORDS = frozenset("build checksum commit isbn md5 order revision sha sha1 sha256 uuid version".split())
TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Herr ", "Frau ", "Mme ", "Monsieur ", "Señor ", "Señora ")
GIVEN_NAMES = frozenset("Ahmed Ana Anna Carlos David Elena Emma Hans Jean John Juan Julia Laura Luis Maria María "
                        "Marie Mary Michael Mohammed Paul Peter Pierre Sarah Sophie Thomas".split())
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_", "xox", "eyJ", "AIza")

_SECRET = re.compile(r"(?<![\w/+-])(?=[A-Za-z_/+-]*[0-9])(?=[0-9_/+-]*[A-Za-z])[\w/+-]{16,}={0,2}", re.ASCII)
_NAME = re.compile("(?:" + "|".join(re.escape(t) for t in TITLES) + r") ?([^\W\d_]+(?: [^\W\d_]+)?)")
_NUMBER = re.compile(r"(?<![0-9+])[0-9](?:[ /-]?[0-9]){6,14}(?![0-9])")
_WORD = re.compile(r"[^\W_]+")
_CONTEXT = 40
FEATURES = 1 << 12


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, str]]:
    """Spans that may be personal data and touch none in ``taken``, each with the labelers' votes.

    ``taken`` is sorted by start. Of candidates that overlap, the first counts.

    A vote is ``+``, ``-`` or ``0`` for no opinion, one letter per labeler:
    pattern, word list, words before, punctuation before, variety of letters.
    """
    found = []
    if _DIGIT.search(text):
        found += [(m.start(), 4, m.end()) for m in _SECRET.finditer(text)]
        found += [(m.start(), 6, m.end()) for m in _NUMBER.finditer(text)]
    if any(t in text for t in TITLES):
        found += [(m.start(1), 5, m.end(1)) for m in _NAME.finditer(text)]
    starts, reach = [s for s, _, _ in taken], list(accumulate((e for _, _, e in taken), max))
    last = 0
    for start, kind, end in sorted(found):
        # Of the fixed spans that start before this one's end, none may reach into it.
        before = bisect_left(starts, end)
        if last <= start and (not before or reach[before - 1] <= start):
            last = end
            yield (start, kind, end), _votes(text, start, kind, end)


def _vote(yes: bool, no: bool = False) -> str:
    return "+" if yes else "-" if no else "0"


def _votes(text: str, start: int, kind: int, end: int) -> str:
    span, before = text[start:end], text[max(0, start - _CONTEXT):start]
    words = [w.lower() for w in _WORD.findall(before)][-3:]
    harmless, variety = bool(HARMLESS_WORDS & set(words)), len(set(span))
    assigned = before.rstrip(" \"'")[-1:] in ("=", ":")
    if kind == 4:
        return (_vote(bool(re.fullmatch(r"[0-9a-f]{32,}|[0-9A-F]{32,}|[\w+/-]{24,}={0,2}", span, re.ASCII)), len(span) < 20)
                + _vote(span.startswith(KEY_PREFIXES)) + _vote(bool(CREDENTIAL_WORDS & set(words)), harmless)
                + _vote(assigned, before[-1:].isalnum()) + _vote(variety > 9, variety < 6))
    if kind == 5:
        parts = span.split()
        return (_vote(all(p.istitle() for p in parts), not parts[0][0].isupper()) + _vote(parts[0] in GIVEN_NAMES)
                + "0" + _vote(False, assigned) + _vote(len(parts) == 2))
    return (_vote(span[0] == "0" and " " in span, span.isdigit() and len(span) > 12) + "0"
            + _vote(bool(CONTACT_WORDS & set(words)), harmless or not words) + _vote(assigned, False)
            + _vote(False, variety < 4))


def features(text: str, span: Span) -> list[int]:
    """Numbers of the features that a span has: its kind with its shape, size and the words around it."""
    start, kind, end = span
    body = text[start:end]
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", body))))[:8]
    before = [w.lower() for w in _WORD.findall(text[max(0, start - _CONTEXT):start])][-2:]
    after = [w.lower() for w in _WORD.findall(text[end:end + _CONTEXT])][:1]
    names = ["", f"shape {shape}", f"size {min(len(body), 64) // 4}", f"mark {text[max(0, start - 1):start]}",
             *(f"before {w}" for w in before), *(f"after {w}" for w in after)]
    return [zlib.crc32(f"{kind} {n}".encode("utf-8", "replace")) % FEATURES for n in names]


def vote_probabilities(counts: dict[tuple[int, str], int], rounds: int = 50) -> dict[tuple[int, str], float]:
    """The probability that candidates of a kind with given votes are personal data.

    Expectation maximisation with one reliability per kind, labeler and vote.
    It starts from the majority, and weak priors that labelers are better than
    chance keep the two classes from changing places.
    """
    found: dict[tuple[int, str], float] = {}
    for kind in {k for k, _ in counts}:
        patterns = sorted(v for k, v in counts if k == kind)
        n = np.array([counts[kind, v] for v in patterns], float)
        votes = np.array([["-0+".index(c) for c in v] for v in patterns])
        hit = votes[:, :, None] == np.arange(3)
        p = 1 / (1 + np.exp(-(votes - 1).sum(1).astype(float)))
        for _ in range(rounds):
            logs = []
            for weight, prior in ((n * p, (1, 2, 3)), (n * (1 - p), (3, 2, 1))):
                share = np.einsum("i,ijk->jk", weight, hit) + np.array(prior) * (1 + 0.01 * n.sum())
                share /= share.sum(1, keepdims=True)
                logs.append(np.log((weight.sum() + 1) / (n.sum() + 2)) + np.einsum("ijk,jk->i", hit, np.log(share)))
            p = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
        found |= {(kind, v): float(x) for v, x in zip(patterns, p)}
    return found


@dataclass
class SpanClassifier:
    """Logistic regression over the features of a span."""

    weights: np.ndarray

    @classmethod
    def train(cls, rows: list[list[int]], wanted: list[float], counts: list[int], passes: int = 20,
              rate: float = 0.3) -> SpanClassifier:
        """Learns from distinct rows; copies add to a row's step by their logarithm, which keeps steps stable."""
        weights, steps = np.zeros(FEATURES), rate * (1 + np.log(counts))
        for _ in range(passes):
            for f, y, step in zip(rows, wanted, steps):
                error = y - 1 / (1 + np.exp(-np.clip(weights[f].sum(), -30, 30)))
                np.add.at(weights, f, step * error / len(f))
        return cls(weights)

    def accepts(self, found: list[int]) -> bool:
        return bool(self.weights[found].sum() > 0)


_SPAN = "struct<kind:int,start:int,end:int,votes:string,features:array<int>>"


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        rows = []
        for text in batch:
            text = text or ""
            base = base_spans(text)
            rows.append([(k, s, e, None, None) for s, k, e in base]
                        + [(x[1], x[0], x[2], v, features(text, x)) for x, v in candidates(text, base)])
        yield pd.Series(rows, dtype=object)


def _candidates_of(docs: DataFrame) -> DataFrame:
    scan = F.pandas_udf(_scan, f"array<{_SPAN}>")
    return saved(docs.select("doc_id", scan("text").alias("found")), "personal-data")


def train_classifier(seen: DataFrame, sample: int = 5000) -> SpanClassifier:
    """A classifier for the candidates in ``seen``, learned from the labelers' votes alone.

    Vote patterns are counted over all candidates. Equal candidates are one row
    with a count, and the classifier learns from at most ``sample`` rows of each
    kind, those with the smallest hashes. So neither copied passages nor frequent
    kinds crowd out a rare kind.
    """
    open_spans = seen.select(F.explode("found").alias("s")).where("s.votes IS NOT NULL").select("s.*")
    counts = {(r.kind, r.votes): r["count"] for r in open_spans.groupBy("kind", "votes").count().collect()}
    likely = vote_probabilities(counts)
    columns = ["kind", "votes", "features"]
    distinct = saved(open_spans.groupBy(*columns).agg(F.count("*").alias("copies")), "personal-candidates")
    learn = [r for kind in sorted({k for k, _ in counts}) for r in distinct.where(F.col("kind") == kind)
             .orderBy(F.xxhash64(*columns), *columns).limit(sample).collect()]
    return SpanClassifier.train([r.features for r in learn], [likely[r.kind, r.votes] for r in learn],
                                [r.copies for r in learn])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data in every row of ``docs(doc_id, text)``.

    Returns ``doc_id`` and ``spans``, an array of (``start``, ``rank``, ``kind``,
    ``end``) by start and then by the order of ``KINDS``. Places count code
    points, the end is exclusive.

    A null or empty text has no spans. Repeated rows and null ids are treated
    like any other row; an empty table gives an empty result; other columns are
    ignored.
    """
    seen = _candidates_of(docs)
    weights = F.lit(train_classifier(seen).weights.tolist())
    total = lambda s: F.aggregate(s["features"], F.lit(0.0), lambda a, f: a + F.get(weights, f))
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter("found", lambda s: s["votes"].isNull() | (total(s) > 0))
    return seen.select("doc_id", F.array_sort(F.transform(chosen, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("rank"), F.get(names, s["kind"]).alias("kind"),
        s["end"].alias("end")))).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in column ``text`` replaced by its kind, as in ``<email>``.

    The texts are read twice, once to train and once to replace, so that they
    are never shuffled. Overlapping spans are replaced as one, named for the
    first. Null texts stay null; all other columns stay as they are.
    """
    model = train_classifier(_candidates_of(docs))

    @F.pandas_udf("string")
    def replaced(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([None if t is None else _replaced(t, model) for t in batch], dtype=object)
    return docs.withColumn("text", replaced("text"))


def _replaced(text: str, model: SpanClassifier) -> str:
    base = base_spans(text)
    spans = sorted(base + [x for x, _ in candidates(text, base) if model.accepts(features(text, x))])
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All spans of every document as ``kind:start:end``, a digest of the fixed patterns' ones, and counts."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
                        *[count(k).alias(f"n_{k}") for k in FOUND_KINDS], F.size("spans").cast("long").alias("n_spans"))

