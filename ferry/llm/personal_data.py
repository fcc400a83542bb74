"""Personal data and credentials in texts, by patterns and weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed patterns.
Credentials do not: every long run of letters and digits is a candidate, and so is what a
name such as "password" is set to, if it is quoted or holds a digit.  Three labelers vote on it: a pattern for its shape, a list of names such as "token" before it,
and the signs around it.  Expectation-maximisation estimates how reliable each labeler is
from how the votes agree over the whole corpus.  The resulting probabilities train the
final classifier, which also knows lengths and shapes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..session import checkpoint_root

# A match can start inside a run of its first characters only right after another match;
# saying so, and never giving characters back, keeps long runs linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CREDENTIAL_NAMES = ["token", "secret", "password", "passwd", "key", "apikey", "credential", "bearer", "auth"]
_LONG_RUN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
# The first look back is short and rules out nearly all places.
_ASSIGNED = (r"(?<=[=:][\x20\x22']{0,2})(?<=(?i:" + "|".join(CREDENTIAL_NAMES) + r")[\x22']?\x20?[=:]\x20?[\x22']?)"
             r"(?:(?<=[\x22'])|(?=[^\s\x22',;0-9]*+[0-9]))[^\s\x22',;]{6,}+")
_CANDIDATE = f"{_LONG_RUN}|{_ASSIGNED}"

KINDS = ["email", "ip", "card", "phone", "secret"]
_FEATURES = ["shape", "name", "signs", "size", "hexadecimal"]


def _matches(text: Column, pattern: str, possible: Column, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All valid matches from left to right: start, end (code points), value and the text before.

    Adding a span copies those before it, so matches that fail are never added.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.substring(pair["gap"], -24, 24).alias("before"))
        spans = F.when(valid(pair["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(possible, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def find_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, the spans of each fixed kind, and the candidates for credentials."""
    source = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    value = F.col("_text")
    has_digit = value.rlike("[0-9]")
    found = source.select(
        key, _matches(value, _EMAIL, F.contains(value, F.lit("@"))).alias("email"),
        _matches(value, _IP, has_digit, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")).alias("ip"),
        _matches(value, _CARD, has_digit, lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v))).alias("card"),
        _matches(value, _PHONE, F.contains(value, F.lit("+")), lambda v: F.length(_digits(v)).between(9, 15)).alias("phone"),
        _matches(value, _CANDIDATE, value.rlike("[0-9=:]")).alias("candidates"))
    return found.select(
        key, "email", "ip", "card", "phone",
        F.transform("candidates", lambda s: F.struct(
            s["start"], s["end"],
            s["value"].rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,})$").cast("int").alias("shape"),
            F.lower(s["before"]).rlike(rf"(?:{'|'.join(CREDENTIAL_NAMES)})[^a-z0-9]*$").cast("int").alias("name"),
            s["before"].rlike("[=:][\\x20]*[\"']?$").cast("int").alias("signs"),
            F.least(F.floor(F.log2(F.length(s["value"]).cast("double"))), F.lit(8)).cast("int").alias("size"),
            s["value"].rlike("^[0-9A-Fa-f]+$").cast("int").alias("hexadecimal"))).alias("candidates"))


def estimate_reliability(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of each combination of votes to mark a real credential.

    ``votes`` counts the candidates of each combination.  The labelers are taken to err
    independently; the first guess is the share of votes.
    """
    chance = {v: min(0.95, max(0.05, sum(v) / len(v))) for v in votes}
    total = sum(votes.values())
    for _ in range(rounds):
        real = sum(n * chance[v] for v, n in votes.items())
        prior = (real + 1) / (total + 2)
        hit = [(sum(n * chance[v] * v[i] for v, n in votes.items()) + 1.8) / (real + 2) for i in range(3)]
        slip = [(sum(n * (1 - chance[v]) * v[i] for v, n in votes.items()) + 0.2) / (total - real + 2) for i in range(3)]
        for v in votes:
            yes = prior * math.prod(h if x else 1 - h for h, x in zip(hit, v))
            no = (1 - prior) * math.prod(s if x else 1 - s for s, x in zip(slip, v))
            chance[v] = yes / (yes + no)
    return chance


def train_classifier(counts: list[Row]) -> tuple[float, dict[str, dict[int, float]]]:
    """A bias and a weight for each feature value, from counts of feature combinations.

    A naive Bayes classifier fitted to the probabilities that the votes give.
    """
    votes: dict[tuple[int, ...], int] = defaultdict(int)
    for r in counts:
        votes[r["shape"], r["name"], r["signs"]] += r["count"]
    chance = estimate_reliability(votes)
    real = sum(n * chance[v] for v, n in votes.items()) + 1
    other = sum(votes.values()) + 2 - real
    weights = {}
    for feature in _FEATURES:
        sums = defaultdict(lambda: [0.5, 0.5])
        for r in counts:
            p = chance[r["shape"], r["name"], r["signs"]]
            sums[r[feature]][0] += r["count"] * p
            sums[r[feature]][1] += r["count"] * (1 - p)
        weights[feature] = {value: math.log(yes / real) - math.log(no / other) for value, (yes, no) in sums.items()}
    return math.log(real / other), weights


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each document.

    Returns ``key`` and one array of (start, end) spans for each of ``KINDS``, in code points,
    end exclusive.  A credential that overlaps a span of another kind is left out.  One row
    for each input row; null and empty texts have no spans.
    """
    checkpoint_root(docs.sparkSession)
    found = find_spans(docs, key, text).checkpoint()
    # At most a few hundred combinations of feature values.
    counts = found.select(F.explode("candidates").alias("c")).groupBy(*[F.col(f"c.{f}").alias(f) for f in _FEATURES]).count().collect()
    bias, weights = train_classifier(counts)

    def credible(s: Column) -> Column:
        score = F.lit(bias)
        for feature, by_value in weights.items():
            weight = F.lit(0.0)
            for value, w in by_value.items():
                weight = F.when(s[feature] == value, F.lit(w)).otherwise(weight)
            score = score + weight
        return score >= 0

    fixed = F.concat(*[F.transform(k, lambda s: F.struct(s["start"], s["end"])) for k in KINDS[:4]])
    kept = F.filter("candidates", lambda s: credible(s) & ~F.exists(fixed, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return found.select(key, *[F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS[:4]],
                        F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("secret"))
