"""Find personal data in texts with Spark's own functions.

Four kinds of spans follow fixed rules (:data:`RULES`): mail addresses, IP
addresses, card numbers that pass the Luhn check, and international phone
numbers. Matches are the leftmost ones that do not overlap; a match that fails
its check is dropped and not retried.

Further candidates (:data:`LOOSE`: secrets, identity numbers, phone numbers
without a country code) are decided by weak supervision. Labelers vote on every
candidate: its exact format, a word list inside or before it, cue words in the
text before it, and the variety of its characters. Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is, and a
logistic classifier trained on the result decides each candidate. The counts,
a few hundred rows at most, are all that leaves the cluster.

Offsets are code points, ends exclusive. Null and empty texts have no spans.
The patterns never backtrack over long runs, so texts of any length are read
whole. A secret reaches from its name to the end of its value, without the
closing quote; the name and the value may be quoted and spaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret", "identity")

# A match may only start where a run of its first characters starts, or where the match before it ended.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "secret": r"(?i)(?:password|passwd|secret|token|api[_-]?key)[\"']?+\s*+[=:]\s*+"
              r"(?:\"[^\"\r\n]{8,}+(?=\")|'[^'\r\n]{8,}+(?=')|[\"']?+[^\s\"']{8,}+)",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
}
WORD_LIST = r"(?i)password|passwd|secret|token|api[_-]?key|ssn|social security|mobile|fax"
CUES = r"(?i)\b(?:call|phone|tel|contact|reach|number|login|user|id|key)\b"
LABELERS = ("format", "word_list", "cue", "variety")
CONTEXT = 24

_SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` with their places, from the text between them."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(part["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span))).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))
    return F.aggregate(parts, empty, add, lambda done: done["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    size = F.length(_digits(span["value"]))
    if kind == "ip":
        return F.forall(F.split(span["value"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(size.between(12, 19), _luhn(_digits(span["value"]))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: _valid(span, kind))


def _votes(text: Column, span: Column) -> Column:
    """Each labeler's vote on a candidate, as a string of 0 and 1."""
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    value = span["value"]
    exact = F.when(span["kind"] == "secret", value.rlike("[0-9]") & value.rlike("^[^=:]*+[=:][^A-Za-z]*+[A-Za-z]")).otherwise(
        ~_digits(value).rlike("^(?:0|9|666)[0-9]{2}00|^0|0000$"))
    variety = F.size(F.array_distinct(F.split(F.substring(value, 1, 64), ""))) >= 6
    return F.concat(*[vote.cast("int").cast("string") for vote in
                      (exact, F.concat(before, value).rlike(WORD_LIST), before.rlike(CUES), variety)])


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that a candidate with each line of ``votes`` is personal data.
    Expectation-maximisation over labelers that err independently, starting
    from the share of votes in favour."""
    chance = np.clip(votes.mean(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        share = (counts @ chance + 1) / (counts.sum() + 2)
        hit = ((counts * chance) @ votes + 2) / (counts @ chance + 3)
        false = ((counts * (1 - chance)) @ votes + 1) / (counts @ (1 - chance) + 3)
        odds = np.log(share / (1 - share)) + votes @ np.log(hit / false) + (1 - votes) @ np.log((1 - hit) / (1 - false))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def train_classifier(features: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Logistic weights, the last one constant, for soft labels ``chance``."""
    x, w = np.c_[features, np.ones(len(features))], np.zeros(features.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (counts * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.eye(len(w))
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (counts * (p - chance)) + w), -2, 2)
    return w


def find_personal_data(documents: DataFrame, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Return each document's id, ``base`` (the spans of the fixed rules) and
    ``spans`` (these and the ones added), both sorted by start and kind."""
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[_checked(_matches(whole, kind, pattern), kind)
                      for kind, pattern in RULES.items()])
    loose = F.concat(*[_matches(whole, kind, pattern) for kind, pattern in LOOSE.items()])
    judged = F.transform(loose, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "kind", "end", "value")],
                                                   _votes(whole, s).alias("votes")))
    found = documents.select(document, F.array_sort(base).alias("base"), judged.alias("loose")).checkpoint()

    patterns = (found.select(F.explode("loose").alias("c")).groupBy("c.kind", "c.votes").count()
                .orderBy("kind", "votes").collect())
    accepted: list[str] = []
    if patterns:
        votes = np.array([[int(v) for v in r["votes"]] for r in patterns], float)
        kinds = np.array([[r["kind"] == k for k in LOOSE] for r in patterns], float)
        counts = np.array([r["count"] for r in patterns], float)
        features = np.c_[votes, kinds]
        weights = train_classifier(features, counts, estimate_reliability(votes, counts))
        decision = np.c_[features, np.ones(len(features))] @ weights
        accepted = [f"{r['kind']}:{r['votes']}" for r, d in zip(patterns, decision) if d > 0]
    wanted = F.lit(accepted) if accepted else F.array().cast("array<string>")
    added = F.filter("loose", lambda c: F.array_contains(wanted, F.concat_ws(":", c["kind"], c["votes"])) & ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    plain = F.transform(added, lambda c: F.struct(*[c[x].alias(x) for x in ("start", "rank", "kind", "end", "value")]))
    return found.select(document, "base", F.array_sort(F.concat("base", plain)).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
