"""Score documents for toxicity with a subsequence string kernel.

The kernel counts the letter subsequences that two strings share, each
weighted down by the gaps it spans, so ``idxiot`` still resembles ``idiot``.
Landmarks are short letter runs that labelled toxic documents use far more
often than clean ones. A document is described by how well its best-matching
word holds each landmark, mapped through the landmarks' own kernel matrix
(Nystroem), and a linear support vector machine with a calibrated probability
decides.

Before matching, words are lower-cased, digits that stand for letters are
replaced, other characters are dropped (``i-d-i-o-t``), and single letters in a
row are joined (``i d i o t``). Long words are matched in overlapping pieces,
so texts count whole. Null and empty texts get the score of a document
without any match. Without labels of both kinds every score is the share of
toxic labels, or 0 without labels.

The machine learns from sentences of toxic documents and from whole clean
documents. Landmarks and weights are learned from at most ``sample`` documents of each
label, those with the smallest hashes of their ids.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from sitescope.llm.words import Words, ngrams, pieces, split_words, text_of_word

GRAM, ORDER, DECAY = 5, 3, 0.7
LONGEST = 12
SHARPNESS = 3   # power of the kernel, so that faint matches do not add up
CHANCE = 14.0   # log-likelihood ratio that chance gives to about one of a million letter runs
SHORT, PIECE, STEP = 16, 40, 16   # pieces overlap by a landmark of LONGEST letters and as many gaps
RAREST = 3      # toxic texts that a letter run must occur in
CLOSE = 0.75    # match from which every sentence of a toxic text counts
REMEMBERED = 2_000_000
_STAND_INS = str.maketrans("013457@", "oieasta")
_NO_LETTERS = re.compile(r"[\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+")


def forms(word: str) -> list[str]:
    """The word's letters as one string, and also part by part where other
    characters divide them (``you,idiot``)."""
    if (lower := word.lower()).isalpha():
        return [f"^{lower}$"]
    parts = list(filter(None, _NO_LETTERS.split(lower.translate(_STAND_INS))))
    return [f"^{part}$" for part in dict.fromkeys(["".join(parts), *parts])] if parts else []


def spelled_out(words: Words) -> Iterator[tuple[int, str]]:
    """Words spelled as three or more single letters in a row, with the index of
    their first letter."""
    single = np.r_[False, words.ends - words.starts <= 2, False]
    edges = np.flatnonzero(np.diff(single.astype(np.int8)))
    breaks = words.bounds[1:-1]
    for lo, hi in zip(edges[::2], edges[1::2]):
        if hi - lo >= 3:
            for a, b in itertools.pairwise([lo, *breaks[(breaks > lo) & (breaks < hi)], hi]):
                run = [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b], words.ends[a:b])]
                for is_single, part in itertools.groupby(enumerate(run), key=lambda x: len(x[1]) == 1):
                    part = list(part)
                    if is_single and len(part) >= 3:
                        yield a + part[0][0], "".join(c for _, c in part)


def _codes(strings: list[str], width: int) -> np.ndarray:
    """Code points of the strings, one line each, padded with 0."""
    out = np.zeros((len(strings), width), np.uint32)
    sizes = np.array([len(s) for s in strings])
    out[np.arange(width)[None, :] < sizes[:, None]] = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return out


def _pair_mask(codes: np.ndarray, reach: int) -> np.ndarray:
    """Which pairs of letters at most ``reach`` apart occur, hashed to 128 bits."""
    out = np.zeros((len(codes), 2), np.uint64)
    for gap in range(1, reach + 1):
        a, b = codes[:, :-gap].astype(np.uint64), codes[:, gap:].astype(np.uint64)
        bit = (a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(57)
        one = np.where(b > 0, np.uint64(1) << (bit % np.uint64(64)), np.uint64(0))
        for half in (0, 1):
            out[:, half] |= np.bitwise_or.reduce(np.where(bit // np.uint64(64) == half, one, np.uint64(0)), axis=1)
    return out


def _gaps(length: int) -> np.ndarray:
    """Weight of the letters skipped between an earlier and a later position."""
    skipped = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    return np.where(skipped >= 0, DECAY ** np.maximum(skipped, 0), 0).astype(np.float32)


def _common(words: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """The subsequence kernel of every word (a line of code points) and one
    string, or one string each: subsequences of ORDER letters in both, weighted
    by the letters they span."""
    (n, width), size = words.shape, landmark.shape[-1]
    equal = ((words.T[:, :, None] == landmark) & (landmark != 0)).astype(np.float32) * np.float32(DECAY ** 2)
    ends = equal
    for _ in range(ORDER - 1):
        before = (_gaps(width) @ ends.reshape(width, -1)).reshape(-1, size) @ _gaps(size).T
        ends = equal * before.reshape(width, n, size)
    return ends.sum(axis=(0, 2))


class Landmarks:
    """Matches words against landmark strings."""

    def __init__(self, strings: list[str]):
        self.strings = strings
        self.codes = [_codes([s], len(s))[0] for s in strings]
        own = np.array([[_common(_codes([a], LONGEST), b)[0] for b in self.codes] for a in strings])
        self.own = np.diag(own)
        self.kernel = (own / np.sqrt(np.outer(self.own, self.own))) ** SHARPNESS
        self.pairs = _pair_mask(_codes(strings, LONGEST), 1)
        self._forget()

    def __reduce__(self):
        return Landmarks, (self.strings,)

    def _forget(self) -> None:
        """Start with no word known. ``known`` are the hashes of words in order, ``row_of``
        their lines in ``rows``; all words without a match share the first."""
        self.known, self.row_of = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.rows = [np.zeros(len(self.strings), np.float32)]

    def match(self, words: list[list[str]]) -> np.ndarray:
        """For each word, given by its forms, and each landmark, the share of the
        landmark's kernel weight that the word holds, to the power SHARPNESS. A
        landmark that only starts words is compared with their starts, up to two
        letters longer than itself, by the normalised kernel. Forms that lack two of
        a landmark's pairs of neighbouring letters do not match it."""
        out = np.zeros((len(words), len(self.strings)), np.float32)
        cut = [(i, form[k: k + PIECE]) for i, word in enumerate(words) for form in word
               for k in range(0, max(1, len(form) - PIECE + STEP), STEP)]
        for width, some in ((SHORT, [x for x in cut if len(x[1]) <= SHORT]), (PIECE, [x for x in cut if len(x[1]) > SHORT])):
            if not some:
                continue
            owner, parts = np.array([i for i, _ in some]), _codes([p for _, p in some], width)
            masks = _pair_mask(parts, 2)
            for z, pairs in enumerate(self.pairs):
                near = np.flatnonzero(np.bitwise_count(masks & pairs).sum(1) >= np.bitwise_count(pairs).sum() - 1)
                if self.strings[z][0] == "^" and self.strings[z][-1] != "$":
                    starts = [parts[near, : len(self.codes[z]) + more] for more in (0, 1, 2)]
                    share = np.max([_common(x, self.codes[z]) / np.sqrt(_common(x, x) * self.own[z] + 1e-12)
                                    for x in starts], axis=0)
                else:
                    share = np.minimum(_common(parts[near], self.codes[z]) / self.own[z], 1)
                np.maximum.at(out[:, z], owner[near], share ** SHARPNESS)
        return out

    def describe(self, texts: pa.Array) -> np.ndarray:
        """For each text and landmark, the best match among the text's words."""
        out = np.zeros((len(texts), len(self.strings)), np.float32)
        for start, piece in pieces(texts):
            words = split_words(piece)
            owner = text_of_word(words) + start
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, distinct)
            new = np.flatnonzero((at == len(self.known)) | (np.append(self.known, np.uint64(0))[at] != distinct))
            row_of, raw = np.zeros(len(new), np.int32), words.data.tobytes()
            for lo in range(0, len(new), 20_000):
                spelled = [forms(raw[words.starts[i]: words.ends[i]].decode()) for i in first[new[lo: lo + 20_000]].tolist()]
                with_letters = [i for i, s in enumerate(spelled) if s]
                matched = self.match([spelled[i] for i in with_letters])
                for i in np.flatnonzero(matched.any(axis=1)).tolist():
                    row_of[lo + with_letters[i]] = len(self.rows)
                    self.rows.append(matched[i].copy())   # a view would keep the lines of all words
            self.known = np.insert(self.known, at[new], distinct[new])
            self.row_of = np.insert(self.row_of, at[new], row_of)
            rows = self.row_of[np.searchsorted(self.known, distinct)][which]
            hit = np.flatnonzero(rows)
            order = hit[np.argsort(owner[hit], kind="stable")]
            for lo in range(0, len(order), 50_000):
                part = order[lo: lo + 50_000]
                texts_hit, begin = np.unique(owner[part], return_index=True)
                best = np.maximum.reduceat(np.array([self.rows[r] for r in rows[part]]), begin, axis=0)
                out[texts_hit] = np.maximum(out[texts_hit], best)
            for at, word in spelled_out(words):
                if spelled_word := forms(word):
                    out[owner[at]] = np.maximum(out[owner[at]], self.match([spelled_word])[0])
            if len(self.known) > REMEMBERED:
                self._forget()
        return out


class ToxicityModel(NamedTuple):
    """``strings`` are the landmarks; the score is the logistic function of
    ``slope * (weights . matches + offset) + shift``."""

    strings: list[str]
    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def scores(self, matches: np.ndarray) -> np.ndarray:
        margin = matches @ self.weights + self.offset if self.strings else np.zeros(len(matches))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _minimize(loss, x: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Newton's method with step halving; ``loss`` gives value, gradient and Hessian."""
    value, gradient, hessian = loss(x)
    for _ in range(rounds):
        move = np.linalg.solve(hessian + 1e-9 * np.eye(len(x)), gradient)
        while np.abs(move).max() > 1e-9 and loss(x - move)[0] > value:
            move = move / 2
        if np.abs(move).max() <= 1e-9:
            break
        x = x - move
        value, gradient, hessian = loss(x)
    return x


def fit_machine(landmarks: Landmarks, matches: np.ndarray, toxic: np.ndarray, cost: float = 300.0) -> ToxicityModel:
    """Fit the support vector machine (squared hinge loss, both labels weighing
    the same) on Nystroem features, and its calibration."""
    values, vectors = np.linalg.eigh(landmarks.kernel)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    x = np.c_[matches @ root, np.ones(len(matches))]
    y = np.where(toxic, 1.0, -1.0)
    weight = cost * np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum()) * len(y) / 2
    ridge = np.diag(np.r_[np.ones(x.shape[1] - 1), 1e-6])

    def hinge(w):
        slack = np.maximum(0, 1 - y * (x @ w))
        active = x * (slack > 0)[:, None]
        return (w @ ridge @ w / 2 + weight @ slack ** 2, ridge @ w - 2 * active.T @ (weight * y * slack),
                ridge + 2 * (active * weight[:, None]).T @ active)

    w = _minimize(hinge, np.zeros(x.shape[1]))
    margin = np.c_[x @ w, np.ones(len(y))]
    # smoothed targets keep the calibration finite when the labels are separable
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))

    def logistic(v):
        p = 1 / (1 + np.exp(-np.clip(margin @ v, -30, 30)))
        value = -(goal @ np.log(p) + (1 - goal) @ np.log(1 - p)) + 5e-4 * v @ v
        return (value, margin.T @ (p - goal) + 1e-3 * v,
                (margin * (p * (1 - p))[:, None]).T @ margin + 1e-3 * np.eye(2))

    slope, shift = _minimize(logistic, np.array([1.0, 0.0]))
    return ToxicityModel(landmarks.strings, root @ w[:-1], float(w[-1]), float(slope), float(shift))


def _choose(grams: list[tuple[str, float]], tokens: dict[str, int], most: int) -> list[str]:
    """Pick the letter runs that together occur in most of the ``tokens``, each
    extended by the letters that nearly all of its tokens continue with."""
    def extended(gram: str) -> str:
        held = {t: tokens[t] for t in holds[gram]}
        total = sum(held.values())
        while len(gram) < LONGEST:
            around = Counter()
            for t, n in held.items():
                at = t.find(gram)
                if at > 0:
                    around[t[at - 1] + gram] += n
                if 0 <= at < len(t) - len(gram):
                    around[gram + t[at + len(gram)]] += n
            best, n = max(around.items(), key=lambda x: (x[1], x[0]), default=("", 0))
            if n < 0.9 * total:
                break
            gram = best
        return gram

    left, chosen = dict(tokens), []
    holds = {g: {t for t in tokens if g in t} for g, _ in grams}
    score = dict(grams)
    while left and len(chosen) < most:
        best = max(score, key=lambda g: (sum(left.get(t, 0) for t in holds[g]), score[g], g))
        if not any(t in left for t in holds[best]):
            break
        chosen.append(extended(best))
        for t in holds[best]:
            left.pop(t, None)
    return list(dict.fromkeys(chosen))


@F.arrow_udf(LongType())
def _likeness(texts: pa.Array) -> pa.Array:
    """The smallest hash of three-word runs, which near copies mostly share."""
    out = []
    for _, piece in pieces(texts):
        words = split_words(piece)
        grams, at = ngrams(words, 3)
        first = np.searchsorted(at, words.bounds)
        out += [int(grams[lo:hi].min() >> np.uint64(1)) if lo < hi else None for lo, hi in zip(first[:-1], first[1:])]
    return pa.array(out, pa.int64())


def train(documents: DataFrame, labels: DataFrame, sample: int = 6000, landmarks: int = 64,
          document: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from ``labels`` (document id and a label of 0 or 1; null labels are ignored)."""
    known = labels.where(F.col(label).isin(0, 1)).select(document, F.col(label).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64(document), document).limit(sample)
        picked = part if picked is None else picked.union(part)
    labelled = documents.select(document, F.col(text).alias("text")).join(F.broadcast(picked), document)
    # near copies would make their own words look telling: keep one of each
    labelled = (labelled.withColumn("likeness", _likeness("text")).dropDuplicates(["label", "likeness"])
                .select("text", "label").checkpoint())
    count = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = count.get(1, 0) / max(1, sum(count.values()))
    constant = ToxicityModel([], np.zeros(0), 0.0, 1.0, float(np.log(max(share, 1e-13) / max(1 - share, 1e-13))))
    if len(count) < 2:
        return constant

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for value, is_toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found[is_toxic].update({f for w in (value.as_py() or "").split() for f in forms(w)})
            every = [w for w in found[0] | found[1] if len(w) >= GRAM]
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()),
                                              pa.array([found[1][w] for w in every], pa.int64()),
                                              pa.array([found[0][w] for w in every], pa.int64())],
                                             names=["token", "in_toxic", "in_clean"])

    counted = (labelled.mapInArrow(tokens, "token string, in_toxic long, in_clean long")
               .groupBy("token").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
               .checkpoint())
    starts = F.sequence(F.lit(1), F.least(F.length("token"), F.lit(64)) - (GRAM - 1))
    grams = (counted.select("in_toxic", "in_clean", F.explode(F.array_distinct(F.transform(
                 starts, lambda i: F.substring(F.col("token"), i, F.lit(GRAM))))).alias("gram"))
             .groupBy("gram").agg(F.sum("in_toxic").alias("t"), F.sum("in_clean").alias("c")))
    ratio = (F.col("t") + 0.5) / count[1] / ((F.col("c") + 0.5) / count[0])
    share = count[1] / (count[0] + count[1])
    surprise = (F.col("t") * F.log(F.col("t") / ((F.col("t") + F.col("c")) * share))
                + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / ((F.col("t") + F.col("c")) * (1 - share)))).otherwise(0))
    best = (grams.where(F.col("t") >= RAREST).withColumn("ratio", ratio).where("ratio >= 8")
            .select("gram", surprise.alias("score")).where(F.col("score") >= CHANCE)
            .orderBy(F.desc("score"), "gram").limit(400).collect())
    if not best:
        return constant
    holds = F.rlike("token", F.lit("|".join(re.escape(r["gram"]) for r in best)))
    telling = (counted.where("in_toxic >= 2 and in_toxic > in_clean").where(holds)
               .orderBy(F.desc("in_toxic"), "token").limit(5000).collect())
    chosen = _choose([(r["gram"], r["score"]) for r in best], {r["token"]: r["in_toxic"] for r in telling}, landmarks)
    chosen = chosen or [best[0]["gram"]]
    matcher = Landmarks(chosen)
    rows = _matches(labelled, matcher).toArrow()
    matches = np.asarray(rows.column("matches").combine_chunks().flatten()).reshape(len(rows), -1)
    toxic = np.asarray(rows.column("label")) == 1
    altered = matcher.match([[form] for form in with_a_letter_more(chosen)])
    return fit_machine(matcher, np.r_[matches, altered].astype(float), np.r_[toxic, np.ones(len(altered), bool)])


def with_a_letter_more(strings: list[str]) -> list[str]:
    """The strings with a foreign letter in each place between two letters."""
    return [f"{s[:i]}\ufffd{s[i:]}" for s in strings for i in range(1 + (s[0] == "^"), len(s) - (s[-1] == "$"))]


def _matches(labelled: DataFrame, matcher: Landmarks) -> DataFrame:
    """Matches of each clean text as a whole, and of the sentences of a toxic one
    that match a landmark closely, or else of the one that comes nearest to it.
    Toxic texts without any match say nothing about landmarks."""
    def telling(found: np.ndarray) -> np.ndarray:
        best = found.max(axis=1)
        return found[(best > 0) & (best >= min(CLOSE, best.max()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 100):
                texts, labels = (batch.slice(lo, 100).column(c).to_pylist() for c in ("text", "label"))
                parts = [_SENTENCE_END.split(text or "") if toxic else [text] for text, toxic in zip(texts, labels)]
                every = matcher.describe(pa.array([x for some in parts for x in some], pa.string()))
                found = [telling(x) if toxic else x
                         for x, toxic in zip(np.split(every, np.cumsum([len(some) for some in parts])[:-1]), labels)]
                values = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(labels, [len(x) for x in found]), pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), values.ravel())],
                    names=["label", "matches"])
    return labelled.select("text", "label").mapInArrow(run, "label int, matches array<float>")


def score_column(model: ToxicityModel):
    """A column function: the toxicity of a text column (0 to 1, higher: more likely toxic)."""
    matcher = Landmarks(model.strings) if model.strings else None

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        found = matcher.describe(texts) if matcher else np.zeros((len(texts), 0))
        return pa.array(model.scores(found).astype(float))
    return scores


def score(documents: DataFrame, model: ToxicityModel, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Return each document's id and ``score``."""
    return documents.select(document, score_column(model)(text).alias("score"))
