"""Find phrases whose words occur together more often than apart.

Texts are split into pieces at punctuation and line ends, with A-Z lower-cased, and
a phrase is a run of words within one piece. Each language is counted by itself
(null: ``und``). A phrase found ``a`` times, cut into two parts that are found ``l``
and ``r`` times, scores ``2000000 a div (l + r)``; the cut with the lowest score counts.

Candidates come from dynamic itemset counting. The texts are dealt into shards that
are scanned in turn, over and over. Single words are counted from the start. A
phrase starts to be counted as soon as both phrases without its last and without its
first word have reached the threshold's share in some shard, and is counted for one
full cycle, in every shard once. A phrase found ``least`` times reaches that share in at
least one shard, so none is missed. The last cycle counts exactly, by its text, every
phrase that reached the share.

Which phrases reached it is kept in a bit map of fixed size, which is broadcast.
A chance hit there lets one phrase more be counted and changes no result.

Null texts are empty. Rows that repeat an id, and extra columns, change nothing else.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.storage import shared_folder
from sitescope.llm.words import Words, mix, pieces, split_words, text_bytes

LONGEST = 4
SHARDS = 3
LOG_CELLS = 27          # bits in the map of phrases that reached the share: 16 MB
PROBES = (2, 29)        # where in a phrase's key the cell numbers begin
FLUSH_KEYS = 1 << 20    # phrases held before they are counted

# punctuation and line ends become line feeds, A-Z become a-z
_AS_PIECES = np.arange(256, dtype=np.uint8)
_AS_PIECES[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = 10
_AS_PIECES[65:91] += 32


class Phrases:
    """The phrases of some texts. ``keys(n)`` has one key for each word that ``n`` words
    of one piece start at; ``at(n)`` has the numbers of these words."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, bounds = text_bytes(texts)
        self.words: Words = split_words(pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_AS_PIECES[data])]))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.words.bounds))
        self._piece = np.cumsum(self.words.data == 10)[self.words.starts] + self.text if len(self.text) else self.text
        coded = languages.dictionary_encode()
        of_language = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())
                                for name in coded.dictionary.to_pylist()], np.uint64)
        self._hashes = mix(self.words.hashes + of_language[coded.indices.to_numpy()][self.text])

    def at(self, n: int) -> np.ndarray:
        count = max(len(self.text) - n + 1, 0)
        return np.flatnonzero(self._piece[:count] == self._piece[n - 1: n - 1 + count])

    def keys(self, n: int) -> np.ndarray:
        """The lowest two bits of a key are ``n - 1``."""
        at = self.at(n)
        total = self._hashes[at]
        for i in range(1, n):
            total = mix(total * np.uint64(0x2545F4914F6CDD1D) + self._hashes[at + i])
        return total & ~np.uint64(3) | np.uint64(n - 1)

    def halves(self, n: int, hit: np.ndarray) -> np.ndarray:
        """Whether both parts of ``n`` - 1 words of each phrase of ``n`` words are in ``hit``,
        which has one value for each phrase of ``n`` - 1 words."""
        known = np.zeros(len(self.text) + 1, bool)
        known[self.at(n - 1)] = hit
        return known[self.at(n)] & known[self.at(n) + 1]


def _in_map(plane: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for shift in PROBES:
        cell = (keys >> np.uint64(shift)) & np.uint64((1 << LOG_CELLS) - 1)
        found &= (plane[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
    return found


def _cells(key: Column) -> Column:
    return F.array(*[F.shiftrightunsigned(key, s).bitwiseAND(F.lit((1 << LOG_CELLS) - 1)) for s in PROBES])


def _unpacked(plane: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(plane), np.uint64)


def _shard_counts(shard: DataFrame, planes: Broadcast) -> DataFrame:
    """Keys and counts in one shard of the phrases of one to three words in their cycle:
    both parts are in the first of ``planes``, and not both were in the second, the map
    of one cycle ago (None in the first cycle)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = (plane and _unpacked(plane) for plane in planes.value)
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["phrase_key", "found"])

        for batch in batches:
            for start, piece in pieces(batch.column(1)):
                phrases = Phrases(piece, batch.column(0).slice(start, len(piece)))
                keys = phrases.keys(1)
                if before is None:
                    held.append(keys)
                for n in range(2, LONGEST):
                    counts = phrases.halves(n, _in_map(now, keys))
                    if before is not None:
                        counts &= ~phrases.halves(n, _in_map(before, keys))
                    keys = phrases.keys(n)
                    held.append(keys[counts])
                size += sum(map(len, held[1 - LONGEST:]))
                if size > FLUSH_KEYS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (shard.mapInArrow(count, "phrase_key long, found long").groupBy("phrase_key").agg(F.sum("found").alias("found")))


def _exact_counts(texts: DataFrame, plane: np.ndarray) -> DataFrame:
    """Language, phrase and count of the phrases in ``plane``, and of those of the greatest
    length whose parts are. A null phrase stands for all words."""
    shared = texts.sparkSession.sparkContext.broadcast(zlib.compress(plane, 1))
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("found", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plane = _unpacked(shared.value)
        held: dict[tuple[str, bytes | None], int] = {}
        for batch in batches:
            for start, piece in pieces(batch.column(1)):
                languages = batch.column(0).slice(start, len(piece)).to_pylist()
                phrases = Phrases(piece, batch.column(0).slice(start, len(piece)))
                for language, words in zip(languages, np.diff(phrases.words.bounds).tolist()):
                    held[language, None] = held.get((language, None), 0) + words
                raw, hit = phrases.words.data.tobytes(), np.zeros(0, bool)
                for n in range(1, LONGEST + 1):
                    keys, at = phrases.keys(n), phrases.at(n)
                    hit = _in_map(plane, keys) if n < LONGEST else phrases.halves(n, hit)
                    _, first, counts = np.unique(keys[hit], return_index=True, return_counts=True)
                    at = at[hit][first]
                    for text, lo, hi, found in zip(phrases.text[at].tolist(), phrases.words.starts[at].tolist(),
                                                   phrases.words.ends[at + n - 1].tolist(), counts.tolist()):
                        key = languages[text], b" ".join(raw[lo:hi].split())
                        held[key] = held.get(key, 0) + found
                if len(held) > FLUSH_KEYS // 8:
                    yield rows(held)
                    held = {}
        if held:
            yield rows(held)

    def rows(held: dict[tuple[str, bytes | None], int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in held]), pa.array([k[1] for k in held], pa.binary()).cast(pa.string()),
             pa.array(held.values(), pa.int64())], schema=schema)

    return (texts.mapInArrow(count, "lang string, phrase string, found long")
            .groupBy("lang", "phrase").agg(F.sum("found").alias("found")))


def _reached(texts: DataFrame, least: int, folder: str) -> np.ndarray:
    """Map of the phrases of up to three words that reached their share of ``least``."""
    dealt = f"{folder}/shards-{uuid.uuid4().hex}"
    (texts.withColumn("shard", F.monotonically_increasing_id() % SHARDS)
     .write.partitionBy("shard").parquet(dealt))
    shards = texts.sparkSession.read.schema("lang string, text string, shard int").parquet(dealt)
    share = math.ceil(least / SHARDS)
    maps = [np.zeros((1 << LOG_CELLS) // 64, np.uint64)]
    step = last_news = 0
    while step < last_news + SHARDS:
        planes = texts.sparkSession.sparkContext.broadcast(
            (zlib.compress(maps[-1], 1), zlib.compress(maps[-1 - SHARDS], 1) if step >= SHARDS else None))
        counts = _shard_counts(shards.where(F.col("shard") == step % SHARDS).select("lang", "text"), planes)
        cell = F.explode(_cells(F.col("phrase_key"))).alias("cell")
        short = F.col("phrase_key").bitwiseAND(F.lit(3)) < LONGEST - 2
        bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
        found = (counts.where(F.col("found") >= share).select(short.alias("short"), cell)
                 .groupBy(F.shiftright("cell", 6).alias("place"))
                 .agg(F.bit_or(bit).alias("bits"), F.bit_or(F.when(F.col("short"), bit).otherwise(0)).alias("short_bits"))
                 .toArrow())
        place, bits, short_bits = (found[c].to_numpy() for c in ("place", "bits", "short_bits"))
        planes.destroy()
        new = maps[-1].copy()
        new[place] |= bits.view(np.uint64)
        step += 1
        if (short_bits.view(np.uint64) & ~maps[-1][place]).any():
            last_news = step   # phrases one word longer start now
        maps = [*maps, new][-1 - SHARDS:]
    return maps[-1]


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered: float = 0.8,
                 language: str = "lang", text: str = "text") -> DataFrame:
    """Return each language's ``top`` phrases of two to four words found at least
    ``least`` times: ``lang``, ``rank`` (from 1), ``phrase``, its counts ``a``, ``l`` and ``r``, the
    language's number of words ``n`` and ``score``. A phrase inside a longer one that is
    found at least ``covered`` times as often is left out. The dealt texts are written
    to the checkpoint folder."""
    texts = documents.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(text, F.lit("")).alias("text"))
    counts = _exact_counts(texts, _reached(texts, least, shared_folder(texts.sparkSession))).checkpoint()
    words = counts.where("phrase is null").select("lang", F.col("found").alias("n"))
    frequent = counts.where((F.col("found") >= least) & F.col("phrase").isNotNull())
    candidates = frequent.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def part(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("found").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("found").alias("r"))
    cuts = (candidates.select("lang", "phrase", F.col("found").alias("a"), "words", cut)
            .select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
            .join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div cast(l + r as decimal(20,0))")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.explode(F.filter(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda first: part(first, size)))), lambda p: p.isNotNull()))
    longer = (candidates.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "found")
              .groupBy("lang", "phrase").agg(F.max("found").alias("longer")))
    percent = round(100 * covered)
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | F.expr(
                f"cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {percent}"))
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
            .join(F.broadcast(words), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
