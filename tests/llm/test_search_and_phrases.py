"""Lexical search, SimHash components and collocations against brute-force versions
on small made-up texts, with null, empty and repeated rows and empty tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sitescope.llm import collocations, search, simhash

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string, print string, phrase string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: some nearly equal, some with accents, tabs and odd punctuation."""
    rng = random.Random(5)
    pairs = ["new york", "Éa b", "the quick fox", "red 2nd wine list"]
    out = []
    for i in range(150):
        words = [rng.choice(pairs) if rng.random() < 0.4 else f"w{rng.randrange(30)}" for _ in range(rng.randrange(80))]
        out.append((i * 3, "".join(w + rng.choice([" ", " ", "  ", ", ", "\t", "\n"]) for w in words), [None, "en", "fr"][i % 3]))
    base = [f"b{i}" for i in range(150)]
    out += [(1000 + i, " ".join(w if rng.random() > 0.01 else w + "x" for w in base), "en") for i in range(40)]
    return out + [(1, None, "en"), (2, "", None), (4, " \n\t", "en"), (5, "New YORK", "en"), (7, out[2][1], "fr"),
                  (8, "\x00new\x7fyork!Éa", "fr")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block_terms", [200_000, 3])
def test_search_matches_brute_force(spark, documents, nothing, rows, monkeypatch, block_terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)   # 3: several automata
    monkeypatch.setattr(search, "SCORE_CELLS", 64)
    items = [(1, "New York, new york"), (2, "wine w1 w2 w3 Éa"), (3, None), (4, ""), (5, "unknown"), (None, "fox w7"), (2, "list")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    terms = {i: Counter(TERM.findall(lower(t))) for i, t, _ in rows}
    terms = {i: c for i, c in terms.items() if c}
    total, holding = sum(sum(c.values()) for c in terms.values()), Counter(t for c in terms.values() for t in c)
    expected = []
    for item in {i for i, _ in items}:
        asked, scores = {t for i, text in items if i == item for t in TERM.findall(lower(text))}, []
        for i, c in terms.items():
            m = 50 + 50 * sum(c.values()) * len(terms) // total
            score = sum(math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            if score:
                scores.append((-score, i))
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)]
    found = search.search(documents, queries, top=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert search.search(nothing, queries).count() == 0
    assert search.search(documents, queries.limit(0)).count() == 0


def test_search_ranks_repeated_and_missing_ids_by_themselves(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (9, "c")], "doc_id long, text string")
    found = search.search(docs, spark.createDataFrame([(1, "a")], "item_id long, text string"))
    assert [(r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 3), (2, 3), (3, None)]


def brute_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id in reach of each id, comparing all pairs."""
    lowest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(lowest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= best != lowest[a]
            lowest[a] = best
    return lowest


@pytest.mark.parametrize("crowd", [4096, 3])
def test_simhash_matches_brute_force(documents, nothing, rows, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)   # 3: keys are indexed twice and bits are flipped
    prints = {i: brute_fingerprint(t) for i, t, _ in rows}
    lowest = components(prints)
    found = simhash.simhash_components(documents).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], lowest[i]) for i in prints}
    assert len(found) == len(rows) and len(set(lowest.values())) < len(set(prints.values()))
    assert simhash.simhash_components(nothing).count() == 0


def test_fingerprints_link_at_three_bits_wherever_they_are(spark, monkeypatch):
    rng = random.Random(3)
    prints = {}
    for group in range(60):
        base = rng.getrandbits(64)
        for _ in range(8):
            prints[len(prints)] = base
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
                base ^= 1 << bit
    monkeypatch.setattr(simhash, "fingerprint", lambda text, n: prints[int(text)])
    # small batches: the rows of a key lie in several of them
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        docs = spark.createDataFrame([(i, str(i)) for i in prints], "doc_id long, text string")
        lowest = components(prints)
        for crowd in (4096, 2):
            monkeypatch.setattr(simhash, "CROWD", crowd)
            assert {r.doc_id: r.component_id for r in simhash.simhash_components(docs).collect()} == lowest
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_flipping_bits_equals_comparing_all():
    rng = np.random.default_rng(8)
    prints = np.unique(rng.integers(0, 2**14, 400, dtype=np.uint64) << np.uint64(40))
    compared, flipped = simhash.lowest_near(prints, len(prints)), simhash.lowest_near(prints[::7], 0)
    assert (compared == 0).all()   # so many are all connected
    assert (flipped == simhash.lowest_near(prints[::7], 4096)).all() and len(set(flipped)) > 1


def test_collocations_match_brute_force(documents, nothing, rows):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        words[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i: i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    expected = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        covered = {p[i: i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= 80 * count[p[i: i + n]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        expected += [(lang, rank, p.decode(), -a, l, r, words[lang], -s)
                     for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:40], 1)]
    found = collocations.collocations(documents, least=10, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 60
    assert collocations.collocations(nothing).count() == 0
