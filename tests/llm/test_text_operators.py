"""Text operators against brute-force versions on small made-up texts, with
null, empty and repeated rows, clashing column names and empty tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sitescope.llm import (fingerprints, lines, mixing, near_duplicates, neighbours, passages, personal_data,
                           quality, tokens, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages and lines."""
    rng = random.Random(4)
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = {}
    for i in range(60):
        own = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(60))]
        own[len(own) // 2: len(own) // 2] = [passage] * (i % 3 == 0) + ["\n A common Line here \n"] * (i % 4 == 0)
        rows[i * 7] = " ".join(own)
    return rows | {1: None, 2: "", 3: " \n\t", 4: "one", 5: rows[21], 6: rows[21] + " changed", 8: "é中 " * 3000}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_match_brute_force(documents, nothing, texts):
    first = {}
    split = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k: k + 13]), i)
    rows = passages.remove_repeated_passages(documents, log_cells=22).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, gone = split[row.doc_id], set()
        for k in range(len(words) - 12):
            if first[tuple(words[k: k + 13])] < row.doc_id:
                gone |= set(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(words), len(gone), kept)
    assert passages.remove_repeated_passages(nothing, log_cells=22).count() == 0


def test_lines_match_brute_force(documents, nothing, texts):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    first = {}
    for i, t in sorted(texts.items()):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    for row in lines.drop_repeated_lines(documents, log_cells=22).collect():
        whole = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in whole if len(key(x)) < 10 or first[key(x)] == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (len(whole), len(whole) - len(kept), "\n".join(kept))
    assert lines.drop_repeated_lines(nothing, log_cells=22).count() == 0


def test_sets_sent_to_many_tasks_are_cut_into_small_batches():
    grams = bytes(1000)
    rows = [(task, task, 7, 1, True, grams) for task in range(50)]
    batches = list(near_duplicates.set_batches(iter(rows), size=4000))
    assert [b.num_rows for b in batches] == [4] * 12 + [2]
    assert [r["one"] for b in batches for r in b.to_pylist()] == list(range(50))


def test_near_duplicates_match_brute_force(spark, nothing, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 3)   # groups span several chunks
    rng = random.Random(9)
    base = [f"b{i}" for i in range(120)]
    rows = {100 + i: " ".join(w if rng.random() > 0.008 else "x" + w for w in base) for i in range(25)}
    rows |= {1: None, 2: "", 3: "two words", 4: "two words", 5: "other words", 6: rows[100], 7: rows[100]}
    sets = {}
    for i, t in rows.items():
        w = WORD.findall(t or "")
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            if (j := todo.pop()) not in classes:
                classes[j] = i
                todo += links[j]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(rows.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == {i: (classes[i], len(links[i])) for i in sets}
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_tokens_match_the_library(documents, nothing, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in tokens.decode(tokens.encode(documents, path), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)
    assert tokens.encode(nothing, path).count() == 0
    apart = {(r.doc_id, np.array(r.token_ids, "<u4").tobytes(), r.decoded_text)
             for r in tokens.decode(tokens.encode(documents, path), path).collect()}
    assert {(r.doc_id, bytes(r.token_bytes), r.decoded_text)
            for r in tokens.round_trip(documents, path).collect()} == apart
    own = tokens.WordBpe(open(path, encoding="utf-8").read())
    for text in ("<|endoftext|>It's 1½ İΣ ﬁ", "ab" * 3000, "\U0001f600‍\x1c\x85 Á"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_mix_comes_near_targets(spark, nothing):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), f"s{i % 4}" if i % 4 else None, "") for i in range(6000)]
    found = mixing.mix_sources(spark.createDataFrame([*rows, (-1, None, "empty", "")], SCHEMA)).collect()
    assert len(found) == 6001 and all(0 <= r.copies <= 3 for r in found)
    taken, target = {}, {}
    for r in found:
        source = r.doc_id % 4 if r.doc_id >= 0 else "empty"
        target[source] = r.target
        taken[source] = taken.get(source, 0) + r["size"] * r.copies
    assert all(abs(taken[s] - target[s]) <= 80 for s in target), (taken, target)
    assert mixing.mix_sources(nothing).count() == 0
    assert mixing.source_targets({"a": 10, "b": 1000, None: 10}) == {"a": 30.0, "b": 960.0, None: 30.0}


def test_personal_data(spark, nothing):
    # made-up data
    rows = {1: None, 2: "", 3: "é a.b@c.org, 10.0.0.300 1.2.3.4", 4: "4111 1111-11111111 and +1 (377) 555-0271"}
    found = personal_data.find_personal_data(spark.createDataFrame(list(rows.items()), "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", personal_data.span_list(found["base"]).alias("s")).collect()}
    assert spans == {1: "", 2: "", 3: "email:2:11,ip:24:31", 4: "card:0:18,phone:23:40"}
    assert personal_data.find_personal_data(nothing).count() == 0


def test_secrets_are_found_whole(spark):
    # made-up secrets
    value = "".join(random.Random(5).choices("abcdef0189ghk", k=5000))
    rows = [f'so token = "{value[:40]}" is', f"so password: {value[:12]}", f"so api_key={value}", f"so 'secret' : '{value}' is",
            f'so {{"token":"{value[:9]} {value[9:20]}"}}']
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    spans = {r.doc_id: [(x.kind, rows[r.doc_id][x.start: x.end]) for x in r.spans] for r in found.collect()}
    assert spans == {0: [("secret", f'token = "{value[:40]}')], 1: [("secret", f"password: {value[:12]}")],
                     2: [("secret", f"api_key={value}")], 3: [("secret", f"secret' : '{value}")],
                     4: [("secret", f'token":"{value[:9]} {value[9:20]}')]}


def test_fingerprints_estimate_similarity(documents, nothing, texts):
    a, b = (" ".join(f"t{i}" for i in span) for span in (range(0, 400), range(200, 600)))
    prints = fingerprints.fingerprints(pa.array([a, b, a, None, ""]))
    assert abs(fingerprints.likeness(prints[:1], prints[1:2])[0] - 1 / 3) < 0.15
    assert (prints[0] == prints[2]).all() and (prints[3] == prints[4]).all()
    assert fingerprints.compare_with_edits(documents).count() == len(texts)
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_long_unrelated_texts_are_unlike():
    a, b, c = (" ".join(map(str, range(lo, lo + 600_000))) for lo in (1_000_000, 3_000_000, 1_300_000))
    prints = fingerprints.fingerprints(pa.array([a, b, c]))
    assert fingerprints.likeness(prints[:1], prints[1:2])[0] < 0.03
    assert abs(fingerprints.likeness(prints[:1], prints[2:])[0] - 1 / 3) < 0.15


def test_neighbours_match_brute_force(spark):
    table = np.random.default_rng(1).normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5)
    best = {}
    for r in found.orderBy("query_id", "rank").collect():
        best.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 300, 20):
        scores = table @ table[q]
        scores[q] = -np.inf
        assert best.pop(q) == np.argsort(-scores)[:5].tolist()
    assert not best


def test_a_remembered_match_keeps_only_its_own_line():
    """Lines that are views would keep those of every word matched with them."""
    matcher = toxicity.Landmarks(["^idiot$", "^worthless$"])
    texts = pa.array(["an idiot and some idiots", None, "", "idiot again, worthlessly"])   # made up for the test
    found = matcher.describe(texts)
    assert len(matcher.rows) > 2 and all(row.base is None for row in matcher.rows)
    assert (matcher.describe(texts) == found).all() and (found[[0, 3], 0] > 0).all() and not found[1:3].any()


def test_altered_insults_match_whole_words():
    matcher = toxicity.Landmarks(["^idiot$", "^worthless$"])
    def best(text):
        return matcher.describe(pa.array([text], pa.string()))[0]
    # a made-up text: insults later in a joined word, near the end of a long one, and with a letter more
    for text in ("you,idiot", "stupid-idiot", "x-" * 40 + "idiot", "i-d-i-o-t", "i d i o t"):
        assert best(text)[0] > 0.99, text
    assert best("idxiot")[0] > 0.25 and best("worxthless")[1] > 0.4
    assert best("a plain text")[0] == 0


def test_classifiers_learn(spark):
    """Made-up words stand in for insults and for junk."""
    rng = random.Random(3)
    def text(i):
        words = [f"{rng.choice('abcdeg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(40)]
        return " ".join(words + ["zorkwit"] * (i % 3 == 0)) if i % 2 else " ".join(w.upper() + "!!" for w in words + ["zorkwit"] * (i % 3 == 0))
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(250)], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert [i for i in range(250, 400) if (toxic[i] >= 0.7) != (i % 3 == 0)] == []
    assert toxic[1000] < 0.7
    described = quality.describe(docs)
    good = {r.doc_id: r.score for r in quality.score(described, quality.train(described, labels)).collect()}
    assert all((good[i] >= 0.5) == (i % 2 == 1) for i in range(250, 400)) and 0 <= good[1000] <= 1
    none = labels.limit(0)
    assert {r.score for r in quality.score(described, quality.train(described, none)).collect()} == {0.5}
    assert max(r.score for r in toxicity.score(docs, toxicity.train(docs, none)).collect()) < 1e-6


def test_neighbours_beside_very_long_vectors(spark):
    rng = np.random.default_rng(2)
    table = rng.normal(size=(60, 12))[rng.integers(0, 60, 4000)] + 0.3 * rng.normal(size=(4000, 12))
    table[:4] *= 1000
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(docs, "vec_id % 100 = 50", k=20, block_rows=100).collect()
    hits = 0
    for q in range(50, 4000, 100):
        scores = table @ table[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits / (40 * 20) >= 0.9


def test_rare_and_altered_insults_are_learned(spark):
    """Made-up words stand in for insults; two occur in under a hundredth of the toxic texts."""
    rng = random.Random(8)
    def text(*more):
        words = ["".join(rng.choice(pair) for pair in ("bdgkp", "aeiou", "lmnrst", "aeiou")) for _ in range(8)]
        return " ".join([*words, *more])
    rare = ["vexulthob"] * 22 + ["juxiphwam"] * 24
    rows = [text(rare[i] if i < len(rare) else "zorkwityx") if i < 2600 else text() for i in range(5200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 2600)) for i in range(5200)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    asked = [text(w) for w in ("vexulthob", "juxiphwam", "zorkwityx", "zorkqwityx", "zoqrkwityx", "vexqulthob")] + [text()] * 3
    scores = model.scores(toxicity.Landmarks(model.strings).describe(pa.array(asked)).astype(float))
    assert (scores >= 0.7).tolist() == [True] * 6 + [False] * 3, (model.strings, scores)


def test_passages_of_neighbouring_short_texts_are_counted_in_each(spark):
    """Equal short texts side by side in one partition, and texts of one repeated word."""
    words = [f"n{i}" for i in range(20)]
    rows = [" ".join(words[:n]) for n in (13, 13, 14, 20, 20)] + ["same " * 50, "same " * 50, "same " * 13]
    found = passages.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1), log_cells=22).collect()
    assert {r.doc_id: r.n_removed for r in found} == {0: 0, 1: 13, 2: 13, 3: 14, 4: 20, 5: 0, 6: 50, 7: 13}


def test_mix_comes_near_its_targets_with_very_long_texts(spark):
    rng = random.Random(6)
    rows = [(i, "w " * round(20_000 ** (rng.random() ** 3)), "abcd"[i % 4]) for i in range(2_000)]
    rows.append((-1, "w " * 20_000, "a"))
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source = {i: s for i, _, s in rows}
    for name in "abcd":
        own = [r for r in mixed if source[r.doc_id] == name]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert {r.copies for r in own} <= {0, 1, 2, 3}
