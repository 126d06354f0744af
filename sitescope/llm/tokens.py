"""Encode texts with a byte-pair vocabulary that marks word ends, and decode.

Takes the JSON files of the ``tokenizers`` library whose model is BPE with an
end-of-word suffix, and gives the same ids. Two neighbouring bytes that stand
together in no token of the vocabulary can never be merged, so a word is cut
between them; the fragments are encoded independently, their ids remembered,
and the ids of a text are those of its fragments in order.

Null texts count as empty. Texts of any length are encoded whole: words are
merged one fragment at a time, in time that grows with the text.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

REMEMBERED = 300_000   # fragments or words kept per Python worker
OUTPUT_ROWS = 500        # documents held encoded and decoded at a time
PLAIN_LIMIT = 0x300      # below it, lower-casing is all the normalising a text needs


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _plain_pattern() -> re.Pattern:
    """The vocabulary's word pattern, with its character classes spelled out for
    the characters below PLAIN_LIMIT."""
    of = {"L": "", "N": ""}
    for c in map(chr, range(PLAIN_LIMIT)):
        kind = unicodedata.category(c)[0]
        if kind in of:
            of[kind] += c
    space = "\t-\r \x85\xa0"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{of['L']}]+|[{of['N']}]|[^{space}{of['L']}{of['N']}]+")


class WordBpe:
    """A vocabulary read from the text of its JSON file."""

    def __init__(self, source: str):
        self.source = source
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError("expected a BPE vocabulary with an end-of-word suffix and no decoder")
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.bytes_of = str.maketrans({chr(b): c for b, c in self.letters.items()})
        inside = {token.removesuffix(self.suffix) for token in self.vocab}
        self.joined = {token[i: i + 2] for token in inside for i in range(len(token) - 1)}
        self.tokens = np.empty(max([*self.vocab.values(), *self.special.values()]) + 1, object)
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token.encode()
        self.plain, self.library = _plain_pattern(), Tokenizer.from_str(source)
        self.words: dict[str, bytes] = {}
        self.fragments: dict[tuple[str, bool], list[int]] = {}

    def __reduce__(self):
        return WordBpe, (self.source,)

    def _merge(self, parts: list[str]) -> list[str]:
        """Merge neighbours, lowest rank first and leftmost among equals."""
        ranks, last = self.ranks, len(self.ranks)
        while len(parts) > 1:
            if len(parts) > 64:
                return self._merge_long(parts)
            best, at = last, -1
            for i, pair in enumerate(zip(parts, parts[1:])):
                rank = ranks.get(pair, last)
                if rank < best:
                    best, at = rank, i
            if at < 0:
                break
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same with a queue of pairs, for long fragments."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        queue = [(self.ranks[p], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            after[j] = -1
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (p := (parts[k], parts[after[k]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[p], k, p))
        return [p for p in parts if p]

    def _fragment(self, letters: str, ends: bool) -> list[int]:
        if (ids := self.fragments.get((letters, ends))) is None:
            parts = list(letters)
            if ends:
                parts[-1] += self.suffix
            ids = [self.vocab[p] for p in self._merge(parts) if p in self.vocab]
            if len(self.fragments) >= REMEMBERED // 4:
                self.fragments.clear()
            if len(letters) < 64:
                self.fragments[letters, ends] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        letters = word.encode().decode("latin-1").translate(self.bytes_of)
        ids, start = [], 0
        for i in range(1, len(letters)):
            if letters[i - 1: i + 1] not in self.joined:
                ids += self._fragment(letters[start:i], False)
                start = i
        ids += self._fragment(letters[start:], True)
        packed = np.array(ids, "<u4").tobytes()
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if len(word) < 64:
            self.words[word] = packed
        return packed

    def _split(self, text: str) -> list[str]:
        if text.isascii() or max(text) < chr(PLAIN_LIMIT):
            return self.plain.findall(text.lower())
        back = {c: b for b, c in self.letters.items()}
        cut = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(back[c] for c in word).decode() for word, _ in cut]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        known, out = self.words, []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                out += [known.get(w) or self._word(w) for w in self._split(part)]
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces, as the library decodes without a decoder."""
        return b" ".join(self.tokens[ids].tolist()).decode()


def _with_vocabulary(documents: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(WordBpe(file.read()))


def encode(documents: DataFrame, path: str, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Return each document's id and ``token_ids`` (array of int).

    ``path`` names the vocabulary file on the machine that starts the job; its
    content, a few MB, is broadcast.
    """
    vocabulary = _with_vocabulary(documents, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [vocabulary.value.encode(t.as_py() or "") for t in batch.column(1)]
            bounds = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, ids)],
                                             names=[document, "token_ids"])

    id_type = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(run, f"`{document}` {id_type}, token_ids array<int>")


def decode(encoded: DataFrame, path: str, document: str = "doc_id") -> DataFrame:
    """Add ``decoded_text`` to rows with ``token_ids``; null ids decode to an empty text."""
    vocabulary = _with_vocabulary(encoded, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary.value.decode(np.asarray(ids.values)) if ids.is_valid else ""
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[document, "token_ids", "decoded_text"])

    id_type = encoded.schema[document].dataType.simpleString()
    return encoded.select(document, "token_ids").mapInArrow(
        run, f"`{document}` {id_type}, token_ids array<int>, decoded_text string")


def round_trip(documents: DataFrame, path: str, document: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode in one pass: each document's id, its ``token_bytes``
    (ids as little-endian unsigned 32-bit integers) and its ``decoded_text``."""
    vocabulary = _with_vocabulary(documents, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                packed = [vocabulary.value.encode(t.as_py() or "") for t in part.column(1)]
                texts = [vocabulary.value.decode(np.frombuffer(p, "<u4")) for p in packed]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(packed, pa.binary()), pa.array(texts, pa.string())],
                    names=[document, "token_bytes", "decoded_text"])

    id_type = documents.schema[document].dataType.simpleString()
    return documents.select(document, text).mapInArrow(
        run, f"`{document}` {id_type}, token_bytes binary, decoded_text string")
