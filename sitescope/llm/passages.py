"""Remove passages that an earlier document already contains.

A window is a run of ``window`` consecutive words of one document. Every word
covered by a window that also starts in a document with a smaller id goes; all
windows are judged on the input, not on what is left.

A count-min sketch, merged from all partitions, overestimates in how many
documents each window occurs; only windows estimated to repeat are grouped
exactly. To keep the sketch small it counts one anchor for each window, the
smallest hash among the shorter word runs inside it. Equal windows have equal
anchors and neighbouring windows mostly share theirs, so an anchor's count is
never below that of its windows. Windows are compared by 64-bit hashes.

Null and empty texts have no words and come back as empty texts; texts shorter
than a window stay whole (their words joined by single spaces). Rows that
repeat a document id are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sitescope.llm import repeats
from sitescope.llm.words import Words, ngrams, pieces, split_words, text_of_word

ANCHORS_PER_WINDOW = 8

_RESULT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                      StructField("kept_text", StringType())])


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor and first word of every window."""
    hashes, at = ngrams(words, window)
    inner = max(1, window - ANCHORS_PER_WINDOW + 1)
    grams, gram_at = ngrams(words, inner)
    dense = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, np.uint64)
    dense[gram_at] = grams
    anchors = dense[at]
    for i in range(1, window - inner + 1):
        anchors = np.minimum(anchors, dense[at + i])
    return hashes, anchors, at


def _once_per_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of each key's first occurrence in each text."""
    tagged = keys + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique(tagged, return_index=True)[1]


def remove_repeated_passages(documents: DataFrame, window: int = 13, document: str = "doc_id",
                             text: str = "text", log_cells: int = 29) -> DataFrame:
    """Return ``documents`` with the columns ``n_words``, ``n_removed`` and
    ``kept_text`` (which replace columns of these names).

    ``log_cells`` sets the sketch's size: 2**29 cells take 64 MB once merged.
    """
    def anchors_of(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, piece in pieces(texts):
            words = split_words(piece)
            _, anchors, at = _windows(words, window)
            owner = text_of_word(words)[at]
            changed = np.ones(len(anchors), bool)   # neighbouring windows of one text mostly share their anchor
            changed[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            yield anchors[changed][_once_per_text(anchors[changed], owner[changed])]

    shared = repeats.shared_keys(documents.select(text), anchors_of, repeats.Shape(log_cells, 2, True))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, piece in pieces(batch.column(1)):
                words = split_words(piece)
                hashes, anchors, at = _windows(words, window)
                may = shared.value.may_repeat(anchors)
                hashes, owner = hashes[may], text_of_word(words)[at[may]]
                once = np.sort(_once_per_text(hashes, owner))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[once].view(np.int64)), batch.column(0).take(pa.array(owner[once] + start))],
                    names=["window_hash", document])

    id_type = documents.schema[document].dataType.simpleString()
    found = documents.select(document, text).mapInArrow(suspects, f"window_hash long, `{document}` {id_type}")
    later = repeats.later_occurrences(found, "window_hash", document, split=False)

    @F.arrow_udf(_RESULT)
    def keep(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for start, piece in pieces(texts):
            words = split_words(piece)
            hashes, at = ngrams(words, window)
            covered = np.zeros(len(words.hashes) + 1, np.int64)
            first = np.searchsorted(at, words.bounds)
            for i in range(len(piece)):
                known = repeated[start + i]
                if known.is_valid:
                    own = slice(first[i], first[i + 1])
                    known = np.asarray(known.values).view(np.uint64)
                    hit = at[own][np.isin(hashes[own], known)]
                    np.add.at(covered, hit, 1)
                    np.add.at(covered, hit + window, -1)
            stays = np.cumsum(covered)[:-1] == 0
            raw = words.data.tobytes()
            for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
                keeps = np.flatnonzero(stays[lo:hi]) + lo
                n_words.append(hi - lo)
                n_removed.append(hi - lo - len(keeps))
                kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[keeps].tolist(),
                                                                words.ends[keeps].tolist())]))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=_RESULT.names)

    added = F.col("__result")
    return (documents.drop(*_RESULT.names).join(later, document, "left")
            .withColumn("__result", keep(F.col(text), F.col("__repeats"))).drop("__repeats")
            .select("*", *[added[c].alias(c) for c in _RESULT.names]).drop("__result"))
