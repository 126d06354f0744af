"""Drop lines that an earlier document already holds.

A line's key is the line without white space (space and tab to carriage
return) at its ends and with A-Z lower-cased. Keys of at least ``min_chars``
code points found in at least two documents stay only in the document with the
smallest id; there, every line with the key stays.

Each partition fills two Bloom filters, one for keys seen once and one for
keys seen twice. Merging two partitions also marks as seen twice what both
have seen once. Only lines in the merged second filter are shuffled, by a
128-bit digest of their key, to confirm the repeat and to choose the first
document.

Null and empty texts count as one empty line. Rows that repeat a document id
are treated alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sitescope.llm import repeats

SPACE = " \t\n\v\f\r"
_RESULT = StructType([StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
                      StructField("kept_text", StringType())])


def line_digest(line: str, min_chars: int) -> bytes | None:
    """Digest of the line's key; None for keys too short to be dropped."""
    key = line.strip(SPACE)
    if len(key) < min_chars:
        return None
    # bytes.lower() changes A-Z only
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest()


def _digests(text: str | None, min_chars: int) -> list[bytes]:
    """The distinct digests of a text's lines."""
    found = dict.fromkeys(line_digest(line, min_chars) for line in (text or "").split("\n"))
    found.pop(None, None)
    return list(found)


def _short(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2].copy()


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, document: str = "doc_id",
                        text: str = "text", log_cells: int = 28) -> DataFrame:
    """Return ``documents`` with the columns ``n_lines`` (before dropping),
    ``n_dropped`` and ``kept_text`` (which replace columns of these names).

    ``log_cells`` sets the size of the filters: 2**28 bits take 32 MB.
    """
    def keys_of(texts: pa.Array) -> Iterator[np.ndarray]:
        yield _short([key for value in texts for key in _digests(value.as_py(), min_chars)])

    shared = repeats.shared_keys(documents.select(text), keys_of, repeats.Shape(log_cells, 3, False))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner = [], []
            for i, value in enumerate(batch.column(1)):
                own = _digests(value.as_py(), min_chars)
                keys += own
                owner += [i] * len(own)
            may = shared.value.may_repeat(_short(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()).filter(pa.array(may)),
                 batch.column(0).take(pa.array(np.array(owner, np.int64)[may]))], names=["line_key", document])

    id_type = documents.schema[document].dataType.simpleString()
    found = documents.select(document, text).mapInArrow(suspects, f"line_key binary, `{document}` {id_type}")
    later = repeats.later_occurrences(found, "line_key", document)

    @F.arrow_udf(_RESULT)
    def keep(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for value, known in zip(texts, repeated):
            lines, gone = (value.as_py() or "").split("\n"), set(known.as_py() or ())
            kept = [x for x in lines if line_digest(x, min_chars) not in gone] if gone else lines
            rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        n_lines, n_dropped, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                           pa.array(kept, pa.string())], names=_RESULT.names)

    added = F.col("__result")
    return (documents.drop(*_RESULT.names).join(later, document, "left")
            .withColumn("__result", keep(F.col(text), F.col("__repeats"))).drop("__repeats")
            .select("*", *[added[c].alias(c) for c in _RESULT.names]).drop("__result"))
