"""Text helpers shared by the corpus operators: words, word hashes, Arrow batches.

Two kinds of word are used.  *Plain words* are lower-case runs of letters and
digits (any character beyond ASCII counts as a letter); everything else
separates them.  *Raw words* are runs of anything but ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITE_SPACE = "\t\n\x0b\x0c\r "

# Byte table over UTF-8: A-Z become a-z, other ASCII but digits and a-z become spaces.
PLAIN_WORD_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))
LOWER_TABLE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_GOLDEN = 0x9E3779B97F4A7C15


def plain_words(text: str | None) -> list[bytes]:
    """The plain words of a text as UTF-8; none for NULL."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN_WORD_TABLE).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_GOLDEN))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, equal for equal spans.

    Polynomial hashes modulo 2**64 from one running sum, so overlapping spans
    cost no more than one pass.
    """
    base = _GOLDEN | 1
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=running[1:])
    shift = _powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]
    return mix((running[ends] - running[starts]) * shift + (ends - starts).astype(np.uint64))


def raw_word_hashes(data: bytes, chunk: int = 1 << 20) -> np.ndarray:
    """64-bit hashes of the raw words of UTF-8 bytes, in order.

    Long texts are hashed in pieces that end between words, so memory beyond
    the result stays small.
    """
    parts, at = [], 0
    while at < len(data):
        end = len(data)
        if end - at > chunk:
            gap = max(data.rfind(c, at, at + chunk) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            if gap > at:
                end = gap
        piece = np.frombuffer(data, np.uint8, end - at, at)
        solid = np.zeros(len(piece) + 2, np.int8)
        solid[1:-1] = (piece != 32) & ((piece < 9) | (piece > 13))
        edges = np.flatnonzero(np.diff(solid))
        parts.append(span_hashes(_BYTE_VALUES[piece], edges[::2], edges[1::2]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return span_hashes(words, starts, starts + width)


def map_texts(docs: DataFrame, text_col: str, result: StructType, start: Callable,
              carry: list[str] | None = None) -> DataFrame:
    """Add the columns of ``result``, computed from each whole text in Arrow batches.

    ``start()`` runs once per task and returns a function from a list of texts
    to one list of values per result column.  ``carry`` names the input
    columns to keep (all by default); an input column with the name of a
    result column is replaced, upper and lower case being equal.
    """
    taken = {f.name.lower() for f in result}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in taken]
    schema = StructType([docs.schema[c] for c in kept] + list(result))
    names, types = schema.names, [to_arrow_type(f.dataType) for f in result]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = start()
        for batch in batches:
            columns = scan(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(v, t) for v, t in zip(columns, types)], names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text")).mapInArrow(run, schema)


def private_prefix(df: DataFrame) -> str:
    """A prefix that no column of the table starts with, for columns of intermediate steps."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def sha256_of_text(column) -> F.Column:
    """Lower-case hex SHA-256 of a string column's UTF-8 bytes."""
    return F.sha2(F.encode(column, "UTF-8"), 256)
