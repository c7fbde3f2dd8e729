"""Fill-in-the-middle training texts.

Two cuts split a text into prefix, middle and suffix, which are written with
marks so that the middle comes last.  Cuts fall between units: tokens (a run of ASCII
letters, or any other single character) or single characters.  Texts are
handled as UTF-8 bytes.  Characters and bytes differ only by the extra bytes
of multibyte characters, so an index of just those characters converts
places in one into places in the other; ASCII stretches need no table.

Defined results: NULL texts count as empty; empty texts and texts that hold a
mark stay plain, with NULL lengths.  Repeated rows get equal results, as do
all rows without an id.  Input columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PLAIN, PSM, SPM = "plain", "psm", "spm"

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


class WideCharacters:
    """Places and extra bytes of the multibyte characters of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.extra = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])

    def characters(self, byte: int) -> int:
        """How many characters the first ``byte`` bytes hold."""
        return int(byte - self.extra[np.searchsorted(self.at, byte)])

    def bytes(self, character: int) -> int:
        """How many bytes the first ``character`` characters take."""
        return int(character + self.extra[np.searchsorted(self.at - self.extra[:-1], character)])


def token_starts(data: np.ndarray) -> np.ndarray:
    """Byte places where tokens start."""
    letter = _LETTERS[data]
    inside = (data & 0xC0) == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def rearrange(text: bytes, draws: list[int], plain_from: int, spm_below: int, by_token: bool) -> tuple:
    """(units, form, prefix characters, middle characters, output) of one text."""
    data = np.frombuffer(text, np.uint8)
    wide = WideCharacters(data)
    starts = token_starts(data) if by_token else None
    n = len(starts) if by_token else wide.characters(len(data))
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= plain_from:
        return n, PLAIN, None, None, text
    first, second = sorted(d % (n + 1) for d in draws[:2])
    place = (lambda k: int(starts[k]) if k < n else len(text)) if by_token else wide.bytes
    a, b = place(first), place(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    lengths = wide.characters(a), wide.characters(b) - wide.characters(a)
    if draws[3] % 100 < spm_below:
        return n, SPM, *lengths, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, PSM, *lengths, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


RESULT = [StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
          StructField("middle_chars", LongType()), StructField("output", StringType())]


def fill_in_middle(docs: DataFrame, transformed_percent: int = 90, spm_percent: int = 20, unit: str = "token",
                   seed: int = 1, carry: list[str] | None = None) -> DataFrame:
    """Add n_units, form, prefix_chars, middle_chars and output to documents (doc_id, text).

    ``transformed_percent`` of the texts are rearranged, ``spm_percent`` of
    them with the suffix first.  A document's cuts and form follow from its id
    and the seed alone.  ``carry`` names the input columns to keep (all by
    default).
    """
    if unit not in ("token", "character"):
        raise ValueError("unit must be token or character")
    by_token = unit == "token"
    taken = {f.name for f in RESULT}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in taken]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substr(digest, F.lit(8 * i + 1), F.lit(8)), 16, 10).cast("long") for i in range(4)])
    schema = StructType([docs.schema[c] for c in kept] + RESULT[:-1]).add("output", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearrange(text or b"", drawn, transformed_percent, spm_percent, by_token) for drawn, text in zip(
                batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist())]
            n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + [
                pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                pa.array(middle, pa.int64()), pa.array(output, pa.binary())], schema.names)

    done = docs.select(*[F.col(f"`{c}`") for c in kept], draws.alias("__draws"), F.col("text").cast("binary").alias("__text")
                       ).mapInArrow(run, schema)
    return done.withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(F.substr(output, F.lit(4)), "<[PSM]>")
    return F.when(form == PLAIN, output).when(form == PSM, F.concat(parts[0], parts[2], parts[1])).otherwise(
        F.concat(parts[1], parts[2], parts[0]))
