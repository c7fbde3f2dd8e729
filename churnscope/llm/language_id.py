"""Language identification with a byte convolutional network trained in numpy.

A text is cut into windows of ``WINDOW`` bytes.  Filters two, three and four
bytes wide slide over embedded bytes, each filter keeps its maximum over the
window, and a softmax over these maxima gives the window's languages.  A
text's prediction is the average over all its windows, weighted by length.

Training reads a bounded sample of labelled texts (``max_texts``); prediction
covers every byte of every text in Arrow batches.

Defined results: texts that are NULL or have no letter get ``und`` with score
0; so does everything if no labelled text was found.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnscope.llm.texts import map_texts

WINDOW = 128            # bytes
WIDTHS = (2, 3, 4)      # bytes that a filter sees
FILTERS = 12            # of each width
EMBEDDING = 8
UNKNOWN = "und"

# A-Z lower-cased; digits, control characters and white space are one blank.
BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b < 32 or 48 <= b <= 57 else b for b in range(256))
LETTER = re.compile(r"[^\W\d_]")

LANGUAGE = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def padded(text: str | bytes) -> bytes:
    """The text's bytes, filled up with zeros to whole windows."""
    data = (text if isinstance(text, bytes) else text.encode("utf-8", "replace")).translate(BYTES)
    return data + b"\0" * (-len(data) % WINDOW)


class ByteNetwork:
    """Embedding, filters of several widths, max pooling over the window, softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        reach, n = max(WIDTHS), FILTERS * len(WIDTHS)
        # Narrow filters are wide ones whose further bytes have no weight.
        self.seen = np.repeat(np.array([[j < w for w in WIDTHS] for j in range(reach)], np.float32), EMBEDDING, 0)
        self.seen = np.repeat(self.seen, FILTERS, 1)
        self.weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": rng.normal(0, 0.2, (reach * EMBEDDING, n)).astype(np.float32) * self.seen,
            "filter_bias": np.zeros(n, np.float32),
            "output": rng.normal(0, 0.1, (n, len(languages))).astype(np.float32),
            "output_bias": np.zeros(len(languages), np.float32),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """For each place of each window, the embedded bytes that a filter sees there."""
        reach = max(WIDTHS)
        wide = np.pad(windows, ((0, 0), (0, reach - 1)))
        embedded = self.weights["embedding"][wide]
        return np.concatenate([embedded[:, j:j + windows.shape[1]] for j in range(reach)], axis=2)

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        patches = self._patches(windows)
        found = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        found = found.reshape(*windows.shape, -1)
        return patches, found, found.max(axis=1) + self.weights["filter_bias"]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights["output"] + self.weights["output_bias"]
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray, at_once: int = 256) -> np.ndarray:
        parts = [self._softmax(self._pooled(windows[i:i + at_once])[2]) for i in range(0, len(windows), at_once)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only each filter's winning place gets any."""
        patches, found, pooled = self._pooled(windows)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights["output"].T) * (pooled > 0)
        best = found.argmax(axis=1)
        chosen = np.take_along_axis(patches, best[:, :, None], axis=1)
        embedding = np.zeros_like(self.weights["embedding"])
        to_patch = back[:, :, None] * self.weights["filters"].T[None]
        wide = np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))
        for j in range(max(WIDTHS)):
            seen = np.take_along_axis(wide, best + j, axis=1)
            np.add.at(embedding, seen.ravel(),
                      to_patch[:, :, j * EMBEDDING:(j + 1) * EMBEDDING].reshape(-1, EMBEDDING))
        return {
            "embedding": embedding,
            "filters": np.einsum("nfk,nf->kf", chosen, back) * self.seen,
            "filter_bias": back.sum(axis=0),
            "output": np.maximum(pooled, 0).T @ error,
            "output_bias": error.sum(axis=0),
        }

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.005,
            seed: int = 7) -> ByteNetwork:
        """Adam over shuffled batches; some windows are cut short so that short texts are learnt too."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                at, step = order[i:i + batch], step + 1
                length = np.where(rng.random(len(at)) < 0.5, WINDOW, rng.integers(8, WINDOW, len(at)))
                cut = np.where(np.arange(WINDOW) < length[:, None], windows[at], 0)
                for k, g in self.gradients(cut, labels[at]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self

    def predict(self, texts: list[str | None]) -> list[list]:
        """Language and average probability of each whole text."""
        known = [t is not None and LETTER.search(t) is not None for t in texts]
        pred, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for i, text in enumerate(texts):
            if known[i] and self.languages:
                data = padded(text)
                windows = np.frombuffer(data, np.uint8).reshape(-1, WINDOW)
                size = np.full(len(windows), WINDOW)
                size[-1] = len(data.rstrip(b"\0")) - WINDOW * (len(windows) - 1)
                mean = np.average(self.probabilities(windows), axis=0, weights=np.maximum(size, 1))
                best = int(mean.argmax())
                pred[i], score[i] = self.languages[best], min(1.0, float(mean[best]))
        return [pred, score]


def train_network(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = 6000,
                  pieces: int = 2) -> ByteNetwork:
    """Fit the network on at most ``max_texts`` labelled texts, drawn by hash over the whole table.

    Each text gives ``pieces`` windows from places drawn by hash.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull() & (F.char_length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    draw = F.xxhash64("text", F.lit(5))
    share = min(1.0, 2.0 * max_texts / max(1, labelled.count()))
    span = F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1
    places = [(F.pmod(F.xxhash64("text", F.lit(i)), span) + 1).cast("int") for i in range(pieces)]
    sample = (labelled.filter(F.pmod(draw, F.lit(1_000_003)) < share * 1_000_003)
              .select("lang", draw.alias("draw"), *[F.substr("text", p, F.lit(WINDOW)).alias(f"piece_{i}")
                                                    for i, p in enumerate(places)])
              .orderBy("draw").limit(max_texts).collect())
    languages = sorted({r["lang"] for r in sample})
    network = ByteNetwork(languages)
    if sample:
        windows = np.stack([np.frombuffer(padded(r[f"piece_{i}"])[:WINDOW], np.uint8)
                            for i in range(pieces) for r in sample])
        network.fit(windows, np.array([languages.index(r["lang"]) for _ in range(pieces) for r in sample]))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork, text_col: str = "text",
                      carry: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score of each whole text."""
    return map_texts(docs, text_col, LANGUAGE, lambda: network.predict, carry)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def keep_known_languages(docs: DataFrame, network: ByteNetwork, text_col: str = "text",
                         min_score: float = 0.3) -> DataFrame:
    """Only the documents whose language is recognised, columns unchanged.

    Texts without letters go, and those whose best language scores hardly
    above chance.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("document_text"))
    found = identify_language(rows, network, "document_text", carry=["document"])
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("document.*")
