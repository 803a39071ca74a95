"""Language identification with a small byte convolutional network.

Texts are cut into windows of a fixed number of bytes.  Filters of several
widths slide over the embedded bytes, each keeps its highest response in the
window, and a softmax over these maxima gives the languages' probabilities.
A text's prediction averages all of its windows.  The network is trained in
numpy on the driver from a bounded sample of labelled rows; prediction
covers every byte of every text inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 24
EMBEDDING = 8
EXCERPTS = 4
LEAST_TEXTS = 100
BATCH_WINDOWS = 2048
CACHED_WINDOWS = 128  # whose responses fit into a core's cache


def byte_windows(data: bytes) -> np.ndarray:
    """``data`` as rows of ``WINDOW`` bytes; the last row is padded with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(data)] = np.frombuffer(data, np.uint8)
    return out.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Weights of the network and the languages it tells apart."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        def draw(*shape):
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        filters = [draw(w * EMBEDDING + 1, FILTERS) for w in WIDTHS]
        table = rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32)
        return cls(languages, table, filters, draw(len(WIDTHS) * FILTERS + 1, len(languages)))

    def pooled(self, windows: np.ndarray):
        """Highest response of each filter per window, with where it was found."""
        x = self.embedding[windows]
        peaks, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            spots = WINDOW - width + 1
            response = np.zeros((len(windows), spots, FILTERS), np.float32)
            for j in range(width):
                response += x[:, j : j + spots] @ weights[j * EMBEDDING : (j + 1) * EMBEDDING]
            place = response.argmax(axis=1)
            peaks.append(np.take_along_axis(response, place[:, None], 1)[:, 0] + weights[-1])
            places.append(place)
        return np.maximum(np.hstack(peaks), 0), places

    def tables(self) -> tuple[float, list[list[np.ndarray]]]:
        """A scale and, per width, what each pair of bytes or last single byte adds to the filters, in steps of it."""
        found = []
        for width, weights in zip(WIDTHS, self.filters):
            taps = [self.embedding @ weights[j * EMBEDDING : (j + 1) * EMBEDDING] for j in range(width)]
            pairs = [(taps[j][:, None] + taps[j + 1][None]).reshape(-1, FILTERS) for j in range(0, width - 1, 2)]
            found.append(pairs + taps[width - width % 2 :])
        # The parts of one response add up to less than 2^15 steps.
        scale = max(sum(float(np.abs(part).max()) for part in parts) for parts in found) / 32_000 or 1.0
        return scale, [[np.round(part / scale).astype(np.int16) for part in parts] for parts in found]

    def probabilities(self, windows: np.ndarray, scale: float, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Each window's languages; the responses of ``pooled``, looked up instead of multiplied."""
        single = windows.astype(np.intp)
        pairs = single[:, :-1] << 8 | single[:, 1:]
        peaks = []
        for width, weights, parts in zip(WIDTHS, self.filters, tables):
            spots = WINDOW - width + 1
            response = np.zeros((), np.int16)
            for n, part in enumerate(parts):
                response = response + part.take((pairs if len(part) > 256 else single)[:, 2 * n : 2 * n + spots], axis=0, mode="clip")
            while (size := response.shape[1]) > 1:  # halves that may overlap, since only the highest counts
                half = (size + 1) // 2
                response = np.maximum(response[:, :half], response[:, size - half :])
            peaks.append(response[:, 0] * np.float32(scale) + weights[-1])
        return self._softmax(np.maximum(np.hstack(peaks), 0))

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        z = hidden @ self.output[:-1] + self.output[-1]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted cross-entropy, in the order of ``parameters``."""
        hidden, places = self.pooled(windows)
        error = self._softmax(hidden)
        error[np.arange(len(target)), target] -= 1
        error *= (weight / weight.sum())[:, None]
        back = (error @ self.output[:-1].T) * (hidden > 0)
        table = np.zeros_like(self.embedding)
        grads = []
        rows = np.arange(len(windows))[:, None]
        for n, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            part = back[:, n * FILTERS : (n + 1) * FILTERS]
            grad = np.zeros_like(weights)
            for j in range(width):
                seen = windows[rows, places[n] + j]
                block = slice(j * EMBEDDING, (j + 1) * EMBEDDING)
                grad[block] = np.einsum("nfe,nf->ef", self.embedding[seen], part)
                np.add.at(table, seen, part[:, :, None] * weights[block].T[None])
            grad[-1] = part.sum(axis=0)
            grads.append(grad)
        out = np.vstack([hidden.T @ error, error.sum(axis=0)])
        return [table, *grads, out]

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.output]


def train(texts: list[str], languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """A network fitted to labelled texts by Adam; each language weighs the same."""
    names = sorted(set(languages))
    windows, target = [], []
    for text, language in zip(texts, languages):
        rows = byte_windows(text.encode("utf-8"))
        windows.append(rows)
        target.extend([names.index(language)] * len(rows))
    x, y = np.vstack(windows), np.array(target)
    weight = (1 / np.bincount(y, minlength=len(names)))[y]
    rng = np.random.default_rng(seed)
    net = ByteNetwork.fresh(names, rng)
    mean = [np.zeros_like(p) for p in net.parameters()]
    square = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 128):
            pick = order[start : start + 128]
            step += 1
            for p, g, m, s in zip(net.parameters(), net.gradients(x[pick], y[pick], weight[pick]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_network(labelled: DataFrame, sample_rows: int = 3000) -> ByteNetwork | None:
    """Train on distinct texts of ``text, lang``, as many of each language, drawn by a hash of the text.

    The languages share ``sample_rows``, but each gets up to ``LEAST_TEXTS``, so
    that a rare one is learned too.  From each text come a few excerpts spread
    over its whole length.  Rows with a null text or language are left out;
    without any row there is no network.
    """
    step = F.greatest(F.length("text") / F.lit(EXCERPTS), F.lit(1)).cast("int")
    excerpts = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(F.col("text"), i * step + 1, F.lit(WINDOW)))
    usable = labelled.filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).withColumn("draw", F.xxhash64("text"))
    texts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    if not texts:
        return None
    most = max(LEAST_TEXTS, sample_rows // len(texts))
    # Drawing about four times the sample first keeps what the tasks send from growing with their number.
    bounds = {lang: int(min(1.0, 4 * most / max(1, n)) * (1 << 30)) for lang, n in texts.items()}
    bound = F.create_map(*[F.lit(x) for pair in bounds.items() for x in pair])[F.col("lang")]
    drawn = usable.filter(F.pmod("draw", F.lit(1 << 30)) < bound).select("draw", "lang", excerpts.alias("excerpts"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = drawn.dropDuplicates(["lang", "draw"]).withColumn("place", place).filter(F.col("place") <= most)
    pairs = [(e, r["lang"]) for r in sample.orderBy("draw", "lang").collect() for e in r["excerpts"] if e.strip()]
    return train([p[0] for p in pairs], [p[1] for p in pairs]) if pairs else None


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if there is no network.  Rows and their other columns are kept.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        # One text at a time becomes a Python string, so a batch is not held twice.
        for total in _text_scores((t.as_py() for t in texts), network):
            best = int(total.argmax())
            names.append(network.languages[best])
            scores.append(min(1.0, float(total[best])))
        return pa.StructArray.from_arrays([pa.array(names, "string"), pa.array(scores, "double")], ["lang_pred", "score"])

    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    # Spark copies a deterministic function into every filter on its result, which would predict each text twice.
    found = docs.withColumn("__lang", predict.asNondeterministic()(F.coalesce("text", F.lit(""))))
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            "lang_pred": F.when(known, F.col("__lang.lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(known, F.col("__lang.score")).otherwise(0.0),
        }
    ).drop("__lang")


def _text_scores(texts: Iterable[str], network: ByteNetwork) -> Iterator[np.ndarray]:
    """Mean language probabilities of each text, computed over blocks of windows."""
    pending, size = [], 0
    scale, tables = network.tables()

    def flush():
        stacked = np.vstack(pending)
        parts = [network.probabilities(stacked[i : i + CACHED_WINDOWS], scale, tables) for i in range(0, len(stacked), CACHED_WINDOWS)]
        starts = np.cumsum([0, *[len(p) for p in pending[:-1]]])
        sums = np.add.reduceat(np.vstack(parts), starts, axis=0)
        return sums / np.array([len(p) for p in pending])[:, None]

    for text in texts:
        pending.append(byte_windows(text.encode("utf-8")))
        size += len(pending[-1])
        if size >= BATCH_WINDOWS:
            yield from flush()
            pending, size = [], 0
    if pending:
        yield from flush()
