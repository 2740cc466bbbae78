"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text; the
strongest response of each filter feeds a softmax. A text's windows cover all
of it and vote by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.llm.tables import read
from adplan.llm.words import chunks, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts that train one language, on average.
TEXTS_PER_LANGUAGE = 300
EPOCHS = 12
UNKNOWN = "und"


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each padded with blanks; each window's text and length."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    count = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), count)
    part = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    used = np.minimum(lengths[text] - part * WINDOW, WINDOW)
    out = np.full((len(text), WINDOW), 32, np.uint8)
    out[np.arange(WINDOW) < used[:, None]] = data
    return out, text, used


class ByteNetwork:
    """Weights of the network; a filter is a table of 256 values for each byte it spans."""

    def __init__(self, n_labels: int):
        random = np.random.default_rng(7)
        self.filters = [random.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, n_labels)).astype(np.float32)

    def pool(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every place."""
        for width, tables in zip(WIDTHS, self.filters, strict=True):
            n = WINDOW - width + 1
            response = np.take(tables[0], x[:, :n], axis=0)
            for k in range(1, width):
                response += np.take(tables[k], x[:, k : k + n], axis=0)
            yield response

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = np.maximum(features, 0) @ self.out[:-1] + self.out[-1]
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each label for each window."""
        parts = [np.concatenate([r.max(1) for r in self.pool(x[i : i + 128])], 1) for i in range(0, len(x), 128)]
        return self.probabilities(np.concatenate(parts)) if parts else np.empty((0, self.out.shape[1]))

    def train(self, x: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the cross-entropy; the gradient of a filter flows to its strongest place only."""
        random = np.random.default_rng(8)
        weights = [*self.filters, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(x))
            for at in range(0, len(x), 64):
                batch, truth = x[order[at : at + 64]], labels[order[at : at + 64]]
                rows, columns = np.arange(len(batch))[:, None], np.arange(FILTERS)
                places = []
                features = []
                for response in self.pool(batch):
                    places.append(response.argmax(1))
                    features.append(response[rows, places[-1], columns])
                pooled = np.concatenate(features, 1)
                error = self.probabilities(pooled)
                error[np.arange(len(batch)), truth] -= 1
                error /= len(batch)
                back = (error @ self.out[:-1].T) * (pooled > 0)
                gradients = [np.zeros_like(w) for w in weights]
                for i, width in enumerate(WIDTHS):
                    flow = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(width):
                        np.add.at(gradients[i][k], (batch[rows, places[i] + k], columns), flow)
                gradients[-1][:-1] = np.maximum(pooled, 0).T @ error
                gradients[-1][-1] = error.sum(0)
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit_languages(labelled: DataFrame) -> tuple[list[str], ByteNetwork]:
    """Train on a hashed sample of the labelled texts, each whole: ``TEXTS_PER_LANGUAGE`` of each ``lang`` on average."""
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("doc_id", F.lit("train")).alias("hash"))
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(counts), "lang").where(share < F.lit(TEXTS_PER_LANGUAGE) / F.col("n"))
    sample = sample.select("lang", "text").toPandas().sort_values(["lang", "text"])
    languages = sorted(set(sample["lang"]))
    network = ByteNetwork(max(len(languages), 1))
    if languages:
        x, text, used = windows(pa.array(sample["text"], pa.string()))
        labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
        enough = used >= 32
        network.train(x[enough], labels[text[enough]])
    return languages, network


def identify(docs: DataFrame, languages: list[str], network: ByteNetwork) -> DataFrame:
    """``doc_id``, the language of each whole text as ``lang_pred``, and its probability as ``score``.

    A text that is null or has no letter, and any text when no language was
    learned, gets ``und`` with score 0. Repeated rows are judged alike.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        for batch in chunks(batches):
            x, text, used = windows(batch["text"])
            votes = np.zeros((batch.num_rows, network.out.shape[1]))
            np.add.at(votes, text, network.predict(x) * used[:, None])
            votes /= np.maximum(votes.sum(1, keepdims=True), 1e-9)
            known = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(names[np.where(known, votes.argmax(1), len(languages))], pa.string()),
                "score": pa.array(np.where(known, votes.max(1), 0.0)),
            })

    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), text.rlike("\\p{L}").alias("has_letter"))
    return rows.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    languages, network = fit_languages(docs.where(~held_out()))
    return identify(docs, languages, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
