"""Document quality as a generalised additive model with pairwise interactions.

A text is described by a few shares and ratios. Training cycles over them and
fits a shallow tree to the remaining error of one feature at a time; the trees
add up to one lookup table per feature, and then to one per interacting pair.
Scoring sorts the features into bins and adds table entries, whole blocks of
documents at once.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.llm.labels import held_out, learning_sample
from playstar.llm.text import RunHasher, lower_ascii, owners, spaces, text_blocks, word_bounds

SAMPLE_DOCUMENTS = 20_000
FEATURES = ("bytes", "words", "word_length", "upper", "digits", "punctuation", "symbols", "lines", "other_scripts",
            "symbol_endings", "capitalised", "distinct_words", "distinct_phrases", "distinct_lines")


def _distinct_share(values: np.ndarray, offsets: np.ndarray, valid: np.ndarray | None = None) -> np.ndarray:
    """Per document, the share of its values that are different ones; 1 without values."""
    owner = owners(offsets)
    if valid is not None:
        values, owner = values[valid], owner[valid]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    size = len(offsets) - 1
    total = np.bincount(owner, minlength=size)
    return np.where(total > 0, np.bincount(owner, weights=fresh, minlength=size) / np.maximum(total, 1), 1.0)


def text_features(data: np.ndarray, offsets: np.ndarray, hasher: RunHasher) -> np.ndarray:
    """One row of FEATURES per document of a block; all of an empty text's shares are 0 or, if distinct ones, 1."""
    size = np.diff(offsets)
    kinds = np.zeros(256, np.uint8)
    kinds[65:91], kinds[48:58], kinds[[*b".,;:!?'\"()-"]], kinds[[*b"#$%&*+/<=>@[\\]^_`{|}~"]] = 1, 2, 3, 4
    kinds[10], kinds[128:] = 5, 6
    kind = kinds[data]

    def share(hits, bounds=offsets):
        sums = np.concatenate([[0], np.cumsum(hits)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)

    starts, ends, words = word_bounds(data, offsets, spaces())
    count = np.diff(words)
    hashes = hasher.words(lower_ascii(data), starts, ends)
    phrases = hasher.windows(hashes, 3)
    last = np.repeat(words[1:], count)[:len(phrases)]
    newline = np.arange(256) == 10
    line_starts, line_ends, lines = word_bounds(data, offsets, newline)
    return np.column_stack([
        np.log1p(size), np.log1p(count), share(ends - starts, words), *(share(kind == k) for k in range(1, 7)),
        share((kind[ends - 1] == 4) | (data[ends - 1] == ord("!")), words), share(kind[starts] == 1, words),
        _distinct_share(hashes, words),
        _distinct_share(np.append(phrases, np.zeros(len(hashes) - len(phrases), np.uint64)), words,
                        np.append(np.arange(len(phrases)) + 3 <= last, np.zeros(len(hashes) - len(phrases), bool))),
        _distinct_share(hasher.words(data, line_starts, line_ends), lines)])


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 20.0) -> np.ndarray:
    """A value per bin: the leaf means of a tree with ``depth`` levels of splits over ordered bins."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    mean = np.full(len(gradient), g[-1] / (h[-1] + 1.0))
    if depth == 0 or len(gradient) < 2:
        return mean
    left, right = h[:-1], h[-1] - h[:-1]
    gain = np.where((left >= least / 4) & (right >= least / 4),
                    g[:-1] ** 2 / (left + 1.0) + (g[-1] - g[:-1]) ** 2 / (right + 1.0), -1.0)
    at = int(np.argmax(gain)) + 1
    if gain[at - 1] <= g[-1] ** 2 / (h[-1] + 1.0):
        return mean
    return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best table of four leaves (one split on each axis) over a pair's bins, and its gain."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    rows, columns = len(gradient), gradient.shape[1]
    if min(rows, columns) < 2:
        return np.zeros_like(gradient), 0.0
    inner = (slice(1, rows), slice(1, columns))

    def parts(x):
        a, b, c = x[inner], x[1:rows, -1:], x[-1:, 1:columns]
        return a, b - a, c - a, x[-1, -1] - b - c + a

    leaves = [(p, q) for p, q in zip(parts(g), parts(h))]
    gain = sum(p ** 2 / (q + 1.0) for p, q in leaves)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [p[i, j] / (q[i, j] + 1.0) for p, q in leaves]
    table = np.empty_like(gradient)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = values
    return table, float(gain[i, j])


def train(features: np.ndarray, labels: np.ndarray, bins: int = 32, pair_bins: int = 8, rounds: int = 150,
          pairs: int = 6, rate: float = 0.1) -> SimpleNamespace:
    """Lookup tables for single features and the strongest ``pairs``; without examples every score is one half."""
    count = features.shape[1]
    quantiles = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)
                 for column in features.T]
    coarse = [cuts[::max(1, len(cuts) // (pair_bins - 1))] for cuts in quantiles]
    model = SimpleNamespace(cuts=quantiles, coarse=coarse, tables=[np.zeros(len(c) + 1) for c in quantiles],
                            pairs=[], pair_tables=[], base=0.0)
    if not len(labels):
        return model
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.base = float(np.log(share / (1 - share)))
    fine = [np.searchsorted(c, x, side="right") for c, x in zip(quantiles, features.T)]
    rough = [np.searchsorted(c, x, side="right") for c, x in zip(coarse, features.T)]
    margin = np.full(len(labels), model.base)

    def error():
        chance = 1 / (1 + np.exp(-margin))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for f in range(count):
            gradient, weight = error()
            size = len(model.tables[f])
            update = rate * _tree(np.bincount(fine[f], gradient, size), np.bincount(fine[f], weight, size), 2)
            model.tables[f] += update
            margin += update[fine[f]]

    def pair_sums(a, b):
        gradient, weight = error()
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        cell = rough[a] * shape[1] + rough[b]
        return cell, *(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (gradient, weight))

    gains = {(a, b): _quadrants(*pair_sums(a, b)[1:])[1] for a in range(count) for b in range(a + 1, count)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 3):
        for table, (a, b) in zip(model.pair_tables, model.pairs):
            cell, gradient, weight = pair_sums(a, b)
            update = rate * _quadrants(gradient, weight)[0]
            table += update
            margin += update.ravel()[cell]
    return model


def predict(model: SimpleNamespace, features: np.ndarray) -> np.ndarray:
    margin = np.full(len(features), model.base)
    for cuts, table, column in zip(model.cuts, model.tables, features.T):
        margin += table[np.searchsorted(cuts, column, side="right")]
    rough = [np.searchsorted(c, x, side="right") for c, x in zip(model.coarse, features.T)]
    for (a, b), table in zip(model.pairs, model.pair_tables):
        margin += table[rough[a], rough[b]]
    return 1 / (1 + np.exp(-margin))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SimpleNamespace:
    """A model of ``labels.quality`` (1 is good), learned from at most ``sample`` documents."""
    def describe(batches):
        hasher = RunHasher()
        for label, data, offsets in text_blocks(batches, "label"):
            rows = text_features(data, offsets, hasher)
            yield pa.record_batch([label, pa.array(list(rows), pa.list_(pa.float64()))], ["label", "features"])

    rows = learning_sample(documents, labels, "quality", sample).mapInArrow(
        describe, "label double, features array<double>").toPandas()
    features = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return train(features, rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: SimpleNamespace) -> DataFrame:
    """``documents`` with ``quality_score`` from 0 to 1; every text gets one, null and empty ones too."""
    documents = documents.drop("quality_score")

    def score(batches):
        hasher = RunHasher()
        for batch in batches:
            names = batch.schema.names
            for *columns, data, offsets in text_blocks([batch], *names):
                scores = predict(model, text_features(data, offsets, hasher))
                yield pa.record_batch([*columns, pa.array(scores)], [*names, "quality_score"])

    return documents.mapInArrow(score, documents.withColumn("quality_score", F.lit(None).cast("double")).schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict, and whether its label was held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
