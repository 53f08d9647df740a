"""Toxicity from the words of a text, indifferent to which group a text mentions.

A sparse logistic model over the presence of words. For every labelled text
that names a group, training also looks at the same text with the name swapped
for another group's or for a neutral word, and penalises any change of score.
So a group's name cannot become evidence by itself.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.llm.labels import held_out, learning_sample
from playstar.llm.text import RunHasher, lower_ascii, non_alphanumeric, owners, text_blocks, word_bounds

SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 64 << 20
#: How strongly training may favour few words; the data decide between these.
SPARSITIES = (3e-5, 1e-4, 3e-4)
#: Names of groups in four languages; a swap takes another name of the same row, or none.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("women", "men"), ("woman", "man"), ("female", "male"), ("immigrant", "refugee", "foreigner"),
    ("immigrants", "refugees", "foreigners"), ("disabled", "blind", "deaf", "autistic"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


def term_hashes(terms: list[str]) -> np.ndarray:
    batch = pa.record_batch({"text": pa.array(terms, pa.string())})
    hasher = RunHasher()
    return np.concatenate([hasher.words(data, offsets[:-1], offsets[1:]) for data, offsets in text_blocks([batch])])


def _word_hashes(data: np.ndarray, offsets: np.ndarray, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, bounds = word_bounds(data, offsets, non_alphanumeric())
    return hasher.words(data, starts, ends), owners(bounds)


def _swaps(row: np.ndarray, column: np.ndarray, vocabulary: np.ndarray, groups) -> tuple[np.ndarray, ...]:
    """(example, column, sign) entries of the feature changes that swapping identity terms makes."""
    examples, columns, signs, count = [], [], [], 0
    for group in groups:
        hashes = term_hashes(list(group))
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        at = np.where(vocabulary[at] == hashes, at, -1)
        for i, term in enumerate(at):
            for other in ({at[(i + 1) % len(at)], -1} if term >= 0 else ()):
                mentions = row[column == term]
                new = np.arange(count, count + len(mentions))
                examples.append(new), columns.append(np.full(len(new), term)), signs.append(np.full(len(new), -1.0))
                if other >= 0:
                    examples.append(new), columns.append(np.full(len(new), other)), signs.append(np.ones(len(new)))
                count += len(mentions)
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), 0
    return np.concatenate(examples), np.concatenate(columns), np.concatenate(signs), count


def train(words: list[np.ndarray], labels: np.ndarray, groups=IDENTITY_TERMS, least_documents: int = 5,
          sparsity: float = 1e-4, indifference: float = 1.0, steps: int = 300) -> SimpleNamespace:
    """Word weights from each example's distinct word hashes, by accelerated proximal gradient steps.

    Minimises the log loss plus ``sparsity`` times the weights' sizes plus
    ``indifference`` times the mean squared score change over all swaps.
    """
    row = np.repeat(np.arange(len(words)), [len(x) for x in words])
    column = np.concatenate(words) if words else np.zeros(0, np.uint64)
    vocabulary, column, count = np.unique(column, return_inverse=True, return_counts=True)
    frequent = count >= least_documents
    if not frequent.any():
        return SimpleNamespace(vocabulary=vocabulary[:0], weights=np.zeros(0), base=0.0)
    kept = frequent[column]
    row, column = row[kept], (np.cumsum(frequent) - 1)[column[kept]]
    vocabulary, size = vocabulary[frequent], len(labels)
    swap, swapped, sign, swaps = _swaps(row, column, vocabulary, groups)
    weights = ahead = np.zeros(len(vocabulary))
    share = (labels.sum() + 1) / (size + 2)
    base = float(np.log(share / (1 - share)))
    # Each word gets a step by how many examples hold it, so that rare telling words learn as fast as common ones.
    step = size / (count[frequent] * 2.0 + indifference * 8.0 * np.bincount(swapped, minlength=len(vocabulary)) * size / max(swaps, 1))
    momentum = 1.0
    for _ in range(steps):
        margin = np.clip(base + np.bincount(row, ahead[column], size), -50, 50)
        error = 1 / (1 + np.exp(-margin)) - labels
        gradient = np.bincount(column, error[row], len(vocabulary)) / size
        if swaps:
            change = np.bincount(swap, sign * ahead[swapped], swaps)
            gradient += 2 * indifference / swaps * np.bincount(swapped, sign * change[swap], len(vocabulary))
        moved = ahead - step * gradient
        fresh = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = fresh + (momentum - 1) / following * (fresh - weights)
        weights, momentum = fresh, following
        base -= 2.0 * float(error.mean())
    used = weights != 0
    return SimpleNamespace(vocabulary=vocabulary[used], weights=weights[used], base=base)


def choose_sparsity(words: list[np.ndarray], labels: np.ndarray, folds: int = 2) -> float:
    """The sparsity with the least log loss on examples left out of training, each example once."""
    fold = np.arange(len(labels)) % folds
    losses = []
    for sparsity in SPARSITIES:
        loss = 0.0
        for left_out in range(folds):
            inside, outside = np.flatnonzero(fold != left_out), np.flatnonzero(fold == left_out)
            model = train([words[i] for i in inside], labels[inside], sparsity=sparsity, steps=150)
            found = [words[i] for i in outside]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
            score = np.clip(predict(model, np.concatenate(found or [np.zeros(0, np.uint64)]), owner, len(found)), 1e-9, 1 - 1e-9)
            loss -= float(np.log(np.where(labels[outside] > 0, score, 1 - score)).sum())
        losses.append(loss)
    return SPARSITIES[int(np.argmin(losses))]


def predict(model: SimpleNamespace, hashes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The score of each of ``size`` texts from its words; a repeated word counts once."""
    margin = np.full(size, model.base)
    if len(model.vocabulary) and len(hashes):
        at = np.minimum(np.searchsorted(model.vocabulary, hashes), len(model.vocabulary) - 1)
        known = model.vocabulary[at] == hashes
        pairs = np.unique(owner[known] * len(model.vocabulary) + at[known])
        margin += np.bincount(pairs // len(model.vocabulary), model.weights[pairs % len(model.vocabulary)], size)
    return 1 / (1 + np.exp(-margin))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                 sample_bytes: int = SAMPLE_BYTES) -> SimpleNamespace:
    """A model of ``labels.toxic``, learned from at most ``sample`` whole documents of at most ``sample_bytes`` together.

    Only documents that are not held out take part, also in the choice of the model's sparsity.
    """
    def describe(batches):
        hasher = RunHasher()
        for label, data, offsets in text_blocks(batches, "label"):
            hashes, owner = _word_hashes(data, offsets, hasher)
            cuts = np.searchsorted(owner, np.arange(1, len(label)))
            yield pa.record_batch(
                [label, pa.array([np.unique(x).tobytes() for x in np.split(hashes, cuts)], pa.binary())],
                ["label", "words"])

    rows = learning_sample(documents, labels, "toxic", sample, sample_bytes).mapInArrow(
        describe, "label double, words binary").toPandas()
    words, toxic = [np.frombuffer(x, np.uint64) for x in rows["words"]], rows["label"].to_numpy(float)
    return train(words, toxic, sparsity=choose_sparsity(words, toxic))


def score_toxicity(documents: DataFrame, model: SimpleNamespace) -> DataFrame:
    """``documents`` with ``toxicity_score`` from 0 to 1; null and empty texts get the base rate."""
    documents = documents.drop("toxicity_score")

    def score(batches):
        hasher = RunHasher()
        for batch in batches:
            names = batch.schema.names
            for *columns, data, offsets in text_blocks([batch], *names):
                scores = predict(model, *_word_hashes(data, offsets, hasher), len(offsets) - 1)
                yield pa.record_batch([*columns, pa.array(scores)], [*names, "toxicity_score"])

    return documents.mapInArrow(score, documents.withColumn("toxicity_score", F.lit(None).cast("double")).schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.7).cast("int").alias("predicted"))
