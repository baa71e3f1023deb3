"""Toxicity by classifier chains.

A chain predicts its categories one after the other.  Each category has a linear
model over word and word-beginning counts, and the probabilities of the earlier
categories are further inputs of the later models.  In training these inputs are
out-of-fold predictions, so that a later model meets them as inexact as they will
be on new documents.

The models are fitted on a sample of at most ``max_rows`` labelled documents.  Their
features are counted on the cluster, and the driver receives only those that tell the
classes apart; scoring runs over all documents on the cluster.  Without any labelled
document nothing is known to be toxic, and all probabilities are next to 0.
Null and empty texts have no words and score by the models' intercepts, except that
:func:`is_toxic` never calls a text without words toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import ALNUM_LOWER, split_words, unused_name, with_text_result
from tickflow.session import new_work_dir

FEATURE_BITS = 18
#: Features of each category that the driver may choose from.
CANDIDATES = 1600
#: Lengths in bytes of the word beginnings that count as features beside the word itself.
BEGINNINGS = (5, 6, 7, 8)


class LinearModel(NamedTuple):
    """Logistic model: a weight for each feature, one for each earlier category, and the intercept."""

    weights: np.ndarray
    chained: np.ndarray
    intercept: float


class Examples(NamedTuple):
    """Training texts as entries (row, feature, value), and the number of rows."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    size: int


def word_features(words: pa.Array) -> np.ndarray:
    """Feature numbers of each word: one row a word, one column for the word and each beginning.

    The word itself is known by its first eight bytes, its last eight and its length.
    """
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.append(np.frombuffer(data or b"", np.uint8), np.zeros(1, np.uint8)).astype(np.uint64)
    factor, shift, reach = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - FEATURE_BITS), max(BEGINNINGS)
    out = np.empty((len(words), len(BEGINNINGS) + 1), np.int64)
    mark, length = np.zeros(len(words), np.uint64), np.diff(bounds)
    for i in range(2 * reach):
        at = bounds[:-1] + i if i < reach else bounds[1:] - 1 - (i - reach)
        inside = length > i % reach
        mark = (mark ^ np.where(inside, data[np.where(inside, at, -1)] + np.uint64(1), np.uint64(0))) * factor
        mark ^= mark >> np.uint64(29)
        if i + 1 in BEGINNINGS:
            out[:, BEGINNINGS.index(i + 1) + 1] = (mark ^ np.uint64(i)) * factor >> shift
    out[:, 0] = (mark ^ length.astype(np.uint64)) * factor >> shift
    return out


def text_features(texts: pa.Array) -> pa.Array:
    """For each text a list of (feature, value): counts over the square root of the number of words."""
    words = split_words(texts, ALNUM_LOWER)
    features = word_features(words.vocabulary)[words.codes]
    row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    pairs, counts = np.unique((row[:, None] << FEATURE_BITS | features).ravel(), return_counts=True)
    row, size = pairs >> FEATURE_BITS, np.maximum(np.diff(words.bounds), 1)
    fields = [pa.array((pairs & (1 << FEATURE_BITS) - 1).astype(np.int32)),
              pa.array((counts / np.sqrt(size[row])).astype(np.float32))]
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["f", "v"]))


def telling(with_it: np.ndarray, among: np.ndarray, share: float) -> np.ndarray:
    """How far features set a class apart that has a ``share`` of all texts.

    ``with_it`` counts the texts with each feature, ``among`` those of the class.
    """
    return np.abs(among - share * with_it) / np.sqrt(share * with_it + 1)


def fit_model(examples: Examples, chained: np.ndarray, y: np.ndarray, train: np.ndarray,
              features: int = 400, penalty: float = 0.3) -> LinearModel:
    """Fit a ridge logistic model on the rows ``train`` over the features that tell the classes apart best."""
    n = 1 << FEATURE_BITS
    use = train[examples.row]
    with_it, among = (np.bincount(examples.feature[m], minlength=n) for m in (use, y[examples.row] & use))
    chosen = np.argsort(-telling(with_it, among, y[train].mean()), kind="stable")[:features]
    place = np.full(n, -1, np.int16)
    place[chosen] = np.arange(features)
    column = place[examples.feature]
    x = np.zeros((examples.size, features), np.float64)
    x[examples.row[column >= 0], column[column >= 0]] = examples.value[column >= 0]
    scale = np.sqrt((x[train] ** 2).mean(0)) + 1e-3
    x = np.hstack([x / scale, chained, np.ones((examples.size, 1))])[train]
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w, target = np.zeros(x.shape[1]), y[train].astype(float)
    for _ in range(12):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    weights = np.zeros(n, np.float32)
    weights[chosen] = w[:features] / scale
    return LinearModel(weights, w[features:-1], float(w[-1]))


def predict(model: LinearModel, linear: np.ndarray, chained: np.ndarray) -> np.ndarray:
    """Probabilities from the weighted sums of features and the earlier categories' probabilities."""
    return 1 / (1 + np.exp(-np.clip(linear + chained @ model.chained + model.intercept, -30, 30)))


def fit_chain(examples: Examples, labels: np.ndarray, folds: int = 4) -> list[LinearModel]:
    """One model for each column of the boolean ``labels``, in their order."""
    fold, models = np.arange(examples.size) % folds, []
    chained = np.zeros((examples.size, 0))

    def scores(model: LinearModel) -> np.ndarray:
        sums = np.bincount(examples.row, examples.value * model.weights[examples.feature], examples.size)
        return predict(model, sums, chained)

    for k, y in enumerate(labels.T):
        models.append(fit_model(examples, chained, y, np.ones(examples.size, bool)))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(examples.size)
            for f in range(folds):
                unseen[fold == f] = scores(fit_model(examples, chained, y, fold != f))[fold == f]
            chained = np.column_stack([chained, unseen])
    return models


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int = 6000,
                doc_id: str = "doc_id", text: str = "text") -> list[LinearModel]:
    """Fit a chain for the boolean columns ``categories`` of ``labels``, keyed by ``doc_id``.

    Rows with a null among the categories are left out.  The sample is the rows
    with the smallest hashes of their id, so it does not depend on the order of rows.
    """
    known = labels.select(doc_id, *categories).dropna()
    sample = known.withColumn("draw", F.xxhash64(doc_id)).orderBy("draw", doc_id).limit(max_rows)
    rows = with_text_result(
        docs.select(doc_id, text).join(F.broadcast(sample), doc_id), lambda texts: [text_features(texts)],
        T.StructType([T.StructField("list", T.ArrayType(T.StructType([
            T.StructField("f", T.IntegerType()), T.StructField("v", T.FloatType())])))]), "features", text)
    path = new_work_dir(docs.sparkSession, "toxicity-sample")
    rows = rows.select("draw", *categories, "features.list")
    rows.write.parquet(path)
    rows = docs.sparkSession.read.schema(rows.schema).parquet(path)
    size, *positive = rows.agg(F.count("*"), *(F.count_if(F.col(c)) for c in categories)).first()
    if not size:
        never = np.zeros(1 << FEATURE_BITS, np.float32)
        return [LinearModel(never, np.zeros(k), -np.inf) for k in range(len(categories))]
    counts = (rows.select(*categories, F.explode("list.f").alias("f")).groupBy("f")
              .agg(F.count("*").alias("n"), *(F.count_if(F.col(c)).alias(f"n{k}") for k, c in enumerate(categories)))
              .where("n > 2").toArrow())  # rarer ones tell nothing apart
    useful = np.zeros(1 << FEATURE_BITS, bool)
    for k, n in enumerate(positive):
        apart = telling(counts["n"].to_numpy(), counts[f"n{k}"].to_numpy(), n / size)
        useful[counts["f"].to_numpy()[np.argsort(-apart, kind="stable")[:CANDIDATES]]] = True

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("list")
            entries, row = lists.flatten(), np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            kept = useful[entries.field("f").to_numpy()]
            bounds = np.searchsorted(row[kept], np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries.filter(pa.array(kept)))
            yield batch.set_column(batch.schema.get_field_index("list"), "list", lists)

    got = rows.mapInArrow(narrow, rows.schema).toArrow()
    place = np.argsort(np.lexsort([got["draw"].to_numpy()])).astype(np.int32)
    lists = got["list"].chunks
    row = np.repeat(place, np.concatenate([c.value_lengths().to_numpy() for c in lists]))
    feature, value = (np.concatenate([c.flatten().field(i).to_numpy() for c in lists]) for i in (0, 1))
    y = np.empty((len(got), len(categories)), bool)
    y[place] = np.column_stack([got[c].to_numpy() for c in categories])
    return fit_chain(Examples(row, feature, value, len(got)), y)


def with_toxicity(docs: DataFrame, chain: list[LinearModel], categories: Sequence[str],
                  into: str = "toxicity", text: str = "text") -> DataFrame:
    """Append a struct with the probability of each category and the number of words."""
    weights = np.column_stack([m.weights for m in chain])

    def score(texts: pa.Array) -> list:
        words = split_words(texts, ALNUM_LOWER)
        each = weights[word_features(words.vocabulary)].sum(1)
        n_words, chained = np.diff(words.bounds), np.zeros((len(texts), 0))
        for k, model in enumerate(chain):
            sums = np.diff(np.concatenate([[0], np.cumsum(each[words.codes, k], dtype=np.float64)])[words.bounds])
            p = predict(model, sums / np.sqrt(np.maximum(n_words, 1)), chained)
            chained = np.column_stack([chained, p])
        return [*chained.T.copy(), n_words]

    fields = [T.StructField(c, T.DoubleType()) for c in categories] + [T.StructField("n_words", T.LongType())]
    return with_text_result(docs, score, T.StructType(fields), into, text)


def is_toxic(scores: Column, category: str = "toxic", threshold: float = 0.5) -> Column:
    """True for texts with words whose probability of ``category`` reaches ``threshold``."""
    return (scores["n_words"] > 0) & (scores[category] >= threshold)


def drop_toxic(docs: DataFrame, chain: list[LinearModel], categories: Sequence[str], text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the chain does not find toxic."""
    into = unused_name(docs, "toxicity")
    return (with_toxicity(docs, chain, categories, into, text)
            .where(~is_toxic(F.col(into))).select(*docs.columns))
