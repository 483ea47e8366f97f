"""Score texts for toxicity by weak supervision.

Many weak voters look at a text: a lexicon of words, and patterns (words that
begin or end in a certain way).  A generative label model estimates how often
each voter speaks up in toxic and in clean texts, and how far voters repeat
one another, without looking at the texts' own labels.  A linear classifier
over all words and affixes then learns from the model's posterior labels, so
that it also scores texts on which no voter speaks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.language import sample_rows
from jobscope.llm.letters import mixed, read_words, word_hashes
from jobscope.llm.shared import map_texts, texts_of

_BITS = 20
#: Voters' and features' kinds: letters at most, and whether from the word's end; None for the whole word.
_KINDS = ((None, False), (4, False), (5, False), (6, False), (4, True))


class ToxicityModel(NamedTuple):
    """A linear classifier over features; 4 MB, whatever it was trained on."""

    weights: np.ndarray
    bias: float


class LabelModel(NamedTuple):
    """What the generative model found out about its voters."""

    spoken_toxic: np.ndarray  # chance that a voter speaks up in a toxic text
    spoken_clean: np.ndarray
    weight: np.ndarray  # 1 for an independent voter, less for one that repeats others
    posterior: np.ndarray  # chance that each text is toxic


def text_features(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs in order of text; ``wanted`` marks the features to look for."""
    words = read_words(texts)
    found = []
    for i, (most, last) in enumerate(_KINDS):
        feature = mixed(word_hashes(words, most, last) + np.uint64(i), _BITS)
        keep = slice(None) if wanted is None else wanted[feature]
        found.append((words.text[keep] << _BITS) | feature[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs >> _BITS, pairs & ((1 << _BITS) - 1)


def fit_label_model(votes: np.ndarray, share: float, rounds: int = 50) -> LabelModel:
    """Estimate voters and posterior labels from votes alone by expectation maximisation.

    ``votes`` is texts x voters, true where a voter speaks up; ``share`` is
    the part of toxic texts to start from.  A silent voter says nothing; one
    more voter speaks up where all others are silent.
    """
    v = np.column_stack([votes, ~votes.any(axis=1)]).astype(float)
    weight = np.ones(v.shape[1])
    toxic = np.clip(v.mean(axis=0) / max(share, 1e-3) * 0.9, 0.02, 0.9)
    clean = np.full(v.shape[1], 1e-3)
    toxic[-1], clean[-1] = 0.05, 0.9
    posterior = np.full(len(v), share)
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + v @ (weight * np.log(toxic / clean))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        toxic = np.clip((posterior @ v + 0.1) / (posterior.sum() + 1), 1e-3, 0.95)
        clean = np.clip(((1 - posterior) @ v + 1e-3) / ((1 - posterior).sum() + 1), 1e-5, 0.99)
        rest = v - np.outer(posterior, toxic) - np.outer(1 - posterior, clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        alike = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)  # correlation of voters within a class
        alike[alike < 0.1] = 0
        weight = 1 / np.maximum(1, (alike**2).sum(axis=0))
        share = float(np.clip(posterior.mean(), 0.005, 0.995))
    return LabelModel(toxic, clean, weight, posterior)


def choose_voters(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, most: int = 80) -> np.ndarray:
    """Features that seldom occur in clean texts and often in toxic ones.

    They are taken greedily; a toxic text counts less the more chosen
    features it has, so that voters cover all kinds of toxic text.
    """
    rate = (np.bincount(feature[toxic[text]], minlength=1 << _BITS) + 0.1) / (toxic.sum() + 1)
    other = (np.bincount(feature[~toxic[text]], minlength=1 << _BITS) + 0.5) / ((~toxic).sum() + 1)
    pairs = toxic[text] & (rate > 8 * other)[feature] & (rate * toxic.sum() >= 4)[feature]
    text, feature = text[pairs], feature[pairs]
    value, gain, chosen = np.ones(len(toxic)), np.log(rate / other), []
    while len(chosen) < most and len(text):
        worth = np.bincount(feature, value[text], 1 << _BITS) * gain
        best = int(worth.argmax())
        if worth[best] <= 0:
            break
        chosen.append(best)
        value[text[feature == best]] /= 3
        left = feature != best
        text, feature = text[left], feature[left]
    return np.sort(np.array(chosen, np.int64))


def fit_toxicity_model(texts: list[str], toxic: list[int], share: float | None = None, features: int = 3000, rounds: int = 300) -> ToxicityModel:
    """Fit voters, label model and classifier to a sample.

    The labels only propose voters; the classifier weighs the ``features``
    that go most with the posterior labels.  ``share`` is the part of toxic texts
    among all, if the sample holds another part.
    """
    truth = np.array(toxic, bool)
    if not truth.any() or truth.all():
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), 5.0 if len(truth) and truth.all() else -5.0)
    parts = [text_features(texts[i : i + 200]) for i in range(0, len(texts), 200)]
    text = np.concatenate([p[0] + 200 * i for i, p in enumerate(parts)])
    feature = np.concatenate([p[1] for p in parts])
    voters = choose_voters(text, feature, truth)
    votes = np.zeros((len(texts), len(voters)), bool)
    hit = np.isin(feature, voters)
    votes[text[hit], np.searchsorted(voters, feature[hit])] = True
    label = fit_label_model(votes, float(truth.mean())).posterior
    share = truth.mean() if share is None else share
    up, down = share / truth.mean(), (1 - share) / (1 - truth.mean())  # from the sample's odds to those among all texts
    balance = label * up + (1 - label) * down
    label = label * up / balance
    count = np.bincount(feature, minlength=1 << _BITS)
    pull = np.abs(np.bincount(feature, (label - label.mean())[text], minlength=1 << _BITS)) / np.sqrt(np.maximum(count, 5))
    telling = np.zeros(1 << _BITS, bool)
    telling[np.argsort(-pull, kind="stable")[:features]] = True
    keep = telling[feature]
    text, feature = text[keep], feature[keep]
    used, column = np.unique(feature, return_inverse=True)
    weights, bias, moment, square = np.zeros(len(used)), float(np.log(share / (1 - share))), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for i in range(1, rounds + 1):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text, weights[column], len(texts)), -30, 30)))
        error = balance * (score - label)
        slope = np.r_[np.bincount(column, error[text], len(used)) + 0.05 * weights, error.sum()]
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        step = 0.03 * (moment / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-6)
        weights, bias = weights - step[:-1], bias - step[-1]
    table = np.zeros(1 << _BITS, np.float32)
    table[used] = weights
    return ToxicityModel(table, float(bias))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 2000) -> ToxicityModel:
    """Fit a model to a bounded sample: about ``most`` labelled texts of each class.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null rows are left
    out); ``usable`` is a condition on its ``doc_id``.
    """
    known = labels.where(F.col("toxic").isNotNull() & (F.lit(True) if usable is None else usable)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = sample_rows(known, "toxic", most)
    # The sample is bounded by ``most``, so it goes to the texts and no text is shuffled to meet it.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").collect()
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_toxicity_model([r.text for r in rows], [r.toxic for r in rows], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every text.

    Columns: ``doc_id``; ``score``, 0 to 1, higher for toxic texts (a null or
    empty text gets the score of a text without known features);
    ``predicted``, 1 from ``threshold`` on.  One row for each row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list:
        model = shared.value
        text, feature = text_features(batch.column(1).to_pylist(), model.weights != 0)
        total = model.bias + np.bincount(text, model.weights[feature].astype(float), batch.num_rows)
        scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return map_texts(texts_of(docs), score, "score double, predicted int")
