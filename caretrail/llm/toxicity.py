"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

The classifier is linear over the distinct words of a text, their beginnings
and their ends (which also cover inflected and compound words). It is trained
by non-negative positive-unlabelled learning (Kiryo et al., 2017): with the
class prior p, the risk is

    p * R(toxic as 1) + max(0, R(unlabelled as 0) - p * R(toxic as 0)),

so clean examples are never needed, and text that happens to be toxic among
the unlabelled does not count against the model.

Training runs in numpy over a bounded sample; scoring is one pass over whole
texts on the executors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import Memo, text_function

_WORDS = re.compile(rb"[a-z\x80-\xff]+")


def features_of(word: bytes) -> list[bytes]:
    """A word, its beginnings of 3 to 7 bytes and its endings of 4 and 6."""
    n = len(word)
    return [b"=" + word, *[b"<" + word[:k] for k in (3, 4, 5, 6, 7) if n >= k],
            *[b">" + word[-k:] for k in (4, 6) if n >= k]]


def distinct_words(text: str | None) -> set[bytes]:
    return set(_WORDS.findall((text or "").encode().lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of every feature that has one, and the score's intercept."""

    weights: dict[bytes, float]
    intercept: float

    def scorer(self) -> Callable[[str], float]:
        """A function from a text to its score between 0 and 1."""
        weight = self.weights.get
        weigh = Memo(lambda word: sum([weight(feature, 0.0) for feature in features_of(word)]))

        def score(text: str) -> float:
            margin = self.intercept + math.fsum(map(weigh.__getitem__, distinct_words(text)))
            return 1 / (1 + math.exp(-min(50.0, max(-50.0, margin))))
        return score


def fit(toxic: list[str], unlabelled: list[str], prior: float, epochs: int = 200, rate: float = 0.05,
        penalty: float = 1e-3, min_texts: int = 4, min_lift: float = 2.0) -> ToxicityModel:
    """Train on toxic and unlabelled texts; ``prior`` is the share of toxic text among the unlabelled.

    Only features of at least ``min_texts`` toxic texts that are ``min_lift``
    times as common there as in unlabelled text get a weight. Without toxic or
    unlabelled texts every score equals the prior.
    """
    prior = min(1 - 1e-4, max(1e-4, prior))
    b = math.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return ToxicityModel({}, b)
    of = Memo(features_of)
    in_toxic, elsewhere = Counter(), Counter()
    for text in toxic:
        in_toxic.update({f for word in distinct_words(text) for f in of[word]})
    in_toxic = {f: n for f, n in in_toxic.items() if n >= min_texts}
    for text in unlabelled:
        elsewhere.update({f for word in distinct_words(text) for f in of[word] if f in in_toxic})
    places = {f: i for i, f in enumerate(sorted(
        f for f, n in in_toxic.items() if n / len(toxic) >= min_lift * elsewhere[f] / len(unlabelled)))}
    pos, unl = _matrix(toxic, of, places), _matrix(unlabelled, of, places)
    w = np.zeros(len(places))
    moment, speed = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, epochs + 1):
        at_pos, at_unl = (1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], n) + b, -30, 30)))
                          for (rows, columns), n in ((pos, len(toxic)), (unl, len(unlabelled))))
        clean_risk = prior * np.log1p(-at_pos).mean() - np.log1p(-at_unl).mean()
        # Slopes of the logistic losses by margin; a negative clean risk is pushed back up.
        if clean_risk >= 0:
            slope_pos, slope_unl = np.full(len(toxic), -prior), at_unl
        else:
            slope_pos, slope_unl = prior * at_pos, -at_unl
        slope_pos, slope_unl = slope_pos / len(toxic), slope_unl / len(unlabelled)
        gradient = np.append(sum(np.bincount(columns, slopes[rows], len(w))
                                 for (rows, columns), slopes in ((pos, slope_pos), (unl, slope_unl))) + penalty * w,
                             slope_pos.sum() + slope_unl.sum())
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.999 * speed + 0.001 * gradient**2
        change = rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], b - float(change[-1])
    return ToxicityModel(dict(zip(places, w.tolist())), b)


def _matrix(texts: list[str], of: Memo, places: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every feature that has a place, once for each distinct word that has it."""
    found = [[places[f] for word in distinct_words(text) for f in of[word] if f in places] for text in texts]
    return (np.repeat(np.arange(len(texts)), [len(x) for x in found]),
            np.fromiter((place for x in found for place in x), np.int64))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_toxic: int = 2500, max_unlabelled: int = 5000) -> ToxicityModel:
    """Fit a model to documents and their labels (1: confirmed toxic).

    Toxic examples are up to ``max_toxic`` documents labelled 1. Unlabelled
    text is up to ``max_unlabelled`` of the documents that have a label, which
    is not looked at; the prior is the share of 1 among all labels. Both
    samples are those with the smallest hash of the id, so a rerun draws the
    same. Null labels and labels without a document are ignored.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("is_toxic"))
    prior = known.agg(F.avg(F.col("is_toxic").cast("double"))).first()[0] or 0.0
    order = F.xxhash64("id", F.lit(11))
    toxic = known.where("is_toxic").orderBy(order, "id").limit(max_toxic).withColumn("as_toxic", F.lit(True))
    unlabelled = known.orderBy(order, "id").limit(max_unlabelled).withColumn("as_toxic", F.lit(False))
    # The samples' ids number max_toxic + max_unlabelled at most, so they can be broadcast.
    chosen = F.broadcast(toxic.union(unlabelled).select("id", "as_toxic"))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
            .orderBy("id").select("as_toxic", "text").toArrow().to_pylist())
    return fit([r["text"] for r in rows if r["as_toxic"]], [r["text"] for r in rows if not r["as_toxic"]], prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with each text's toxicity between 0 and 1; a column of that name is replaced.

    Null and empty texts get the score of a text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers = []

    def score(text: str) -> tuple[float]:
        if not scorers:
            scorers.append(shared.value.scorer())
        return (scorers[0](text),)

    return docs.withColumn(name, text_function(score, "value double")(text_col)["value"])
