"""Document quality without hand labels: weak votes, EM, and a hashed scorer.

Six heuristics each vote that a text is good, bad, or neither. How often votes
occur together over the whole corpus is enough to estimate, by expectation
maximisation, how accurate each heuristic is and how likely each combination of
votes means a good text. Those likelihoods serve as soft labels for a logistic
scorer over hashed words and word shapes, which then decides on every document,
also where the heuristics abstain.

The vote table has one row per combination, so it stays small at any size. The
scorer trains on at most ``SAMPLE`` documents picked by a hash of their id and
text; votes, likelihoods and scores cover all documents.

A null or empty text has no words: the heuristics abstain, and its score is that
of a text about which nothing is known. Repeated rows get equal scores. An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that the scorer is trained on, about.
SAMPLE = 20_000
#: Texts scored below this are rejected.
KEEP_FROM = 0.5

BUCKETS = 1 << 18
EPOCHS = 6
STEP = 0.5
#: Neutral features added to each text, so that a few words decide little.
SMOOTH = 40

LABELLERS = ["symbols", "capitals", "repetition", "function_words", "sentences", "variety"]

#: The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    """a and are as at be by for from in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une
    al como con del el en es la las lo los para por que se su un una y""".split()
)

_NO_SYMBOL = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace() or chr(b) in ".,'")
_NO_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8")) % BUCKETS


def _shape(word: str) -> str:
    """A word with each run of like characters as one: ``Ab12!!`` is ``Aa0!``."""
    if word.isalpha() and word[1:].islower():
        return "Aa" if word[0].isupper() else "a"
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word]
    return "".join(c for c, before in zip(kinds, ["", *kinds]) if c != before)


class _Words(dict):
    """Packed facts on recent words: two feature buckets, and whether a word is functional or ends a sentence."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        plain = word.lower().strip(".,")
        facts = _bucket("w" + plain) | _bucket("s" + _shape(word)) << 20 | (plain in FUNCTION_WORDS) << 40 | (word[-1] in ".!?") << 41
        self[word] = facts
        return facts


_words = _Words()
_REPEAT = _bucket("repeat") | _bucket("repeat") << 20


def _facts(text: str | None) -> np.ndarray:
    return np.array([_words[word] for word in text.split()] if text else [], dtype=np.int64)


def votes(text: str | None) -> str:
    """One character per labeller: ``+`` good, ``-`` bad, ``0`` neither."""
    facts = _facts(text)
    if len(facts) < 5:
        return "0" * len(LABELLERS)
    raw = text.encode("utf-8")
    size = max(1, len(raw) - len(facts))
    functional = ((facts >> 40) & 1).mean()
    ends = (facts >> 41).mean()
    return "".join(
        [
            _bad_from(len(raw.translate(None, _NO_SYMBOL)) / size, 0.05),
            _bad_from(len(raw.translate(None, _NO_CAPITAL)) / size, 0.4),
            _bad_from((facts[1:] == facts[:-1]).mean(), 0.2),
            "+" if functional >= 0.12 else _bad_from(-functional, -0.02),
            _bad_from(ends, 0.5),
            _bad_from(1 - len(np.unique(facts)) / len(facts) if len(facts) >= 20 else 0.0, 0.85),
        ]
    )


def _bad_from(value: float, limit: float) -> str:
    return "-" if value >= limit else "0"


def estimate(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Likelihood of a good text for each combination of votes.

    Heuristics are taken as independent given the quality. Each one's chances
    to vote good, bad or nothing on good and on bad texts are re-estimated until
    they settle. The belief that a heuristic seldom calls a good text bad weighs
    as much as the whole corpus, so a rare kind of bad text that only one of them
    sees isn't taken for good.
    """
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], dtype=float)
    seen = np.array([[["+-0".index(vote) == k for k in range(3)] for vote in p] for p in patterns], dtype=float)
    belief = np.array([(0.2, 0.4, 0.4), (0.5, 0.002, 0.498)])  # of votes +, -, 0 on bad and on good texts
    chance = np.repeat(belief[:, None, :], seen.shape[1], axis=1)
    share = 0.8
    for _ in range(rounds):
        good, bad = (np.log(p) + np.einsum("plk,lk->p", seen, np.log(chance[q])) for p, q in ((share, 1), (1 - share, 0)))
        likely = 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))
        for q, of in ((1, likely), (0, 1 - likely)):
            votes_cast = np.einsum("p,plk->lk", weight * of, seen) + belief[q] * ((weight @ of) + 1)
            chance[q] = votes_cast / votes_cast.sum(axis=1, keepdims=True)
        share = float(np.clip((weight @ likely + 1) / (weight.sum() + 2), 1e-6, 1 - 1e-6))
    return dict(zip(patterns, likely.tolist()))


def hashed(text: str | None) -> np.ndarray:
    """Feature buckets of a text: each word's own and that of its shape.

    A word that repeats the one before it only counts as a repetition.
    """
    facts = _facts(text)
    repeats = np.flatnonzero(facts[1:] == facts[:-1]) + 1
    facts[repeats] = _REPEAT
    return np.concatenate([facts, facts >> 20]).astype(np.int32) & (BUCKETS - 1)


def train(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer.

    The bias is the log-odds of a good text, so a text without telling features
    is taken to be like most others.
    """
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    share_good = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    bias = float(np.log(share_good / (1 - share_good)))
    order = np.random.default_rng(7)
    rows = [np.unique(text, return_counts=True) for text in texts]
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, times = rows[i]
            share = times / (len(texts[i]) + SMOOTH)
            slope = 1 / (1 + np.exp(-(weights[at] @ share + bias))) - labels[i]
            squares[at] += (slope * share) ** 2
            weights[at] -= STEP * slope * share / np.sqrt(squares[at])
    return weights, bias


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """How likely a text is good; short texts stay near the bias."""
    found = hashed(text)
    return float(1 / (1 + np.exp(-(weights[found].sum() / (len(found) + SMOOTH) + bias))))


def _voted(text: Column) -> Column:
    @F.arrow_udf("string")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array([votes(text.as_py()) for text in texts], pa.string())

    return voted(F.coalesce(text, F.lit("")))


def quality_scores(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> Column:
    """Fit on ``docs`` and return the column that scores a text between 0 (bad) and 1 (good)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = {row["votes"]: row["count"] for row in docs.select(_voted(text).alias("votes")).groupBy("votes").count().collect()}
    likely = estimate(counts) if counts else {}
    total = sum(counts.values())
    slots = 1 << 30
    picked = docs.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)) < min(1.0, SAMPLE / max(1, total)) * slots)

    @F.pandas_udf("struct<label:double,features:binary>")
    def example(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"label": texts.map(lambda t: likely[votes(t)]), "features": texts.map(lambda t: hashed(t).tobytes())})

    rows = picked.select(example(text).alias("of")).select("of.*").toArrow()
    texts = [np.frombuffer(packed.as_py(), np.int32) for packed in rows["features"]]
    weights, bias = train(texts, rows["label"].to_numpy())
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([score(text.as_py(), *model.value) for text in texts], pa.float64())

    return scored(text)


def keep_good(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the texts that score below ``KEEP_FROM``."""
    return docs.where(quality_scores(docs, text_col, id_col) >= KEEP_FROM)
