"""Language of texts: averaged embeddings of hashed letter sequences under a linear softmax.

Runs of one to four bytes within words, with the word's edges, are hashed to rows of an embedding table. A text is
the mean of its rows, and a linear layer turns that into a score for each language. Table and layer are learnt together
by stochastic gradient descent in numpy. Other texts then fix the temperature that makes the highest
softmax value a probability, and the probability below which a prediction is taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.textbytes import Block, blocks, eights, mix

#: About so many texts of each language are learnt from, each with a stretch of so many characters.
SAMPLE = 1000
SAMPLE_CHARS = 1500
BUCKETS = 1 << 15
DIMENSIONS = 16
LONGEST = 4
#: Each byte of a block takes some 200 bytes of working memory.
BLOCK_BYTES = 1 << 18
#: Texts shown for each language, however many there are.
STEPS = 2000
RATE = 0.3
#: Of the right predictions on texts that weren't learnt from, so many may fall below the limit.
DOUBTED = 0.005
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds each bucket's share in each language's score: the embedding times the linear layer."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def chances(self, block: Block) -> np.ndarray:
        """The probability of each language for each text of lowered letters."""
        buckets, starts = _buckets(block)
        sums = np.zeros((len(starts), len(self.languages)))
        sizes = np.diff([*starts, len(buckets)])
        filled = np.flatnonzero(sizes)
        if len(filled):
            sums[filled] = np.add.reduceat(self.weights[buckets], starts[filled], axis=0) / sizes[filled, None]
        return _softmax((sums + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-case words with one space around each; a text without letters becomes one space or less."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"^|[^\pL\pM]+|$", " ")


def _buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all byte sequences that don't go past a word's edge, text by text, and where each text starts."""
    words = eights(block.data)[:-1]
    space = np.append(block.data == 0x20, True)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    at = np.arange(len(block.data))
    found, kept = [], []
    fits = np.ones(len(block.data), bool)
    for size in range(1, LONGEST + 1):
        # A sequence may open or close with the space at a word's edge but has none inside.
        if size > 2:
            fits = fits & ~space[np.minimum(at + size - 2, len(at))]
        inside = fits & (at + size <= ends)
        if size == 1:
            inside &= ~space[:-1]
        value = words & np.uint64((1 << 8 * size) - 1)
        found.append(mix(value * np.uint64(LONGEST + 1) + np.uint64(size)) % np.uint64(BUCKETS))
        kept.append(inside)
    kept = np.stack(kept, 1)
    before = np.concatenate([[0], np.cumsum(kept.sum(1))])
    return np.stack(found, 1)[kept].astype(np.int32), before[block.offsets[:-1]]


def _learnt(bags: list[np.ndarray], labels: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent over single texts; returns the weights of each bucket and the bias."""
    rng = np.random.default_rng(0)
    table = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, languages)), np.zeros(languages)
    parts = [np.unique(bag, return_counts=True) for bag in bags]
    steps = STEPS * languages
    for step, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(-(-steps // len(bags)))])[:steps]):
        rows, counts = parts[i]
        share = counts / counts.sum()
        mean = share @ table[rows]
        gap = _softmax(mean @ layer + bias)
        gap[labels[i]] -= 1
        gap *= RATE * (1 - step / steps)
        back = layer @ gap
        layer -= np.outer(mean, gap)
        bias -= gap
        # Shares are small, and so would the steps be; scaled like this, the mean moves by the whole gradient.
        table[rows] -= (share / (share @ share))[:, None] * (back / max(1.0, np.linalg.norm(back)))
    return table @ layer, bias


def fit_languages(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> LanguageModel | None:
    """Learn the languages in ``label_column``; None if no row has a language and a text with letters.

    About ``SAMPLE`` rows of each language, chosen by a hash of the id and text, give a stretch of ``SAMPLE_CHARS``
    characters each. That bounded sample is all that reaches the driver. A fifth of it isn't learnt from but
    sets temperature and limit; there each language weighs by its share of all rows.
    """
    rows = texts.select(F.col(text_column).alias("text"), F.col(label_column).alias("label"), F.abs(F.xxhash64(id_column, text_column)).alias("order"))
    rows = rows.where("label is not null and text is not null")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not totals:
        return None
    shares = F.create_map(*(F.lit(x) for label, total in totals.items() for x in (label, min(1.0, SAMPLE / total))))
    start = F.pmod("order", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    chosen = rows.where(F.col("order") <= shares[F.col("label")] * F.lit(float(2**63)))
    sample = chosen.select("label", "order", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).toPandas()
    sample = sample.sort_values(["order", "label"], ignore_index=True)
    lowered = _letters(pa.array(sample["text"], pa.large_string()))
    bags = [_buckets(block)[0] for i in range(len(sample)) for block in blocks(lowered.slice(i, 1))]
    filled = np.array([len(bag) > 0 for bag in bags], bool)
    if not filled.any():
        return None
    languages = tuple(sorted(set(sample["label"][filled])))
    labels = sample["label"].map({name: i for i, name in enumerate(languages)})
    held = np.arange(len(sample)) % 5 == 0
    taught = np.flatnonzero(filled & ~held) if (filled & ~held).any() else np.flatnonzero(filled)
    weights, bias = _learnt([bags[i] for i in taught], labels.to_numpy()[taught].astype(int), len(languages))
    rest = np.flatnonzero(filled & held)
    scores = np.array([weights[bags[i]].mean(0) + bias for i in rest]).reshape(-1, len(languages))
    own = labels.to_numpy()[rest].astype(int)
    sizes = np.bincount(own, minlength=len(languages))
    weight = np.array([totals[languages[i]] / sizes[i] for i in own])
    temperature, least = _calibrated(scores, own, weight)
    return LanguageModel(languages, weights.astype(np.float32), bias, temperature, least)


def _calibrated(scores: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """The temperature with the least loss, and the probability that all but ``DOUBTED`` of the right predictions reach."""
    if not len(scores):
        return 1.0, 0.0
    at = np.arange(len(scores))
    choices = np.geomspace(0.05, 20, 120)
    # As if one more text had been wrong: else no temperature would be low enough where all are right.
    losses = [-(weight * np.log(p[at, labels] + 1e-12)).sum() - weight.mean() * np.log(1 - p[at, labels] + 1e-12).mean() for t in choices for p in [_softmax(scores / t)]]
    temperature = float(choices[int(np.argmin(losses))])
    chances = _softmax(scores / temperature)
    right = np.sort(chances.max(1)[chances.argmax(1) == labels])
    return temperature, float(right[int(DOUBTED * len(right))]) if len(right) else 0.0


def languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every row's whole text: ``id, lang_pred, score, accepted``.

    ``score`` is the probability of ``lang_pred``; ``accepted`` is false where it is lower than nearly all right
    predictions have, as for a language that wasn't learnt. A text that is null or has no letter is ``und`` with score
    0 and not accepted, and so is every text without a model. Null and repeated ids are kept, a row each.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in blocks(batch["text"]):
                texts = batch["text"].slice(part.first, len(part)).cast(pa.large_string())
                written = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
                names, scores, accepted = np.full(len(part), UNKNOWN, object), np.zeros(len(part)), np.zeros(len(part), bool)
                if model and written.any():
                    chances = np.concatenate([model.chances(block) for block in blocks(_letters(texts), BLOCK_BYTES)])
                    best = chances.argmax(1)
                    names[written] = np.array(model.languages, object)[best[written]]
                    scores[written] = chances.max(1)[written]
                    accepted = written & (scores >= model.least)
                yield pa.record_batch([batch["id"].slice(part.first, len(part)), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)], ["id", "lang_pred", "score", "accepted"])

    sent = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = chosen.mapInArrow(predict, f"id {chosen.schema['id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean")
    return found.withColumnRenamed("id", id_column)
