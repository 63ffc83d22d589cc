"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read a text forwards and backwards; at every byte their
states together give a probability for each language, and a document's
probabilities are the means over its bytes. Texts are read whole, in stretches of
``STRETCH`` bytes side by side. The network is trained in numpy by backpropagation
through time on a sample of labelled documents, bounded by ``Training.documents``
for all languages together; every document is then labelled by it.

Defined results for odd rows: a null or empty text, and one without a letter, is
``und`` with score 0, as is everything when no labelled text is given; documents
without a language are not learned from; other columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table
from firmlens.llm.text_arrays import LOWER, Texts, blocks, texts_of

STRETCH = 128
_LANES = 2048
_LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


@dataclass(frozen=True)
class Training:
    """``documents``: upper bound of the sample's expected size; ``stretches`` of ``bytes`` in each of ``steps``."""

    documents: int = 2000
    hidden: int = 8
    stretches: int = 192
    bytes: int = 48
    steps: int = 350
    rate: float = 0.02
    seed: int = 5


def _forward(x: np.ndarray, inputs: np.ndarray, across: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """States of one layer over bytes x (time, lane), with the gates they came from."""
    size = across.shape[0]
    state = np.zeros((x.shape[1], size), np.float32)
    for now in x:
        given, kept = inputs[now], state @ across
        gates = 0.5 * np.tanh(0.5 * (given[:, : 2 * size] + kept[:, : 2 * size])) + 0.5
        reset, update = gates[:, :size], gates[:, size:]
        fresh = np.tanh(given[:, 2 * size :] + reset * kept[:, 2 * size :])
        before, state = state, fresh + update * (state - fresh)
        yield state, before, reset, update, fresh, kept[:, 2 * size :]


def _backward(x: np.ndarray, trace: list[tuple[np.ndarray, ...]], errors: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's input table and recurrent weights, from the errors of its states."""
    size = across.shape[0]
    for_inputs, for_across = np.zeros((256, 3 * size), np.float32), np.zeros_like(across)
    carried = np.zeros_like(errors[0])
    for now, (_, before, reset, update, fresh, kept), error in zip(x[::-1], trace[::-1], errors[::-1]):
        error = error + carried
        at_fresh = error * (1 - update) * (1 - fresh * fresh)
        at_update = error * (before - fresh) * update * (1 - update)
        at_reset = at_fresh * kept * reset * (1 - reset)
        given = np.concatenate([at_reset, at_update, at_fresh], axis=1)
        through = np.concatenate([at_reset, at_update, at_fresh * reset], axis=1)
        np.add.at(for_inputs, now, given)
        for_across += before.T @ through
        carried = error * update + through @ across.T
    return for_inputs, for_across


@dataclass
class Network:
    """Input tables and recurrent weights of both directions, and the output weights."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def train(cls, texts: list[bytes], labels: list[str], how: Training) -> Network:
        rng = np.random.default_rng(how.seed)
        languages = sorted(set(labels))
        size, n = how.hidden, len(languages)
        shapes = [(256, 3 * size), (size, 3 * size), (256, 3 * size), (size, 3 * size), (2 * size, n), (1, n)]
        weights = [rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        by_label = [[t for t, label in zip(texts, labels) if label == language] for language in languages]
        for step in range(1, how.steps + 1):
            target = rng.integers(0, n, how.stretches)
            x = np.full((how.bytes, how.stretches), 32, np.uint8)
            for lane, language in enumerate(target):
                text = by_label[language][rng.integers(len(by_label[language]))]
                start = rng.integers(0, max(1, len(text) - how.bytes + 1))
                piece = np.frombuffer(text[start : start + how.bytes], np.uint8)
                x[: len(piece), lane] = LOWER[piece]
            ahead = list(_forward(x, weights[0], weights[1]))
            back = list(_forward(x[::-1], weights[2], weights[3]))
            states = np.concatenate([np.array([s[0] for s in ahead]), np.array([s[0] for s in back])[::-1]], axis=2)
            chance = _softmax(states @ weights[4] + weights[5])
            chance[:, np.arange(how.stretches), target] -= 1
            chance /= how.bytes * how.stretches
            errors = chance @ weights[4].T
            slopes = [
                *_backward(x, ahead, errors[:, :, :size], weights[1]),
                *_backward(x[::-1], back, errors[::-1, :, size:], weights[3]),
                np.tensordot(states, chance, ([0, 1], [0, 1])),
                chance.sum(axis=(0, 1))[None],
            ]
            rate = how.rate * min(1.0, 2 * (1 - (step - 1) / how.steps))
            for w, m, s, slope in zip(weights, mean, square, slopes):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return cls(languages, weights)

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Mean probability of each language over the bytes of each text."""
        sizes = np.diff(texts.limits)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = texts.limits[owner] + place * STRETCH
        lengths = np.minimum(STRETCH, texts.limits[owner + 1] - starts)
        data = np.concatenate([LOWER[texts.data], np.full(STRETCH, 32, np.uint8)])
        total = np.zeros((len(sizes), len(self.languages)))
        for first in range(0, len(owner), _LANES):
            lanes = slice(first, first + _LANES)
            inside = np.arange(STRETCH)[:, None] < lengths[lanes]
            x = np.where(inside, data[starts[lanes] + np.arange(STRETCH)[:, None]], 32).astype(np.intp)
            np.add.at(total, owner[lanes], self._summed(x, inside))
        return total / np.maximum(sizes, 1)[:, None]

    def _summed(self, x: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Summed probabilities of each lane's languages over its bytes."""
        forwards, across_f, backwards, across_b, out, bias = self.weights
        size = across_f.shape[0]
        scores = np.empty((len(x), len(self.languages), x.shape[1]), np.float32)
        for t, state in enumerate(_states(x, forwards, across_f)):
            np.matmul(out[:size].T, state, out=scores[t])
        for t, state in enumerate(_states(x[::-1], backwards, across_b), 1):
            scores[-t] += out[size:].T @ state
        scores += bias.T
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        scores *= (inside / scores.sum(axis=1)).astype(np.float32)[:, None]
        return scores.sum(axis=0).T


def _states(x: np.ndarray, inputs: np.ndarray, across: np.ndarray) -> Iterator[np.ndarray]:
    """The states of ``_forward`` alone, lanes last and in place, for labelling many bytes."""
    size, lanes = across.shape[0], x.shape[1]
    table, weights = np.ascontiguousarray(inputs.T), np.ascontiguousarray(across.T)
    table[: 2 * size] *= 0.5
    weights[: 2 * size] *= 0.5
    state, fresh = np.zeros((size, lanes), np.float32), np.empty((size, lanes), np.float32)
    given, kept = np.empty((3 * size, lanes), np.float32), np.empty((3 * size, lanes), np.float32)
    gates = given[: 2 * size]
    for now in x:
        np.take(table, now, axis=1, out=given, mode="clip")
        np.matmul(weights, state, out=kept)
        gates += kept[: 2 * size]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        np.multiply(gates[:size], kept[2 * size :], out=fresh)
        fresh += given[2 * size :]
        np.tanh(fresh, out=fresh)
        state -= fresh
        state *= gates[size:]
        state += fresh
        yield state


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(np.minimum(scores, 60))
    return scores / scores.sum(axis=-1, keepdims=True)


def learn(labelled: DataFrame, how: Training = Training(), key: str = "doc_id") -> Network | None:
    """Train on a hash sample of ``labelled`` (text, lang) with about as many documents of each language."""
    rows = labelled.where("lang is not null and text is not null and text != ''").select(F.col(key).alias("id"), "lang", "text")
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    share = {lang: how.documents / len(counts) / n for lang, n in counts.items()}
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    wanted = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(part)) for lang, part in share.items()])
    sample = rows.where(drawn < wanted).orderBy("id").select("lang", "text").collect()
    if not sample:
        return None
    return Network.train([row.text.encode() for row in sample], [row.lang for row in sample], how)


def identify(documents: DataFrame, network: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, lang_pred and score, the mean probability of that language."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = batch.column("text").to_pylist()
            known = np.array([bool(t) and any(m[0].isalpha() for m in _LETTER.finditer(t)) for t in texts])
            found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if network and known.any():
                chance = network.probabilities(texts_of(batch.column("text")))
                best = chance.argmax(axis=1)
                found[known] = np.array(network.languages, object)[best[known]]
                score[known] = np.minimum(chance[np.arange(len(best)), best], 1.0)[known]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(labelled, "id long, lang_pred string, score double")


def _held_out(key: str) -> Column:
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    documents = corpus_table(spark, source, "documents")
    network = learn(documents.where(~_held_out("doc_id")))
    found = identify(documents, network)
    return found.select(F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "lang_pred", "score")
