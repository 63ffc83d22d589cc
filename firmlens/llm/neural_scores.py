"""Text probabilities under a log-bilinear language model.

The model predicts each token from the two before it. Every training word has a
vector as context and one as predicted word. The vectors of the two preceding tokens,
weighted by position, are added; their dot product with a candidate's vector plus its
bias is the candidate's score.

Words are predicted in two steps, first their class and then the word within it.
Classes hold words of similar frequency, and their number grows with the root of the
vocabulary, so both sums over candidates stay short and the probabilities are
normalised over all words. One more entry stands for all unseen words. Biases start
from smoothed counts: what is learned is how the context changes them.

Both steps are trained by noise-contrastive estimation over all training texts: slices
of the corpus refine the current weights on their own, and each word's weights are
averaged over the slices by how often it occurs there, in a few rounds over separate
parts of the corpus.

The most frequent words have entries of their own. All others share entries by their
hash and are learned from and predicted like them; within an entry, a word's share follows
its own count. So the tables of counts and weights that go to every task stop growing with
the vocabulary, and the counts of rarer words are joined to the texts that hold them.

Defined results for odd rows: a null or empty text is its end token alone;
repeated rows are learned from as often as they occur; without training rows all
words are unseen; other columns are ignored; an empty table gives an empty result.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table, written
from firmlens.llm.text_arrays import LOWER, blocks, span_hashes, texts_of, words_of

_END = np.int64(0x454E44)
#: Tokens that are learned from together before weights are averaged.
_SLICE = 4_000_000


@dataclass(frozen=True)
class Shape:
    """Sizes of the model and of its training steps."""

    #: Word classes for each unit of the vocabulary's root.
    classes: float = 0.7
    #: Words with entries of their own at most, and entries for all rarer words.
    own: int = 1 << 18
    shared: int = 1 << 16
    width: int = 8
    batch: int = 1024
    #: Noise classes shared by a step, and noise words for each token.
    noise: int = 48
    inner: int = 2
    rate: float = 0.1
    #: Shares of the training documents in each round.
    rounds: tuple[float, ...] = (0.1, 0.3, 0.6)


def token_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens of the texts, each text closed by the end token, and the texts' limits."""
    texts = texts_of(column)
    starts, ends, first = words_of(texts)
    codes = np.insert(span_hashes(texts.hash_sums(LOWER), starts, ends).view(np.int64), first[1:], _END)
    return codes, first + np.arange(len(first))


def count_tokens(documents: DataFrame) -> DataFrame:
    """How often each token occurs in the column text: code, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            codes, n = np.unique(token_codes(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    return documents.select("text").mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Entries numbered by falling count, the last number for unseen words; classes are stretches of numbers.

    An entry is a training word, or stands for the ``sharing`` rarer words with one remainder of their codes.
    """

    codes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    sharing: np.ndarray
    shared: int

    @classmethod
    def of(cls, codes: np.ndarray, counts: np.ndarray, sharing: np.ndarray, shape: Shape) -> Vocabulary:
        order = np.lexsort((codes, -counts))
        codes, counts, sharing = codes[order], np.append(counts[order], 0), np.append(sharing[order], 0)
        # Equal sums of roots make the expected size of a token's class smallest.
        sums = np.cumsum(np.sqrt(counts + 0.5))
        kind = np.ceil(sums / sums[-1] * np.ceil(shape.classes * np.sqrt(len(counts))))
        firsts = np.append(np.flatnonzero(np.diff(kind, prepend=0)), len(counts))
        by_code = np.argsort(codes)
        return cls(codes[by_code], by_code.astype(np.int32), counts, firsts, sharing, shape.shared)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The number of each token's entry."""
        unseen = len(self.codes)
        if not unseen:
            return np.zeros(len(codes), np.int64)
        some, back = np.unique(codes, return_inverse=True)
        found = self._numbers_of(some)
        if self.sharing.any():
            rarer = np.flatnonzero(found == unseen)
            found[rarer] = self._numbers_of(some[rarer] % self.shared)
        return found[back]

    def _numbers_of(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.numbers[at], len(self.codes))

    def class_of(self, numbers: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, numbers, "right") - 1

    def chances(self) -> tuple[np.ndarray, np.ndarray]:
        """Log shares by smoothed counts: of each class, and of each word in its class."""
        mass = self.counts + 0.5
        classes = np.add.reduceat(mass, self.firsts[:-1])
        return np.log(classes / classes.sum()).astype(np.float32), np.log(mass / np.repeat(classes, np.diff(self.firsts))).astype(np.float32)


def _before(tokens: np.ndarray, limits: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens one and two places back; end tokens stand before a text."""
    one, two = np.full(len(tokens), end), np.full(len(tokens), end)
    one[1:], two[2:] = tokens[:-1], tokens[:-2]
    starts = limits[:-1]
    one[starts] = two[starts] = end
    second = starts[np.diff(limits) > 1] + 1
    two[second] = end
    return one, two


def _descend(weights: np.ndarray, memory: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """Step the given rows against their summed slopes, more carefully the more a row has moved before."""
    # Row and place in one number: sorting these is faster than an argsort.
    low = len(rows).bit_length()
    keyed = np.sort(rows << low | np.arange(len(rows)))
    rows = keyed >> low
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    rows, slopes = rows[first], np.add.reduceat(slopes.take(keyed & ((1 << low) - 1), axis=0), first)
    moved = memory.take(rows) + np.einsum("ij,ij->i", slopes, slopes) / np.float32(slopes.shape[1])
    memory[rows] = moved
    slopes *= (np.float32(rate) / np.sqrt(moved))[:, None]
    weights[rows] = weights.take(rows, axis=0) - slopes


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _fresh(words: Vocabulary, width: int) -> np.ndarray:
    """First weights, a row for each word, then for each class, then for each of the two positions.

    A row holds a context vector, a vector as predicted, and what is added to the bias from counts.
    """
    n, classes = len(words.counts), len(words.firsts) - 1
    weights = np.zeros((n + classes + 2, 2 * width + 1), np.float16)
    weights[n : n + classes, width:-1] = np.random.default_rng(3).normal(0, 0.3, (classes, width))
    weights[-2:, :width] = 1
    return weights


def _refined(words: Vocabulary, weights: np.ndarray, numbers: np.ndarray, limits: np.ndarray, end: int, shape: Shape, rate: float) -> tuple[np.ndarray, ...]:
    """Learn from a slice of texts: the rows of ``weights`` that it has tokens for, their weight in averages, and their new values."""
    width, n = shape.width, len(words.counts)
    used, target = np.unique(numbers, return_inverse=True)
    one, two = _before(target, limits, int(np.searchsorted(used, end)))
    context, out = weights[used, :width].astype(np.float32), weights[used, width:].astype(np.float32)
    top, place = weights[n:-2, width:].astype(np.float32), weights[-2:, :width].astype(np.float32)
    memory = [np.ones(len(w), np.float32) for w in (context, out, top, place)]
    kind = words.class_of(used)
    kinds = kind[target]
    # Noise is drawn from the slice's own tokens, so the biases from counts cancel out against it.
    pool = np.sort(target)
    sizes = np.bincount(kinds, minlength=len(top))
    starts = np.cumsum(sizes) - sizes
    several = (np.bincount(kind, minlength=len(top)) > 1)[kinds]
    rng = np.random.default_rng(len(target))
    order = rng.permutation(len(target))
    for first in range(0, len(order), shape.batch):
        some = order[first : first + shape.batch]
        near, far = context.take(one[some], axis=0), context.take(two[some], axis=0)
        given = np.ones((len(some), width + 1), np.float32)
        given[:, :-1] = near * place[0] + far * place[1]
        # The class, against noise that all tokens of the step share.
        aim, noise = kinds[some], kinds[rng.integers(0, len(kinds), shape.noise)]
        right, others = top.take(aim, axis=0), top[noise]
        real = (_chance(np.einsum("ij,ij->i", given, right) - np.float32(np.log(shape.noise))) - 1)[:, None]
        false = _chance(given @ others.T - np.float32(np.log(shape.noise)))
        slope = real * right + false @ others
        _descend(top, memory[2], np.concatenate([aim, noise]), np.concatenate([real * given, false.T @ given]), rate)
        # The word, against words of its class.
        inner = np.flatnonzero(several[some])
        if len(inner):
            aim, held = target[some[inner]], given[inner]
            group = kinds[some[inner]]
            drawn = pool[starts[group][:, None] + (rng.random((len(inner), shape.inner)) * sizes[group][:, None]).astype(np.int64)]
            right, others = out.take(aim, axis=0), out.take(drawn, axis=0)
            real = (_chance(np.einsum("ij,ij->i", held, right) - np.float32(np.log(shape.inner))) - 1)[:, None]
            false = _chance(np.einsum("ij,ikj->ik", held, others) - np.float32(np.log(shape.inner)))
            slope[inner] += real * right + np.einsum("ik,ikj->ij", false, others)
            slopes = np.concatenate([real * held, (false[:, :, None] * held[:, None]).reshape(-1, width + 1)])
            _descend(out, memory[1], np.concatenate([aim, drawn.ravel()]), slopes, rate)
        slope = slope[:, :-1]
        _descend(context, memory[0], np.concatenate([one[some], two[some]]), np.concatenate([slope * place[0], slope * place[1]]), rate)
        _descend(place, memory[3], np.arange(2), np.stack([(slope * near).sum(axis=0), (slope * far).sum(axis=0)]), rate * 0.1)
    rows = np.concatenate([used, np.arange(n, len(weights))])
    values = np.zeros((len(rows), 2 * width + 1), np.float32)
    values[: len(used), :width], values[-2:, :width] = context, place
    values[:-2, width:] = np.concatenate([out, top])
    return rows, np.concatenate([np.bincount(target), np.full(len(top) + 2, len(target))]), values


def _slices(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and text limits of some million tokens at a time."""
    numbers, sizes, held = [], [], 0
    for batch in blocks(batches, "text"):
        codes, limits = token_codes(batch.column("text"))
        numbers.append(words.find(codes))
        sizes.append(np.diff(limits))
        held += len(codes)
        if held >= _SLICE:
            yield np.concatenate(numbers), np.append(0, np.cumsum(np.concatenate(sizes)))
            numbers, sizes, held = [], [], 0
    if held:
        yield np.concatenate(numbers), np.append(0, np.cumsum(np.concatenate(sizes)))


def _column(weights: np.ndarray) -> pa.Array:
    """Each row of ``weights`` as bytes of 16-bit floats, which shuffle in a third of the space of columns."""
    size = 2 * weights.shape[1]
    limits = np.arange(len(weights) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(weights), [None, pa.py_buffer(limits), pa.py_buffer(weights.astype(np.float16).tobytes())])


def _averaged(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The mean of each row's weights, from rows in order."""

    def packed(end: int | None) -> pa.RecordBatch:
        means = (sums[:end] / n[:end, None]).astype(np.float16)
        return pa.RecordBatch.from_arrays([pa.array([rows[:end].tobytes()]), pa.array([means.tobytes()])], ["rows", "weights"])

    rows, n, sums = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, size))
    for batch in batches:
        if batch.num_rows:
            times = batch.column("n").to_numpy().astype(float)
            values = texts_of(batch.column("weights")).data.view(np.float16).reshape(-1, size)
            rows, n = np.append(rows, batch.column("row").to_numpy()), np.append(n, times)
            sums = np.concatenate([sums, values * times[:, None]])
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            rows, n, sums = rows[first], np.add.reduceat(n, first), np.add.reduceat(sums, first)
            yield packed(-1)
            rows, n, sums = rows[-1:], n[-1:], sums[-1:]
    if len(rows):
        yield packed(None)


def train(documents: DataFrame, vocabulary: Broadcast[Vocabulary], shape: Shape) -> np.ndarray:
    """Weights (see ``_fresh``) learned from all of ``documents`` (id, text)."""
    context, words = documents.sparkSession.sparkContext, vocabulary.value
    weights = _fresh(words, shape.width)
    size = weights.shape[1]
    end = int(words.find(np.array([_END]))[0])
    done = 0.0
    for number, part in enumerate(shape.rounds):
        current, rate = context.broadcast(weights if number else None), shape.rate * 0.5**number

        def refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = vocabulary.value
            weights = _fresh(words, shape.width) if current.value is None else current.value
            for numbers, limits in _slices(batches, words):
                rows, n, values = _refined(words, weights, numbers, limits, end, shape, rate)
                for i in range(0, len(rows), 50_000):
                    some = slice(i, i + 50_000)
                    yield pa.RecordBatch.from_arrays([pa.array(rows[some]), pa.array(n[some]), _column(values[some])], ["row", "n", "weights"])

        drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
        some = documents.where((drawn >= done) & (drawn < done + part)).select("text")
        parts = some.mapInArrow(refined, "row long, n long, weights binary").repartition("row").sortWithinPartitions("row")
        # The model itself: one row of weights for each word that the round has seen.
        found = parts.mapInArrow(lambda batches: _averaged(batches, size), "rows binary, weights binary").toArrow()
        for rows, values in zip(found.column("rows"), found.column("weights")):
            weights[np.frombuffer(rows.as_buffer(), np.int64)] = np.frombuffer(values.as_buffer(), np.float16).reshape(-1, size)
        current.destroy()
        done += part
    return weights


def _log_sums(scores: np.ndarray) -> np.ndarray:
    """Log of the summed exponentials of each row."""
    return np.log(np.exp(scores) @ np.ones(scores.shape[1], np.float32))


class LogBilinear:
    """Normalised probabilities by learned weights."""

    def __init__(self, words: Vocabulary, weights: np.ndarray, width: int) -> None:
        self._words, self._weights, self._width = words, weights, width
        classes, self._shares = words.chances()
        self._top = weights[len(words.counts) : -2, width:].astype(np.float32)
        self._top[:, -1] += classes
        self._place = weights[-2:, :width].astype(np.float32)

    def log_chances(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each token's word after the words one and two places back."""
        n, width = len(self._words.counts), self._width
        pairs, back = np.unique(one.astype(np.int64) * n + two, return_inverse=True)
        given = np.ones((len(pairs), width + 1), np.float32)
        given[:, :-1] = self._weights[pairs // n, :width] * self._place[0] + self._weights[pairs % n, :width] * self._place[1]
        sums = np.empty(len(pairs), np.float32)
        for i in range(0, len(pairs), 256):
            sums[i : i + 256] = _log_sums(given[i : i + 256] @ self._top.T)
        kind = self._words.class_of(target)
        given = given[back]
        found = np.einsum("ij,ij->i", given, self._top[kind]) - sums[back]
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(len(self._top) + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            first, last = self._words.firsts[k : k + 2].tolist()
            if last - first == 1:
                continue
            out = self._weights[first:last, width:].astype(np.float32)
            out[:, -1] += self._shares[first:last]
            step = max(1, 300_000 // (last - first))
            for i in range(cuts[k], cuts[k + 1], step):
                some = order[i : min(i + step, cuts[k + 1])]
                scores = given[some] @ out.T
                found[some] += scores[np.arange(len(some)), target[some] - first] - _log_sums(scores)
        return found


def _entries(counts: DataFrame, shape: Shape) -> tuple[DataFrame, int, int]:
    """The model's entries (code, n, sharing), the highest count of words that share them, and the number of words."""
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toArrow()  # a row for each different count
    n, words = sizes.column("n").to_numpy(), sizes.column("words").to_numpy()
    highest = int(n[np.cumsum(words) > shape.own].max(initial=0))
    own = counts.where(F.col("n") > highest).select("code", "n", F.lit(0).cast("long").alias("sharing"))
    rarer = counts.where(F.col("n") <= highest).groupBy(F.pmod("code", F.lit(shape.shared).cast("long")).alias("code"))
    return own.unionByName(rarer.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("sharing"))), highest, int(words.sum())


def scored(documents: DataFrame, training: DataFrame, shape: Shape = Shape()) -> DataFrame:
    """Score ``documents`` by what ``training`` holds; both have the columns id and text.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed single-token frequencies) and score, as log10 of the text's probability.
    """
    counts = written(count_tokens(training), "token-counts")
    entries, highest, distinct = _entries(counts, shape)
    table = entries.toArrow()
    words = Vocabulary.of(*(table.column(name).to_numpy() for name in ("code", "n", "sharing")), shape)
    tokens = int(words.counts.sum())
    mass = np.log10(tokens + 0.5 * (distinct + 1))
    end = int(words.find(np.array([_END]))[0])
    context = documents.sparkSession.sparkContext
    vocabulary = context.broadcast(words)
    learned = context.broadcast(train(training, vocabulary, shape))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        model = LogBilinear(words, learned.value, shape.width)
        for batch in blocks(batches, "text"):
            codes, limits = token_codes(batch.column("text"))
            target = words.find(codes)
            n, sharing = words.counts[target], words.sharing[target]
            rarer = sharing > 0
            score = model.log_chances(*_before(target, limits, end), target) / np.log(10) - np.where(rarer, np.log10(n + 0.5 * (sharing + 1)), 0)
            # What depends on the count of a rarer word is added below.
            base = np.where(rarer, 0, np.log10(n + 0.5)) - mass
            columns = [np.add.reduceat(x, limits[:-1]) for x in (((n > 0) & ~rarer).astype(np.int64), base, score.astype(float))]
            asked = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rarer))[limits], pa.int32()), pa.array(codes[rarer]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(limits)), *(pa.array(c) for c in columns), asked], names)

    names = ["id", "n_tokens", "n_known", "base_score", "score", "rarer"]
    found = documents.select("id", "text").mapInArrow(scores, "id long, n_tokens long, n_known long, base_score double, score double, rarer array<long>")
    if highest:
        found = _with_rarer_words(written(found.withColumn("row", F.monotonically_increasing_id()), "scores"), counts.where(F.col("n") <= highest))
    return found.select("id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _with_rarer_words(found: DataFrame, counts: DataFrame) -> DataFrame:
    """Scores with the counts of the words in ``rarer`` added."""
    asked = found.select("row", F.explode("rarer").alias("code")).join(counts, "code", "left")
    added = asked.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("share"))
    share = F.coalesce("share", F.lit(0.0))
    return found.join(added, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), (F.col("base_score") + share).alias("base_score"), (F.col("score") + share).alias("score")
    )


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Probability of every document under a model learned from four fifths of the documents."""
    documents = corpus_table(spark, source, "documents").select(F.col("doc_id").cast("long").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 1
    found = scored(documents, documents.where(~held_out))
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
