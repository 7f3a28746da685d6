"""Scores texts with a hidden Markov model over words, learned from a training part of the collection.

The 100,000 most frequent words are symbols of the model.  A rarer word is emitted in two steps:
the state picks the word's class, known from its ending, and the class picks the
word by its count, with one count more for each word and one for all unseen ones.
The second step doesn't depend on the state, so the forward recursion needs only
the frequent words in memory, while the counts of rare words, whose number grows
with the collection, are joined to the documents in Spark.

Baum-Welch training starts on a bounded sample and then takes its counts from
every training text, task by task.  They tell how the states share a word, while
its frequency stays that of all training texts; a word that was seen a few times
only is shared more like any other.  Scores come from the scaled forward recursion
and are exact, however long the text.

Words are looked up once; training and scoring read the stored numbers.

A null or empty text is the end mark alone.  Without any training text, every
token is unseen and all texts are scored by length alone.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.llm.text import words
from roadimpact.session import new_work_dir

#: Stands for the end of a text among the words; no word holds a line feed.
END = b"\n"
STATES = 8
#: Words with an own emission, which are sent to all tasks, and classes of the others.
KNOWN, CLASSES = 100_000, 256
#: Stretches of text in the sample that training starts on, its rounds, and the rounds over all training texts.
SAMPLE, SAMPLE_ROUNDS, ROUNDS = 1000, 15, 3
#: Training cuts texts into stretches of so many tokens; each of them counts.
STRETCH = 1000
#: About so many tokens are worked on side by side, which bounds a task's memory.
PORTION = 500_000
#: Tokens added to each word's expected counts, shared among the states like all tokens.
PRIOR = 0.3


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


class Numbers(dict):
    """Numbers of the frequent words; other words share their class's number, after all of those."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + word_class(word)


@dataclass
class Vocabulary:
    numbers: Numbers  # the model's symbols
    counts: np.ndarray  # count of each number's word, 0 for the classes
    class_sizes: np.ndarray  # tokens and words of each class and one, over words without own number
    frequencies: np.ndarray  # share of each number among all tokens
    tokens: int
    distinct: int


@dataclass
class Model:
    start: np.ndarray
    steps: np.ndarray
    emissions: np.ndarray  # a row for each symbol


class Sequences:
    """Symbol sequences side by side: all first symbols, then all second ones, longest sequence first."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(x) for x in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.open = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        self.starts = np.append(0, np.cumsum(self.open))
        time = np.concatenate([np.arange(n) for n in lengths])
        rank = np.repeat(np.arange(len(lengths)), lengths)
        place = self.starts[time] + rank
        self.symbols, self.rank, self.before = (np.empty(len(place), np.int64) for _ in range(3))
        self.symbols[place] = np.concatenate([sequences[i] for i in self.order])
        self.rank[place] = rank
        self.before[place] = self.starts[np.maximum(time - 1, 0)] + rank

    def forward(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities after each symbol, and each symbol's probability given those before it."""
        states = model.emissions[self.symbols]
        scale = np.empty(len(states))
        for t, (low, high) in enumerate(zip(self.starts, self.starts[1:])):
            now = states[low:high]
            now *= states[self.starts[t - 1]:self.starts[t - 1] + high - low] @ model.steps if t else model.start
            scale[low:high] = total = now.sum(axis=1)
            now /= total[:, None]
        return states, scale

    def log_likelihoods(self, model: Model) -> np.ndarray:
        """Base 10 logarithm of each sequence's probability, in the order given."""
        sums = np.bincount(self.rank, np.log10(self.forward(model)[1]))
        out = np.empty(len(sums))
        out[self.order] = sums
        return out

    def counts(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, steps and emissions."""
        states, scale = self.forward(model)
        later = model.emissions[self.symbols] / scale[:, None]  # becomes what follows from each state
        after = np.ones_like(states)
        for t in range(len(self.open) - 2, -1, -1):
            low, high = self.starts[t + 1], self.starts[t + 2]
            later[low:high] *= after[low:high]
            after[self.starts[t]:self.starts[t] + high - low] = later[low:high] @ model.steps.T
        first = self.starts[1]
        steps = model.steps * (states[self.before[first:]].T @ later[first:])
        states *= after
        emissions = np.stack([np.bincount(self.symbols, column, len(model.emissions)) for column in states.T], axis=1)
        return states[:first].sum(axis=0), steps, emissions


def maximised(start: np.ndarray, steps: np.ndarray, emissions: np.ndarray, frequencies: np.ndarray) -> Model:
    sizes = emissions.sum(axis=0) + 1
    shares = emissions + PRIOR * sizes / sizes.sum()
    emissions = shares * (frequencies / shares.sum(axis=1))[:, None]
    return Model((start + 1) / (start + 1).sum(), (steps + 1) / (steps + 1).sum(axis=1, keepdims=True),
                 emissions / emissions.sum(axis=0))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, the end mark included; each task sends a word once or a few times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                              names=["word", "n"])
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(words(text))
            seen[END] += len(batch)
            if len(seen) > 500_000:
                yield batch_of(seen)
                seen = Counter()
        if seen:
            yield batch_of(seen)

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> DataFrame:
    """The KNOWN most frequent words, ties by the word.

    Each task sends the driver as many rows as the limit lets through, so words
    are first cut off by the size of their count, which leaves few more than needed.
    """
    size = F.floor(8 * F.log2("n"))
    least, found = 0, 0
    for least, n_words in sorted(counts.groupBy(size).count().collect(), reverse=True):
        found += n_words
        if found >= KNOWN:
            break
    return counts.where(size >= least).orderBy(F.desc("n"), "word").limit(KNOWN)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words, and the sizes of the classes of all others."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    count_of = {END: 0} | {bytes(word): n for word, n in most_frequent(counts).collect()}
    ending = F.crc32(F.expr("if(length(word) > 3, substring(word, -3, 3), word)")) % CLASSES
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for number, n, n_words in counts.groupBy(ending.alias("class")).agg(F.sum("n"), F.count("*")).collect():
        class_tokens[number], class_words[number] = n, n_words
    for word, n in count_of.items():
        if n:
            class_tokens[word_class(word)] -= n
            class_words[word_class(word)] -= 1
    known = np.array(list(count_of.values()), float)
    tally = np.append(known, class_tokens) + 1
    return Vocabulary(Numbers((word, i) for i, word in enumerate(count_of)), np.append(known, np.zeros(CLASSES)),
                      class_tokens + class_words + 1, tally / tally.sum(), tokens, distinct)


def numbers_of(found: list[bytes], numbers: Numbers) -> np.ndarray:
    """Numbers of a text's words and the end mark."""
    return np.fromiter(map(numbers.__getitem__, [*found, END]), np.int32, len(found) + 1)


def number_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The column's rows as arrays that share its memory; none of them is null."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(), ends[:-1])


def portions(sequences: list[np.ndarray]) -> list[np.ndarray]:
    """Places of sequences to be worked on side by side, those of like length together."""
    lengths = np.array([len(x) for x in sequences])
    order = np.argsort(-lengths, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(np.cumsum(lengths[order]) // PORTION)) + 1)


def expected_counts(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """Expected starts in the first row, then steps, then emissions."""
    cut = [x[i:i + STRETCH] for x in texts for i in range(0, len(x), STRETCH)]
    return sum(np.vstack(Sequences([cut[i] for i in places]).counts(model)) for places in portions(cut))


def parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return counts[0], counts[1:1 + STATES], counts[1 + STATES:]


def fit(texts: DataFrame, vocab: Vocabulary) -> Model:
    """Baum-Welch over the one column of ``texts``, the numbers of each text's words."""
    noise = np.random.default_rng(5)
    width = len(vocab.frequencies)
    model = maximised(np.ones(STATES), np.ones((STATES, STATES)) + 8 * np.eye(STATES),
                      100 * vocab.frequencies[:, None] * noise.gamma(1.0, size=(width, STATES)), vocab.frequencies)
    if not vocab.tokens:
        return model
    # At least as many stretches as there are, since each text has one end mark and one unfinished stretch at most.
    n_stretches = vocab.counts[vocab.numbers[END]] + vocab.tokens / STRETCH
    numbers = texts.columns[0]
    cut = texts.select(F.explode(F.expr(f"transform(sequence(0, (size({numbers}) - 1) div {STRETCH}), "
                                        f"i -> slice({numbers}, i * {STRETCH} + 1, {STRETCH}))")).alias("stretch"))
    draw = F.pmod(F.xxhash64("stretch"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / n_stretches
    sample = [np.array(row[0]) for row in cut.where(draw).limit(2 * SAMPLE).collect()]
    if sample:
        for _ in range(SAMPLE_ROUNDS):
            model = maximised(*parts(expected_counts(sample, model)), vocab.frequencies)
    states = [f"s{k}" for k in range(STATES)]
    for _ in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                if len(batch):
                    found = expected_counts(number_arrays(batch.column(0)), shared.value)
                    sums = found if sums is None else sums + found
            if sums is not None:
                rows = np.flatnonzero(sums.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(column, pa.float32()) for column in sums[rows].T)],
                                                 names=["row", *states])

        found = (texts.mapInArrow(count, "row long, " + ", ".join(f"{s} float" for s in states))
                 .groupBy("row").agg(*(F.sum(s) for s in states)).toPandas().to_numpy())
        sums = np.zeros((1 + STATES + width, STATES))
        sums[found[:, 0].astype(int)] = found[:, 1:]
        model = maximised(*parts(sums), vocab.frequencies)
    return model


def with_numbers(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Puts ``numbers`` and ``rare``, the words without an own number, in the place of the binary ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocab.numbers)

    @F.arrow_udf("numbers array<int>, rare array<binary>")
    def look_up(texts: pa.Array) -> pa.Array:
        known, numbers, rare = shared.value, [], []
        for text in texts.to_pylist():
            found = words(text)
            numbers.append(numbers_of(found, known))
            rare.append([found[i] for i in np.flatnonzero(numbers[-1] >= len(known))])
        return pa.StructArray.from_arrays([pa.array(numbers, pa.list_(pa.int32())), pa.array(rare, pa.list_(pa.binary()))],
                                          names=["numbers", "rare"])

    return docs.withColumn("text", look_up("text")).select(*(c for c in docs.columns if c != "text"), "text.*")


def score(docs: DataFrame, training: str = "true") -> DataFrame:
    """Scores every text by a model learned from the rows that the condition ``training`` picks.

    Keeps the other columns and puts ``n_tokens, n_known, train_tokens,
    base_score, score`` in the place of ``text`` and of columns with these names.
    Both scores are base 10 logarithms of the text's probability; the base one is
    that of its words' plain add-one frequencies.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "hidden-markov")
    results = ["text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [name for name in docs.columns if name not in results]
    docs = docs.select(F.struct(*others).alias("others"), F.coalesce(F.expr(training), F.lit(False)).alias("training"),
                       F.col("text").cast("binary"))
    word_counts(docs.where("training").select("text")).write.mode("overwrite").parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    vocab = vocabulary(counts)
    (with_numbers(docs, vocab).withColumn("row", F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(f"{path}/numbers"))
    numbered = spark.read.parquet(f"{path}/numbers")
    shared = spark.sparkContext.broadcast((fit(numbered.where("training").select("numbers"), vocab), vocab))

    @F.arrow_udf("n_tokens long, n_known long, counted double, score double")
    def forward(texts: pa.Array) -> pa.Array:
        model, vocab = shared.value
        names = ["n_tokens", "n_known", "counted", "score"]
        numbers = number_arrays(texts) if len(texts) else []
        if not numbers:
            return pa.StructArray.from_arrays([pa.array([], kind) for kind in [pa.int64()] * 2 + [pa.float64()] * 2], names)
        likelihoods = np.empty(len(numbers))
        for places in portions(numbers):
            likelihoods[places] = Sequences([numbers[i] for i in places]).log_likelihoods(model)
        plain = np.log10(vocab.counts + 1)
        # What the second step adds for words without own number, but for the counts that are joined later.
        second = np.append(np.zeros(len(vocab.numbers)), -np.log10(vocab.class_sizes))
        return pa.StructArray.from_arrays([
            pa.array([len(own) for own in numbers], pa.int64()),
            pa.array([np.count_nonzero(vocab.counts[own]) for own in numbers], pa.int64()),
            pa.array([plain[own].sum() for own in numbers]),
            pa.array(likelihoods + [second[own].sum() for own in numbers])], names)

    rare = (numbered.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counted")))
    n_rare, rare_counted = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare_counted", F.lit(0.0))
    scored = numbered.select("row", "others", forward("numbers").alias("found"))
    return scored.join(rare, "row", "left").select(
        "others.*", "found.n_tokens", (F.col("found.n_known") + n_rare).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("found.counted") + rare_counted
         - F.col("found.n_tokens") * math.log10(vocab.tokens + vocab.distinct + 1)).alias("base_score"),
        (F.col("found.score") + rare_counted).alias("score"))
