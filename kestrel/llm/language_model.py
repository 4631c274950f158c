"""Text probabilities under a hierarchical Pitman-Yor language model.

Words are customers in restaurants whose dishes are words, one restaurant for each
previous word.  Their new tables are customers of one restaurant of words without context, and a new table there orders its
dish from a spelling model, which gives every possible word a probability; what it leaves
for words outside the training texts is the probability of an unknown word.
The spelling model is itself a hierarchy of restaurants: one for each context of three
characters, whose new tables are customers of the restaurant for the last two, and so
on, so that contexts with the same ending share a parent.

Seating is sampled by Gibbs sweeps: given the number of tables in each restaurant and its
parent's predictions, the tables of all dishes are drawn in parallel; after a burn-in the
predictive probabilities are averaged over the samples.  In the restaurants of previous words, which are
as many as the words, each dish has its expected number of tables, given the word frequencies.

The corpus is read once for the spelling counts, whose number is bounded by the character
classes, and once more into blocks of texts, each with the list of its own words.  The
word counts grow with the corpus and never leave the executors: blocks ask for the
words that they hold.  So it is with pairs of words, which travel as packed hashes, once for each block that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import hash_words, map_texts, mix, slices, text_buffer, word_spans
from kestrel.llm.token_files import new_folder
from kestrel.sources.tables import read_table

#: Character classes: end of text, end of word, a-z, full stop, comma, other ASCII, other bytes.
CLASSES = 32
END_OF_TEXT, END_OF_WORD = 0, 1
DISCOUNT, STRENGTH = 0.6, 5.0
WORD_DISCOUNT, WORD_STRENGTH = 0.7, 50.0
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.75, 2.0
#: The pairs of words are counted in so many parts.
PAIR_PARTS = 512
SWEEPS, BURN_IN, SAMPLES = 12, 6, 4
BLOCK_BYTES = 6 << 20
END_TOKEN = 0


def seat(rng: np.random.Generator | None, customers: np.ndarray, mass: np.ndarray, discount: float) -> np.ndarray:
    """Draw how many tables serve each dish, given its customers and the weight of a new table.

    Without `rng` it is the expected number.  Customers come in one after another, and in groups of a sixteenth of those seated once there are many.
    """
    tables = (customers > 0).astype(np.float64)
    seated = tables.copy()
    at = np.flatnonzero(customers > 1)
    while len(at):
        group = np.minimum(np.maximum(seated[at] // 16, 1), customers[at] - seated[at])
        chance = mass[at] / (mass[at] + np.maximum(seated[at] - discount * tables[at], 1e-12))
        tables[at] += rng.binomial(group.astype(np.int64), chance) if rng else group * chance
        seated[at] += group
        at = at[seated[at] < customers[at]]
    return tables


def spelling_model(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Log10 probabilities of a class after three others, averaged over Gibbs samples; `counts` has four axes."""
    rng = np.random.default_rng(seed)
    shapes = [(CLASSES,) * n for n in range(1, 5)]
    parents = [np.full(s, 1 / CLASSES) for s in shapes]
    totals = [np.zeros((*s[:-1], 1)) for s in shapes]
    mean = np.zeros(shapes[-1])
    for sweep in range(SWEEPS):
        customers, tables = [None] * 4, [None] * 4
        below = counts.astype(np.float64)
        for level in (3, 2, 1, 0):
            mass = (STRENGTH + DISCOUNT * totals[level]) * parents[level]
            customers[level] = below
            tables[level] = seat(rng, below.ravel(), np.broadcast_to(mass, below.shape).ravel(), DISCOUNT).reshape(below.shape)
            totals[level] = tables[level].sum(axis=-1, keepdims=True)
            below = tables[level].sum(axis=0) if level else None
        predicted = np.full(CLASSES, 1 / CLASSES)
        for level in range(4):
            parents[level] = np.broadcast_to(predicted, shapes[level])
            seated = customers[level].sum(axis=-1, keepdims=True)
            predicted = (customers[level] - DISCOUNT * tables[level] + (STRENGTH + DISCOUNT * totals[level]) * predicted) / (STRENGTH + seated)
        if sweep >= BURN_IN:
            mean += predicted / (SWEEPS - BURN_IN)
    return np.log10(mean)


def _contexts(column: pa.Array):
    """Bytes in small letters, word spans, and codes of four classes for each byte and for each word's end."""
    data, offsets = text_buffer(column)
    start, end, first = word_spans(data, offsets)
    small = np.arange(256, dtype=np.uint8)
    small[65:91] += 32
    classes = np.full(256, 30, np.int32)
    classes[128:], classes[97:123], classes[46], classes[44] = 31, np.arange(2, 28), 28, 29
    classes[65:91] = classes[97:123]
    symbol = classes[data]

    def before(values: np.ndarray, stop: np.ndarray) -> np.ndarray:
        out = np.concatenate(([END_OF_WORD], values[:-1])).astype(np.int32) if len(values) else values
        out[stop] = END_OF_WORD
        return out

    one = before(symbol, start)
    two = before(one, np.flatnonzero(one == END_OF_WORD))
    three = before(two, np.flatnonzero(two == END_OF_WORD))
    codes = ((three * CLASSES + two) * CLASSES + one) * CLASSES + symbol
    last = end - 1
    ends = ((two[last] * CLASSES + one[last]) * CLASSES + symbol[last]) * CLASSES + END_OF_WORD
    return small[data], start, end, first, codes, ends


def _inside(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    steps = np.zeros(size + 1, np.int8)
    steps[start] += 1
    steps[end] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


TEXT_START = ((END_OF_WORD * CLASSES + END_OF_WORD) * CLASSES + END_OF_WORD) * CLASSES + END_OF_TEXT


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of class codes, then of bytes (from CLASSES ** 4 on), over one partition."""
    counts = np.zeros(CLASSES**4 + 256, np.int64)
    for batch in slices(batches):
        data, start, end, _, codes, ends = _contexts(batch.column("text"))
        inside = _inside(len(data), start, end)
        counts[: CLASSES**4] += np.bincount(codes[inside], minlength=CLASSES**4) + np.bincount(ends, minlength=CLASSES**4)
        counts[CLASSES**4 :] += np.bincount(data[inside], minlength=256)
        counts[TEXT_START] += batch.num_rows
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["code", "count"])


BLOCK_SCHEMA = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, words binary, spelled binary"


def _blocks(spelling: np.ndarray, letters: np.ndarray):
    """Arrow function: texts to blocks of token numbers and the block's own list of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = spelling.ravel()
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, limit=BLOCK_BYTES)):
            data, start, end, first, codes, ends = _contexts(batch.column("text"))
            score = np.where(_inside(len(data), start, end), table[codes] + letters[data], 0)
            total = np.concatenate(([0.0], np.cumsum(score)))
            spelled = total[end] - total[start] + table[ends]
            words, at, which = np.unique(hash_words(data, start, end), return_index=True, return_inverse=True)
            sizes = np.diff(first) + 1
            tokens = np.full(sizes.sum(), len(words), np.int32)
            inside = np.ones(len(tokens), bool)
            inside[np.cumsum(sizes) - 1] = False
            tokens[inside] = which
            yield pa.RecordBatch.from_arrays(
                [pa.array([part + number]), *[pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
                                              for c in (batch.column("doc_id"), batch.column("held_out"), pa.array(sizes))],
                 pa.array([pa.compress(tokens.tobytes(), "zstd", asbytes=True)]),
                 pa.array([_packed_keys(np.append(words, np.uint64(END_TOKEN)))]), pa.array([np.append(spelled[at], table[TEXT_START]).astype(np.float32).tobytes()])],
                ["block", "doc_ids", "held_out", "sizes", "tokens", "words", "spelled"])

    return run


def _tables(mass: float):
    """Column function: mean number of tables over independent draws."""

    @F.pandas_udf("double")
    def mean_tables(trained: pd.Series, spelled: pd.Series) -> pd.Series:
        rng = np.random.default_rng(len(trained))
        customers, weight = trained.to_numpy(), mass * 10.0 ** spelled.to_numpy()
        return pd.Series(sum(seat(rng, customers, weight, WORD_DISCOUNT) for _ in range(SAMPLES)) / SAMPLES)

    return mean_tables


class _Pairs:
    """The distinct pairs of a word and the one before it in a block; the first word of a text comes after the end token.

    `before` and `place` are the places of the two words, `trained` counts the pair in the block's training texts and `pair`
    names each token's pair.  `keys` are the hashes of all pairs and then all words, and `order` sorts them.
    """

    def __init__(self, row: dict):
        self.words = _unpacked_keys(row["words"])
        self.sizes = np.array(row["sizes"], np.int64)
        tokens = np.frombuffer(pa.decompress(row["tokens"], 4 * int(self.sizes.sum()), "zstd", asbytes=True), np.int32)
        before = np.concatenate((tokens[-1:], tokens[:-1]))
        pairs, at, self.pair = np.unique(mix(mix(self.words, 5)[before] + self.words[tokens]), return_index=True, return_inverse=True)
        self.before, self.place = before[at], tokens[at]
        self.trained = np.bincount(self.pair[np.repeat(~np.array(row["held_out"], bool), self.sizes)], minlength=len(pairs))
        self.trained_words = np.bincount(self.place, self.trained, len(self.words))
        self.keys = np.concatenate((pairs, self.words))
        self.order = np.argsort(self.keys, kind="stable")

    def seat(self, counts: list[dict], n: int) -> None:
        """Take the counts over all blocks, and from them the expected number of tables for each pair."""
        total = np.empty(len(self.keys))
        total[self.order] = np.concatenate([_unpacked(c["total"], c["size"]) for c in counts])
        self.total, self.total_words = total[: len(self.place)], total[len(self.place) :]
        opened = self.total_words**CONTEXT_DISCOUNT
        mass = (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * opened[self.before]) * self.total_words[self.place] / max(n, 1)
        self.tables = seat(None, self.total, mass, CONTEXT_DISCOUNT)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int64).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.int64)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Mostly ascending hashes as differences, whose high bytes are alike and lie together."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return np.int64(len(keys)).tobytes() + pa.compress(steps.T.tobytes(), "zstd", asbytes=True)


def _unpacked_keys(data: bytes) -> np.ndarray:
    size = int(np.frombuffer(data[:8], np.int64)[0])
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's pairs and words, by the part that counts them."""
    for row in _rows(batches):
        pairs = _Pairs(row)
        keys, trained = pairs.keys[pairs.order], np.concatenate((pairs.trained, pairs.trained_words))[pairs.order]
        cuts = np.searchsorted(keys, np.arange(1, PAIR_PARTS, dtype=np.uint64) * np.uint64((1 << 64) // PAIR_PARTS))
        spans = [(n, a, b) for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])) if b > a]
        yield pa.RecordBatch.from_arrays(
            [pa.array([n for n, _, _ in spans], pa.int32()), pa.array([row["block"]] * len(spans), pa.int64()),
             pa.array([_packed_keys(keys[a:b]) for _, a, b in spans], pa.binary()), pa.array([_packed(trained[a:b]) for _, a, b in spans], pa.binary())],
            ["part", "block", "pairs", "trained"])


def _ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's words with their places."""
    for row in _rows(batches):
        words = _unpacked_keys(row["words"]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), row["block"])), pa.array(np.arange(len(words), dtype=np.int32)), pa.array(words)], ["block", "place", "word"])


def _count_pairs(asked: pa.Table) -> pa.Table:
    """The counts of one part's pairs over all blocks, for each block in the order in which it asked."""
    keys = [_unpacked_keys(k) for k in asked.column("pairs").to_pylist()]
    trained = np.concatenate([_unpacked(c, len(k)) for c, k in zip(asked.column("trained").to_pylist(), keys)])
    _, pair = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(pair, trained)[pair]
    ends = np.cumsum([len(k) for k in keys])
    return pa.table({"block": asked.column("block"), "part": asked.column("part"), "size": pa.array([len(k) for k in keys], pa.int32()),
                     "total": pa.array([_packed(total[e - len(k) : e]) for k, e in zip(keys, ends)], pa.binary())})


def _open_tables(n: int):
    """Arrow function: a block's share in the tables that serve each word of its training texts, and in those of the restaurant after each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs = _Pairs(row)
            pairs.seat(row["counts"], n)
            share = pairs.tables * pairs.trained / np.maximum(pairs.total, 1)
            served, opened = (np.bincount(at, share, len(pairs.words)).astype(np.float32) for at in (pairs.place, pairs.before))
            columns = pairs.words.view(np.int64), pairs.trained_words.astype(np.int64), np.frombuffer(row["spelled"], np.float32), served, opened
            held = pairs.trained_words > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[held]) for c in columns],
                ["word", "trained", "spelled", "served", "opened"])

    return run


def _score(n: int, distinct: int, unknown: float):
    """Arrow function: sums of the words' log probabilities, each given the word before it, over each text of a block."""

    def run(words: pa.Table, blocks: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        pairs = _Pairs(row)
        pairs.seat(row["counts"], n)
        opened, likely = np.zeros(len(pairs.words)), np.full(len(pairs.words), unknown)
        place = words.column("place").to_numpy()
        opened[place], likely[place] = words.column("opened").to_numpy(), words.column("likely").to_numpy()
        new = (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * opened[pairs.before]) * likely[pairs.place]
        old = np.maximum(pairs.total - CONTEXT_DISCOUNT * pairs.tables, 0)
        score = np.log10((old + new) / (CONTEXT_STRENGTH + pairs.total_words[pairs.before]))
        base = np.log10((pairs.total_words + 0.5) / (n + 0.5 * (distinct + 1)))
        values = np.stack([(pairs.total_words > 0)[pairs.place], base[pairs.place], score])
        sums = np.add.reduceat(values[:, pairs.pair], np.cumsum(pairs.sizes) - pairs.sizes, axis=1)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"]), "n_tokens": pa.array(pairs.sizes),
                         "n_known": pa.array(sums[0].round().astype(np.int64)), "base_score": pa.array(sums[1]), "score": pa.array(sums[2])})

    return run


def text_probabilities(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text under a model learned from the rows whose held_out is false.

    `docs` has doc_id, text and held_out.  Tokens are words, A-Z in small letters, and one end for each text.  Returns one row
    per row: doc_id, held_out, n_tokens, n_known (tokens that occur in training texts), train_tokens, base_score (the
    sum of smoothed log10 word frequencies) and score.  Perplexity is 10 ** (-score / n_tokens).

    Words that no training text holds are one event, "an unknown word", in both scores, so the two can be compared.

    Null and blank texts consist of their end token.  Repeated rows count as often as they come.  A null held_out means true.
    Without training rows every word is unknown.  Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce("held_out", F.lit(True)).alias("held_out"))
    counted = map_texts(rows.where("NOT held_out").select("text"), _count_spellings, "code long, count long").groupBy("code").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(CLASSES**4 + 256)
    counts[counted["code"].to_numpy(np.int64)] = counted["count"]
    spelling = spelling_model(counts[: CLASSES**4].reshape((CLASSES,) * 4))
    # A byte's share of its class.
    member = np.full(256, 30)
    member[128:], member[97:123], member[46], member[44] = 31, np.arange(2, 28), 28, 29
    seen = counts[CLASSES**4 :] + 0.5
    letters = np.log10(seen / np.bincount(member, seen, CLASSES)[member])
    letters[97:123] = letters[[44, 46]] = 0

    blocks = map_texts(rows, _blocks(spelling.astype(np.float32), letters), BLOCK_SCHEMA).checkpoint()
    sizes = blocks.select(F.explode(F.arrays_zip("sizes", "held_out")).alias("text"))
    n = sizes.where("NOT text.held_out").agg(F.sum("text.sizes")).first()[0] or 0
    counts = (
        blocks.mapInArrow(_ask_pairs, "part int, block long, pairs binary, trained binary")
        .groupBy("part").applyInArrow(_count_pairs, "block long, part int, size int, total binary")
        .groupBy(F.col("block").alias("own")).agg(F.array_sort(F.collect_list(F.struct("part", "size", "total"))).alias("counts")).checkpoint()
    )
    texts = blocks.withColumnRenamed("block", "own").join(counts, "own")
    vocabulary = (
        texts.select("sizes", "held_out", "tokens", "words", "spelled", "counts").mapInArrow(_open_tables(n), "word long, trained long, spelled float, served float, opened float")
        .groupBy("word").agg(F.max("spelled").alias("spelled"), F.sum("served").alias("served"), F.sum("opened").cast("float").alias("opened"))
    )
    # The tables of the restaurants after each word are the customers of the restaurant without context.
    # As Parquet files the words of the training texts take a third of the space of a checkpoint.
    path = new_folder(docs.sparkSession, "words")
    vocabulary.select("word", "spelled", "opened", F.greatest(F.round("served"), F.lit(1.0)).alias("customers")).write.parquet(path)
    vocabulary = docs.sparkSession.read.parquet(path).withColumn("spelled", F.col("spelled").cast("double"))
    # What new tables hold for words outside the training texts, all of which are one event.
    seats, distinct, spelled_known = vocabulary.agg(F.coalesce(F.sum("customers"), F.lit(0.0)), F.count("*"), F.coalesce(F.sum(F.pow(F.lit(10.0), "spelled")), F.lit(0.0))).first()
    tables = float(distinct)
    for _ in range(2):
        drawn = vocabulary.select(_tables(WORD_STRENGTH + WORD_DISCOUNT * tables)("customers", "spelled").alias("tables"))
        tables = drawn.agg(F.sum("tables")).first()[0] or 0.0
    mass = WORD_STRENGTH + WORD_DISCOUNT * tables
    seated = F.col("customers") - WORD_DISCOUNT * _tables(mass)("customers", "spelled")
    likely = (F.greatest(seated, F.lit(0.0)) + mass * F.pow(F.lit(10.0), "spelled")) / F.lit(WORD_STRENGTH + seats)
    unknown = mass * max(1 - spelled_known, 1e-9) / (WORD_STRENGTH + seats)
    scored = vocabulary.select("word", "opened", likely.cast("float").alias("likely"))
    answers = blocks.select("block", "words").mapInArrow(_ask_words, "block long, place int, word long").join(scored, "word").drop("word")
    return (
        answers.groupBy("block").cogroup(texts.drop("spelled").groupBy("own"))
        .applyInArrow(_score(n, distinct, unknown), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(n)).cast("long").alias("train_tokens"), "base_score", "score")
    )


def run_text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents, with a fifth of them held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return text_probabilities(read_table(spark, root, "documents").withColumn("held_out", held_out))
