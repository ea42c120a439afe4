"""Language-model scores of texts, learned from the corpus itself by context mixing.

A text is coded as its words, each with one space after it, and one more space at the
end.  Every byte is a few binary decisions along a prefix code, which is short for
frequent bytes.  Four predictors guess each bit from counts of what followed the same
context in training texts: the last two and last four bytes, the word so far, and the
word so far with the word before it.  Their guesses are mixed in the logistic domain.
The weights depend on how often the two word contexts were seen; they are fitted to
all bits of all training texts, counted by what the predictors guessed.  A last table
corrects the mixture by how often such mixtures came true.  The sum over all bits is
the score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textscan import (BASE, WHITE_SPACE, RangeHasher, Words, blocks, find_words, lower_ascii, mixed,
                                  word_bytes)
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import read_table, write_table

#: Text whose words share one dictionary.
DICTIONARY_TEXT_BYTES = 8 << 20
#: Largest table of a predictor, as a power of two; smaller corpora get smaller tables.
SLOT_BITS = 22
CONTEXTS = 4
#: Steps of the fit of the mixer's weights.
FIT_STEPS = 200
#: Bytes of text whose contexts are in memory at a time; they take about two hundred times as much.
TEXT_AT_ONCE = 1 << 19
#: Bytes whose bits are handled at a time.
PIECE = 1 << 13
#: Slots that travel together while the tables are summed.
CHUNK_SLOTS = 1 << 16
SPACE = 32
#: All places are in range; this mode of ``take`` spares the check.
CLIP = "clip"

#: Counts are kept as one of 64 levels: exact up to 8, then in steps of a quarter.
LEVELS = np.concatenate([np.arange(9.0), 8 * 1.25 ** np.arange(1, 56)])
#: Mixtures from -12 to 12 fall into so many steps of the correcting table.
STEPS = 192


def _guesses() -> tuple[np.ndarray, np.ndarray]:
    """For every pair of levels: the guess (log odds of a one), and how well the context is known.

    Stated three times: as counted, without one zero, and without one one, so that a
    training text is not evidence for itself.
    """
    zero, one = np.repeat(LEVELS, 64), np.tile(LEVELS, 64)
    guess, known = [], []
    for less_zero, less_one in ((0, 0), (1, 0), (0, 1)):
        z, o = np.maximum(zero - less_zero, 0), np.maximum(one - less_one, 0)
        guess.append(np.log((o + 0.2) / (z + 0.2)))
        known.append(np.digitize(z + o, [0.5, 3.5, 40]))
    return np.concatenate(guess).astype(np.float32), np.concatenate(known)


GUESS, KNOWN = _guesses()
GATES = 16

#: To teach the mixer, each guess counts as the nearest of these.
GRID = np.array([-9, -7, -5.5, -4, -2.7, -1.3, 0, 1.3, 2.7, 4, 5.5, 7, 9])
#: Combinations of four such guesses and a gate.
CELLS = GATES * len(GRID) ** CONTEXTS


def _cell_parts() -> list[np.ndarray]:
    """What each predictor's state adds to the number of its cell."""
    nearest = np.abs(GUESS[:, None] - GRID).argmin(axis=1)
    parts = [nearest * len(GRID) ** k for k in range(CONTEXTS)]
    parts[2] += KNOWN * len(GRID) ** CONTEXTS
    parts[3] += KNOWN * 4 * len(GRID) ** CONTEXTS
    return parts


CELL_PARTS = _cell_parts()


class ByteCode:
    """A prefix code for bytes: the decisions of each byte lie together in ``node`` and ``bit``."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, value, value) for value, n in enumerate(counts)]
        heapq.heapify(heap)
        path: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        below = {value: [value] for value in range(256)}
        for node in range(255):
            (n, _, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for side, members in enumerate((below[left], below[right])):
                for value in members:
                    path[value].append((node, side))
            below[256 + node] = below.pop(left) + below.pop(right)
            heapq.heappush(heap, (n + m, 256 + node, 256 + node))
        self.length = np.array([len(p) for p in path])
        self.first = np.cumsum(self.length) - self.length
        steps = np.array([step for p in path for step in reversed(p)])
        self.node, self.bit = steps[:, 0].copy(), steps[:, 1].copy()


@dataclass
class Coded:
    """Rows as they are coded, and where the contexts of each byte begin."""

    stream: np.ndarray
    row: np.ndarray
    contexts: np.ndarray


def coded_rows(data: np.ndarray, offsets: np.ndarray, words: Words) -> Coded:
    """The coded bytes of all rows of a block, with hashes of their four contexts."""
    n = len(offsets) - 1
    row = np.concatenate([words.row, np.arange(n)])
    order = np.argsort(row, kind="stable")
    row = row[order]
    start = np.concatenate([words.start, np.zeros(n, np.int64)])[order]
    size = np.concatenate([words.end - words.start + 1, np.ones(n, np.int64)])[order]
    begin = np.cumsum(size) - size
    stream = np.append(data, np.uint8(SPACE))[np.arange(size.sum()) + np.repeat(start - begin, size)]
    stream[begin + size - 1] = SPACE
    at = np.arange(len(stream))
    first = np.searchsorted(row, row)
    before = begin[np.maximum(np.arange(len(row)) - 1, first)]
    last = np.zeros(len(stream) + 4, np.uint64)
    for back in range(1, 5):
        last[back:back + len(stream)] |= stream.astype(np.uint64) << np.uint64(8 * back - 8)
    # Nothing before the beginning of a row counts.
    for place in range(4):
        last[begin[np.unique(first)] + place] &= np.uint64((1 << 8 * place) - 1)
    last = last[:len(stream)] + np.uint64(1)
    hashes = RangeHasher(stream)
    contexts = np.stack([mixed((last & np.uint64(0xFFFF)) * BASE), mixed(last * BASE),
                         hashes(np.repeat(begin, size), at), hashes(np.repeat(before, size), at)])
    return Coded(stream, np.repeat(row, size), contexts)


@dataclass
class MixingModel:
    """Bit predictors with hashed contexts, their mixer and its correction."""

    code: ByteCode
    slot_bits: int
    tables: np.ndarray | None = None  # context, slot: level of zeros * 64 + level of ones
    weights: np.ndarray = field(default_factory=lambda: np.full((CONTEXTS, GATES), 0.35))
    hits: np.ndarray = field(default_factory=lambda: np.zeros((2, GATES * STEPS)))  # bit, gate and step

    def __post_init__(self):
        # Later nodes are the more frequent ones.  The first 32 lie side by side in memory.
        group, place = np.divmod(254 - np.arange(255), 32)
        far = (mixed(group.astype(np.uint64)) >> np.uint64(64 - self.slot_bits)).astype(np.int64)
        self.spread = (far & ~31) | place

    def bits(self, rows: Coded, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Bits per byte of a piece, the bits, and their slot in each table."""
        piece = rows.stream[begin:end]
        size = self.code.length[piece]
        decision = np.arange(size.sum()) + np.repeat(self.code.first[piece] - np.cumsum(size) + size, size)
        node = self.spread.take(self.code.node.take(decision, mode=CLIP), mode=CLIP)
        heads = (rows.contexts[:, begin:end] >> np.uint64(64 - self.slot_bits)).astype(np.int64)
        byte = np.repeat(np.arange(len(piece)), size)
        return size, self.code.bit.take(decision, mode=CLIP), [head.take(byte, mode=CLIP) ^ node for head in heads]

    def states(self, bit: np.ndarray, slots: list[np.ndarray], own: np.ndarray) -> list[np.ndarray]:
        """What each predictor knows; ``own`` marks bits of training texts, which do not count themselves."""
        without = own * (1 + bit) * 4096
        return [table.take(slot, mode=CLIP) + without for table, slot in zip(self.tables, slots)]

    def guesses(self, bit: np.ndarray, slots: list[np.ndarray], own: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Each predictor's guess, and the gate that chooses the weights."""
        states = self.states(bit, slots, own)
        return [GUESS.take(s, mode=CLIP) for s in states], KNOWN.take(states[3], mode=CLIP) * 4 + KNOWN.take(states[2], mode=CLIP)

    def mixture(self, guesses: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return sum(w.take(gate, mode=CLIP) * g for w, g in zip(self.weights.astype(np.float32), guesses))

    @staticmethod
    def step(mixture: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Place of a mixture in the correcting table."""
        return gate * STEPS + np.clip((mixture + np.float32(12)) * np.float32(STEPS / 24), 0, STEPS - 1).astype(np.int64)

    def costs(self) -> np.ndarray:
        """log10 probability of a zero and of a one at each place of the correcting table."""
        middle = (np.arange(STEPS) + 0.5) * (24 / STEPS) - 12
        one = np.tile(1 / (1 + np.exp(-middle)), GATES)
        one = (self.hits[1] + 50 * one) / (self.hits.sum(axis=0) + 50)
        return np.log10(np.stack([1 - one, one]))

    def log10_prob(self, rows: Coded, trained: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """log10 probability of each row; ``trained`` says which rows the counts hold."""
        total = np.zeros(len(trained))
        for begin in range(0, len(rows.stream), PIECE):
            size, bit, slots = self.bits(rows, begin, begin + PIECE)
            row = rows.row[begin:begin + PIECE]
            guesses, gate = self.guesses(bit, slots, np.repeat(trained[row].astype(np.int64), size))
            cost = costs.take(self.step(self.mixture(guesses, gate), gate) + bit * (GATES * STEPS), mode=CLIP)
            total += np.bincount(row, np.add.reduceat(cost, np.cumsum(size) - size), len(total))
        return total

    def count_cells(self, rows: Coded, found: np.ndarray) -> None:
        """Add every bit of training texts to ``found``: zeros by cell, then ones by cell."""
        for begin in range(0, len(rows.stream), PIECE):
            _, bit, slots = self.bits(rows, begin, begin + PIECE)
            place = bit * CELLS
            for part, state in zip(CELL_PARTS, self.states(bit, slots, np.int64(1))):
                place += part.take(state, mode=CLIP)
            np.add.at(found, place, 1)

    def fit_mixer(self, place: np.ndarray, times: np.ndarray) -> None:
        """Fit weights and correction to the bits that were counted at each place."""
        bit, cell = np.divmod(place, CELLS)
        gate, cell = np.divmod(cell, len(GRID) ** CONTEXTS)
        digits = np.stack([cell // len(GRID) ** k % len(GRID) for k in range(CONTEXTS)])
        guesses, start = GRID[digits], self.weights
        self.weights = start.copy()
        for g in np.unique(gate):
            here = gate == g
            x, one, n = guesses[:, here], bit[here], times[here]
            # No logistic loss bends more than this, so no step goes too far.  Few bits move the weights little.
            bend = np.linalg.inv((x * n / 4) @ x.T + 50 * np.eye(CONTEXTS))
            for _ in range(FIT_STEPS):
                w = self.weights[:, g]
                error = one - 1 / (1 + np.exp(-(w @ x)))
                self.weights[:, g] = w + bend @ (x @ (n * error) - 50 * (w - start[:, g]))
        self.weights = np.round(self.weights, 6)
        # Guesses of a cell lie around its middle, and so do its mixtures.
        weights = self.weights[:, gate]
        middle = (weights * guesses).sum(axis=0)
        spread = np.sqrt(((weights * np.gradient(GRID)[digits]) ** 2).sum(axis=0) / 12)
        away = np.linspace(-1.5, 1.5, 7)
        self.hits = sum(np.bincount(self.step(middle + a * spread, gate) + bit * (GATES * STEPS), times / len(away),
                                    self.hits.size) for a in away).reshape(self.hits.shape)


@dataclass
class SharedModel:
    """A model whose tables were sent to the executors once; what the mixer learned travels with each job."""

    tables: Broadcast
    weights: np.ndarray
    hits: np.ndarray

    def load(self) -> MixingModel:
        model = self.tables.value
        model.weights, model.hits = self.weights, self.hits
        return model


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Words]]:
    in_word = word_bytes(WHITE_SPACE)
    for rows, data, offsets in blocks(batches, "_text", TEXT_AT_ONCE):
        data = lower_ascii(data)
        yield rows, data, offsets, find_words(data, offsets, in_word)


def _byte_counts(texts: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, spaces = np.zeros(256, np.int64), 0
        for rows, data, _, words in _rows(batches):
            found += np.bincount(data, minlength=256)
            spaces += rows.num_rows + len(words.row)
        found[list(WHITE_SPACE)] = 0
        found[SPACE] = spaces
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(found)], ["byte", "n"])

    counts = np.zeros(256, np.int64)
    for r in texts.mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[r.byte] = r.n
    return counts


def _levels(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts as pairs of levels; large counts are scaled down together."""
    scaled = counts / np.maximum(counts.max(axis=1, keepdims=True) / LEVELS[-1], 1)
    level = np.searchsorted((LEVELS[1:] + LEVELS[:-1]) / 2, scaled, "left")
    return (level[:, 0] * 64 + level[:, 1]).astype(np.uint16)


def learn_model(texts: DataFrame, slot_bits: int = SLOT_BITS) -> SharedModel:
    """Fit the model to the column ``_text`` of training texts.

    All texts are counted, and all teach the mixer.  Tables have a slot for every training byte, up to
    ``2 ** slot_bits`` for each predictor; beyond that, rare contexts share slots.
    """
    spark = texts.sparkSession
    ship_package(spark)
    byte_counts = _byte_counts(texts)
    slot_bits = min(slot_bits, max(16, int(byte_counts.sum()).bit_length()))
    model = MixingModel(ByteCode(byte_counts), slot_bits)
    chunks = CONTEXTS * (1 << slot_bits) // CHUNK_SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((CONTEXTS, 2 << slot_bits), np.uint32)
        for _, data, offsets, words in _rows(batches):
            rows = coded_rows(data, offsets, words)
            for begin in range(0, len(rows.stream), PIECE):
                _, bit, slots = model.bits(rows, begin, begin + PIECE)
                for table, slot in zip(found, slots):
                    np.add.at(table, slot * 2 + bit, np.uint32(1))
        for i, counts in enumerate(found.reshape(chunks, -1)):
            if counts.any():
                # The upper half of a float keeps counts to half a percent in two bytes, small ones exactly.
                short = (counts.astype(np.float32).view(np.uint32) >> 16).astype(np.uint16)
                # Upper and lower bytes lie apart, as that compresses better.
                packed = pa.compress(short.view(np.uint8).reshape(-1, 2).T.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([packed])], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                plain = np.frombuffer(pa.decompress(counts.as_buffer(), CHUNK_SLOTS * 4, "zstd"), np.uint8)
                part = (plain.reshape(2, -1).T.copy().view(np.uint16).ravel().astype(np.uint32) << 16).view(np.float32)
                sums[i] = sums[i] + part if i in sums else part.astype(np.float64)
        for i, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([_levels(counts.reshape(-1, 2)).tobytes()])],
                                             ["chunk", "counts"])

    counted = texts.mapInArrow(count, "chunk long, counts binary").repartition("chunk").mapInArrow(
        add, "chunk long, counts binary")
    tables = np.zeros((chunks, CHUNK_SLOTS), np.uint16)
    for r in counted.toLocalIterator():
        tables[r.chunk] = np.frombuffer(r.counts, np.uint16)
    model.tables = tables.reshape(CONTEXTS, -1)

    shared = SharedModel(spark.sparkContext.broadcast(model), model.weights, model.hits)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = shared.load(), np.zeros(2 * CELLS, np.int64)
        for _, data, offsets, words in _rows(batches):
            now.count_cells(coded_rows(data, offsets, words), found)
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found[place])], ["place", "n"])

    taught = texts.mapInArrow(teach, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    if taught.num_rows:
        taught = taught.sort_by("place")
        model.fit_mixer(taught["place"].to_numpy(), taught["n"].to_numpy())
        shared.weights, shared.hits = model.weights, model.hits
    return shared


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed; bytes of the same rank lie together, as that compresses better."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, n: int) -> np.ndarray:
    plain = np.frombuffer(pa.decompress(packed.as_buffer(), n * 8, "zstd"), np.uint8)
    return plain.reshape(8, -1).T.copy().view(np.int64).ravel()


def _scored_texts(batches: Iterator[pa.RecordBatch], key: str, model: MixingModel) -> Iterator[pa.RecordBatch]:
    """Texts with their score and their tokens as numbers of a dictionary, and those dictionaries."""
    part = TaskContext.get().partitionId() << 24
    costs = model.costs()
    done: list[tuple] = []
    size = n = 0

    def flush() -> pa.RecordBatch:
        keys, train, n_bytes, scores, row, hashes = zip(*done)
        trained = np.concatenate(train)
        row = np.concatenate(row)
        every, which = np.unique(np.concatenate(hashes), return_inverse=True)
        learned = np.bincount(which, trained[row], len(every)).astype(np.int64)
        entries, times = np.unique(row * len(every) + which, return_counts=True)
        n_entries = np.bincount(entries // len(every), minlength=len(trained))
        docs = pa.StructArray.from_arrays(
            [pa.concat_arrays(keys), pa.array(trained), pa.array(np.concatenate(n_bytes)), pa.array(np.concatenate(scores)),
             pa.array(n_entries)], [key, "train", "n_bytes", "score", "n_entries"])
        words = pa.StructArray.from_arrays([pa.array(every.view(np.int64)), pa.array(learned)], ["hash", "learned"])
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                                             for v in (docs, words)),
             # Entries ascend, text by text, so the steps between them are small.
             pa.array([_packed(np.diff(entries, prepend=0))]), pa.array([_packed(times)])],
            ["part", "docs", "words", "entries", "times"])

    for rows, data, offsets, words in _rows(batches):
        count = rows.num_rows
        train = rows.column("_train").to_numpy(zero_copy_only=False).astype(bool)
        coded = coded_rows(data, offsets, words)
        # The end mark is the empty word, whose hash is 0.
        done.append((rows.column(key), train, np.bincount(coded.row, minlength=count),
                     model.log10_prob(coded, train, costs), np.concatenate([words.row, np.arange(count)]) + n,
                     np.concatenate([RangeHasher(data)(words.start, words.end), np.zeros(count, np.uint64)])))
        size, n = size + len(data), n + count
        if size >= DICTIONARY_TEXT_BYTES:
            yield flush()
            done.clear()
            size, n, part = 0, 0, part + 1
    if done:
        yield flush()


def score_texts(docs: DataFrame, training: str, text: str = "text", key: str = "doc_id",
                slot_bits: int = SLOT_BITS) -> DataFrame:
    """Score every text with a model of the texts for which the SQL condition ``training`` holds.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case; every text ends with an end mark, which counts as a token.  Null
    texts count as empty.  Returns per row ``key``, ``train``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one word counts), ``score`` (log10 probability
    under the model) and ``bits_per_byte`` of what is coded: the words with a space
    after each, and the end.  A training text is scored without the
    occurrence at hand.  Where no text is trained on, every byte costs eight bits.
    Rows with repeated or missing keys are scored each on their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    read = docs.select(key, F.col(text).alias("_text"), F.coalesce(F.expr(training), F.lit(False)).alias("_train"))
    model = learn_model(read.filter("_train").select("_text"), slot_bits)
    one_doc = f"`{key}`: {kind}, train: boolean, n_bytes: long, score: double, n_entries: long"
    tables = write_table(
        read.mapInArrow(lambda batches: _scored_texts(batches, key, model.load()),
                        f"part long, docs array<struct<{one_doc}>>, words array<struct<hash: long, learned: long>>, "
                        "entries binary, times binary"),
        new_run_dir(spark, "scored-texts"))

    listed = tables.select("part", F.posexplode("words").alias("entry", "w")).select(
        "part", "entry", "w.hash", "w.learned")
    vocabulary = write_table(listed.groupBy("hash").agg(F.sum("learned").alias("c")).filter("c > 0"),
                             new_run_dir(spark, "vocabulary"))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    # A dictionary need not be told of words that only it has counted.
    elsewhere = listed.join(vocabulary, "hash").filter("c != learned").select("part", "entry", "c")

    def add_up(_: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        c = texts["learned"].combine_chunks().flatten().to_numpy().astype(float)
        c[counts["entry"].to_numpy()] = counts["c"].to_numpy()
        base = np.log10((c + 1) / (total + distinct + 1))
        rows = texts["docs"].combine_chunks().flatten()
        # Every text has at least its end mark.
        end = np.cumsum(rows.field("n_entries").to_numpy())
        begin = np.append(0, end[:-1])
        which, times = (_unpacked(texts[name][0], end[-1]) for name in ("entries", "times"))
        which = np.cumsum(which) % len(c)
        n_tokens, n_known, base = (np.add.reduceat(times * v, begin) for v in (1, c[which] > 0, base[which]))
        score, n_bytes = rows.field("score").to_numpy(), rows.field("n_bytes").to_numpy()
        return pa.table([rows.field(key), rows.field("train"), pa.array(n_tokens.astype(np.int64)),
                         pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(score),
                         pa.array(-score * np.log2(10) / n_bytes)],
                        [key, "train", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"])

    # The hashes of the words, which do not compress, have done their work and stay behind.
    scored = tables.select(F.col("part").alias("of"), "docs", "entries", "times", F.col("words.learned").alias("learned")).groupBy("of").cogroup(
        elsewhere.groupBy("part")).applyInArrow(
        add_up, f"`{key}` {kind}, train boolean, n_tokens long, n_known long, base_score double, score double, "
                "bits_per_byte double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from learning."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), "crc32(cast(doc_id as string)) % 7 != 2")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
