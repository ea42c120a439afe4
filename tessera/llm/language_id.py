"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rows import ROW, with_row_ids, without_rows
from tessera.llm.textscan import BLOCK_BYTES, blocks, mixed
from tessera.session import ship_package
from tessera.sources.tables import read_table

#: Characters per n-gram; an n-gram packs into 64 bits, 16 for each character.
ORDER = 4
#: Labelled texts per language that the models are fitted on, the characters of each that count there,
#: and the size in bytes below which others are preferred.
SAMPLE_DOCS = 600
SAMPLE_CHARS, SHORT_BYTES = 20_000, 100
#: Bits per character by which a text may exceed the worst calibration text of its language.
SLACK_BITS = 2.0
#: The label of texts without letters.
UNDETERMINED = "und"
SPACE = 32


class SortedTable:
    """Values by 64-bit key, in arrays sorted by the key's hash.

    The top bits of a hash tell where its neighbourhood begins, so that a lookup
    compares a few adjacent entries.
    """

    SHIFT = np.uint64(48)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mixed(keys)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = values[order]
        self.begin = np.searchsorted(self.hashes[:-1], np.arange(1 << 16, dtype=np.uint64) << self.SHIFT)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key lies, and whether it does."""
        hashes = mixed(keys)
        at = self.begin[hashes >> self.SHIFT]
        left = np.flatnonzero(self.hashes[at] < hashes)
        while len(left):
            at[left] += 1
            left = left[self.hashes[at[left]] < hashes[left]]
        found = (self.hashes[at] == hashes) & (at < len(self.values))
        return np.where(found, at, 0), found


@cache
def _letters() -> np.ndarray:
    """Lower-case form of each letter; every other character counts as a space."""
    table = np.full(1 << 16, SPACE, np.uint64)
    for code in range(1 << 16):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The packed n-gram that ends at each character of the texts, and the texts' offsets in them.

    Runs of characters other than letters become one space.  What precedes a
    text counts as spaces.  Also returns the number of letters in each text.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    where = chars[offsets]
    if len(high := np.flatnonzero(codes >= 1 << 16)):
        # All letters beyond 16 bits count as one.
        kinds, which = np.unique(codes[high], return_inverse=True)
        codes = codes.copy()
        codes[high] = np.array([0x4E00 if chr(k).isalpha() else SPACE for k in kinds.tolist()], np.uint32)[which]
    codes = _letters()[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[where] = True
    blank = codes == SPACE
    keep = ~blank
    keep[1:] |= ~blank[:-1] & ~first[1:-1]
    place = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(keep, out=place[1:])
    where = place[where]
    codes = codes[keep]
    letters = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(codes != SPACE, out=letters[1:])
    since = np.arange(len(codes)) - np.repeat(where[:-1], np.diff(where))
    packed = codes.copy()
    for back in range(1, order):
        before = np.full(len(codes), SPACE, np.uint64)
        before[back:] = codes[:-back] if back < len(codes) else before[back:]
        before[since < back] = SPACE
        packed |= before << np.uint64(16 * back)
    return packed, where, np.diff(letters[where])


@dataclass
class CharacterModels:
    """One interpolated Kneser-Ney model per language, side by side in shared tables.

    ``seen[k]`` holds log2 probabilities of the last character of k-grams given
    the others, for all languages; ``weights[k]`` the log2 weight that a context
    leaves to the next lower order.
    """

    languages: list[str]
    order: int = ORDER
    alphabet: int = 1 << 12
    seen: dict[int, SortedTable] = field(default_factory=dict)
    weights: dict[int, SortedTable] = field(default_factory=dict)
    limits: np.ndarray | None = None

    def log2_prob(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Rows of log2 probabilities, a column per language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), -np.log2(self.alphabet), np.float32)
        at, found = self.seen[order].find(keys)
        out = self.seen[order].values[at]
        if not found.all():
            miss = np.flatnonzero(~found)
            out[miss] = self._backed_off(keys[miss], order)
        return out

    def _backed_off(self, keys: np.ndarray, order: int) -> np.ndarray:
        at, found = self.weights[order].find(keys >> np.uint64(16))
        weight = np.where(found[:, None], self.weights[order].values[at], np.float32(0))
        return weight + self.log2_prob(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)

    def fit(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Learn from the distinct n-grams of each language and how often they occur."""
        levels: dict[int, list] = {self.order: counts}
        for k in range(self.order - 1, 0, -1):
            mask = np.uint64((1 << 16 * k) - 1)
            levels[k] = [np.unique(keys & mask, return_counts=True) for keys, _ in levels[k + 1]]
        for k in range(1, self.order + 1):
            every = np.unique(np.concatenate([keys for keys, _ in levels[k]]))
            contexts, of = np.unique(every >> np.uint64(16), return_inverse=True)
            own = np.zeros((len(every), len(self.languages)))
            weight = np.zeros((len(contexts), len(self.languages)), np.float32)
            for j, (keys, times) in enumerate(levels[k]):
                at = np.searchsorted(every, keys)
                once, twice = np.sum(times == 1), np.sum(times == 2)
                discount = min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5
                total = np.bincount(of[at], times, len(contexts))
                kinds = np.bincount(of[at], minlength=len(contexts))
                own[at, j] = (times - discount) / total[of[at]]
                weight[:, j] = np.log2(np.where(total > 0, discount * kinds / np.maximum(total, 1), 1))
            self.weights[k] = SortedTable(contexts, weight)
            self.seen[k] = SortedTable(every[:0], own[:0].astype(np.float32))
            value = np.log2(own + np.exp2(self._backed_off(every, k).astype(np.float64)))
            self.seen[k] = SortedTable(every, value.astype(np.float32))

    def cross_entropy(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each model, and the texts' letters."""
        keys, where, letters = grams(data, offsets, self.order)
        bits = np.zeros((len(letters), len(self.languages)))
        full = np.flatnonzero(np.diff(where))
        if len(full):
            sums = np.add.reduceat(self.log2_prob(keys, self.order), where[full], axis=0, dtype=np.float64)
            bits[full] = -sums / np.diff(where)[full, None]
        return bits, letters


def learn_languages(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                    sample_docs: int = SAMPLE_DOCS) -> CharacterModels:
    """Fit a model per language on a bounded sample of labelled texts.

    The sample takes, for each language, the ``sample_docs`` texts whose keys have
    the smallest hashes, short ones only where there are too few others; of a very
    long text it takes ``SAMPLE_CHARS``.  Rows without letters or label are passed
    over.  A fifth of the sample is held back to find how many bits per character a
    text of each language takes at most; texts well beyond that are rejected.
    """
    spark = labelled.sparkSession
    rows = (labelled.filter(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
            .select(F.col(label).alias("label"), F.xxhash64(F.col(key), F.col(text)).alias("hash"),
                    (F.octet_length(text) < SHORT_BYTES).alias("short"), F.col(text).alias("body")))
    sizes = rows.groupBy("label", "short").agg(F.count(F.lit(1)).alias("n"))
    # So small a share of a large language has enough rows that few need to be ranked.
    share = F.least(F.lit(1.0), 4 * sample_docs / F.col("n"))
    few = (rows.join(F.broadcast(sizes), ["label", "short"])
           .filter(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30))
           .select("label", "short", "hash", F.substring("body", 1, SAMPLE_CHARS).alias("body")))
    rank = Window.partitionBy("label").orderBy("short", "hash")
    chosen = (few.select("label", "short", "hash").withColumn("rank", F.row_number().over(rank))
              .filter(F.col("rank") <= sample_docs).select(F.col("hash").alias("_hash"), "rank"))
    sample = (few.join(F.broadcast(chosen), F.col("hash") == F.col("_hash"))
              .select("label", "body", "rank").dropDuplicates(["label", "rank"]).orderBy("label", "rank").collect())
    languages = sorted({r.label for r in sample})
    models = CharacterModels(languages)
    if not languages:
        return models

    def packed(rows: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [r.encode() for r in rows]
        return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])

    counts, held_back = [], []
    for name in languages:
        rows = [r.body for r in sample if r.label == name]
        held_back.append(rows[::5])
        learn = [r for i, r in enumerate(rows) if i % 5] or rows
        counts.append(np.unique(grams(*packed(learn), models.order)[0], return_counts=True))
    models.fit(counts)
    models.limits = np.array([models.cross_entropy(*packed(rows))[0][:, j].max() + SLACK_BITS
                              for j, rows in enumerate(held_back)])
    return models


def identify_language(docs: DataFrame, models: CharacterModels, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """The language of each text: the model that codes it in the fewest bits per character.

    Returns per row ``key``, ``lang_pred``, ``score`` (0 to 1, how clearly that
    model wins), ``bits_per_char`` and ``accepted``.  Texts that are null or have no letter get
    the language ``und``, the score 0 and are not accepted.  Texts that take
    far more bits than any calibration text of their language keep their
    nearest language but are not accepted either.  Ties go to the language that
    sorts first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)
    size = max(BLOCK_BYTES * 4 // max(4, len(models.languages)), 1 << 16)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], object)
        for rows, data, offsets in blocks(batches, "_text", size):
            if not own.languages:
                best, score = np.zeros(rows.num_rows, int), np.zeros(rows.num_rows)
                bits, known = score, score > 0
            else:
                every, letters = own.cross_entropy(data, offsets)
                known = letters > 0
                best = np.where(known, every.argmin(axis=1), len(own.languages))
                bits = every.min(axis=1)
                odds = np.exp2((bits[:, None] - every) * np.minimum(letters, 20)[:, None])
                score = np.where(known, 1 / odds.sum(axis=1), 0)
                # A short text strays further from its language's mean.
                known &= bits <= np.append(own.limits, 0)[best] + 40 / np.maximum(letters, 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                 pa.array(bits, pa.float64()), pa.array(known)],
                [key, "lang_pred", "score", "bits_per_char", "accepted"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, F.col(text).alias("_text"))
            .mapInArrow(scan, f"`{key}` {kind}, lang_pred string, score double, bits_per_char double, "
                              "accepted boolean"))


def keep_identified(docs: DataFrame, models: CharacterModels, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose language is recognised; all rows if no language was learned.

    Repeated and missing keys do no harm.  ``docs`` is read twice, see ``rows.with_row_ids``.
    """
    if not models.languages:
        return docs
    rows = with_row_ids(docs, key)
    return without_rows(rows, identify_language(rows, models, text, ROW).filter("not accepted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = learn_languages(docs.filter(~held_out))
    return (identify_language(docs, models)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_char", "accepted"))
