"""Score texts with a language model learned from part of the same corpus.

Words are counted first. Then each text is written once as subword ids, from which
the neighbours of subwords are counted, the model is trained and the texts are
scored. Tasks fit the attention weights to the training rows they read, and the
weights are averaged; only counts and weights reach the driver. Words too frequent
to be shuffled have their counts sent to every task, at most one for each
``COMMON`` words of text. The counts of the others are joined.
"""

from __future__ import annotations

import base64
import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polder.llm import attention_lm
from polder.session import ship_package, work_dir, write_once

COMMON = 400_000
TASK_WORDS = 1_000_000  # least training words for a task, where there are so many
HELD_BYTES = 1 << 24  # text that a task splits at a time
FIXED_POINT = 1 << 20
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"


class SubwordEnds:
    """First and last subword id of words; the id ``end`` marks the ends of a text.

    ``ranks`` is the content of a tiktoken rank file with fewer than 65,536 ids.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.end = len(table)
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.opens = np.zeros(self.end, bool)
        self.opens[[i for token, i in table.items() if token.startswith(b" ")]] = True

    def __call__(self, words: pa.Array) -> np.ndarray:
        """A row for each word, none of which is empty or holds white space.

        All words are encoded in one line. A word begins where a subword begins with a space.
        """
        if not len(words):
            return np.zeros((0, 2), np.uint16)
        line = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[0].as_py()
        ids = np.array(self.encoding.encode_ordinary(" " + line.decode("utf-8", "replace")), np.uint16)
        first = np.flatnonzero(self.opens[ids])
        return np.stack([ids[first], ids[np.append(first[1:], len(ids)) - 1]], 1)


@functools.lru_cache(maxsize=1)
def _subwords(sent: Broadcast) -> SubwordEnds:
    return SubwordEnds(sent.value)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each text holds between white space, and all words in turn, with A to Z in lower case."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
    words = parts.values
    real = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return np.diff(before[parts.offsets.to_numpy()]), words.filter(real).view(pa.binary()).dictionary_encode()


def _held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``HELD_BYTES`` of text."""
    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // HELD_BYTES)) + 1
        for start, end in itertools.pairwise([0, *cuts.tolist(), b.num_rows]):
            yield b.slice(start, end - start)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all rows of (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _held(batches):
            words = split_words(b["text"])[1]
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n, pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Rows of subword ids as one binary value for each text."""
    offsets = np.concatenate([[0], np.cumsum(lengths * 4)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of all texts in one array, and where each text begins and ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 4
    data = column.buffers()[2]
    ids = np.frombuffer(data, np.uint16, offsets[-1] * 2).reshape(-1, 2) if len(column) else np.zeros((0, 2), np.uint16)
    return ids[offsets[0] :], offsets - offsets[0]


def encoded_texts(rows: DataFrame, sent: Broadcast, common: pa.Table) -> DataFrame:
    """Texts as subword ids between end marks, of (doc_id, text, training).

    ``own`` sums the log10 counts of the words in ``common`` (word, n); ``rare``
    holds the other words.
    """
    known = rows.sparkSession.sparkContext.broadcast((common["word"].combine_chunks(), np.log10(common["n"].to_numpy() + 0.1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, (names, logs) = _subwords(sent), known.value
        logs = np.append(logs, 0.0)
        row = TaskContext.get().partitionId() << 33
        for b in _held(batches):
            n, words = split_words(b["text"])
            index, owner = words.indices.to_numpy(), np.repeat(np.arange(len(n)), n)
            found = pc.fill_null(pc.index_in(words.dictionary, names), -1).to_numpy()
            ids = np.full((len(index) + 2 * len(n), 2), subwords.end, np.uint16)
            ids[np.arange(len(index)) + 2 * owner + 1] = subwords(words.dictionary).take(index, 0)
            rare = found[index] < 0
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(n)))]).astype(np.int32)
            columns = {
                "row": pa.array(np.arange(row, row + len(n))),
                "doc_id": b["doc_id"],
                "training": b["training"],
                "n_tokens": pa.array(n + 1, pa.int64()),
                "own": pa.array(np.bincount(owner, logs[found[index]], len(n)).astype(float)),
                "rare": pa.ListArray.from_arrays(ends, words.dictionary.take(pa.array(index[rare]))),
                "ids": _as_binary(ids, n + 2),
            }
            row += len(n)
            yield pa.RecordBatch.from_pydict(columns)

    kind = dict(rows.dtypes)["doc_id"]
    schema = f"row long, doc_id {kind}, training boolean, n_tokens long, own double, rare array<binary>, ids binary"
    return rows.mapInArrow(encode, schema)


def training_rounds(words: int) -> list[float]:
    """Up to which part of the training rows each round reads, each four times as far as the one before."""
    ends = [1.0]
    while len(ends) < 4 and ends[0] * words > 4 * TASK_WORDS:
        ends.insert(0, ends[0] / 4)
    return ends


def neighbour_counts(learned: DataFrame, mass: np.ndarray) -> np.ndarray:
    """Counts of the common neighbours of each subword in all rows of (ids)."""
    place = attention_lm.neighbour_places(mass)
    cells = len(mass) * 2 * attention_lm.NEIGHBOURS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int32)
        for b in batches:
            attention_lm.add_neighbours(counts, _texts(b["ids"])[0][:, 0], place)
        seen = np.flatnonzero(counts)
        for at in range(0, len(seen), 50_000):
            part = seen[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(counts[part], pa.int64())], ["cell", "n"])

    found = learned.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    counts = np.zeros(cells, np.float32)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def fit_model(learned: DataFrame, mass: np.ndarray, words: int) -> attention_lm.AttentionModel:
    """Fit the attention model to all rows of (doc_id, n_tokens, ids), which hold so many words.

    Each row is read in one round. In a round every task starts from the same
    weights and trains on its own rows; then each weight becomes the mean over
    the tasks, by the number of steps that changed it.
    """
    spark = learned.sparkSession
    model = attention_lm.new_model(neighbour_counts(learned.select("ids"), mass), mass)
    times, start = attention_lm.passes(words), 0.0
    part = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(FIXED_POINT)) / FIXED_POINT
    names = [f"w{i}" for i in range(attention_lm.WIDTH)]
    for turn, end in enumerate(training_rounds(words)):
        shared = spark.sparkContext.broadcast(model)

        def fit(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared, rate: float = 0.01 / 2**turn) -> Iterator[pa.RecordBatch]:
            texts = (_texts(b["ids"])[0] for b in batches)
            table, changed = attention_lm.fit(shared.value, texts, times, rate=rate, seed=TaskContext.get().partitionId())
            rows = np.flatnonzero(changed)
            # whole numbers have the same sum in any order
            sums = np.rint(table[rows].astype(np.float64) * changed[rows, None] * FIXED_POINT).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(changed[rows]), *map(pa.array, sums.T.copy())], ["row", "n", *names])

        tasks = max(1, round((end - start) * words / TASK_WORDS))
        read = learned.filter((part >= start) & (part < end)).select("ids").coalesce(tasks)
        sums = read.mapInArrow(fit, f"row long, n long, {', '.join(f'{n} long' for n in names)}").groupBy("row")
        means = sums.agg(*[(F.sum(n) / F.sum("n") / FIXED_POINT).alias(n) for n in names]).toArrow()
        table = attention_lm.as_table(model.weights)
        table[means["row"].to_numpy()] = np.stack([means[n].to_numpy() for n in names], 1)
        model = attention_lm.AttentionModel(model.classes, model.mass, attention_lm.from_table(table))
        shared.destroy()
        start = end
    return model


def with_log_probability(
    docs: DataFrame, training: Column, ranks: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probability of each whole text: (doc_id, training, n_tokens, n_known, train_tokens, base_score, score).

    The tokens of a text are its words and one end mark. ``training`` tells which
    rows the model learns from (null: not). ``base_score`` takes each token by
    its own smoothed count; ``score`` is that of the attention model, which
    treats unseen words by the same smoothing. ``n_known`` counts tokens that
    the training text holds.

    ``ranks`` is the path of a tiktoken rank file. The model
    learns from all words of all training rows.
    A missing text has only the end mark. Ids may be missing or repeated: every
    row is scored by itself. Extra columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "lm")
    content = bytes(spark.read.format("binaryFile").load(ranks).first().content)
    sent = spark.sparkContext.broadcast(content)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    learned = rows.filter("training")
    counts = write_once(word_counts(learned.select("text")), f"{folder}/counts")
    ends = learned.select("doc_id").count()
    facts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    total, distinct = facts.n + ends, facts.distinct + (ends > 0)

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(sent)
        mass = np.zeros(subwords.end + 1)
        for b in batches:
            mass += np.bincount(subwords(b["word"])[:, 0], b["n"].to_numpy() + 0.1, len(mass))
        seen = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(mass[seen])], ["id", "mass"])

    end = SubwordEnds(content).end
    mass = np.zeros(end + 1)
    mass[end] = ends + 0.1
    for r in counts.mapInArrow(masses, "id long, mass double").groupBy("id").agg(F.sum("mass").alias("mass")).collect():
        mass[r.id] += r.mass
    common = counts.filter(F.col("n") >= max(1, total / COMMON)).toArrow()
    # the row numbers are fixed by writing them
    parts = write_once(encoded_texts(rows, sent, common), f"{folder}/parts")
    model = spark.sparkContext.broadcast(fit_model(parts.filter("training"), mass, total))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                b = batch.slice(at, 256)
                ids, cuts = _texts(b["ids"])
                odds = pa.array(attention_lm.score(model.value, np.split(ids, cuts[1:-1])))
                yield b.drop_columns(["ids"]).append_column("odds", odds)

    kept = parts.select("row", "doc_id", "training", "n_tokens", "own", "ids")
    scored = kept.mapInArrow(measure, f"row long, doc_id {dict(rows.dtypes)['doc_id']}, training boolean, n_tokens long, own double, odds double")
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_own"), F.count_if(F.col("n").isNull()).alias("unknown")
    )
    own = F.col("own") + F.coalesce("rare_own", F.lit(0.0)) + math.log10(ends + 0.1)
    unknown = F.coalesce("unknown", F.lit(0)) + (0 if ends else 1)
    return scored.join(rare, "row", "left").select(
        F.col("doc_id").alias(doc_id),
        "training",
        "n_tokens",
        (F.col("n_tokens") - unknown).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (own - F.col("n_tokens") * math.log10(total + 0.1 * (distinct + 1))).alias("base_score"),
        (own + F.col("odds")).alias("score"),
    )
