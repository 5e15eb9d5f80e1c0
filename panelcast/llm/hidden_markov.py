"""Score texts with a hidden Markov language model trained on the whole corpus.

The model writes a text word by word: a latent state picks each word and the next
state.  Every word of the corpus has a probability of its own in each state.  Texts
are dealt to parts of bounded size, which number their own words.  Words that several parts have
are dealt to bins of bounded size, where what the parts found out about them is added up
and given back, so no process ever holds the whole vocabulary.  Baum-Welch passes add up
expected counts that way; words that only one part has stay in it.  The scaled forward
recursion gives a text's exact probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from panelcast.llm.columns import excerpt
from panelcast.session import free_shuffles, remove_folder, scratch_path

#: Tokens after which a part of the corpus is closed.
PART = 1 << 22
#: Words of all parts that one bin holds, on average.
BIN = 1 << 18
#: Words of a training sequence; longer texts teach in pieces.
PIECE = 64
SMOOTHING = 0.1
#: Share of a word's overall chance that it keeps in every state.
KEPT = 0.02
#: A word's occurrences are shared out among the states in steps of this fraction.
STEPS = 32767
#: Characters taken of a text for the first guess.
GLIMPSE = 5000


@dataclass
class Chain:
    """``start`` and ``step`` are chances of states, ``emit`` those of word numbers in each state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def random(cls, counts: np.ndarray, states: int, seed: int = 1) -> Chain:
        """Word counts, disturbed at random in each state."""
        rng = np.random.default_rng(seed)
        emit = (counts[:, None] + SMOOTHING) * rng.uniform(0.5, 1.5, (len(counts), states))
        step = np.eye(states) * 0.8 + 0.2 / states
        return cls(np.full(states, 1 / states), step, emit / emit.sum(0))

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability of each text, by the forward recursion over all of them side by side."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        total = np.zeros(len(texts))
        if not len(texts) or not sizes[0]:
            return total
        ids = np.concatenate([texts[i] for i in order]).astype(np.int64)
        begin = np.r_[0, sizes.cumsum()[:-1]]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        state = None
        for at in range(sizes[0]):
            now = active[at]
            state = self.emit[ids[begin[:now] + at]] * (self.start if state is None else state[:now] @ self.step)
            scale = state.sum(1)
            state /= scale[:, None]
            total[:now] += np.log10(scale)
        result = np.empty(len(texts))
        result[order] = total
        return result

    def expected(self, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, of steps and of words by state; a piece per row, padded."""
        rows, length = pieces.shape
        own = self.emit[pieces]
        inside = np.arange(length) < sizes[:, None]
        own[~inside] = 1
        ahead = np.empty_like(own)
        for at in range(length):
            now = own[:, at] * (ahead[:, at - 1] @ self.step if at else self.start)
            ahead[:, at] = now / now.sum(1, keepdims=True)
        behind, steps = np.ones((rows, len(self.start))), np.zeros_like(self.step)
        chance = np.empty_like(own)
        for at in range(length - 1, -1, -1):
            both = ahead[:, at] * behind
            chance[:, at] = both / both.sum(1, keepdims=True)
            if at:
                after = own[:, at] * behind
                before = ahead[:, at - 1]
                scale = (before @ self.step * after).sum(1)
                real = inside[:, at]
                steps += (before[real] / scale[real, None]).T @ after[real] * self.step
                behind = np.where(real[:, None], after @ self.step.T, behind)
                behind /= behind.sum(1, keepdims=True)
        words = np.stack([np.bincount(pieces[inside], chance[..., k][inside], len(self.emit))
                          for k in range(len(self.start))], 1)
        return chance[:, 0].sum(0), steps, words

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, words: np.ndarray) -> Chain:
        start, step = start + SMOOTHING, step + SMOOTHING
        # Every word keeps a little of its overall share in each state.
        words = words + SMOOTHING * (words.sum(1, keepdims=True) + SMOOTHING) / (words.sum() / len(words) + SMOOTHING)
        return cls(start / start.sum(), step / step.sum(1, keepdims=True), words / words.sum(0))


def _pieces(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of padded pieces of the texts, with their sizes."""
    cut = (text[at:at + PIECE] for text in texts for at in range(0, len(text), PIECE))
    while block := list(islice(cut, 4096)):
        sizes = np.array([len(p) for p in block])
        padded = np.zeros((len(block), PIECE), np.int64)
        padded[np.arange(PIECE) < sizes[:, None]] = np.concatenate(block)
        yield padded, sizes


def _packed(values: np.ndarray) -> bytes:
    """Numbers or records by rank of their bytes: the upper ones are mostly zero and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: np.dtype | str = "<u4") -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(b, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for b in column.to_pylist()]


def _words(text: str | None) -> list[str]:
    return [w.decode("utf-8", "replace") for w in (text or "").encode("utf-8", "replace").lower().split()]


def _ids(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Numbers of a text's words and of its end, the empty word; new words are added to the known ones."""
    words = [*_words(text), ""]
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words))


def _numbered(documents: DataFrame) -> DataFrame:
    """(part, key, learn, ids) of each text; one more row for each part lists its ``words`` with their learned counts."""
    kind = documents.schema["key"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known, learned, size = TaskContext.get().partitionId() << 32, {"": 0}, [np.empty(0, np.uint32)], 0
        key = pa.null()

        def rows(keys: pa.Array, learn: pa.Array, ids: list, words: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part] * len(keys), pa.int64()), keys, learn, pa.array(ids, pa.binary()), words],
                                              ["part", "key", "learn", "ids", "words"])

        def close() -> pa.RecordBatch:
            counts = np.bincount(np.concatenate(learned), minlength=len(known))
            pairs = pa.StructArray.from_arrays([pa.array(list(known), pa.string()), pa.array(counts, pa.int64())], ["word", "n"])
            return rows(pa.nulls(1, key), pa.nulls(1, pa.bool_()), [None], pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), pairs))

        pair = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))
        for whole in batches:
            key = whole.column(0).type
            for at in range(0, len(whole), 100):
                batch = whole.slice(at, 100)
                ids = [_ids(text, known) for text in batch.column(2).to_pylist()]
                learned += [i for i, learn in zip(ids, batch.column(1).to_pylist(), strict=True) if learn]
                size += sum(map(len, ids))
                yield rows(batch.column(0), batch.column(1), [_packed(i) for i in ids], pa.nulls(len(batch), pair))
                if size >= PART:
                    yield close()
                    part, known, learned, size = part + 1, {"": 0}, [np.empty(0, np.uint32)], 0
        if size:
            yield close()

    return documents.mapInArrow(number, f"part bigint, key {kind}, learn boolean, ids binary, words array<struct<word:string,n:bigint>>")


def _record(states: int) -> np.dtype:
    """What a part knows of a word: its number there, its number in its bin, how often all texts
    and this part's texts taught it, and how its occurrences are shared out among the states."""
    return np.dtype([("number", "<u4"), ("code", "<u4"), ("n", "<i8"), ("here", "<u4"), ("shares", "<i2", (states,))])


#: Records of a part's words, a row for each bin; ``bin`` is null for words that no other part has.
WORDS = "part bigint, bin int, words binary"


def _rows(part: list, bins: list, words: list, **more: pa.Array) -> pa.Table:
    return pa.table({"part": pa.array(part, pa.int64()), "bin": pa.array(bins, pa.int32()), "words": pa.array(words, pa.binary()), **more})


def _dealt(words: DataFrame, bins: int) -> DataFrame:
    """The ``words`` of each part as one row for each bin that has any of them."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, pairs in zip(batch.column("part").to_pylist(), batch.column("words"), strict=True):
                word, n = pairs.values.flatten()
                place = pd.util.hash_array(word.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(bins)
                order = np.argsort(place, kind="stable")
                found, begin = np.unique(place[order], return_index=True)
                ends = pa.array(np.append(begin, len(order)), pa.int32())
                yield pa.record_batch({
                    "part": pa.array([part] * len(found), pa.int64()), "bin": pa.array(found.astype(np.int32)),
                    **{name: pa.ListArray.from_arrays(ends, values) for name, values in (
                        ("number", pa.array(order, pa.int32())), ("word", word.take(pa.array(order))), ("n", n.take(pa.array(order))))}})

    return words.mapInArrow(deal, "part bigint, bin int, number array<int>, word array<string>, n array<bigint>")


def _met(dealt: DataFrame, known: list[str], guess: np.ndarray, overall: np.ndarray) -> DataFrame:
    """Records of all words with their counts over all parts and the first guess of their shares.

    ``tokens`` and ``kinds`` of all rows add up to the tokens learned and their distinct words.
    """
    states = len(overall)
    held = dealt.sparkSession.sparkContext.broadcast((known, np.floor(STEPS * np.vstack([guess, overall]) + 0.5)))

    def meet(rows: pa.Table) -> pa.Table:
        known, shares = held.value
        number, word, n = (rows.column(name).combine_chunks().flatten() for name in ("number", "word", "n"))
        coded = word.dictionary_encode()
        code = coded.indices.to_numpy()
        total, parts = np.bincount(code, n.to_numpy()).astype(np.int64), np.bincount(code)
        # Words that the guess does not know have the last line of shares.
        guessed = pc.index_in(coded.dictionary, pa.array(known, word.type)).fill_null(len(known)).to_numpy()
        records = np.zeros(len(code), _record(states))
        records["number"], records["code"], records["n"], records["shares"] = number.to_numpy(), code, total[code], shares[guessed[code]]
        part, places, packed = [], [], []
        ends = np.cumsum(rows.column("word").combine_chunks().value_lengths().to_numpy())
        for owner, place, own in zip(rows.column("part").to_pylist(), rows.column("bin").to_pylist(), np.split(records, ends[:-1]), strict=True):
            shared = parts[own["code"]] > 1
            for where, some in ((place, own[shared]), (None, own[~shared])):
                if len(some):
                    part.append(owner)
                    places.append(where)
                    packed.append(_packed(some))
        first = np.arange(len(part)) == 0
        return _rows(part, places, packed, tokens=pa.array(first * total.sum()), kinds=pa.array(first * (total > 0).sum()))

    return dealt.groupBy("bin").applyInArrow(meet, f"{WORDS}, tokens bigint, kinds bigint")


def _added(words: DataFrame, states: int) -> DataFrame:
    """Records whose shares are those of all parts together."""
    def add(rows: pa.Table) -> pa.Table:
        each = _unpacked(rows.column("words"), _record(states))
        records = np.concatenate(each)
        code, n = records["code"], np.maximum(records["n"], 1)
        for k in range(states):
            total = np.bincount(code, records["here"] * records["shares"][:, k].astype(float))
            records["shares"][:, k] = np.floor(total[code] / n + 0.5)
        packed = [_packed(own) for own in np.split(records, np.cumsum([len(own) for own in each])[:-1])]
        return _rows(rows.column("part").to_pylist(), rows.column("bin").to_pylist(), packed)

    return words.groupBy("bin").applyInArrow(add, WORDS)


def _by_number(each: list[np.ndarray]) -> np.ndarray:
    """All records of a part in the order of its numbers."""
    records = np.concatenate(each)
    ordered = np.empty_like(records)
    ordered[records["number"]] = records
    return ordered


@dataclass
class Totals:
    """Chances of states, expected tokens of each state, and number of tokens and of kinds of words learned."""

    start: np.ndarray
    step: np.ndarray
    states: np.ndarray
    tokens: int
    kinds: int

    def base(self, n: np.ndarray) -> np.ndarray:
        """Chance of words learned n times; all unseen words count as one more kind."""
        return (n + SMOOTHING) / (self.tokens + SMOOTHING * (self.kinds + 1))

    def chain(self, words: np.ndarray) -> tuple[Chain, np.ndarray]:
        """The model of a part's words, and how often each was learned."""
        n = words["n"].astype(float)
        expected = n[:, None] * words["shares"] / STEPS
        # As if every state had written all tokens: its chances add up to one, and an unseen word has its base chance.
        alike = expected * (self.tokens / np.maximum(self.states, 1e-9))
        return Chain(self.start, self.step, self.base((1 - KEPT) * alike + KEPT * n[:, None])), n


def _first_guess(texts: list[str], states: int) -> tuple[Chain, dict[str, int], np.ndarray]:
    """A model of a few texts, the numbers of their words and each word's expected count by state."""
    known = {"": 0}
    ids = [_ids(text, known) for text in texts]
    counts = np.bincount(np.concatenate([*ids, np.empty(0, np.uint32)]).astype(int), minlength=len(known)).astype(float)
    chain, words = Chain.random(counts, states), np.ones((len(known), states))
    for _ in range(25 if ids else 0):
        start, step, words = (sum(p) for p in zip(*(chain.expected(*block) for block in _pieces(ids)), strict=True))
        chain = Chain.from_counts(start, step, words)
    return chain, known, words


def _improved(texts: DataFrame, words: DataFrame, totals: Totals, path: str) -> tuple[DataFrame, Totals]:
    """One Baum-Welch pass: expected counts of every part, added up by word and given back to the parts."""
    states = len(totals.states)

    def expect(own: pa.Table, known: pa.Table) -> pa.Table:
        each = _unpacked(known["words"], _record(states))
        chain, _ = totals.chain(_by_number(each))
        start, step, found = np.zeros(states), np.zeros((states, states)), np.zeros_like(chain.emit)
        for pieces, sizes in _pieces(_unpacked(own["ids"])):
            a, b, c = chain.expected(pieces, sizes)
            start, step, found = start + a, step + b, found + c
        here = found.sum(1)
        shares = np.rint(found / np.maximum(here, 1e-9)[:, None] * STEPS)
        for records in each:
            records["here"], records["shares"] = np.rint(here[records["number"]]), shares[records["number"]]
        # One more row for the counts of states: all tokens, the first ones, then steps from each.
        sums = np.concatenate([found.sum(0), start, step.ravel()])
        part, bins = known["part"].to_pylist(), known["bin"].to_pylist()
        return _rows([*part, part[0]], [*bins, None], [*map(_packed, each), None],
                     sums=pa.array([*[None] * len(each), sums], pa.list_(pa.float64())))

    kind = f"{WORDS}, sums array<double>"
    (texts.where("learn").select("part", "ids").groupBy("part").cogroup(words.groupBy("part"))
     .applyInArrow(expect, kind).write.parquet(path))
    saved = words.sparkSession.read.schema(kind).parquet(path)
    rows = saved.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    full = np.array([r[1] for r in rows]).reshape(-1, states)
    start, step = full[1] + SMOOTHING, full[2:] + SMOOTHING
    saved = saved.where("words is not null").drop("sums")
    return (saved.where("bin is null").unionByName(_added(saved.where("bin is not null"), states)),
            Totals(start / start.sum(), step / step.sum(1, keepdims=True), full[0], totals.tokens, totals.kinds))


def score(documents: DataFrame, learn: str, key: str = "doc_id", text: str = "text", states: int = 4,
          passes: int = 3) -> DataFrame:
    """Key, token counts and log10 probabilities of every text under models of the texts marked ``learn``.

    A text's tokens are its words, A-Z in lower case, and its end.  ``base_score`` is
    that of smoothed single-word chances, ``score`` that of the hidden Markov model.
    ``n_known`` counts tokens that the learned texts have, ``train_tokens`` all
    tokens of those.  A null text is an empty one.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "language-model")
    plain = documents.select(F.col(key).alias("key"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"), F.col(text).alias("text"))
    _numbered(plain).write.parquet(f"{folder}/texts")
    saved = spark.read.parquet(f"{folder}/texts")
    texts = saved.where("ids is not null").select("part", "key", "learn", "ids")

    # A bounded sample finds the states' first shape; the passes over all texts then give the counts.
    share = 2000 / max(1, texts.where("learn").count())
    sample = plain.where("learn").where(F.rand(5) < share).select(excerpt("text", GLIMPSE, 6)).limit(4000).collect()
    chain, known, guess = _first_guess([r[0] for r in sample], states)
    overall = guess.sum(0) / guess.sum()
    guess = (guess + overall) / (guess.sum(1, keepdims=True) + 1)

    listed = saved.where("words is not null").select("part", "words")
    bins = 1 + (listed.agg(F.sum(F.size("words"))).first()[0] or 0) // BIN
    with free_shuffles(spark):
        _met(_dealt(listed, bins), list(known), guess, overall).write.parquet(f"{folder}/words")
        words = spark.read.parquet(f"{folder}/words")
        tokens, kinds = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kinds")]).first()
        words, totals = words.drop("tokens", "kinds"), Totals(chain.start, chain.step, overall * tokens, tokens, kinds)
        last = f"{folder}/words"
        for number in range(passes if tokens else 0):
            words, totals = _improved(texts, words, totals, f"{folder}/expected-{number}")
            remove_folder(spark, last)
            last = f"{folder}/expected-{number}"

    def value(own: pa.Table, known: pa.Table) -> pa.Table:
        model, n = totals.chain(_by_number(_unpacked(known["words"], _record(states))))
        base, ids = np.log10(totals.base(n)), _unpacked(own["ids"])
        return pa.table({"key": own["key"], "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                         "n_known": pa.array([int((n[i] > 0).sum()) for i in ids], pa.int64()),
                         "base_score": pa.array([float(base[i].sum()) for i in ids], pa.float64()),
                         "score": pa.array(model.log10(ids), pa.float64())})

    kind = plain.schema["key"].dataType.simpleString()
    return (texts.select("part", "key", "ids").groupBy("part").cogroup(words.groupBy("part"))
            .applyInArrow(value, f"key {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
