"""Toxicity scores of texts, also where insults are disguised.

Writers hide insults behind digits and signs (``1d10t``), blanks (``i d i o t``) and
repeated letters (``idiooot``).  Each such token becomes a lattice of the letters it may
stand for; Viterbi decoding finds the path that a model of letters, learned from the
corpus, and the usual ways of disguise make most likely.  Words of the restored text
are then scored by how surely they mark toxic texts among the labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from panelcast.llm.columns import text_function

#: Letters that digits and signs stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
#: Costs, as negative logarithms of chances: a disguised letter, a digit or sign that parts words,
#: punctuation that parts words or stands inside one, a letter repeated three times and more, or twice.
LETTER, APART, PARTS, INSIDE, STRETCHED, DOUBLED = 0.7, 3.0, 1.0, 2.0, 1.0, 5.0
EDGES = ".,;:!?\"'()[]{}<>|*+-_/\\…«»“”„’#%&="
ORDER = 4

_SPACED = re.compile(r"(?<!\S)[\w@$](?: [\w@$]){2,}(?!\S)")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")


class Model(NamedTuple):
    """``grams``: occurrences of runs of up to four letters; ``words``: how surely a word marks a toxic text."""
    grams: dict[str, int]
    words: dict[str, float]


def decoder(grams: dict[str, int]) -> Callable[[str], str]:
    """A function that restores one disguised token; word breaks come out as blanks."""
    costs: dict[str, float] = {}

    def chance(run: str) -> float:
        """Of the last letter after the others, smoothed with that after fewer of them."""
        if not run:
            return 1e-3
        shorter = chance(run[1:])
        return (grams.get(run, 0) + 4 * shorter) / (grams.get(run[:-1] + "\0", 0) + 4)

    def cost(run: str) -> float:
        if run not in costs:
            costs[run] = -math.log(chance(run))
        return costs[run]

    def decode(token: str) -> str:
        # Per last letters: cost of the cheapest path there, and its letters as a linked list.
        paths = {" ": (0.0, None)}
        for run in re.finditer(r"([^\W\d_])\1*|.", token, re.DOTALL):
            char, times = run[0][0], len(run[0])
            if run[1]:
                options = ([(char, 0.0)] if times == 1 else
                           [(char, DOUBLED if times == 2 else STRETCHED), (char * 2, 0.0 if times == 2 else STRETCHED)])
            elif char in DISGUISES:
                options = [(letter, LETTER) for letter in DISGUISES[char]] + [(" ", APART)]
            else:
                options = [(" ", APART if char.isdigit() else PARTS), ("", INSIDE)]
            after: dict[str, tuple] = {}
            for state, (spent, letters) in paths.items():
                for out, price in options:
                    total, end, trail = spent + price, state, letters
                    if out == " " and state == " ":
                        total = spent
                    else:
                        for letter in out:
                            total += cost(end + letter)
                            end = " " if letter == " " else (end + letter)[1 - ORDER:]
                            trail = (trail, letter)
                    if end not in after or total < after[end][0]:
                        after[end] = (total, trail)
            paths = after
        end = min(paths, key=lambda state: paths[state][0] + (cost(state + " ") if state != " " else 0.0))
        letters = paths[end][1]
        found = []
        while letters:
            letters, letter = letters
            found.append(letter)
        return "".join(reversed(found))

    return decode


def reader(grams: dict[str, int], remembered: int = 200_000) -> Callable[[str], list[str]]:
    """A function that gives the words of a text in order, disguised ones restored.

    Plain words pass as they are.  Up to ``remembered`` tokens are kept with their words.
    """
    decode, known = decoder(grams), {}

    def words(token: str) -> tuple[str, ...]:
        core = token.strip(EDGES)
        if core.isalpha() and not _STRETCHED.search(core):
            return (core,)
        # Signs at the edge that also disguise letters stay, unless they repeat.
        core = re.sub(r"^([^\w])\1+|([^\w])\2+$", "", token).strip(EDGES.replace("|", "").replace("*", "").replace("!", ""))
        core = core.rstrip("!*|")
        if not any(map(str.isalpha, core)):
            return ()
        return tuple(decode(core).split())

    def read(text: str) -> list[str]:
        found = []
        for token in _SPACED.sub(lambda m: m[0].replace(" ", "-"), text.lower()).split():
            if token not in known:
                if len(known) >= remembered:
                    known.clear()
                known[token] = words(token)
            found += known[token]
        return found

    return read


def count_letters(texts: DataFrame, most: int = 300_000) -> dict[str, int]:
    """Occurrences of runs of up to four letters in the words of ``text``, from the ``most`` frequent longest runs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, plain = Counter(), re.compile(r"[^\W\d_]+")
        for batch in batches:
            for text in batch.column(0):
                words.update(plain.findall((text.as_py() or "").lower()))
        runs = Counter()
        for word, n in words.items():
            padded = f" {word} "
            for i in range(1, len(padded)):
                runs[padded[max(0, i + 1 - ORDER):i + 1]] += n
        yield pa.record_batch({"run": pa.array(list(runs), pa.string()), "n": pa.array(list(runs.values()), pa.int64())})

    grams = Counter()
    rows = (texts.select("text").mapInArrow(count, "run string, n long").groupBy("run").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "run").limit(most).collect())
    for run, n in rows:
        for i in range(len(run)):
            grams[run[i:]] += n
            grams[run[i:-1] + "\0"] += n
    return dict(grams)


def surest_words(texts: DataFrame, grams: dict[str, int], most: int = 100_000) -> dict[str, float]:
    """The ``most`` telling words of ``text``, each with the share of toxic texts among those that hold it.

    The share is the lower end of its 95 % range, so rare words count for little.  A word
    counts once for each pair of words it follows: copied passages prove nothing new.
    """
    held = texts.sparkSession.sparkContext.broadcast(grams)
    kind = ArrayType(StructType().add("word", StringType()).add("after", LongType()))

    def start():
        read = reader(held.value)

        def places(text: str) -> list[tuple[str, int]]:
            words = ["", "", *read(text)]
            first = {word: i for i, word in reversed(list(enumerate(words[2:], 2)))}
            return [{"word": word, "after": crc32(f"{words[i - 2]} {words[i - 1]}".encode())} for word, i in first.items()]
        return places

    found = (texts.select("toxic", F.explode(text_function(kind, start)(F.col("text"))).alias("place"))
             .select("toxic", "place.word", "place.after").distinct()
             .groupBy("word").agg(F.avg("toxic").alias("share"), F.count("*").alias("n")))
    z = 1.96
    lower = (F.expr(f"share + {z * z / 2} / n") - z * F.sqrt(F.expr(f"share * (1 - share) / n + {z * z / 4} / n / n"))) / (
        F.expr(f"1 + {z * z} / n"))
    return {word: sure for word, sure in found.select("word", lower.alias("sure")).where("sure > 0.1")
            .orderBy(F.desc("sure"), "word").limit(most).collect()}


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from the texts of all labelled keys.

    Of a key with several labels the highest counts; null keys and other labels are left
    out.  Without labels every text scores 0.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("toxic"))
    # A key and its label take a few bytes; texts would fill the disks if they were shuffled to meet them.
    texts = documents.select(key, F.col(text).alias("text")).join(F.broadcast(known), key).select("text", "toxic")
    grams = count_letters(texts)
    return Model(grams, surest_words(texts, grams))


def rate(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that the text is toxic; a null text is scored as an empty one, 0.

    It is the chance that one word or more marks the text as toxic, from words that do so
    in most cases; failing these, that of the surest word.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        known, read = held.value.words, reader(held.value.grams)

        def score(value: str) -> float:
            sure = [known[word] for word in known.keys() & set(read(value))]
            strong = [chance for chance in sure if chance >= 0.5]
            return 1 - math.prod(1 - chance for chance in strong) if strong else max(sure, default=0.0)
        return score

    return documents.withColumn("score", text_function(DoubleType(), start)(F.col(text)))
