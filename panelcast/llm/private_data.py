"""Find personal data by exact patterns and a conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers of regular form.  A
linear-chain conditional random field over the shapes of words, trained on a small
labelled table, finds further ones that stand in a context or form the patterns
miss; Viterbi decoding labels the words around every digit or @ in numpy batches.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from panelcast.llm.columns import text_function

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Looking back for a digit only spares attempts that start inside a number.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANY = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words on each side of a word with a digit or @ that are labelled with it.
CONTEXT = 3

#: Training examples, all made up: [kind: ...] marks personal data.
EXAMPLES = """
please write to [email: anna.berg@mail.example.org] or call [phone: +1 (202) 555-0143] today
my number is [phone: (202) 555-0178] and the office is [phone: (303) 555-0111]
phone [phone: 555-0143-22] or fax [phone: 202-555-0199] before noon
call me at [phone: 202-555-0123] tonight
tel [phone: +49 30 5550 1234] or mobile [phone: +33 1 55 50 12 34]
the caller left [phone: (415) 555-0100] as a number
contact [email: j.doe42@example.com] for the file
mail [email: info@shop.example.net] with the order 4711
she used [email: kim_lee@post.example.co] for years
server [ip: 192.0.2.17] did not answer on port 8080
login from [ip: 198.51.100.23] at 10:45
the address [ip: 203.0.113.9] was blocked
card [card: 4000 0012 3456 7899] was charged 25.00
paid with [card: 4000001234567899] on 3 May
number [card: 5500-0000-0000-0004] expires 12/29
in 2017 there were 31 series and 12 of them fell by 3.5 percent
version 2.0 came out in 2004 and version 3.1.2 in 2011
licensed under version 2.0 of the text and 4.0 later
section 4.2 on page 117 lists 1,250 items for 99.95 each
from 10:30 to 11:45 in room 305 on 2019-03-14
the order 20190314 had 16 parts and cost 1200
he ran 42 km in 3:05:12 and came 7th of 1,024
@home and @work are tags and 5@2 is a price
chapter 12 verse 7 and psalm 119 were read by 40 people
between 1914 and 1918 some 9,000,000 fell
token 04dbebab91ab85687d33eeaaf9ac699e and hash a1b2c3d4e5f60718
the code 0815-4711 opens room 12-34 in block 5
build 10.0.19041 has 64 bits and 2048 mb
""".strip().split("\n")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType()), StructField("source", StringType())]))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """Personal data of regular form, by kind and place; a match that fails its test is dropped."""
    found, done = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        # The name before the @ reaches back as far as its characters do, but not into the last match.
        before = text[max(done, text.rfind("@", done, match.start()) + 1):match.start()]
        name = len(before) - len(before.rstrip(LOCAL))
        if name:
            found.append(("email", match.start() - name, match.end()))
            done = match.end()
    if ANY.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "") if len(match[0]) < 40 else ""
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


@lru_cache(maxsize=100_000)
def features(word: str) -> tuple[str, ...]:
    """Shape of a word: its form with runs of like characters counted or cut, its ends and its digits."""
    form = re.sub(r"[^\W\d_]", "a", word[:200]).translate(str.maketrans("123456789", "000000000"))
    digits = form.count("0")
    exact = form if digits and len(form) <= 20 else ""
    return ("form " + re.sub(r"a+", "a", re.sub(r"0+", "0", form))[:30], "exact " + exact, f"digits {min(digits, 20)}",
            f"at {'@' in word[1:-1] and '.' in word}", f"dots {min(form.count('.'), 4)}")


class Field:
    """Weights of a linear-chain conditional random field over word shapes; label 0 is no personal data."""

    def __init__(self, examples: list[str], epochs: int = 150, rate: float = 0.3):
        labels = len(KINDS) + 1
        sentences = []
        for line in examples:
            words, kinds = [], []
            for part in re.finditer(r"\[(\w+): ([^\]]+)\]|(\S+)", line):
                own = (part[2] or part[3]).split()
                words += own
                kinds += [KINDS.index(part[1]) + 1 if part[1] else 0] * len(own)
            sentences.append(([self.of(words, i) for i in range(len(words))], kinds))
        self.rows = {f: i + 1 for i, f in enumerate(sorted({f for rows, _ in sentences for row in rows for f in row}))}
        self.emission, self.step = np.zeros((len(self.rows) + 1, labels)), np.zeros((labels, labels))
        emitted, stepped = np.full_like(self.emission, 1e-6), np.full_like(self.step, 1e-6)
        for _ in range(epochs):
            slope, turn = 0.01 * self.emission, 0.01 * self.step
            for rows, kinds in sentences:
                ids = [[self.rows[f] for f in row] for row in rows]
                chance, pairs = self._expected(np.array([self.emission[row].sum(0) for row in ids]))
                chance[np.arange(len(kinds)), kinds] -= 1
                for row, error in zip(ids, chance, strict=True):
                    slope[row] += error
                np.subtract.at(pairs, (kinds[:-1], kinds[1:]), 1)
                turn += pairs
            emitted += slope ** 2
            stepped += turn ** 2
            self.emission -= rate * slope / np.sqrt(emitted)
            self.step -= rate * turn / np.sqrt(stepped)

    @staticmethod
    def of(words: list[str], at: int) -> list[str]:
        """Features of a word with its neighbours."""
        before = features(words[at - 1])[0] if at else "start"
        after = features(words[at + 1])[0] if at + 1 < len(words) else "end"
        return [*features(words[at]), "before " + before, "after " + after]

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each word's labels and expected counts of label pairs."""
        own, step = np.exp(scores - scores.max(1, keepdims=True)), np.exp(self.step)
        ahead, behind = np.empty_like(own), np.ones_like(own)
        for i in range(len(own)):
            ahead[i] = own[i] * (ahead[i - 1] @ step if i else 1)
            ahead[i] /= ahead[i].sum()
        pairs = np.zeros_like(step)
        for i in range(len(own) - 1, 0, -1):
            after = own[i] * behind[i]
            pair = ahead[i - 1][:, None] * step * after
            pairs += pair / pair.sum()
            behind[i - 1] = step @ after
            behind[i - 1] /= behind[i - 1].sum()
        chance = ahead * behind
        return chance / chance.sum(1, keepdims=True), pairs

    def decode(self, windows: list[list[str]]) -> list[np.ndarray]:
        """Best labels of the words of many windows of any length, all decoded side by side."""
        order = sorted(range(len(windows)), key=lambda i: -len(windows[i]))
        sizes = np.array([len(windows[i]) for i in order])
        begin = np.r_[0, sizes.cumsum()[:-1]]
        scores = np.array([self.emission[[self.rows.get(f, 0) for f in self.of(windows[i], at)]].sum(0)
                           for i in order for at in range(len(windows[i]))])
        back = np.zeros(scores.shape, np.int8)
        # The longest windows come first, so those that go on at a word are always the first few.
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        best = scores[begin]
        finals = best.copy()
        for at in range(1, sizes[0]):
            now = begin[:active[at]] + at
            paths = best[:len(now), :, None] + self.step
            back[now] = paths.argmax(1)
            best = paths.max(1) + scores[now]
            finals[:len(now)] = best
        labels = [np.empty(0, int)] * len(windows)
        for i, first, size, final in zip(order, begin, sizes, finals, strict=True):
            path = np.empty(size, int)
            path[-1] = final.argmax()
            for at in range(size - 1, 0, -1):
                path[at - 1] = back[first + at, path[at]]
            labels[i] = path
        return labels


def by_context(text: str, field: Field, together: int = 256) -> list[tuple[str, int, int]]:
    """Personal data that the random field finds: stretches of words with one label."""
    if not ANY.search(text):
        return []
    places = [m.span() for m in WORD.finditer(text)]
    marked = [i for i, (a, b) in enumerate(places) if ANY.search(text, a, b)]
    windows: list[list[int]] = []
    for i in marked:
        if windows and i - CONTEXT <= windows[-1][1]:
            windows[-1][1] = min(len(places), i + CONTEXT + 1)
        else:
            windows.append([max(0, i - CONTEXT), min(len(places), i + CONTEXT + 1)])
    found = []
    for at in range(0, len(windows), together):
        some = windows[at:at + together]
        for (first, last), labels in zip(some, field.decode([[text[a:b] for a, b in places[x:y]] for x, y in some]), strict=True):
            cuts = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:], strict=False):
                if labels[a]:
                    start, end = places[first + a][0], places[first + b - 1][1]
                    value = text[start:end]
                    start += len(value) - len(value.lstrip(".,;:!?\"'<[{|"))
                    end -= len(value) - len(value.rstrip(".,;:!?\"'>]}|*$%&#"))
                    if ANY.search(text, start, end):
                        found.append((KINDS[labels[a] - 1], start, end))
    return found


def find_private_data(documents: DataFrame, text: str = "text", examples: list[str] = EXAMPLES) -> DataFrame:
    """Add ``private``: kind, start, end (code points, end exclusive) and source of all personal data.

    Sorted by kind, then start.  ``source`` is "pattern" or "context"; a context
    finding that overlaps a pattern's is left out.  A null text has none.  A column
    ``private`` is replaced.
    """
    held = documents.sparkSession.sparkContext.broadcast(Field(examples))

    def start():
        field = held.value

        def one(value: str) -> list[tuple]:
            exact = by_pattern(value)
            taken = sorted((a, b) for _, a, b in exact)
            starts = [a for a, _ in taken]
            ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
            spans = [(KINDS.index(kind), a, b, "pattern") for kind, a, b in exact]
            for kind, a, b in by_context(value, field):
                before = int(np.searchsorted(starts, b))
                if not before or ends[before - 1] <= a:
                    spans.append((KINDS.index(kind), a, b, "context"))
            return [(KINDS[kind], a, b, source) for kind, a, b, source in sorted(spans)]
        return one

    return documents.withColumn("private", text_function(SPANS, start)(F.col(text)))
