"""Toxicity scores of texts, read through their disguises.

Abusive words are often written so that a plain word list misses them:
digits and signs for letters ("1d10t"), letters set apart ("i d i o t") or
drawn out ("idiiiot").  Every word, and every run of single characters, is
treated as the output of such a noisy channel: its characters form a lattice
of the letters they may stand for, in which a blank or sign between letters
may be nothing or the end of a word.  The path that a character language model
finds likeliest (Viterbi) is the restored text.  That is then scored by marker
words and word beginnings learnt from labelled texts.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import as_text

#: Letters that a digit or sign inside a word may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
_LETTER_COST = -2.0  # log-probability that a writer disguises a letter
_KEPT_COST = -6.0  # that a digit or sign inside a word stands for itself
_JOINED_COST, _BREAK_COST = -0.2, -1.7  # that a gap between single characters is inside a word, or between two
_DROPPED_COST, _SIGN_BREAK_COST = -2.5, -4.0  # the same of a sign between letters
_GAP = "\0"  # stands for the blanks between single characters
_DRAWN_OUT = re.compile(r"(.)\1\1")
_SET_APART = re.compile(r"""(?<!\S)["'(\[]*\S(?:\s+\S)+[^\w\s]*(?!\S)""")
_EDGE_LEFT = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in DISGUISES)
_EDGE_RIGHT = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_NO_ALPHABET = re.compile("[^\0-\u2e7f]")
_BITMAP = 1 << 26  # bits that tell labelled ids from others: 8 MB
_SEEN_WORDS = 300_000  # remembered per worker; more are worked out anew
USUAL = 0.02  # the score of a text without markers
LEAST_ODDS = -3  # the log-odds from which on a sign may be a marker


def trigrams(words: Counter) -> Counter:
    """How often each three letters follow one another in counted words, blanks around them included."""
    found = Counter()
    for n, same in groupby(sorted(words, key=words.get), key=words.get):
        line = f"  {'  '.join(map(_folded, same))} "
        for letters, k in Counter(map("".join, zip(line, line[1:], line[2:]))).items():
            if letters[1:] != "  ":  # where one word ends and the next one begins
                found[letters] += n * k
    return found


def _folded(letters: str) -> str:
    """`letters` with all ideographs and syllable signs as one, so that a model of them stays small."""
    return letters if letters.isascii() else _NO_ALPHABET.sub("\u3007", letters)


class Letters:
    """A character trigram model of words, smoothed by its bigrams."""

    def __init__(self, three: Counter):
        self.three, self.two, self.one, self.after = three, Counter(), Counter(), Counter()
        for letters, n in three.items():
            self.two[letters[:2]] += n
            self.one[letters[1:]] += n
            self.after[letters[1]] += n

    def log(self, before: str, letter: str) -> float:
        before, letter = _folded(before), _folded(letter)
        lower = (self.one[before[1] + letter] + 0.05) / (self.after[before[1]] + 5)
        return math.log((self.three[before + letter] + 2 * lower) / (self.two[before] + 2))


def _options(c: str) -> list[tuple[str, float]]:
    """What a character may stand for, with the log-probabilities."""
    if c == _GAP:
        return [("", _JOINED_COST), (" ", _BREAK_COST)]
    if c.isalpha():
        return [(c, 0.0)]
    options = [(c, _KEPT_COST), *((x, _LETTER_COST) for x in DISGUISES.get(c, ""))]
    return options if c.isalnum() else [*options, ("", _DROPPED_COST), (" ", _SIGN_BREAK_COST)]


def restore(word: str, letters: Letters) -> str:
    """The likeliest plain spelling of a lower-case word or run of single characters, which may be several words.

    A word with nothing disguised is returned as it is.
    """
    if word.isalpha() and not _DRAWN_OUT.search(word):
        return word
    steps: list[list[tuple[str, float]]] = []
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        options, n = _options(run[1]), len(run[0])
        if n >= 3:
            steps.append([(x * k, cost) for x, cost in options for k in ((1, 2) if x.strip() else (1,))])
        else:
            steps += [options] * n
    best: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    for options in [*steps, [(" ", 0.0)]]:
        reached: dict[str, tuple[float, tuple]] = {}
        for before, (score, path) in best.items():
            for piece, cost in options:
                state, total = before, score + cost
                for letter in piece:
                    if letter != " ":
                        total += letters.log(state, letter)
                        state = state[1] + letter
                    elif state != "  ":
                        total += letters.log(state, letter)
                        state = "  "
                if state not in reached or total > reached[state][0]:
                    reached[state] = (total, (path, piece) if piece else path)
        best = reached
    pieces, path = [], best["  "][1]
    while path:
        path, piece = path
        pieces.append(piece)
    return " ".join("".join(reversed(pieces)).split())


def _units(text: str) -> list[str]:
    """The words of `text` in lower case; single characters in a row are one, with gaps between them."""
    return _SET_APART.sub(lambda m: _GAP.join(m[0].split()), text.lower()).split()


def _plain(word: str) -> str:
    return word.lstrip(_EDGE_LEFT).rstrip(_EDGE_RIGHT)


def _signs(word: str) -> list[str]:
    """What may mark a word: itself and its beginnings of four letters or more."""
    return [word, *(word[:k] + "~" for k in range(4, min(len(word), 8)))]


class Markers:
    """Marker words with the probability that a text holding one is toxic."""

    def __init__(self, letters: Letters, markers: dict[str, float], usual: float):
        self.letters, self.markers, self.usual = letters, markers, usual
        self._seen: set[str] = set()
        self._found: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_seen": set(), "_found": {}}

    def score(self, text: str | None) -> float:
        words = set(_units(text or ""))
        new = words - self._seen
        if new:
            if len(self._seen) > _SEEN_WORDS:
                self._seen.clear()
            for word in new:
                restored = restore(_plain(word), self.letters).split()
                if p := max((self.markers.get(s, 0.0) for w in restored for s in _signs(w)), default=0.0):
                    self._found[word] = p
            self._seen |= new
        return max((self._found[w] for w in words & self._found.keys()), default=self.usual)


class Judge:
    """Tells markers from neutral signs, given how many texts are toxic.

    A sign is either a marker, found in toxic texts only but for 1 - `pure`,
    or neutral, found in toxic texts at their usual rate; `prior` is the share
    of markers among signs.
    """

    def __init__(self, toxic: int, texts: int, prior: float, pure: float):
        self.rate = min(0.9, max(1e-3, (toxic + 0.5) / (texts + 1)))
        self.prior, self.pure = prior, pure

    def odds(self, toxic, clean):
        """The log-odds that a sign in so many toxic and clean texts is a marker; takes numbers or columns."""
        return math.log(self.prior) + toxic * math.log(self.pure / self.rate) + clean * math.log((1 - self.pure) / (1 - self.rate))

    def markers(self, signs: Iterable[tuple[str, int, int]]) -> dict[str, float]:
        """The signs that may be markers, with the probability that a text holding one is toxic."""
        found = {}
        for sign, n, m in signs:
            odds = self.odds(n, m)
            if odds > LEAST_ODDS:
                found[sign] = min(self.pure, (n + self.rate) / (n + m + 0.5)) / (1 + math.exp(-min(odds, 50)))
        return found


def learn_markers(rows: Iterable[tuple[str | None, int]], prior: float = 1e-4, pure: float = 0.98) -> Markers:
    """Fit the character model and the markers on (text, 0 or 1) rows at hand; `learn_corpus_markers` does so on whole tables.

    Whole words are judged first, then the beginnings of the other words.  In toxic texts a pair of neighbouring words counts
    once, so that copies of one text don't pass for evidence.
    """
    rows = [(_units(text or ""), int(label)) for text, label in rows]
    letters = Letters(trigrams(Counter(w for words, _ in rows for w in map(_plain, words) if w.isalpha())))
    judge = Judge(sum(label for _, label in rows), len(rows), prior, pure)
    pairs: set[tuple[str, str]] = set()
    clean, toxic = Counter(), Counter()
    restored: dict[str, list[str]] = {}
    toxic_words = []
    for words, label in rows:
        used = set(words)
        if label:
            used = {b for a, b in zip(["", *words], words) if (a, b) not in pairs}
            pairs.update(zip(["", *words], words))
        for word in used:
            if word not in restored:
                restored[word] = restore(_plain(word), letters).split()
        plain = {w for word in used for w in restored[word]}
        (toxic if label else clean).update(plain)
        if label:
            toxic_words.append(plain)

    markers = judge.markers((w, n, clean[w]) for w, n in toxic.items())
    known = {w for w, p in markers.items() if p >= 0.5}
    toxic_starts, clean_starts = Counter(), Counter()
    for words in toxic_words:
        toxic_starts.update({s for w in words - known for s in _signs(w)[1:]})
    for word, n in clean.items():
        for sign in _signs(word)[1:]:
            if sign in toxic_starts:
                clean_starts[sign] += n
    return Markers(letters, markers | judge.markers((s, n, clean_starts[s]) for s, n in toxic_starts.items()), USUAL)


def _letters_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (sign, n): the trigrams of the plain words."""
    words, found = Counter(), Counter()

    def count() -> None:
        found.update(trigrams(Counter({w: n for w, n in _summed((_plain(w), n) for w, n in words.items()).items() if w.isalpha()})))
        words.clear()

    for batch in batches:
        for text in batch["text"].to_pylist():
            words.update(_units(text))
        if len(words) > _SEEN_WORDS:
            count()
    count()
    yield _counts(found)


def _summed(counts: Iterable[tuple[str, int]]) -> Counter:
    found = Counter()
    for sign, n in counts:
        found[sign] += n
    return found


def _counts(found: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["sign", "n"])


def _pairs_of(batches: Iterator[pa.RecordBatch], letters: Letters) -> Iterator[pa.RecordBatch]:
    """Rows (name, before, word, plain): each pair of neighbouring words of a named text, with what the second one is restored to."""
    for batch in batches:
        restored: dict[str, str] = {}
        rows = []
        for text, name in zip(batch["text"].to_pylist(), batch["name"].to_pylist()):
            words = _units(text)
            for word in set(words) - restored.keys():
                restored[word] = restore(_plain(word), letters)
            rows += [(name, a, b, restored[b]) for a, b in set(zip(["", *words], words))]
        names, *words = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), *(pa.array(w, pa.string()) for w in words)], ["name", "before", "word", "plain"])


def _texts_with(batches: Iterator[pa.RecordBatch], letters: Letters, wanted: set[str]) -> Iterator[pa.RecordBatch]:
    """Rows (sign, n): how many texts have each wanted word, and how often one of their different words has a wanted beginning."""
    seen: set[str] = set()
    respelt: dict[str, list[str]] = {}  # what words seen are restored to, if not to themselves
    words, found = Counter(), Counter()

    def count() -> None:
        for word, n in words.items():
            for sign in _signs(word):
                if sign in wanted:
                    found[sign] += n
        words.clear()

    for batch in batches:
        for text in batch["text"].to_pylist():
            used = set(_units(text))
            for word in used - seen:
                plain = restore(_plain(word), letters).split()
                if plain != [word]:
                    respelt[word] = plain
            seen |= used
            odd = used & respelt.keys()
            words.update((used - odd).union(*(respelt[word] for word in odd)))
        if len(seen) > _SEEN_WORDS:
            seen.clear()
            respelt.clear()
            count()
    count()
    yield _counts(found)


def _starts(word: Column) -> Column:
    """The beginnings among the `_signs` of a word."""
    long = F.filter(F.array(*map(F.lit, range(4, 8))), lambda k: k < F.char_length(word))
    return F.transform(long, lambda k: F.concat(F.substring(word, F.lit(1), k), F.lit("~")))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` (id, text) joined with `labels` (id, label).

    A bitmap of the labelled ids' hashes first leaves out most other texts where
    they are read, so that they aren't sent anywhere.  Its size is bounded; with
    very many ids it lets more texts through, which the join then drops.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(_BITMAP))
    bitmap = (
        labels.select(F.col("id").cast(docs.schema["id"].dataType)).select(spot.alias("spot"))
        .groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    )
    marked = F.expr("cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int) & shiftleft(1, cast(bit % 8 as int)) != 0")
    near = docs.select("id", "text", F.bitmap_bucket_number(spot).alias("bucket"), F.bitmap_bit_position(spot).alias("bit"))
    near = near.join(F.broadcast(bitmap), "bucket").where(marked).select("id", "text")
    return near.join(labels.hint("shuffle_hash"), "id")


def learn_corpus_markers(
    docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text", prior: float = 1e-4, pure: float = 0.98
) -> Markers:
    """Fit the models as `learn_markers` does, on the texts of all rows of `labels` with a 0 or 1.

    Texts are counted where they are.  What reaches the caller's process are the
    trigrams of letters and the signs that enough toxic texts have to be markers.
    Of toxic texts that share a pair of words, the one with the smallest hash has it.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    texts = labelled_texts(docs.select(F.col(id).alias("id"), as_text(F.col(text)).alias("text")), known)
    texts = texts.select("text", "label").persist(StorageLevel.DISK_ONLY)

    def summed(counts: DataFrame) -> Counter:
        return Counter(dict(map(tuple, counts.groupBy("sign").agg(F.sum("n")).toLocalIterator())))

    letters = Letters(summed(texts.select("text").mapInArrow(_letters_of, "sign string, n long")))
    judge = Judge(*texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first(), prior, pure)
    pairs = texts.where("label = 1").select("text", F.xxhash64("text").alias("name")).mapInArrow(
        lambda batches: _pairs_of(batches, letters), "name long, before string, word string, plain string"
    )
    first = pairs.groupBy(F.xxhash64("before", "word"), "plain").agg(F.min("name").alias("name"))
    # All signs of a text lie together, so that they can be told apart without another shuffle.
    toxic = first.repartition("name").select("name", F.explode(F.split("plain", " ")).alias("sign")).where("sign != ''").distinct().persist()

    def enough(toxic: DataFrame) -> dict[str, int]:
        """The signs that would be markers if no clean text had them, with their toxic texts."""
        counts = toxic.groupBy("sign").agg(F.count("*").alias("n"))
        return dict(map(tuple, counts.where(judge.odds(F.col("n"), 0) > LEAST_ODDS).toLocalIterator()))

    def starts(words: DataFrame) -> DataFrame:
        return words.select("name", F.explode(_starts(F.col("sign"))).alias("sign")).distinct()

    words = enough(toxic)
    wanted = words.keys() | enough(starts(toxic)).keys()
    clean = summed(texts.where("label = 0").select("text").mapInArrow(lambda batches: _texts_with(batches, letters, wanted), "sign string, n long"))
    markers = judge.markers((w, n, clean[w]) for w, n in words.items())
    sure = docs.sparkSession.createDataFrame([(w,) for w, p in markers.items() if p >= 0.5], "sign string")
    markers |= judge.markers((s, n, clean[s]) for s, n in enough(starts(toxic.join(sure, "sign", "left_anti"))).items())
    toxic.unpersist()
    texts.unpersist()
    return Markers(letters, markers, USUAL)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """Up to `rows` (text, label) pairs, picked by a hash of the id, so the same ones at every run.

    Only that many ids are broadcast to find their texts, and only that many
    texts reach the driver.  Rows without an id or a label aren't used.
    """
    picked = (
        labels.select(F.col(id).alias("k"), F.col(label).cast("int").alias("y"))
        .where("k is not null and y in (0, 1)")
        .orderBy(F.xxhash64("k"), "k", "y")
        .limit(rows)
    )
    texts = docs.select(F.col(id).alias("k"), as_text(F.col(text)).alias("t")).join(F.broadcast(picked), "k")
    return sorted((r["t"], r["y"]) for r in texts.select("t", "y").toLocalIterator())


def toxicity(model: Markers) -> Callable[[Column], Column]:
    """A column function from text to its score (0 to 1; null and empty texts score as clean)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score
