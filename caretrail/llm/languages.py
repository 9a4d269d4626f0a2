"""The languages of a text, word by word.

A model holds, for every language, how often the pieces of its words occur and
which scripts it is written in. To label a text,

1. the script of a word narrows the candidates to the languages that use it;
2. the word's pieces give each candidate a score;
3. the Viterbi algorithm finds the labels with the greatest sum of scores, less
   a penalty for every switch, so that a stretch in another language is found
   but a lone loanword is not.

Neighbouring words with one label form a span; the language with the most
letters is that of the text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import text_function

UNKNOWN = "und"
SWITCH_PENALTY = 12.0

# First and last code point of the main blocks of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}

# Letters of a word; longer runs, as in scripts without spaces, are cut.
_WORDS = re.compile(r"[^\W\d_]{1,24}")
_BUCKETS = 1 << 18
_KNOWN_WORDS = 200_000


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, cut after 24."""
    return _WORDS.findall(text.lower())


@lru_cache(10_000)
def script_of(letter: str) -> str:
    """The script of a letter; "other" outside the listed ranges."""
    point = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= point <= b for a, b in ranges)), "other")


def pieces_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, and of their three-letter pieces with both ends marked.

    A word has as many pieces as letters; those of all words stand in one array.
    """
    whole = np.array([zlib.crc32(word.encode()) % _BUCKETS for word in words], np.int64)
    letters = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Odd constants that spread the letters over the upper bits.
    mixed = (letters[:-2] * np.uint64(0x9E3779B97F4A7C15) + letters[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + letters[2:] * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - _BUCKETS.bit_length() + 1)
    within = (letters[:-2] != ord(">")) & (letters[1:-1] != ord(">"))
    return whole, mixed[within].astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the weight of each bucket for each of them, and who uses which script."""

    languages: list[str]
    weights: np.ndarray
    scripts: dict[str, np.ndarray]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each language's log likelihood of each word, less that of the likeliest; no less than -8.

        A language that does not use a word's script gets the least score; all
        are 0 if none uses it.
        """
        whole, pieces = pieces_of(words)
        starts = np.cumsum([0, *map(len, words[:-1])])
        scores = self.weights[whole] + np.add.reduceat(self.weights[pieces], starts, axis=0)
        every = np.ones(len(self.languages), bool)
        uses = np.array([self.scripts.get(script_of(word[0]), every) for word in words])
        scores = np.where(uses, scores, -np.inf)
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -8)
        scores[[script_of(word[0]) not in self.scripts for word in words]] = 0
        return scores.astype(np.float32)

    def labeller(self, penalty: float = SWITCH_PENALTY) -> Callable[[str], tuple]:
        """A function from a text to its language, that language's share of the letters, and the spans."""
        size = len(self.languages)
        known: dict[str, tuple[bytes, int, int]] = {}

        def learn(runs: list[str]) -> None:
            """Remember scores, letters and letters of a known script."""
            # A run may hold signs such as "²", which are neither digits nor letters.
            words = {run: run if run.isalpha() else "".join(filter(str.isalpha, run)) for run in runs}
            known.update((run, (bytes(4 * size), 0, 0)) for run, word in words.items() if not word)
            words = {run: word for run, word in words.items() if word}
            if words:
                raw = self.word_scores(list(words.values())).tobytes()
                scores = (raw[i:i + 4 * size] for i in range(0, len(raw), 4 * size))
                known.update((run, (own, len(word), len(word) * (script_of(word[0]) in self.scripts)))
                             for (run, word), own in zip(words.items(), scores))

        def label(text: str) -> tuple[str, float, list[tuple]]:
            if not size:
                return UNKNOWN, 0.0, []
            words = words_of(text)
            places = {word: i for i, word in enumerate(dict.fromkeys(words))}
            if new := [word for word in places if word not in known]:
                # Forgetting costs time only.
                if len(known) > _KNOWN_WORDS:
                    known.clear()
                    new = list(places)
                learn(new)
            scores, letters, fitting = zip(*map(known.__getitem__, places)) if places else ((), (), ())
            at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
            total = np.array(letters, np.int64)[at].sum()
            if not total:
                return UNKNOWN, 0.0, []
            scores = np.frombuffer(b"".join(scores), np.float32).reshape(-1, size)[at]
            path = best_labels(scores, penalty)
            # Letters of a script that no language uses speak for none.
            share = np.bincount(path, np.array(fitting)[at], size)
            best = int(share.argmax())
            starts = np.flatnonzero(np.diff(path, prepend=-1))
            ends = np.append(starts[1:], len(path))
            return self.languages[best], float(share[best] / total), [
                (int(a), int(b), self.languages[path[a]]) for a, b in zip(starts, ends)]
        return label


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The column for each row with the greatest total score less ``penalty`` for every change of column."""
    # One column for all rows is best if no stretch of other columns gains as much as one switch costs.
    whole = int(scores.sum(axis=0, dtype=np.float64).argmax())
    others = scores.copy()
    others[:, whole] = -np.inf
    gains = np.concatenate([[0.0], np.cumsum(others.max(axis=1) - scores[:, whole], dtype=np.float64)])
    if scores.shape[1] == 1 or (gains - np.minimum.accumulate(gains)).max() <= penalty:
        return np.full(len(scores), whole)
    totals = [0.0] * scores.shape[1]
    came_from = np.empty(scores.shape, np.int32)
    own = list(range(scores.shape[1]))
    for i, row in enumerate(scores.tolist()):
        top = max(own, key=totals.__getitem__)
        entry = totals[top] - penalty
        came_from[i] = [k if totals[k] >= entry else top for k in own]
        totals = [max(total, entry) + score for total, score in zip(totals, row)]
    path = np.empty(len(scores), np.int64)
    at = max(own, key=totals.__getitem__)
    for i in range(len(scores) - 1, -1, -1):
        path[i], at = at, came_from[i, at]
    return path


def train(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
          texts_per_language: int = 2000) -> LanguageModel:
    """Learn from documents whose language is known; null languages are ignored.

    A language with more than ``texts_per_language`` documents is learned from
    about that many, those with the smallest hashes of the id. Word pieces are
    counted on the executors; only a table of 2^18 buckets a language comes back.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((_BUCKETS, 0), np.float32), {})
    place = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    drawn = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    pieces = known.where(drawn).select(place[F.col("lang")].alias("place"), "text").mapInArrow(
        _counted_pieces, "place int, script string, bucket int, n long")
    # At most 2^18 buckets and a few scripts a language.
    table = pieces.groupBy("place", "script", "bucket").agg(F.sum("n").alias("n")).toArrow()
    place, bucket, n = (table.column(c).to_numpy() for c in ("place", "bucket", "n"))
    script = np.array(table.column("script").to_pylist(), object)
    of_pieces = bucket >= 0
    counts = np.zeros((_BUCKETS, len(languages)), np.float32)
    counts[bucket[of_pieces], place[of_pieces]] = n[of_pieces]
    seen = np.count_nonzero(counts.any(axis=1)) + 1
    weights = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * seen))
    scripts = {}
    for name in set(script[~of_pieces]):
        letters = np.zeros(len(languages))
        np.add.at(letters, place[script == name], n[script == name])
        scripts[name] = letters
    # A language uses the scripts of at least a fiftieth of its words.
    words = sum(scripts.values(), np.zeros(len(languages)))
    uses = {name: letters >= np.maximum(1, words / 50) for name, letters in scripts.items()}
    return LanguageModel(languages, weights.astype(np.float32), {name: u for name, u in uses.items() if u.any()})


def _counted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of word pieces by bucket (script "") and of words by script (bucket -1)."""
    pieces, scripts = {}, Counter()
    for batch in batches:
        for place, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = Counter("".join(filter(str.isalpha, run)) for run in words_of(text or ""))
            del found[""]
            if not found:
                continue
            words, times = list(found), np.array(list(found.values()))
            counts = pieces.setdefault(place, np.zeros(_BUCKETS, np.int64))
            whole, parts = pieces_of(words)
            np.add.at(counts, whole, times)
            np.add.at(counts, parts, np.repeat(times, [len(word) for word in words]))
            for word, n in found.items():
                scripts[place, script_of(word[0])] += n
    for place, counts in pieces.items():
        buckets = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "place": np.full(len(buckets), place, np.int32), "script": [""] * len(buckets),
            "bucket": buckets.astype(np.int32), "n": counts[buckets]})
    for (place, script), n in scripts.items():
        yield pa.RecordBatch.from_pydict({
            "place": np.array([place], np.int32), "script": [script], "bucket": np.array([-1], np.int32), "n": [n]})


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language",
                  penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with a struct ``language``; a column of that name is replaced.

    Its fields are ``lang`` (the language with the most letters; "und" for null
    texts, texts without letters and an empty model), ``score`` (its share of
    all letters) and ``spans``, an array of first word, end word and language
    over the words of the text. Of languages with equally many letters the
    first by name is taken. Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    labellers = []

    def label(text: str) -> tuple[str, float, list[dict]]:
        if not labellers:
            labellers.append(shared.value.labeller(penalty))
        lang, score, spans = labellers[0](text)
        return lang, score, [{"first_word": a, "end_word": b, "lang": of} for a, b, of in spans]

    fields = "lang string, score double, spans array<struct<first_word int, end_word int, lang string>>"
    return docs.withColumn(name, text_function(label, fields)(text_col))
