"""Quality rules on how a public tokenizer copes with a text.

Text of a language that a vocabulary was made for needs few tokens a word;
junk (symbols between words, broken encodings, random characters) needs many,
falls back to single bytes, or repeats few tokens. A document is judged
against the documents of its own language: bands around the language's median
reject what lies far outside. Plain counts catch short and repetitive texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import Memo, text_function

WINDOW_WORDS = 8
ENTROPY_TOKENS = 64
SYMBOLS = "#*$%&|<>"
# The token measures, each with the least quartile distance that its bands assume.
LEAST_SPREAD = {"chars_per_token": 0.03, "letters_per_token": 0.03, "byte_share": 0.02, "token_entropy": 0.01}
MEASURES = tuple(LEAST_SPREAD)


def text_counts(text: str) -> tuple[list[bytes], int, int, int, int]:
    """Words, and the numbers of their characters, symbols, repeated lines and words in repeated windows.

    Words end at ASCII white space. A repeated line has a word and equals an
    earlier line; a repeated window is eight consecutive words that stand in
    the text twice or more, the first time included.
    """
    data = text.encode()
    words = data.split()
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (words, word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words))


def repeated_window_words(words: list[bytes]) -> int:
    windows = len(words) - WINDOW_WORDS + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(windows, np.uint64)
    for i in range(WINDOW_WORDS):
        mixed = (mixed ^ codes[i:i + windows]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    steps[repeated] += 1
    steps[repeated + WINDOW_WORDS] -= 1
    return int((np.cumsum(steps) > 0).sum())


class Fertility:
    """Token measures of texts under a SentencePiece model with byte fallback."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.letters = np.array([0 if byte else sum(map(str.isalpha, self.model.id_to_piece(i)))
                                 for i, byte in enumerate(self.is_byte)])
        self.pieces = Memo(lambda word: np.array(self.model.encode(word.decode()), "<u4").tobytes())

    def measure(self, words: list[bytes], word_chars: int) -> tuple[float | None, ...]:
        """Characters a token, letters a token, share of byte tokens, and entropy of the tokens.

        Words are encoded one by one; without a token all four are null. Symbols
        between words cost tokens but add no letters.
        """
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, words)), "<u4")
        if not len(ids):
            return None, None, None, None
        return (word_chars / len(ids), float(self.letters[ids].mean()), float(self.is_byte[ids].mean()),
                window_entropy(ids))


def window_entropy(ids: np.ndarray) -> float:
    """Entropy of the tokens in a window against its maximum, averaged over the text's windows.

    The windows are of equal size, ``ENTROPY_TOKENS`` or somewhat more, and
    cover the text, so a long text measures like a short one of its kind.
    """
    windows = max(1, len(ids) // ENTROPY_TOKENS)
    window = np.arange(len(ids)) * windows // len(ids)
    tokens, counts = np.unique(window << 32 | ids, return_counts=True)
    sizes = np.bincount(window)
    entropy = np.log2(sizes) - np.bincount(tokens >> 32, counts * np.log2(counts)) / sizes
    return float((entropy / np.log2(np.maximum(2, sizes))).mean())


@lru_cache(maxsize=2)
def _fertility(name: str) -> Fertility:
    """One model for all tasks of a Python worker."""
    return Fertility(SparkFiles.get(name))


def judged_quality(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                   group_col: str = "lang", width: float = 2.5, pull: int = 100) -> DataFrame:
    """One row per document: its id, counts, ``base_failed``, ``kept`` and token measures.

    A text fails plainly with fewer than 20 words or with over 30 % of them in
    repeated windows. Any other is kept if each token measure lies within the
    band of its language (``group_col``): ``width`` quartile distances around
    the median, wider for short texts, whose measures scatter more. Medians
    and quartiles cover all documents that pass plainly. Those of a language with
    n of them are averaged with those of all documents, with weights n and
    ``pull``, so a rare language has much of the common bands; the null language
    takes the common ones. Null texts count as empty and fail; repeated rows stay
    and count each time.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    file = model_path.rsplit("/", 1)[-1]

    def measure(text: str) -> tuple:
        words, word_chars, n_symbols, n_dup_lines, n_repeat_words = text_counts(text)
        failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
        return (len(words), word_chars, n_symbols, n_dup_lines, n_repeat_words, failed,
                *_fertility(file).measure(words, word_chars))

    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, " + ", ".join(f"{m} double" for m in MEASURES))
    measured = (docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("language"),
                            text_function(measure, fields)(F.col(text_col)).alias("m"))
                .select("id", "language", "m.*").checkpoint())
    sound = measured.where(~F.col("base_failed"))
    quartiles = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias(m + "_q")
                 for m in MEASURES]
    everywhere = sound.agg(F.struct(*quartiles).alias("all_bands"))
    by_language = (sound.where("language is not null").groupBy("language")
                   .agg(F.struct(*quartiles).alias("bands"), (F.count("*") / (F.count("*") + pull)).alias("own"))).checkpoint()
    # The documents need not be shuffled by language as long as its values are as few as languages are.
    if by_language.count() <= 10_000:
        by_language = F.broadcast(by_language)
    banded = measured.join(by_language, "language", "left").crossJoin(F.broadcast(everywhere))  # one row
    inside = F.lit(True)
    for m in MEASURES:
        low, middle, high = (
            F.coalesce(F.col("own") * F.col("bands")[m + "_q"][i] + (1 - F.col("own")) * F.col("all_bands")[m + "_q"][i],
                       F.col("all_bands")[m + "_q"][i]) for i in range(3))
        reach = F.greatest(high - low, F.lit(LEAST_SPREAD[m])) * width * (1 + 10 / F.sqrt(F.greatest("n_words", F.lit(1))))
        inside &= F.abs(F.col(m) - middle) <= reach
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    counts = [column for column in measured.columns[2:] if column not in MEASURES]
    return banded.select(F.col("id").alias(id_col), *counts, kept.alias("kept"), *MEASURES)
