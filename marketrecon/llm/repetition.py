"""Quality rules on repetition inside a document.

Templates, boilerplate and degenerate output repeat long strings of words. A suffix array
over each text's words puts equal strings next to each other: the longest common prefixes of
neighbouring suffixes bound the intervals of the array that share a repeated string, and each
suffix's deepest interval is the longest repeat that starts at its word. The union of these
spans is the part of the text that occurs more than once.

The array is built by prefix doubling in numpy, over many texts at once. Words of different
texts get different ranks, so a match never crosses texts, and only suffixes that are not yet
unique are sorted again. Texts pass through an Arrow-fed UDF one batch at a time; nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.llm.words import documents

#: Base limits: a text has this many words at least, and this share of them at most lies in
#: three-word strings that occur twice or more.
MIN_WORDS = 50
MAX_TRIGRAM_SHARE = 0.5
#: Repeats of this many words or more count. They may cover this share of the words, and the
#: longest of them may have this share.
MIN_REPEAT = 5
MAX_COVERED_SHARE = 0.3
MAX_LONGEST_SHARE = 0.2

SYMBOLS = "#*$%&|<>"
_WHITE = " \t\n\v\f\r"
#: Words sorted at once; a longer text is sorted alone.
_BLOCK_WORDS = 400_000

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_words",
    "longest_repeat",
)


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest string that starts there and elsewhere in its text.

    ``words`` holds word ids, ``text`` the ascending number of the text each belongs to.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(np.diff(text, append=text[-1] + 1)) + 1
    n_texts = len(ends)
    # One terminator after each text, equal to nothing else, keeps matches inside the text.
    at = np.arange(n) + np.repeat(np.arange(n_texts), np.diff(ends, prepend=0))
    size = n + n_texts
    key = np.empty(size, np.int64)
    stop = ends + np.arange(n_texts)
    key[at] = text.astype(np.int64) * (int(words.max()) + 1) + words
    key[stop] = -1 - np.arange(n_texts)

    order = np.argsort(key)
    rank = np.empty(size, np.int64)
    open_ = np.arange(size)
    sorted_key = key[order]
    levels = []
    span = 1
    while True:
        first = np.ones(len(open_), bool)
        first[1:] = sorted_key[1:] != sorted_key[:-1]
        start = open_[np.maximum.accumulate(np.where(first, np.arange(len(open_)), 0))]
        rank[order[open_]] = start
        levels.append(rank.copy())
        shared = ~first
        shared[:-1] |= ~first[1:]
        open_ = open_[shared]
        if not len(open_):
            break
        suffix = order[open_]
        pair = rank[suffix] * size + rank[suffix + span]
        inner = np.argsort(pair)
        order[open_] = suffix[inner]
        sorted_key = pair[inner]
        span *= 2

    left, right = order[:-1], order[1:]
    same = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[same], right[same]
    common = np.zeros(len(same), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        equal = levels[level][left + common] == levels[level][right + common]
        common += equal.astype(np.int64) << level
    longest = np.zeros(size, np.int64)
    longest[right] = common
    longest[left] = np.maximum(longest[left], common)
    return longest[at]


def covered(lengths: np.ndarray) -> np.ndarray:
    """Whether each position lies in a span [i, i + lengths[i])."""
    n = len(lengths)
    starts = np.flatnonzero(lengths)
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths[starts], minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def _block_signals(texts: list[str], split: list[list[bytes]]) -> np.ndarray:
    ids: dict[bytes, int] = {}
    counts = np.array([len(w) for w in split])
    words = np.fromiter((ids.setdefault(w, len(ids)) for ws in split for w in ws), np.int64, int(counts.sum()))
    owner = np.repeat(np.arange(len(texts)), counts)
    lengths = repeat_lengths(words, owner)
    trigrams = covered(np.where(lengths >= 3, 3, 0))
    spans = covered(np.where(lengths >= MIN_REPEAT, lengths, 0))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner, np.where(lengths >= MIN_REPEAT, lengths, 0))
    lines = [[x for x in t.split("\n") if x.strip(_WHITE)] for t in texts]
    return np.column_stack(
        [
            counts,
            [len(t) - sum(map(t.count, _WHITE)) for t in texts],
            [sum(map(t.count, SYMBOLS)) for t in texts],
            [len(x) - len(set(x)) for x in lines],
            np.bincount(owner, trigrams, len(texts)),
            np.bincount(owner, spans, len(texts)),
            longest,
        ]
    ).astype(np.int64)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in SIGNALS]))
def _signals(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts, texts, split, held = [np.zeros((0, len(SIGNALS)), np.int64)], [], [], 0
        for text in batch:
            texts.append(text or "")
            split.append(texts[-1].encode("utf-8", "surrogatepass").split())
            held += len(split[-1])
            if held >= _BLOCK_WORDS:
                parts.append(_block_signals(texts, split))
                texts, split, held = [], [], 0
        if texts:
            parts.append(_block_signals(texts, split))
        yield pd.DataFrame(np.concatenate(parts), columns=list(SIGNALS))


def repetition_signals(text: str | Column) -> Column:
    """A struct of counts for each text; all are zero for a null or empty text."""
    return _signals(text)


def base_failed(s: str) -> Column:
    n = F.col(f"{s}.n_words")
    return (n < MIN_WORDS) | (F.col(f"{s}.n_repeat_words") > MAX_TRIGRAM_SHARE * n)


def acceptable(s: str) -> Column:
    """Whether the signals in struct column ``s`` pass the base limits and those on repeats."""
    n = F.col(f"{s}.n_words")
    return (
        ~base_failed(s)
        & (F.col(f"{s}.covered_words") <= MAX_COVERED_SHARE * n)
        & (F.col(f"{s}.longest_repeat") <= MAX_LONGEST_SHARE * n)
    )


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every limit, columns unchanged.

    Null and short texts fail. Equal rows are judged alike, so all of them stay or go.
    """
    judged = docs.select(F.struct("*").alias("row"), repetition_signals(F.col(text)).alias("signals"))
    return judged.where(acceptable("signals")).select("row.*")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repetition counts and whether the quality rules keep it."""
    judged = documents(spark, folder).select("doc_id", repetition_signals("text").alias("s"))
    return judged.select(
        "doc_id",
        "s.n_words",
        "s.word_chars",
        "s.n_symbols",
        "s.n_dup_lines",
        "s.n_repeat_words",
        base_failed("s").alias("base_failed"),
        acceptable("s").alias("kept"),
        "s.covered_words",
        "s.longest_repeat",
    )
