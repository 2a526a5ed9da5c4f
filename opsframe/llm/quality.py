"""Line-first cleaning of documents.

Each line of a text is judged by itself: does it read like a sentence, a menu, a
string of symbols, a stutter or a standard notice?  Failing lines are removed, and
a document that loses too much of its text that way is rejected as a whole.
A line without a sentence mark may be part of a wrapped paragraph, or of a script that
has no such marks, so it fails only if it also looks like a menu or a list.
A standard notice fails only if there is little else in its line, since articles may be about one.
Two rules look at the whole document first: it must have enough words, and
not too many of them in repeated five-word passages.

Tasks work on batches of documents independently of each other; nothing is
shuffled, and a rerun of a lost task gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from opsframe.llm.text import Chunk, chunks, mix, span_hashes, windows, words

NEWLINE = 0x0A
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SENTENCE_MARKS = np.isin(np.arange(256), list(b".!?:;"))
# Marks of other scripts: ellipsis, ideographic and full-width stops, danda, Arabic question mark.
OTHER_SENTENCE_MARKS = tuple(c.encode() for c in "…。！？।؟")
# First bytes of the characters from kana to the last common ideograph, and the first two of Thai and Lao ones:
# scripts that leave no space between words.
IDEOGRAPHS = (np.arange(256) >= 0xE3) & (np.arange(256) <= 0xE9)
THAI_LAO = 0xE0, (0xB8, 0xB9, 0xBA, 0xBB)
# What stands between the items of a menu.
SEPARATORS = tuple(f" {c} ".encode() for c in "|/•·›")
# Standard notices of web pages, lower case.
BOILERPLATE = (
    b"accept cookies", b"we use cookies", b"cookie policy", b"enable javascript", b"javascript is disabled",
    b"all rights reserved", b"terms of use", b"privacy policy", b"subscribe to our newsletter", b"lorem ipsum",
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are of a line's or a document's words or characters."""

    min_words: int = 10
    # In scripts without spaces, so many characters count as a word when documents are cleaned.
    word_chars: int = 2
    max_repeat_share: float = 0.2
    max_line_symbols: float = 0.1
    max_line_stutter: float = 0.2
    # A line with standard notices fails if it has at most so many words for each.
    notice_words: int = 12
    max_lost_share: float = 0.3
    # A line without sentence mark is taken for a menu if it has at most so many words and characters,
    label_words: int = 3
    label_chars: int = 20
    # or stands among so many lines in a row that are little longer,
    item_words: int = 5
    item_chars: int = 30
    items: int = 3
    # or has so many separators.
    separators: int = 2


@dataclass
class Judged:
    measures: dict[str, np.ndarray]
    base_failed: np.ndarray
    kept: np.ndarray
    clean: np.ndarray  # as ``kept``, but scripts without spaces are measured by characters
    line_text: np.ndarray
    line_start: np.ndarray
    line_end: np.ndarray
    line_good: np.ndarray


def _holds(data: np.ndarray, phrases: tuple[bytes, ...]) -> np.ndarray:
    """Positions at which one of the phrases begins; ``data`` is lower case."""
    raw, found = data.tobytes(), []
    for phrase in phrases:
        at = raw.find(phrase)
        while at >= 0:
            found.append(at)
            at = raw.find(phrase, at + len(phrase))
    return np.sort(np.array(found, np.int64))


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Positions of characters of scripts that leave no space between words."""
    found = IDEOGRAPHS[data]
    if len(data) > 1:
        found[:-1] |= (data[:-1] == THAI_LAO[0]) & np.isin(data[1:], THAI_LAO[1])
    return np.flatnonzero(found)


def _in_long_runs(marked: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Which marked lines have at least ``least`` in a row in their text."""
    new = np.ones(len(marked), bool)
    new[1:] = (marked[1:] != marked[:-1]) | (text[1:] != text[:-1])
    run = np.cumsum(new) - 1
    return marked & (np.bincount(run)[run] >= least)


def judge(c: Chunk, rules: Rules) -> Judged:
    """Measure and judge all texts of a chunk and all their lines."""
    data = c.data
    start, end = words(c)
    text = c.text_of(start)
    hashes = span_hashes(data, start, end, fold=False)
    n_words = np.bincount(text, minlength=c.rows)

    breaks = np.flatnonzero(data == NEWLINE)
    line_start = np.sort(np.concatenate([c.bounds[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, c.bounds[1:]]))
    line_text = np.repeat(np.arange(c.rows), c.per_text(breaks) + 1)

    def per_line(at: np.ndarray) -> np.ndarray:
        return np.searchsorted(at, line_end) - np.searchsorted(at, line_start)

    def per_text(weights: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of, weights, minlength=c.rows).astype(np.int64)

    line_words = per_line(start)
    full = np.flatnonzero(line_words)
    raw = data.tobytes()
    same = (hash(raw[a:b]) for a, b in zip(line_start[full].tolist(), line_end[full].tolist()))  # compared in this task only
    lines = np.fromiter(same, np.int64, len(full)).view(np.uint64) ^ mix(line_text[full])
    order = np.argsort(lines, kind="stable")
    repeats = line_text[full][order[1:]][lines[order][1:] == lines[order][:-1]]

    first, grams = windows(hashes, text, 5)
    grams ^= mix(text[first])
    order = np.argsort(grams, kind="stable")
    equal = grams[order][1:] == grams[order][:-1]
    twice = np.zeros(len(grams), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + 5, -1)
    covered = np.cumsum(cover[:-1]) > 0

    symbols = np.flatnonzero(SYMBOLS[data])
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size = letters[end] - letters[start]
    measures = {
        "n_words": n_words, "word_chars": per_text(size, text), "n_symbols": c.per_text(symbols),
        "n_dup_lines": np.bincount(repeats, minlength=c.rows), "n_repeat_words": per_text(covered, text),
    }

    line_of_word = np.searchsorted(line_start, start, side="right") - 1
    stutter = np.bincount(line_of_word[1:][(hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])],
                          minlength=len(line_start))
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    sentence = per_line(np.flatnonzero(SENTENCE_MARKS[data])) > 0
    if data.size and data.max() >= 0x80:
        sentence |= per_line(_holds(data, OTHER_SENTENCE_MARKS)) > 0
    line_chars = letters[line_end] - letters[line_start]
    menu = (line_words <= rules.label_words) & (line_chars <= rules.label_chars)
    menu |= per_line(_holds(data, SEPARATORS)) >= rules.separators
    items = ~sentence & (line_words <= rules.item_words) & (line_chars <= rules.item_chars)
    menu[full] |= _in_long_runs(items[full], line_text[full], rules.items)
    notices = per_line(_holds(folded, BOILERPLATE))
    good = (line_words == 0) | (
        (sentence | ~menu)
        & (per_line(symbols) <= rules.max_line_symbols * line_words)
        & (stutter <= rules.max_line_stutter * line_words)
        & ((notices == 0) | (line_words > rules.notice_words * notices))
    )
    left = per_text(size * good[line_of_word], text)
    repetitive = measures["n_repeat_words"] > rules.max_repeat_share * n_words
    failed = (n_words < rules.min_words) | repetitive
    whole = left >= (1 - rules.max_lost_share) * measures["word_chars"]
    enough = n_words + c.per_text(_unspaced(data)) // rules.word_chars >= rules.min_words
    return Judged(measures, failed, whole & ~failed, whole & enough & ~repetitive & (n_words > 0), line_text, line_start, line_end, good)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Measures and verdict of every document, one row per row of ``docs``.

    Returns ``id_col``, the five measures, ``base_failed`` (one of the two document
    rules) and ``kept``.  A null or empty text has no words and is not kept.
    Repeated ids are judged row by row; other columns are ignored.
    """
    kind = dict(docs.dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column(1)):
                j = judge(c, rules)
                columns = [batch.column(0).slice(c.first, c.rows), *(pa.array(j.measures[m], pa.int64()) for m in MEASURES)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(j.base_failed), pa.array(j.kept)], [id_col, *MEASURES, "base_failed", "kept"])

    schema = f"`{id_col}` {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", base_failed boolean, kept boolean"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def clean_documents(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The documents worth keeping, without the lines that fail.

    Columns and their types stay as they are, whatever their names; only
    ``text_col`` changes.  Null and empty texts are not kept.  Unlike in the report, a text without
    spaces between its words has enough of them if it has enough characters.
    """
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column(place)):
                j = judge(c, rules)
                part = batch.slice(c.first, c.rows)
                columns = part.columns
                columns[place] = _good_lines(c, j, columns[place])
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(j.clean))

    return docs.mapInArrow(run, docs.schema)


def _good_lines(c: Chunk, j: Judged, texts: pa.Array) -> pa.Array:
    """The texts, rebuilt from their good lines where a line fails."""
    touched = np.unique(j.line_text[~j.line_good])
    if not len(touched):
        return texts
    out, raw = texts.to_pylist(), c.data.tobytes()
    for t in touched[j.clean[touched]]:
        lines = range(*np.searchsorted(j.line_text, [t, t + 1]))
        out[t] = b"\n".join(raw[j.line_start[i]:j.line_end[i]] for i in lines if j.line_good[i]).decode()
    return pa.array(out, texts.type)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document under ``root``."""
    return quality_report(spark.read.parquet(f"{root}/documents.parquet"))
