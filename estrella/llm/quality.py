"""Line-first cleaning of documents.

Rules for punctuation, navigation and boilerplate judge each line on its own; lines
that fail are removed, and a document is rejected when the removed lines held more
than a set share of its text. Two rules on the whole document run first: a minimum
number of words, and a limit on words in repeated passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.text_blocks import TextBlock, blocks, shingle_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# A line fails the punctuation rule above this many noise marks per word.
MAX_MARKS_PER_WORD = 0.4
# A line is navigation when it has this many menu separators, one per three words at least:
# | anywhere, the others only as words of their own.
MIN_SEPARATORS = 3
SEPARATORS = [mark.encode() for mark in (">", "/", "·", "•", "›", "»", "→")]
# So are this many lines in a row, each of a few short words and without a sentence's end.
MENU_LINES = 5
MENU_WORDS = 3
MENU_BYTES = 40
SENTENCE_ENDS = [mark.encode() for mark in (".", "!", "?", ":", ";", ",", "\"", ")", "…", "»", "”", "“", "’", "。", "！", "？", "、", "，")]
# Boilerplate notices are short lines that contain one of these phrases.
BOILERPLATE_WORDS = 40
BOILERPLATE = re.compile("|".join([
    # English
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies",
    r"enable javascript|subscribe to our|sign up for our|skip to (?:main )?content",
    r"licensed under|released under the|share (?:this )?on (?:facebook|twitter)",
    # Spanish and Portuguese
    r"todos (?:los derechos reservados|os direitos reservados)|pol(?:í|i)tica de (?:privacida(?:d|de)|cookies)",
    r"aceptar (?:todas )?(?:las )?cookies|aceitar (?:todos )?(?:os )?cookies|(?:condiciones|termos) de uso|suscr(?:í|i)bete a",
    # French
    r"tous droits r(?:é|É|e)serv(?:é|É|e)s|politique de confidentialit(?:é|É|e)|accepter (?:tous )?les cookies",
    r"conditions (?:générales )?d['’]utilisation|abonnez-vous (?:à|a) notre",
    # German
    r"alle rechte vorbehalten|datenschutzerkl(?:ä|Ä|ae)rung|nutzungsbedingungen|cookies akzeptieren|newsletter abonnieren",
]).encode(), re.IGNORECASE)
MAX_LOST = 0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NOISE = _SYMBOL.copy()
_NOISE[list(b"!~^=_\\{}")] = True
_NOISE[ord("|")] = False

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, n_failed_lines long, lost_share double, kept boolean, clean_text string")


def _range_sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[ends] - sums[starts]


def _repeated(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its key occur again in the same text; is this a later occurrence."""
    order = np.lexsort((keys, texts))
    k, t = keys[order], texts[order]
    same = np.zeros(len(k) + 1, dtype=bool)
    same[1:-1] = (k[1:] == k[:-1]) & (t[1:] == t[:-1])
    again, later = np.zeros(len(k), dtype=bool), np.zeros(len(k), dtype=bool)
    again[order], later[order] = same[1:] | same[:-1], same[:-1]
    return again, later


def _ends_with(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: list[bytes], alone: bool = False) -> np.ndarray:
    """Which spans end with one of the marks, or with ``alone`` are nothing else."""
    found = np.zeros(len(starts), dtype=bool)
    for mark in marks:
        size = ends - starts
        at = np.flatnonzero(size == len(mark) if alone else size >= len(mark))
        for i, byte in enumerate(reversed(mark), 1):
            at = at[data[ends[at] - i] == byte]
        found[at] = True
    return found


def _menu_runs(short: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Lines within MENU_LINES or more short lines in a row of one text."""
    new = np.ones(len(short), dtype=bool)
    new[1:] = (short[1:] != short[:-1]) | (texts[1:] != texts[:-1])
    run = np.cumsum(new) - 1
    return short & (np.bincount(run, minlength=1)[run] >= MENU_LINES)


def judge(block: TextBlock, max_lost: float = MAX_LOST) -> dict[str, np.ndarray]:
    """Counts, failed lines and verdict of every text of a block."""
    data, n = block.data, block.count
    starts, ends = block.words()
    owner = block.text_of(starts)
    n_words = np.bincount(owner, minlength=n)
    letters = (data & 0xC0) != 0x80  # one per code point
    char_of_word = _range_sums(letters, starts, ends)

    # Words inside repeated windows: a window's key holds its text's border only if it stays inside.
    in_window = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW:
        keys = shingle_hashes(block.separate_hashes(starts, ends), WINDOW)
        whole = np.flatnonzero(owner[:len(keys)] == owner[WINDOW - 1:])
        again, _ = _repeated(keys[whole], owner[whole])
        hit = whole[again]
        np.add.at(in_window, hit, 1)
        np.add.at(in_window, hit + WINDOW, -1)
    n_repeat = np.bincount(owner[np.cumsum(in_window)[:-1] > 0], minlength=n)

    line_start, line_end = block.lines()
    first = np.searchsorted(starts, line_start)
    line_words = np.searchsorted(starts, line_end) - first
    filled = line_words > 0
    line_start, line_end, line_words = line_start[filled], line_end[filled], line_words[filled]
    line_owner = block.text_of(line_start)
    _, later = _repeated(block.separate_hashes(line_start, line_end), line_owner)

    noisy = _range_sums(_NOISE[data], line_start, line_end) > MAX_MARKS_PER_WORD * line_words
    separators = _range_sums(data == ord("|"), line_start, line_end)
    first = first[filled]
    separators += _range_sums(_ends_with(data, starts, ends, SEPARATORS, alone=True), first, first + line_words)
    menu = (separators >= MIN_SEPARATORS) & (3 * separators >= line_words)
    final = ends[first + line_words - 1]
    short = (line_words <= MENU_WORDS) & (final - starts[first] <= MENU_BYTES)
    menu |= _menu_runs(short & ~_ends_with(data, starts[first], final, SENTENCE_ENDS), line_owner)
    notice = np.zeros(len(line_start), dtype=bool)
    for i in np.flatnonzero(line_words <= BOILERPLATE_WORDS):
        notice[i] = BOILERPLATE.search(data[line_start[i]:line_end[i]].tobytes()) is not None
    failed = noisy | menu | notice

    word_chars = np.bincount(owner, weights=char_of_word, minlength=n).astype(np.int64)
    in_failed = np.zeros(len(data) + 1, np.int64)
    np.add.at(in_failed, line_start[failed], 1)
    np.add.at(in_failed, line_end[failed], -1)
    gone = np.cumsum(in_failed)[:-1] > 0
    lost = np.bincount(owner, weights=char_of_word * gone[starts], minlength=n) / np.maximum(word_chars, 1)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": block.per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=n), "n_repeat_words": n_repeat,
        "base_failed": base_failed, "n_failed_lines": np.bincount(line_owner[failed], minlength=n),
        "lost_share": lost, "kept": ~base_failed & (lost <= max_lost),
        "_failed_spans": np.stack([line_start[failed], line_end[failed]], axis=1),
    }


def _clean_texts(block: TextBlock, spans: np.ndarray) -> list[str]:
    """Each text without its failed lines and their line feeds."""
    keep = np.ones(len(block.data), dtype=bool)
    for start, end in spans:
        keep[start:end + 1] = False
    # The removed line feed must belong to the same text.
    borders = block.bounds[1:-1]
    borders = borders[borders < len(keep)]
    ends = set(spans[:, 1].tolist()) if len(spans) else set()
    starts = set(spans[:, 0].tolist()) if len(spans) else set()
    for b in borders.tolist():
        if b in ends and b not in starts:
            keep[b] = True
    return [block.data[a:b][keep[a:b]].tobytes().decode("utf-8")
            for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())]


def clean_lines(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                with_text: bool = True, max_lost: float = MAX_LOST) -> DataFrame:
    """Judge every document and return its ``keep`` columns, counts, verdict and cleaned text.

    Words are runs of bytes other than space and tab to carriage return. A null or
    empty text has no words and fails the minimum. With ``with_text=False`` the
    cleaned text is null. Each document is judged alone, in its own task, so equal
    rows get equal results and no rows move between tasks. A ``keep`` column with the
    name of a result column is returned as ``input_<name>``.
    """
    results = {f.split()[0].lower() for f in SCHEMA.split(",")}
    kept_names = {c: f"input_{c}" if c.lower() in results else c for c in keep}
    columns = list(kept_names.values())
    source = docs.select(*[F.col(c).alias(name) for c, name in kept_names.items()], F.col(text).cast("string").alias("_text"))
    kept_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in blocks(batches, "_text"):
            found = judge(block, max_lost)
            spans = found.pop("_failed_spans")
            clean = _clean_texts(block, spans) if with_text else [None] * block.count
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], *(pa.array(v) for v in found.values()), pa.array(clean, pa.string())],
                names=[*columns, *found, "clean_text"])

    return source.mapInArrow(run, f"{kept_fields}, {SCHEMA}")


def document_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether cleaning keeps it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return clean_lines(docs, with_text=False).drop("clean_text")
