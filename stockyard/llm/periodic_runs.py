"""Find passages that repeat themselves over and over, such as text a model got stuck on.

A run is a stretch of consecutive words in which words ``period`` apart are identical, at
least ``repeats`` periods and ``least`` words long, that no neighbouring word extends. Its
period is the smallest one.

Most texts hold no run and are dismissed by counting. In a run every word occurs at least
``repeats`` times, so a word that is rarer in its segment of the text belongs to none and
splits the segment. Within the smaller segments more words become rare, which splits them
again, until nothing changes. Only the segments left are scanned for lags at which the text
repeats itself.

Words are runs of anything but white space, compared unchanged; texts are taken whole. A null
or empty text has no words and no runs. Rows are judged each on its own, so repeated rows and
missing ids do not matter.
"""
from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockyard.llm.shingles import sequences, word_hashes

TEXTS = 512          # texts handled at once
SCANNED = 8          # lags up to this one are scanned in full
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def split_by_frequency(words: np.ndarray, lengths: np.ndarray, repeats: int, least: int) -> list[tuple[int, int]]:
    """Segments (begin, end) that may hold runs, of texts of the given lengths laid end to end."""
    ids = np.unique(words, return_inverse=True)[1]
    places, segment = np.arange(len(words)), np.repeat(np.arange(len(lengths)), lengths)
    stable: list[tuple[int, int]] = []
    while len(places):
        _, which, counts = np.unique(segment * (len(words) + 1) + ids[places], return_inverse=True, return_counts=True)
        common = counts[which] >= repeats
        whole = np.bincount(segment, ~common) == 0          # segments that nothing splits any more
        places, old = places[common], segment[common]
        new = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(old) != 0)])[:len(places)]
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(places)))
        done = whole[old[first]]
        stable += [(int(places[f]), int(places[f] + n)) for f, n in zip(first[done], sizes[done]) if n >= least]
        on = np.repeat(~done & (sizes >= least), sizes)
        places, segment = places[on], (np.cumsum(new) - 1)[on]
    return stable


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are the same."""
    size, at = min(len(a), len(b)), 0
    step = 16
    while at < size:
        differ = np.flatnonzero(a[at:min(at + step, size)] != b[at:min(at + step, size)])
        if len(differ):
            return at + int(differ[0])
        at, step = min(at + step, size), 2 * step
    return size


def scan_lags(words: np.ndarray, repeats: int, least: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment.

    Short lags are compared at every word. A run with a longer period q repeats itself over
    more than 2q words, and so at some multiple of q; only these places are looked at, which
    takes about n log n steps for all lags together. Lags are taken by octaves: multiples of
    a period already found add nothing.
    """
    found: dict[tuple[int, int], int] = {}      # (begin, end) -> smallest period
    covered = np.zeros(len(words), np.int64)    # number of a run around each word, 0 for none
    periods = [1]                               # of the runs by number

    def add(begin: int, end: int, lag: int) -> None:
        if end - begin >= max(least, repeats * lag) and (begin, end) not in found:
            found[begin, end] = lag
            covered[begin:end] = len(periods)
            periods.append(lag)

    for lag in range(1, min(SCANNED, len(words) // repeats) + 1):
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for begin, end in zip(edges[::2], edges[1::2]):
            add(int(begin), int(end) + lag, lag)

    grams, low = sequences(words, SCANNED), SCANNED + 1
    while low * repeats <= len(words):
        lags = np.arange(low, min(2 * low - 1, len(words) // repeats) + 1)
        counts = (len(grams) - 1) // lags
        lag = np.repeat(lags, counts)
        place = lag * (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts))
        alike = grams[place] == grams[place + lag]
        lag, place = lag[alike], place[alike]
        known, beyond = covered[place], covered[place + lag + SCANNED - 1]
        new = (known == 0) | (known != beyond) | (lag % np.array(periods)[known] != 0)
        last, reach = 0, 0
        for q, at in zip(lag[new].tolist(), place[new].tolist()):
            if q == last and at < reach:
                continue
            begin = at - _equal_ahead(words[:at][::-1], words[:at + q][::-1])
            last, reach = q, at + _equal_ahead(words[at:], words[at + q:])
            add(begin, reach + q, q)
        low *= 2
    return [(begin, end - begin, lag) for (begin, end), lag in found.items()]


def find_periodic_runs(docs: DataFrame, repeats: int = 3, least: int = 24) -> DataFrame:
    """Runs of each of the ``docs`` (doc_id, text), and the text without their repetitions.

    Returns one row per input row: doc_id, n_words, ``runs`` by start and period, numbered in
    words from 0, and ``collapsed``: the words joined by one blank, without those that a run
    holds behind its first period.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, TEXTS) for i in range(0, batch.num_rows, TEXTS)):
                texts = part["text"].to_pylist()
                hashes = word_hashes(texts)
                lengths = np.array([len(h) for h in hashes])
                ends = np.cumsum(lengths)
                words = np.concatenate(hashes)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for begin, end in split_by_frequency(words, lengths, repeats, least):
                    doc = int(np.searchsorted(ends, begin, "right"))
                    offset = begin - int(ends[doc] - lengths[doc])
                    runs[doc] += [(offset + s, n, q) for s, n, q in scan_lags(words[begin:end], repeats, least)]
                kept = []
                for text, own in zip(texts, runs):
                    own.sort(key=lambda r: (r[0], r[2]))
                    parts = _WORD.findall(text or "")
                    if own:
                        gone = np.zeros(len(parts), bool)
                        for start, length, period in own:
                            gone[start + period:start + length] = True
                        parts = [w for w, g in zip(parts, gone.tolist()) if not g]
                    kept.append(" ".join(parts))
                rows = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lengths, pa.int64()), pa.array(rows, _RUNS), pa.array(kept, pa.string())],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, SCHEMA)
