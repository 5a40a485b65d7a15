"""Find stretches in which a text repeats itself word by word, such as stuck generators and copied menus.

A run is a stretch of words with a smallest period, at least four periods and
six words long, that can't be extended.  Every run of period ``q`` covers some
neighbouring multiples of ``q``, so those grid points alone are tried as seeds:
about ``n log n`` word comparisons for a text of ``n`` words.  From a seed the run
is measured with longest common extensions in both directions.

Extensions are read from a sorted sample of the suffixes.  The sampled positions
form a difference cover: for any two positions, both become sampled after the
same few steps.  Those few words are compared one by one, and what follows is a
range minimum over the common prefixes of neighbours in the sorted sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.llm.token_arrays import parts, split_words

#: Residues of the sampled positions: every difference modulo 13 occurs between two of them.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
#: Steps after which positions with two given residues are both sampled.
STEPS = np.array([[next(d for d in range(CYCLE) if {(i + d) % CYCLE, (j + d) % CYCLE} <= {*COVER.tolist()})
                   for j in range(CYCLE)] for i in range(CYCLE)])
LEAST_WORDS, LEAST_PERIODS = 6, 4
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class CommonExtensions:
    """Number of equal words that follow any two different positions of a sequence.

    ``words`` are numbers from 0; the last one has to occur only once.
    """

    def __init__(self, words: np.ndarray):
        top = int(words.max()) + 1
        blocks = -(-len(words) // CYCLE)
        self.words = np.concatenate([words, top + np.arange((blocks + 1) * CYCLE - len(words))])
        self._place = np.zeros(CYCLE, np.int64)
        self._place[COVER] = np.arange(len(COVER))
        starts = (np.arange(blocks)[:, None] * CYCLE + COVER).ravel()
        levels = [self._block_ranks(starts)]
        n, step = len(starts), len(COVER)
        while levels[-1].max() < n - 1:  # twice as many words at each level, until all suffixes differ
            after = np.zeros(n, np.int64)
            after[:-step] = levels[-1][step:] + 1
            levels.append(np.unique(levels[-1] * (n + 1) + after, return_inverse=True)[1])
            step *= 2
        self._rank = levels[-1]
        self._minima = self._range_minima(starts, levels)

    def _block_ranks(self, starts: np.ndarray) -> np.ndarray:
        """Rank of the first words of every sampled suffix, several words to a sorting key."""
        bits = int(self.words.max()).bit_length() or 1
        keys = []
        for first in range(0, CYCLE, 63 // bits):
            key = np.zeros(len(starts), np.int64)
            for k in range(first, min(first + 63 // bits, CYCLE)):
                key = key << bits | self.words[starts + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(starts), np.int64)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        rank = np.empty_like(new)
        rank[order] = np.cumsum(new)
        return rank

    def _range_minima(self, starts: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Row k: the least common prefix of 2^k neighbouring pairs in the sorted sample."""
        order = np.argsort(self._rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels))):
            same = levels[k][a] == levels[k][b]
            common += same * (CYCLE << k)
            a += same * (len(COVER) << k)
            b += same * (len(COVER) << k)
        common += self._compare(starts[a], starts[b], np.full(len(a), CYCLE))
        rows = [common]
        while 2 << len(rows) - 1 <= len(common):
            half, last = 1 << len(rows) - 1, rows[-1]
            rows.append(np.concatenate([np.minimum(last[:-half], last[half:]), last[-half:]]))
        return np.stack(rows)

    def _compare(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, at most ``limit``."""
        count, open_ = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for k in range(int(limit.max(initial=0))):
            open_ &= (k < limit) & (self.words[i + k * open_] == self.words[j + k * open_])
            count += open_
        return count

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = STEPS[i % CYCLE, j % CYCLE]
        out = self._compare(i, j, steps)
        met = out == steps
        a, b = ((p + steps)[met] for p in (i, j))
        inside = np.maximum(a, b) < len(self._rank) // len(COVER) * CYCLE
        a, b = (self._rank[p // CYCLE * len(COVER) + self._place[p % CYCLE]] for p in (a[inside], b[inside]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        k = np.frexp(high - low)[1] - 1  # the largest power of two in the range
        out[np.flatnonzero(met)[inside]] += np.minimum(self._minima[k, low], self._minima[k, high - (1 << k)])
        return out


def seeds(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points and periods where four points in a row hold the same word; ``longest`` is the longest text."""
    points, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in range(1, longest // LEAST_PERIODS + 1):
        grid = words[::q]
        same = grid[1:] == grid[:-1]
        hit = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(hit):
            points.append(hit * q)
            periods.append(np.full(len(hit), q))
    return np.concatenate(points), np.concatenate(periods)


def runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, by text, start and period.

    ``words`` are the numbered words of all texts; text k has those from ``bounds[k]`` up to ``bounds[k + 1]``.
    """
    lengths = np.diff(bounds)
    point, period = seeds(words, int(lengths.max(initial=0)))
    text = np.searchsorted(bounds, point, "right") - 1
    inside = point + 3 * period < bounds[text + 1]
    point, period, text = point[inside], period[inside], text[inside]
    if not len(point):
        return text, point, point, period
    # only texts with seeds are indexed, each with an end mark of its own
    own, text = np.unique(text, return_inverse=True)
    ends = np.cumsum(lengths[own] + 1)
    begins = ends - lengths[own] - 1
    number = np.concatenate([np.append(words[bounds[t]:bounds[t + 1]], -1 - k) for k, t in enumerate(own)])
    number = np.unique(number, return_inverse=True)[1]
    number[ends - 1] = number.max() + 1 + np.arange(len(own))
    point = point - bounds[own][text] + begins[text]
    onward = CommonExtensions(number)(point, point + period)
    n = len(number)
    back = CommonExtensions(np.append(number[::-1], number.max() + 1))(n - point, n - point - period)
    start, length = point - back, back + onward + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period, text = start[long], length[long], period[long], text[long]
    # a stretch is found for its smallest period and for multiples of that
    order = np.lexsort((period, length, start))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(start[order]) != 0) | (np.diff(length[order]) != 0)
    keep = order[first]
    keep = keep[np.lexsort((period[keep], start[keep]))]
    return own[text[keep]], start[keep] - begins[text[keep]], length[keep], period[keep]


def _describe(texts: pa.Array) -> pa.StructArray:
    found, bounds = split_words(texts)
    text, start, length, period = runs(found.dictionary_encode().indices.to_numpy().astype(np.int64), bounds)
    covered = np.zeros(len(found) + 1, np.int64)
    np.add.at(covered, bounds[text] + start + period, 1)
    np.add.at(covered, bounds[text] + start + length, -1)
    kept = np.cumsum(covered)[:-1] == 0
    kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), found.filter(pa.array(kept))), " ")
    of_text = np.searchsorted(text, np.arange(len(texts) + 1))
    rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(_RUNS.value_type))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), rows), collapsed],
        ["n_words", "runs", "collapsed"])


def repeated_stretches(text: Column) -> Column:
    """``n_words``, ``runs`` (start, length and period in words) and ``collapsed``, the text with each run cut to one period.

    Words are separated by ASCII white space, and one space joins those that
    stay.  Runs may overlap; a word goes if any run has it after its first
    period.  A NULL, empty or blank text has no words and no runs.
    """

    @F.arrow_udf("struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_describe(part) for part in parts(texts)] or [_describe(texts)])

    return described(text)


def run_report(documents: DataFrame) -> DataFrame:
    """Number of runs, the run with the most repetitions, and digests of all runs and of the collapsed text, per document.

    Of equally repetitive runs the first counts.  A text without runs has NULLs for it.
    Repeated rows are judged each; other columns are ignored.
    """
    found = documents.select("doc_id", repeated_stretches(F.col("text")).alias("found"))
    best = F.array_max(F.transform("found.runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r["length"].alias("length"))))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", *[
        r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n")))
    named = found.withColumn("best", best)
    return named.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.shorter")).alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
