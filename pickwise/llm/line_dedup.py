"""Delete passages of whole lines that stood earlier in the corpus.

Winnowing: in every shortest run of lines with at least ``min_words`` words, the line with the smallest
hash is the run's fingerprint.  The same run picks the same line wherever it stands, and neighbouring runs
mostly pick the same one, so there are far fewer fingerprints than runs.  Each fingerprint is joined to the
first place where that line is one, and the match is extended line by line in both directions, as far as the
runs that picked it reach.  Runs outside the match, as when a common line stands in several passages, are
then compared with each other as a whole.  Lines of later copies are deleted.

The result is that of comparing everything: a line goes if it lies in a run of ``min_words`` words or more
that also begins at an earlier place.  Places are ordered by key, then by position, and may overlap, so a
line that is repeated on and on stays once.  Blank lines are skipped in comparisons and never deleted.  Rows
that agree in key and text count as one document and get the same result.  Null and empty texts stay as
they are; null keys come first in the order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.columns import unused_name
from pickwise.llm.stored import remove_stored, stored
from pickwise.llm.text import byte_kinds, hashes, pieces, spans
from pickwise.session import ship_package

_LINE_BYTES = byte_kinds(bytes(b for b in range(256) if b != 10))
_BLANKS = " \t\n\r\x0b\x0c"
_SPACED_BYTES = byte_kinds(bytes(b for b in range(256) if b not in _BLANKS.encode()))
_INDEX_BITS = 24
#: A fingerprint's hash and line, the lines of all runs that picked it, its own position among them, and those runs.
_PRINT = pa.struct([("value", pa.int64()), ("line", pa.int32()), ("at", pa.int32()), ("lines", pa.list_(pa.int64())),
                    ("starts", pa.list_(pa.int32())), ("stops", pa.list_(pa.int32()))])


def _runs(words: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs (begin, stop) with ``min_words`` words from every line on and up to every line.

    ``first`` is the first line of each document and the end.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    stop = np.searchsorted(total, total[:-1] + min_words)
    begin = np.searchsorted(total, total[1:] - min_words, "right") - 1
    onward, back = stop <= first[1:][row], begin >= first[:-1][row]
    runs = np.unique(np.column_stack([np.concatenate([lines[onward], begin[back]]),
                                      np.concatenate([stop[onward], lines[back] + 1])]), axis=0)
    return runs[:, 0], runs[:, 1]


def _picked(hashed: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The line with the smallest hash in each run, the first one of equals."""
    # The upper bits order the lines of a run, the lower ones tell which line it was.
    low = np.uint64((1 << _INDEX_BITS) - 1)
    ranked = hashed & ~low | np.arange(len(hashed), dtype=np.uint64) & low
    bounds = np.column_stack([begin, stop]).ravel()
    least = np.minimum.reduceat(np.append(ranked, np.uint64(0)), bounds)[::2]
    return begin + ((least & low).astype(np.int64) - begin) % (1 << _INDEX_BITS)


def _ranges(begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of all ranges, one range after the other."""
    size = stop - begin
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _listed(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def _fingerprints(text: Column, min_words: int) -> Column:
    """The fingerprints of each text; lines are counted without blank ones."""

    @F.arrow_udf("array<struct<value: bigint, line: int, at: int, lines: array<bigint>, starts: array<int>, stops: array<int>>>")
    def fingerprints(column: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(_PRINT))]
        for _, data, offsets in pieces(column):
            start, end, first = spans(data, offsets, _LINE_BYTES)
            word = spans(data, offsets, _SPACED_BYTES)[0]
            words = np.searchsorted(word, end) - np.searchsorted(word, start)
            filled = words > 0
            first = np.concatenate([[0], np.cumsum(filled)])[first]
            hashed = hashes(data, start[filled], end[filled])
            begin, stop = _runs(words[filled], first, min_words)
            if not len(begin):
                out.append(_listed(np.zeros(len(first) - 1, int), pa.array([], _PRINT)))
                continue
            picked = _picked(hashed, begin, stop)
            by = np.argsort(picked, kind="stable")
            begin, stop = begin[by], stop[by]
            line, at, runs = np.unique(picked[by], return_index=True, return_counts=True)
            low, high = np.minimum.reduceat(begin, at), np.maximum.reduceat(stop, at)
            shift = np.repeat(low, runs)
            row = np.searchsorted(first, line, "right") - 1
            prints = pa.StructArray.from_arrays([
                pa.array(hashed[line].view(np.int64)), pa.array((line - first[row]).astype(np.int32)), pa.array((line - low).astype(np.int32)),
                _listed(high - low, pa.array(hashed[_ranges(low, high)].view(np.int64))),
                _listed(runs, pa.array((begin - shift).astype(np.int32))), _listed(runs, pa.array((stop - shift).astype(np.int32)))],
                fields=list(_PRINT))
            out.append(_listed(np.bincount(row, minlength=len(first) - 1), prints))
        return pa.concat_arrays(out)

    return fingerprints(text)


def _equal_at_first(a: Column, b: Column) -> Column:
    """How many elements two arrays share before they first differ."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """(row, cut): for documents with later repeats, the lines to delete, counted from 0 without blank lines.

    ``row`` is :func:`row_id` of the document.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.where(F.length(text) > 0).select(
        F.col(key).alias("k"), row_id(key, text).alias("row"), F.explode(_fingerprints(F.col(text), min_words)).alias("p"))
        .select("k", "row", "p.*"), "line-dedup")
    first = (prints.groupBy("value").agg(F.min(F.struct("k", "row", "line", "at", "lines")).alias("f"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    before = lambda lines, at: F.reverse(F.slice(lines, 1, at))
    onward = lambda lines, at: F.slice(lines, at + 1, F.size(lines))
    matched = (prints.join(first, "value").where("row <> f.row or line <> f.line")
               .withColumn("low", F.col("at") - _equal_at_first(before(F.col("lines"), F.col("at")), before(F.col("f.lines"), F.col("f.at"))))
               .withColumn("high", F.col("at") + _equal_at_first(onward(F.col("lines"), F.col("at")), onward(F.col("f.lines"), F.col("f.at")))))
    # A match counts if it holds a whole run.  Runs that it doesn't hold are left to be compared as a whole.
    runs = F.arrays_zip("starts", "stops")
    outside = F.filter(runs, lambda r: (r.starts < F.col("low")) | (r.stops > F.col("high")))
    part = lambda begin, stop, run: F.struct(
        (F.col("line") - F.col("at") + begin).alias("begin"), (F.col("line") - F.col("at") + stop).alias("stop"), run.cast("long").alias("run"))
    found = F.concat(
        F.when(F.size("outside") < F.size("starts"), F.array(part(F.col("low"), F.col("high"), F.lit(None)))).otherwise(F.array()),
        F.transform("outside", lambda r: part(r.starts, r.stops, F.xxhash64(F.slice("lines", r.starts + 1, r.stops - r.starts)))))
    places = stored(matched.withColumn("outside", outside).select("k", "row", F.explode(found).alias("p")).select("k", "row", "p.*"),
                    "line-dedup")
    remove_stored(prints)
    whole = places.where("run is not null")
    earliest = (whole.groupBy("run").agg(F.min(F.struct("k", "row", "begin")).alias("f"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    again = whole.join(earliest, "run").where("row <> f.row or begin <> f.begin")
    lines = F.flatten(F.transform(F.collect_set(F.struct("begin", "stop")), lambda r: F.sequence(r.begin, r.stop - 1)))
    return (places.where("run is null").select("row", "begin", "stop").unionByName(again.select("row", "begin", "stop"))
            .groupBy("row").agg(F.array_sort(F.array_distinct(lines)).alias("cut")))


def row_id(key: str, text: str) -> Column:
    """A 64-bit number for a document's key and text."""
    return F.xxhash64(F.col(key), F.col(text))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, and ``n_lines_cut``.

    Every row and column is kept; a document that repeats earlier ones entirely keeps an empty text.
    """

    @F.arrow_udf("string")
    def without(column: pa.Array, cut: pa.Array) -> pa.Array:
        out = []
        for value, numbers in zip(column, cut):
            gone, at, kept = set(numbers.as_py()), -1, []
            for line in value.as_py().split("\n"):
                filled = bool(line.strip(_BLANKS))
                at += filled
                if not filled or at not in gone:
                    kept.append(line)
            out.append("\n".join(kept))
        return pa.array(out, pa.string())

    # The cuts travel in columns whose names no input column has.
    row, cut = (unused_name(docs, name) for name in ("row", "cut"))
    cuts = repeated_lines(docs, key, text, min_words).withColumnsRenamed({"row": row, "cut": cut})
    joined = docs.withColumn(row, row_id(key, text)).join(cuts, row, "left")
    whole = joined.where(F.col(cut).isNull()).withColumn("n_lines_cut", F.lit(0))
    changed = joined.where(F.col(cut).isNotNull()).withColumns({
        text: without(F.col(text), F.col(cut)), "n_lines_cut": F.size(cut)})
    return whole.unionByName(changed).select(*(c for c in docs.columns if c != "n_lines_cut"), "n_lines_cut")
