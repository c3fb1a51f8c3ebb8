"""Find and remove training documents that hold passages of a benchmark.

The words of a shard of documents are put into a suffix array; every suffix of every benchmark item is
then binary-searched in it, which yields each verbatim match with its place.  A match is a run of at
least ``window`` words that an item and a document share, or a whole item of fewer words.  Where an item
repeats a window, a match may go on from any of its copies, so repeated words never make more matches than
the document has words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z, compared by 64-bit
hashes.  Null and empty texts have no words: such documents are clean and such items match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.columns import packed, unused_name
from pickwise.llm.stored import stored
from pickwise.llm.text import WORD_BYTES, hashes, pieces, spans
from pickwise.session import ship_package

#: Bytes of text under one suffix array.
SHARD_BYTES = 2 << 20
#: Benchmark text is searched in blocks of about this many characters, a few blocks in one pass.
BLOCK_CHARS, BLOCKS_A_PASS = 4_000_000, 4


@dataclass
class Suffixes:
    """The suffixes of a block of benchmark items that a match can begin with."""

    words: np.ndarray    # hashes of all items' words
    starts: np.ndarray   # first word of each suffix
    lengths: np.ndarray  # words that must match
    items: np.ndarray    # item of each suffix
    names: list[str | None]


def _words(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in pieces(column, limit):
        starts, ends, first = spans(data, offsets, WORD_BYTES)
        yield row, hashes(data, starts, ends, lower=True), first


def item_suffixes(names: list[str | None], texts: pa.Array, window: int) -> Suffixes:
    words, starts, lengths, items, at = [], [], [], [], 0
    for row, found, first in _words(texts, SHARD_BYTES):
        for i, (a, b) in enumerate(zip(first[:-1], first[1:]), row):
            if b > a:
                own = np.arange(a, max(a, b - window) + 1)
                starts.append(own + at)
                lengths.append(np.full(len(own), min(window, b - a)))
                items.append(np.full(len(own), i))
        words.append(found)
        at += len(found)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Suffixes(join(words), join(starts), join(lengths), join(items), names)


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of their next ``depth`` ids, by doubling the sorted length."""
    rank, sorted_to = ids.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while sorted_to < depth:
        key = rank * (int(rank.max()) + 2)
        key[:-sorted_to] += rank[sorted_to:] + 1
        order = np.argsort(key)
        in_order = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
        sorted_to *= 2
        if rank[order[-1]] == len(rank) - 1:
            break
    return order


def _bound(order: np.ndarray, ids: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray,
           target: np.ndarray, right: bool) -> np.ndarray:
    """For each range low..high of the suffix array, where ``target`` goes among the ids at ``offset``."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        found = ids[order[middle] + offset]
        after = found <= target[open_] if right else found < target[open_]
        low[open_[after]] = middle[after] + 1
        high[open_[~after]] = middle[~after]
    return low


def search(suffixes: Suffixes, words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places where a suffix's required words stand: (suffix, word, whether its item repeats those words).

    Of suffixes of one item whose required words are equal, only the first is listed.
    ``words`` are the shard's word hashes and ``first`` the first word of each document and the end.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    if not len(words) or not len(suffixes.starts):
        return none
    known, ids = np.unique(words, return_inverse=True)
    # Documents are parted by an id that no word has; `window` of them at the end stop reads past it.
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    text = np.zeros(len(words) + len(first) - 1 + window, np.int64)
    place = np.arange(len(words)) + row
    text[place] = ids + 1
    order = suffix_array(text[:len(text) - window], window)

    at = np.minimum(np.searchsorted(known, suffixes.words), len(known) - 1)
    wanted = np.where(known[at] == suffixes.words, at + 1, -1)
    live = np.arange(len(suffixes.starts))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    for offset in range(window):
        going = suffixes.lengths[live] > offset
        if not going.any():
            break
        target = wanted[suffixes.starts[live[going]] + offset]
        a = _bound(order, text, offset, low[going], high[going], target, False)
        b = _bound(order, text, offset, a, high[going], target, True)
        low[going], high[going] = a, b
        kept = low < high
        live, low, high = live[kept], low[kept], high[kept]
    if not len(live):
        return none
    # Equal words have the same range in the array.
    by = np.lexsort((live, low, suffixes.items[live]))
    item, low, high, live = suffixes.items[live[by]], low[by], high[by], live[by]
    begin = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (low[1:] != low[:-1])))
    repeated = np.diff(np.append(begin, len(live))) > 1
    low, high, live = low[begin], high[begin], live[begin]
    counts = high - low
    suffix = np.repeat(live, counts)
    at = order[np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())]
    return suffix, np.searchsorted(place, at), np.repeat(repeated, counts)


_MATCHES = "struct<n_words: bigint, matches: array<struct<item: string, start: bigint, words: bigint>>>"


def _find(text: Column, shared, window: int) -> Column:
    """Word count of each text, and its longest matches with the items of one block."""

    @F.arrow_udf(_MATCHES)
    def find(column: pa.Array) -> pa.Array:
        suffixes: Suffixes = shared.value
        out: list[dict] = []
        for row, words, first in _words(column, SHARD_BYTES):
            out += [{"n_words": n, "matches": []} for n in np.diff(first).tolist()]
            suffix, word, repeated = search(suffixes, words, first, window)
            if not len(suffix):
                continue
            doc = np.searchsorted(first, word, "right") - 1
            item, length = suffixes.items[suffix], suffixes.lengths[suffix]
            # Windows that follow each other in both texts belong to one longer match.
            shift = word - suffixes.starts[suffix]
            by = np.lexsort((word, item, doc))
            doc, item, length, shift, word, repeated = (x[by] for x in (doc, item, length, shift, word, repeated))
            new = np.ones(len(by), bool)
            new[1:] = ((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (word[1:] != word[:-1] + 1)
                       | ((shift[1:] != shift[:-1]) & ~repeated[1:] & ~repeated[:-1]))
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(by)) - 1
            for i, j in zip(begin, end):
                out[row + doc[i]]["matches"].append({
                    "item": suffixes.names[item[i]], "start": int(word[i] - first[doc[i]]),
                    "words": int(word[j] - word[i] + length[j])})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(
            [("item", pa.string()), ("start", pa.int64()), ("words", pa.int64())])))]))

    return find(text)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``matches`` (item, first word, words) and ``contaminated``.

    Columns of those names are replaced.  Every row is returned.  Items with a null id match as others
    do, with a null ``item``.
    """
    ship_package(docs.sparkSession)
    found = unused_name(docs, "found")
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    out = docs.withColumns({"n_words": F.lit(0).cast("long"),
                            "matches": F.array().cast("array<struct<item: string, start: bigint, words: bigint>>")})
    for begin in range(0, blocks, BLOCKS_A_PASS):
        if begin:  # so that no worker holds the items of more than one pass
            out = stored(out, "contamination")
        for block in range(begin, min(blocks, begin + BLOCKS_A_PASS)):
            rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
            suffixes = item_suffixes(rows["item"].to_pylist(), rows["text"].combine_chunks(), window)
            shared = docs.sparkSession.sparkContext.broadcast(suffixes)  # one block of bounded size
            out = (out.withColumn(found, _find(F.col(text), shared, window))
                   .withColumns({"n_words": F.col(f"{found}.n_words"), "matches": F.concat("matches", f"{found}.matches")})
                   .drop(found))
    return out.withColumn("contaminated", F.size("matches") > 0)


def contamination_report(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = 10) -> DataFrame:
    """Per document: words, words inside matches, and how many and which items it holds."""
    marked = mark_contamination(docs, benchmark, window=window)
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m.start, m.start + m.words - 1))))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item), lambda i: i.isNotNull())))
    return marked.select(
        key, "n_words", F.size(hit).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, shortest: int = 8) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item.

    Matches of fewer than ``shortest`` words, which only items that short have, don't count: such words stand in
    clean texts too.
    """
    marked = mark_contamination(packed(docs, "text"), benchmark, window=window)
    return marked.where(~F.exists("matches", lambda m: m.words >= shortest)).select("packed.*")
