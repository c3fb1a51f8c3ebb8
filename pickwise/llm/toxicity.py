"""Toxicity scores from a learned lexicon, found again in misspelled form, and weighed by the words around.

1. The lexicon comes from labelled texts: word beginnings that stand in far more toxic texts than chance allows.
2. The lexicon's trie is intersected with Levenshtein automata.  Read letter by letter, a word leads from state to
   state, where a state is every place in the trie that some few edits could have led to.  Words that begin with a
   term, or are within its edits, come out; most others die after a few letters.
3. Each hit gets a score for its window: a hit between quotation marks, or beside words that clean texts use around
   such terms, counts for less.
4. A small network turns the sums of the hits, and the text's length, into a probability.  It also learns from toxic
   texts whose hits are taken for misspelled ones, since labelled texts may hold few of these.

Null and empty texts have no hits.  Without labels of both classes every score is the share of toxic labels.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pickwise.llm.quality import fit
from pickwise.llm.text import WORD_BYTES, hashes, pieces, spans
from pickwise.session import ship_package

#: Lengths of the word beginnings that can become terms, and toxic texts that a term needs.
SHORTEST, LONGEST, LEAST_TEXTS = 3, 16, 3
#: Words on each side of a hit that its window takes in.
WINDOW = 5
#: Characters that are worked on at a time; longer texts are cut between words.
BLOCK = 1 << 18
#: Digits that stand for letters in disguised words.
LOOKALIKES = dict(zip("013457", "oieast"))
QUOTES = "\"“”„‟«»‹›「」"


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@F.arrow_udf(LongType())
def _likeness(column: pa.Array) -> pa.Array:
    """The smallest hash of a text's word pairs: near copies mostly share it, other texts rarely do."""
    out = np.zeros(len(column), np.uint64)
    for row, data, offsets in pieces(column):
        starts, ends, first = spans(data, offsets, WORD_BYTES)
        words = hashes(data, starts, ends)
        pairs = words * np.uint64(3) + np.append(words[1:], np.uint64(0))
        pairs = (pairs ^ (pairs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            out[row + some] = np.minimum.reduceat(pairs, first[some])
    return pa.array(out.view(np.int64))


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each character of the basic plane: 1 in words, 2 for quotation marks, 3 for white space, else 0."""
    kinds = np.array([1 if chr(i).isalnum() else 3 if chr(i).isspace() else 0 for i in range(1 << 16)], np.uint8)
    kinds[[ord(c) for c in QUOTES]] = 2
    return kinds


class Lexicon:
    """Terms with weights, and the automaton that finds them.

    ``terms`` maps a term to its weight; words that begin with it are hits.  Terms in ``whole`` are also found with
    :func:`edits_allowed` edits (a letter more, less, other, or two swapped) in words that aren't in ``known``.  The first
    letter must be right.
    """

    def __init__(self, terms: dict[str, float], whole: set[str] = frozenset(), known: set[str] = frozenset()):
        self.known = known
        self.kids, self.weight, self.edits, self.below = [{}], [0.0], [0], [0]
        letters = {}
        for term, weight in terms.items():
            at, edits = 0, edits_allowed(term) if term in whole else 0
            for c in term:
                c = letters.setdefault(LOOKALIKES.get(c, c), len(letters) + 1)
                if c not in self.kids[at]:
                    self.kids[at][c] = len(self.kids)
                    for column, empty in ((self.kids, {}), (self.weight, 0.0), (self.edits, 0), (self.below, 0)):
                        column.append(empty)
                at = self.kids[at][c]
                self.below[at] = max(self.below[at], edits)
            self.weight[at], self.edits[at] = max(weight, self.weight[at]), max(edits, self.edits[at])
        self.letter = np.zeros(1 << 16, np.int64)
        for c, i in letters.items():
            self.letter[ord(c) & 0xFFFF] = i
        for digit, c in LOOKALIKES.items():
            self.letter[ord(digit)] = letters.get(c, 0)
        # State 0 is dead, state 1 is the start.
        self.states, self.number = [frozenset(), frozenset({(0, 0, 0)})], {frozenset(): 0}
        self.next = np.full((64, len(letters) + 1), -1)
        self.next[0] = 0
        self.begins, self.near = np.zeros(64), np.zeros(64)

    def _step(self, places: frozenset, c: int) -> frozenset:
        """Where letter ``c`` leads: (trie node, edits so far, letter still owed by a swap)."""
        out = {}
        todo = []
        for node, edits, owed in places:
            if owed:
                if owed == c:
                    todo.append((node, edits, 0))
                continue
            if c in self.kids[node]:
                todo.append((self.kids[node][c], edits, 0))
            if node:
                todo.append((node, edits + 1, 0))
                for first, child in self.kids[node].items():
                    todo.append((child, edits + 1, 0))
                    if c in self.kids[child]:
                        todo.append((self.kids[child][c], edits + 1, first))
        while todo:
            node, edits, owed = todo.pop()
            if edits > self.below[node] or out.get((node, owed), 9) <= edits:
                continue
            out[node, owed] = edits
            if not owed:  # letters left out
                todo.extend((child, edits + 1, 0) for child in self.kids[node].values())
        return frozenset((node, edits, owed) for (node, owed), edits in out.items())

    def _learn(self, state: int, c: int) -> None:
        """Work out one transition when it is first needed."""
        places = self._step(self.states[state], c)
        if places not in self.number:
            n = self.number[places] = len(self.states)
            self.states.append(places)
            if n == len(self.next):
                self.next = np.vstack([self.next, np.full_like(self.next, -1)])
                self.begins, self.near = np.append(self.begins, np.zeros(n)), np.append(self.near, np.zeros(n))
            whole = [(self.weight[node], edits) for node, edits, owed in places if not owed and edits <= self.edits[node]]
            self.begins[n] = max((w for w, edits in whole if not edits), default=0)
            self.near[n] = max((w for w, edits in whole if edits), default=0)
        self.next[state, c] = self.number[places]

    def weights(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word of ``codes``: the weight of the best term it begins with, and of the best one within edits."""
        letters = self.letter[codes]
        exact, near = np.zeros(len(starts)), np.zeros(len(starts))
        words, state, at = np.arange(len(starts)), np.ones(len(starts), np.int64), starts.copy()
        while len(words):
            after = self.next[state, letters[at]]
            if (after < 0).any():
                for s, c in set(zip(state[after < 0].tolist(), letters[at[after < 0]].tolist())):
                    self._learn(s, c)
                after = self.next[state, letters[at]]
            alive = after > 0
            words, state, at = words[alive], after[alive], at[alive] + 1
            exact[words] = np.maximum(exact[words], self.begins[state])
            done = at == ends[words]
            near[words[done]] = self.near[state[done]]
            words, state, at = words[~done], state[~done], at[~done]
        near[exact > 0] = 0
        for i in np.flatnonzero(near):
            if _text(codes, starts[i], ends[i]) in self.known:
                near[i] = 0
        return exact, near


def _text(codes: np.ndarray, start: int, end: int) -> str:
    return codes[start:end].astype("<u4").tobytes().decode("utf-32-le")


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the kind of each character."""
    kinds = np.where(codes < 1 << 16, _kinds()[codes & 0xFFFF], 1)
    edges = np.flatnonzero(np.diff(kinds == 1, prepend=False, append=False))
    return edges[::2], edges[1::2], kinds


def _blocks(text: str | None) -> Iterator[np.ndarray]:
    """The lower-case characters of a text, as numbers, in blocks that end between words."""
    text = (text or "").lower()
    at = 0
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and text[end].isalnum():
            end += 1
        yield np.frombuffer(text[at:end].encode("utf-32-le", "replace"), np.uint32)
        at = end


def _quoted(codes: np.ndarray, kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each hit stands between an opening and a closing quotation mark within ``low`` to ``high``."""
    marks = np.flatnonzero(kinds == 2)
    around = np.concatenate([[3], kinds, [3]])
    before, after = around[marks], around[marks + 2]
    opens = (before == 3) & ((after == 1) | np.isin(codes[marks], [ord(c) for c in "«‹„“「"])) | (before == 0) & (after == 1)
    i = np.searchsorted(marks, starts)
    padded, opening = np.concatenate([[-1], marks, [len(codes)]]), np.concatenate([[False], opens, [True]])
    return opening[i] & (padded[i] >= low) & ~opening[i + 1] & (padded[i + 1] < high)


def find_hits(text: str | None, lexicon: Lexicon) -> tuple[int, list[tuple[float, float, bool, str, list[str]]]]:
    """Number of words, and the hits: (weight as it stands, weight as a misspelling, quoted, word, neighbours)."""
    n, out = 0, []
    for codes in _blocks(text):
        starts, ends, kinds = _words(codes)
        n += len(starts)
        exact, near = lexicon.weights(codes, starts, ends)
        found = np.flatnonzero(exact + near)
        if not len(found):
            continue
        first, last = np.maximum(found - WINDOW, 0), np.minimum(found + WINDOW, len(starts) - 1)
        # A window reaches up to the words beyond it.
        low, high = np.append(0, ends)[first], np.append(starts, len(codes))[last + 1]
        quoted = _quoted(codes, kinds, starts[found], ends[found], low, high)
        for i, a, b, q in zip(found.tolist(), first.tolist(), last.tolist(), quoted.tolist()):
            beside = [_text(codes, starts[j], ends[j]) for j in range(a, b + 1) if j != i]
            out.append((float(exact[i]), float(near[i]), q, _text(codes, starts[i], ends[i]), beside))
    return n, out


#: Score of a window before anything in it counts, and what quotation marks take from it.
PLAIN, QUOTED = 3.0, 5.0


def features(text: str | None, lexicon: Lexicon, beside: dict[str, float]) -> list[float]:
    """Sums and largest values of a text's hits, as they stand and misspelled, and its length.

    ``beside`` has, for words near a hit, how much they speak for abuse (above 0) or for mere mention (below).
    """
    sums, most = [0.0, 0.0], [0.0, 0.0]
    n, hits = find_hits(text, lexicon)
    for exact, near, quoted, _, around in hits:
        window = PLAIN - QUOTED * quoted + sum(beside.get(w, 0.0) for w in around)
        weight = max(exact, near) / (1 + math.exp(-max(-30.0, min(30.0, window))))
        kind = int(not exact)
        sums[kind] += weight
        most[kind] = max(most[kind], weight)
    return [*sums, *most, n]


def _inputs(x: np.ndarray) -> np.ndarray:
    """What the network sees of :func:`features`: sums as they are and by length, on logarithmic scales."""
    sums, most, n = x[:, :2], x[:, 2:4], x[:, 4:]
    return np.hstack([np.log1p(sums), np.log1p(100 * sums / (n + 20)), most, np.log1p(n)])


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, for every word beginning, the toxic and clean texts that have it, and the toxic ones with it as a word."""
    for batch in batches:
        counts = defaultdict(lambda: [0, 0, 0])
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set()
            for codes in _blocks(text.as_py()):
                starts, ends, _ = _words(codes)
                words.update(_text(codes, s, e) for s, e in zip(starts, np.minimum(ends, starts + LONGEST + 1)))
            for stem in {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}:
                counts[stem][0 if toxic else 1] += 1
                counts[stem][2] += bool(toxic and stem in words)
        columns = zip(*counts.values()) if counts else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                         ["term", "toxic", "clean", "whole"])


def _evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio of the counts against a term that is as frequent in both classes."""
    share = n_toxic / (n_toxic + n_clean)
    n = toxic + clean
    return 2 * (toxic * F.log(toxic / (n * share)) + F.when(clean > 0, clean * F.log(clean / (n * (1 - share)))).otherwise(0))


def learn_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> tuple[dict[str, float], set[str]]:
    """Terms with their weights, and those of them that are mostly whole words, from ``sample`` (text, toxic).

    A term needs so much evidence that less than one of all candidates is expected to have it by chance.
    """
    counts = (sample.mapInArrow(_texts_with, "term string, toxic long, clean long, whole long").groupBy("term")
              .agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "whole"))).where(F.col("toxic") >= LEAST_TEXTS)).cache()
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    evidence = _evidence(F.col("toxic"), F.col("clean"), n_toxic, n_clean)
    strong = counts.withColumn("evidence", evidence).where(F.col("evidence") > 2 * math.log(counts.count() + 1))
    rows = strong.withColumn("weight", weight).where("weight > 1").collect()
    counts.unpersist()
    terms = {}
    # The strongest come first; of beginnings that stand in the same texts the longest says most.
    for r in sorted(rows, key=lambda r: (-r.evidence, -len(r.term), r.term)):
        shorter = [terms[r.term[:n]] for n in range(SHORTEST, len(r.term)) if r.term[:n] in terms]
        longer = [o for t, o in terms.items() if t.startswith(r.term)]
        # Texts with a longer term speak for that one; the rest must still speak for this.
        toxic, clean = (max(0, r[c] - sum(o[c] for o in longer)) for c in ("toxic", "clean"))
        alone = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        if all(r.weight > o.weight + 0.5 for o in shorter) and (not longer or toxic >= LEAST_TEXTS and alone > 1):
            terms[r.term] = r
    return {t: r.weight for t, r in terms.items()}, {t for t, r in terms.items() if 2 * r.whole >= r.toxic}


def learn_windows(sample: DataFrame, lexicon: Lexicon) -> tuple[set[str], dict[str, float]]:
    """Words near a term that clean texts use, and the weights of words beside hits, from ``sample`` (text, toxic).

    A word beside hits speaks for abuse if more of those hits are in toxic texts than of all hits of equal weight.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for exact, near, _, word, beside in find_hits(text.as_py(), lexicon)[1]:
                    counts.update((w, "beside", exact + near, toxic) for w in {*beside})
                    counts[word, "near" if near else "exact", exact + near, toxic] += 1
            yield pa.RecordBatch.from_pylist(
                [{"word": w, "role": role, "weight": weight, "toxic": n * toxic, "clean": n * (1 - toxic)}
                 for (w, role, weight, toxic), n in counts.items()],
                pa.schema([("word", pa.string()), ("role", pa.string()), ("weight", pa.float64()), ("toxic", pa.int64()), ("clean", pa.int64())]))

    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    seen = (sample.mapInArrow(count, "word string, role string, weight double, toxic long, clean long")
            .groupBy("word", "role", "weight").agg(*sums)).cache()
    known = seen.where("role = 'near'").groupBy("word").agg(*sums).where("clean > toxic and clean > 1")
    shares = seen.where("role <> 'beside'").groupBy("weight").agg((F.sum("toxic") / F.sum(F.col("toxic") + F.col("clean"))).alias("share"))
    beside = (seen.where("role = 'beside'").join(F.broadcast(shares), "weight")  # a row for each term's weight
              .groupBy("word").agg(*sums, F.sum((F.col("toxic") + F.col("clean")) * F.col("share")).alias("expected")))
    n, few = F.col("toxic") + F.col("clean"), 5
    weight = (F.log((F.col("toxic") + few) / (F.col("expected") + few)) - F.log((F.col("clean") + few) / (n - F.col("expected") + few)))
    out = {r.word for r in known.collect()}, {r.word: r.weight for r in beside.select("word", weight.alias("weight")).where("abs(weight) > 1").collect()}
    seen.unpersist()
    return out


def is_held_out(key: Column) -> Column:
    """True for the fifth of rows whose labels are kept for measuring, never for learning."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   threshold: float = 0.5, max_fit_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (0 or 1).

    Every row is returned with all its columns; columns of those three names are replaced.  At most ``max_fit_rows``
    labelled rows that aren't held out, those with the smallest hashed keys, are learned from, which bounds the
    lexicon.  Of near copies among them only one counts.  Labels with a null key or label are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(~is_held_out(F.col(key))).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_toxic")).dropna()
              .orderBy(F.xxhash64("_key"), "_key", "_toxic").limit(max_fit_rows))
    sample = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
              .join(F.broadcast(chosen), "_key")  # max_fit_rows rows at most
              .groupBy("_toxic", _likeness("_text")).agg(F.max("_text").alias("_text")).select("_text", "_toxic"))
    n_toxic, n_clean = (n or 0 for n in sample.agg(F.sum("_toxic"), F.sum(1 - F.col("_toxic"))).first())
    terms, whole = learn_terms(sample, n_toxic, n_clean) if n_toxic and n_clean else ({}, set())
    known, beside = learn_windows(sample, Lexicon(terms, whole))
    shared = spark.sparkContext.broadcast((Lexicon(terms, whole, known), beside))

    @F.arrow_udf("array<double>")
    def measured(column: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), *shared.value) for t in column], pa.list_(pa.float64()))

    rows = sample.select("_toxic", measured("_text").alias("_x")).orderBy("_toxic", "_x").toArrow()
    x = np.array(rows["_x"].to_pylist(), float).reshape(-1, 5)
    y = rows["_toxic"].to_numpy().astype(float)
    disguised = x[(y == 1) & (x[:, 0] > 0)][:, [1, 0, 3, 2, 4]]  # hits as they stand count as misspelled ones
    net = fit(_inputs(np.vstack([x, disguised])), np.append(y, np.ones(len(disguised))), hidden=16)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py(), *shared.value) for t in column], float).reshape(-1, 5)
        return pa.array(net.probability(_inputs(x)), pa.float64())

    return (docs.withColumn("held_out", is_held_out(F.col(key))).withColumn("score", score(F.col(text)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
