"""Near-duplicate documents by SimHash fingerprints.

Documents are linked when their 64-bit fingerprints differ in at most ``max_bits`` bits; linked
documents form components.  Fingerprints are split into blocks: with four blocks, at least
``4 - max_bits`` of them are equal in any linked pair, so joining on every choice of that many blocks
meets every pair, and the distance in bits is then checked.

A block value that many different fingerprints share would make too many pairs.  Its fingerprints are
linked through their neighbours instead: each one is listed under itself and the 64 values one bit
away, and fingerprints listed under one value are at most two bits apart.  No value can list more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pickwise.llm.components import connected_components
from pickwise.llm.stored import stored
from pickwise.session import ship_package

#: Blocks of 16 bits.
BLOCKS = 4
#: A block value shared by more fingerprints than this is handled through one-bit neighbours.
PAIRED_AT_MOST = 32
#: Shingle hashes whose bits are counted at a time.
_BATCH = 1 << 13


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; 0 without words.

    A-Z count as a-z, ASCII white space separates words, and a text of fewer than ``shingle_words``
    words is one shingle.  A bit is set when it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if n > 1 else iter([words])
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BATCH):
        part = np.fromiter(hashes, np.dtype(">u8"), min(_BATCH, n - at))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle_words) for t in column), np.uint64, len(column))
        return pa.array(found.view(np.int64))

    return of(text)


def _block_keys(fingerprint: Column, max_bits: int) -> Column:
    """One key for every choice of ``BLOCKS - max_bits`` blocks: the choice's number and their bits."""
    width, keys = 64 // BLOCKS, []
    for i, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits)):
        mask = sum(((1 << width) - 1) << (width * b) for b in chosen)
        keys.append(F.struct(F.lit(i).alias("choice"),
                             fingerprint.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))
    return F.array(*keys)


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints connected by steps of at most ``max_bits`` bits.

    ``prints`` has one column of different signed 64-bit fingerprints.  ``max_bits`` is 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    one = prints.select(F.col(prints.columns[0]).alias("f")).where("f is not null")
    keyed = one.select("f", F.explode(_block_keys(F.col("f"), max_bits)).alias("k")).select("f", "k.*")
    shared = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    candidates = stored(keyed.join(shared, ["choice", "bits"]), "simhash-blocks")

    few = candidates.where(F.col("n") <= PAIRED_AT_MOST)
    pairs = (few.select("choice", "bits", F.col("f").alias("a"))
             .join(few.select("choice", "bits", F.col("f").alias("b")), ["choice", "bits"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))

    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i).cast("long") for i in range(64)))
    near = (candidates.where(F.col("n") > PAIRED_AT_MOST).select("f").distinct()
            .select("f", F.explode(flips).alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("m"))
            .groupBy("m").agg(F.collect_list("f").alias("fs")).where("size(fs) > 1"))  # 65 at most
    # Two values listed under m are two bits apart, or one bit when m itself is one of them.
    centre = F.array_min("fs") if max_bits == 2 else F.when(F.array_contains("fs", F.col("m")), F.col("m"))
    starred = near.select(centre.alias("a"), F.explode("fs").alias("b")).where("a <> b")
    return pairs.union(starred)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the row's own included.  Null texts count
    as empty, with fingerprint zero; rows with a null key are linked but never name a component.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select(F.col(key).alias("k"), fingerprints(F.col(text), shingle_words).alias("f")), "simhash")
    groups = prints.groupBy("f").agg(F.min("k").alias("k"))
    roots = connected_components(close_links(groups.select("f"), max_bits))
    placed = groups.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    named = placed.groupBy("root").agg(F.min("k").alias("component_id"))
    components = placed.join(named, "root").select("f", "component_id")
    return (prints.join(components, "f")
            .select(F.col("k").alias(key), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id"))
