"""A prefix trie of conversations, built as a table and expanded to one row for every distinct opening.

Conversations that begin alike share their first turns.  The trie keeps a run of turns without branches as one
compacted node and finds nodes the way a z-fast trie does: a node whose run covers the depths low+1 to high is stored
under the hash of its prefix at its handle, the depth in that range that the highest power of two divides.  A binary
search over such depths leads each conversation to the node where it leaves the trie, in a number of lookups that
grows with the logarithm of its length.  A lookup is a join, so no task holds the trie.

Conversations are inserted in batches.  Of those that leave the trie at one place with the same next turn, a batch
inserts one, picked by its hash, and the others follow it further down in the next batch.  Picked this way, the number
of batches grows with the logarithm of the number of conversations.  Each inserted conversation adds a path that hangs
on a path of an earlier batch, so totals are summed up from the last batch to the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from pickwise.llm.stored import remove_stored, stored
from pickwise.session import ship_package

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Ids up to so far apart are joined to one text before the digest of all ids at a place is taken.
IDS_A_PIECE = 4096
NO_IDS = hashlib.sha256(b"").hexdigest()

#: The hash that stands for the empty prefix, the trie's root.
_ROOT = b""
_WHOLE = ["end", "hashes", "words"]


@F.arrow_udf(ArrayType(BinaryType()))
def _prefix_hashes(turns: pa.Array) -> pa.Array:
    """For each list of turn hashes, the hash of every prefix but the empty one."""
    out = []
    for row in turns.to_pylist():
        at, hashes = _ROOT, []
        for turn in row:
            at = hashlib.blake2b(at + turn, digest_size=16).digest()
            hashes.append(at)
        out.append(hashes)
    return pa.array(out, pa.list_(pa.binary()))


def _prefix(depth: Column, hashes: str = "hashes") -> Column:
    """Hash of the first ``depth`` turns."""
    return F.coalesce(F.get(hashes, depth - 1), F.lit(_ROOT))


def fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    changed = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1), changed.cast("int")))


def hashed_conversations(turns: DataFrame, ids: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``(conv_id, end, hashes, words)``: prefix hashes and word counts of every conversation, in turn order."""
    role_text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    # Texts shrink to a hash and a count before anything is shuffled.
    row = F.struct(F.col(turn).alias("turn"), F.unhex(F.md5(F.concat(F.length(role_text[0]), F.lit(":"), *role_text))).alias("hash"),
                   F.regexp_count(role_text[1], F.lit(WORD)).alias("words"))
    rows = turns.select(F.col(conv).alias("conv_id"), row.alias("row"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conv).alias("conv_id")), allowMissingColumns=True)
    whole = (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list("row")).alias("rows"))  # nulls, from ids, are not collected
             .select("conv_id", _prefix_hashes("rows.hash").alias("hashes"), F.col("rows.words").alias("words")))
    return whole.select("conv_id", _prefix(F.size("hashes")).alias("end"), "hashes", "words")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each ``end`` of rows sorted by (end, piece); a digest takes its pieces one after another."""
    rows = (r for batch in batches for r in batch.to_pylist())
    for end, pieces in groupby(rows, lambda r: r["end"]):
        first = next(pieces)
        digest, n = hashlib.sha256(first["ids"].encode()), first["n"]
        for piece in pieces:
            digest.update(("," + piece["ids"]).encode())
            n += piece["n"]
        yield pa.RecordBatch.from_pydict(
            {"place": [end], "n_ends": [n], "first_end": [first["least"]], "ends_sha256": [digest.hexdigest()]},
            pa.schema([("place", pa.binary()), ("n_ends", pa.int64()), ("first_end", pa.int64()), ("ends_sha256", pa.string())]))


def ends_of_places(conversations: DataFrame) -> DataFrame:
    """``(place, n_ends, first_end, ends_sha256)``: the conversations that end at each place."""
    piece = F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")
    pieces = (conversations.groupBy("end", piece)
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
                   F.count("*").alias("n"), F.min("conv_id").alias("least")))
    return (pieces.repartition("end").sortWithinPartitions("end", "piece")
            .mapInArrow(_digests, "place binary, n_ends long, first_end long, ends_sha256 string"))


def exit_places(rows: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """``rows`` with ``start`` and ``depth``: the node where each leaves the trie, and the turns it shares with the trie.

    ``rows`` has whole conversations and ``depth``, a known depth of a branch (or 0) on its way.  ``nodes`` has ``low`` and
    ``run``, the prefix hashes of the depths after ``low``.  A node is named by the first of them; ``start`` is null
    where no node goes on from the last branch.
    """
    high = F.col("low") + F.size("run")
    handle = fattest(F.col("low"), high)
    handles = nodes.select(F.get("run", handle - F.col("low") - 1).alias("handle"), F.col("low").alias("node_low"),
                           high.alias("node_high"), F.get("run", F.size("run") - 1).alias("node_end"))
    # The deepest wholly shared node ends in [depth, most].
    found = rows.withColumn("most", F.size("hashes"))
    for _ in range(longest.bit_length()):
        open_ = F.col("depth") < F.col("most")
        middle = fattest(F.col("depth"), F.col("most"))
        # Where the search has ended, the row's own last hash keeps the join's keys apart; its match is ignored.
        probe = F.when(open_, F.get("hashes", middle - 1)).otherwise(F.get("hashes", F.size("hashes") - 1))
        hit, shared = F.col("node_low").isNotNull(), F.get("hashes", F.col("node_high") - 1) == F.col("node_end")
        found = found.withColumn("probe", probe).join(handles, F.col("probe") == F.col("handle"), "left").select(
            *_WHOLE,
            F.when(~open_ | ~hit, F.col("depth")).when(shared, F.col("node_high")).otherwise(F.col("node_low")).alias("depth"),
            F.when(~open_, F.col("most")).when(~hit, middle - 1).when(shared, F.col("most")).otherwise(F.col("node_low")).alias("most"))
    runs = nodes.select(F.get("run", F.lit(0)).alias("start"), "run")
    # A prefix hash covers all turns before it, so equal ones stand at the front.
    ahead = F.slice("hashes", F.col("depth") + 1, F.greatest(F.size("run"), F.lit(0)))
    shared = F.coalesce(F.size(F.array_intersect(ahead, "run")), F.lit(0))
    next_hash = F.coalesce(F.get("hashes", F.col("depth")), F.get("hashes", F.size("hashes") - 1))
    return (found.withColumn("next", next_hash).join(runs, F.col("next") == F.col("start"), "left")
            .select(*_WHOLE, "start", (F.col("depth") + F.when(F.col("start").isNull(), 0).otherwise(shared)).alias("depth")))


def _with_branches(nodes: DataFrame, waiting: DataFrame) -> DataFrame:
    """``nodes`` cut in two wherever a waiting conversation leaves the trie within a node."""
    cuts = (waiting.where(F.col("start").isNotNull()).groupBy("start")
            .agg(F.array_sort(F.collect_set("depth")).alias("cuts")))  # no more than the node has turns
    high = F.col("low") + F.size("run")
    bounds = F.concat(F.array("low"), F.coalesce("cuts", F.array().cast("array<int>")), F.array(high))
    pieces = (nodes.join(cuts, F.get("run", F.lit(0)) == F.col("start"), "left").withColumn("bounds", bounds)
              .select("low", "run", "bounds", F.posexplode(F.slice("bounds", 2, F.size("bounds") - 1)).alias("i", "to")))
    since = F.get("bounds", F.col("i"))
    return (pieces.select(since.alias("low"), F.slice("run", since - F.col("low") + 1, F.col("to") - since).alias("run"))
            .where(F.size("run") > 0))


def inserted_paths(conversations: DataFrame) -> list[DataFrame]:
    """The paths that each batch adds, as whole conversations with ``depth``, the turns they share with earlier paths."""
    distinct = (conversations.where(F.size("hashes") > 0).groupBy("end")
                .agg(F.any_value("hashes").alias("hashes"), F.any_value("words").alias("words")))
    waiting = stored(distinct.select(*_WHOLE, F.lit(None).cast("binary").alias("start"), F.lit(0).alias("depth")), "trie_waiting")
    longest = waiting.agg(F.max(F.size("hashes"))).first()[0] or 0
    nodes, batches = None, []
    while True:
        picked = (waiting.groupBy(F.get("hashes", F.col("depth")))
                  .agg(F.min(F.struct("end", "hashes", "words", "depth")).alias("path")).select("path.*"))
        batches.append(stored(picked, "trie_paths"))
        if batches[-1].count() == waiting.count():
            break
        added = batches[-1].select(F.col("depth").alias("low"), F.slice("hashes", F.col("depth") + 1, F.size("hashes")).alias("run"))
        before = nodes, waiting
        nodes = stored(_with_branches(nodes, waiting).unionByName(added) if nodes else added, "trie_nodes")
        left = exit_places(waiting.select(*_WHOLE, "depth"), nodes, longest)
        waiting = stored(left.where(F.col("depth") < F.size("hashes")), "trie_waiting")
        for table in filter(None, before):
            remove_stored(table)
    return batches


def _summed(places: DataFrame, ends: DataFrame, below: DataFrame) -> DataFrame:
    """Totals of every place over its subtree.

    ``places`` holds whole paths: path, place, parent, depth, words, ``last`` on the path, and whether it is its ``top``.
    ``below`` holds the summed tops of the paths inserted later.
    """
    kids = below.groupBy(F.col("parent").alias("place")).agg(
        F.count("*").alias("kids"), F.min("conv_id").alias("kids_first"), F.sum("n_convs").alias("kids_convs"),
        F.sum("n_leaves").alias("kids_leaves"), F.sum("saved_tokens").alias("kids_saved"))
    counts = ["n_ends", "kids", "kids_convs", "kids_leaves", "kids_saved"]
    here = places.join(ends, "place", "left").join(kids, "place", "left").fillna(0, counts).fillna(NO_IDS, ["ends_sha256"])
    children = F.col("kids") + F.when(F.col("last"), 0).otherwise(1)
    from_here_on = Window.partitionBy("path").orderBy(F.desc("depth"))
    convs = here.select(
        "path", "place", "parent", "depth", "top", "words", "kids_saved", "ends_sha256", children.alias("n_children"),
        F.min(F.least("first_end", "kids_first")).over(from_here_on).alias("conv_id"),
        F.sum(F.col("n_ends") + F.col("kids_convs")).over(from_here_on).alias("n_convs"),
        F.sum(F.col("kids_leaves") + (children == 0).cast("int")).over(from_here_on).alias("n_leaves"))
    saved = F.sum((F.col("n_convs") - 1) * F.col("words") + F.col("kids_saved")).over(from_here_on)
    return convs.withColumn("saved_tokens", saved).drop("path", "words", "kids_saved")


def count_openings(turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one on.

    ``ids`` adds conversations that may have no turns.  Returns, per opening: ``conv_id``, the smallest conversation
    that begins with it, its ``depth`` in turns, ``parent_conv_id`` (that of the opening one turn shorter; null for the
    empty one), ``n_convs`` (conversations that begin with it), ``n_children``, ``n_leaves`` (openings below it, itself
    included, that no conversation continues), ``saved_tokens`` (words that needn't be read again when each shared turn
    from the last one on is read once), and ``ends_sha256``, the digest of the ids, in order and joined by commas, of
    the conversations that end there.

    Turns are ordered by number, nulls first, and equal numbers by a hash of role and text; repeated rows count as
    turns.  Null roles and texts are empty.  Rows with a null id are left out; without any conversation there are no
    rows.  The hashes of one conversation must fit in a task (40 bytes a turn).
    """
    spark = turns.sparkSession
    ship_package(spark)
    whole = stored(hashed_conversations(turns, ids, conv, turn, role, text), "trie_conversations")
    ends = stored(ends_of_places(whole), "trie_ends")
    below = spark.createDataFrame([], "parent binary, conv_id long, n_convs long, n_leaves long, saved_tokens long")
    levels = []
    for paths in reversed(inserted_paths(whole)):
        each = paths.select("*", F.posexplode(F.slice("hashes", F.col("depth") + 1, F.size("hashes"))).alias("i", "place"))
        at = F.col("depth") + F.col("i") + 1
        places = each.select(F.col("end").alias("path"), "place", _prefix(at - 1).alias("parent"), at.alias("depth"),
                             F.get("words", at - 1).alias("words"), (at == F.size("hashes")).alias("last"), (F.col("i") == 0).alias("top"))
        levels.append(stored(_summed(places, ends, below), "trie_places"))
        below = below.unionByName(levels[-1].where("top").select(below.columns))
    root = spark.range(1).select(F.lit(_ROOT).alias("path"), F.lit(_ROOT).alias("place"), F.lit(None).cast("binary").alias("parent"),
                                 F.lit(0).alias("depth"), F.lit(0).alias("words"), F.lit(True).alias("last"), F.lit(True).alias("top"))
    places = reduce(DataFrame.unionByName, levels, _summed(root, ends, below).where("n_convs > 0"))
    parents = places.select(F.col("place").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return places.join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256")
