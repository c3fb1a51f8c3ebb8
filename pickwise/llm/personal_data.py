"""Find personal data: fixed rules first, then identifiers that stand where known ones stand.

1. Rules find e-mail addresses, IP addresses, payment cards and phone numbers.
2. Every rule match, and every other token that holds a digit, is an instance, whatever its length.
   Hyphens join the parts of a token; so do single dots, slashes, colons, underscores and spaces between
   parts with digits.  The word before it and the word behind it are its lexical patterns.
3. An instance is trusted if it is a rule match or stands in a trusted pattern.  A pattern is trusted if
   most of its instances are, counting only those that another pattern or a rule says something about.
   Trust spreads from the rule matches until no pattern joins the trusted ones.  They only ever grow in
   number, and a pattern can't raise its own share, so long chains don't make ordinary tokens trusted.
4. Tokens that a trusted pattern surrounds are reported as kind ``id``.

Rule matches are always reported.  Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.stored import remove_stored, stored
from pickwise.session import ship_package

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "id")
#: The least trust of a pattern that finds new identifiers, and the number of different instances it must have.
TRUSTED, SUPPORT = 0.6, 3

_DIGIT = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PART = re.compile(r"[^\W_]++(?:-[^\W_]++)*+")
#: Longer parts are tokens of their own when a space stands between them.
_SPACED = 8
_WORD = re.compile(r"[^\W\d_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, found from the @ so that long words cost one step a character."""
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            done = match.end()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of all rule matches, in order."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _tokens(text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Tokens with a digit between two places of ``text``."""
    first = last = end = -1  # the token so far, and its last part
    for match in _PART.finditer(text, start, stop):
        if not _DIGIT.search(match[0]):
            continue
        at = match.start()
        mark = text[end] if first >= 0 and at == end + 1 else ""
        if not (mark and mark in "./:_" or mark == " " and max(end - last, match.end() - at) <= _SPACED):
            if first >= 0:
                yield first, end
            first = at
        last, end = at, match.end()
    if first >= 0:
        yield first, end


def _instances(text: str, rules: list[tuple[int, int, int]]) -> list[dict]:
    """Rule matches and the tokens with digits between them, with the words around them."""
    out, spans, at = [], [(a, b, True) for a, _, b in rules], 0
    if _DIGIT.search(text):
        for start, _, end in [*rules, (len(text), 0, len(text))]:
            spans += [(a, b, False) for a, b in _tokens(text, at, start)] if at < start else []
            at = max(at, end)
    for start, end, seed in spans:
        before = _WORD.findall(text[max(0, start - 40):start])
        behind = _WORD.search(text[end:end + 40])
        out.append({"start": start, "end": end, "value": text[start:end], "seed": seed,
                    "patterns": [*(["< " + before[-1].lower()] if before else []), *(["> " + behind[0].lower()] if behind else [])]})
    return out


_SPAN = "struct<start: bigint, kind: int, end: bigint>"


def _scan(text: Column) -> Column:
    kind = pa.struct([
        ("rules", pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))),
        ("instances", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                                          ("seed", pa.bool_()), ("patterns", pa.list_(pa.string()))])))])

    @F.arrow_udf(f"struct<rules: array<{_SPAN}>, instances: array<struct<start: bigint, end: bigint, value: string, "
                 "seed: boolean, patterns: array<string>>>>")
    def scan(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            text = value.as_py() or ""
            rules = rule_spans(text)
            out.append({"rules": [{"start": a, "kind": k, "end": b} for a, k, b in rules], "instances": _instances(text, rules)})
        return pa.array(out, kind)

    return scan(text)


def trusted_patterns(instances: DataFrame) -> DataFrame:
    """Patterns that surround trusted instances; ``instances`` has pattern, instance and seed."""
    pairs = stored(instances.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "patterns")
    common = pairs.groupBy("pattern").count().where(F.col("count") >= SUPPORT).select("pattern")
    graph = pairs.join(common, "pattern", "left_semi")
    # An instance with one pattern only is no evidence for it, unless a rule matches.
    values = graph.groupBy("instance").agg(F.max("seed").alias("known_seed"), (F.count("*") > 1).alias("linked"))
    graph = stored(graph.join(values, "instance").select("pattern", "instance", F.col("known_seed").alias("seed"), "linked"), "patterns")
    remove_stored(pairs)
    trusted, size = None, 0
    while True:
        sure = F.col("seed")
        marked = graph
        if trusted is not None:
            found = graph.join(trusted, "pattern", "left_semi").select("instance", F.lit(True).alias("found")).distinct()
            marked, sure = graph.join(found, "instance", "left"), sure | F.col("found").isNotNull()
        after = stored(marked.groupBy("pattern").agg((F.count_if(sure) / (F.count_if(sure | F.col("linked")) + 1)).alias("trust"))
                       .where(F.col("trust") >= TRUSTED).select("pattern"), "patterns")
        if trusted is not None:
            remove_stored(trusted)
        trusted, before, size = after, size, after.count()
        if size == before:  # the set only grows, so it is the same one
            remove_stored(graph)
            return trusted


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``rules`` (spans found by rules) and ``spans`` (these and the discovered ones).

    A span is (start, kind, end) in code points, end exclusive; ``kind`` is a place in :data:`KINDS`.
    Rows that agree in key and text count once as evidence and get the same spans.
    """
    ship_package(docs.sparkSession)
    found = stored(docs.select(F.col(key), F.xxhash64(F.col(key), F.col(text)).alias("_row"), _scan(F.col(text)).alias("s"))
                   .select(key, "_row", "s.*"), "personal-data")
    near = (found.select("_row", F.explode("instances").alias("i"))
            .select("_row", "i.start", "i.end", "i.seed", F.xxhash64("i.value").alias("instance"), F.explode("i.patterns").alias("pattern")))
    new = near.where("not seed").join(trusted_patterns(near.select("pattern", "instance", "seed")), "pattern", "left_semi")
    more = new.groupBy("_row").agg(F.collect_set(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("more"))
    every = F.array_sort(F.concat("rules", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))
    return found.join(more, "_row", "left").select(key, "rules", every.alias("spans"))


def personal_data_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: rule matches by kind, and both lists of spans as ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    count = lambda kind: F.size(F.filter("rules", lambda s: s.kind == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return find_personal_data(docs, key).select(key, *map(count, range(4)), F.sha2(listed("rules"), 256).alias("base_sha256"),
                                                listed("spans").alias("spans"))
