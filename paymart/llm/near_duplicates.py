"""Near-duplicate groups of documents by bottom-k sketches.

One hash function orders the word shingles of every document.  The smallest
hashes are its sketch; pairs of neighbours among the very smallest also go
into inverted lists, so two similar documents meet in some list.  Inside a list the sketches of both
sides estimate their similarity, and every link that is kept is confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.cluster import connected_components, cut, stored
from paymart.llm.words import mix, sequence_hashes, split_words, text_slices

#: Retained values per document.  A set of at most this size is compared exactly.
SKETCH = 256
#: Smallest retained values; each two neighbours among them open an inverted list.  Two documents share no list only
#: if no two neighbours agree, which has a chance of about 1e-7 at a similarity of 0.8 and less above.
LISTED = 24
#: Longer inverted lists are dealt out in blocks of about this many documents.
BLOCK = 512
#: Columns onto which sketches are folded to screen a whole list by one matrix product.
FOLDED = 4096
#: Bits of the filter that tells which documents are in a pair (4 MB).  A prime, so that ids in regular steps spread too.
FILTER_BITS = 33_554_393
#: Full sets meet in cells of about this many shingles (4 MB).
CELL = 500_000

_SETS = "doc_id long, n_shingles long, digest binary, listed array<long>, sketch binary"
_FULL = "doc_id long, shingles binary"


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A-Z count as a-z and words end at blanks.  Two documents are linked when
    100 * |intersection| >= ``percent`` * |union|; fewer than
    ``shingle_words`` words count as one shingle, and texts that are null or
    hold no word are linked with nothing.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that links can reach) and kept (doc_id = component_id).
    Rows that share a doc_id are one document with several texts.  A row
    without doc_id has no component and is kept.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = cut(rows.mapInArrow(lambda batches: _sketches(batches, shingle_words), _SETS))
    linked = sets.where("doc_id is not null and n_shingles > 0")
    # Documents with equal sets hang under the first of them, which stands for all in what follows.
    classes = cut(linked.groupBy("digest").agg(F.min("doc_id").alias("member"), F.max("doc_id").alias("last")))
    copies = (
        linked.select("digest", "doc_id")
        .join(classes.where("last > member"), "digest")
        .where("doc_id > member")
        .select(F.col("member").alias("a"), F.col("doc_id").alias("b"))
    )
    firsts = linked.join(classes.select(F.col("member").alias("doc_id")).distinct(), "doc_id", "left_semi")
    candidates = cut(_candidates(firsts, linked, percent).distinct())
    confirmed = _confirmed(rows, candidates, shingle_words, percent)
    groups = connected_components(confirmed.union(copies))
    found = sets.select("doc_id", "n_shingles").join(groups, sets["doc_id"] == groups["node"], "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words = split_words(texts, lower=True)
    runs = sequence_hashes(words.hash, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield sequence_hashes(words.hash[a:b], b - a) if b > a else runs[:0]


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            n, digest, listed, sketch = [], [], [], []
            for values in _shingle_sets(part.column("text"), size):
                n.append(len(values))
                both = np.array([mix(values).sum(), mix(values ^ np.uint64(0x5DEECE66D)).sum()], np.uint64)
                digest.append(both.tobytes())
                low = values[:LISTED]
                listed.append((mix(low[:-1] * np.uint64(3) + low[1:]) if len(low) > 1 else low).view(np.int64))
                sketch.append((values[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(listed, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "listed", "sketch"],
            )


def _passing(batches: Iterator[pa.RecordBatch], wanted: object) -> Iterator[pa.RecordBatch]:
    """The rows whose doc_id passes the filter."""
    bits = wanted.value
    for batch in batches:
        bit = batch.column("doc_id").to_numpy() % FILTER_BITS
        yield batch.filter(pa.array((bits[bit >> 6] >> (bit & 63)) & 1 == 1))


def _full_sets(size: int, wanted: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The whole shingle sets of the documents that pass the filter."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _passing(batches, wanted):
            for part in text_slices(batch):
                sets = [values.tobytes() for values in _shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return full_sets


def _candidates(firsts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that meet in an inverted list and look similar by their sketches.

    ``firsts`` are the rows of ``sets`` to compare.

    Long lists are mostly those of large groups of close copies, which share
    many of them.  Long lists with the same smallest member, their hub, are
    therefore merged.  A first round joins close copies through the hubs;
    afterwards only members of different groups still have to meet.
    """
    postings = firsts.select(F.col("doc_id").alias("member"), F.explode("listed").alias("value"))
    # Close copies meet in many lists; of lists with the same members one is enough.
    members = [F.bit_xor(F.xxhash64("member", F.lit(i))).alias(f"members{i}") for i in (0, 1)]
    lengths = postings.groupBy("value").agg(F.count("*").alias("count"), F.min("member").alias("hub"), *members).where("count > 1")
    lengths = lengths.groupBy("count", "members0", "members1").agg(F.min("value").alias("value"), F.min("hub").alias("hub"))
    lists = stored(postings.join(lengths.select("value", "count", "hub"), "value"))
    # Most documents are in no list: their sketches stay where they are.
    wanted = _filter(lists.select(F.col("member").alias("doc_id")))
    sketches = sets.select("doc_id", "n_shingles", "sketch").mapInArrow(lambda batches: _passing(batches, wanted), "doc_id long, n_shingles long, sketch binary")
    sketches = sketches.select(F.col("doc_id").alias("member"), F.col("n_shingles").alias("n"), "sketch")
    merged = stored(lists.where(F.col("count") > BLOCK).select(F.col("hub").alias("value"), "member").distinct())
    surely = cut(_compared(_around_hubs(merged), sketches, percent, only_sure=True).distinct())
    short = lists.where(F.col("count") <= BLOCK)
    return surely.union(_compared(_dealt(short, merged, connected_components(surely)), sketches, percent))


def _around_hubs(merged: DataFrame) -> DataFrame:
    """Merged lists in single blocks that each hold the hub too."""
    blocks = merged.groupBy("value").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member", "value"), F.col("blocks")).cast("int")
    where = F.when(F.col("member") == F.col("value"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    placed = merged.join(blocks, "value").select("value", "member", F.explode(where).alias("low"))
    return placed.select("value", "member", F.lit(True).alias("merged"), "low", F.col("low").alias("high"))


def _dealt(short: DataFrame, merged: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal merged lists out in pairs of blocks, without the pairs inside their largest joined group."""
    long = merged.join(groups.withColumnRenamed("node", "member"), "member", "left")
    long = long.withColumn("component", F.coalesce("component", "member"))
    sizes = long.groupBy("value", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("value").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("count"))
    size = F.col("largest.size")
    long = long.join(largest, "value").where(size < F.col("count")).select(
        "value",
        "member",
        F.lit(True).alias("merged"),
        (F.col("component") == F.col("largest.component")).alias("joined"),
        F.ceil(size / BLOCK).cast("int").alias("closed"),
        F.ceil((F.col("count") - size) / BLOCK).cast("int").alias("open"),
    )
    whole = [F.lit(False).alias("merged"), F.lit(False).alias("joined"), F.lit(0).alias("closed"), F.lit(1).alias("open")]
    # Blocks below ``closed`` hold the joined group: they meet the open blocks, not each other.
    code = F.xxhash64("member")
    own = F.when(F.col("joined"), F.pmod(code, F.col("closed"))).otherwise(F.col("closed") + F.pmod(code, F.col("open")))
    first = F.when(F.col("joined"), F.col("closed")).otherwise(F.lit(0))
    return (
        short.select("value", "member", *whole)
        .union(long)
        .select("value", "member", "merged", own.cast("int").alias("own"), F.explode(F.sequence(first, F.col("closed") + F.col("open") - 1)).alias("other"))
        .select("value", "member", "merged", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def _compared(dealt: DataFrame, sketches: DataFrame, percent: int, only_sure: bool = False) -> DataFrame:
    keys = ["merged", "value", "low", "high"]
    return (
        dealt.join(sketches, "member")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "n", "member")
        .select(*keys, "member", "n", "sketch")
        .mapInArrow(lambda batches: _linked(batches, percent, only_sure), "a long, b long")
    )


def _linked(batches: Iterator[pa.RecordBatch], percent: int, only_sure: bool) -> Iterator[pa.RecordBatch]:
    """Go through sorted lists, holding one list at a time besides the current batch."""
    held: list[pa.RecordBatch] = []

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        key = [table.column(c).to_numpy() for c in ("merged", "value", "low", "high")]
        member, n = table.column("member").to_numpy(), table.column("n").to_numpy()
        sketch = table.column("sketch").to_pylist()
        new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in key], axis=0)) + 1
        edges: list[tuple[int, int]] = []
        for a, b in zip([0, *new.tolist()], [*new.tolist(), len(member)], strict=True):
            if b - a > 1:
                unsure = "none" if only_sure else "all" if key[0][a] else "first met"
                edges += [(member[a + x], member[a + y]) for x, y in similar_pairs(n[a:b], sketch[a:b], percent, unsure)]
        pairs = np.sort(np.array(edges, np.int64).reshape(-1, 2), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("merged", "value", "low", "high")), strict=True))
        tail = keys.index(keys[-1])  # from here on the list may go on in the next batch
        if keys[0] != last and held:
            yield links(held)
            held = []
        if tail or keys[-1] != last:
            if tail:
                yield links([*held, batch.slice(0, tail)])
            held = [batch.slice(tail)]
        else:
            held.append(batch)
        last = keys[-1]
    if held:
        yield links(held)


def similar_pairs(n: np.ndarray, sketches: list[bytes], percent: int, wanted: str = "all") -> list[tuple[int, int]]:
    """Pairs of one list worth confirming; sizes ``n`` ascend.

    The estimate is the share of common values among all values of both
    sketches up to where both are complete.  Surely similar pairs join their
    sides, and pairs inside one joined group are left out: they could only
    confirm what is linked already.  Pairs within five standard errors of
    the limit are unsure: ``wanted`` says whether to return "all" of them,
    "none", or those "first met" in this list.
    """
    m, limit = len(n), percent / 100
    size = np.minimum(n, SKETCH)
    top = np.uint32(0xFFFFFFFF)
    values = np.full((m, int(size.max())), top)
    for i, sketch in enumerate(sketches):
        values[i, : size[i]] = np.frombuffer(sketch, np.uint32)
    reach = np.where(n > SKETCH, values[np.arange(m), size - 1], top)
    margin = 5 * np.sqrt(limit * (1 - limit) / SKETCH)
    folded = None
    if m > 32:
        folded = np.zeros((m, FOLDED), np.float32)
        rows = np.repeat(np.arange(m), size)
        np.add.at(folded, (rows, values[np.arange(values.shape[1]) < size[:, None]] % FOLDED), 1)
    ends = np.searchsorted(n, n * 100 // percent, "right")
    group = np.arange(m)
    sure: list[tuple[int, int]] = []
    unsure: list[tuple[int, int]] = []
    common = np.empty((0, 0))
    for x in range(m - 1):
        if folded is not None and x % 64 == 0:
            common = folded[x : x + 64] @ folded[x:].T
        others = x + 1 + np.flatnonzero(group[x + 1 : ends[x]] != group[x])
        if folded is not None and len(others):
            whole = n[others] <= SKETCH
            least = np.where(whole, limit / (1 + limit) * (n[x] + n[others]), (limit - margin) * size[x]) - 0.01
            others = others[common[x % 64, others - x // 64 * 64] >= least]
        if not len(others):
            continue
        own, theirs = values[x, : size[x]], values[others]
        upto = np.minimum(reach[x], reach[others])
        within = theirs <= upto[:, None]
        within &= np.arange(theirs.shape[1]) < size[others, None]
        shared = (within & (own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs)).sum(1)
        union = np.searchsorted(own, upto, "right") + within.sum(1) - shared
        whole = (n[x] <= SKETCH) & (n[others] <= SKETCH)
        slack = np.where(whole, 0, margin)
        similar = shared >= (limit + slack) * union - 1e-9
        for y in others[similar].tolist():
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                sure.append((x, y))
        unsure += [(x, y) for y in others[~similar & (shared >= (limit - slack) * union)].tolist()]
    if wanted == "none":
        return sure
    unsure = [(x, y) for x, y in unsure if group[x] != group[y]]
    return sure + (_first_met(values, unsure) if unsure and wanted == "first met" else unsure)


def _first_met(values: np.ndarray, pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of pairs with full sketches, those whose first common list is this one; other lists return the rest."""
    neighbours = (values[:, : LISTED - 1].astype(np.uint64) << np.uint64(32)) | values[:, 1:LISTED]
    everywhere = (neighbours[:, :, None] == neighbours[0]).any(1).all(0)
    this = neighbours[0][everywhere].min()
    out = []
    for i in range(0, len(pairs), 4096):
        x, y = np.array(pairs[i : i + 4096]).T
        common = (neighbours[x][:, :, None] == neighbours[y][:, None, :]).any(2)
        first = neighbours[x, common.argmax(1)]
        out += list(zip(x[first == this].tolist(), y[first == this].tolist(), strict=True))
    return out


def _filter(ids: DataFrame) -> object:
    """A broadcast filter of the documents in ``ids`` (doc_id): 64 bits a number, one bit for each remainder of doc_id."""
    bit = ids.select(F.pmod("doc_id", F.lit(FILTER_BITS)).alias("bit"))
    blocks = bit.groupBy(F.shiftright("bit", 6).alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64 + 1, np.int64)
    bits[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64)
    return ids.sparkSession.sparkContext.broadcast(bits)


def _confirmed(rows: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate pairs whose full shingle sets are similar enough.

    Texts are not shuffled: a filter picks the documents where they are read,
    and the few that pass it without need find no pair.  Nor is a set sent
    once for every pair: documents that pairs connect mostly share a cell, so
    a set goes to few cells however many pairs it is in.
    """
    wanted = _filter(candidates.select(F.explode(F.array("a", "b")).alias("doc_id")))
    sets = cut(rows.where("doc_id is not null").mapInArrow(_full_sets(size, wanted), _FULL))
    pairs, dealt = _in_cells(candidates, sets)
    return (
        pairs.groupBy("low", "high")
        .cogroup(dealt.groupBy("from", "to"))
        .applyInArrow(lambda pairs, sets: _similar(pairs, sets, percent), "a long, b long")
    )


def _in_cells(candidates: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs with the cell (low, high) of each, and the sets that every cell (from, to) needs, once each."""
    # Documents go by the smallest one that two steps along smallest neighbours reach: large groups have very many pairs, too many to follow them all.
    both = candidates.select("a", "b").union(candidates.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = cut(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")))
    second = first.select(F.col("node").alias("component"), F.col("component").alias("second"))
    groups = first.join(second, "component").select("node", F.col("second").alias("component"))
    places = cut(_places(sets.select("doc_id", (F.length("shingles") / 8).alias("n")), groups))
    of_a, of_b = (places.select(F.col("doc_id").alias(c), F.col("place").alias(f"of_{c}")) for c in "ab")
    cell = [F.least("of_a", "of_b").alias("low"), F.greatest("of_a", "of_b").alias("high")]
    pairs = cut(candidates.join(of_a, "a").join(of_b, "b").select(*cell, "a", "b"))
    needed = pairs.select(F.col("low").alias("from"), F.col("high").alias("to"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return pairs, needed.join(sets, "doc_id").select("from", "to", "doc_id", "shingles")


def _places(sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every document in a pair a place: one for a whole group of similar documents, or several for a large one."""
    weights = groups.join(sizes.groupBy("doc_id").agg(F.sum("n").alias("n")), groups["node"] == F.col("doc_id")).select("doc_id", "component", "n")
    places = F.ceil((F.sum("n") + 1) / CELL)
    count = weights.agg(places).first()[0] or 1
    parts = weights.groupBy("component").agg(places.alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return weights.join(parts, "component").select("doc_id", F.pmod(F.xxhash64("component", part), F.lit(count)).alias("place"))


def _similar(pairs: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    """The pairs of one cell that are similar; a document with several texts has a set for each."""
    of = defaultdict(list)
    for doc_id, shingles in zip(sets.column("doc_id").to_pylist(), sets.column("shingles"), strict=True):
        of[doc_id].append(np.frombuffer(shingles.as_buffer(), np.uint64))

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        if not len(x) or not len(y):
            return False
        shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    ends = zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist(), strict=True)
    return pairs.select(["a", "b"]).filter(pa.array([any(similar(x, y) for x in of[a] for y in of[b]) for a, b in ends], pa.bool_()))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each near-duplicate group and every other row, with all columns.

    The row kept is one of the group's smallest doc_id.  Rows that share
    doc_id and text count as one row; rows that share only their doc_id are
    judged each by its own text.  Rows without doc_id stay.
    """
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id").cast("long"))
    else:  # numbers in the order of doc_id tell the rows apart
        distinct = known.dropDuplicates(["doc_id", "text"]).orderBy("doc_id").withColumn("_row", F.monotonically_increasing_id())
        rows = stored(distinct.union(docs.where("doc_id is null").withColumn("_row", F.lit(None).cast("long"))))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, percent)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)
