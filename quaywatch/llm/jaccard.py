"""N-gram Jaccard join: exact links between documents whose shingle sets nearly agree.

Two sets with a Jaccard similarity of at least ``percent`` differ in few
shingles.  Cut by hash into more parts than they can differ in, they must agree
on whole parts, so documents that share a part's fingerprint are the only
candidates.  There are a quarter more parts than needed, so each set can leave
out as many of its most frequent ones: of the parts that two linked sets agree
on, the rarest always stays.  How many shingles of two sets fall into each range of hash values
bounds how much they differ, which drops most that agree on a part by chance.
Copies with equal sets are joined first and count as one.

Candidates form families.  A family's sets are compared in the tasks with
inverted lists, and relations between sets save most of that work:

* lists hold sets by position in order of size, so all blocks of a list outside
  the sizes that could link are skipped;
* the overlaps of a set with all others are derived from those of a highly
  similar set already answered: only the lists of shingles in which the two
  differ are read.

Large families are cut into blocks, and each pair of blocks is a group of its
own, so memory stays bounded however many near copies there are.

Defined results for odd rows: null texts and texts without words have an empty
set and link with nothing; fewer words than a shingle make one shingle;
repeated rows are one document; an empty table gives an empty result; further
columns pass through the filter, whatever their names.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywatch.llm.hashes import hashed_words, mix, shingles, slices
from quaywatch.operators.graph import connected_components, undirected_edges
from quaywatch.session import materialize
from quaywatch.sources.tables import read_table

#: Shingles held by one task at once, and by one block of a family.
BLOCK_SHINGLES = 2_000_000
#: One more part for so many that linked sets can differ in, and one more.  A set leaves out as many parts:
#: first those without shingles, then those that most sets have.
PER_SPARE = 4
#: Larger groups that agree on a part are joined unseen instead of being compared.
LARGE_GROUP = 20_000
#: Ranges of hash values in which the shingles of small sets are counted; larger sets get more, up to the second.
RANGES, MOST_RANGES = 256, 1 << 15
#: How far two counts are apart at least, by the difference of their last four bits.
APART = np.minimum(np.arange(16), 16 - np.arange(16)).astype(np.uint8)
PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, ranges binary"


def shingle_sets(texts: pa.StringArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = hashed_words(texts, lower=True)
    grams = shingles(words, size)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            yield np.unique(grams[start: end - size + 1])
        else:
            yield shingles(words[start:end], end - start) if end > start else grams[:0]


class SizeClasses:
    """Ranges of set sizes; sets that can link lie in the same or in neighbouring ranges."""

    def __init__(self, percent: int):
        self.percent, self.last = percent, [0]

    def of(self, n: int) -> int:
        while self.last[-1] < n:
            self.last.append((self.last[-1] + 1) * 100 // self.percent)
        return bisect_left(self.last, n)

    def parts(self, k: int) -> tuple[int, int]:
        """How many parts sets are cut into if the larger is in range k, and how many of them are spare.

        Without the spare ones they are still more than linked sets can differ in.  No parts if these must be equal.
        """
        self.of(self.last[-1] + 1 if k >= len(self.last) else 1)
        differ = 2 * self.last[k] * (100 - self.percent) // (100 + self.percent)
        spare = 1 + differ // PER_SPARE
        return (differ + 1 + spare, spare) if differ else (0, 0)


def part_prints(found: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, list[int]]:
    """Fingerprints of the parts of one sorted set, for its own size range and the next.

    The last bit of each is that of its size range's number.  Second, for both values of this bit: how many of
    these fingerprints the set may leave out.
    """
    k, out, spares = classes.of(len(found)), [found[:0]], [0, 0]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found))))
    for size_class in (k, k + 1):
        parts, spare = classes.parts(size_class)
        if not parts:
            continue
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        at = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        prints = sums[at[1:]] - sums[at[:-1]]
        names = np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 32)
        full = at[1:] > at[:-1]
        spares[size_class & 1] = max(0, spare - (parts - np.count_nonzero(full)))
        if parts - np.count_nonzero(full) > spare:
            full[:] = True
        out.append(mix(prints + mix(names))[full] & ~np.uint64(1) | np.uint64(size_class & 1))
    return np.concatenate(out), spares


def range_counts(found: np.ndarray) -> bytes:
    """How many shingles lie in each range of hash values: the last four bits of each count.

    Ranges grow with the set, so that each holds few shingles and the counts
    of unrelated sets differ more than those of linked sets can.
    """
    ranges = RANGES
    while ranges < MOST_RANGES and len(found) > 8 * ranges:
        ranges *= 2
    shift = np.uint64(64 - (ranges.bit_length() - 1))
    counts = (np.bincount((found >> shift).astype(np.int64), minlength=ranges) & 15).astype(np.uint8)
    return (counts[::2] | counts[1::2] << 4).tobytes()


def _common_ranges(packed: list[bytes]) -> np.ndarray:
    """The counts of several sets, one row each, over the ranges of the set with the fewest."""
    fewest, rows = min(map(len, packed)), []
    for one in packed:
        halves = np.frombuffer(one, np.uint8)
        while len(halves) > fewest:
            sums = (halves & 15) + (halves >> 4) & 15
            halves = sums[::2] | sums[1::2] << 4
        rows.append(halves)
    halves = np.stack(rows)
    return np.concatenate((halves & 15, halves >> 4), 1)


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document: its set's size, a 128-bit digest of the set and its shingles in each range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                counts, a, b, ranges = [], [], [], []
                for found in shingle_sets(rows.column(1), size):
                    counts.append(len(found))
                    a.append(mix(found).sum(dtype=np.uint64))
                    b.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                    ranges.append(range_counts(found))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(counts, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
                    pa.array(np.array(b, np.uint64).view(np.int64)), pa.array(ranges, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "ranges"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PROFILE)


def set_parts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, part, spare)``: the parts of each set, and how many of this size range it may leave out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in batches:
            for rows in slices(batch, 1):
                found = [part_prints(one, classes) for one in shingle_sets(rows.column(1), size)]
                parts = np.concatenate([parts for parts, _ in found])
                spare = np.concatenate([np.array(spares, np.int32)[(parts & np.uint64(1)).astype(np.int64)]
                                        for parts, spares in found])
                ids = np.repeat(rows.column(0).to_numpy(), [len(parts) for parts, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(parts.view(np.int64)), pa.array(spare)], ["doc_id", "part", "spare"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, part long, spare int")


def _may_link(sizes: np.ndarray, ranges: np.ndarray, size: int, one: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be as similar as ``percent`` to another, by their sizes and by their shingles in each range."""
    differ = APART[(ranges - one) & 15].sum(1, dtype=np.int64)
    return ((100 + percent) * differ <= (100 - percent) * (sizes + size)) & (
        100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))


def candidate_edges(table: pa.Table, percent: int) -> pa.Table:
    """Edges that connect, within each part's group, all sets with a chain of possible links."""
    table = table.sort_by("part").combine_chunks()
    part, ids, sizes = (table.column(c).to_numpy() for c in ("part", "doc_id", "n_shingles"))
    packed = table.column("ranges")
    cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
    a, b = [ids[:0]], [ids[:0]]
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        ranges = _common_ranges(packed[start:end].to_pylist())
        left, reached = np.arange(start, end), []
        while len(left):
            if not reached:
                reached, left = [int(left[0])], left[1:]
            at = reached.pop()
            near = _may_link(sizes[left], ranges[left - start], sizes[at], ranges[at - start], percent)
            a.append(np.full(np.count_nonzero(near), ids[at]))
            b.append(ids[left[near]])
            reached += left[near].tolist()
            left = left[~near]
    edges = np.unique(np.stack((np.concatenate(a), np.concatenate(b)), 1), axis=0)
    return pa.table({"doc_id": edges.max(1), "first_id": edges.min(1)})


def family_links(sets: list[np.ndarray], percent: int,
                 settled: Callable[[int], bool] = lambda i: False) -> Iterator[tuple[int, np.ndarray]]:
    """``(i, linked)`` for sets of a family that is sorted by size: the sets linked with set i.

    The middle set comes first, then the others by size.  Each is answered unless ``settled`` when its turn comes.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets))
    ids = [np.searchsorted(tokens, s).astype(np.int32) for s in sets]
    # All lists in one array, shingle by shingle, each with the positions of its sets, smallest set first.
    postings = np.concatenate(ids).astype(np.int64) * n + np.repeat(np.arange(n), sizes)
    postings.sort()
    posted = (postings % n).astype(np.int32)

    def overlaps_with(shingle: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the shingles each set from position low to high has; the rest of the lists is skipped."""
        first = shingle.astype(np.int64) * n
        start, end = np.searchsorted(postings, first + low), np.searchsorted(postings, first + high)
        blocks = [posted[a:b] for a, b in zip(start.tolist(), end.tolist())]
        return np.bincount(np.concatenate([posted[:0], *blocks]), minlength=high)[low:high]

    first = n // 2
    answered, overlaps = ids[first], overlaps_with(ids[first], 0, n)
    for i in (first, *range(first), *range(first + 1, n)):
        if i != first and settled(i):
            continue
        mine = ids[i]
        low = int(np.searchsorted(sizes, -(-sizes[i] * percent // 100)))
        high = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if i != first and len(answered) + len(mine) - 2 * overlaps[i] >= len(mine) // 2:
            # Later sets are no smaller, so none of them asks for positions before low.
            answered, overlaps[low:] = mine, overlaps_with(mine, low, n)
            shared = overlaps[low:high]
        else:
            shared = (overlaps[low:high] + overlaps_with(np.setdiff1d(mine, answered, True), low, high)
                      - overlaps_with(np.setdiff1d(answered, mine, True), low, high))
        union = sizes[i] + sizes[low:high] - shared
        linked = np.flatnonzero(100 * shared >= percent * union) + low
        yield i, linked[linked != i]


def _links_in_group(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that connect the sets of each family of a group, one less than the sets that they connect."""
    out: list[tuple[int, int]] = []
    table = table.combine_chunks().sort_by("family")
    families = table.column("family").to_numpy()
    cuts = [0, *(np.flatnonzero(families[1:] != families[:-1]) + 1).tolist(), len(families)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        rows = table.slice(start, end - start)
        ids, sets = rows.column("doc_id").to_numpy(), []
        for batch in rows.select(["doc_id", "text"]).to_batches():
            for part in slices(batch, 1):
                sets += shingle_sets(part.column(1), size)
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), ids[i]))
        label, middle = np.arange(len(sets)), len(sets) // 2
        # Links between sets that both are connected to the middle one would connect nothing new.
        for i, linked in family_links([sets[i] for i in order], percent, lambda i: label[i] == label[middle]):
            others = np.unique(label[linked])
            for other in others[others != label[i]]:
                out.append((int(ids[order[i]]), int(ids[order[int(linked[label[linked] == other][0])]])))
                label[label == other] = label[i]
    return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def _thin(stars: DataFrame) -> DataFrame:
    """The same connections with fewer edges: what a document is joined to is joined to the smallest of it."""
    least = F.min("first_id").over(Window.partitionBy("doc_id"))
    return stars.withColumn("least", least).select(
        F.when(F.col("first_id") == F.col("least"), F.col("doc_id")).otherwise(F.col("first_id")).alias("doc_id"),
        F.col("least").alias("first_id")).distinct()


def _place(members: DataFrame, percent: int) -> DataFrame:
    """``(id, family, group)``: small families share groups, large ones are cut so that all possible links stay inside one.

    Sets link only with sets of nearly their size, so a large family is first
    cut into bands of sizes that overlap, then each band into pairs of blocks.
    """
    limit = F.lit(float(BLOCK_SHINGLES))
    weight = members.groupBy(F.col("family").alias("family_")).agg(F.sum("n_shingles").alias("weight"))
    total = weight.agg(F.sum("weight")).first()[0] or 0
    groups = max(members.sparkSession.sparkContext.defaultParallelism, 4 * total // BLOCK_SHINGLES)
    weighed = members.join(weight, F.col("family") == F.col("family_")).drop("family_")
    small = weighed.where(F.col("weight") <= limit).select(
        "id", "family", F.pmod(F.xxhash64("family"), F.lit(groups)).cast("string").alias("group"))
    step = math.log(100 / percent * 1.001)
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(step))
    banded = weighed.where(F.col("weight") > limit).select(
        "id", "family", "n_shingles", F.explode(F.array(size_class, size_class + 1)).alias("band"))
    blocks = banded.groupBy(F.col("family").alias("family_"), F.col("band").alias("band_")).agg(
        F.ceil(F.sum("n_shingles") / limit).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.concat_ws(
        ",", F.col("family"), F.col("band"), F.least(F.col("block"), j), F.greatest(F.col("block"), j)))
    large = banded.join(blocks, (F.col("family") == F.col("family_")) & (F.col("band") == F.col("band_"))).withColumn(
        "block", block).select("id", "family", F.explode(pairs).alias("group"))
    return small.unionByName(large)


def agreeing_parts(parts: DataFrame) -> DataFrame:
    """``(doc_id, part, n, first_id)``: groups of n sets that agree on a part; all linked sets meet in some group.

    Near copies agree on many parts; parts with the same members are one group.
    """
    part = Window.partitionBy("part")
    by_frequency = Window.partitionBy("doc_id", F.col("part").bitwiseAND(1)).orderBy(F.desc("n"), "part")
    shared = parts.withColumn("n", F.count(F.lit(1)).over(part)).where("n > 1")
    rare = shared.withColumn("place", F.row_number().over(by_frequency)).where("place > spare")
    return rare.select(
        "doc_id", F.bit_xor(F.xxhash64("doc_id")).over(part).alias("part"), F.count(F.lit(1)).over(part).alias("n"),
        F.min("doc_id").over(part).alias("first_id")).where("n > 1").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest doc_id that links lead to from each document."""
    profile = materialize(profiles(docs, size), "shingle-profiles")
    key = ["set_a", "set_b", "n_shingles"]
    first = materialize(profile.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id")), "shingle-sets")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    once = texts.join(first.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")
    agreeing = materialize(agreeing_parts(set_parts(once, size, percent)), "agreeing-parts")
    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = profile.select(F.col("doc_id").alias("id"), "n_shingles", "ranges")
    near = agreeing.where(f"n <= {LARGE_GROUP}").join(known, F.col("doc_id") == F.col("id")).select(
        "part", "doc_id", "n_shingles", "ranges").groupBy(F.pmod(F.xxhash64("part"), F.lit(shards))).applyInArrow(
        lambda t: candidate_edges(t, percent), "doc_id long, first_id long")
    large = agreeing.where(f"n > {LARGE_GROUP} AND doc_id != first_id").select("doc_id", "first_id")
    stars = near.unionByName(large).distinct()
    family = connected_components(undirected_edges(_thin(_thin(stars)), "doc_id", "first_id"))
    members = family.toDF("id", "family")
    placed = materialize(_place(members.join(known, "id").select("id", "family", "n_shingles"), percent), "family-groups")
    links = texts.join(placed, F.col("doc_id") == F.col("id")).select("doc_id", "text", "family", "group") \
        .groupBy("group").applyInArrow(lambda t: _links_in_group(t, size, percent), "a long, b long")
    component = connected_components(undirected_edges(links, "a", "b"))
    named = component.toDF("node", "component_id")
    of_set = first.join(named, F.col("first_id") == F.col("node"), "left").select(
        *[F.col(k).alias(f"{k}_") for k in key], F.coalesce("component_id", "first_id").alias("component_id"))
    same = [F.col(k) == F.col(f"{k}_") for k in key]
    return profile.join(of_set, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, with the columns they came with.

    A doc_id that is repeated stays once; rows without one are all kept.
    """
    extra = near_duplicates(docs, size, percent).where("component_id != doc_id").select(F.col("doc_id").alias("copy_id"))
    kept = docs.join(extra, docs["doc_id"] == extra["copy_id"], "left_anti")
    # Rows without a doc_id are spread by their texts, as all of them stay.
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    repeat = F.row_number().over(same.orderBy(F.xxhash64("text")))
    return kept.select(F.struct("*").alias("given"), repeat.alias("repeat")).where(
        "repeat = 1 OR given.doc_id IS NULL").select("given.*")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets agree in nine parts of ten."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, percent=90)
