"""Source divergence audit: how differently the sources of a language use its words.

Sources are compared by smoothed term frequencies.  Term texts are materialized
late.  Tasks count terms where the documents lie and store each count with the
term's 64-bit digest and its text; every shuffle of counts carries the digest
alone.  Texts are read back from the stored counts only for terms that are
kept: the smallest and the greatest text of a digest tell whether two terms
share it, and such digests are split and counted by text.  Reports get their
texts joined at the end.

A share is ``1 + floor(10^9 (count + 5) / (N + 5 V))``, with N the counts of all
V kept terms together; all sums are integers.

Defined results for odd rows: null text, language or source reads as empty
text; a group without terms has the shares of a group that never uses any;
repeated rows count each time; an empty table gives no rows; extra columns are
not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywatch.session import materialize
from quaywatch.sources.tables import read_table

#: Bytes of a text that belong to terms stay, A to Z in lower case; others become blanks.
TERM_BYTES = bytes(b if b >= 128 or bytes([b]).isalpha() else 32 for b in range(256)).lower()
SMOOTHING = 5
SCALE = 1_000_000_000
#: Different (language, source, term) counts that a task holds before it passes them on.
HELD_COUNTS = 500_000
#: Words of 64 bits in the filter for frequent terms.
FILTER_WORDS = 1 << 18
#: Shares that one task compares: its terms times the sources of their language.
CELLS_PER_TASK = 100_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and the documents that hold it; null marks the group itself."""
    occurrences: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            held_by = documents[lang, source]
            terms = [None, *(t.decode() for t in counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                 pa.array([0, *counts.values()], pa.int64()), pa.array([0, *(held_by[t] for t in counts)], pa.int64())],
                ["lang", "source", "term", "occurrences", "documents"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            terms = text.encode().translate(TERM_BYTES).split()
            occurrences[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > HELD_COUNTS:
            yield from flush()
    yield from flush()


def count_terms(docs: DataFrame, digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Stored term counts of all tasks: ``lang, source, digest, occurrences, documents, term``."""
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, occurrences long, documents long")
    return materialize(counts.withColumn("digest", digest("term")), "term-counts")


def frequent_digests(counts: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, digest)`` found in at least ``min_documents`` documents of the language."""
    sums = counts.where(F.col("term").isNotNull()).groupBy("lang", "digest").agg(F.sum("documents").alias("n"))
    return materialize(sums.where(F.col("n") >= min_documents).select("lang", "digest"), "frequent-digests")


def _place() -> Column:
    """Where the filter keeps a digest's bit; mixed again, as any function may have made the digest."""
    return F.pmod(F.xxhash64("digest"), F.lit(FILTER_WORDS * 64))


def likely_counts(counts: DataFrame, digests: DataFrame) -> DataFrame:
    """The stored counts of ``digests`` and a few others.

    Most terms are rare, so most rows go here, where they lie, before any of them
    is shuffled with its text.  The filter is a bit map of a fixed 2 MB for any
    corpus; joins with the digests themselves remove what it lets through.
    """
    bits = digests.withColumn("place", _place()).select(
        F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place % 64 AS INT))").alias("bits"))
    none = digests.sparkSession.range(FILTER_WORDS).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = bits.unionByName(none).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("table"))
    rows = counts.where(F.col("term").isNotNull()).withColumn("place", _place()).withColumn(
        "bits", F.get(table.scalar(), F.shiftright("place", 6).cast("int")))
    return rows.where(F.expr("getbit(bits, cast(place % 64 AS INT)) = 1")).drop("place", "bits")


def kept_terms(terms: DataFrame, digests: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, digest, split, term, term_id)`` of the terms in at least ``min_documents`` documents of their language.

    ``split`` is null where the digest stands for one term.  Where it stands
    for several, each has a row and ``split`` holds its text.
    """
    # Tasks reduce their texts to two for each digest before those are shuffled.
    texts = materialize(terms.groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
                        .join(digests, ["lang", "digest"], "left_semi"), "term-texts")
    kept = texts.where(F.col("term") == F.col("last")).select(
        "lang", "digest", F.lit(None).cast("string").alias("split"), "term")
    shared = texts.where(F.col("term") != F.col("last")).select("lang", "digest")
    if shared.head(1):
        sums = (terms.join(shared, ["lang", "digest"], "left_semi").groupBy("lang", "digest", "term")
                .agg(F.sum("documents").alias("n")))
        kept = kept.unionByName(sums.where(F.col("n") >= min_documents)
                                .select("lang", "digest", F.col("term").alias("split"), "term"))
    return materialize(kept.withColumn("term_id", F.monotonically_increasing_id()), "kept-terms")


def kept_counts(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """``(lang, source, term_id, n)``: occurrences of the kept terms in each source that uses them.

    Sums are taken by digest too, so they need no shuffle after the join.
    """
    def sums(terms: DataFrame, *key: str) -> DataFrame:
        return (counts.join(terms, ["lang", *key]).groupBy("lang", *key, "source", "term_id")
                .agg(F.sum("occurrences").alias("n")).select("lang", "source", "term_id", "n"))
    used = sums(kept.where(F.col("split").isNull()).select("lang", "digest", "term_id"), "digest")
    several = kept.where(F.col("split").isNotNull())
    if several.head(1):
        used = used.unionByName(sums(several.select("lang", "digest", F.col("split").alias("term"), "term_id"), "digest", "term"))
    return materialize(used, "kept-counts")


def share(count: Column, total: Column) -> Column:
    """The smoothed share of a count in units of 10^-9, plus one; exact for any 64-bit counts."""
    return F.lit(1) + F.call_function("div", (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE),
                                      total.cast("decimal(20,0)"))


def _distances(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences between the shares of each two sources over the terms of one part of a language."""
    sources = groups.column("source").to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    ids, rows = np.unique(terms.column("term_id").to_numpy(), return_inverse=True)
    shares = np.repeat(groups.column("unused_share").to_numpy()[:, None], len(ids), axis=1)
    shares[[place[s] for s in terms.column("source").to_pylist()], rows] = terms.column("share").to_numpy()
    first, second, sums = [], [], [np.zeros(0, np.int64)]
    for i in range(len(sources) - 1):
        first += [sources[i]] * (len(sources) - 1 - i)
        second += sources[i + 1:]
        sums.append(np.abs(shares[i + 1:] - shares[i]).sum(axis=1))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(first), pa.string()), "a": pa.array(first, pa.string()),
                     "b": pa.array(second, pa.string()), "value": np.concatenate(sums)})


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each two sources of a language, in both directions.

    The terms of a language are dealt to parts by their number, each part
    compares all sources over its terms, and the parts are added up.
    """
    largest = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0]
    parts = (largest or 0) // CELLS_PER_TASK + 1
    terms = shares.withColumn("part", F.pmod(F.xxhash64("term_id"), F.lit(parts)))
    everywhere = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    compared = (terms.select("lang", "part", "source", "term_id", "share").groupBy("lang", "part")
                .cogroup(everywhere.select("lang", "part", "source", "unused_share").groupBy("lang", "part"))
                .applyInArrow(_distances, "lang string, a string, b string, value long"))
    sums = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return sums.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")


def overused_terms(shares: DataFrame, kept: DataFrame, top: int) -> DataFrame:
    """``(lang, source, item, value)``: the ``top`` terms that a source uses most beyond its language, ties by text.

    Terms are ranked by value alone, equal ones with the same rank; only those
    that may reach the report get their text.
    """
    group = Window.partitionBy("lang", "source")
    value = F.col("share") - F.col("lang_share")
    first = (shares.select("lang", "source", "term_id", value.alias("value")).where("value > 0")
             .withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top))
    return (first.join(kept.select("term_id", F.col("term").alias("item")), "term_id")
            .withColumn("place", F.row_number().over(group.orderBy(F.desc("value"), "item"))).where(F.col("place") <= top)
            .select("lang", "source", "item", "value"))


def source_divergence(docs: DataFrame, min_documents: int = 30, top: int = 50,
                      digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Distances between the sources of each language and the terms each source overuses.

    One row per finding: ``part`` is 'pair' (``item`` another source) or 'term'
    (``item`` a term); ``rank`` counts from 1 within source and part.
    """
    counts = count_terms(docs, digest)
    digests = frequent_digests(counts, min_documents)
    likely = likely_counts(counts, digests)
    kept = kept_terms(likely, digests, min_documents)
    used = kept_counts(likely, kept)
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    all_terms = F.coalesce("terms", F.lit(0))
    group_sum = F.coalesce("n", F.lit(0))
    groups = materialize(
        counts.where(F.col("term").isNull()).select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", all_terms.alias("terms"),
                (group_sum + SMOOTHING * all_terms).alias("total"),
                (F.sum(group_sum).over(Window.partitionBy("lang")) + SMOOTHING * all_terms).alias("lang_total"))
        .withColumn("unused_share", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"))).otherwise(F.lit(0))),
        "source-totals")
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term_id"))
    shares = materialize(
        used.withColumn("in_lang", in_lang).join(groups, ["lang", "source"])
        .select("lang", "source", "term_id", share(F.col("n"), F.col("total")).alias("share"),
                share(F.col("in_lang"), F.col("lang_total")).alias("lang_share")), "term-shares")
    found = (source_distances(shares, groups).withColumn("part", F.lit("pair"))
             .unionByName(overused_terms(shares, kept, top).withColumn("part", F.lit("term"))))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).select("lang", "source", "part", "item", "value", "rank")


def corpus_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over the documents table."""
    return source_divergence(read_table(spark, folder, "documents"))
