"""Language ID: Bayesian fusion of text, declared language, address suffix and host.

The text gives a likelihood per language from its byte trigrams.  Grouped sums
of these likelihoods over the whole corpus tell how often each declared
language and each address suffix comes with a language, and which languages a
host publishes.  Host priors are smoothed towards the host's domain and that
towards the corpus, so a host with few pages borrows from its neighbours.  The
language with the highest product of all evidence wins.

The trigram table covers every language that labels a text anywhere in the
table, however the rows are stored.  It is fitted on a bounded sample of texts
of each language (``sample_rows``) and has a fixed size for each; all counts
cover all rows.

Defined results for odd rows: null or empty text leaves the decision to the
other evidence; rows without a declared language, address or host use the
corpus-wide shares; repeated rows each get a result; an empty table gives an
empty result; further columns pass through, whatever their names, except that
``language`` and ``confidence`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.llm.hashes import slices
from quaywatch.llm.samples import sample_texts
from quaywatch.session import materialize
from quaywatch.sources.tables import read_table

TABLE_BITS = 16
#: Trigrams of one text depend on each other, so a text counts as at most this many independent ones.
INDEPENDENT = 60.0
SMOOTHING = 5.0


def trigrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """``(numbers, rows)`` of the byte trigrams inside the texts; ASCII capitals count as small letters."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]: ends[-1]]
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = (data + ((data >= 65) & (data <= 90)) * np.uint8(32)).astype(np.uint32)
    codes = ((data[:-2] * np.uint32(961) + data[1:-1]) * np.uint32(31337) + data[2:]) * np.uint32(2654435761)
    rows = np.repeat(np.arange(len(texts)), np.diff(ends))
    inside = rows[:-2] == rows[2:]
    return (codes >> np.uint32(32 - TABLE_BITS)).astype(np.int64)[inside], rows[:-2][inside]


@dataclass
class TextModel:
    """Log-probability of each trigram in each language."""

    languages: list[str]
    table: np.ndarray

    def likelihoods(self, texts: pa.StringArray) -> np.ndarray:
        """Per text the probability of each language before any other evidence."""
        numbers, rows = trigrams(texts)
        n = np.bincount(rows, minlength=len(texts))
        logs = np.stack([np.bincount(rows, t[numbers], len(texts)) for t in self.table], 1)
        logs *= np.minimum(1, INDEPENDENT / np.maximum(n, 1))[:, None]
        shares = np.exp(logs - logs.max(1, keepdims=True))
        return shares / shares.sum(1, keepdims=True)


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            languages = part.column(0).dictionary_encode()
            of = languages.indices.to_numpy()
            numbers, rows = trigrams(part.column(1))
            for i, language in enumerate(languages.dictionary):
                # A language whose texts are too short for trigrams still gets a row.
                counts = np.bincount(numbers[of[rows] == i], minlength=1 << TABLE_BITS)
                found = np.union1d([0], np.flatnonzero(counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language.as_py()] * len(found), pa.string()), pa.array(found), pa.array(counts[found])], ["lang", "number", "n"])


def train(labelled: DataFrame, sample_rows: int = 4000) -> TextModel:
    """Fit trigram frequencies on about ``sample_rows`` texts of each language in ``(text, lang)``."""
    counts = sample_texts(labelled, "lang", sample_rows).select("lang", "text").mapInArrow(
        _trigram_counts, "lang string, number long, n long").groupBy("lang", "number").agg(F.sum("n").alias("n")).toArrow()
    found = counts["lang"].to_numpy()
    languages = sorted(set(found)) or ["und"]
    table = np.full((len(languages), 1 << TABLE_BITS), 0.1)
    for i, language in enumerate(languages):
        rows = found == language
        table[i, counts["number"].to_numpy()[rows]] += counts["n"].to_numpy()[rows]
    return TextModel(languages, np.log(table / table.sum(1, keepdims=True)))


def html_evidence(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) as evidence: visible text, declared language, host, domain and suffix."""
    hidden = r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>"
    host = F.regexp_replace(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1)), r"^www\.", "")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    known = lambda c: F.when(c != "", c)
    return pages.select("*", F.regexp_replace("html", hidden, " ").alias("text"), known(declared).alias("declared"),
                        known(host).alias("host")).withColumns({
                            "domain": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), "suffix": F.regexp_extract("host", r"([^.]+)$", 1)})


def _shares(rows: DataFrame, key: str, k: int) -> DataFrame:
    """Expected number of rows of each language for each value of ``key``."""
    return rows.groupBy(key).agg(F.array(*[F.sum(F.get("likely", i)) for i in range(k)]).alias("counts"))


def _smooth(counts: Column, towards: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, towards, lambda c, p: (c + SMOOTHING * p) / (total + SMOOTHING))


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """``rows`` without ``text``, plus ``language`` and its ``confidence``.

    ``rows`` has ``text``, ``declared``, ``suffix``, ``domain`` and ``host``.
    """
    given = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("text", "language", "confidence")])
    rows = rows.select("text", "declared", "suffix", "domain", "host", given.alias("given"))
    k, at = len(model.languages), 0
    rest = [f for f in rows.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                likely = pa.FixedSizeListArray.from_arrays(pa.array(model.likelihoods(part.column(at)).ravel()), k)
                yield pa.RecordBatch.from_arrays([*[c for i, c in enumerate(part.columns) if i != at], likely.cast(pa.list_(pa.float64()))],
                                                 [*[f.name for f in rest], "likely"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rest], "likely array<double>"])
    scored = materialize(rows.mapInArrow(run, schema), "language-likelihoods")
    even = F.array(*[F.lit(1.0 / k)] * k)
    overall = scored.agg(F.array(*[F.coalesce(F.sum(F.get("likely", i)), F.lit(0.0)) for i in range(k)]).alias("c")).first()["c"]
    total = sum(overall)
    corpus = F.array(*[F.lit((c + 1) / (total + k)) for c in overall])

    out = scored
    for key in ("declared", "suffix"):
        # How much more often a language comes with this value than it does overall.
        lift = F.zip_with(_smooth(F.col("counts"), corpus), corpus, lambda p, q: p / q)
        table = _shares(scored.where(F.col(key).isNotNull()), key, k).select(F.col(key).alias(f"{key}_"), lift.alias(f"{key}_lift"))
        out = out.join(table, F.col(key) == F.col(f"{key}_"), "left").drop(f"{key}_")
    domains = _shares(scored.where("host IS NOT NULL"), "domain", k).select(
        F.col("domain").alias("domain_"), _smooth(F.col("counts"), corpus).alias("domain_prior"))
    hosts = scored.where("host IS NOT NULL").groupBy("host").agg(
        F.first("domain").alias("domain"), F.array(*[F.sum(F.get("likely", i)) for i in range(k)]).alias("counts"))
    priors = hosts.join(domains, F.col("domain").eqNullSafe(F.col("domain_"))).select(
        F.col("host").alias("host_"), _smooth(F.col("counts"), F.col("domain_prior")).alias("prior"))
    out = out.join(priors, F.col("host") == F.col("host_"), "left")
    ones = F.array(*[F.lit(1.0)] * k)
    fused = F.coalesce("prior", corpus, even)
    for part in (F.col("likely"), F.coalesce("declared_lift", ones), F.coalesce("suffix_lift", ones)):
        fused = F.zip_with(fused, part, lambda a, b: a * b)
    names = F.array(*[F.lit(x) for x in model.languages])
    return out.withColumn("fused", fused).withColumn("top", F.array_max("fused")).select(
        "given.*", F.get(names, F.array_position("fused", F.col("top")).cast("int") - 1).alias("language"),
        (F.col("top") / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)).alias("confidence"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page and every document; a document's source stands for its host."""
    docs = read_table(spark, folder, "documents")
    none = F.lit(None).cast("string")
    pages = html_evidence(read_table(spark, folder, "pages")).select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", "text", "declared", "suffix", "domain", "host")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", none.alias("declared"),
                        none.alias("suffix"), none.alias("domain"), F.col("source").alias("host"))
    return identify(pages.unionByName(texts), train(docs)).select(
        "doc_id", "page_id", "host", "declared", "language", "confidence")
