"""Quality rules: a cascade of document filters, ordered by what each rejects for its cost.

A rule is a named condition on the words and text of a document.  A bounded
sample gives every rule's selectivity (share of rows it rejects) and cost
(seconds per row); rules then run in order of rejection per cost inside one
``CASE WHEN``, which stops at the first rule that rejects.  The order changes
the time a run takes, never its verdicts.

Defined results for odd rows: null or empty text has no words and is rejected
by the length rule; repeated rows each get their verdict; an empty table gives
an empty result; further columns of the input pass through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, although ``body`` uses it often."""
    return F.get(F.transform(F.array(value), body), 0)


def words(text: Column) -> Column:
    """The runs of characters other than blank, tab, line feed, VT, FF and CR."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _word_chars(text: Column, w: Column) -> Column:
    return F.length(F.array_join(w, "")).cast("long")


def _symbols(text: Column, w: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long")


def _duplicate_lines(text: Column, w: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def _repeated_words(text: Column, w: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more, the first occurrence included.

    A window becomes one long: its hash above, its position in the low bits.  A
    primitive sort puts equal windows side by side, so long texts cost n log n.
    """
    shift = lambda v, by: F.call_function("shiftleft", v, by)
    zero = F.lit(0).cast("long")

    def windows(bits: Column) -> Column:
        return F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: shift(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long"))))

    def covered(found: Column, bits: Column) -> Column:
        hash_of = lambda i: F.call_function("shiftrightunsigned", F.get(found, i), bits)
        twice = F.filter(found, lambda v, i: F.coalesce(hash_of(i) == hash_of(i - 1), F.lit(False))
                         | F.coalesce(hash_of(i) == hash_of(i + 1), F.lit(False)))
        at = F.sort_array(F.transform(twice, lambda v: v.bitwiseAND(shift(F.lit(1).cast("long"), bits) - 1)))
        return F.aggregate(at, F.struct(zero.alias("n"), zero.alias("end")), lambda s, p: F.struct(
            (s["n"] + p + 3 - F.greatest(p, s["end"])).alias("n"), (p + 3).alias("end")), lambda s: s["n"])

    return _let(F.length(F.bin(F.size(w).cast("long"))), lambda bits: _let(windows(bits), lambda x: covered(x, bits)))


#: What rules may ask about a document: functions of its text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, w: F.size(w).cast("long"),
    "word_chars": _word_chars,
    "n_symbols": _symbols,
    "n_dup_lines": _duplicate_lines,
    "n_repeat_words": _repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` holds on its measures (looked up by name)."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


#: Every document must pass these whatever the cascade says.
BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
CASCADE = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 12 * m["n_words"])),
    Rule("duplicate_lines", lambda m: 5 * m["n_dup_lines"] > m["n_words"]),
)


class _OnDemand(Mapping):
    """Measures as expressions over a text and its words, built where a rule asks for them."""

    def __init__(self, text: Column, w: Column):
        self.text, self.w = text, w

    def __getitem__(self, name: str) -> Column:
        return MEASURES[name](self.text, self.w)

    def __iter__(self):
        return iter(MEASURES)

    def __len__(self) -> int:
        return len(MEASURES)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = CASCADE, sample_rows: int = 300) -> list[Rule]:
    """The rules by rejected share per second, both measured on ``sample_rows`` rows."""
    rows = docs.select(F.col("text").alias("text")).take(sample_rows)
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(rows, "text string").coalesce(1)

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        share = sample.agg(F.avg(_verdict([rule]).isNotNull().cast("int"))).first()[0]
        return share / (time.perf_counter() - began)

    worth(rules[0])  # the first run also starts executors and compiles code
    return sorted(rules, key=worth, reverse=True)


def _first_rejection(rules: list[Rule], measures: Mapping[str, Column]) -> Column:
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects(measures), F.lit(rule.name))
    return verdict


def _verdict(rules: list[Rule]) -> Column:
    """The first rule that rejects ``text``, or null; a text is split once, measures as far as rules get."""
    text = F.col("text")
    return _let(words(text), lambda w: _first_rejection(rules, _OnDemand(text, w)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = CASCADE) -> DataFrame:
    """The documents that no rule rejects, with the columns they came with."""
    return docs.where(_verdict(order_rules(docs, rules)).isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, whether it fails a base rule, and the cascade's verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ordered = order_rules(docs)
    text = F.col("text")
    all_measures = _let(words(text), lambda w: F.struct(*[f(text, w).alias(k) for k, f in MEASURES.items()]))
    measured = docs.select("doc_id", all_measures.alias("m")).select("doc_id", "m.*")
    columns = {k: F.col(k) for k in MEASURES}
    base = BASE_RULES[0].rejects(columns) | BASE_RULES[1].rejects(columns)
    rejected_by = _first_rejection(ordered, columns)
    return measured.select("doc_id", *MEASURES, base.alias("base_failed"),
                           (~base & rejected_by.isNull()).alias("kept"), rejected_by.alias("rejected_by"))
