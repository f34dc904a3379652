"""Secret scans: fixed patterns plus a linear-chain conditional random field over tokens.

The chain is the whole document, and every word of it is a token.  The field
tags each as the begin or inside of a secret or as outside, from the token's
shape, how usual its letter pairs are, its neighbouring words and features of
its document.  The best tags are found by Viterbi's algorithm; it skips tokens
whose scores already prove them outside, which leaves the tags as they are.

The model is trained on the driver, on made-up lines and on a bounded sample of
documents labelled by the patterns (``sample_rows``); it is about a megabyte.
Documents are scanned whole, row by row in the tasks, without a shuffle.

Defined results for odd rows: null or empty text has no spans; repeated rows
each get theirs; an empty table gives an empty result; further columns are
ignored by the scan and kept by the redaction.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.llm.samples import sample_texts
from quaywatch.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = range(3)
N_FEATURES = 1 << 16
NEVER = -1e9
#: The only feature of the end of a text.
END = 0
TOGETHER = 1 << 17
#: Tokens of one training example.
WINDOW = 16

OTHER, LOWER, UPPER, DIGIT, MARK, JOINER = range(6)
#: Kind of each ASCII character; the last entry stands for all letters beyond ASCII.
CHARACTERS = np.array([
    DIGIT if c.isdigit() else LOWER if c.islower() else UPPER if c.isupper() else MARK if c in "+/_" else JOINER if c in ".-" else OTHER
    for c in map(chr, range(128))] + [LOWER], np.uint8)
#: Letters as 1 to 26 whatever their case, digits as 27, all else as 0.
LETTERS = np.array([ord(c.lower()) - 96 if c.isalpha() else 27 if c.isdigit() else 0 for c in map(chr, range(128))] + [0], np.int64)
FIELD = (1 << 21) - 1
COUNTED = np.array([0, 1, 1 << 21, 1 << 42, 0, 0], np.int64)
HEXES = np.array([0, *[1] * 6, *[0] * 21], np.int64)
#: Which kinds may not follow each other inside a usual word; a capital may start one.
CHANGED = np.array([a != b and (a, b) != (UPPER, LOWER) and OTHER < min(a, b) and max(a, b) < MARK for a in range(6) for b in range(6)])
PLACES = np.random.default_rng(3).integers(1, 1 << 40, 64) | 1

WORDS = """the of and to in that was for with his they this have from one had word but not what all were when your can said there use
each which she how their will other about out many then them these some her would make like him into time has look two more write see
number way could people than first water been call who oil its now find long down day did get come made may part over new sound take
only little work know place year live back give most very after thing our just name good sentence man think say great where help through
much before line right too mean old any same tell boy follow came want show also around form three small set put end does another well
large must big even such because turn here why ask went men read need land different home move try kind hand picture again change off
play spell air away animal house point page letter mother answer found study still learn should world correct horse battery staple
required garden question river mountain window yellow winter station government information development international""".split()
NAMES = ("key", "password", "auth", "bearer", "secret", "token", "credential", "private key", "passphrase", "passwd", "api key", "login")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns, leftmost without overlap for each kind."""
    lower = text.lower()
    spans = []
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


@dataclass
class Tokens:
    """The words of some texts that a zero character parts, and the words' characters one after the other."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    letters: np.ndarray
    first: np.ndarray
    around: np.ndarray


def together(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``TOGETHER`` characters, so short texts are worked on many at a time."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def tokens(texts: list[str]) -> Tokens:
    """Runs of letters, digits and ``+/_``, with dots and hyphens between them and ``=`` that pads them."""
    bounds, text = np.cumsum([0, *[len(t) + 1 for t in texts]]), "\0".join(texts)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = np.minimum(codes, 128)
    kinds = CHARACTERS[plain]
    if (plain == 128).any():
        beyond = np.flatnonzero(plain == 128)
        kinds[beyond] = [LOWER if text[i].isalnum() else OTHER for i in beyond]
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = (kinds != OTHER) & (kinds != JOINER)
    inside[1:-1] |= (kinds == JOINER) & inside[:-2] & inside[2:]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    at = np.flatnonzero(inside[1:-1])
    around = np.concatenate([[0], plain, [0, 0, 0, 0]])
    pads = (around[ends + 1] == 61) * (1 + (around[ends + 2] == 61))
    pads[inside[np.minimum(ends + pads + 1, len(inside) - 1)] | (ends - starts < 12)] = 0
    return Tokens(bounds, starts, ends + pads, kinds[at], LETTERS[plain[at]], np.cumsum(ends - starts) - (ends - starts), around)


def pair_counts(t: Tokens, tags: np.ndarray) -> np.ndarray:
    """How often each letter follows each other one inside the tokens that are no secrets."""
    usual = np.repeat(tags == OUTSIDE, np.diff(np.append(t.first, len(t.letters))))
    usual[t.first] = False
    pairs = 28 * t.letters[:-1] + t.letters[1:]
    return np.bincount(pairs[usual[1:]], minlength=28 * 28).reshape(28, 28)


def _word_numbers(t: Tokens) -> np.ndarray:
    place = np.arange(len(t.letters)) - np.repeat(t.first, np.diff(np.append(t.first, len(t.letters))))
    return np.add.reduceat(t.letters * PLACES[place & 63], t.first)


def features(t: Tokens, usual: np.ndarray) -> np.ndarray:
    """For each token the numbers of the features that hold, with a row of ``END`` after each text.

    ``usual`` scores letter pairs.
    """
    n = len(t.starts)
    if not n:
        return np.full((len(t.bounds) - 1, 1), END)
    of = np.searchsorted(t.bounds, t.starts, "right") - 1
    size = np.diff(np.append(t.first, len(t.kinds)))
    # Several counts share one 64-bit sum.
    sums = np.add.reduceat(COUNTED[t.kinds], t.first)
    lower, upper, digits = sums & FIELD, (sums >> 21) & FIELD, sums >> 42
    marks = size - lower - upper - digits
    linked = np.zeros(len(t.kinds), bool)
    linked[1:] = True
    linked[t.first] = False
    pair = t.letters.copy()
    pair[1:] += 28 * t.letters[:-1]
    pairs = np.add.reduceat(usual.ravel()[pair] * linked, t.first) / np.maximum(size - 1, 1)
    change = t.kinds.copy()
    change[1:] += 6 * t.kinds[:-1]
    sums = np.add.reduceat((CHANGED[change] & linked) + (HEXES[t.letters] << 21), t.first)
    changes, hexes = sums & FIELD, sums >> 21
    length = np.searchsorted([3, 5, 8, 12, 16, 20, 28, 40], size, "right")
    usualness = np.clip(np.floor(4 * pairs), -8, 7).astype(np.int64) + 8
    case = np.where(upper == 0, 0, np.where(lower == 0, 1, np.where((upper == 1) & (t.kinds[t.first] == UPPER), 2, 3)))
    words, sides = _word_numbers(t), np.zeros((3, n), np.int64)
    sides[0, 1:] = words[:-1] * (of[1:] == of[:-1])
    sides[1, 2:] = words[:-2] * (of[2:] == of[:-2])
    sides[2, :-1] = words[1:] * (of[1:] == of[:-1])
    gap = np.minimum(t.starts - np.maximum(t.bounds[of], np.concatenate([[0], t.ends[:-1]])), 4)
    assigns = np.diff(np.searchsorted(np.flatnonzero(t.around == 61) - 1, t.bounds))
    values = [
        np.zeros(n, np.int64), length, length * 16 + usualness, np.minimum(changes, 9) * 9 + length, 10 * digits // size * 9 + length,
        case * 9 + length, np.minimum(marks, 5) * 9 + length, (hexes + digits == size) * 9 + length,
        t.around[t.starts] * 5 + gap, t.around[t.ends + 1], *sides,
        (np.log2(np.diff(t.bounds)).astype(np.int64) // 3)[of], (np.minimum(assigns, 8) // 2)[of]]
    mixed = np.stack(values, 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + PLACES[:len(values)].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(48)).astype(np.int64)
    rows = np.full((n + len(t.bounds) - 1, len(values)), END)
    rows[np.arange(n) + of] = np.maximum(numbers, END + 1)
    return rows


@dataclass
class ChainField:
    """Weights of a linear-chain conditional random field with three tags, and the scores of letter pairs."""

    weights: np.ndarray
    moves: np.ndarray
    usual: np.ndarray | None = None

    def scores(self, rows: np.ndarray) -> np.ndarray:
        rows = np.asarray(rows)
        out = np.zeros((*rows.shape[:-1], 3))
        for tag, weights in enumerate(self.weights):
            out[..., tag] = np.take(weights, rows).sum(-1)
        return out

    def steps(self) -> np.ndarray:
        steps = self.moves.copy()
        steps[OUTSIDE, INSIDE] = NEVER
        return steps

    def open_tokens(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that may be in a secret: for all others, turning them outside improves any tagging.

        If the next token continues the secret, it has to begin one instead, which
        only counts while that token is itself open.
        """
        m = self.steps()
        into = (m[:, 1:] - m[:, :1]).max(0)
        alone = into + np.maximum(0, (m[1:, :2] - m[OUTSIDE, :2]).max(1))
        followed = into + m[1:, INSIDE] - m[OUTSIDE, BEGIN] + max(0, (m[INSIDE] - m[BEGIN]).max())
        following = np.append(scores[1:, INSIDE] - scores[1:, BEGIN], NEVER)[:, None]
        gain = scores[:, 1:] - scores[:, :1]
        sure, linked = (gain + alone).max(1) >= 0, (gain + followed + following).max(1) >= 0
        place = np.arange(len(scores))
        nearest = lambda flags: np.minimum.accumulate(np.where(flags, place, len(scores))[::-1])[::-1]
        return np.flatnonzero(nearest(sure) < nearest(~sure & ~linked))

    def decode(self, rows: np.ndarray) -> list[int]:
        """The best tags of a chain (Viterbi)."""
        tags = [OUTSIDE] * len(rows)
        if not len(rows):
            return tags
        scores, steps = self.scores(rows), self.steps()
        may = self.open_tokens(scores)
        for run in np.split(may, np.flatnonzero(np.diff(may) > 1) + 1) if len(may) else []:
            back, best = [], steps[OUTSIDE] + scores[run[0]]
            for score in scores[run[1:]]:
                paths = best[:, None] + steps
                back.append(paths.argmax(0))
                best = paths.max(0) + score
            if run[-1] + 1 < len(rows):
                best = best + steps[:, OUTSIDE]
            tag = int(best.argmax())
            for i, row in zip(run[::-1], [*back[::-1], None]):
                tags[i] = tag
                tag = tag if row is None else int(row[tag])
        return tags

    def gradient(self, rows: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope of the log-likelihood of the tags of many chains of one length, for weights and moves."""
        steps, scores = self.steps(), self.scores(rows)
        n = rows.shape[1]
        add = lambda x, axis: np.log(np.exp(x - (top := x.max(axis, keepdims=True))).sum(axis)) + top.squeeze(axis)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = steps[OUTSIDE] + scores[:, 0]
        for i in range(1, n):
            forward[:, i] = add(forward[:, i - 1, :, None] + steps, 1) + scores[:, i]
            backward[:, n - 1 - i] = add(steps + (scores[:, n - i] + backward[:, n - i])[:, None], 2)
        total = add(forward[:, -1], 1)[:, None, None]
        one = np.eye(3)[tags]
        wrong = one - np.exp(forward + backward - total)
        flat = rows.ravel()
        weights = np.stack([np.bincount(flat, np.repeat(wrong[..., k].ravel(), rows.shape[2]), N_FEATURES) for k in range(3)])
        pairs = np.exp(forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None] - total[..., None])
        moves = np.einsum("bti,btj->ij", one[:, :-1], one[:, 1:]) - pairs.sum((0, 1))
        moves[OUTSIDE] += wrong[:, 0].sum(0)
        return weights, moves


def made_up_lines(count: int, seed: int = 7) -> list[tuple[str, str]]:
    """``(text, secret)`` lines to learn from; every value is invented, drawn from a seeded generator."""
    rng = random.Random(seed)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    digits, hexes = "0123456789", "0123456789abcdef"
    letters = "abcdefghijklmnopqrstuvwxyz"
    both = letters + letters.upper()
    every = both + digits
    lines = []
    for i in range(count):
        words = [rng.choice(WORDS) for _ in range(8)]
        name = rng.choice(NAMES)
        if i % 2:
            bare = [draw(hexes, 40), draw(every, rng.randint(16, 44)), draw(every + "+/", 40), draw(every, 16) + "1aB",
                    draw(both, rng.randint(16, 40)), draw(letters, rng.randint(16, 32))]
            named = [rng.choice("-_.").join(rng.choice(WORDS) for _ in range(rng.randint(4, 6))), draw(every, rng.randint(12, 16)),
                     " ".join(draw(letters, 4) for _ in range(4)), f"{draw(every, 6)}{rng.choice('$!#%&*')}{draw(every, 7)}"]
            kind = rng.randrange(10)
            value = [*bare, *named][kind]
            lead = f"{name}{rng.choice([' ', ': ', '=', ' = ', ' is '])}" if kind >= len(bare) or rng.random() < 0.7 else ""
            lines.append((f"{' '.join(words[:4])} {lead}{value} {' '.join(words[4:])}", value))
        else:
            value = rng.choice([
                draw(digits, 16), f"20{draw(digits, 2)}-{draw(digits, 2)}-{draw(digits, 2)}T{draw(digits, 2)}",
                f"{words[0]}-{words[1]}-{words[2]}-{draw(digits, 3)}", f"www.{words[0]}{draw(digits, 2)}.example/{words[1]}/{words[2]}",
                f"{draw(digits, 3)}.{draw(digits, 3)}.{draw(digits, 3)}.{draw(digits, 3)}", f"{words[3]}{words[4]}{draw(digits, 2)}{words[5]}",
                f"+{draw(digits, 2)}-{draw(digits, 4)}-{draw(digits, 6)}", f"{words[0]}_{words[1]}_{words[2]}_v{draw(digits, 1)}",
                "".join(words[:rng.randint(3, 5)]), "-".join(words[:rng.randint(3, 5)]), "".join(w.capitalize() for w in words[:4]),
                f"www.{words[0]}{words[1]}.example/{words[2]}/{words[3]}", f"{name} is {words[6]}", f"{name} {words[6]}", f"{name}: {words[6]}"])
            lines.append((f"{' '.join(words[:4])} {value} {' '.join(words[4:])}", ""))
    return lines


def _tags(t: Tokens, secrets: list[list[tuple[int, int]]]) -> np.ndarray:
    tags = np.zeros(len(t.starts), np.int64)
    for at, spans in zip(t.bounds, secrets):
        for start, end in spans:
            hit = slice(np.searchsorted(t.ends, at + start, "right"), np.searchsorted(t.starts, at + end))
            tags[hit] = INSIDE
            tags[hit][:1] = BEGIN
    return tags


def train(docs: DataFrame, sample_rows: int = 400, lines: int = 6000, rounds: int = 6) -> ChainField:
    """Fit the field on made-up lines and on about ``sample_rows`` documents."""
    known = {text: [(text.index(secret), text.index(secret) + len(secret))] if secret else [] for text, secret in made_up_lines(lines)}
    sample = sample_texts(docs.select("text", F.lit(0).alias("group")), "group", sample_rows)
    for text in sorted(r["text"] for r in sample.collect()):
        known[text] = [(s, e) for s, _, e in pattern_spans(text) if not text[s:e].isdigit()]

    split = [(t, _tags(t, [known[text] for text in texts])) for texts in together(list(known)) for t in [tokens(texts)]]
    pairs = 0.5 + sum(pair_counts(t, tags) for t, tags in split if len(tags))
    usual = np.log(pairs / pairs.sum(1, keepdims=True) * 28)
    rows = np.concatenate([features(t, usual) for t, tags in split if len(tags)])
    tags = np.zeros(len(rows), np.int64)
    tags[rows[:, 0] != END] = np.concatenate([tags for _, tags in split])
    n = len(rows) // WINDOW
    rows, tags = rows[:n * WINDOW].reshape(n, WINDOW, -1), tags[:n * WINDOW].reshape(n, WINDOW).copy()
    tags[tags[:, 0] == INSIDE, 0] = BEGIN

    field, rng = ChainField(np.zeros((3, N_FEATURES)), np.zeros((3, 3)), usual), np.random.default_rng(1)
    squares = [np.full((3, N_FEATURES), 1e-2), np.full((3, 3), 1e-2)]
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(n), max(1, n // 128)):
            for value, square, slope in zip((field.weights, field.moves), squares, field.gradient(rows[part], tags[part])):
                square += slope ** 2
                value += 0.2 * slope / np.sqrt(square)
    field.weights[BEGIN:, END] = NEVER
    return field


def secret_spans(texts: list[str | None], field: ChainField) -> Iterator[list[tuple[int, int, int]]]:
    """For each text ``(start, kind, end)`` of all secrets: those of the patterns, and tagged ones that no pattern touches."""
    for group in together([text or "" for text in texts]):
        t = tokens(group)
        rows = features(t, field.usual)
        tags = np.array(field.decode(rows))[rows[:, 0] != END]
        hits = np.flatnonzero(tags)
        of = np.searchsorted(t.bounds, t.starts[hits], "right") - 1
        places = np.searchsorted(of, np.arange(len(group) + 1))
        for k, text in enumerate(group):
            spans, tagged, last = pattern_spans(text), [], -2
            for i in hits[places[k]: places[k + 1]]:
                start, end = int(t.starts[i] - t.bounds[k]), int(t.ends[i] - t.bounds[k])
                if any(a < end and start < b for a, _, b in spans):
                    continue
                if tags[i] == INSIDE and last == i - 1:
                    tagged[-1] = (tagged[-1][0], 3, end)
                else:
                    tagged.append((start, 3, end))
                last = i
            yield sorted(spans + tagged)


def scan(docs: DataFrame, field: ChainField) -> DataFrame:
    """``(doc_id, spans)`` with ``(kind, start, end)`` in characters, by start and then kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found]
                     for found in secret_spans(batch.column(1).to_pylist(), field)]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All documents with each secret replaced by ``mark``; other columns stay as they are."""
    field, at = train(docs), docs.columns.index("text")

    def clean(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        parts, last = [], 0
        for start, _, end in spans:
            if start >= last:
                parts += [text[last:start], mark]
            last = max(last, end)
        return "".join(parts) + text[last:] if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            texts = pa.array(map(clean, texts, secret_spans(texts, field)), batch.schema.types[at])
            columns = [texts if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = scan(docs, train(docs))
    named = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    fixed = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *counts, F.sha2(named(fixed), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))
