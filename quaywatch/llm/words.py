"""Token ids of words, remembered from text to text.

The public word-level tokenizers never join two words of a text, so the ids of
a text are those of its words, one after the other.  Most words of a corpus
repeat; new ones are encoded many at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4
#: Words kept in each of two generations: when the newer one is full it becomes
#: the older one, so words still in use stay and rare ones go.
GENERATION = 700_000
JOINED = 200
#: After a Latin letter these are always tokens of their own.
CLOSING = ",.;:!?"
LATIN_END = "ɐ"
#: Tokenizers take all marks between a letter and a blank together.
#: An apostrophe is not among them: it may begin a token like 's.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]"
#: No white space or control character at either end, in any script.
_SEEN = r"[^\x{0}-\x{20}\x{7F}-\x{A0}\x{1680}\x{2000}-\x{200F}\x{2028}-\x{202F}\x{205F}\x{3000}]"
NO_BLANK_ENDS = rf"(?s)\A{_SEEN}(.*{_SEEN})?\z"
LETTERS = rf"\A{LATIN}+\z"
#: Every control string of the tokenizers begins with this.
CONTROL = "<|"


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class WordIds(dict):
    """Packed token ids by word.

    ``blank`` is what stands before a word inside a text and belongs to its
    ids: a space for byte-level tokenizers, nothing where blanks are dropped.
    """

    def __init__(self, tokenizer_json: str, blank: str):
        # Tasks already use all cores; the tokenizer's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        super().__init__()
        self.blank = blank
        self.older: dict[str, bytes] = {}
        self.closings = {"": b""}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        # One token of each word carries the word's mark: the first one where a
        # blank belongs to the word, else the last one.
        mark = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0].strip("a")
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marked[[i for t, i in vocabulary.items() if mark and (t.startswith(mark) if blank else t.endswith(mark))]] = True

    def encode(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def runs(self, lists: list[list[str]]) -> list[memoryview]:
        """The ids of each list of words, one after the other."""
        return self.column_runs(pa.array(list(chain.from_iterable(lists)), pa.string()),
                                np.array(list(accumulate(map(len, lists), initial=0))))

    def column_runs(self, column: pa.StringArray, bounds: np.ndarray) -> list[memoryview]:
        """The ids of the words from each bound to the next, one after the other.

        Each different word is encoded once and none is remembered: over many
        texts at a time that is less work than looking up words of which most are rare.
        """
        coded = column.dictionary_encode()
        words = coded.dictionary
        stems = pc.utf8_rtrim(words, MARKS)
        cut = pc.and_not(pc.match_substring_regex(stems, LATIN + r"\z"), pc.match_substring(words, CONTROL))
        marks = pc.if_else(cut, pc.replace_substring_regex(words, f"(?s)^.*{LATIN}", ""), "").dictionary_encode()
        stems = pc.if_else(cut, stems, words).dictionary_encode()
        mark_ids = pa.array(map(self.encode, marks.dictionary.to_pylist()), pa.large_binary())
        ids = pc.binary_join_element_wise(self._word_ids(stems.dictionary).take(stems.indices), mark_ids.take(marks.indices),
                                          pa.scalar(b"", pa.large_binary()))
        run = ids.take(coded.indices)
        _, ends, content = run.buffers()
        ends = np.frombuffer(ends, np.int64, len(run) + 1)
        places = ends[bounds].tolist()
        content = memoryview(content or b"")
        return [content[a:b] for a, b in zip(places, places[1:])]

    def _word_ids(self, different: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each word, in the order of the words."""
        words = different.to_numpy(zero_copy_only=False).tolist()
        joinable = pc.match_substring_regex(different, NO_BLANK_ENDS if self.blank else LETTERS).to_numpy(zero_copy_only=False)
        order = np.argsort(~joinable, kind="stable")
        words, n_joined = [words[i] for i in order.tolist()], int(joinable.sum())
        parts, lengths = [], [np.zeros(1, np.int64)]

        def one_by_one(some: list[str]) -> None:
            single = [self.encode(self.blank + w) for w in some]
            parts.extend(single)
            lengths.append(np.array([len(s) for s in single], np.int64))

        for i in range(0, n_joined, JOINED):
            some = words[i: min(i + JOINED, n_joined)]
            ids, cuts = self._encode_joined(some)
            if cuts is None:
                one_by_one(some)
            else:
                parts.append(ids.tobytes())
                lengths.append(np.diff(cuts) * ID_BYTES)
        one_by_one(words[n_joined:])
        buffers = [None, pa.py_buffer(np.cumsum(np.concatenate(lengths))), pa.py_buffer(b"".join(parts))]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers).take(pa.array(np.argsort(order)))

    def learn(self, words: Iterable[str]) -> None:
        """Make the ids of ``words`` known."""
        words = set(words)
        new = words.difference(self)
        if len(self) + len(new) > GENERATION:
            self.older.clear()
            self.older.update(self)
            self.clear()
            new = words
        known = new.intersection(self.older)
        self.update((w, self.older[w]) for w in known)
        new = new - known
        stems = {w: self._stem(w) for w in new}
        plain = [s for s in set(stems.values()).difference(self) if self._can_be_joined(s)]
        for i in range(0, len(plain), JOINED):
            self._learn_joined(plain[i: i + JOINED])
        for word, stem in stems.items():
            if word not in self:
                self[word] = self[stem] + self._closing(word[len(stem):]) if stem in self else self.encode(self.blank + word)

    def _stem(self, word: str) -> str:
        """The word without its closing marks, if these are tokens of their own.

        Tokenizers join them to other marks before them, as in ``a),``.
        """
        stem = word.rstrip(CLOSING)
        return stem if stem[-1:].isalpha() and stem[-1] < LATIN_END else word

    def _can_be_joined(self, word: str) -> bool:
        """Whether each word has one marked token: with a blank before it any word that white space doesn't extend."""
        return word != "" and word == word.strip() if self.blank else word.isalpha() and max(word) < LATIN_END

    def _closing(self, marks: str) -> bytes:
        if marks not in self.closings:
            if len(self.closings) > JOINED:
                return self.encode(marks)
            self.closings[marks] = self.encode(marks)
        return self.closings[marks]

    def _encode_joined(self, plain: list[str]) -> tuple[np.ndarray, np.ndarray | None]:
        """The ids of words encoded as one text and where each word begins, None if that can't be told."""
        text = " " + " ".join(plain)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        marks = np.flatnonzero(self.marked[ids])
        cuts = np.append(marks, len(ids)) if self.blank else np.append(0, marks + 1)
        return ids, cuts if len(cuts) == len(plain) + 1 and cuts[0] == 0 and cuts[-1] == len(ids) else None

    def _learn_joined(self, plain: list[str]) -> None:
        ids, cuts = self._encode_joined(plain)
        if cuts is None:
            self.update((w, self.encode(self.blank + w)) for w in plain)
        else:
            raw, places = ids.tobytes(), (cuts * ID_BYTES).tolist()
            self.update((w, raw[a:b]) for w, a, b in zip(plain, places, places[1:]))


@lru_cache(maxsize=1)
def known_words(tokenizer_json: str, blank: str = "") -> WordIds:
    """One set of known words per Python worker, kept from task to task."""
    return WordIds(tokenizer_json, blank)
