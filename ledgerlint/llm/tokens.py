"""Token ids of whole texts by a word-end BPE vocabulary, composed word by word.

Such a vocabulary drops white space and never merges across it, so the ids of
a text are the ids of its words, joined.  Each word is encoded once and looked
up by a 64-bit hash of its bytes from then on.  New words are encoded in bulk
by ``tiktoken`` under the vocabulary's own merge ranks, which gives the same
ids as encoding each text with ``tokenizers``, many times faster.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from ledgerlint.llm.texts import hash_runs

MAX_WORDS = 1_500_000  # words remembered before starting afresh
END = "\x00"  # marks the end of a word part; words that hold it are encoded by ``tokenizers``


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, joined."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTokenizer:
    """Encodes texts like ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        suffix = spec["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(suffix)
                body = bytes(letters[c] for c in (token[: -len(suffix)] if ends else token))
                ranks[body + END.encode() if ends else body] = i
        self.bulk = tiktoken.Encoding(
            "words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={}
        )
        self.newline = ranks[b"\n"]
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.odd = regex.compile("|".join([END, *map(regex.escape, special)]))
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # of known words, ascending
        self.starts = np.empty(0, np.int64)  # where each word's ids start
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    @functools.cached_property
    def exact(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _marked(self, word: str) -> str:
        """The word's parts, each with its end marked."""
        return "".join(part + END for part in self.parts.findall(word))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and the number of ids of each."""
        text = "\n".join(words)
        if self.odd.search(text):
            rows = [np.array(self.exact.encode(w, add_special_tokens=False).ids, np.uint32) for w in words]
            return np.concatenate(rows), np.array([len(r) for r in rows])
        # A capital sigma is lower-cased letter by letter, without the form it takes at a word's end.
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split("\n")
        marked = "\n".join([w + END if w.isalpha() else self._marked(w) for w in lower]) + "\n"
        ids = self.bulk.encode_to_numpy(marked, disallowed_special=()).astype(np.uint32)
        cuts = ids == self.newline
        return ids[~cuts], np.diff(np.flatnonzero(cuts), prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        for k in range(0, len(words), 20_000):  # so that one odd word slows few others
            ids, lengths = self._encode_words(words[k : k + 20_000])
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            at = np.searchsorted(self.hashes, hashes[k : k + 20_000])
            self.hashes = np.insert(self.hashes, at, hashes[k : k + 20_000])
            self.starts = np.insert(self.starts, at, starts)
            self.lengths = np.insert(self.lengths, at, lengths)
            self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and the positions where each text starts and the last ends."""
        encoded = [t.encode() for t in texts]
        joined = b"\n".join([*encoded, b""])
        chars = np.frombuffer(joined, np.uint8)
        gap = (chars == 32) | (chars == 10)
        first, last, hashes = hash_runs(chars, gap)
        if not len(first):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        found, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(found) > MAX_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, found)
        new = np.ones(len(found), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != found
        if new.any():
            pick = example[new]
            words = [joined[a:b].decode() for a, b in zip(first[pick].tolist(), last[pick].tolist())]
            self._learn(found[new], words)
            at = np.searchsorted(self.hashes, found)
        starts, lengths = self.starts[at][word], self.lengths[at][word]
        text_ends = np.cumsum([len(b) + 1 for b in encoded])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[_ranges(starts, lengths)], np.concatenate(
            [[0], ends[np.searchsorted(first, text_ends)]]
        )


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps the words it has met between tasks."""
    return WordTokenizer(path)
