"""Encoders for public tokenizer files, made for whole corpora.

Both give exactly what the ``tokenizers`` library gives for the same file. Byte-level
files are run by ``tiktoken``, which merges several times faster. Token counts are looked
up word by word: byte-pair tokenizers split a text into words before they merge anything,
and words repeat, so each distinct one is encoded once per Python worker.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import accumulate

import numpy as np

#: How byte-level tokenizers with a GPT-2 style vocabulary split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space too long for the pattern's look-ahead, which steps back through all of them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
MOST_WORDS = 1_000_000
#: Longer words are split into the tokenizer's own pieces and not remembered.
LONG_WORD = 100
#: A control character that is a word of one token by itself.
MARK = "\x01"


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_encoding(path: str):
    """A ``tiktoken`` encoding with the vocabulary and special strings of a ``tokenizers`` file.

    The file's merges must be listed in the order of their ids, as they are when a
    vocabulary is trained; otherwise the ids could not serve as merge ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
    if made != sorted(made):
        raise ValueError(f"the merges of {path} are not in the order of their ids")
    letters = byte_alphabet()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def token_ids(encoding, text: str) -> bytes:
    """The ids of one text as little-endian unsigned 32-bit numbers.

    A long run of white space is one word by ``WORD_PATTERN``, but for its last character,
    which goes with what follows; it is cut out and encoded as that word. Before a special
    string and at the end of the text all of it is the word.
    """
    parts, done, special = [], 0, tuple(encoding.special_tokens_set)
    for blank in LONG_BLANK.finditer(text):
        end = blank.end()
        if end < len(text) and not text.startswith(special, end):
            end -= 1
        parts += [encoding.encode_to_numpy(text[done:blank.start()], allowed_special="all"),
                  np.array(encoding._encode_single_piece(text[blank.start():end]), np.uint32)]
        done = end
    parts.append(encoding.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4").tobytes()


class WordCounter:
    """Token counts of words; at most ``MOST_WORDS`` distinct words are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.mark_id, = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def pieces(self, text: str) -> tuple[list[int], list[int]]:
        """(ends, token counts) of the pieces within which the tokenizer merges, ends in characters."""
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        ends, counts, last = [], [], None
        for word, (_, end) in zip(encoded.word_ids, encoded.offsets):
            if word is None or word != last:
                ends.append(end)
                counts.append(0)
            ends[-1], last = end, word
            counts[-1] += 1
        return ends, counts

    def prefixes(self, text: str) -> tuple[list[int], list[int]]:
        """(ends, token counts) of the words of a text, long ones piece by piece."""
        if self.has_special(text):
            return self.pieces(text)
        words = text.replace("\n", " ").split(" ")
        lengths = list(map(len, words))
        if max(lengths) <= LONG_WORD:
            return [e - 1 for e in accumulate(n + 1 for n in lengths)], self.counts(words)
        short = iter(self.counts([w for w in words if len(w) <= LONG_WORD]))
        ends, counts, start = [], [], 0
        for word, length in zip(words, lengths):
            inner = ([length], [next(short)]) if length <= LONG_WORD else self.pieces(word)
            ends += [start + e for e in inner[0]]
            counts += inner[1]
            start += length + 1
        return ends, counts

    def counts(self, words: list[str]) -> list[int]:
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > MOST_WORDS:
            self.known, new = {}, list(set(words))
        plain = [w for w in new if MARK not in w]
        for at in range(0, len(plain), 2_000):
            part = plain[at:at + 2_000]
            self.known.update(zip(part, self._count_together(part)))
        self.known.update((w, self.whole(w)) for w in new if MARK in w)
        return [self.known[w] for w in words]

    def _count_together(self, words: list[str]) -> list[int]:
        """Encodes the words as one text, a mark after each, and counts the ids between marks."""
        joined = self.tokenizer.encode_batch_fast([f" {MARK} ".join([*words, ""])], add_special_tokens=False)[0].ids
        return (np.diff(np.flatnonzero(np.array(joined) == self.mark_id), prepend=-1) - 1).tolist()


@lru_cache(maxsize=2)
def word_counter(path: str) -> WordCounter:
    return WordCounter(path)
