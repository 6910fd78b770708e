"""Benchmark passages in training texts, found under edits.

Texts are compared by edit distance, which has no index of its own. The random walk of
Chakraborty, Goldenberg and Koucky (CGK) copies a string character by character and, by a
shared random rule, stays or moves on after each copy. Two strings that differ by few edits
fall back into step after each edit, so their walks agree in most places: edit distance
becomes Hamming distance. Places sampled from the walk then serve as hash keys, which agree
with high probability for similar windows and almost never for others.

Every word of a text and of an item starts a short window. Walks over whole items would not
fall into step again when every fifth character is edited; short windows hit the stretches
between edits. Shorter items have fewer such stretches, so the number of walks is derived per
item length: edited copies of the items are drawn at the accepted share of edits, and walks are
added until the wanted share of copies is hit. Items too short for that are found without loss:
of one piece more than there may be edits, at least one piece stands in the passage unedited.
Every hit is verified by the exact edit distance between the item and the text around it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of a walk, places sampled for its key, and how many walks are drawn at most.
STEPS = 28
PLACES = 14
MOST_WALKS = 12
MOST_EDITS = 0.2
#: Share of passages with the most accepted edits that the keys must hit, and edited copies drawn to measure it.
LEAST_RECALL = 0.98
COPIES = 500
#: Items are measured together by length, in steps of so many bytes up to a longest length.
LENGTH_STEP = 20
LONGEST_MEASURED = 240
ITEMS_AT_ONCE = 20_000
STARTS_AT_ONCE = 1 << 15
MARKED = 1 << 20
WORD = 64
LANES = 1 << 13
FACTOR = np.uint64(0x9E3779B97F4A7C15)

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None) -> bytes:
    """The words of a text in UTF-8 with A-Z lower-cased, joined by single spaces."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split())


def word_starts(line: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(line == 32) + 1)) if len(line) else np.zeros(0, np.int64)


class Walks:
    """The shared random rule of all walks, and the places that each key samples."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        # Whether a walk moves on after a byte: the top bit of a hash of the byte that differs by step.
        self.factors = rng.integers(0, 128, (MOST_WALKS, STEPS), np.uint8) * np.uint8(2) + np.uint8(1)
        self.shifts = rng.integers(0, 256, (MOST_WALKS, STEPS), np.uint8)
        self.sampled = np.zeros((MOST_WALKS, STEPS), bool)
        for w in range(MOST_WALKS):
            self.sampled[w, rng.choice(STEPS, PLACES, replace=False)] = True

    def keys(self, line: np.ndarray, starts: np.ndarray, walks: int) -> Iterator[np.ndarray]:
        """One array of keys for each of the first ``walks`` walks, for the windows of ``line`` from each start.

        ``line`` must go on for ``STEPS`` bytes after the last start.
        """
        for w in range(walks):
            at = starts.astype(np.int64)
            key = np.full(len(at), w + 1, np.uint64)
            for step in range(STEPS):
                seen = line.take(at)
                if self.sampled[w, step]:
                    key *= FACTOR
                    key ^= seen
                seen = seen * self.factors[w, step]
                seen ^= seen >> 4
                seen += self.shifts[w, step]
                seen *= self.factors[w, -step]
                seen >>= 7
                at += seen
            key *= FACTOR
            yield key ^ key >> np.uint64(32)


def edited(text: bytes, edits: int, rng: random.Random) -> bytes:
    """``text`` after random replacements, insertions and deletions of single bytes."""
    changed = bytearray(text)
    for _ in range(edits):
        at, letter = rng.randrange(len(changed)), rng.choice(text)
        gone, come = rng.choice(((1, 1), (1, 0), (0, 1)))
        changed[at:at + gone] = bytes([letter] * come)
    return bytes(changed)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one line with room for a walk after each, where each begins, and all word starts."""
    begins = np.cumsum([0] + [len(t) + STEPS for t in texts])[:-1]
    line = np.frombuffer(b"".join(t + bytes(STEPS) for t in texts), np.uint8)
    starts = [b + word_starts(line[b:b + len(t)]) for b, t in zip(begins, texts)]
    return line, begins, np.concatenate([np.zeros(0, np.int64), *starts])


def walks_needed(items: list[bytes], length: int, most_edits: float, walks: Walks) -> int | None:
    """How many walks hit the wanted share of edited items cut to ``length``; None if all are too few."""
    rng = random.Random(length)
    originals = [rng.choice(items)[:length] for _ in range(COPIES)]
    # Shuffled letters stand for the text that goes on behind a passage.
    copies = [edited(t, int(most_edits * len(t)), rng) + b" " + bytes(rng.sample(t, STEPS)) for t in originals]
    keys = []
    for texts in (originals, copies):
        line, begins, starts = joined(texts)
        owner = np.searchsorted(begins, starts, "right").astype(np.uint64)
        if texts is originals:
            inside = starts + STEPS // 2 <= begins[owner.astype(np.int64) - 1] + length
            starts, owner = starts[inside], owner[inside]
        keys.append([(found ^ owner * FACTOR, owner) for found in walks.keys(line, starts, MOST_WALKS)])
    hit: set[int] = set()
    for w, ((wanted, _), (found, owner)) in enumerate(zip(*keys), 1):
        hit.update(owner[np.isin(found, wanted)].tolist())
        if len(hit) >= LEAST_RECALL * COPIES:
            return w
    return None


def best_end(pattern: bytes, text: bytes) -> tuple[int, int]:
    """(distance, end) of the substring of ``text`` closest to ``pattern`` (Myers' bit vectors)."""
    size = len(pattern)
    places: dict[int, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << size - 1
    up, down, distance = every, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        up, down = right_down | ~(diagonal | right_up) & every, right_up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


def least_distances(places: np.ndarray, sizes: np.ndarray, line: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """``best_end`` for many patterns of at most ``WORD`` bytes at once, each near its own place of ``line``.

    ``places`` has a row of bit vectors per pattern, one for each of 64 groups of bytes. Bytes
    of a group count as equal, so a distance can come out too small but never too large.
    """
    one, last = np.uint64(1), (sizes - 1).astype(np.uint64)
    up, down = np.full(len(sizes), ~np.uint64(0)), np.zeros(len(sizes), np.uint64)
    distance = sizes.astype(np.int64)
    best, rows = distance.copy(), np.arange(len(sizes)) * places.shape[1]
    flat = places.ravel()
    for step in range(width):
        equal = flat.take(rows + (line.take(begins + step, mode="clip") & 63))
        diagonal = ((equal & up) + up ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up), up & diagonal
        distance += (right_up >> last & one).view(np.int64)
        distance -= (right_down >> last & one).view(np.int64)
        np.minimum(best, distance, out=best)
        right_up, right_down = right_up << one, right_down << one
        up, down = right_down | ~(diagonal | right_up), right_up & diagonal
    return best


def pieces(text: bytes, count: int) -> list[tuple[int, bytes]]:
    """(offset, piece) of ``text`` cut into ``count`` pieces of about the same length."""
    edges = [len(text) * i // count for i in range(count + 1)]
    return [(i, text[i:j]) for i, j in zip(edges, edges[1:])]


@dataclass
class Match:
    item: int
    first_word: int
    last_word: int
    distance: int


class ItemIndex:
    """Keys of a block of benchmark items."""

    def __init__(self, items: list[bytes], most_edits: float):
        self.items, self.most_edits, self.walks = items, most_edits, Walks()
        self.allowed = [int(most_edits * len(item)) for item in items]
        cut = [pieces(item, -(-len(item) // WORD)) if item else [] for item in items]
        #: Per piece of at most ``WORD`` bytes its item, offset, size and bit vectors; pieces of an item adjoin.
        self.piece_count = np.array([len(c) for c in cut], np.int64)
        self.first_piece = np.cumsum(self.piece_count) - self.piece_count
        self.offsets = np.array([at for c in cut for at, _ in c], np.int64)
        self.sizes = np.array([len(piece) for c in cut for _, piece in c], np.int64)
        self.places = np.zeros((len(self.sizes), 64), np.uint64)
        for row, piece in zip(self.places, (piece for c in cut for _, piece in c)):
            for i, c in enumerate(piece):
                row[c & 63] |= np.uint64(1 << i)
        lengths: dict[int, list[int]] = {}
        for i, item in enumerate(items):
            if item:
                lengths.setdefault(min(len(item), LONGEST_MEASURED) // LENGTH_STEP * LENGTH_STEP, []).append(i)
        #: Items that are searched by their pieces, and the number of walks that the others need.
        self.short: dict[int, list[tuple[int, bytes]]] = {}
        self.most_walks = 0
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
        for length, own in lengths.items():
            needed = walks_needed([items[i] for i in own], length, most_edits, self.walks) if length > STEPS else None
            if needed is None:
                self.short.update((i, pieces(b" " + items[i] + b" ", self.allowed[i] + 1)) for i in own)
                continue
            self.most_walks = max(self.most_walks, needed)
            for i in own:
                line, _, starts = joined([items[i]])
                starts = starts[starts + STEPS // 2 <= len(items[i])]
                for found in self.walks.keys(line, starts, needed):
                    keys.append(found)
                    owners.append(np.column_stack([np.full(len(starts), i), starts]))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.marked = np.zeros(MARKED, bool)
        self.marked[self.keys % MARKED] = True

    def hits(self, line: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of (window, item, where the item would begin in ``line``) for every shared key."""
        for low in range(0, len(starts), STARTS_AT_ONCE):
            part = starts[low:low + STARTS_AT_ONCE]
            for keys in self.walks.keys(line, part, self.most_walks):
                maybe = np.flatnonzero(self.marked.take((keys & np.uint64(MARKED - 1)).view(np.int64)))
                first = np.searchsorted(self.keys, keys[maybe], "left")
                count = np.searchsorted(self.keys, keys[maybe], "right") - first
                window = np.repeat(part[maybe], count)
                entry = np.arange(len(window)) + np.repeat(first - np.cumsum(count) + count, count)
                item, offset = self.owners[entry].T
                yield np.column_stack([window, item, window - offset])

    def probes(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(text, item, where the item would begin in the text) of places that may hold an item."""
        line, begins, starts = joined(texts)
        if not self.most_walks or not len(starts):
            return
        window, item, begin = np.concatenate(list(self.hits(line, starts))).T
        owner = np.searchsorted(begins, window, "right") - 1
        slack = np.array([self.slack(i) for i in range(len(self.items))])
        # Hits close to each other are looked at once.
        _, once = np.unique(np.column_stack([item, owner, (begin - begins[owner]) // slack[item]]), axis=0, return_index=True)
        item, owner, begin = item[once], owner[once], begin[once]
        for at in np.flatnonzero(self.possible(line, item, begin)):
            yield int(owner[at]), int(item[at]), int(begin[at] - begins[owner[at]])

    def possible(self, line: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Whether the pieces of each item, taken by themselves, need no more edits than the item may have.

        Pieces are tried one after the other; most places need too many edits after the first two.
        """
        allowed = np.array(self.allowed)[item]
        margin = allowed + np.array([self.slack(i) for i in range(len(self.items))])[item]
        edits, left, number = np.zeros(len(item), np.int64), np.argsort(margin, kind="stable"), 0
        while len(left := left[(edits[left] <= allowed[left]) & (number < self.piece_count[item[left]])]):
            for low in range(0, len(left), LANES):
                part = left[low:low + LANES]
                own, widest = self.first_piece[item[part]] + number, int(margin[part[-1]])
                edits[part] += least_distances(self.places[own], self.sizes[own], line, begin[part] + self.offsets[own] - widest,
                                               int(self.sizes[own].max()) + 2 * widest)
            number += 1
        return edits <= allowed

    def slack(self, item: int) -> int:
        return max(1, self.allowed[item] // 2)

    def verify(self, text: bytes, item: int, begin: int) -> Match | None:
        """The closest passage around ``begin``, if its edit distance is small enough."""
        wanted = self.items[item]
        allowed, margin = self.allowed[item], self.allowed[item] + self.slack(item)
        low, high = max(0, begin - margin), max(0, begin + len(wanted) + margin)
        near = text[low:high]
        if (exact := near.find(wanted)) >= 0:
            first = text.count(b" ", 0, low + exact)
            return Match(item, first, first + wanted.count(b" "), 0)
        distance, end = best_end(wanted, near)
        if distance > allowed:
            return None
        _, length = best_end(wanted[::-1], near[:end][::-1])
        first = text.count(b" ", 0, low + end - length)
        return Match(item, first, first + text.count(b" ", low + end - length, low + end), distance)

    def short_match(self, text: bytes, item: int) -> Match | None:
        """The closest passage of an item that is searched by its pieces; it counts with the spaces around it."""
        wanted, line, allowed = b" " + self.items[item] + b" ", b" " + text + b" ", self.allowed[item]
        if (at := line.find(wanted)) >= 0:
            first = text.count(b" ", 0, at)
            return Match(item, first, first + self.items[item].count(b" "), 0)
        best, tried = None, set()
        for offset, piece in self.short[item] if allowed else ():
            at = line.find(piece)
            while at >= 0:
                low = max(0, at - offset - allowed)
                if low // (allowed + 1) not in tried:
                    tried.add(low // (allowed + 1))
                    low = low // (allowed + 1) * (allowed + 1)
                    near = line[low:low + len(wanted) + 3 * allowed + 1]
                    distance, end = best_end(wanted, near)
                    if distance <= allowed and (best is None or (distance, low) < best[:2]):
                        best = distance, low, low + end - best_end(wanted[::-1], near[:end][::-1])[1], low + end
                at = line.find(piece, at + 1)
        if best is None:
            return None
        distance, _, begin, end = best
        # Without the spaces around it, the passage lies one byte further left in the text.
        begin += line[begin:begin + 1] == b" "
        end -= line[end - 1:end] == b" "
        first = line.count(b" ", 1, begin)
        return Match(item, first, first + line.count(b" ", begin, end), distance)

    def matches(self, texts: list[bytes]) -> list[list[Match]]:
        """Per text, the closest passage of each benchmark item that it holds."""
        best: dict[tuple[int, int], Match] = {}

        def keep(owner: int, found: Match | None) -> None:
            known = best.get((owner, found.item)) if found else None
            if found and (not known or (found.distance, found.first_word) < (known.distance, known.first_word)):
                best[owner, found.item] = found

        for owner, item, begin in self.probes(texts):
            keep(owner, self.verify(texts[owner], item, begin))
        for owner, text in enumerate(texts) if self.short else ():
            for item in self.short:
                keep(owner, self.short_match(text, item))
        out: list[list[Match]] = [[] for _ in texts]
        for (owner, item), match in sorted(best.items()):
            out[owner].append(match)
        return out


def item_blocks(benchmark: DataFrame, most_edits: float, id_col: str, text_col: str) -> Iterator[tuple[list, ItemIndex]]:
    """(item ids, index) for blocks of at most about ``ITEMS_AT_ONCE`` items."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("id is not null and body is not null")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "body"), F.lit(blocks)) == block).distinct().orderBy("id", "body").collect()
        yield [r["id"] for r in rows], ItemIndex([plain(r["body"]) for r in rows], most_edits)


def _passages(index: ItemIndex):
    """Column function: the matches of each text as an array of structs."""
    @F.pandas_udf("array<struct<item:int,first_word:int,last_word:int,distance:int>>")
    def passages(texts: pd.Series) -> pd.Series:
        found = []
        for low in range(0, len(texts), 256):
            found += index.matches([plain(t) for t in texts.iloc[low:low + 256]])
        return pd.Series([[vars(m) for m in own] for own in found], dtype=object)

    return passages


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, first_word, last_word, distance, similarity), one row per document and item it holds.

    ``distance`` counts edited bytes after lower-casing and dropping punctuation, at most
    ``most_edits`` of the item's length; of several passages the closest and first is
    given. Items too short for walks count with the spaces around them. Null and empty texts and
    items match nothing; repeated documents and items are each reported.
    """
    empty = docs.sparkSession.createDataFrame([], "item int, first_word int, last_word int, distance int")
    kinds = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    result = empty.select(F.lit(None).cast(kinds[0]).alias(id_col), F.lit(None).cast(kinds[1]).alias(item_col),
                          "first_word", "last_word", "distance", F.lit(0.0).alias("similarity"))
    for ids, index in item_blocks(benchmark, most_edits, item_col, item_text_col):
        names = F.array([F.lit(i).cast(kinds[1]) for i in ids])
        sizes = F.array([F.lit(float(max(1, len(t)))) for t in index.items])
        found = docs.select(F.col(id_col), F.explode(_passages(index)(text_col)).alias("m"))
        result = result.unionByName(found.select(
            id_col, names[F.col("m.item")].alias(item_col), "m.first_word", "m.last_word", "m.distance",
            (1 - F.col("m.distance") / sizes[F.col("m.item")]).alias("similarity")))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage; all columns of the others stay."""
    for _, index in item_blocks(benchmark, most_edits, item_col, item_text_col):
        docs = docs.where(F.size(_passages(index)(text_col)) == 0)
    return docs
