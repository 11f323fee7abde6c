"""SentencePiece encoding with several sampled segmentations of a text, and
decoding.

All ways to cut a text into pieces form a lattice, with a probability for each
path.  Gumbel noise added to the log-probabilities ranks the paths, and the
first ``k`` are a sample without replacement (Kool et al., 2019).  The noise is
drawn top-down: a best-first search keeps sets of paths, each with the maximum
of its noisy scores as its bound, takes the set with the highest bound, draws
its best path and splits what remains (Maddison et al., 2014).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.llm.texts import chunks

SAMPLE = "sample int, n_pieces int, log_prob double, log_inclusion double, pieces array<int>, restored boolean"
# Pieces begin with blanks or have none, and line feeds are single bytes, so the
# lattice of a text is a chain of small ones.
_UNIT = re.compile(r" *[^ \n]+| +|\n")
_PRIME = np.uint64(0x100000001B3)
_SPREAD, _BITS = np.uint64(0x9E3779B97F4A7C15), np.uint64(46)  # spread hashes over tables by their first 18 bits


class Pieces:
    """A SentencePiece vocabulary as arrays, with blanks in place of its mark.

    BPE models score pieces by rank; these become weights by Zipf's law."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.vocab_size())
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.text = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                     else b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                     else model.id_to_piece(i).replace("▁", " ").encode() for i in size]
        own = [i for i in size if self.text[i] and not model.is_byte(i)]
        score = np.array([model.get_score(i) for i in own])
        self.weight = -np.log(2 - score) if score.min() < -1000 else score
        self.least = float(self.weight[score > -1e6].min())
        by: dict[int, list] = defaultdict(list)
        longer: dict[int, set] = defaultdict(set)  # hashes of what longer pieces begin with
        for i, w in zip(own, self.weight):
            codes = np.frombuffer(self.text[i].decode().encode("utf-32-le"), dtype=np.uint32)
            h = np.zeros(1, dtype=np.uint64)
            for n, c in enumerate(codes):
                if n:
                    longer[n].add(int(h[0]))
                h = h * _PRIME + np.uint64(c) + np.uint64(1)
            by[len(codes)].append((int(h[0]), i, w))
        self.longest = max(by)
        self.table = {}
        for n in range(1, self.longest + 1):
            h, i, w = zip(*by[n]) if by[n] else ((), (), ())
            h, i, w = np.array(h, dtype=np.uint64) * _SPREAD, np.array(i, dtype=np.int32), np.array(w, dtype=np.float32)
            order = np.argsort(h)
            # By the first bits of the hash: 1 if it may be a piece's, 2 if a longer
            # piece may begin so, and the first piece from there on.
            kind = np.zeros(1 << 18, dtype=np.uint8)
            kind[h >> _BITS] = 1
            kind[np.unique(np.array(list(longer[n]), dtype=np.uint64) * _SPREAD >> _BITS)] |= 2
            begin = np.searchsorted(h[order], np.arange(1 << 18, dtype=np.uint64) << _BITS).astype(np.int32)
            self.table[n] = kind, begin, np.append(h[order], np.uint64(2**64 - 1)), i[order], w[order]

    def find(self, h: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Which of the hashes are those of pieces of ``n`` characters, these pieces
        and their weights, and where longer pieces may begin so."""
        kinds, begin, hashes, ids, weights = self.table[n]
        h = h * _SPREAD
        kind = kinds[h >> _BITS]
        maybe = np.flatnonzero(kind & 1)
        h = h[maybe]
        to = begin[h >> _BITS]
        less = np.flatnonzero(hashes[to] < h)
        while len(less):
            to[less] += 1
            less = less[hashes[to[less]] < h[less]]
        same = np.flatnonzero((hashes[to] == h) & (to < len(ids)))
        return maybe[same], ids[to[same]], weights[to[same]], kind > 1


class Lattice:
    """The lattices of some different units of text, one after the other.

    A way is a piece that fits at a position.  Those of position ``p``, shorter ones
    first, are the ``ways[p]`` entries from ``first[p]`` on in these arrays: ``size``
    is a piece's number of characters, ``piece`` the piece itself (minus the
    character's code where only its bytes are in the vocabulary), ``log_chance`` the
    log of the chance that it comes next, and ``upto`` the chance that it or a
    shorter one does."""

    def __init__(self, pieces: Pieces, units: list[str]):
        length = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        code = np.frombuffer("".join(units).encode("utf-32-le"), dtype=np.uint32)
        self.start = np.cumsum(length) - length
        self.left = np.repeat(self.start + length, length) - np.arange(len(code))
        size = 1 + (code >= 0x80).astype(np.float32) + (code >= 0x800) + (code >= 0x10000)
        weight = (pieces.least * (1 + size)).astype(np.float32)
        piece = np.where(code < 0x80, pieces.byte[np.minimum(code, 255)], -code.astype(np.int64)).astype(np.int32)
        at, h = np.arange(len(code)), np.zeros(len(code), dtype=np.uint64)
        self.ways = np.ones(len(code), dtype=np.int64)
        found = [(at, 0, 1, piece, weight)]  # positions, numbers among their ways, size, pieces, weights
        for n in range(1, min(pieces.longest, int(length.max(initial=1))) + 1):
            h = h * _PRIME + code[at + n - 1] + np.uint64(1)
            which, ids, weights, more = pieces.find(h, n)
            place = at[which]
            if n == 1:
                weight[place], piece[place] = weights, ids
            else:
                found.append((place, self.ways[place], n, ids, weights))
                self.ways[place] += 1
            keep = np.flatnonzero(more & (self.left[at] > n))
            at, h = at[keep], h[keep]
        # Positions near their unit's end come first, as the others build on them.
        order = np.argsort(self.left, kind="stable")
        ends = np.cumsum(self.ways[order])
        self.first = np.empty(len(code), dtype=np.int64)
        self.first[order] = ends - self.ways[order]
        n_ways = int(self.ways.sum())
        self.size, self.piece = np.empty((2, n_ways), dtype=np.int32)
        self.log_chance, self.upto = np.empty((2, n_ways), dtype=np.float32)
        after = np.empty(n_ways, dtype=np.int64)
        for place, k, n, ids, weights in found:
            to = self.first[place] + k
            self.size[to], self.piece[to], self.log_chance[to] = n, ids, weights
            after[to] = np.where(self.left[place] > n, place + n, len(code))
        total = np.zeros(len(code) + 1)  # log weight of all ways from a position to the unit's end
        bounds = np.searchsorted(self.left[order], np.arange(1, length.max(initial=0) + 2))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            at = order[a:b]
            count, part = self.ways[at], slice(self.first[at[0]], ends[b - 1])
            begin = self.first[at] - part.start
            ways = total[after[part]] + self.log_chance[part]
            top = np.maximum.reduceat(ways, begin)
            share = np.exp((ways - np.repeat(top, count)).astype(np.float32))
            for k in range(1, int(count.max())):
                to = begin[count > k] + k
                share[to] += share[to - 1]
            whole = share[begin + count - 1]
            total[at] = top + np.log(whole)
            self.upto[part] = share / np.repeat(whole, count)
            self.log_chance[part] = ways - np.repeat(total[at], count)

    def walk(self, at: np.ndarray, left: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Draw a path from each position to its unit's end: positions, ways taken and
        their log-chances of all paths one after the other, and how many steps each has."""
        found, alive, count = [], np.flatnonzero(left), np.zeros(len(at), dtype=np.int64)
        at, left = at[alive], left[alive]
        while len(alive):
            drawn = uniform(seed[alive] + np.uint64(len(found)))
            way = self.first[at]
            low = np.flatnonzero(self.upto[way] < drawn)
            while len(low):
                way[low] += 1
                low = low[self.upto[way[low]] < drawn[low]]
            found.append((alive, at, way))
            count[alive] += 1
            size = self.size[way]
            more = np.flatnonzero(left > size)
            alive, at, left = alive[more], (at + size)[more], (left - size)[more]
        first = np.cumsum(count) - count
        places, ways = np.zeros((2, int(count.sum())), dtype=np.int64)
        for k, (who, at, way) in enumerate(found):
            to = first[who] + k
            places[to], ways[to] = at, way
        return places, ways, self.log_chance[ways], count

    def others(self, places: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Log of the chance that another way than the one taken comes next at each place."""
        out = np.full(len(places), -np.inf)
        first, n = self.first[places], self.ways[places]
        for k in range(int(n.max(initial=0))):
            to = np.flatnonzero((n > k) & (first + k != taken))
            chance = self.log_chance[first[to] + k]
            out[to] = np.logaddexp(out[to], chance) if k else chance
        return out


def uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, that depend on the seed alone."""
    x = seed * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)


class Search:
    """Best-first search over the segmentations of one text."""

    NEAR = 80.0  # log-probability down to which a new path's steps get their bounds at once
    HIGHEST = 17.0  # no noise is above this

    def __init__(self, lattice: Lattice, seed: int):
        self.lattice, self.seed = lattice, np.uint64(seed)
        self.paths: list[tuple[np.ndarray, ...]] = []
        self.log_prob: list[float] = []
        self.given: list[tuple[int, float]] = []  # steps that another path has too, and the score a path was found at
        self.upto: list[np.ndarray] = []  # log-probability of what a path has up to each step
        self.bound: list[np.ndarray] = []  # highest noisy score of the paths that leave a path at each step
        self.taken: dict[tuple[int, int], list[int]] = {}
        self.score = float(-np.log(-np.log(float(self.draw(1 << 62)[0]))))

    def draw(self, first: int, n: int = 1) -> np.ndarray:
        return uniform(np.arange(n, dtype=np.uint64) + (self.seed ^ np.uint64(first)))

    @staticmethod
    def below(score: float, mass: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Maximum noisy score of sets with log-probability ``mass``, given that it is under ``score``."""
        return -np.logaddexp(-score, np.log(-np.log(noise.astype(float))) - mass)

    def add(self, places: np.ndarray, ways: np.ndarray, log_chance: np.ndarray, others: np.ndarray, kept: int) -> None:
        """A new path whose first ``kept`` steps are another's."""
        upto = np.cumsum(log_chance, dtype=float)
        self.paths.append((places, ways, log_chance, others))
        self.log_prob.append(float(upto[-1]) if len(upto) else 0.0)
        self.given.append((kept, self.score))
        self.upto.append(upto)
        self.bound.append(np.zeros(0))
        self.extend(len(self.paths) - 1, int(np.searchsorted(-upto, self.NEAR - (upto[kept - 1] if kept else 0))) + 1)

    def extend(self, r: int, steps: int) -> None:
        """Draw the bounds of path ``r`` for its first ``steps`` steps, as far as they are missing."""
        (places, ways, log_chance, others), (kept, score), done = self.paths[r], self.given[r], len(self.bound[r])
        new = slice(done, min(steps, len(others)))
        late = done + np.flatnonzero(np.isnan(others[new]))
        if len(late):
            others[late] = self.lattice.others(places[late], ways[late])
        mass = self.upto[r][new] - log_chance[new] + others[new]
        bound = self.below(score, mass, self.draw((r + 1) << 40, new.stop)[new])
        bound[:max(kept - done, 0)] = -np.inf
        self.bound[r] = np.concatenate([self.bound[r], bound])

    def best(self) -> float:
        """The highest bound.  Sets that leave a path late mostly have so little
        probability that no noise lifts them there; only others are drawn."""
        while True:
            top = max((float(b.max()) for b in self.bound if len(b)), default=-np.inf)
            late = [r for r, b in enumerate(self.bound)
                    if len(b) < len(self.upto[r]) and self.upto[r][len(b) - 1] + self.HIGHEST > top]
            if not late:
                return top
            for r in late:
                self.extend(r, len(self.upto[r]))

    def branch(self) -> tuple[np.ndarray, ...] | None:
        """Take the set of paths with the highest bound and draw the step at
        which its best path leaves the known ones.  None if all paths are known."""
        top = self.best()
        if top == -np.inf:
            return None
        self.score = top
        r = next(r for r, b in enumerate(self.bound) if len(b) and b.max() == top)
        i = int(self.bound[r].argmax())
        places, ways, log_chance, others = self.paths[r]
        first, n = int(self.lattice.first[places[i]]), int(self.lattice.ways[places[i]])
        taken = self.taken.setdefault((r, i), [int(ways[i]) - first])
        chance = self.lattice.log_chance[first:first + n].astype(float)
        chance[taken] = -np.inf
        upto = np.cumsum(np.exp(chance - chance.max()))
        k = int(np.searchsorted(upto, float(self.draw((len(self.paths) + 1) << 50)[0]) * upto[-1]))
        taken.append(k)
        step, chance[k] = chance[k], -np.inf
        self.bound[r][i] = self.below(top, self.upto[r][i] - log_chance[i] + np.logaddexp.reduce(chance),
                                      self.draw((len(self.paths) + 1) << 51))[0]
        return places[:i + 1], np.append(ways[:i], first + k), np.append(log_chance[:i], np.float32(step)), others[:i + 1]


def sample_segmentations(pieces: Pieces, texts: list[str], seeds: np.ndarray, k: int) -> list[list[dict]]:
    """For each text up to ``k`` different segmentations, the likeliest drawn first on average."""
    number: dict[str, int] = defaultdict()
    number.default_factory = number.__len__
    units = [np.fromiter(map(number.__getitem__, _UNIT.findall(" " + t if t else "")), dtype=np.int64) for t in texts]
    lattice = Lattice(pieces, list(number))
    searches = [Search(lattice, s) for s in seeds]
    begun = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0))] * len(texts)
    for sample in range(k):
        starts = []
        for d, (places, ways, _, _) in enumerate(begun):
            if places is None:
                starts.append(np.zeros((2, 0), dtype=np.int64))
                continue
            at, left = lattice.start[units[d]], lattice.left[lattice.start[units[d]]]
            if sample:  # go on after the last given step
                done, upto = int(lattice.size[ways].sum()), np.cumsum(left)
                u = int(np.searchsorted(upto, done, side="right"))
                at, left = at[u:].copy(), left[u:].copy()
                if len(at):
                    inside = done - (int(upto[u - 1]) if u else 0)
                    at[0] += inside
                    left[0] -= inside
            starts.append(np.stack([at, left]))
        n = np.array([s.shape[1] for s in starts])
        at, left = np.concatenate(starts, axis=1)
        seed = np.repeat(np.asarray(seeds, dtype=np.uint64) + np.uint64(sample << 32), n)
        order = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        places, ways, log_chance, count = lattice.walk(at, left, seed + (order.astype(np.uint64) << np.uint64(8)))
        ends = np.concatenate([[0], np.cumsum(count)])[np.cumsum(n)]
        # The other ways' chances are found at once where a search begins, and later if it gets there.
        before = np.append(0, np.cumsum(log_chance, dtype=float))
        size = np.diff(ends, prepend=0)
        near = np.flatnonzero(before[:-1] >= np.repeat(before[ends - size], size) - Search.NEAR - 1)
        others = np.full(len(ways), np.nan)
        others[near] = lattice.others(places[near], ways[near])
        steps = places, ways, log_chance, others
        a = 0
        for d, b in enumerate(ends.tolist()):
            if begun[d][0] is not None:
                searches[d].add(*[np.concatenate([x, y[a:b]]) for x, y in zip(begun[d], steps)], kept=len(begun[d][0]))
            a = b
        if sample + 1 < k:
            begun = [(s.branch() or (None,) * 4) if b[0] is not None else b for s, b in zip(searches, begun)]
    out = []
    for s in searches:
        rest, rows = s.best(), []
        for i, (_, ways, _, _) in enumerate(s.paths):
            ids = lattice.piece[ways]
            if len(ids) and ids.min() < 0:
                ids = np.concatenate([[x] if x >= 0 else pieces.byte[list(chr(-x).encode())] for x in ids.tolist()])
            x = s.log_prob[i] - rest
            inclusion = 0.0 if x > 30 else x if x < -30 else float(np.log(-np.expm1(-np.exp(x))))
            rows.append({"sample": i, "n_pieces": len(ids), "log_prob": s.log_prob[i], "log_inclusion": inclusion,
                         "pieces": ids.astype(np.int32)})
        out.append(rows)
    return out


def joined(piece_text: list[bytes], ids: np.ndarray) -> str:
    """The text that piece ids spell, without the blank put before it."""
    return b"".join(map(piece_text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def as_arrow(found: list[list[dict]]) -> pa.Array:
    """The rows of each text as one array of ``SAMPLE`` structs."""
    rows = [row for of_text in found for row in of_text]
    ends = lambda sizes: pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    column = lambda name, kind: pa.array([row[name] for row in rows], type=kind)
    pieces = np.concatenate([row["pieces"] for row in rows])
    columns = {"sample": column("sample", pa.int32()), "n_pieces": column("n_pieces", pa.int32()),
               "log_prob": column("log_prob", pa.float64()), "log_inclusion": column("log_inclusion", pa.float64()),
               "pieces": pa.ListArray.from_arrays(ends([len(row["pieces"]) for row in rows]), pa.array(pieces)),
               "restored": column("restored", pa.bool_())}
    return pa.ListArray.from_arrays(ends([len(of_text) for of_text in found]),
                                    pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def encode(docs: DataFrame, model_file: str, samples: int = 2, seed: int = 0, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row for each document and sampled segmentation: the columns of
    ``docs`` and ``sample`` (from 0), ``n_pieces``, ``log_prob``,
    ``log_inclusion`` (log of the estimated chance to be among the samples),
    ``pieces`` (ids) and ``restored`` (whether they decode to the text).

    A text has fewer rows if it has fewer segmentations; null and empty texts
    have one without pieces.  Noise depends on ``seed`` and the row's id, so a
    rerun gives the same samples; rows with equal id and text get equal ones.
    ``model_file`` is read on the driver.  Columns of ``docs`` with names of
    new columns are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    @F.arrow_udf(f"array<struct<{', '.join(x.strip().replace(' ', ': ', 1) for x in SAMPLE.split(','))}>>")
    def segment(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            seeds = keys.to_numpy(zero_copy_only=False).astype(np.uint64)
            for chunk in chunks(texts.to_pandas(), 300_000):  # each is given out at once, so that no batch gathers
                known = chunk.fillna("").tolist()
                found = sample_segmentations(shared.value, known, seeds[chunk.index], samples)
                for text, rows in zip(known, found):
                    for row in rows:
                        row["restored"] = joined(shared.value.text, row["pieces"]) == text
                yield as_arrow(found)

    new = [x.split()[0] for x in SAMPLE.split(",")]
    return docs.withColumn("_s", F.explode(segment(F.col(text_col), F.xxhash64(F.lit(seed), F.col(id_col))))) \
        .select(*[c for c in docs.columns if c not in new], "_s.*")


def decode(docs: DataFrame, model_file: str, pieces_col: str = "pieces") -> Column:
    """The text of a column of piece ids.  It is the encoded text exactly; a
    null counts as no pieces."""
    text = docs.sparkSession.sparkContext.broadcast(Pieces(model_file).text)

    @F.pandas_udf("string")
    def join(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: "" if x is None else joined(text.value, x))

    return join(F.col(pieces_col))
