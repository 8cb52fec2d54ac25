"""A small causal self-attention language model over subword ids, in numpy.

Each word enters as its first and last subword. The next word is predicted in
two steps: its class from the context, then the word within the class by its
share of the whole training text. Classes hold first subwords with similar
neighbours. Texts are read in overlapping windows, so that every word is scored
once and, after the start, with some context.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

WINDOW, HOP = 16, 12
CLASSES = 48
WIDTH = 16
NEIGHBOURS = 256
BATCH = 256  # windows in a training step
LEAST_STEPS = 600
SUBWORD_PACE = 8.0  # how much faster than the other weights the subwords learn at first
HELD_WORDS = 1 << 18
SHAPES = {
    "place": (WINDOW, WIDTH),
    "mix": (WIDTH, WIDTH),
    "up": (WIDTH, 2 * WIDTH),
    "down": (2 * WIDTH, WIDTH),
    "query": (WIDTH, WIDTH),
    "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "out": (WIDTH, CLASSES),
    "up0": (2 * WIDTH,),
    "out0": (CLASSES,),
}
DENSE_ROWS = sum(math.prod(s) for s in SHAPES.values()) // WIDTH
_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def neighbour_places(mass: np.ndarray) -> np.ndarray:
    """For each subword its place among the most common ones, or -1."""
    common = np.argsort(-mass, kind="stable")[:NEIGHBOURS]
    place = np.full(len(mass), -1)
    place[common] = np.arange(len(common))
    return place


def add_neighbours(counts: np.ndarray, ids: np.ndarray, place: np.ndarray) -> None:
    """Count the common subwords after and before each subword of a text, in a flat table of (subword, side, place)."""
    for side, (a, b) in enumerate(((ids[:-1], ids[1:]), (ids[1:], ids[:-1]))):
        places = place[b]
        known = places >= 0
        # a number of the same type keeps numpy on its fast path
        np.add.at(counts, (a[known].astype(np.int64) * 2 + side) * NEIGHBOURS + places[known], counts.dtype.type(1))


def subword_classes(neighbours: np.ndarray, mass: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Class of each subword, by k-means over the counts of its neighbours."""
    profile = neighbours.reshape(len(mass), -1).astype(np.float32)
    profile /= np.maximum(1, profile.sum(1, keepdims=True))
    np.sqrt(profile, out=profile)
    seen = np.argsort(-mass, kind="stable")[: max(CLASSES, int((mass >= 20).sum()))]
    known, weight = profile[seen], mass[seen] + 1.0
    centres = known[:CLASSES].copy()
    for _ in range(rounds):
        nearest = (known @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = np.average(known[nearest == c], 0, weight[nearest == c])
    return (profile @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1).astype(np.int32)


def _flat(m: np.ndarray) -> np.ndarray:
    """The places of all windows as rows."""
    return m.reshape(-1, m.shape[-1])


def _turned(m: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed, laid out anew because numpy multiplies such matrices faster."""
    return np.ascontiguousarray(m.transpose(0, 2, 1))


def _sums(m: np.ndarray) -> np.ndarray:
    """Sum over the last axis, as a product with ones."""
    return m @ np.ones(m.shape[-1], m.dtype)


def _products(m: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sum over all places of the products of their values, in blocks that stay in the processor's cache."""
    block = math.gcd(len(m), 16) * m.shape[1]
    return (m.reshape(-1, block, m.shape[-1]).transpose(0, 2, 1) @ other.reshape(-1, block, other.shape[-1])).sum(0)


def _total(m: np.ndarray) -> np.ndarray:
    """Sum over all places."""
    return np.ones(m.shape[0] * m.shape[1], m.dtype) @ _flat(m)


def _sum_rows(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and the sum of the rows of each."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    pairs = x.take(order, 0).view(np.result_type(x.dtype, np.complex64))  # adds two numbers at a time
    return ids[first].astype(np.int64), np.add.reduceat(pairs, first).view(x.dtype)


def _times(m: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Product of every place with a weight, as one product of matrices."""
    return (_flat(m) @ weight).reshape(*m.shape[:-1], -1)


def _places(classes: np.ndarray) -> np.ndarray:
    """Where the given class of each place stands in the flat array of all classes of all places."""
    return np.arange(classes.size) * CLASSES + classes.ravel()


@dataclass
class AttentionModel:
    classes: np.ndarray
    mass: np.ndarray  # natural log of the words that each class holds in the training text
    weights: dict[str, np.ndarray]

    def _forward(self, ids: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = w["first"].take(ids[..., 0], 0)
        x += w["last"].take(ids[..., 1], 0)
        x += w["place"]
        q, k, v = (_times(x, w[n]) for n in ("query", "key", "value"))
        a = q @ _turned(k)
        np.exp(np.minimum(a, 60, out=a), out=a)
        a *= _PAST
        a /= _sums(a)[..., None]
        seen = a @ v
        h = _times(seen, w["mix"])
        h += x
        inner = _times(h, w["up"])
        inner += w["up0"]
        np.maximum(inner, 0, out=inner)
        top = _times(inner, w["down"])
        top += h
        out = _times(top, w["out"])
        out += w["out0"]
        np.minimum(out, 60, out=out)
        return {"x": x, "q": q, "k": k, "v": v, "a": a, "seen": seen, "h": h, "inner": inner, "top": top, "out": out}

    def log_odds(self, ids: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Log probability of the class of the word after each place, less the log of its mass.

        With the log of the word's own count, this is its log probability.
        """
        out = self._forward(ids)["out"]
        right = self.classes[following]
        chosen = out.ravel()[_places(right)].reshape(right.shape)
        return chosen - np.log(_sums(np.exp(out, out=out))) - self.mass[right]

    def gradients(self, ids: np.ndarray, following: np.ndarray) -> tuple[float, dict]:
        """Mean loss over classes and its gradient for each weight; for the subwords, the ids met and a row for each."""
        w, f = self.weights, self._forward(ids)
        p = np.exp(f["out"], out=f["out"])
        p /= _sums(p)[..., None]
        right, flat = _places(self.classes[following]), p.reshape(-1)
        at = flat[right]
        loss = float(-np.log(at + 1e-30).mean())
        flat[right] = at - 1
        p *= 1 / following.size
        g = {"out": _products(f["top"], p), "out0": _total(p)}
        top = _times(p, w["out"].T)
        inner = (_times(top, w["down"].T)) * (f["inner"] > 0)
        g |= {"down": _products(f["inner"], top), "up": _products(f["h"], inner), "up0": _total(inner)}
        h = top + _times(inner, w["up"].T)
        seen = _times(h, w["mix"].T)
        g["mix"] = _products(f["seen"], h)
        v = _turned(f["a"]) @ seen
        a = seen @ _turned(f["v"])
        a -= _sums(a * f["a"])[..., None]
        a *= f["a"]
        q, k = a @ f["k"], _turned(a) @ f["q"]
        x = h + _times(q, w["query"].T) + _times(k, w["key"].T) + _times(v, w["value"].T)
        g |= {n: _products(f["x"], d) for n, d in (("query", q), ("key", k), ("value", v))}
        g["place"] = x.sum(0)
        for side, n in enumerate(("first", "last")):
            g[n] = _sum_rows(ids[..., side].ravel(), _flat(x))
        return loss, g


def windows(length: int) -> np.ndarray:
    """First place of each window over a text with ``length`` words to predict."""
    return np.arange(0, max(1, length - WINDOW + HOP), HOP)


def as_table(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights as rows of one new table: those of ``SHAPES``, then the first and the last subwords."""
    return np.concatenate([weights[n].reshape(-1, WIDTH) for n in (*SHAPES, "first", "last")])


def from_table(table: np.ndarray) -> dict[str, np.ndarray]:
    """The weights as views of their table."""
    weights, at = {}, 0
    for n, shape in SHAPES.items():
        rows = math.prod(shape) // WIDTH
        weights[n] = table[at : at + rows].reshape(shape)
        at += rows
    weights["first"], weights["last"] = np.split(table[at:], 2)
    return weights


def new_model(neighbours: np.ndarray, mass: np.ndarray) -> AttentionModel:
    """An untrained model whose classes come from neighbour counts.

    ``mass`` holds the smoothed count of all training words by their first subword.
    """
    rng = np.random.default_rng(7)
    classes = subword_classes(neighbours, mass)
    by_class = np.log(np.bincount(classes, mass, CLASSES) + 0.1).astype(np.float32)
    weights = {n: (rng.standard_normal(s) * (s[0] ** -0.5 if len(s) > 1 else 0)).astype(np.float32) for n, s in SHAPES.items()}
    weights["first"] = (rng.standard_normal((CLASSES, WIDTH)) * 0.3).astype(np.float32)[classes]
    weights["last"] = np.zeros((len(mass), WIDTH), np.float32)
    return AttentionModel(classes, by_class, weights)


def passes(words: int, steps: int = LEAST_STEPS, batch: int = BATCH) -> int:
    """How often a training text is read: once, or more often if it is too short for so many steps."""
    return max(1, math.ceil(steps * batch * WINDOW / max(1, words)))


def _joined(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    held, n = [], 0
    for t in texts:
        held.append(t)
        n += len(t)
        if n >= HELD_WORDS:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


def fit(
    model: AttentionModel, texts: Iterable[np.ndarray], times: int = 1, batch: int = BATCH, rate: float = 0.01, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Train a copy of the weights on every word of the texts: their table, and how many steps changed each row.

    A text has a row (first subword, last subword) for each word, with an end
    mark, the last id of the vocabulary, before and after. Texts are joined in
    parts of about ``HELD_WORDS``, whose windows are taken in random order,
    ``times`` times.
    """
    table = as_table(model.weights)
    model = AttentionModel(model.classes, model.mass, from_table(table))
    vocabulary = len(model.classes)
    rng, place, step = np.random.default_rng(seed), np.arange(WINDOW), 0
    dense, changed = table[:DENSE_ROWS], np.zeros(len(table), np.int64)
    mean, square, past = np.zeros_like(dense), np.zeros_like(dense), np.full(len(table), 1e-12, np.float32)
    for part in _joined(texts):
        for _ in range(times):
            before = rng.integers(0, WINDOW)
            count = -(-(before + len(part) - 1) // WINDOW)
            padded = np.full((count * WINDOW + 1, 2), vocabulary - 1, part.dtype)
            padded[before : before + len(part)] = part
            starts = rng.permutation(count) * WINDOW
            for at in range(0, count, batch):
                index = starts[at : at + batch, None] + place
                _, g = model.gradients(padded[index], padded[index + 1, 0])
                step += 1
                (first, g1), (last, g2) = g["first"], g["last"]
                pace = rate * min(1.0, step / 50) * max(0.1, 1 / (1 + step / 100))
                slope = np.concatenate([g[n].reshape(-1, WIDTH) for n in SHAPES])
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                dense -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                # a subword's step shrinks with all its own slopes so far, which needs one number for each
                rows, slope = np.concatenate([DENSE_ROWS + first, DENSE_ROWS + vocabulary + last]), np.concatenate([g1, g2])
                past[rows] += _sums(slope * slope) / WIDTH
                table[rows] -= (SUBWORD_PACE * pace / np.sqrt(past[rows]))[:, None] * slope
                changed[:DENSE_ROWS] += 1
                changed[rows] += 1
    return table, changed


def train(texts: list[np.ndarray], mass: np.ndarray, steps: int = LEAST_STEPS, batch: int = BATCH) -> AttentionModel:
    """A model fitted to texts in memory, in ``steps`` steps or as many as one reading takes."""
    neighbours, place = np.zeros(len(mass) * 2 * NEIGHBOURS, np.int32), neighbour_places(mass)
    for t in texts:
        add_neighbours(neighbours, t[:, 0], place)
    model = new_model(neighbours, mass)
    table, _ = fit(model, texts, passes(sum(map(len, texts)), steps, batch), batch)
    return AttentionModel(model.classes, model.mass, from_table(table))


def score(model: AttentionModel, texts: list[np.ndarray], batch: int = 64) -> np.ndarray:
    """Sum of the log10 odds of each text's words; with their log10 counts it is the log10 probability.

    In small batches of windows numpy multiplies on one thread; more threads
    would only wait for each other.
    """
    lengths = np.array([len(t) - 1 for t in texts])
    offsets = np.cumsum([0, *(len(t) for t in texts)])
    joined = np.concatenate([*texts, np.zeros((WINDOW + 1, 2), texts[0].dtype)])
    starts = [windows(n) for n in lengths]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    first = np.concatenate(starts)
    total, place = np.zeros(len(texts)), np.arange(WINDOW)
    for at in range(0, len(first), batch):
        of, start = owner[at : at + batch], first[at : at + batch, None]
        index = offsets[of][:, None] + start + place
        logs = model.log_odds(joined[index], joined[index + 1, 0])
        new = (place >= np.where(start > 0, WINDOW - HOP, 0)) & (start + place < lengths[of][:, None])
        total += np.bincount(of, (logs * new).sum(1), len(texts))
    return total / math.log(10)
