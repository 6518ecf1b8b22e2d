"""A small gated recurrent language model over word classes, in numpy.

The softmax is factored: a symbol's class first, then its place within the class.
Symbol 0 ends a document; symbol 1 stands for every word outside the
vocabulary.  The state starts at zero for each document and is carried through
all of it, also across the windows of truncated backpropagation.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

END, OTHER = 0, 1
STATE = 24
WINDOW = 32
LANES = 256
#: Symbols that are sorted by class together.
BLOCK = 1 << 15
#: Rows in one table of probabilities, which then stays in a core's cache.
ROWS = 1024


def _in_range(x: np.ndarray) -> np.ndarray:
    """Takes each row's largest value off where exponentials would leave the range of numbers."""
    if x.max() > 60 or x.min() < -60:
        x -= x.max(axis=1, keepdims=True)
    return x


def _log_share(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log softmax of one chosen column in each row."""
    x = _in_range(states @ weights)
    wanted = x[np.arange(len(x)), chosen]
    return wanted - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], np.float32))


def _errors(states: np.ndarray, weights: np.ndarray, parts: list[tuple[int, int, int]], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weights and the states for one chosen column in each row.

    ``parts`` says which of the weights go with which rows.
    """
    x = np.empty((len(states), weights.shape[2]), np.float32)
    for c, begin, end in parts:
        np.matmul(states[begin:end], weights[c], out=x[begin:end])
    np.exp(_in_range(x), out=x)
    total = x @ np.ones(x.shape[1], np.float32)
    # Dividing the narrow states by the sums takes less time than dividing the softmax.
    x[np.arange(len(x)), chosen] -= total
    total = total[:, None]
    divided, to_weights, to_states = states / total, np.zeros_like(weights), np.empty((len(states), STATE), np.float32)
    for c, begin, end in parts:
        to_weights[c] += divided[begin:end].T @ x[begin:end]
        np.matmul(x[begin:end], weights[c, :STATE].T, out=to_states[begin:end])
    to_states /= total
    return to_weights, to_states


def _by_group(group: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts equal groups together, and each group with its begin and end there."""
    sizes = np.bincount(group)
    ends = np.cumsum(sizes)
    # Short integers are sorted several times faster; a model has at most a few hundred groups.
    return np.argsort(group.astype(np.int16), kind="stable"), [(int(c), int(ends[c] - sizes[c]), int(ends[c])) for c in np.flatnonzero(sizes)]


class Model:
    """Weights of the model; ``counts`` of the symbols, most frequent first, give the starting point.

    The last row of ``classes``, and of each class in ``places``, does not depend on the state.
    While the model reads, each column is a document's or lane's state; for probabilities each row is one.
    """

    NAMES = ("read", "carry", "classes", "places")

    def __init__(self, counts: np.ndarray) -> None:
        self.width = int(np.ceil(np.sqrt(len(counts))))
        share = np.zeros((self.width, self.width))
        share.ravel()[: len(counts)] = counts + 0.5
        share = share / share.sum() + 1e-12
        draw = np.random.default_rng(7)
        self.read = draw.normal(0, 0.1, (self.width**2, 3 * STATE))
        self.carry = draw.normal(0, STATE**-0.5, (STATE, 3 * STATE))
        self.classes = np.zeros((STATE + 1, self.width))
        self.classes[STATE] = np.log(share.sum(axis=1))
        self.places = np.zeros((self.width, STATE + 1, self.width))
        self.places[:, STATE] = np.log(share / share.sum(axis=1, keepdims=True))
        self.load(self.flat())

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, k).ravel() for k in self.NAMES]).astype(np.float32)

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name in self.NAMES:
            shape = getattr(self, name).shape
            setattr(self, name, flat[at : at + int(np.prod(shape))].reshape(shape).astype(np.float32))
            at += int(np.prod(shape))

    def step(self, h: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading symbols with these columns of ``read``, and what the gradient needs."""
        kept = self.carry.T @ h
        gates = read[: 2 * STATE] + kept[: 2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset, kept = gates[:STATE], gates[STATE:], kept[2 * STATE :]
        new = reset * kept
        new += read[2 * STATE :]
        np.tanh(new, out=new)
        after = h - new
        after *= update
        after += new
        return after, gates, new, kept

    def log_likelihood(self, h: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Natural log probability of each symbol x after state h."""
        group, place = np.divmod(x, self.width)
        order, groups = _by_group(group)
        states = np.ones((len(x), STATE + 1), np.float32)
        states[:, :STATE] = h.take(order, axis=0)
        group, place, found = group[order], place[order], np.empty(len(x))
        for at in range(0, len(x), ROWS):
            found[at : at + ROWS] = _log_share(states[at : at + ROWS], self.classes, group[at : at + ROWS])
        for c, begin, end in groups:
            for at in range(begin, end, ROWS):
                own = slice(at, min(end, at + ROWS))
                found[own] += _log_share(states[own], self.places[c], place[own])
        result = np.empty(len(x))
        result[order] = found
        return result

    def score(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log probability of each document ``symbols[first[k]:first[k + 1]]``."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        start, sizes = first[:-1][order], sizes[order]
        total = np.zeros(len(sizes))
        h = np.zeros((STATE, len(sizes)), np.float32)
        at, longest = 0, int(sizes.max(initial=0))
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        while at < longest:
            states, read = [], []
            to = min(longest, at + max(WINDOW, 20_000 // max(1, active[at])))
            for t in range(at, to):
                n = active[t]
                x = symbols[start[:n] + t]
                h = h[:, :n]
                states.append(h.T)
                read.append(x)
                h = self.step(h, np.ascontiguousarray(self.read.take(x, axis=0).T))[0]
            before, x = np.concatenate(states), np.concatenate(read)
            found = np.concatenate([self.log_likelihood(before[k : k + BLOCK], x[k : k + BLOCK]) for k in range(0, len(x), BLOCK)])
            who = np.concatenate([np.arange(len(x)) for x in read])
            total[: active[at]] += np.bincount(who, found, minlength=active[at])
            at = to
        result = np.empty(len(total))
        result[order] = total
        return result

    def train_on(self, batches: Iterable[np.ndarray]) -> int:
        """One pass over all symbols of a stream that comes in batches; returns their number."""
        size, rest, seen = 0, np.empty(0, np.int64), None
        for batch in batches:
            size, rest, seen = size + len(batch), np.concatenate([rest, batch]), self.unseen()
            rest = rest[self.train(rest, seen=seen) :]
        while len(rest):
            rest = rest[self.train(rest, seen=seen) :]
        return size

    def unseen(self) -> dict[str, np.ndarray]:
        """Sums of squared gradients before any; the larger they are, the smaller are the steps."""
        return {name: np.full_like(getattr(self, name), 1e-3) for name in self.NAMES}

    def train(self, symbols: np.ndarray, rate: float = 0.01, seen: dict[str, np.ndarray] | None = None) -> int:
        """One pass over a stream of documents, each closed by END; returns the number of symbols read.

        The stream is read in parallel lanes.  The state runs on from window to window
        and starts anew after each END; gradients stop at a window's start.  Lanes are equally
        long, so fewer symbols than there are lanes may be left at the end.
        """
        seen = seen or self.unseen()
        lanes = max(1, min(LANES, len(symbols) // WINDOW))
        steps = len(symbols) // lanes
        stream = symbols[: steps * lanes].reshape(lanes, steps).T
        h = np.zeros((STATE, lanes), np.float32)
        for at in range(0, steps, WINDOW):
            h, gradients = self._gradient(h, stream[at : at + WINDOW])
            for name, (rows, gradient) in gradients.items():
                np.clip(gradient, -1, 1, out=gradient)
                squares = seen[name][rows]
                squares += gradient * gradient
                seen[name][rows] = squares
                gradient *= rate * 5
                gradient /= np.sqrt(squares)
                getattr(self, name)[rows] -= gradient
        return steps * lanes

    def _gradient(self, h: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, dict[str, tuple[object, np.ndarray]]]:
        """The state after a window, and for each weight the rows that the window touches with their gradients."""
        steps, lanes = window.shape
        x = window.ravel()
        read = np.ascontiguousarray(self.read.take(x, axis=0).reshape(steps, lanes, -1).transpose(0, 2, 1))
        alive = (window != END).astype(np.float32)[:, None]
        states, new, kept = np.empty((3, steps, STATE, lanes), np.float32)
        gates = np.empty((steps, 2 * STATE, lanes), np.float32)
        for t in range(steps):
            states[t] = h
            h, gates[t], new[t], kept[t] = self.step(h, read[t])
            h *= alive[t]

        scale = np.float32(1 / lanes)
        group, place = np.divmod(x, self.width)
        order, groups = _by_group(group)
        before = np.ones((len(x), STATE + 1), np.float32)
        before[:, :STATE] = states.transpose(0, 2, 1).reshape(-1, STATE).take(order, axis=0)
        group, place = group[order], place[order]
        to_places, to_before = _errors(before, self.places, groups, place)
        to_classes = np.zeros_like(self.classes)
        for at in range(0, len(x), ROWS):
            own = slice(at, at + ROWS)
            part, more = _errors(before[own], self.classes[None], [(0, 0, ROWS)], group[own])
            to_classes += part[0]
            to_before[own] += more
        to_before *= scale
        to_places *= scale
        d = {"classes": (..., to_classes * scale), "places": (..., to_places)}
        wanted = np.empty_like(to_before)
        wanted[order] = to_before
        wanted = np.ascontiguousarray(wanted.reshape(steps, lanes, STATE).transpose(0, 2, 1))

        # What a state's gradient is multiplied with on its way to the gates does not depend on later steps.
        update, reset = gates[:, :STATE], gates[:, STATE:]
        stay, to_new = alive * update, alive * (1 - update) * (1 - new**2)
        factors = np.concatenate([(states - new) * stay * (1 - update), to_new * kept * reset * (1 - reset), to_new * reset], axis=1)
        factors = factors.reshape(steps, 3, STATE, lanes)
        later, to_carry = np.zeros_like(h), np.empty_like(read)
        for t in range(steps - 1, -1, -1):
            np.multiply(factors[t], later, out=to_carry[t].reshape(3, STATE, lanes))
            to_new[t] *= later
            later = later * stay[t]
            later += self.carry @ to_carry[t]
            later += wanted[t]
        d["carry"] = (..., (states @ to_carry.transpose(0, 2, 1)).sum(axis=0))
        to_carry[:, 2 * STATE :] = to_new
        order = np.argsort(x, kind="stable")
        first = np.flatnonzero(np.diff(x[order], prepend=-1))
        reads = to_carry.transpose(1, 0, 2).reshape(-1, len(x)).take(order, axis=1)
        d["read"] = (x[order][first], np.ascontiguousarray(np.add.reduceat(reads, first, axis=1).T))
        return h, d
