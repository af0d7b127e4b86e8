"""A gated recurrent language model in numpy with a class-factored output softmax."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass, fields

import numpy as np

WINDOW = 32
#: Training steps for which a pass over few words is stretched.
LEAST_STEPS = 100


def lanes(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Deal sequences to at most ``most`` lanes of about equal total length, longest first."""
    load = [(0, lane) for lane in range(max(1, min(most, len(lengths))))]
    dealt: list[list[int]] = [[] for _ in load]
    for i in np.argsort(-lengths, kind="stable").tolist():
        held, lane = heapq.heappop(load)
        dealt[lane].append(i)
        heapq.heappush(load, (held + int(lengths[i]), lane))
    return dealt


def lay_out(lengths: np.ndarray, most: int) -> np.ndarray:
    """Places of all tokens as a (time, lane) table, longest lane first; -1 after a lane's end."""
    starts = np.cumsum(lengths) - lengths
    dealt = sorted(lanes(lengths, most), key=lambda d: -lengths[d].sum())
    table = np.full((max(int(lengths[d].sum()) for d in dealt), len(dealt)), -1, np.int32)
    for lane, d in enumerate(dealt):
        at = 0
        for i in d:
            table[at : at + lengths[i], lane] = np.arange(starts[i], starts[i] + lengths[i])
            at += lengths[i]
    return table


@dataclass
class Gru:
    """Parameters. Token 0 ends a text; tokens are numbered so that ``width`` neighbours make a class."""

    inputs: np.ndarray  # tokens x 3 hidden: update, reset and candidate gates
    recur: np.ndarray  # hidden x 3 hidden
    classes: np.ndarray  # hidden x classes
    class_bias: np.ndarray
    members: np.ndarray  # classes x hidden x width
    member_bias: np.ndarray  # classes x width

    @classmethod
    def start(cls, counts: np.ndarray, hidden: int, seed: int = 0) -> Gru:
        """Small random weights; the biases make the model predict by frequency alone at first."""
        rng = np.random.default_rng(seed)
        width = int(np.ceil(np.sqrt(len(counts))))
        n = -(-len(counts) // width)
        padded = np.zeros(n * width)
        padded[: len(counts)] = np.maximum(counts, 0.5)
        padded = padded.reshape(n, width)
        with np.errstate(divide="ignore"):
            member_bias = np.maximum(np.log(padded / padded.sum(axis=1, keepdims=True)), -30)
        shapes = (n * width, 3 * hidden), (hidden, 3 * hidden), (hidden, n), (n, hidden, width)
        inputs, recur, classes, members = (rng.normal(0, 0.1, shape).astype("f4") for shape in shapes)
        class_bias = np.log(padded.sum(axis=1) / padded.sum())
        return cls(inputs, recur, classes, class_bias.astype("f4"), members, member_bias.astype("f4"))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def packed(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()])

    def unpacked(self, flat: np.ndarray) -> Gru:
        """A model of this one's shape with the given parameters."""
        cuts = np.cumsum([a.size for a in self.arrays()])[:-1]
        return Gru(*(part.reshape(a.shape).astype("f4") for part, a in zip(np.split(flat, cuts), self.arrays())))

    def step(self, token: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading one token per lane, and what its gradient needs."""
        hidden = state.shape[1]
        read, kept = self.inputs.take(token, axis=0), state @ self.recur
        gates = 0.5 + 0.5 * np.tanh(0.5 * (read[:, : 2 * hidden] + kept[:, : 2 * hidden]))
        update, reset = gates[:, :hidden], gates[:, hidden:]
        candidate = np.tanh(read[:, 2 * hidden :] + reset * kept[:, 2 * hidden :])
        return candidate + update * (state - candidate), update, reset, candidate, kept[:, 2 * hidden :]

    def log_probs(self, states: np.ndarray, targets: np.ndarray, grads: Gru | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target, and the gradient for the states if ``grads`` collects those of the weights."""
        width, rows = self.member_bias.shape[1], np.arange(len(targets))
        of, place = np.divmod(targets, width)

        def softmax(logits: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # States lie within -1 and 1, so logits stay small enough for exp as they are.
            chosen = logits[np.arange(len(at)), at]
            np.exp(logits, out=logits)
            total = logits @ np.ones(logits.shape[1], logits.dtype)
            return chosen - np.log(total), logits / total[:, None] if grads else logits

        found, share = softmax(states @ self.classes + self.class_bias, of)
        back = None
        if grads:
            share[rows, of] -= 1
            grads.classes += states.T @ share
            grads.class_bias += share.sum(axis=0)
            back = share @ self.classes.T
        order = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(len(self.classes[0]) + 1))
        for c in np.flatnonzero(np.diff(bounds)).tolist():
            at = order[bounds[c] : bounds[c + 1]]
            here = states[at]
            inside, share = softmax(here @ self.members[c] + self.member_bias[c], place[at])
            found[at] += inside
            if grads:
                share[np.arange(len(at)), place[at]] -= 1
                grads.members[c] += here.T @ share
                grads.member_bias[c] += share.sum(axis=0)
                back[at] += share @ self.members[c].T
        return found, back

    def score(self, tokens: np.ndarray, lengths: np.ndarray, most: int = 512) -> np.ndarray:
        """Log probability of every token given all that precede it in its text.

        Texts are read in windows side by side; the state is carried from window
        to window until the text ends.
        """
        table = lay_out(lengths, most)
        found = np.zeros(len(tokens))
        state, last = np.zeros((table.shape[1], len(self.recur)), "f4"), np.zeros(table.shape[1], np.int64)
        for start in range(0, len(table), WINDOW):
            busy = int((table[start] >= 0).sum())
            places, state, last = table[start : start + WINDOW, :busy], state[:busy], last[:busy]
            part = np.where(places < 0, -1, tokens[places])
            states = np.empty((len(part), *state.shape), "f4")
            for t, now in enumerate(part):
                state = self.step(last, state * (last != 0)[:, None])[0]
                states[t], last = state, np.maximum(now, 0)
            real = part >= 0
            found[places[real]] = self.log_probs(states[real], part[real])[0]
        return found

    def gradients(self, part: np.ndarray, state: np.ndarray, last: np.ndarray) -> tuple[Gru, np.ndarray, np.ndarray, float]:
        """Gradients of one window's loss by backpropagation cut off at its start, the state and tokens after it, and the loss."""
        grads = Gru(*(np.zeros_like(a) for a in self.arrays()))
        steps, states = [], np.empty((len(part), *state.shape), "f4")
        for t, now in enumerate(part):
            state = state * (last != 0)[:, None]
            after, *inner = self.step(last, state)
            steps.append((last, state, *inner))
            states[t], state, last = after, after, np.maximum(now, 0)
        real = part >= 0
        found, at_output = self.log_probs(states[real], part[real], grads)
        by_step = np.zeros_like(states)
        by_step[real] = at_output
        back = np.zeros_like(state)
        reads = np.empty((len(part), len(state), self.inputs.shape[1]), "f4")
        for t in range(len(part) - 1, -1, -1):
            token, before, update, reset, candidate, kept = steps[t]
            back = back + by_step[t]
            d_candidate = back * (1 - update) * (1 - candidate**2)
            d_update = back * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * kept * reset * (1 - reset)
            reads[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_kept = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            grads.recur += before.T @ d_kept
            back = (back * update + d_kept @ self.recur.T) * (token != 0)[:, None]
        read = np.concatenate([s[0] for s in steps])
        order = np.argsort(read, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(read[order]) != 0])
        grads.inputs[read[order[first]]] = np.add.reduceat(reads.reshape(len(read), -1)[order], first)
        return grads, state, last, -float(found.sum())

    def trained(self, lessons: Iterable[tuple[np.ndarray, np.ndarray]], most: int = 128, rate: float = 0.004) -> Gru:
        """One pass of truncated backpropagation through time over the texts, with Adam steps.

        The tokens and lengths of the texts come in lessons, of which one is held at a
        time.  Fewer than ``most`` texts are read side by side where there would be too few steps.
        """
        model = self.unpacked(self.packed())
        mean = [np.zeros_like(a) for a in model.arrays()]
        square = [np.zeros_like(a) for a in model.arrays()]
        n, side = 0, 4
        for tokens, lengths in lessons:
            side = max(side, min(len(tokens) // (WINDOW * LEAST_STEPS), most))
            table = lay_out(lengths, side)
            state, last = np.zeros((table.shape[1], len(self.recur)), "f4"), np.zeros(table.shape[1], np.int64)
            for start in range(0, len(table), WINDOW):
                n += 1
                places = table[start : start + WINDOW]
                part = np.where(places < 0, -1, tokens[places])
                grads, state, last, _ = model.gradients(part, state, last)
                scale = 1 / max(1, int((part >= 0).sum()))
                for a, g, m, s in zip(model.arrays(), grads.arrays(), mean, square):
                    g *= scale
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    a -= rate * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-6)
        return model
