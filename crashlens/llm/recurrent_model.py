"""A gated recurrent network over sequences of word classes, in numpy.

Texts are laid end to end in lanes that advance together, a window of steps at a time. The
state is carried from window to window and cleared where a text begins, so a text of any
length is read as a whole. Training goes back through the steps of one window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heapreplace

import numpy as np

from crashlens.llm.byte_network import Adam, Network

WINDOW = 32
LARGEST_EXPONENT = np.float32(30)


class RecurrentModel(Network):
    """Predicts the next class from the state; ``n_classes`` also stands for the beginning of a text."""

    def __init__(self, n_classes: int, state: int = 32, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.n_classes, self.state = n_classes, state
        self.weights = {
            "input": rng.normal(0, 0.3, (n_classes + 1, 3 * state)).astype(np.float32),
            "recurrent": rng.normal(0, 1 / np.sqrt(state), (state, 3 * state)).astype(np.float32),
            "out": rng.normal(0, 0.05, (state, n_classes)).astype(np.float32),
            "bias": np.zeros(n_classes, dtype=np.float32),
        }

    def _windows(self, texts: Sequence[np.ndarray], n_lanes: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each window: previous classes, next classes, and the text that each step belongs to or -1.

        The longest lanes come first, and a window leaves out the last ones once they have ended.
        """
        n_lanes = max(1, min(n_lanes, len(texts)))
        lanes: list[list[int]] = [[] for _ in range(n_lanes)]
        loads = [(0, i) for i in range(n_lanes)]
        heapify(loads)
        for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
            load, lane = loads[0]
            lanes[lane].append(k)
            heapreplace(loads, (load + len(texts[k]), lane))
        loads.sort(reverse=True)
        lanes, ends = [lanes[lane] for _, lane in loads], np.array([load for load, _ in loads])
        steps = -(-ends[0] // WINDOW) * WINDOW
        before, after = np.zeros((steps, n_lanes), np.uint8), np.zeros((steps, n_lanes), np.uint8)
        owner = np.full((steps, n_lanes), -1, np.int32)
        for lane, members in enumerate(lanes):
            at = 0
            for k in members:
                end = at + len(texts[k])
                after[at:end, lane], owner[at:end, lane] = texts[k], k
                before[at, lane], before[at + 1 : end, lane] = self.n_classes, texts[k][:-1]
                at = end
        for at in range(0, steps, WINDOW):
            part = slice(at, at + WINDOW), slice(0, np.count_nonzero(ends > at))
            yield before[part], after[part], owner[part]

    def _read(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States after each step; and for going back through them the states before, gates, new values and what these took from the state."""
        s, begins = self.state, before == self.n_classes
        # Gates are logistic functions, whose exponent is the negative sum.
        to_gates, to_new = -self.weights["recurrent"][:, : 2 * s], self.weights["recurrent"][:, 2 * s :].copy()
        gates_in, new = (-self.weights["input"][:, : 2 * s]).take(before, axis=0), self.weights["input"][:, 2 * s :].take(before, axis=0)
        states, earlier, inner = (np.empty((*before.shape, s), np.float32) for _ in range(3))
        for t, some in enumerate(begins.any(axis=1)):
            earlier[t] = h
            if some:
                earlier[t, begins[t]] = 0
            gates = gates_in[t]
            gates += earlier[t] @ to_gates
            np.minimum(gates, LARGEST_EXPONENT, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            np.matmul(earlier[t], to_new, out=inner[t])
            new[t] += gates[:, s:] * inner[t]
            np.tanh(new[t], out=new[t])
            h = np.subtract(earlier[t], new[t], out=states[t])
            h *= gates[:, :s]
            h += new[t]
        return states, (earlier, gates_in, new, inner)

    def _shares(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each state: the classes' logits, the powers of e to them, and the sum of these."""
        logits = states.reshape(-1, self.state) @ self.weights["out"]
        logits += self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        powers = np.exp(logits)
        return logits, powers, powers.sum(axis=1)

    def log_likelihoods(self, texts: Sequence[np.ndarray], n_lanes: int = 256) -> np.ndarray:
        """Natural log of each class sequence's probability; no sequence may be empty."""
        total, h = np.zeros(len(texts)), 0
        if not texts:
            return total
        for before, after, owner in self._windows(texts, n_lanes):
            h = np.zeros((before.shape[1], self.state), np.float32) if isinstance(h, int) else h[: before.shape[1]]
            states, _ = self._read(before, h)
            h = states[-1]
            logits, _, total_power = self._shares(states)
            found = logits[np.arange(after.size), after.ravel()] - np.log(total_power)
            real = owner.ravel() >= 0
            total += np.bincount(owner.ravel()[real], found[real], len(texts))
        return total

    def fit(self, texts: Sequence[np.ndarray], rate: float, n_lanes: int = 48) -> RecurrentModel:
        """Read all sequences once, learning after every window."""
        adam, h = Adam(self.weights, rate), None
        for before, after, owner in self._windows(texts, n_lanes) if texts else ():
            h = np.zeros((before.shape[1], self.state), np.float32) if h is None else h[: before.shape[1]]
            states, trace = self._read(before, h)
            h = states[-1]
            real = (owner.ravel() >= 0).astype(np.float32)
            if real.any():
                adam.update(self._gradients(before, after, states, trace, real / real.sum()))
        return self

    def _gradients(self, before: np.ndarray, after: np.ndarray, states: np.ndarray, trace: tuple[np.ndarray, ...], weight: np.ndarray) -> dict[str, np.ndarray]:
        s, u = self.state, self.weights["recurrent"]
        _, slope, total_power = self._shares(states)
        slope *= (weight / total_power)[:, None]
        slope[np.arange(after.size), after.ravel()] -= weight
        flat = states.reshape(-1, s)
        from_out = (slope @ self.weights["out"].T).reshape(states.shape)
        earlier, gates, new, inner = trace
        keep, reset = gates[:, :, :s].copy(), gates[:, :, s:]
        # What a state's slope is multiplied by on its way into both gates and the new value, for all steps at once.
        to_new = (1 - keep) * (1 - new * new)
        factors = np.empty((*before.shape, 3, s), np.float32)
        np.multiply((earlier - new) * keep, 1 - keep, out=factors[:, :, 0])
        np.multiply(to_new, reset, out=factors[:, :, 2])
        np.multiply(factors[:, :, 2] * inner, 1 - reset, out=factors[:, :, 1])
        inward, backward = np.empty_like(factors), np.ascontiguousarray(u.T)
        begins, slopes, back = before == self.n_classes, from_out, np.float32(0)
        some = begins.any(axis=1)
        for t in range(len(before) - 1, -1, -1):
            slopes[t] += back
            np.multiply(slopes[t][:, None], factors[t], out=inward[t])
            back = slopes[t] * keep[t]
            back += inward[t].reshape(-1, 3 * s) @ backward
            if some[t]:
                back[begins[t]] = 0
        inward = inward.reshape(-1, 3 * s)
        recurrent = earlier.reshape(-1, s).T @ inward
        inward[:, 2 * s :] = (slopes * to_new).reshape(-1, s)
        order = np.argsort(before.ravel(), kind="stable")
        classes, first = np.unique(before.ravel()[order], return_index=True)
        entering = np.zeros_like(self.weights["input"])
        entering[classes] = np.add.reduceat(inward[order], first)
        gradients = {"input": entering, "recurrent": recurrent, "out": flat.T @ slope, "bias": slope.sum(axis=0)}
        size = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        return {k: g * np.float32(min(1, 1 / max(size, 1e-9))) for k, g in gradients.items()}
