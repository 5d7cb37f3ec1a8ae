"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sitestats.llm.shingles import letter_codes, mix, word_spans

#: Words of a window, and from one window's start to the next.  Some window holds
#: any phrase of up to WINDOW - STRIDE + 1 words whole.
WINDOW = 24
STRIDE = 8
#: Length of word vectors, and of the state in each direction.
WIDTH = 12
STATE = 8
#: Character groups are told apart up to this many kinds.
GROUP_KINDS = 1 << 16
GROUP_LETTERS = 4
#: Windows scored or trained together.
SCORE_BATCH = 4_096
TRAIN_BATCH = 256
#: A small training set is passed over again until so many steps are made.
LEAST_STEPS = 160


@dataclass
class Words:
    """Distinct words of some texts with their character groups, and the words in reading order."""

    order: np.ndarray       # number of the distinct word at each place
    hashes: np.ndarray      # of each distinct word
    groups: np.ndarray      # character groups of all distinct words, joined
    starts: np.ndarray      # where each word's groups start


def read_words(data: np.ndarray, ends: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of joined texts, and the number of words before each text's start and end."""
    hashes, starts, lengths, counts = word_spans(data, ends)
    distinct, first, order = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = lengths[first]
    offsets = np.cumsum(lengths) - lengths
    inner = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    place, left = np.repeat(starts[first], lengths) + inner, np.repeat(lengths, lengths) - inner
    codes = letter_codes(data)
    # The group at a word's start is a kind of its own, which marks prefixes.
    groups = (inner == 0).astype(np.uint64)
    for step in range(GROUP_LETTERS):
        letter = np.where(left > step, codes[np.minimum(place + step, max(0, len(data) - 1))], 0) if len(data) else groups
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + letter
    return Words(order, distinct, (mix(groups) % np.uint64(GROUP_KINDS)).astype(np.int64), offsets), counts


def cut_windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of every window (-1 beyond the text), and the text it belongs to."""
    sizes = np.diff(counts)
    n_windows = np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1
    owner = np.repeat(np.arange(len(sizes)), n_windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    places = (counts[:-1][owner] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(places < counts[1:][owner][:, None], places, -1), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class WindowNetwork:
    """Log-odds of windows of words; ``weights`` holds all that is learnt."""

    def __init__(self, vocabulary: np.ndarray, weights: dict[str, np.ndarray]) -> None:
        self.vocabulary = vocabulary
        self.weights = weights

    @classmethod
    def for_words(cls, words: Words, rng: np.random.Generator, least: int = 20) -> WindowNetwork:
        """An untrained network that knows the words found at least ``least`` times."""
        seen = np.bincount(words.order, minlength=len(words.hashes))
        vocabulary = words.hashes[seen >= least]

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls(vocabulary, {
            "word": np.zeros((len(vocabulary) + 1, WIDTH), np.float32),
            "group": (rng.standard_normal((GROUP_KINDS, WIDTH)) * 0.1).astype(np.float32),
            "input": random(WIDTH, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32),
            "gates": np.stack([random(STATE, 2 * STATE) for _ in range(2)]),
            "fresh": np.stack([random(STATE, STATE) for _ in range(2)]),
            "attend": np.zeros(2 * STATE, np.float32), "out": random(2 * STATE, 1)[:, 0],
            "base": np.zeros(1, np.float32)})

    def _known(self, words: Words) -> np.ndarray:
        """Row of each distinct word in the word table; the last row stands for unknown words."""
        at = np.searchsorted(self.vocabulary, words.hashes)
        found = np.zeros(len(at), bool)
        inside = at < len(self.vocabulary)
        found[inside] = self.vocabulary[at[inside]] == words.hashes[inside]
        return np.where(found, at, len(self.vocabulary))

    def _vectors(self, words: Words, rows: np.ndarray) -> np.ndarray:
        if not len(rows):
            return np.zeros((0, WIDTH), np.float32)
        lengths = np.diff(words.starts, append=len(words.groups))
        groups = np.add.reduceat(self.weights["group"][words.groups], words.starts)
        return self.weights["word"][rows] + groups / lengths[:, None].astype(np.float32)

    def _run(self, x: np.ndarray, inside: np.ndarray, keep: bool = False) -> tuple:
        """States of both directions for inputs of shape (time, windows, 6 states)."""
        steps, n = x.shape[:2]
        states = np.zeros((steps, n, 2 * STATE), np.float32)
        memory = []
        for way in (0, 1):
            half, state = slice(way * STATE, (way + 1) * STATE), np.zeros((n, STATE), np.float32)
            own = x[:, :, way * 3 * STATE:(way + 1) * 3 * STATE]
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                both = _sigmoid(own[t, :, :2 * STATE] + state @ self.weights["gates"][way])
                hold, reset = both[:, :STATE], both[:, STATE:]
                fresh = np.tanh(own[t, :, 2 * STATE:] + (reset * state) @ self.weights["fresh"][way])
                hold = np.where(inside[t][:, None], hold, 1)
                if keep:
                    memory.append((way, t, state, hold, reset, fresh))
                state = hold * state + (1 - hold) * fresh
                states[t, :, half] = state
        scores = np.where(inside, states @ self.weights["attend"], -1e9)
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * states).sum(axis=0)
        return pooled @ self.weights["out"] + self.weights["base"][0], states, share, pooled, memory

    def score(self, words: Words, windows: np.ndarray) -> np.ndarray:
        """Log-odds of every window."""
        inputs = self._vectors(words, self._known(words)) @ self.weights["input"] + self.weights["bias"]
        inputs = np.concatenate([inputs, np.zeros((1, 6 * STATE), np.float32)]).astype(np.float32)
        order = np.append(words.order, len(words.hashes))
        return np.concatenate([
            self._run(inputs[order[part.T]], part.T >= 0)[0]
            for part in (windows[at:at + SCORE_BATCH] for at in range(0, max(1, len(windows)), SCORE_BATCH))])

    def _slopes(self, words: Words, rows: np.ndarray, part: np.ndarray, marks: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-loss over the windows ``part``."""
        w, inside = self.weights, part.T >= 0
        kinds, at = np.unique(np.append(words.order, len(words.hashes))[part.T], return_inverse=True)
        at, real = at.reshape(inside.shape), kinds < len(words.hashes)
        picked = kinds[real]
        lengths = np.diff(words.starts, append=len(words.groups))[picked]
        offsets = np.cumsum(lengths) - lengths
        groups = words.groups[np.repeat(words.starts[picked] - offsets, lengths) + np.arange(int(lengths.sum()))]
        vectors = np.zeros((len(kinds), WIDTH), np.float32)
        vectors[real] = self._vectors(Words(words.order, words.hashes[picked], groups, offsets), rows[picked])
        x = (vectors @ w["input"] + w["bias"])[at]
        odds, states, share, pooled, memory = self._run(x, inside, keep=True)

        error = ((_sigmoid(odds) - marks) / len(marks)).astype(np.float32)
        d_pooled = error[:, None] * w["out"]
        lean = (states * d_pooled).sum(axis=2)
        d_scores = share * (lean - (share * lean).sum(axis=0))
        d_states = share[:, :, None] * d_pooled + d_scores[:, :, None] * w["attend"]
        slopes = {"out": pooled.T @ error, "base": error.sum(keepdims=True),
                  "attend": np.einsum("tn,tns->s", d_scores, states),
                  "gates": np.zeros_like(w["gates"]), "fresh": np.zeros_like(w["fresh"])}
        d_x = np.zeros_like(x)
        carried = {0: np.float32(0), 1: np.float32(0)}
        for way, t, state, hold, reset, fresh in reversed(memory):
            d_state = d_states[t, :, way * STATE:(way + 1) * STATE] + carried[way]
            d_fresh = d_state * (1 - hold) * (1 - fresh * fresh)
            d_held = d_state * (state - fresh) * hold * (1 - hold)
            d_reset_state = d_fresh @ w["fresh"][way].T
            d_reset = d_reset_state * state * reset * (1 - reset)
            d_gates = np.concatenate([d_held, d_reset], axis=1)
            slopes["gates"][way] += state.T @ d_gates
            slopes["fresh"][way] += (reset * state).T @ d_fresh
            d_x[t, :, way * 3 * STATE:(way + 1) * 3 * STATE] = np.concatenate([d_gates, d_fresh], axis=1)
            carried[way] = d_state * hold + d_gates @ w["gates"][way].T + d_reset_state * reset
        d_kinds = np.zeros((len(kinds), 6 * STATE), np.float32)
        np.add.at(d_kinds, at[inside], d_x[inside])
        slopes["input"], slopes["bias"] = vectors.T @ d_kinds, d_kinds.sum(axis=0)
        d_vectors = (d_kinds @ w["input"].T)[real]
        slopes["word"], slopes["group"] = np.zeros_like(w["word"]), np.zeros_like(w["group"])
        np.add.at(slopes["word"], rows[picked], d_vectors)
        slopes["word"][-1] = 0
        np.add.at(slopes["group"], groups, np.repeat(d_vectors / lengths[:, None], lengths, axis=0))
        return slopes

    def train(self, words: Words, windows: np.ndarray, marks: np.ndarray, chosen: np.ndarray,
              rng: np.random.Generator, rate: float = 0.01) -> None:
        """Fit the windows ``chosen`` by adaptive gradient steps."""
        rows = self._known(words)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step = 0
        batches = -(-len(chosen) // TRAIN_BATCH)
        for _ in range(max(1, LEAST_STEPS // batches)):
            order = rng.permutation(chosen)
            for at in range(0, len(order), TRAIN_BATCH):
                part = order[at:at + TRAIN_BATCH]
                step += 1
                for name, slope in self._slopes(words, rows, windows[part], marks[part]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope * slope - square[name])
                    self.weights[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7)
