"""A gated recurrent language model in numpy.

Words are numbered by frequency and fall into classes of equal size. The
output is the probability of the next word's class times that of the word in
its class. Training cuts texts into windows and stops gradients there, while
the state runs on from window to window.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 32
CLASSES = 32
CLASS_SIZE = 64
#: Word numbers the model knows; 0 stands for all other words, 1 ends a text.
VOCABULARY = CLASSES * CLASS_SIZE
OTHER, END = 0, 1
#: Steps between two cuts of the gradient, and lanes that run side by side.
STEPS = 32
TRAIN_LANES = 64
LANE_WORDS = 1024
#: Weights that are updated at once, so that they stay in the processor's cache.
CACHED = 16_384


def _sigmoid(x: np.ndarray) -> None:
    """Replace each value by its logistic function."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


def lanes(texts: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put the texts one behind the other into ``n`` lanes, the longest first.

    Returns arrays of steps by lanes: the word read, the word to predict, and
    the text's number, or -1 behind a lane's last text. Lanes get shorter from
    left to right.
    """
    loads = [(0, lane) for lane in range(n)]
    content: list[list[int]] = [[] for _ in range(n)]
    for text in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        load, lane = loads[0]
        content[lane].append(text)
        heapq.heapreplace(loads, (load + len(texts[text]) + 1, lane))
    lengths = dict((lane, load) for load, lane in loads)
    order = sorted(range(n), key=lambda lane: -lengths[lane])
    shape = (lengths[order[0]], n)
    read, target, owner = np.full(shape, END, np.int32), np.full(shape, END, np.int32), np.full(shape, -1, np.int32)
    for column, lane in enumerate(order):
        at = 0
        for text in content[lane]:
            end = at + len(texts[text])
            target[at:end, column] = read[at + 1 : end + 1, column] = texts[text]
            owner[at : end + 1, column] = text
            at = end + 1
    return read, target, owner


class RecurrentModel:
    """Weights of the network; every text starts from an empty state after an end."""

    def __init__(self) -> None:
        random = np.random.default_rng(11)
        scaled = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        self.inputs = scaled(VOCABULARY, 3 * HIDDEN)
        self.gates = scaled(HIDDEN, 2 * HIDDEN)
        self.candidate = scaled(HIDDEN, HIDDEN)
        self.classes = scaled(HIDDEN + 1, CLASSES)
        self.words = scaled(CLASSES, HIDDEN + 1, CLASS_SIZE)

    def run(self, read: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step, from the words read; a column of ones is appended for the output's bias.

        ``trace`` gets what the way back needs of all steps: the states before, both gates and the new states.
        """
        out = np.ones((*read.shape, HIDDEN + 1), np.float32)
        keeps, resets, news = (self.inputs[:, i * HIDDEN : (i + 1) * HIDDEN][read] for i in range(3))
        to_keep, to_reset = (np.ascontiguousarray(w) for w in (self.gates[:, :HIDDEN], self.gates[:, HIDDEN:]))
        befores, going = np.empty_like(news), (read != END)[:, :, None]
        for t, (before, keep, reset, new) in enumerate(zip(befores, keeps, resets, news, strict=True)):
            np.multiply(state, going[t], out=before)
            keep += before @ to_keep
            reset += before @ to_reset
            _sigmoid(keep)
            _sigmoid(reset)
            new += (reset * before) @ self.candidate
            np.tanh(new, out=new)
            state = before - new
            state *= keep
            state += new
            out[t, :, :HIDDEN] = state
        if trace is not None:
            trace += [befores, keeps, resets, news]
        return out

    def log_probabilities(self, states: np.ndarray, target: np.ndarray, gradients: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each target; with ``gradients``, also the loss's slope in the states."""
        kind, place = np.divmod(target, CLASS_SIZE)
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        # Sorted by class, the rows of each class are one slice.
        given, kind, place, rows = states[order], kind[order], place[order], np.arange(len(target))
        cuts = np.searchsorted(kind, np.arange(CLASSES + 1))
        own = [(c, slice(cuts[c], cuts[c + 1])) for c in range(CLASSES) if cuts[c] < cuts[c + 1]]
        shares, inner = given @ self.classes, np.empty((len(given), CLASS_SIZE), np.result_type(given, self.words))
        for c, at in own:
            np.matmul(given[at], self.words[c], out=inner[at])
        found = shares[rows, kind] + inner[rows, place]
        totals = []
        for x in (shares, inner):
            np.exp(x, out=x)
            totals.append(x @ np.ones(x.shape[1], x.dtype))
        found -= np.log(totals[0])
        found -= np.log(totals[1])
        result = np.empty_like(found)
        result[order] = found
        if gradients is None:
            return result, states
        for x, total, right in zip((shares, inner), totals, (kind, place), strict=True):
            x *= (1 / total)[:, None]
            x[rows, right] -= 1
        gradients[3] += given.T @ shares
        slope = shares @ self.classes.T
        for c, at in own:
            gradients[4][c] += given[at].T @ inner[at]
            slope[at] += inner[at] @ self.words[c].T
        slopes = np.empty_like(slope)
        slopes[order] = slope
        return result, slopes

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability (base 10) of each whole text, with its end."""
        scores = np.zeros(len(texts))
        if not texts:
            return scores
        read, target, owner = lanes(texts, max(1, min(len(texts), sum(map(len, texts)) // LANE_WORDS)))
        state = np.zeros((read.shape[1], HIDDEN), np.float32)
        for t in range(0, len(read), STEPS):
            active = int(np.count_nonzero(owner[t] >= 0))
            window = np.s_[t : t + STEPS, :active]
            states = self.run(read[window], state[:active])
            state = states[-1, :, :HIDDEN]
            used = owner[window] >= 0
            found, _ = self.log_probabilities(states[used], target[window][used])
            scores += np.bincount(owner[window][used], found, len(texts))
        return scores / np.log(10)

    def _back(self, read: np.ndarray, trace: list, slopes: np.ndarray, gradients: list[np.ndarray]) -> None:
        before, keep, reset, new = trace
        # All that doesn't depend on later steps is worked out for the whole window at once.
        by_new = (1 - keep) * (1 - new * new)
        by_keep = (before - new) * keep * (1 - keep)
        by_reset = before * reset * (1 - reset)
        going = (read != END)[:, :, None]
        from_keep, from_reset, from_new = (np.ascontiguousarray(w.T) for w in (self.gates[:, :HIDDEN], self.gates[:, HIDDEN:], self.candidate))
        flow = np.zeros_like(slopes[0])
        for t in reversed(range(len(read))):
            flow += slopes[t]
            # The factors are replaced by the slopes in what the gates and the new state were made from.
            by_new[t] *= flow
            by_keep[t] *= flow
            through = by_new[t] @ from_new
            by_reset[t] *= through
            flow *= keep[t]
            through *= reset[t]
            flow += through
            flow += by_keep[t] @ from_keep
            flow += by_reset[t] @ from_reset
            flow *= going[t]
        flat = lambda x: x.reshape(-1, HIDDEN)
        gradients[1] += flat(before).T @ (gates := np.concatenate([flat(by_keep), flat(by_reset)], 1))
        gradients[2] += flat(reset * before).T @ flat(by_new)
        inputs = np.concatenate([gates, flat(by_new)], 1)
        order = np.argsort(read.ravel(), kind="stable")
        words = read.ravel()[order]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        gradients[0][words[first]] += np.add.reduceat(inputs[order], first)


class Trainer:
    """Truncated backpropagation through time with Adam; its whole state is one array, which can be averaged with others."""

    def __init__(self, model: RecurrentModel):
        self.model = model
        names = ("inputs", "gates", "candidate", "classes", "words")
        self.weights = np.concatenate([getattr(model, x).ravel() for x in names])
        self.slopes, self.first, self.second = (np.zeros_like(self.weights) for _ in range(3))
        self.updates = np.zeros(1, np.float32)
        # The model's arrays and their gradients are parts of one long array each.
        self.gradients, at = [], 0
        for name in names:
            old = getattr(model, name)
            setattr(model, name, self.weights[at : at + old.size].reshape(old.shape))
            self.gradients.append(self.slopes[at : at + old.size].reshape(old.shape))
            at += old.size

    def state(self) -> np.ndarray:
        return np.concatenate([self.weights, self.first, self.second, self.updates])

    def restore(self, state: np.ndarray) -> None:
        for x in (self.weights, self.first, self.second, self.updates):
            x[...] = state[: x.size]
            state = state[x.size :]

    def _update(self, words: int) -> None:
        """Change the weights by the gradients of so many words, and clear these."""
        self.updates += 1
        past = float(self.updates[0])
        scale, step = 1 / (1 - 0.99**past), 0.01 / (1 - 0.9**past)
        for at in range(0, len(self.weights), CACHED):
            w, g, m, v = (x[at : at + CACHED] for x in (self.weights, self.slopes, self.first, self.second))
            g /= words
            m *= 0.9
            m += 0.1 * g
            g *= g
            g *= 0.01
            v *= 0.99
            v += g
            np.multiply(v, scale, out=g)
            np.sqrt(g, out=g)
            g += 1e-6
            np.divide(m, g, out=g)
            g *= step
            w -= g
            g[:] = 0

    def learn(self, texts: list[np.ndarray]) -> int:
        """Train once on every word of the texts and their ends; returns how many these are.

        The texts follow one another and are cut into lanes of equal length, so that a long text fills several.
        """
        model = self.model
        words = np.concatenate([x for text in texts for x in (text, [END])]).astype(np.int32) if texts else np.empty(0, np.int32)
        length = max(STEPS, -(-len(words) // TRAIN_LANES))
        n = -(-len(words) // length)
        target, known = np.full(n * length, END, np.int32), np.arange(n * length) < len(words)
        target[: len(words)] = words
        read = np.append(np.int32(END), target)[:-1]
        read, target, known = (x.reshape(n, length).T for x in (read, target, known))
        state = np.zeros((n, HIDDEN), np.float32)
        for t in range(0, length if n else 0, STEPS):
            x, used = read[t : t + STEPS], known[t : t + STEPS]
            trace: list = []
            states = model.run(x, state, trace)
            state = states[-1, :, :HIDDEN]
            slopes = np.zeros_like(states)
            slopes[used] = model.log_probabilities(states[used], target[t : t + STEPS][used], self.gradients)[1]
            model._back(x, trace, slopes[:, :, :HIDDEN], self.gradients)
            self._update(int(used.sum()))
        return len(words)
