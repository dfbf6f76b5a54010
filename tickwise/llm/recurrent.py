"""A small gated recurrent language model in numpy.

Words are numbered by falling frequency and cut into classes of ``MEMBERS``. The chance of a word is that of
its class times that of the word within it, both softmaxes over the hidden state. The rarest words share
tail classes, within which the model doesn't tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN, MEMBERS = 16, 32
HEAD_CLASSES, TAIL_CLASSES = 32, 64
HEAD = HEAD_CLASSES * MEMBERS  # words with a weight vector of their own; the tail's ids follow
STEPS = 16  # words that gradients flow back over
LANES = 512
RATE = 0.004

SHAPES = {"embed": (HEAD + TAIL_CLASSES + 1, HIDDEN), "gates": (HIDDEN, 3 * HIDDEN), "offset": (3 * HIDDEN,),
          "again": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN, HEAD_CLASSES + TAIL_CLASSES),
          "class_offset": (HEAD_CLASSES + TAIL_CLASSES,), "words": (HEAD_CLASSES, HIDDEN, MEMBERS),
          "word_offset": (HEAD_CLASSES, MEMBERS)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


class RecurrentModel:
    def __init__(self, counts: np.ndarray | None = None, seed: int = 0):
        """``counts``: how often each id occurs, from which the model starts."""
        draw = np.random.default_rng(seed)
        self.weights = {k: (draw.normal(size=s) / np.sqrt(HIDDEN)).astype(np.float32) for k, s in SHAPES.items()}
        for name in ("offset", "class_offset", "word_offset"):
            self.weights[name][:] = 0
        self.weights["classes"] *= 0.1
        self.weights["words"] *= 0.1
        if counts is not None:
            head = counts[:HEAD].reshape(HEAD_CLASSES, MEMBERS) + 0.5
            self.weights["word_offset"][:] = np.log(head)
            total = np.append(head.sum(1), counts[HEAD:HEAD + TAIL_CLASSES] + 0.5)
            self.weights["class_offset"][:] = np.log(total / total.sum())

    def _table(self) -> np.ndarray:
        """What each word adds to the gates."""
        return self.weights["embed"] @ self.weights["gates"] + self.weights["offset"]

    def _step(self, state: np.ndarray, add: np.ndarray) -> tuple[np.ndarray, ...]:
        past = state @ self.weights["again"]
        open_ = _sigmoid(add[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
        reset, update = open_[:, :HIDDEN], open_[:, HIDDEN:]
        new = np.tanh(add[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
        return state + update * (new - state), reset, update, new, past[:, 2 * HIDDEN:]

    def _outputs(self, states: np.ndarray, ids: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The log chance of each word after each state; with ``slopes`` also how the loss changes with the state."""
        w = self.weights
        group = np.where(ids < HEAD, ids // MEMBERS, ids - HEAD + HEAD_CLASSES)
        every = np.arange(len(ids))
        logs = _log_softmax(states @ w["classes"] + w["class_offset"])
        out, back = logs[every, group], None
        if slopes is not None:
            miss = np.exp(logs)
            miss[every, group] -= 1
            slopes["classes"] += states.T @ miss
            slopes["class_offset"] += miss.sum(0)
            back = miss @ w["classes"].T
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(HEAD_CLASSES + 1))
        for c in range(HEAD_CLASSES):
            at = order[edges[c]:edges[c + 1]]
            if len(at):
                own, member, row = states[at], ids[at] % MEMBERS, np.arange(len(at))
                logs = _log_softmax(own @ w["words"][c] + w["word_offset"][c])
                out[at] += logs[row, member]
                if slopes is not None:
                    miss = np.exp(logs)
                    miss[row, member] -= 1
                    slopes["words"][c] += own.T @ miss
                    slopes["word_offset"][c] += miss.sum(0)
                    back[at] += miss @ w["words"][c].T
        return out, back

    def slopes(self, state: np.ndarray, before: np.ndarray, ids: np.ndarray, fresh: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Loss over a window of (step, lane), its slopes and the last state. ``fresh`` marks first words of texts."""
        w, table, kept, states = self.weights, self._table(), [], []
        for add, new_text in zip(table[before], fresh):
            state = np.where(new_text[:, None], 0, state).astype(np.float32)
            after, *parts = self._step(state, add)
            kept.append((state, *parts))
            state = after
            states.append(state)
        slopes = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
        logs, back = self._outputs(np.concatenate(states), ids.ravel(), slopes)
        back = back.reshape(len(ids), -1, HIDDEN)
        later, adds = np.zeros_like(state), np.empty((*ids.shape, 3 * HIDDEN), np.float32)
        for i in range(len(ids) - 1, -1, -1):
            past, reset, update, new, pull = kept[i]
            change = back[i] + later
            inner = change * update * (1 - new * new)
            adds[i, :, :HIDDEN] = inner * pull * reset * (1 - reset)
            adds[i, :, HIDDEN:2 * HIDDEN] = change * (new - past) * update * (1 - update)
            adds[i, :, 2 * HIDDEN:] = inner * reset
            slopes["again"] += past.T @ adds[i]
            later = change * (1 - update) + adds[i] @ w["again"].T
            later[fresh[i]] = 0
            adds[i, :, 2 * HIDDEN:] = inner
        adds, before = adds.reshape(-1, 3 * HIDDEN), before.ravel()
        slopes["offset"] += adds.sum(0)
        slopes["gates"] += w["embed"][before].T @ adds
        through = adds @ w["gates"].T
        for column in range(HIDDEN):
            slopes["embed"][:, column] = np.bincount(before, through[:, column], SHAPES["embed"][0])
        return float(-logs.sum()), slopes, state

    def train(self, texts: Iterator[np.ndarray], rate: float = RATE) -> int:
        """One pass over batches of texts by truncated backpropagation and Adam; returns the words seen.

        A batch is (ids, first): the texts' ids in a row and where each text begins. The row is cut into
        lanes that are read side by side.
        """
        first, second = ({k: np.zeros(s, np.float32) for k, s in SHAPES.items()} for _ in range(2))
        turn = seen = 0
        for ids, begins in texts:
            fresh = np.zeros(len(ids), bool)
            fresh[begins] = True
            before = np.where(fresh, SHAPES["embed"][0] - 1, np.roll(ids, 1))
            lanes = max(1, min(LANES, len(ids) // STEPS))
            long = len(ids) // lanes
            rows = [x[:lanes * long].reshape(lanes, long).T for x in (before, ids, fresh)]
            if len(ids) > lanes * long:  # what doesn't fill the lanes goes along as a short lane of its own
                rest = [x[lanes * long:][:, None] for x in (before, ids, fresh)]
            else:
                rest = None
            for part in (rows, rest) if rest else (rows,):
                state = np.zeros((part[0].shape[1], HIDDEN), np.float32)
                for a in range(0, len(part[0]), STEPS):
                    window = [x[a:a + STEPS] for x in part]
                    _, slopes, state = self.slopes(state, *window)
                    turn, n = turn + 1, window[1].size
                    seen += n
                    scale = rate * np.sqrt(1 - 0.99 ** turn) / (1 - 0.9 ** turn) * min(1, n / (4 * STEPS))
                    for name, weight in self.weights.items():
                        slope = slopes[name] / n
                        first[name] += 0.1 * (slope - first[name])
                        second[name] += 0.01 * (slope * slope - second[name])
                        weight -= scale * first[name] / (np.sqrt(second[name]) + 1e-6)
        return seen

    def score(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The log chance of each whole text; its state is carried from window to window."""
        table, size = self._table(), np.diff(np.append(begins, len(ids)))
        order = np.argsort(-size, kind="stable")
        begin, size = begins[order], size[order]
        state, total = np.zeros((len(begin), HIDDEN), np.float32), np.zeros(len(begin))
        before = np.append(SHAPES["embed"][0] - 1, ids[:-1])
        before[begins] = SHAPES["embed"][0] - 1
        for a in range(0, size.max(initial=0), STEPS):
            states, at, text = [], [], []
            for i in range(a, min(a + STEPS, size[0])):
                n = int(np.searchsorted(-size, -i))  # texts that are longer than i words
                word = begin[:n] + i
                state = self._step(state[:n], table[before[word]])[0]
                states.append(state)
                at.append(word)
                text.append(np.arange(n))
            logs, _ = self._outputs(np.concatenate(states), ids[np.concatenate(at)])
            total[:len(text[0])] += np.bincount(np.concatenate(text), logs, len(text[0]))
        out = np.zeros(len(begin))
        out[order] = total
        return out
