"""A small causal self-attention model of token sequences, trained and applied with NumPy.

Sequences are read in windows.  A window holds ``STRIDE`` tokens, each of which predicts the
next, and the ``CONTEXT`` tokens before them, which are only looked back at; so windows overlap and
each token is predicted once.  The next token is predicted in two steps, its class and the
token within its class.
"""

from __future__ import annotations

import numpy as np

WIDTH = 16
HIDDEN = 32
STRIDE = 32
CONTEXT = 16
#: Windows that are looked at together, few enough for a processor's cache, and tokens that are then predicted together.
TOGETHER = 64
PREDICTED = 1 << 15
#: Training: windows in a step, steps, and how far a step goes at first.
BATCH = 256
STEPS = 400
RATE = 0.01


def exp(x: np.ndarray) -> np.ndarray:
    """e to the power of ``x``, in place.  The bounds, which keep sums in range, lie beyond what fitted weights give."""
    return np.exp(np.clip(x, -60, 60, out=x), out=x)


def windows(tokens: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sequences that begin at ``begin`` in ``tokens``: the place of each window's first own token,
    and the end of its sequence."""
    ends = np.append(begin[1:], len(tokens))
    count = -(-(ends - begin) // STRIDE)
    of = np.repeat(np.arange(len(begin)), count)
    return begin[of] + STRIDE * (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)), ends[of]


class Attention:
    """``classes``: the class of each token id, in ascending order, so that the ids of a class follow each other."""

    def __init__(self, classes: np.ndarray, seed: int = 7):
        random, ids, kinds = np.random.default_rng(seed), len(classes), int(classes[-1]) + 1
        draw = lambda *shape: (random.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        self.edges = np.searchsorted(classes, np.arange(kinds + 1))
        self.classes = classes.astype(np.int16)
        self.weights = {
            "token": draw(ids, WIDTH) * np.float32(np.sqrt(ids) * 0.3), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
            "value": draw(WIDTH, WIDTH), "out": draw(WIDTH, WIDTH), "distance": np.zeros(STRIDE + CONTEXT, np.float32),
            "up": draw(WIDTH, HIDDEN), "up_bias": np.zeros(HIDDEN, np.float32), "down": draw(HIDDEN, WIDTH),
            "class": draw(WIDTH, kinds) * np.float32(0.3), "class_bias": np.zeros(kinds, np.float32),
            "member": draw(ids, WIDTH) * np.float32(np.sqrt(ids) * 0.1), "member_bias": np.zeros(ids, np.float32)}
        # How far back a key lies; a token sees itself and what is before it.
        self.back = np.arange(CONTEXT, CONTEXT + STRIDE)[:, None] - np.arange(CONTEXT + STRIDE)
        self.seen = (self.back >= 0).astype(np.float32)

    def _states(self, tokens: np.ndarray, empty: np.ndarray):
        """What the model knows at each own token of windows (rows of CONTEXT + STRIDE ids); ``empty`` marks
        the windows without context."""
        w = self.weights
        seen = w["token"].take(tokens, axis=0)
        own = seen[:, CONTEXT:]
        query, key, value = own @ (w["query"] / np.float32(np.sqrt(WIDTH))), seen @ w["key"], seen @ w["value"]
        share = query @ key.transpose(0, 2, 1)
        share += w["distance"][np.maximum(self.back, 0)]
        exp(share)
        share *= self.seen
        share[empty, :, :CONTEXT] = 0
        share *= 1 / (share @ np.ones((CONTEXT + STRIDE, 1), np.float32))
        heard = share @ value
        middle = own + heard @ w["out"]
        hidden = np.maximum(middle @ w["up"] + w["up_bias"], 0)
        return middle + hidden @ w["down"], (seen, query, key, value, share, heard, middle, hidden)

    def _members(self, state: np.ndarray, target: np.ndarray):
        """For each class with more than one id that ``target`` holds: its ids (from, to), where it stands, the score of
        each target, and e to the power of the scores of all ids of the class."""
        w, kind = self.weights, self.classes[target]
        order = np.argsort(kind, kind="stable")
        edges = np.searchsorted(kind[order], np.arange(len(self.edges)))
        for k in np.flatnonzero(np.diff(edges)):
            a, b = self.edges[k:k + 2]
            if b - a > 1:
                at = order[edges[k]:edges[k + 1]]
                scores = state.take(at, axis=0) @ w["member"][a:b].T
                scores += w["member_bias"][a:b]
                yield a, b, at, scores[np.arange(len(at)), target[at] - a], exp(scores)

    def score(self, tokens: np.ndarray, begin: np.ndarray, last: int, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``tokens``, sequences that begin at ``begin``: the natural logarithm of the probability of the one
        that follows it (``last`` at the end of a sequence), and that of its being of a class marked in ``groups``."""
        follows = np.append(tokens[1:], last)
        follows[begin[1:] - 1] = last
        place, ends = windows(tokens, begin)
        states = np.empty((len(tokens), WIDTH), np.float32)
        at = np.arange(-CONTEXT, STRIDE)
        first = np.isin(place, begin)
        for k in range(0, len(place), TOGETHER):
            here = place[k:k + TOGETHER, None] + at
            state, _ = self._states(tokens.take(here, mode="clip"), first[k:k + TOGETHER])
            own = here[:, CONTEXT:]
            valid = own < ends[k:k + TOGETHER, None]
            states[own[valid]] = state[valid]
        found, marked = np.empty(len(tokens), np.float32), np.empty(len(tokens), np.float32)
        sums = np.stack([np.ones(len(groups)), groups], 1).astype(np.float32)
        for k in range(0, len(tokens), PREDICTED):
            state, target = states[k:k + PREDICTED], follows[k:k + PREDICTED]
            scores = state @ self.weights["class"]
            scores += self.weights["class_bias"]
            chance = scores[np.arange(len(target)), self.classes[target]]
            all_, of_groups = np.log(exp(scores) @ sums).T
            chance -= all_
            for _, _, rows, member, members in self._members(state, target):
                chance[rows] += member - np.log(members @ np.ones(members.shape[1], np.float32))
            found[k:k + PREDICTED], marked[k:k + PREDICTED] = chance, of_groups - all_
        return found, marked

    def loss(self, tokens: np.ndarray, empty: np.ndarray, target: np.ndarray, valid: np.ndarray) -> tuple[float, dict]:
        """The mean negative log-probability of ``target`` where ``valid``, and its gradient by weight."""
        w, slope = self.weights, {}
        state, (seen, query, key, value, share, heard, middle, hidden) = self._states(tokens, empty)
        flat, goal, n = state[valid], target[valid], int(valid.sum())
        scores = flat @ w["class"] + w["class_bias"]
        rows = np.arange(n)
        total = -scores[rows, self.classes[goal]].sum(dtype=float)
        error = exp(scores)
        all_ = error.sum(1, keepdims=True)
        total += np.log(all_).sum(dtype=float)
        error /= all_
        error[rows, self.classes[goal]] -= 1
        slope["class"], slope["class_bias"] = flat.T @ error / n, error.sum(0) / n
        back = error @ w["class"].T
        slope["member"], slope["member_bias"] = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
        for a, b, at, member, error in self._members(flat, goal):
            all_ = error.sum(1, keepdims=True)
            total += np.log(all_).sum(dtype=float) - member.sum(dtype=float)
            error /= all_
            error[np.arange(len(at)), goal[at] - a] -= 1
            slope["member"][a:b], slope["member_bias"][a:b] = error.T @ flat[at] / n, error.sum(0) / n
            back[at] += error @ w["member"][a:b]
        d_state = np.zeros_like(state)
        d_state[valid] = back / n
        joined = lambda x: x.reshape(-1, x.shape[-1])
        d_hidden = (d_state @ w["down"].T) * (hidden > 0)
        slope["down"], slope["up"] = joined(hidden).T @ joined(d_state), joined(middle).T @ joined(d_hidden)
        slope["up_bias"] = joined(d_hidden).sum(0)
        d_middle = d_state + d_hidden @ w["up"].T
        slope["out"] = joined(heard).T @ joined(d_middle)
        d_heard = d_middle @ w["out"].T
        d_share = d_heard @ value.transpose(0, 2, 1)
        d_share = share * (d_share - (d_share * share).sum(-1, keepdims=True))
        slope["distance"] = np.bincount(np.maximum(self.back, 0).ravel(), d_share.sum(0).ravel(), STRIDE + CONTEXT)
        d_query, d_key = d_share @ key / np.float32(np.sqrt(WIDTH)), d_share.transpose(0, 2, 1) @ query
        d_value = share.transpose(0, 2, 1) @ d_heard
        slope["query"] = joined(seen[:, CONTEXT:]).T @ joined(d_query)
        slope["key"], slope["value"] = joined(seen).T @ joined(d_key), joined(seen).T @ joined(d_value)
        d_seen = d_key @ w["key"].T + d_value @ w["value"].T
        d_seen[:, CONTEXT:] += d_middle + d_query @ w["query"].T
        ids = tokens.ravel()
        slope["token"] = np.stack([np.bincount(ids, c, len(w["token"])) for c in joined(d_seen).T], 1)
        return total / n, slope

    def train(self, tokens: np.ndarray, begin: np.ndarray, last: int, steps: int = STEPS, seed: int = 7) -> None:
        """Fit the weights to sequences that begin at ``begin`` in ``tokens`` and end with ``last``."""
        if not len(tokens):
            return
        random = np.random.default_rng(seed)
        follows = np.append(tokens[1:], last)
        follows[begin[1:] - 1] = last
        place, ends = windows(tokens, begin)
        first = np.isin(place, begin)
        mean = {name: np.zeros_like(x) for name, x in self.weights.items()}
        square = {name: np.zeros_like(x) for name, x in self.weights.items()}
        for step in range(1, steps + 1):
            drawn = random.integers(0, len(place), BATCH)
            here = np.clip(place[drawn, None] + np.arange(-CONTEXT, STRIDE), 0, len(tokens) - 1)
            own = place[drawn, None] + np.arange(STRIDE)
            _, slope = self.loss(tokens[here], first[drawn], follows[here[:, CONTEXT:]], own < ends[drawn, None])
            rate = RATE * min(1, step / 20) * (1 - 0.95 * step / steps)
            for name, x in self.weights.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope[name]
                square[name] = 0.99 * square[name] + 0.01 * np.square(slope[name])
                x -= (rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
