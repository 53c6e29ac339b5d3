"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
#: 0 pads a window; characters beyond ASCII share one number.
SYMBOLS, PAD, OTHER = 129, 0, 128


def symbols(text: str) -> np.ndarray:
    """The number of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes > 0) & (codes < 128), codes, OTHER).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags each character of equally long windows with one of ``tags`` numbers; 0 is outside."""

    def __init__(self, tags: int, seed: int = 3):
        random = np.random.default_rng(seed)
        self.tags = tags
        self.weights = {"emit": random.normal(0, 0.2, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = random.normal(0, 0.2, (SYMBOLS, 4 * HIDDEN))
            self.weights[f"{way}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first
            self.weights[f"{way}_state"] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def _run(self, way: str, columns: np.ndarray) -> tuple[np.ndarray, list]:
        """States for each position (position, window, unit), and what the gradient needs."""
        enter, carry = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        state = memory = np.zeros((columns.shape[1], HIDDEN))
        states, kept = [], []
        for column in columns:
            z = enter[column] + state @ carry
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            take, keep, show = np.split(gates, 3, axis=1)
            new = np.tanh(z[:, 3 * HIDDEN :])
            before = state, memory
            memory = keep * memory + take * new
            shown = np.tanh(memory)
            state = show * shown
            states.append(state)
            kept.append((*before, take, keep, show, new, shown))
        return np.stack(states), kept

    def _unroll(self, way: str, columns: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction from the slope of its states."""
        carry = self.weights[f"{way}_state"]
        to_state = to_memory = np.zeros((columns.shape[1], HIDDEN))
        pulls = np.empty((*columns.shape, 4 * HIDDEN))
        state_slope = np.zeros_like(carry)
        for at in reversed(range(len(columns))):
            state, memory, take, keep, show, new, shown = kept[at]
            to_state = to_state + slope[at]
            to_memory = to_memory + to_state * show * (1 - shown**2)
            pulls[at] = np.concatenate(
                [
                    to_memory * new * take * (1 - take),
                    to_memory * memory * keep * (1 - keep),
                    to_state * shown * show * (1 - show),
                    to_memory * take * (1 - new**2),
                ],
                axis=1,
            )
            state_slope += state.T @ pulls[at]
            to_state, to_memory = pulls[at] @ carry.T, to_memory * keep
        enter_slope = np.zeros_like(self.weights[f"{way}_in"])
        np.add.at(enter_slope, columns.ravel(), pulls.reshape(-1, 4 * HIDDEN))
        return {f"{way}_in": enter_slope, f"{way}_state": state_slope}

    def _emissions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        columns = windows.T
        ahead, kept_ahead = self._run("ahead", columns)
        back, kept_back = self._run("back", columns[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.weights["emit"] + self.weights["bias"], states, [kept_ahead, kept_back]

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood of the true tag sequences."""
        emit, states, kept = self._emissions(windows)
        move, count = self.weights["move"], len(windows)
        before, after = [emit[0]], [np.zeros_like(emit[0])]
        for at in range(1, len(emit)):
            before.append(_log_sum(before[-1][:, :, None] + move, 1) + emit[at])
            after.append(_log_sum(move + (emit[-at] + after[-1])[:, None, :], 2))
        after = after[::-1]
        whole = _log_sum(before[-1], 1)
        slope = np.exp(np.stack(before) + np.stack(after) - whole[:, None])
        move_slope = np.zeros_like(move)
        for at in range(1, len(emit)):
            pair = before[at - 1][:, :, None] + move + (emit[at] + after[at])[:, None, :] - whole[:, None, None]
            move_slope += np.exp(pair).sum(axis=0)
        tags = truth.T
        np.add.at(move_slope, (tags[:-1].ravel(), tags[1:].ravel()), -1)
        slope -= np.eye(self.tags)[tags]
        slope /= count
        out = {
            "emit": np.einsum("abh,abk->hk", states, slope),
            "bias": slope.sum(axis=(0, 1)),
            "move": move_slope / count,
        }
        to_states = slope @ self.weights["emit"].T
        columns = windows.T
        out |= self._unroll("ahead", columns, kept[0], to_states[:, :, :HIDDEN])
        return out | self._unroll("back", columns[::-1], kept[1], to_states[::-1, :, HIDDEN:])

    def fit(self, windows: np.ndarray, truth: np.ndarray, steps: int = 250, batch: int = 48, rate: float = 0.02) -> None:
        """Train on labelled windows with Adam."""
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1 if len(windows) else 1):
            rows = random.integers(0, len(windows), batch)
            for name, slope in self.gradients(windows[rows], truth[rows]).items():
                slope = np.clip(slope, -1, 1)
                mean[name] += 0.1 * (slope - mean[name])
                spread[name] += 0.01 * (slope**2 - spread[name])
                scale = np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= rate * min(1, 3 * (1 - step / (steps + 1))) * mean[name] / (1 - 0.9**step) / scale

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        emit, _, _ = self._emissions(windows)
        best, came = emit[0], []
        for at in range(1, len(emit)):
            ways = best[:, :, None] + self.weights["move"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + emit[at]
        tags = [best.argmax(axis=1)]
        for source in reversed(came):
            tags.append(source[np.arange(len(windows)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
