"""A character tagger in numpy: a bidirectional LSTM under a linear-chain CRF.

Arrays are laid out as (time, batch, feature). All windows of a batch have the
same length; short ones are padded with code 0, which is tagged 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

MARKS = " \n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Codes: 0 padding, 1 digit, 2 lower case, 3 upper case, 4 other; then one for each mark.
N_CODES = 5 + len(MARKS)


def _code_table() -> np.ndarray:
    table = np.full(129, 4, np.int8)
    for code in range(128):
        char = chr(code)
        table[code] = 1 if char.isdigit() else 2 if char.islower() else 3 if char.isupper() else 4
    for place, mark in enumerate(MARKS):
        table[ord(mark)] = 5 + place
    return table


CODE_TABLE = _code_table()


def encode(text: str) -> np.ndarray:
    """One code for each character; all beyond ASCII share one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CODE_TABLE[np.minimum(points, 128)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def lstm(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden states, gates and cells for codes (time, batch), from the first step on."""
    size = len(recurrent)
    hidden = np.zeros((codes.shape[1], size), inputs.dtype)
    cell = np.zeros_like(hidden)
    hiddens, gates, cells = [], [], []
    for now in inputs[codes]:
        z = now + hidden @ recurrent
        gate = np.concatenate([sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])], axis=1)
        cell = gate[:, size : 2 * size] * cell + gate[:, :size] * gate[:, 3 * size :]
        hidden = gate[:, 2 * size : 3 * size] * np.tanh(cell)
        hiddens.append(hidden)
        gates.append(gate)
        cells.append(cell)
    return np.stack(hiddens), np.stack(gates), np.stack(cells)


def lstm_gradient(
    codes: np.ndarray, recurrent: np.ndarray, states: tuple[np.ndarray, ...], above: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights, given that of the hidden states."""
    hiddens, gates, cells = states
    size = len(recurrent)
    inputs, weights = np.zeros((N_CODES, 4 * size), recurrent.dtype), np.zeros_like(recurrent)
    to_hidden = np.zeros_like(hiddens[0])
    to_cell = np.zeros_like(to_hidden)
    for t in range(len(codes) - 1, -1, -1):
        enter, keep, out, new = np.split(gates[t], 4, axis=1)
        squashed = np.tanh(cells[t])
        to_hidden = to_hidden + above[t]
        to_cell = to_cell + to_hidden * out * (1 - squashed**2)
        before = cells[t - 1] if t else np.zeros_like(to_cell)
        slope = np.concatenate(
            [
                to_cell * new * enter * (1 - enter),
                to_cell * before * keep * (1 - keep),
                to_hidden * squashed * out * (1 - out),
                to_cell * enter * (1 - new**2),
            ],
            axis=1,
        )
        np.add.at(inputs, codes[t], slope)
        if t:
            weights += hiddens[t - 1].T @ slope
        to_hidden, to_cell = slope @ recurrent.T, to_cell * keep
    return inputs, weights


@dataclass
class Tagger:
    """Parameters by name; ``forward_*`` and ``backward_*`` belong to the two directions."""

    n_tags: int
    size: int = 12
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            random = np.random.default_rng(self.seed)
            shapes = {
                "forward_in": (N_CODES, 4 * self.size), "forward": (self.size, 4 * self.size),
                "backward_in": (N_CODES, 4 * self.size), "backward": (self.size, 4 * self.size),
                "out": (2 * self.size, self.n_tags), "bias": (1, self.n_tags), "moves": (self.n_tags, self.n_tags),
            }
            self.weights = {name: random.normal(0, 0.3, shape) for name, shape in shapes.items()}

    def states(self, codes: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        w = self.weights
        return lstm(codes, w["forward_in"], w["forward"]), lstm(codes[::-1], w["backward_in"], w["backward"])

    def emissions(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        return np.concatenate([ahead, back[::-1]], axis=2) @ self.weights["out"] + self.weights["bias"]

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags for each window, and its gradients."""
        w, (n_steps, n_batch) = self.weights, codes.shape
        ahead, back = self.states(codes)
        scores = self.emissions(ahead[0], back[0])
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, n_steps):
            alpha[t] = scores[t] + log_sum(alpha[t - 1][:, :, None] + w["moves"], 1)
        for t in range(n_steps - 2, -1, -1):
            beta[t] = log_sum(w["moves"] + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = log_sum(alpha[-1], 1)
        one_hot = np.eye(self.n_tags)[tags]
        to_scores = (np.exp(alpha + beta - total[None, :, None]) - one_hot) / n_batch
        pairs = alpha[:-1, :, :, None] + w["moves"] + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]
        gold = np.einsum("tbi,tbj->ij", one_hot[:-1], one_hot[1:])
        likely = (scores * one_hot).sum() + (w["moves"] * gold).sum()
        to_both = to_scores @ w["out"].T
        gradients = {
            "out": np.einsum("tbh,tbk->hk", np.concatenate([ahead[0], back[0][::-1]], axis=2), to_scores),
            "bias": to_scores.sum(axis=(0, 1))[None],
            "moves": (np.exp(pairs).sum(axis=(0, 1)) - gold) / n_batch,
        }
        gradients["forward_in"], gradients["forward"] = lstm_gradient(codes, w["forward"], ahead, to_both[:, :, : self.size])
        gradients["backward_in"], gradients["backward"] = lstm_gradient(
            codes[::-1], w["backward"], back, to_both[::-1, :, self.size :]
        )
        return float(total.sum() - likely) / n_batch, gradients

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 220, batch: int = 64, rate: float = 0.03) -> Tagger:
        """Adam over random batches of windows (time, window)."""
        random = np.random.default_rng(self.seed)
        means = {name: np.zeros_like(x) for name, x in self.weights.items()}
        squares = {name: np.zeros_like(x) for name, x in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, codes.shape[1], batch)
            _, gradients = self.loss(codes[:, chosen], tags[:, chosen])
            norm = np.sqrt(sum((x**2).sum() for x in gradients.values()))
            for name, slope in gradients.items():
                slope = slope / max(1.0, norm / 5)
                means[name] = 0.9 * means[name] + 0.1 * slope
                squares[name] = 0.99 * squares[name] + 0.01 * slope**2
                change = means[name] / (1 - 0.9**step) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= rate * (1 - step / (steps + 1)) * change
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (time, window)."""
        ahead, back = self.states(codes)
        scores = self.emissions(ahead[0], back[0])
        best, steps = scores[0], []
        for now in scores[1:]:
            options = best[:, :, None] + self.weights["moves"]
            steps.append(options.argmax(axis=1))
            best = options.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for step in reversed(steps):
            tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1])
