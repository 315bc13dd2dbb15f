"""A bidirectional LSTM with a linear output per step, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class BiLstm:
    """Reads sequences both ways and scores ``outputs`` classes at each step.

    Inputs are (steps, sequences, features); the mask is 1 where a sequence still
    runs.  Sequences are padded at their ends.
    """

    def __init__(self, inputs: int, hidden: int, outputs: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": rng.normal(0, 0.5 / np.sqrt(hidden), (2 * hidden, outputs)), "out_bias": np.zeros(outputs)}
        for side in ("ahead", "back"):
            bias = np.zeros(4 * hidden)
            bias[hidden:2 * hidden] = 1  # remember at first
            self.weights |= {f"{side}_in": rng.normal(0, 1 / np.sqrt(inputs), (inputs, 4 * hidden)),
                             f"{side}_state": rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden)), f"{side}_bias": bias}
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
        n = self.hidden
        steps, rows, _ = x.shape
        gates = x @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        states, cells = np.zeros((steps + 1, rows, n), np.float32), np.zeros((steps + 1, rows, n), np.float32)
        for t in range(steps):
            g = gates[t]
            g += states[t] @ self.weights[f"{side}_state"]
            g[:, :3 * n] = _sigmoid(g[:, :3 * n])
            g[:, 3 * n:] = np.tanh(g[:, 3 * n:])
            cells[t + 1] = (g[:, n:2 * n] * cells[t] + g[:, :n] * g[:, 3 * n:]) * mask[t, :, None]
            states[t + 1] = g[:, 2 * n:3 * n] * np.tanh(cells[t + 1]) * mask[t, :, None]
        return {"x": x, "mask": mask, "gates": gates, "states": states, "cells": cells}

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, back = self._run("ahead", x, mask), self._run("back", x[::-1], mask[::-1])
        both = np.concatenate([ahead["states"][1:], back["states"][:0:-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], (ahead, back, both)

    def gradients(self, tape: tuple, d_scores: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all weights from those of the scores."""
        ahead, back, both = tape
        n = self.hidden
        d_both = d_scores @ self.weights["out"].T
        out = {"out": np.tensordot(both, d_scores, ([0, 1], [0, 1])), "out_bias": d_scores.sum(axis=(0, 1))}
        for side, run, d_states in (("ahead", ahead, d_both[:, :, :n]), ("back", back, d_both[::-1, :, n:])):
            g, cells, mask = run["gates"], run["cells"], run["mask"]
            d_gates = np.zeros_like(g)
            d_state, d_cell = np.zeros_like(cells[0]), np.zeros_like(cells[0])
            for t in reversed(range(len(g))):
                i, f, o, c = (g[t][:, k * n:(k + 1) * n] for k in range(4))
                squashed = np.tanh(cells[t + 1])
                d_state = (d_state + d_states[t]) * mask[t, :, None]
                d_cell = (d_cell + d_state * o * (1 - squashed ** 2)) * mask[t, :, None]
                d_gates[t] = np.concatenate([d_cell * c * i * (1 - i), d_cell * cells[t] * f * (1 - f),
                                             d_state * squashed * o * (1 - o), d_cell * i * (1 - c ** 2)], axis=1)
                d_state, d_cell = d_gates[t] @ self.weights[f"{side}_state"].T, d_cell * f
            out |= {f"{side}_in": np.tensordot(run["x"], d_gates, ([0, 1], [0, 1])),
                    f"{side}_state": np.tensordot(run["states"][:-1], d_gates, ([0, 1], [0, 1])), f"{side}_bias": d_gates.sum(axis=(0, 1))}
        return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack (steps, features) arrays into one input and its mask."""
    steps = max(map(len, sequences))
    x = np.zeros((steps, len(sequences), sequences[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(sequences)), np.float32)
    for i, sequence in enumerate(sequences):
        x[:len(sequence), i] = sequence
        mask[:len(sequence), i] = 1
    return x, mask
