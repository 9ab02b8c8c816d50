"""Linear classifiers over hashed letter sequences, fitted in Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOTS = 4096

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))


def letter_profile(text: str | None) -> np.ndarray:
    """Relative frequencies of three-byte sequences of the letters in a whole
    text (upper-case ASCII letters as lower-case), hashed to ``SLOTS`` and
    scaled to length 1; zeros for texts without any."""
    words = text.encode("utf-8", "replace").translate(_LETTERS).split() if text else []
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    slots = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(slots, minlength=SLOTS).astype(np.float32)
    return counts / max(1.0, float(np.sqrt(counts @ counts)))


def fit_svm(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-4,
            steps: int = 300) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine with
    squared hinge loss; ``sides`` are -1 and 1 and weigh the same in total.
    Accelerated gradient descent from zero, so equal input gives equal output."""
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum()))
    weights = ahead = np.zeros(rows.shape[1] + 1, np.float32)
    rate = 1 / (2 * 2 + penalty)
    for step in range(steps):
        short = np.maximum(0, 1 - sides * (rows @ ahead[:-1] + ahead[-1]))
        pull = (2 * share * sides * short).astype(np.float32)
        slope = penalty * ahead - np.append(pull @ rows, pull.sum())
        new = (ahead - rate * slope).astype(np.float32)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def fit_problems(samples: DataFrame) -> dict[str, np.ndarray]:
    """Fit one machine for each ``problem`` of ``samples`` (problem: string,
    side: -1 or 1, profile: float32 values), each in a task of its own. The
    caller bounds the rows of a problem."""
    def fit(table):
        rows = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.float32)
        weights = fit_svm(rows.reshape(table.num_rows, -1), table.column("side").to_numpy())
        return pa.table({"problem": [table.column("problem")[0].as_py()],
                         "weights": [weights.tobytes()]})

    found = samples.groupBy("problem").applyInArrow(fit, "problem string, weights binary").collect()
    return {r["problem"]: np.frombuffer(r["weights"], np.float32) for r in found}
