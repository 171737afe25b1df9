"""Single-machine reference implementations of the library's computations, written from their definitions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np

from fitloom.plans import inputs_sql, preparation_sql
from tests.support import run_sql


def murmur3(data: bytes, seed: int = 42) -> int:
    """Return the signed 32-bit MurmurHash3 (x86) of ``data``."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    state ^= state >> 16
    return state - 2**32 if state >= 2**31 else state


def hash_bucket(term: str, n_buckets: int) -> int:
    return murmur3(term.encode()) % n_buckets


def tokens(text: str) -> list[str]:
    terms = re.split(r"[\t-\r ]", text.lower())
    while text and terms and not terms[-1]:
        terms.pop()
    return terms


def bucket_counts(text: str, n_buckets: int) -> dict[int, int]:
    counts = Counter()
    for term, n in Counter(tokens(text)).items():
        counts[hash_bucket(term, n_buckets)] += n
    return dict(sorted(counts.items()))


def count_matrix(texts, n_buckets: int) -> np.ndarray:
    matrix = np.zeros((len(texts), n_buckets))
    for row, text in zip(matrix, texts):
        for bucket, n in bucket_counts(text, n_buckets).items():
            row[bucket] = n
    return matrix


def idf(n_docs: int, doc_freq: int) -> float:
    return math.log((n_docs + 1) / (doc_freq + 1))


def hash_key(key: int | str) -> int:
    return int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16)


def percentile(key: int | str) -> int:
    return hash_key(key) % 100


def number(text: str) -> float | None:
    trimmed = text.strip("".join(map(chr, range(0x21))))
    match = re.fullmatch(
        r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[dDfF]?", trimmed
    )
    return float(match[1]) if match and math.isfinite(float(match[1])) else None


def parse_csv_line(line: str) -> list[str | None] | None:
    """Parse a CSV line into fields, character by character. Return None if it is malformed."""
    fields, rest = [], line + ","
    while rest:
        if rest[0] != '"':
            field, _, rest = rest.partition(",")
        else:
            field, rest = "", rest[1:]
            while rest and rest[0] != '"':
                escaped = rest[:2] in ('\\"', "\\\\")
                field = field + rest[escaped]
                rest = rest[1 + escaped :]
            if not rest.startswith('",'):
                return None
            rest = rest[2:]
        fields.append(field or None)
    return fields


def standardize(values: np.ndarray, train_values: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(train_values, axis=0) > 0
    return (values - train_values.mean(axis=0)) / np.where(
        has_variance, train_values.std(axis=0, ddof=1), np.inf
    )


def ridge_predictions(train_x, train_y, x, reg_param: float = 1.0) -> np.ndarray:
    z = standardize(train_x, train_x)
    penalty = reg_param * (len(z) - 1) / train_y.std()
    coefficients = np.linalg.solve(
        z.T @ z + penalty * np.eye(z.shape[1]), z.T @ (train_y - train_y.mean())
    )
    return train_y.mean() + standardize(x, train_x) @ coefficients


def roc_area(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def find_nearest_centroids(points, centroids) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = (
        (np.asarray(points)[:, None] - np.asarray(centroids)[None]) ** 2
    ).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def cluster_means(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    return np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )


def run_lloyd(points: np.ndarray, centroids, iterations: int = 20) -> np.ndarray:
    centroids = np.array(centroids)
    for _ in range(iterations):
        clusters = find_nearest_centroids(points, centroids)[0]
        previous = centroids.copy()
        centroids[np.unique(clusters)] = cluster_means(points, clusters)
        if np.linalg.norm(centroids - previous, axis=1).max() <= 1e-4:
            break
    return centroids


def cluster_costs(points: np.ndarray, centroids) -> list[tuple]:
    clusters, squared_distances = find_nearest_centroids(points, centroids)
    return [
        (
            i,
            list(centroid),
            int((clusters == i).sum()),
            float(squared_distances[clusters == i].sum()),
        )
        for i, centroid in enumerate(centroids)
    ]


def load_messages(data_dir: str) -> list[tuple[int, float, str]]:
    """Return the id, label and text of every valid message."""
    return run_sql(data_dir, preparation_sql.CLEAN_MESSAGES).fetchall()


def load_test_messages(data_dir: str) -> list[tuple[int, float, str]]:
    """Return the messages from `load_messages` that are in the test split."""
    return [
        message for message in load_messages(data_dir) if percentile(message[0]) >= 70
    ]


def term_label_correlation(data_dir: str, scored_rows: list) -> float:
    """Correlate mean predicted probability with mean label over the 50 most common terms in the scored messages."""
    probabilities = defaultdict(list)
    labels = defaultdict(list)
    for row in scored_rows:
        for term in set(tokens(row.tweet)):
            probabilities[term].append(row.probability)
    for _, label, text in load_messages(data_dir):
        for term in set(tokens(text)):
            labels[term].append(label)
    top_terms = sorted(probabilities, key=lambda term: -len(probabilities[term]))[:50]
    return np.corrcoef(
        [
            [np.mean(values[term]) for term in top_terms]
            for values in (probabilities, labels)
        ]
    )[0, 1]


def listings(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, unscaled vectors and scaled vectors of the valid listings, in ascending id order."""
    rows = sorted(run_sql(data_dir, preparation_sql.SCALED_LISTINGS).fetchall())
    return tuple(np.array(column) for column in zip(*rows))


def load_fuel_tests(data_dir: str):
    return run_sql(
        data_dir, f"WITH {inputs_sql.FUEL_TESTS_CTE} SELECT * FROM fuel_tests"
    ).df()
