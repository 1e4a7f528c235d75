"""Brute-force, single-machine reference implementations of the operators."""

import hashlib
from collections import Counter
from functools import reduce

import numpy as np
import regex

CHARACTER_CLASSES = regex.compile(
    r"(?<han>\p{Han})|(?<hira>\p{Hiragana})|(?<kata>\p{Katakana})|(?<other>[\pL\pN\pM])"
)
JOINERS = regex.compile(r"""[\p{Pd}_.'"]""")


def distances(a, b, metric="euclidean"):
    a = np.asarray(a, float)[:, None]
    b = np.asarray(b, float)[None]
    diffs = a - b
    if metric == "canberra":
        magnitudes = np.abs(a) + np.abs(b)
        return (np.abs(diffs) / np.where(magnitudes > 0, magnitudes, 1)).sum(axis=2)
    if metric == "earth_movers":
        return np.abs(diffs.cumsum(axis=2)).sum(axis=2)
    return np.linalg.norm(
        diffs, {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}[metric], axis=2
    )


def components(edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                [component_by_node[a], component_by_node[b]], key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def dbscan(coords, eps, min_pts, metric="euclidean"):
    """Return each point's cluster id and core flag, using its index as the point id."""
    adjacency = distances(coords, coords, metric) <= eps
    is_core = adjacency.sum(axis=1) >= min_pts
    roots = components(np.argwhere(adjacency & is_core & is_core[:, None]).tolist())
    return [
        min((roots[j] + 1 for j in np.flatnonzero(row & is_core)), default=0)
        for row in adjacency
    ], is_core.tolist()


def predict(neighbor_clusters, min_pts, borders=True):
    votes = Counter(neighbor_clusters)
    clusters = sorted(cluster for cluster in votes if cluster)
    candidates = [cluster for cluster in clusters if votes[cluster] >= min_pts - 1] + (
        clusters if borders else []
    )
    return candidates[0] if candidates else -1 if votes[0] >= min_pts - 1 else 0


def assign_leaders(coords, threshold):
    """Return the index of each point's leader, visiting the points in order."""
    coords = np.asarray(coords, float)
    leaders = np.full(len(coords), -1)
    for index, point in enumerate(coords):
        if leaders[index] < 0:
            leaders[
                (leaders < 0) & (np.square(coords - point).sum(axis=1) < threshold)
            ] = index
    return leaders


def lloyd_kmeans(coords, centers, iterations):
    """Run Lloyd's algorithm and return the final centers and the last iteration's cluster assignments."""
    centers = np.array(centers, float)
    for _ in range(iterations):
        assignments = np.argmin(
            [np.square(coords - center).sum(axis=1) for center in centers], axis=0
        )
        for index in np.unique(assignments):
            centers[index] = coords[assignments == index].mean(axis=0)
    return centers, assignments


def cluster_cost(coords, clusters):
    """Return the sum of squared distances from each point to its cluster centroid."""
    members = (coords[np.asarray(clusters) == cluster] for cluster in set(clusters))
    return sum(np.square(points - points.mean(axis=0)).sum() for points in members)


def kmeans_plus_plus_cost(coords, k, seed=0):
    rng = np.random.default_rng(seed)
    centers, min_sq_dists = [], np.ones(len(coords))
    for _ in range(k):
        centers.append(rng.choice(coords, p=min_sq_dists / min_sq_dists.sum()))
        new_sq_dists = np.square(coords - centers[-1]).sum(axis=1)
        min_sq_dists = (
            np.minimum(min_sq_dists, new_sq_dists) if len(centers) > 1 else new_sq_dists
        )
    return cluster_cost(coords, lloyd_kmeans(coords, centers, 20)[1])


def message_fields(line):
    return regex.split(r"[\t-\r ]+", line.rstrip(" \t\n\v\f\r"))[4:]


def java_hash(text):
    code_units = np.frombuffer(text.encode("utf-16-le"), "<u2").tolist()
    return (
        reduce(lambda acc, unit: 31 * acc + unit, code_units, 0) + 2**31
    ) % 2**32 - 2**31


def words(text):
    """Split text wherever the character class changes and return the alphabetic tokens in lowercase."""

    def get_char_class(char):
        match = CHARACTER_CLASSES.match(char)
        return match and match.lastgroup

    def is_plain_letter(index):
        return (
            0 <= index < len(text)
            and text[index].isalpha()
            and get_char_class(text[index]) == "other"
        )

    tokens, previous_class = [], None
    for index, char in enumerate(text):
        is_joiner = (
            JOINERS.match(char)
            and is_plain_letter(index - 1)
            and is_plain_letter(index + 1)
        )
        current_class = "other" if is_joiner else get_char_class(char)
        if current_class and current_class == previous_class:
            tokens[-1] += char
        elif current_class:
            tokens.append(char)
        previous_class = current_class
    return [token.lower() for token in tokens if token.lower().isalpha()]


def label(lines_by_id, stopwords=()):
    sample_ids = sorted(
        lines_by_id,
        key=lambda line_id: hashlib.md5(f"42:{line_id}".encode()).hexdigest(),
    )[:5]
    samples = [
        [
            field
            for field in message_fields(lines_by_id[i])
            if regex.search("[A-Za-z]", field)
        ]
        for i in sample_ids
    ]
    min_counts = reduce(Counter.__and__, map(Counter, samples))
    common_fields = [
        field
        for i, field in enumerate(samples[0])
        if samples[0][:i].count(field) < min_counts[field]
    ]
    return (
        "_".join(
            word
            for word in words(" ".join(common_fields[:20]))
            if word not in stopwords
        )
        or "unidentified_group"
    )
