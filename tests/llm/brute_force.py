"""Brute-force reference implementations of the operators over (doc_id, text) rows."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def split_index_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(positions):
    """Merge consecutive positions into half-open (start, stop) ranges."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def contamination(rows, items, window):
    """Yield each row's id, word count, matched word count and matched benchmark item ids."""
    item_ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        words = split_index_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_phrase[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = split_index_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(phrase) for phrase in item_ids_by_phrase}:
            for start in range(len(words) - length + 1):
                if (
                    phrase := tuple(words[start : start + length])
                ) in item_ids_by_phrase:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_phrase[phrase]
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def repeated_bytes(rows, length):
    """Yield each row's id, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        starts = (
            i for i in range(len(data) - length + 1) if counts[data[i : i + length]] > 1
        )
        removed = {
            pos
            for start, stop in runs(starts)
            for pos in range(start, stop - 1 + length)
        }
        yield doc_id, runs(removed), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def repeated_words(rows, length):
    """Yield each row's id, removed spans and remaining words."""
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_on_whitespace(text)
        for start in range(len(words) - length + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + length]), doc_id)
    for doc_id, text in rows:
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - length + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + length])] < doc_id:
                removed.update(range(start, start + length))
        yield doc_id, runs(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def find_jaccard_pairs(rows, ngram=5, threshold=0.8):
    """Return the Jaccard similarity of every pair at or above ``threshold``, keyed by row indices."""
    tokenized = [split_on_whitespace((text or "").lower()) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + ngram])
            for i in range(max(len(words) - ngram + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if not shingles[i].isdisjoint(shingles[j])
    )
    similarities = {
        (i, j): len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j])
        for i, j in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def near_duplicate_classes(rows, **settings):
    """Yield each row's id, class id, number of similar rows and class size."""
    similar_pairs = find_jaccard_pairs(rows, **settings)
    classes = [{index} for index in range(len(rows))]
    for i, j in similar_pairs:
        for index in (
            (merged := classes[i] | classes[j]) if classes[i] is not classes[j] else ()
        ):
            classes[index] = merged
    degrees = Counter(index for pair in similar_pairs for index in pair)
    for index, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in classes[index]} - {None}
        yield doc_id, min(member_ids, default=None), degrees[index], len(classes[index])


def mix_targets(sizes, weights, max_repeats=3):
    """Return each source's target size, redistributing the excess from capped sources until none remains."""
    targets, capped = {}, {}
    while len(capped) < len(sizes):
        budget, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[name] for name in sizes.keys() - capped
        )
        targets = {
            name: budget * weights[name] / (uncapped_weight or 1)
            for name in sizes.keys() - capped
        }
        if not (
            newly_capped := {
                name: max_repeats * sizes[name]
                for name in targets
                if targets[name] > max_repeats * sizes[name]
            }
        ):
            break
        capped |= newly_capped
    return targets | capped


def find_known_secrets(text, group=2):
    """Return (kind, start, end) for secrets matching known patterns. Assignments use the span of capture ``group``."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    secrets = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    secrets += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    secrets += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def edit_distance(source, target):
    """Return the edit distance, where insertions, deletions, substitutions and adjacent transpositions each cost 1."""
    matrix = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source):
        matrix.append([i + 1])
        for j, target_char in enumerate(target):
            costs = [
                matrix[i][j] + (source_char != target_char),
                matrix[i][j + 1] + 1,
                matrix[-1][j] + 1,
            ]
            if i and j and (source[i - 1], source_char) == (target_char, target[j - 1]):
                costs.append(matrix[i - 1][j - 1] + 1)
            matrix[-1].append(min(costs))
    return matrix[-1][-1]
