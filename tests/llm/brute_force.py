"""Single-node reference implementations of the operators, written from their definitions."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from xxhash import xxh64_intdigest

from tests.llm.corpus import words_in


def min_node_by_component(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted([find_root(left), find_root(right)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def min_connected_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = min_node_by_component(range(len(ids)), edges)
    ids_by_component = defaultdict(list)
    for row_index, component in components.items():
        ids_by_component[component] += (
            [] if ids[row_index] is None else [ids[row_index]]
        )
    return [
        min(ids_by_component[component], default=None)
        for component in components.values()
    ]


def fingerprint(text: str | None) -> int:
    words = words_in(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words covered by duplicate 8-grams."""
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    duplicate_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


class KneserNey:
    """An interpolated modified Kneser-Ney trigram model. Input sequences must already be padded."""

    def __init__(self, sequences: list[list[int]], n_symbols: int):
        self.n_symbols = n_symbols
        trigrams = Counter(
            ngram for ids in sequences for ngram in zip(ids, ids[1:], ids[2:])
        )
        bigrams = Counter(ngram[1:] for ngram in trigrams)
        unigrams = Counter(ngram[1:] for ngram in bigrams)
        self.discounts = [
            self.discounts_of(counts) for counts in (unigrams, bigrams, trigrams)
        ]
        self.followers = defaultdict(dict)
        for ngram, count in (unigrams + bigrams + trigrams).items():
            self.followers[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def discounts_of(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, context: tuple, word: int) -> float:
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / self.n_symbols
        )
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        count, discount_mass = counts.get(word, 0), sum(
            discounts[min(count, 3)] for count in counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def log_perplexity(self, ids: list[int]) -> float:
        trigrams = list(zip(ids, ids[1:], ids[2:]))
        return -sum(
            math.log(self.probability(ngram[:2], ngram[2])) for ngram in trigrams
        ) / len(trigrams)
