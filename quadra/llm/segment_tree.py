"""Per-document segment tree of character and token counts. Each leaf covers a run of whole pre-tokens (chunks)."""

from collections.abc import Sequence
from dataclasses import dataclass

from quadra.llm.tokenizer import TOKEN_ID_DTYPE, ChunkTokenizer, split_chunks

LEAF_CHUNKS = 32
ROOT = 1

# A chunk boundary depends on the character before it and the two characters after it.
CONTEXT = 2


@dataclass
class SegmentTree:
    """Counts stored in heap order: node ``n`` sums ``2n`` and ``2n + 1``, and the leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def from_leaves(cls, chars: Sequence[int], tokens: Sequence[int]) -> "SegmentTree":
        """Build a tree from per-leaf counts, padding with empty leaves to a power of two."""
        return cls(_build_tree_array(chars), _build_tree_array(tokens))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, clamped to the last character, and that leaf's start offset."""
        node, start = ROOT, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def splice(
        self, text: str, start: int, end: int, inserted: str, tokenizer: ChunkTokenizer
    ) -> tuple[str, int]:
        """Replace ``text[start:end]`` and update the tree. Return the new text and the re-encoded character count."""
        first_leaf, first_start = self.locate(max(start - CONTEXT, 0))
        last_leaf, last_start = self.locate(end)
        region = (
            text[first_start:start]
            + inserted
            + text[end : last_start + self.chars[last_leaf]]
        )
        chunks = split_chunks(region)
        chars = list(map(len, chunks))
        tokens = [
            len(ids) // TOKEN_ID_DTYPE.itemsize for ids in tokenizer.encode(chunks)
        ]

        leaves = range(first_leaf, last_leaf + 1)
        chunks_per_leaf = -(-len(chunks) // len(leaves))
        if chunks_per_leaf <= 2 * LEAF_CHUNKS:
            for index, leaf in enumerate(leaves):
                chunk_slice = slice(
                    index * chunks_per_leaf, (index + 1) * chunks_per_leaf
                )
                self._set_leaf(leaf, sum(chars[chunk_slice]), sum(tokens[chunk_slice]))
        else:
            self._regrow(leaves, chars, tokens)
        return text[:start] + inserted + text[end:], len(region)

    def _set_leaf(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _regrow(
        self, replaced_leaves: range, chars: list[int], tokens: list[int]
    ) -> None:
        """Rebuild the tree, replacing ``replaced_leaves`` with default-size leaves built from the per-chunk counts.

        Existing empty leaves are dropped.
        """
        before = [
            leaf
            for leaf in range(len(self.chars) // 2, replaced_leaves.start)
            if self.chars[leaf]
        ]
        after = [
            leaf
            for leaf in range(replaced_leaves.stop, len(self.chars))
            if self.chars[leaf]
        ]

        def rebuild(heap: list[int], counts: list[int]) -> list[int]:
            new_leaves = [
                sum(counts[start : start + LEAF_CHUNKS])
                for start in range(0, len(counts), LEAF_CHUNKS)
            ]
            return _build_tree_array(
                [
                    *[heap[leaf] for leaf in before],
                    *new_leaves,
                    *[heap[leaf] for leaf in after],
                ]
            )

        self.chars, self.tokens = rebuild(self.chars, chars), rebuild(
            self.tokens, tokens
        )


def _build_tree_array(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    heap = [*[0] * width, *leaves, *[0] * (width - len(leaves))]
    for node in range(width - 1, 0, -1):
        heap[node] = heap[2 * node] + heap[2 * node + 1]
    return heap
