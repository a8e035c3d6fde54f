"""Vectorized byte-level BPE using speculative longest-match tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to the same two
tokens. The encoder therefore tokenizes by greedy longest match, validates all adjacent pairs in one batch, and falls
back to byte-by-byte merging only for words that contain an invalid pair.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    flatten,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tallystar.llm.pretokenizer import Pretokenizer

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorized loops run as many passes as the longest word needs, so words over this many bytes are matched in
# chunks of this size and merged individually with a heap.
_MAX_VECTORIZED_WORD_BYTES = 48


class BytePairCodec:
    """A BPE encoder and decoder built from ``vocab``, the bytes of each token id, and ``merges``, id pairs by rank.

    ``added_tokens`` maps strings that always encode as one token to their ids. See ``Pretokenizer`` for ``char_classes``.
    """

    def __init__(
        self,
        vocab: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        char_classes: np.ndarray,
        added_tokens: Mapping[str, int],
    ):
        self.size = len(vocab)
        self.spellings = pa.array(vocab, pa.large_binary())
        self._pretokenizer = Pretokenizer(char_classes, added_tokens)
        self._added = pa.array(list(added_tokens), pa.large_binary())
        self._added_ids = np.array(list(added_tokens.values()), np.int64)
        token_to_id = {
            token_bytes: token_id for token_id, token_bytes in enumerate(vocab)
        }
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._lefts, self._rights = np.array(merges, np.int64).reshape(-1, 2).T
        self._merged = np.array(
            [token_to_id[vocab[left] + vocab[right]] for left, right in merges],
            np.int64,
        )
        self._pairs = pd.Index(self._lefts * self.size + self._rights)
        self._made_at = np.full(self.size, -1)
        self._made_at[self._merged] = ranks = np.arange(len(merges))
        max_part_ranks = np.maximum(
            self._made_at[self._lefts], self._made_at[self._rights]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, which comes after those of its parts"
            )
        self._trie = _Trie(
            {vocab[token_id]: token_id for token_id in self._reachable()}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Nulls are treated as empty, and invalid UTF-8 as U+FFFD."""
        words, offsets = self._pretokenizer.split(texts)
        words = words.dictionary_encode()
        ids, token_offsets = flatten(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, token_offsets[offsets])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, byte_offsets = get_bytes_and_offsets(
            self.spellings.take(pa.array(ids, mask=ids >= self.size))
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in to_binary_array(data, byte_offsets[offsets]).to_pylist()
            ],
            "string",
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        word_ids, tokens = self._trie.longest_matches(data, offsets)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        added_indices = pc.index_in(words, self._added).fill_null(-1).to_numpy()
        needs_fallback &= added_indices < 0
        is_verified = (~needs_fallback & (added_indices < 0))[word_ids]
        is_long = np.diff(offsets) > _MAX_VECTORIZED_WORD_BYTES
        byte_word_ids = parent_indices(offsets)
        vectorized_mask = (needs_fallback & ~is_long)[byte_word_ids]
        parts = [
            (word_ids[is_verified], tokens[is_verified]),
            (
                np.flatnonzero(added_indices >= 0),
                self._added_ids[added_indices[added_indices >= 0]],
            ),
            *self._merge_in_lockstep(
                byte_word_ids[vectorized_mask], self._byte_ids[data[vectorized_mask]]
            ),
        ]
        for word_id in np.flatnonzero(needs_fallback & is_long):
            merged = self._merge_by_heap(
                self._byte_ids[data[offsets[word_id] : offsets[word_id + 1]]]
            )
            parts.append((np.full(len(merged), word_id), merged))
        word_ids, tokens = map(np.concatenate, zip(*parts))
        ordered_tokens = tokens[np.argsort(word_ids, kind="stable")].astype(np.uint32)
        return to_list_array(
            ordered_tokens,
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words))),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_MERGE_RANK`` if it has no merge."""
        ranks = self._pairs.get_indexer(left * self.size + right)
        ranks[ranks < 0] = _NO_MERGE_RANK
        return ranks

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        Undoes the merges that produced the tokens in reverse order. At each step, the two parts adjacent to the
        boundary must not form a pair that would have merged earlier. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            active = ~crosses_boundary & (last_rank >= 0)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            undo_right = self._made_at[right] == last_rank
            left = np.where(undo_right, left, self._rights[last_rank])
            right = np.where(undo_right, self._lefts[last_rank], right)
            rank_limit = last_rank + undo_right
        return is_compatible

    def _reachable(self) -> set[int]:
        """Return the tokens whose bytes encode back to the same token. Only these are valid match candidates."""
        reachable = set(self._byte_ids.tolist())
        is_compatible = self.compatible(
            self._lefts, self._rights, np.arange(len(self._merged))
        )
        for left, right, merged in np.column_stack(
            [self._lefts, self._rights, self._merged]
        )[is_compatible].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        return reachable

    def _merge_in_lockstep(
        self, word_ids: np.ndarray, tokens: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply each word's lowest-ranked merge per vectorized pass, emitting a word once it has no merges left."""
        finished = []
        while len(word_ids):
            starts = np.flatnonzero(run_start_mask(word_ids))
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[starts - 1] = _NO_MERGE_RANK
            min_rank, pos = np.divmod(
                np.minimum.reduceat(
                    ranks * len(word_ids) + np.arange(len(word_ids)), starts
                ),
                len(word_ids),
            )
            has_merge = min_rank < _NO_MERGE_RANK
            keep_mask = np.repeat(has_merge, np.diff(starts, append=len(word_ids)))
            finished.append((word_ids[~keep_mask], tokens[~keep_mask]))
            tokens[pos[has_merge]] = self._merged[min_rank[has_merge]]
            keep_mask[pos[has_merge] + 1] = False
            word_ids = word_ids[keep_mask]
            tokens = tokens[keep_mask]
        return finished

    def _merge_by_heap(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge one word using a heap and a linked list. The sentinel -1 marks removed tokens and the list's end."""
        ranks = self._ranks(byte_ids[:-1], byte_ids[1:]).tolist()
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE_RANK
        )
        tokens = [*byte_ids.tolist(), -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (
                tokens[pos] != self._lefts[rank]
                or tokens[right_pos] != self._rights[rank]
            ):
                continue
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair_key = tokens[left] * self.size + tokens[right]
                if min(tokens[left], tokens[right]) >= 0 and pair_key in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(pair_key), left))
        return np.array([token for token in tokens if token >= 0])


class _Trie:
    """A prefix tree over the vocabulary, with edge lookups vectorized across words."""

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = sorted(
            {
                token_bytes[:end]
                for token_bytes in tokens
                for end in range(len(token_bytes) + 1)
            }
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [
                -1,
                *(
                    prefix_to_node[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self._tokens = np.array([tokens.get(prefix, -1) for prefix in prefixes])
        self._first_nodes = self._edges.get_indexer(np.arange(256))

    def longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word left to right by greedy longest match. Return the word index and id of each token."""
        chunk_counts = -(-np.diff(offsets) // _MAX_VECTORIZED_WORD_BYTES)
        starts = (
            np.repeat(offsets[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * _MAX_VECTORIZED_WORD_BYTES
        )
        ends = np.append(starts, len(data))[1:]
        token_by_offset = np.full(len(data), -1)
        while len(starts):
            token_by_offset[starts], lengths = self._longest_match(data, starts, ends)
            active = np.flatnonzero(starts + lengths < ends)
            starts = (starts + lengths)[active]
            ends = ends[active]
        token_starts = np.flatnonzero(token_by_offset >= 0)
        return parent_indices(offsets)[token_starts], token_by_offset[token_starts]

    def _longest_match(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each start offset and its length. Every byte is a token, so one always matches."""
        nodes = self._first_nodes[data[starts]]
        indices = np.arange(len(starts))
        depth = 1
        tokens = self._tokens[nodes]
        lengths = np.ones(len(starts), np.int64)
        max_lengths = ends - starts
        while len(
            active := np.flatnonzero((nodes > 0) & (max_lengths[indices] > depth))
        ):
            indices = indices[active]
            nodes = self._edges.get_indexer(
                nodes[active] * 256 + data[starts[indices] + depth]
            )
            depth += 1
            node_tokens = self._tokens[np.maximum(nodes, 0)]
            matched = np.flatnonzero(node_tokens >= 0)
            tokens[indices[matched]], lengths[indices[matched]] = (
                node_tokens[matched],
                depth,
            )
        return tokens, lengths
