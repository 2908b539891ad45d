"""Count SentencePiece BPE tokens using vectorized, rank-ordered merges.

Each task splits a batch of texts into pre-tokens and stores the distinct ones as a ragged array of symbols.
Every iteration merges the lowest-ranked pair of all sequences at once. A sequence is finished when it has no
mergeable pair left, and its remaining symbols are its tokens. No shuffle is required.
"""

import heapq
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from tillbook.llm import columns, ragged
from tillbook.llm.ragged import Ragged

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
# The vectorized path merges one pair per sequence per iteration, so its quadratic cost is too high above this length.
_MAX_VECTORIZED_LENGTH = 256


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or overwrite `n_bytes` (UTF-8) and `n_tokens`, computed over the full text of each document.

    BOS and EOS tokens are not counted, and strings such as `<s>` are treated as plain text. Null and empty
    texts count as 0. Rows are counted independently, so ids and duplicates have no effect. The model file is
    read on the driver; its lookup tables, whose size depends only on the vocabulary, are sent to the executors.
    """
    vocabulary = Vocabulary.read(model_path)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return ragged.map_sliced(vocabulary.count, texts)

    text = columns.null_to_empty("text")
    return docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "n_tokens": count_tokens_udf(make_valid_utf8(text)),
        }
    )


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge rules stored as sorted arrays. Symbol ids are code points for characters and larger values for pieces."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    known_characters: np.ndarray

    @classmethod
    def read(cls, model_path: str) -> "Vocabulary":
        """Load a byte-fallback BPE model that only escapes spaces and adds a dummy prefix; raise `ValueError` for others."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        symbol_ids = {piece: sys.maxunicode + 1 + i for i, piece in enumerate(scores)}
        symbol_ids |= {
            character: ord(character) for piece in scores for character in piece
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = sorted(
            (
                symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]],
                rank_by_score[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        )
        pairs, ranks, merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE, 0)]
        ).T
        characters = np.array([ord(piece) for piece in scores if len(piece) == 1])
        vocabulary = cls(
            pairs.copy(), ranks.astype(np.int32), merged.astype(np.int32), characters
        )

        sample_texts = [
            "  Two  spaces, ﬁne\t\U0001f9ff <s>\n",
            "unconstitutionally",
            "x",
        ]
        counts_match = vocabulary.count(pa.array(sample_texts)).tolist() == [
            len(ids) for ids in model.encode(sample_texts)
        ]
        if not counts_match or any(re.search("[^ ] ", piece) for piece in scores):
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback, word pieces and no normalisation"
            )
        return vocabulary

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        pre_tokens, text_offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        counts = self._count_sequences(_to_code_points(encoded.dictionary))
        return pa.array(
            np.diff(
                ragged.lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                    text_offsets
                ]
            )
        )

    def _count_sequences(self, sequences: Ragged) -> np.ndarray:
        is_long = sequences.lengths > _MAX_VECTORIZED_LENGTH
        sequence_ids = sequences.owners
        counts = np.zeros(len(is_long), dtype=np.int64)
        vectorized_mask = ~is_long[sequence_ids]
        for symbols, finished_ids in self._merge_in_step(
            sequences.values[vectorized_mask], sequence_ids[vectorized_mask]
        ):
            np.add.at(counts, finished_ids, self._token_costs(symbols))
        for i in np.flatnonzero(is_long):
            symbols = self._merge_alone(
                sequences.values[sequences.offsets[i] : sequences.offsets[i + 1]]
            )
            counts[i] = self._token_costs(symbols).sum()
        return counts

    def _merge_in_step(
        self, symbols: np.ndarray, sequence_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges, yielding the final symbols and their sequence ids as sequences finish."""
        # `rules[i]` is the merge rule for symbols i and i + 1.
        rules = self._rules_at(symbols, sequence_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(ragged.flag_run_starts(sequence_ids))
            # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
            best_merges = np.minimum.reduceat(
                self.ranks[rules].astype(np.int64) << 32 | np.arange(len(rules)), starts
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            yield symbols[~keep_mask], sequence_ids[~keep_mask]

            positions = best_merges[can_merge] & 0xFFFFFFFF
            symbols[positions] = self.merged[rules[positions]]
            keep_mask[positions + 1] = False
            positions = np.cumsum(keep_mask)[positions] - 1
            symbols = symbols[keep_mask]
            sequence_ids = sequence_ids[keep_mask]
            rules = rules[keep_mask]
            changed_positions = np.concatenate(
                [positions, positions[positions > 0] - 1]
            )
            rules[changed_positions] = self._rules_at(
                symbols, sequence_ids, changed_positions
            )

    def _merge_alone(self, sequence: np.ndarray) -> np.ndarray:
        """Merge one long sequence using a heap, applying the same rules in the same order as `_merge_in_step`."""
        symbols, end = sequence.tolist(), len(sequence)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        rules = [*self._rules(sequence[:-1], sequence[1:]).tolist(), -1]
        heap = list(zip(self.ranks[rules].tolist(), range(end), rules))
        heapq.heapify(heap)
        while heap[0][0] != _NO_MERGE:
            _, pos, rule = heapq.heappop(heap)
            if rules[pos] != rule:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = int(self.merged[rule]), None
            rules[pos] = rules[right] = -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = symbols[left] << 32 | symbols[next_pos[left]]
                    rule_index = int(self.pairs.searchsorted(pair))
                    rules[left] = rule_index if self.pairs[rule_index] == pair else -1
                    heapq.heappush(
                        heap, (int(self.ranks[rules[left]]), left, rules[left])
                    )
        return np.array([symbol for symbol in symbols if symbol is not None])

    def _rules_at(
        self, symbols: np.ndarray, sequence_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        is_pair = (next_positions > positions) & (
            sequence_ids[next_positions] == sequence_ids[positions]
        )
        return np.where(
            is_pair, self._rules(symbols[positions], symbols[next_positions]), -1
        )

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rule index, or -1 if it has none. Index -1 is a sentinel rule that never applies."""
        pairs = left.astype(np.int64) << 32 | right
        rule_indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[rule_indices] == pairs, rule_indices, -1)

    def _token_costs(self, symbols: np.ndarray) -> np.ndarray:
        """Return the token count per symbol: 1 for a piece, or the UTF-8 byte length of an out-of-vocabulary character."""
        is_piece = (symbols > sys.maxunicode) | np.isin(
            symbols, self.known_characters, kind="table"
        )
        return np.where(
            is_piece,
            1,
            np.searchsorted([0x80, 0x800, 0x10000], symbols, side="right") + 1,
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces, a boundary no piece crosses. Return the pre-tokens and per-text offsets."""
    text_bytes = (
        pc.replace_substring(texts, _SPACE_MARK, " ")
        .cast(pa.large_binary())
        .to_pylist()
    )
    prefixed = [b" " + text if text else b"" for text in text_bytes]
    data = np.frombuffer(b"".join(prefixed), dtype=np.uint8)
    text_starts = ragged.lengths_to_offsets(np.array([len(text) for text in prefixed]))
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ragged.flag_run_starts(is_space), True)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens, np.searchsorted(boundaries, text_starts)


def _to_code_points(strings: pa.Array) -> Ragged:
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    lengths = pc.utf8_length(strings).to_numpy()
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), dtype="<i4"),
        ragged.lengths_to_offsets(lengths),
    )
