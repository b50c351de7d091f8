"""SentencePiece encoding with a batched Viterbi search, and decoding back to text.

Texts are split into words at byte pairs that occur in no piece, so no valid segmentation is lost.
The distinct words in a batch are grouped by length, and the lattice search is vectorized over each
group, one byte per step. With a BPE model, two pieces may be adjacent only if the model's merges
would produce that pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from copaylake.llm.batches import (
    WORD_SLICE_BYTES,
    make_batched_udf,
    get_bytes_and_offsets,
    encode_by_word,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from copaylake.llm.columns import text_or_empty
from copaylake.llm.piece_merges import KEY_BASE, Merges, NeighbourTest, piece_key

_SPACE_MARK = "▁"
# Score penalty for byte-fallback tokens, relative to the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A SentencePiece vocabulary with byte fallback, stored as arrays for vectorized lookups.

    ``keys`` holds the sorted piece hashes, with ``ids`` and ``scores`` as parallel arrays.
    ``spellings`` maps each id to its bytes, and ``can_cut`` marks the byte pairs that occur in no piece.
    ``merges`` is set only for BPE models.
    """

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    spellings: pa.Array
    can_cut: np.ndarray
    longest: int
    merges: Merges | None

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Its normalization rules are skipped to keep decoding lossless.

        A unigram model's scores are log-probabilities and are used as is. A BPE model stores merge ranks
        instead. These allow exactly one segmentation per word without unnecessary byte fallback, and its
        ids match those produced by the model's merges. The exception is a literal U+2581 in the input,
        which is preserved as fallback bytes, whereas SentencePiece would treat it as a space.
        """
        processor = SentencePieceProcessor(model_file=path)
        all_ids = range(processor.get_piece_size())
        byte_ids = [id_ for id_ in all_ids if processor.is_byte(id_)]
        if len(byte_ids) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it can't encode every text"
            )
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = [
            id_
            for id_ in all_ids
            if not any(check(id_) for check in special_token_checks)
        ]

        pieces = [""] * len(all_ids)
        for id_ in piece_ids:
            pieces[id_] = processor.id_to_piece(id_).replace(_SPACE_MARK, " ")
        bytes_by_id = [piece.encode() for piece in pieces]
        for id_ in byte_ids:
            bytes_by_id[id_] = bytes([int(processor.id_to_piece(id_).strip("<>"), 16)])

        scores, merges = np.array(processor.get_score(list(all_ids))), None
        # All-integer scores are BPE merge ranks.
        if (scores == np.round(scores)).all():
            scores, merges = np.zeros(len(all_ids)), Merges.replay(
                pieces, scores.tolist()
            )
            piece_ids = [id_ for id_ in piece_ids if merges.is_formed[id_]]
        scores[byte_ids] = scores[piece_ids].min() - _FALLBACK_PENALTY

        # A single-byte piece overrides the fallback token for that byte.
        id_by_key = dict(
            sorted(
                {
                    piece_key(bytes_by_id[id_]): id_ for id_ in byte_ids + piece_ids
                }.items()
            )
        )
        keys = np.fromiter(id_by_key, np.uint64)
        ids = np.fromiter(id_by_key.values(), np.int32)
        can_cut = np.ones((256, 256), bool)
        for first, second in {
            piece_bytes[i : i + 2]
            for piece_bytes in bytes_by_id
            for i in range(len(piece_bytes) - 1)
        }:
            can_cut[first, second] = False
        return cls(
            keys,
            ids,
            scores[ids],
            pa.array(bytes_by_id),
            can_cut,
            max(map(len, bytes_by_id)),
            merges,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the best-scoring id sequence for each text. As in SentencePiece, non-empty texts get a leading space."""
        texts = texts.cast(pa.string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        return encode_by_word(prefixed_texts, self.can_cut, self._encode_words)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        offsets = lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(offsets, self.spellings.take(valid_ids).fill_null(b"")), b""
        )
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(" ")
                for text in joined.to_pylist()
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        ids_by_end = np.full(len(data), -1, np.int32)
        order = np.argsort(lengths)
        can_follow = self.merges.neighbour_test() if self.merges else None
        for group in np.split(order, np.flatnonzero(run_start_mask(lengths[order])))[
            1:
        ]:
            positions = np.arange(lengths[group[0]])[:, None] + offsets[group]
            ids_by_end[positions] = self._viterbi(data[positions], can_follow)
        is_end = ids_by_end >= 0
        return to_list_array(lengths_to_offsets(is_end)[offsets], ids_by_end[is_end])

    def _viterbi(
        self, words: np.ndarray, can_follow: NeighbourTest | None
    ) -> np.ndarray:
        """Segment equal-length words, one per column. Return the id of the piece ending at each byte, or -1 if none."""
        length, num_words = words.shape
        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_id, backpointers = np.zeros((2, length + 1, num_words), np.int32)
        # Row n holds the rolling hash of the n bytes ending at the current position.
        hashes = np.zeros((min(self.longest, length) + 1, num_words), np.uint64)
        for end in range(1, length + 1):
            max_len = min(self.longest, end)
            hashes[1 : max_len + 1] = (
                hashes[:max_len] * np.uint64(KEY_BASE) + words[end - 1] + 1
            )
            lookup_keys = hashes[max_len:0:-1]
            key_indices = np.searchsorted(self.keys[:-1], lookup_keys)
            path_scores = np.where(
                self.keys[key_indices] == lookup_keys,
                best_scores[end - max_len : end] + self.scores[key_indices],
                -np.inf,
            )
            if can_follow:
                # Single bytes need no adjacency check: they lose ties, so they win only if no longer piece is allowed.
                rows, columns = np.nonzero(path_scores[:-1] > -np.inf)
                starts = end - max_len + rows
                disallowed = (starts > 0) & ~can_follow(
                    last_id[starts, columns], self.ids[key_indices[rows, columns]]
                )
                path_scores[rows[disallowed], columns[disallowed]] = -np.inf
            best_rows = path_scores.argmax(axis=0)
            best_scores[end] = path_scores[best_rows, word_indices]
            last_id[end], backpointers[end] = (
                self.ids[key_indices[best_rows, word_indices]],
                end - max_len + best_rows,
            )

        ids_by_end = np.full(words.shape, -1, np.int32)
        active_words = word_indices
        ends = np.full(num_words, length)
        while len(active_words):
            ids_by_end[ends - 1, active_words] = last_id[ends, active_words]
            ends = backpointers[ends, active_words]
            active_words = active_words[ends > 0]
            ends = ends[ends > 0]
        return ids_by_end


def encode_pieces(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the piece ids of the full ``text``. A null or empty text gives an empty array.

    Rows are encoded independently, with no shuffle. Ties between segmentations are broken in favor of
    the longer last piece.
    """
    encode_udf = make_batched_udf(
        docs_df.sparkSession, model.encode, "array<int>", WORD_SLICE_BYTES
    )
    return docs_df.withColumn("ids", encode_udf(text_or_empty()))


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column that reconstructs the original text exactly from ``ids``.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    return encoded_df.withColumn(
        "decoded",
        make_batched_udf(encoded_df.sparkSession, model.decode, "string")(F.col("ids")),
    )
