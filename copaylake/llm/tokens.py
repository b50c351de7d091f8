"""Encode text to token ids using a ``tokenizers`` file and a bounded word cache."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from copaylake.llm.batches import (
    encode_by_word,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)

_CACHE_BYTES = 2**25
# Bytes of text per tokenizer call. The tokenizer needs about 100 times this much memory.
_ENCODED_BYTES = 2**17
_SPACES = " \t\n\r"
_PUNCTUATION = '.,;:!?")#$%&*'


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Most words in a corpus are repeats. If the tokenizer drops whitespace and splits on punctuation,
    each word is encoded once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._can_cut = self._word_bounds()
        if not self._treats_words_alone():
            self._can_cut[:] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_word(texts, self._can_cut, self._look_up)

    def _word_bounds(self) -> np.ndarray:
        can_split = np.zeros((256, 256), bool)
        can_split[:, list(_SPACES.encode())] = True
        can_split[
            np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
        ] = True
        for token in self._tokenizer.get_added_tokens_decoder().values():
            token_bytes = list(token.content.encode())
            can_split[token_bytes[:-1], token_bytes[1:]] = False
        return can_split

    def _treats_words_alone(self) -> bool:
        sample = "".join(
            f"It's one{sep}two{sep}{sep} 34{sep}\n" for sep in _SPACES + _PUNCTUATION
        )
        return (
            self._plain_ids(sample)
            == self._plain_ids(sample.strip())
            == self.encode(pa.array([sample]))[0].as_py()
        )

    def _plain_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            retained_slice = slice(len(self._words) * 3 // 4)
            self._words, self._ids = (
                self._words[retained_slice],
                self._ids[retained_slice],
            )
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        is_alpha = np.array(
            pc.utf8_is_alpha(pc.ascii_ltrim(words.cast(pa.large_string()), _SPACES))
        )
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode_apart),
        ):
            miss_indices = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            uncached_words = words.take(miss_indices).cast(pa.large_string())
            encoded = [
                encode(uncached_words[word_slice].to_pylist())
                for word_slice in iter_slices(uncached_words, _ENCODED_BYTES)
            ]
            self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
            self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode the words as one string (twice as fast) if the ids mark word endings, otherwise separately."""
        if self._can_cut.any():
            ids = np.array(self._plain_ids(" ".join(words)), np.uint32)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return to_list_array(np.append(0, word_ends), ids)
        return self._encode_apart(words)

    def _encode_apart(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            lengths_to_offsets(lengths), np.array(encoding.ids, np.uint32)
        )


def distribute_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], CachingTokenizer]:
    """Broadcast a tokenizer file from the driver and return a function that loads it on executors."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def load_tokenizer() -> CachingTokenizer:
        # Python workers reuse broadcast values across tasks, so storing the tokenizer here keeps its cache warm.
        if "tokenizer" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["tokenizer"] = CachingTokenizer(
                tokenizer_broadcast.value["definition"]
            )
        return tokenizer_broadcast.value["tokenizer"]

    return load_tokenizer
