"""Fast corpus-scale tokenization using a ``tokenizers`` definition file."""

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from martwright.llm.arrays import flatten_bytes, mix64, sizes_to_offsets, expand_ranges
from martwright.llm.frames import broadcast, apply_text_udf

# The cache uses at most 64 MiB per worker.
_CACHE_SLOTS = 1 << 20
_KEY_BYTES = 24
_ID_BYTES = 40
_WORD_BATCH_SIZE = 256
_IS_LETTER = np.array(
    [chr(code).isascii() and chr(code).isalpha() for code in range(256)]
)
_PROBE_TEXT = " One word,  two\twords.\n\nIt's 3.14, e.g. naïve... Straße (ok). "


class Encoder:
    """Tokenizer that encodes each text as packed little-endian token ids of type ``id_type``.

    A BPE model with an end-of-word suffix spends nearly all its time re-tokenizing repeated words.
    For these models, each worker caches the token ids per word, which produces identical output.
    All other models tokenize the full text.
    """

    def __init__(self, path: str | os.PathLike):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

    def __getstate__(self) -> dict:
        """Pickle only the configuration; each worker builds its own tokenizer and cache."""
        return {
            name: vars(self)[name]
            for name in ("_definition", "vocabulary_size", "id_type")
        }

    def ids(self, spark: SparkSession, end_id: int) -> Column:
        """Return the packed token ids of ``text`` plus ``end_id``, treating null as empty."""
        if not 0 <= end_id < self.vocabulary_size:
            raise ValueError(f"end_id {end_id} is not in the vocabulary")
        encoder_bc = broadcast(spark, self)
        end_bytes = np.array(end_id, self.id_type).tobytes()

        def encode(texts: pa.Array) -> pa.Array:
            return pa.array([ids + end_bytes for ids in encoder_bc.value.encode(texts)])

        return apply_text_udf(encode, "binary")

    def lengths(self, spark: SparkSession) -> Column:
        """Return the token count of ``text``, treating null as empty."""
        encoder_bc = broadcast(spark, self)
        bytes_per_id = self.id_type.itemsize

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(ids) // bytes_per_id for ids in encoder_bc.value.encode(texts)]
            )

        return apply_text_udf(count_tokens, "long")

    def encode(self, texts: pa.LargeBinaryArray) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids, without adding special tokens."""
        return (
            self._encode_whole(texts)
            if self._word_ends is None
            else self._encode_words(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ends(self) -> np.ndarray | None:
        """Mask of end-of-word token ids, or None if words cannot be encoded independently."""
        config = json.loads(self._definition)
        suffix = config["model"].get("end_of_word_suffix")
        added_tokens = [token["content"] for token in config["added_tokens"]]
        text = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        probe = pa.array([text], pa.large_binary())
        words = [
            text[start:end]
            for start, end in zip(*_find_word_boundaries(*flatten_bytes(probe)))
        ]
        per_word_ids = self._encode_whole(pa.array(words, pa.large_binary()))
        encodings_match = [b"".join(per_word_ids)] == self._encode_whole(probe)
        if not (suffix and encodings_match) or config["model"].get("dropout"):
            return None
        is_word_end = np.zeros(self.vocabulary_size, bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            is_word_end[token_id] = token.endswith(suffix)
        return is_word_end

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache(self.id_type)

    def _ids_of(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self.id_type)

    def _encode_whole(self, texts: pa.LargeBinaryArray) -> list[bytes]:
        return [
            self._ids_of(text.decode(errors="replace")).tobytes()
            for text in texts.to_pylist()
        ]

    def _encode_words(self, texts: pa.LargeBinaryArray) -> list[bytes]:
        data, offsets = flatten_bytes(texts)
        starts, ends = _find_word_boundaries(data, offsets)
        ids, counts = self._cache.ids(data.tobytes(), starts, ends, self._tokenize)
        token_offsets = sizes_to_offsets(counts)[np.searchsorted(starts, offsets)]
        return [ids[start:end].tobytes() for start, end in pairwise(token_offsets)]

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids from the underlying tokenizer."""
        unique_words, ids_by_word = set(words), {}
        alpha_words = {
            word for word in unique_words if word.decode(errors="replace").isalpha()
        }
        for group, split in (
            (alpha_words, self._split_at_marks),
            (unique_words - alpha_words, self._split_by_word),
        ):
            remaining = iter(group)
            while batch := list(islice(remaining, _WORD_BATCH_SIZE)):
                ids, ends = split(batch)
                packed, offsets = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
                ids_by_word.update(
                    zip(batch, [packed[start:end] for start, end in pairwise(offsets)])
                )
        return [ids_by_word[word] for word in words]

    def _split_at_marks(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Split on end-of-word tokens (one per alphabetic word) to avoid tracking offsets."""
        ids = self._ids_of(b" ".join(words).decode())
        ends = np.flatnonzero(self._word_ends[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._split_by_word(words)

    def _split_by_word(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded_words = [word.decode(errors="replace") for word in words]
        encoded = self._tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoded.word_ids, np.arange(len(words)), "right")
        return np.array(encoded.ids, self.id_type), ends


class _WordCache:
    """Fixed-size, direct-mapped cache from words to their token ids.

    Each slot stores the full word, so hash collisions cannot cause false hits. Entries too large
    for a slot are never cached.
    """

    def __init__(self, id_type: np.dtype):
        self._id_type = id_type
        self._room = _ID_BYTES // id_type.itemsize
        self._slots = np.zeros(_CACHE_SLOTS, f"V{_KEY_BYTES + _ID_BYTES}")
        self._masks = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * 255).view(np.uint64)

    def ids(
        self, content: bytes, starts: np.ndarray, ends: np.ndarray, tokenize: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts for the given word spans."""
        key_fits = ends - starts < _KEY_BYTES
        keys = self._keys(content, starts, (ends - starts) * key_fits)
        slots = (
            mix64(mix64(keys[:, 0] + mix64(keys[:, 1])) + keys[:, 2]) % _CACHE_SLOTS
        ).view(np.int64)
        rows = self._slots.take(slots)
        cached_keys, cached_counts, cached_ids = self._fields(rows)
        key_diff = cached_keys ^ keys
        is_hit = key_fits & (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2] == 0)

        misses = np.flatnonzero(~is_hit)
        miss_spans = zip(starts[misses].tolist(), ends[misses].tolist())
        packed = tokenize([content[start:end] for start, end in miss_spans])
        counts = cached_counts * is_hit
        hit_ids = cached_ids[
            np.arange(self._room - 1, dtype=counts.dtype) < counts[:, None]
        ]
        counts = counts.astype(np.int64)
        counts[misses] = [len(ids) // self._id_type.itemsize for ids in packed]
        ids = np.empty(counts.sum(), self._id_type)
        from_cache = np.repeat(is_hit, counts)
        ids[from_cache], ids[~from_cache] = hit_ids, np.frombuffer(
            b"".join(packed), ids.dtype
        )

        to_cache = misses[key_fits[misses] & (counts[misses] < self._room)]
        cached_keys[to_cache], cached_counts[to_cache] = (
            keys[to_cache],
            counts[to_cache],
        )
        word_idx, token_idx = expand_ranges(np.zeros_like(to_cache), counts[to_cache])
        cached_ids[to_cache[word_idx], token_idx] = ids[
            sizes_to_offsets(counts)[to_cache[word_idx]] + token_idx
        ]
        self._slots[slots[to_cache]] = rows[to_cache]
        return ids, counts

    def _keys(
        self, content: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Pack each word's zero-padded bytes and a trailing length byte into three uint64s."""
        padded = content + bytes(_KEY_BYTES)
        sliding_view = np.ndarray(len(content), f"V{_KEY_BYTES}", padded, strides=(1,))
        keys = sliding_view[starts].view(np.uint64).reshape(-1, 3) & self._masks.take(
            lengths, 0
        )
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def _fields(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the key, token count and token ids of the given cache rows."""
        matrix = rows.view(np.uint8).reshape(-1, rows.itemsize)
        values = matrix[:, _KEY_BYTES:].view(self._id_type)
        return matrix[:, :_KEY_BYTES].view(np.uint64), values[:, 0], values[:, 1:]


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split on spaces, tabs and newlines, and before a period or comma that follows a letter."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & (data != ord("\n")) & (data != ord("\t"))
    is_boundary = in_word[1:] != in_word[:-1]
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[offsets] = is_boundary[punct_idx[_IS_LETTER[data[punct_idx - 1]]]] = (
        True
    )
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )
