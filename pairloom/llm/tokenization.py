"""Load public tokenizer files and encode full texts inside Spark tasks."""

import hashlib
import json
import os
import re
from importlib import metadata
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from pairloom.llm.common.batches import (
    binary_array,
    counts_to_offsets,
    concat_text_bytes,
    list_array,
)

MAX_FILE_BYTES = 256 * 2**20
MAX_REMEMBERED_CHUNKS = 1_500_000
SLICE_BYTES = 2 * 2**20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CHUNKS_PER_CALL = 32


class Tokenizer:
    """Wrapper for a ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) file.

    Token IDs match the underlying library, with no special tokens added, truncation or padding.
    The file is read on construction, so it only needs to exist on that machine. Broadcast the
    instance so that each Python worker loads the vocabulary once.
    """

    def __init__(self, path: str | os.PathLike):
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is not one of {', '.join(_LIBRARIES)}")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        self.library = _LIBRARIES[path.suffix]
        self.content = path.read_bytes()
        self._encoder = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_encoder": None}

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "Tokenizer":
        """Load ``file_name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], file_name))

    @property
    def version(self) -> str:
        """SHA-256 digest of the tokenizer file and its library version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Texts must be non-null."""
        if self._encoder is None:
            self._encoder = self._load()
        return self._encoder(texts)

    def _load(self):
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _flatten(
                model.encode(_decode_texts(texts), num_threads=1)
            )
        # Disable library parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        if _ChunkEncoder.suits(json.loads(self.content)):
            return _ChunkEncoder(model)
        return lambda texts: _flatten(
            [
                model.encode(text, add_special_tokens=False).ids
                for text in _decode_texts(texts)
            ]
        )


class _ChunkEncoder:
    """Byte-level BPE encoder that caches token IDs per chunk to avoid re-encoding repeated words.

    The ByteLevel pre-tokenizer uses a fixed regex that always splits before a space followed by a
    visible character, and between a letter and punctuation. Chunking at those boundaries does not
    change the token IDs, and most chunks are cache hits.
    """

    @staticmethod
    def suits(settings: dict) -> bool:
        """Return whether the tokenizer splits only on that regex and preserves every byte."""
        pre_tokenizer = settings["pre_tokenizer"] or {}
        model = settings["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            settings["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(model.get(option) for option in unsupported_options)
            and set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
            <= model["vocab"].keys()
            and all(
                re.fullmatch(r"<[\w|/]+>", token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in settings["added_tokens"]
            )
        )

    def __init__(self, model):
        self.model = model
        byte_lengths = {
            token_id: len(token) for token, token_id in model.get_vocab().items()
        }
        for token_id, added_token in model.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(added_token.content.encode())
        self.token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self.chunks = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.uint32()))

        # Boundary lookup tables, indexed by pairs of adjacent bytes. 0xC2 and 0xE1 to 0xE3 may
        # start Unicode whitespace and "<" may start an added token, so they are excluded.
        self.opens_word = np.zeros((256, 256), bool)
        self.opens_word[ord(" "), 0x21:] = True
        self.opens_word[ord(" "), [ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False
        self.closes_word = np.zeros((256, 256), bool)
        letters = [byte for byte in range(128) if chr(byte).isalpha()]
        self.closes_word[np.ix_(letters, list(b".,;:!?\n"))] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, text_offsets = concat_text_bytes(texts)
        data = np.frombuffer(raw, np.uint8)
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(byte_pairs)] = self.opens_word.ravel()[byte_pairs]
        is_boundary[1 : len(byte_pairs) + 1] |= self.closes_word.ravel()[byte_pairs]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        dict_encoded = binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if len(self.chunks) > MAX_REMEMBERED_CHUNKS:
            # Frequent words are cached early, so keep the older half and evict the rest.
            keep_count = MAX_REMEMBERED_CHUNKS // 2
            self.chunks, self.ids = self.chunks[:keep_count], self.ids[:keep_count]
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        input_indices = pc.index_in(self.chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(
            len(cache_misses)
        )
        self.ids = pa.concat_arrays([self.ids, self._encode(cache_misses)])
        self.chunks = pa.concat_arrays([self.chunks, cache_misses])
        return self.ids.take(cache_indices)

    def _encode(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in batches, then split the IDs per chunk using token byte lengths."""
        strings = _decode_texts(chunks)
        batches = ([list(batch)] for batch in batched(strings, _CHUNKS_PER_CALL))
        options = {"is_pretokenized": True, "add_special_tokens": False}
        ids, _ = _flatten(
            [self.model.encode_batch_fast(batch, **options)[0].ids for batch in batches]
        )
        chunk_offsets = counts_to_offsets([len(string.encode()) for string in strings])
        return list_array(
            ids,
            np.searchsorted(counts_to_offsets(self.token_bytes[ids]), chunk_offsets),
        )


def _decode_texts(texts: pa.Array) -> list[str]:
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [raw.decode(errors="replace") for raw in raw_texts]


def _flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), counts_to_offsets(
        [len(x) for x in lists]
    )
