"""Tokenisation with public vocabularies. Each text's ids are packed into one binary value that Spark copies in bulk."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm.ragged import Ragged, lengths_to_bounds, iter_slices
from fitloom.llm.words import Words, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
EOS_TOKEN_ID = 1
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# ASCII and Latin-1 letters, and the trailing punctuation allowed after an alphabetic word.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?")#$%&*'

_MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 500

Loaded = TypeVar("Loaded")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_loader(load: Callable[..., Loaded], *paths: str) -> Callable[[], Loaded]:
    """Broadcast the files and return a lazy getter for ``load(*contents)``. Executors need no access to the paths.

    Python workers reuse broadcasts across tasks, so the loaded vocabulary and its word cache are reused too.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"files": [Path(path).read_bytes() for path in paths]}
    )

    def get_resource() -> Loaded:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = load(*broadcast.value["files"])
        return broadcast.value["loaded"]

    return get_resource


def broadcast_encoder(
    tokenizer_file: str | None = None,
) -> Callable[[], Callable[[pa.Array], Ragged]]:
    """Return a getter for a tokenizer file's `text_encoder`, loaded once per worker via `broadcast_loader`."""
    return broadcast_loader(
        text_encoder, tokenizer_file or resolve_vocabulary_path(DEFAULT_VOCABULARY)
    )


class CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    Most words in a corpus are repeats, so this is several times faster than encoding full texts.
    """

    def __init__(self, encode_batch: Callable[[list[str]], list[list[int]]]):
        self._encode_all = encode_batch
        self._slots: dict[str, int] = {}
        self._ids = Ragged.from_lists([], TOKEN_ID_DTYPE)

    def __call__(self, words: Words) -> Ragged:
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._slots.get, unique_words, repeat(-1)), np.int64)
        is_new = slots < 0
        new_words = unique_words[is_new].tolist()
        slots[is_new] = len(self._slots) + np.arange(len(new_words))
        ids_by_slot = self._extended(new_words)
        if len(self._slots) < _MAX_CACHED_WORDS:
            self._slots.update(zip(new_words, slots[is_new].tolist()))
            self._ids = ids_by_slot
        return words.codes.expand(ids_by_slot.take(slots))

    def _extended(self, new_words: list[str]) -> Ragged:
        parts = [self._ids]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            parts.append(
                Ragged.from_lists(
                    self._encode_all(new_words[start : start + _WORDS_PER_CALL]),
                    TOKEN_ID_DTYPE,
                )
            )
        lengths = np.concatenate([part.lengths for part in parts])
        return Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_bounds(lengths)
        )


def text_encoder(definition: bytes) -> Callable[[pa.Array], Ragged]:
    """Build a function that encodes texts as token ids, without special tokens, from a ``tokenizers`` JSON file.

    If the tokenizer ignores case and whitespace and splits letters from punctuation, a text's ids are those of its
    pre-tokens, so only distinct pre-tokens need encoding. Probe texts determine whether this fast path applies.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cached_encoder = CachedWordEncoder(_make_pre_token_encoder(tokenizer))

    def encode_full(texts: pa.Array) -> Ragged:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return Ragged.from_lists(
            [encoding.ids for encoding in encodings], TOKEN_ID_DTYPE
        )

    def encode_cached(texts: pa.Array) -> Ragged:
        vocabulary, codes = split_words(texts)
        return codes.expand(cached_encoder(_pre_tokenise(vocabulary)))

    added_tokens = [
        f"x{token.content}x" for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array(
        [
            " Two  words,\n\tthen 3\x0b\x0cmore\r\n",
            _LETTERS + _PUNCTUATION,
            *_LETTERS,
            *added_tokens,
        ]
    )
    return (
        encode_cached
        if np.array_equal(encode_cached(probe).values, encode_full(probe).values)
        else encode_full
    )


def tokenise_batches(
    batches: Iterable[pa.RecordBatch], encode: Callable[[pa.Array], Ragged], end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``ids``: its token ids plus ``end_id``, as `TOKEN_ID_DTYPE` bytes. Null counts as empty."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            ids = encode(batch["text"][rows].fill_null(""))
            ids_with_eos = Ragged(
                np.insert(ids.values, ids.bounds[1:], end_id),
                lengths_to_bounds(ids.lengths + 1),
            )
            yield batch[rows].drop_columns("text").append_column(
                "ids", ids_with_eos.to_binary()
            )


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


def _pre_tokenise(words: pa.Array) -> Words:
    """Split alphabetic words into lowercased letters and trailing punctuation. Other words are left unchanged."""
    letters, punctuation = pc.extract_regex(
        words, f"^(?P<a>[{_LETTERS}]+)(?P<b>[{_PUNCTUATION}]*)$"
    ).flatten()
    return split_words(
        pc.coalesce(
            pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " "), words
        )
    )


def _make_pre_token_encoder(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], list[list[int]]]:
    """Build a batch encoder for pre-tokens.

    Lowercase alphabetic ones go directly to the tokenizer's model, as normalising and splitting would cost far more.
    """
    letters = frozenset(_LETTERS.lower())
    model_tokenize = tokenizer.model.tokenize
    translation_table = {
        ord(letter): "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
        for letter in (letters if tokenizer.pre_tokenizer else ())
    }

    def encode(pre_token: str) -> list[int]:
        if letters.issuperset(pre_token):
            return [
                token.id
                for token in model_tokenize(pre_token.translate(translation_table))
            ]
        return tokenizer.encode(pre_token, add_special_tokens=False).ids

    return lambda pre_tokens: list(map(encode, pre_tokens))
