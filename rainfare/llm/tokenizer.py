"""Encode texts with a pretrained tokenizer on executors, caching token IDs per word to avoid repeated work."""

import hashlib
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache, partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rainfare.llm.batches import to_binary_array, flatten_bytes, flatten_lists

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Every call rehashes the word cache, so callers amortise that cost by passing this much text at a time.
ENCODING_CHUNK_BYTES = 6 * 2**20

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 2000

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Word-terminating punctuation, the ASCII lowercase bit, and the first non-ASCII byte value.
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@[]'
_LOWER_CASE, _ASCII_END = 0x20, 0x80

_PLAIN_WORD = re.compile(" [a-zß-öø-ÿ]+")
_PROBE_TEXT = "It's  4 o'clock in the U.S.A.\nNew York, of the\n\nworld:\n    élan 1 000 \n- (x) ;\r\nend of it, e.g.!\n"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, shipped to executors in the task closure."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file from ``directory`` or $TOKENIZER_DIR."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"a tokenizer file must end in .json or .model: {name}")
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint of the library name, library version and file contents."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()


class Encoder:
    """Encode texts to the same token IDs as the library, without added special tokens, truncation or padding.

    Most tokenizers never merge characters across the last space or newline before a word, or merge a letter with
    trailing punctuation. Texts can then be split at those boundaries and encoded through a bounded word cache. Some
    tokenizers also ignore case and the type of leading whitespace, so folding both reduces the number of cache
    entries. A probe text detects which optimisations apply; if none does, texts are encoded whole.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        self._ends_word = np.isin(np.arange(256), list(_PUNCTUATION))
        if vocabulary.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=vocabulary.content)
            self.size = processor.vocab_size()
            self._ask = lambda texts: processor.encode(texts, num_threads=1)
        else:
            # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.size = tokenizer.get_vocab_size()
            self._ask = partial(
                _encode_texts, tokenizer, _build_plain_word_char_map(tokenizer)
            )
            # Added tokens must not be split, and whitespace before one is encoded as if the text ended there.
            for added_token in tokenizer.get_added_tokens_decoder().values():
                self._starts_word[added_token.content.encode()[0]] = False
                self._ends_word[list(added_token.content.encode())] = False
        self.by_word = self._passes_probe(folding=True) or self._passes_probe(
            folding=False
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets. ``texts`` must not contain nulls."""
        return (
            self._encode_words(texts)
            if self.by_word
            else flatten_lists(self._encode_each(texts))
        )

    def _passes_probe(self, folding: bool) -> bool:
        self._folding = folding
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )
        return (
            self._encode_words(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._ask([_PROBE_TEXT])[0]
        )

    def _cut_into_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        separators = separators[
            self._starts_word[data[separators + 1]] & ~is_boundary[separators + 1]
        ]
        is_letter = (data | _LOWER_CASE) - ord("a") < 26
        after_letters = np.flatnonzero(is_letter[:-1] > is_letter[1:]) + 1
        is_boundary[separators] = is_boundary[
            after_letters[self._ends_word[data[after_letters]]]
        ] = True
        if self._folding:
            data = data.copy()
            data[separators] = ord(" ")
            # Only lowercase an initial followed by ASCII: some combining marks compose only with the lowercase form.
            initials = separators[is_letter[separators + 1]] + 1
            data[
                initials[data.take(initials + 1, mode="clip") < _ASCII_END]
            ] |= _LOWER_CASE
        return data, np.flatnonzero(is_boundary)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        data, boundaries = self._cut_into_words(data, offsets)

        # Put cached words first so they keep their dictionary indices and new words are appended.
        num_cached = len(self._words)
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, to_binary_array(data, boundaries)])
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_each(encoded.dictionary[num_cached:].cast(pa.string())),
            ]
        )
        word_indices = encoded.indices.to_numpy()[num_cached:]
        self._remember(encoded.dictionary, ids, word_indices)
        flat_ids, word_offsets = flatten_lists(ids.take(word_indices))
        return flat_ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _remember(
        self, words: pa.Array, ids: pa.Array, used_indices: np.ndarray
    ) -> None:
        """Update the cache, evicting the least recently used words and any over the length limit."""
        is_used = np.zeros(len(words), bool)
        is_used[used_indices] = True
        keep_indices = np.concatenate(
            [np.flatnonzero(is_used), np.flatnonzero(~is_used)]
        )[:_MAX_CACHED_WORDS]
        keep_indices = keep_indices[
            pc.binary_length(words).to_numpy()[keep_indices] <= _MAX_CACHED_WORD_LENGTH
        ]
        self._words, self._ids = words.take(keep_indices), ids.take(keep_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts) + 1, _WORDS_PER_CALL)
        )
        return pa.concat_arrays(
            [
                pa.array(self._ask(batch.to_pylist()), self._ids.type)
                for batch in batches
            ]
        )


def _build_plain_word_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map plain-word characters to their normalised, pre-tokenized form. Empty if plain words could be split."""

    def pre_tokenize(word: str) -> list[str]:
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return (
            [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)]
            if tokenizer.pre_tokenizer
            else []
        )

    words = {
        code: pre_tokenize(f" x{chr(code)}")
        for code in range(256)
        if _PLAIN_WORD.fullmatch(f" {chr(code)}")
    }
    added_tokens = [
        f" {token.content.strip()}"
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(len(word) != 1 for word in words.values()) or any(
        map(_PLAIN_WORD.fullmatch, added_tokens)
    ):
        return {}
    [prefix] = pre_tokenize(" x")
    return {ord(" "): prefix.removesuffix("x")} | {
        code: word.removeprefix(prefix) for code, [word] in words.items()
    }


def _encode_texts(
    tokenizer: Tokenizer, spelling: dict[int, str], texts: list[str]
) -> list[list[int]]:
    """Encode texts, passing plain words directly to the model, which is three times as fast as the full pipeline."""
    plain_mask = [spelling and _PLAIN_WORD.fullmatch(text) for text in texts]
    tokenize = tokenizer.model.tokenize
    fallback_texts = [
        text for text, is_plain in zip(texts, plain_mask, strict=True) if not is_plain
    ]
    encodings = iter(
        tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
    )
    return [
        (
            [token.id for token in tokenize(text.translate(spelling))]
            if is_plain
            else next(encodings).ids
        )
        for text, is_plain in zip(texts, plain_mask, strict=True)
    ]


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder, so later tasks reuse it and its word cache."""
    return Encoder(vocabulary)
