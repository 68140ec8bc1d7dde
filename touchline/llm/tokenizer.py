"""Batch tokenization that splits texts into fragments and encodes each distinct fragment once."""

import os
import re
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from touchline.llm.buffers import to_binary_array, flatten_binary

# Token ids are passed between stages as binary values of packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

MAX_REMEMBERED = 1_200_000
MAX_CACHED_FRAGMENT_BYTES = 48

# ASCII and Latin-1 letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Synthetic text with every kind of fragment boundary, used to check that splitting does not change the token ids.
_PROBE_TEXT = "It's well-known, e.g. X2:\n\n  don't \u00a0 cafe\u0301 été 12 345 <|endoftext|> a_b.\r\nOne.\nEnd\t? "

EncodeFn = Callable[[str], list]


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into word-like fragments, and return the fragments and each text's offsets into them.

    Texts are split between an ASCII letter and an ASCII non-letter, before a space that precedes a word, and
    between a line feed that follows a visible ASCII character and an ASCII letter.
    """
    data, offsets = flatten_binary(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[2:-1] |= (
        (data[:-2].view(np.int8) > 0x20) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    spaces = np.flatnonzero((data[:-1] == 0x20) & ~is_boundary[:-2])
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def is_split_invariant(encode_fn: EncodeFn) -> bool:
    """Check whether encoding the probe text fragment by fragment matches encoding it whole."""
    fragments, _ = split_into_fragments(pa.array([_PROBE_TEXT.encode()]))
    return list(
        chain.from_iterable(map(encode_fn, fragments.cast(pa.string()).to_pylist()))
    ) == encode_fn(_PROBE_TEXT)


class _FragmentCache(dict):
    """Cache of packed token ids by fragment, populated on first lookup."""

    def __init__(self, encode_fn: EncodeFn):
        self.convert = encode_fn

    def __missing__(self, piece: bytes) -> bytes:
        ids = array("I", self.convert(piece.decode("utf-8", "replace"))).tobytes()
        if len(piece) <= MAX_CACHED_FRAGMENT_BYTES:
            self[piece] = ids
        return ids

    def make_room(self) -> None:
        """Evict the newest third of a full cache, since the earliest fragments tend to be the most frequent."""
        for _ in range(
            len(self) - MAX_REMEMBERED * 2 // 3 if len(self) > MAX_REMEMBERED else 0
        ):
            self.popitem()


class FragmentEncoder:
    """Encodes texts as token ids, calling ``encode_fn`` only for fragments that are not cached.

    If ``split_texts`` is false, each text is treated as a single fragment.
    """

    def __init__(self, encode_fn: EncodeFn, split_texts: bool):
        self.remembered = _FragmentCache(encode_fn)
        self.cut = split_texts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offsets."""
        fragments, fragment_offsets = (
            split_into_fragments(texts)
            if self.cut
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = fragments.dictionary_encode()
        self.remembered.make_room()
        packed_ids = list(
            map(
                self.remembered.__getitem__,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        indices = np.insert(
            encoded.indices.to_numpy(), fragment_offsets[1:], len(packed_ids)
        )
        packed_ids.append(array("I", [end_id]).tobytes())
        ids, offsets = flatten_binary(
            pa.array(packed_ids, pa.large_binary()).take(indices), ID_TYPE
        )
        return ids, offsets[fragment_offsets + np.arange(len(fragment_offsets))]


def _infer_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Infer the character mapping equivalent to the tokenizer's preprocessing of plain words, or None if none fits."""

    def preprocess(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "|".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    if not tokenizer.pre_tokenizer or not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    char_mapping = {
        ord(character): preprocess(character) for character in f" {_LETTERS}"
    }
    probes = (_LETTERS, f" {_LETTERS}", f" {_LETTERS[::-1]}")
    return (
        char_mapping
        if all(preprocess(word) == word.translate(char_mapping) for word in probes)
        else None
    )


def load_tokenizer(path: str) -> FragmentEncoder:
    """Load an encoder from a ``tokenizers`` JSON file.

    The encoder adds no special tokens and treats their names as plain text. Plain words go straight to the
    tokenizer's model, because preprocessing costs three times as much as the model itself.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    char_mapping = _infer_char_mapping(tokenizer)
    plain_word_pattern = re.compile(f" ?[{_LETTERS}]{{1,{len(_LETTERS)}}}")

    def encode_text(text: str) -> list[int]:
        if char_mapping and plain_word_pattern.fullmatch(text):
            return [token.id for token in model.tokenize(text.translate(char_mapping))]
        # Set on every call because this setting does not survive pickling.
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids

    return FragmentEncoder(encode_text, is_split_invariant(encode_text))
