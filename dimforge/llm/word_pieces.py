"""Splitting texts for byte-level BPE: words with the space before them, which encode independently."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np

#: The pre-token pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?<=\S) ")


def pieces(text: str) -> list[str]:
    """Cut a text at spaces where the pre-token pattern always cuts.  All but the first piece lost a leading space.

    A pre-token holds a space only at its start or in white space alone.  So a cut before a single space is safe,
    and within a run of spaces only the one after a character other than white space is.
    """
    return _CUT.split(text) if "  " in text else text.split(" ")


class Numbering(dict):
    """Numbers keys in order of first look-up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


@lru_cache(maxsize=2)
def rank_encoding(rank_file: bytes):
    """A tiktoken encoding for the content of a rank file, without special tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def json_tokenizer(tokenizer_file: bytes):
    """A tokenizers tokenizer for the content of its JSON file.  Names of special tokens must hold no white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(tokenizer_file)


@lru_cache(maxsize=2)
def token_lengths(tokenizer_file: bytes) -> np.ndarray:
    """How many bytes of text each token of a byte-level vocabulary stands for."""
    tokenizer = json_tokenizer(tokenizer_file)
    added = {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        # The vocabulary writes each byte as one character.
        lengths[i] = added.get(i, len(token))
    return lengths
