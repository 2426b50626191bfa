"""Encoding of texts as token ids with a ``tokenizers`` vocabulary. Runs in Python workers."""

import json
from contextlib import suppress
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenization regex, and the printable bytes that map to themselves in the vocabulary.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE vocabularies use ``tiktoken``, which produces the same ids in a quarter of
    the time. As in ``tokenizers``, a special token that appears literally in a text gets its special id.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._fast = _to_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text."""
        if self._fast is not None:
            # tiktoken's regex engine fails on a million consecutive whitespace characters.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level(config):
        return None
    vocab = config["model"]["vocab"]
    unprintable_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    to_latin1 = {0x100 + index: value for index, value in enumerate(unprintable_bytes)}
    byte_tokens = [chr(code) for code in (*_VISIBLE_BYTES, *to_latin1)]
    merged_tokens = [
        "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
    ]
    # tiktoken uses a token's id as its merge rank, so ids must follow merge order.
    if not all(token in vocab for token in byte_tokens) or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    ranks = {
        token.translate(to_latin1).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and all(token["special"] for token in added_tokens)
    )
