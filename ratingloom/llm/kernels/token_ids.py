"""Encode text to token ids using a ``tokenizers`` JSON definition."""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Split pattern of the byte-level pre-tokenizer. BPE merges only apply within each piece.
BYTE_LEVEL_PIECES = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# Characters that the tiktoken and tokenizers regex engines may handle differently: control characters and
# characters added in recent Unicode versions.
UNUSUAL_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\p{Cf}\t\n\r]"
# tiktoken hits its backtracking limit on very long whitespace runs. Only texts above this length can contain one.
SAFE_LENGTH = 500_000
LONG_BLANK = re.compile(r"\s{1000}")


class TokenEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    For plain byte-level BPE, tiktoken produces the same ids from the same vocabulary several times faster,
    so it is used for compatible texts. Other texts and tokenizer types fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._ranks = _merge_ranks(config)
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens") or []
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, treating nulls as empty strings."""
        texts = texts.fill_null("")
        for text, is_tiktoken_compatible in zip(
            texts.to_pylist(), self._are_ordinary(texts)
        ):
            if is_tiktoken_compatible and (
                len(text) <= SAFE_LENGTH or not LONG_BLANK.search(text)
            ):
                yield self._fast.encode_to_numpy(text, disallowed_special=())
            else:
                yield np.array(
                    self._general.encode(text, add_special_tokens=False).ids,
                    dtype=np.uint32,
                )

    def _are_ordinary(self, texts: pa.Array) -> np.ndarray:
        if self._ranks is None:
            return np.zeros(len(texts), dtype=bool)
        fallback_patterns = [
            UNUSUAL_CHARACTER,
            *(rf"\Q{token}\E" for token in self._added_tokens),
        ]
        return ~np.asarray(pc.match_substring_regex(texts, "|".join(fallback_patterns)))

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=BYTE_LEVEL_PIECES,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        return None

    # The tokenizer file stores printable bytes as is and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), start=0x100)
    )
    alphabet = [chr(codepoint) for codepoint in (*printable, *codepoint_to_byte)]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocab = model["vocab"]
    if not all(char in vocab for char in alphabet) or np.any(
        np.diff([*map(vocab.get, merged_tokens)]) <= 0
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in (*alphabet, *merged_tokens)
    }
