"""Reading tokenizer files, and byte-level BPE inside tasks."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE splits a text into words before it merges bytes.
_SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# A vocabulary writes these bytes as themselves, and the others as the code points from 256 on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_tokenizer(path: str | os.PathLike | None, default_name: str) -> bytes:
    """A tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names.

    It is read where the job starts and sent to the executors, which need not see the path.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class ByteBpe:
    """A byte-level BPE file of the tokenizers library, giving the ids that this library gives.

    tiktoken does the merging, about three times as fast. It merges in the order of the ids, so a
    file that orders its merges otherwise, or that normalizes text, is refused.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        self._json = read_tokenizer(path, "byte_bpe_50k.json").decode()
        spec = json.loads(self._json)
        if not _is_supported_bpe(spec):
            raise ValueError(
                "not a plain byte-level BPE whose ids follow the order of its merges"
            )
        others = enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
        to_bytes = dict(others)
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ranks = {
            token.translate(to_bytes).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self._specials
        }

    def encode(self, text: str, special_tokens: bool = True) -> np.ndarray:
        """A text's ids. Without ``special_tokens``, their strings are encoded as ordinary text."""
        allowed = "all" if special_tokens else set()
        try:
            ids = self._fast.encode_to_numpy(
                text, allowed_special=allowed, disallowed_special=()
            )
        except ValueError:
            # tiktoken's pattern matcher gives up on a run of about a million blanks.
            self._thorough.encode_special_tokens = not special_tokens
            ids = self._thorough.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, np.int32)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._specials,
        )

    @cached_property
    def _thorough(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)


def _is_supported_bpe(spec: dict) -> bool:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or splitter.get("type") != "ByteLevel"
        or spec["normalizer"]
    ):
        return False
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    splits_words = splitter.get("use_regex", True) and not splitter["add_prefix_space"]
    return splits_words and merged == sorted(merged)
