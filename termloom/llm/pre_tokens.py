"""Pre-tokenization: split texts into the segments within which BPE merges are applied."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from termloom.llm.batches import lengths_to_offsets

# Pre-tokenization regex for byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0, which tiktoken and tokenizers treat as unassigned.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_CODE_POINTS).split()) + "]"
)
_NONCHARACTER = "\uffff"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def pre_tokenize(texts: Sequence[str], pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` as one flat binary array, along with each text's offsets into it.

    Letters and digits follow Unicode 16.0, even if the ``regex`` package supports a newer version.
    """
    compiled_pattern = regex.compile(pattern)

    def split_with_masking(text: str) -> list[str]:
        masked = pc.replace_substring_regex(
            text, _NEWER_CHARACTER, _NONCHARACTER
        ).as_py()
        return [
            text[match.start() : match.end()]
            for match in compiled_pattern.finditer(masked)
        ]

    has_newer_chars = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _NEWER_CHARACTER
    ).to_pylist()
    pre_tokens_per_text = [
        pa.array(
            (
                split_with_masking(text)
                if needs_masking
                else compiled_pattern.findall(text, concurrent=False)
            ),
            pa.binary(),
        )
        for text, needs_masking in zip(texts, has_newer_chars)
    ]
    return pa.concat_arrays(pre_tokens_per_text), lengths_to_offsets(
        [len(pre_tokens) for pre_tokens in pre_tokens_per_text]
    )
