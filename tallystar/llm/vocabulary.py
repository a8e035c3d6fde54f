"""Load a byte-level BPE vocabulary from the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import os
import sys
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

from tallystar.llm.bpe import BytePairCodec
from tallystar.llm.pretokenizer import LETTER, NUMBER, OTHER, SPACE

DEFAULT_FILE = "byte_bpe_50k.json"


def load_codec(path: str | None = None) -> BytePairCodec:
    """Load a tokenizer file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Truncation, padding and post-processing are ignored. Settings that would change tokenization raise ``ValueError``.
    """
    return _parse(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
    )


@lru_cache(maxsize=2)
def _parse(text: str) -> BytePairCodec:
    config = json.loads(text)
    _validate_tokenizer_config(config)
    vocab = config["model"]["vocab"]
    byte_decoder = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = {idx: content.encode() for content, idx in added_tokens.items()}
    token_bytes |= {
        idx: bytes(map(byte_decoder.get, token))
        for token, idx in vocab.items()
        if idx not in token_bytes
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return BytePairCodec(
        [token_bytes.get(idx, b"") for idx in range(max(token_bytes) + 1)],
        [(vocab[left], vocab[right]) for left, right in merge_pairs],
        _character_kinds(),
        added_tokens,
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(map(model.get, unsupported_options)),
        "a normalizer": config["normalizer"],
        "a pre-tokenizer other than the plain byte-level one": (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ),
        "added tokens that strip spaces or match whole words only": any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"Unsupported tokenizer: it has {' and '.join(errors)}")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _character_kinds() -> np.ndarray:
    """Classify every code point using the tokenizers library, since categories vary between Unicode versions."""
    characters = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    categories = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for category, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        categories[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = category
    return categories
