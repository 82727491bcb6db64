"""Load public tokenizer vocabularies. Each file is read once on the driver and serialized to the tasks."""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that GPT-2-style byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_END_OF_TEXT = "<|endoftext|>"
_LONG_RUN_CHARS = 8_192


class Encoder(NamedTuple):
    encode_part: Callable[[str], object]
    end_id: int
    size: int

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text, followed by ``end_id``. Special tokens are encoded as plain text."""
        chunk_ids = [
            np.asarray(self.encode_part(chunk), np.uint32)
            for chunk in _split_long_runs(text)
        ]
        return np.concatenate([*chunk_ids, np.array([self.end_id], np.uint32)])


class Vocabulary:
    """A ``.tiktoken``, ``.json`` or SentencePiece ``.model`` vocabulary. Defaults to a file in ``TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a vocabulary file, or set TOKENIZER_DIR")
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in _LOADERS:
            raise ValueError(f"{file} is none of {', '.join(_LOADERS)}")
        self.name = file.name
        self._load = _LOADERS[file.suffix]
        self._content = file.read_bytes()

    def encoder(self) -> Encoder:
        return self._load(self._content)


def _split_long_runs(text: str) -> Iterator[str]:
    """Split text only inside very long whitespace or non-whitespace runs, where BPE merging takes quadratic time."""
    start = 0
    for end in range(_LONG_RUN_CHARS, len(text), _LONG_RUN_CHARS):
        if len(text[end - _LONG_RUN_CHARS : end].split(maxsplit=1)) < 2:
            yield text[start:end]
            start = end
    yield text[start:]


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "vocabulary", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    end_id = max(ranks.values()) + 1
    return Encoder(
        lambda text: encoding.encode_to_numpy(text, disallowed_special=()),
        end_id,
        end_id + 1,
    )


def _load_json_encoder(content: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    end_id = tokenizer.token_to_id(_END_OF_TEXT)
    if end_id is None:
        raise ValueError(f"the vocabulary has no {_END_OF_TEXT} token")
    vocab_size = tokenizer.get_vocab_size()
    return Encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        end_id,
        vocab_size,
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return Encoder(processor.encode, processor.eos_id(), processor.vocab_size())


_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_json_encoder,
    ".model": _load_sentencepiece_encoder,
}
