"""Tokenizer files, read once on the driver and shipped to the tasks that use them."""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.support.batches import (
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)

# Encodes strings as lists of token ids, without special tokens, truncation or padding.
Encoder = Callable[[pa.Array], pa.Array]

_ID_LISTS = pa.list_(pa.int32())

# The pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A space followed by a short Latin, Greek or Cyrillic word. These characters are classified
# consistently across Unicode versions.
_PLAIN_WORD_PATTERN = r"^ [\x{0}-\x{52F}]{0,62}[!-~\x{C0}-\x{52F}]$"

# Sample fragments of a split text, covering whitespace cases that tokenizers handle differently.
_PROBE_TEXTS = (
    "It's",
    " a",
    "  naïve,",
    " \n\tTest",
    " of\n12",
    " 3.5",
    " ?!",
    " é",
    " end  ",
)


class Vocabulary(ABC):
    """Base class for a tokenizer definition loaded from a file.

    ``prefix`` is the string the tokenizer prepends to a text; encoder input must already include it.
    ``splits_at_spaces`` is true if a text can be split before spaces that follow a visible
    character and encoded fragment by fragment without changing its token ids.
    """

    prefix = ""
    splits_at_spaces: bool

    @abstractmethod
    def encoder(self) -> Encoder:
        """Load the tokenizer and return a single-threaded encoder."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece ``.model`` file."""

    prefix = " "

    def __init__(self, content: bytes) -> None:
        self._content = content
        model = self._model()
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        fragment_ids = model.encode(
            [fragment.removeprefix(" ") for fragment in _PROBE_TEXTS]
        )
        self.splits_at_spaces = sum(fragment_ids, []) == model.encode(
            "".join(_PROBE_TEXTS)
        ) and not any(re.search("[^▁]▁", piece) for piece in pieces)

    def _model(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._content)

    def encoder(self) -> Encoder:
        model = self._model()

        def encode(fragments: pa.Array) -> pa.Array:
            unprefixed = pc.utf8_slice_codeunits(fragments, len(self.prefix))
            strings = unprefixed.to_numpy(zero_copy_only=False).tolist()
            return pa.array(model.encode(strings, num_threads=1), _ID_LISTS)

        return encode


class JsonVocabulary(Vocabulary):
    """A Hugging Face Tokenizers ``.json`` file."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        tokenizer = self._tokenizer()
        config = json.loads(content)
        self._added = [token["content"] for token in config["added_tokens"]]
        *fragment_encodings, full_encoding = tokenizer.encode_batch(
            [*_PROBE_TEXTS, "".join(_PROBE_TEXTS)], add_special_tokens=False
        )
        self.splits_at_spaces = (
            sum((encoding.ids for encoding in fragment_encodings), [])
            == full_encoding.ids
            and not any(
                token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
            )
            and not any(
                re.search("[!-~¡-ÿ][ Ġ▁]", token) for token in tokenizer.get_vocab()
            )
        )
        self._merges_by_id = self.splits_at_spaces and self._is_ranked_by_id(
            tokenizer, config
        )

    def _tokenizer(self):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @staticmethod
    def _is_ranked_by_id(tokenizer, config: dict) -> bool:
        """Return whether this is plain byte-level BPE with merges applied in token id order.

        If each token also encodes to itself, then merging the adjacent pair that yields the lowest
        id, as the faster tiktoken does, is equivalent to following the merge list.
        """
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        is_plain_bpe = (
            model["type"] == "BPE"
            and not any(map(model.get, unsupported_options))
            and config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex")
            and not pre_tokenizer.get("add_prefix_space")
        )
        if not is_plain_bpe:
            return False
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        ids = [model["vocab"][token] for token in merged_tokens]
        added_tokens = {token["content"] for token in config["added_tokens"]}
        return (
            ids == sorted(set(ids))
            and len(model["vocab"].keys() - added_tokens) == 256 + len(merged_tokens)
            and all(
                len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
            )
        )

    def encoder(self) -> Encoder:
        tokenizer = self._tokenizer()

        def encode_fallback(fragments: pa.Array) -> pa.Array:
            encodings = tokenizer.encode_batch_fast(
                fragments.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

        if not self._merges_by_id:
            return encode_fallback
        encode_plain = _plain_word_encoder(
            {
                token: i
                for token, i in tokenizer.get_vocab().items()
                if token not in self._added
            }
        )

        def encode(fragments: pa.Array) -> pa.Array:
            is_plain = pc.match_substring_regex(fragments, _PLAIN_WORD_PATTERN)
            for token in self._added:
                is_plain = pc.and_not(is_plain, pc.match_substring(fragments, token))
            plain_indices = pc.indices_nonzero(is_plain)
            fallback_indices = pc.indices_nonzero(pc.invert(is_plain))
            ids = [
                encode_plain(fragments.take(plain_indices)),
                encode_fallback(fragments.take(fallback_indices)),
            ]
            return pa.concat_arrays(ids).take(
                pc.sort_indices(pa.concat_arrays([plain_indices, fallback_indices]))
            )

        return encode


def _plain_word_encoder(token_ids: dict[str, int]) -> Encoder:
    """Build an encoder that tokenizes plain words in one tiktoken call and splits the ids by byte offset."""
    from tiktoken import Encoding

    # Byte-level vocabularies map visible bytes to themselves and the rest to code points from U+0100.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(visible_bytes)), 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): i
        for token, i in token_ids.items()
    }
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))
    encoding = Encoding(
        "plain words",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(words: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(words)
        ids = encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        word_starts = np.searchsorted(
            lengths_to_offsets(token_byte_lengths[ids]), offsets
        )
        return to_list_array(ids.astype(np.int32), word_starts)

    return encode


def load_vocabulary(file_name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file, resolving relative names against ``folder`` or ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / file_name
    class_by_suffix = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(class_by_suffix)}, unlike {path.name}"
        )
    return class_by_suffix[path.suffix](path.read_bytes())
