"""Token ids of byte-level vocabularies.

Such a vocabulary has a token for every byte, so the tokens of a text always
join to exactly its bytes."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from paylens.llm.packing import BYTE_CHARACTERS

# How a text is cut before tokens are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """The tokens of a vocabulary whose ids follow the order of its merges.

    ``plain`` takes the names of special tokens in a text as ordinary text."""

    def __init__(self, definition: str, plain: bool = False):
        content = json.loads(definition)
        byte_of = {chr(character): byte for byte, character in (dict(zip(range(256), range(256))) | BYTE_CHARACTERS).items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.allowed = set() if plain else set(special)
        self.exact = Tokenizer.from_str(definition)
        self.exact.encode_special_tokens = plain
        self.tokens = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, number in [*ranks.items(), *((name.encode(), i) for name, i in special.items())]:
            self.tokens[number] = token

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as 32-bit integers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
        except ValueError:
            # Its splitter gives up on very long runs of white space.
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_tokens(definition: str, plain: bool = False) -> ByteTokens:
    """The tokens of a definition, kept between the tasks of a Python process."""
    return ByteTokens(definition, plain)
