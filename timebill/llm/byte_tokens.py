"""Token ids by a byte-level vocabulary whose pieces are listed in the order in which they merge.

Every text has ids, and the bytes of its ids are the text again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

#: Where pieces never merge: between English endings, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at a time. A longer text is cut there, for endless white space overflows the splitter.
TOGETHER = 200_000


def rank_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Function from a text of up to ``TOGETHER`` characters to its ids. Names of special tokens are plain text."""
    from tiktoken import Encoding

    return Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@dataclass(frozen=True)
class RankVocabulary:
    """``file`` has a line for each piece: its bytes in base64 and its id. Every machine needs a copy."""

    file: str

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        with open(self.file, "rb") as lines:
            return {base64.b64decode(piece): int(i) for piece, i in map(bytes.split, lines)}

    @property
    def end_id(self) -> int:
        """The end of a document: the first id that no text is encoded to."""
        return max(self.ranks.values()) + 1

    @property
    def fill_id(self) -> int:
        return self.end_id + 1

    def encoder(self) -> Callable[[str], list[int]]:
        """Function from a text of any length to its ids."""
        encode = rank_encoder(self.ranks)

        def ids(text: str) -> list[int]:
            if len(text) <= TOGETHER:
                return encode(text)
            return [i for at in range(0, len(text), TOGETHER) for i in encode(text[at:at + TOGETHER])]

        return ids

    def decode(self, ids: list[int]) -> str:
        pieces = {i: piece for piece, i in self.ranks.items()}
        return b"".join(pieces[i] for i in ids).decode("utf-8")
