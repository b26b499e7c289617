"""Token ids of whole texts with a public byte-level BPE tokenizer.

A byte-level BPE splits a text before it merges bytes, and it never merges across the start
of a space that follows a visible character. So a text's ids are those of its
space-separated pieces, one after the other. Words repeat, and most pieces are looked up
rather than encoded again. Texts in which white space touches a space (where that rule does
not hold) are encoded whole, and so are those that hold the string of a special token, which
the tokenizer takes out before it splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

CACHED_PIECES = 1 << 20
# Pieces encoded as one text; the tokenizer takes longer for each if these are many more.
PIECES_AT_ONCE = 128
GROUP = 256


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, given as bytes."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # a space
        # Ids of pieces by what follows their space, and of the pieces that texts start with. One
        # that ends in white space can't be joined with a next one; it has no ids.
        self.known: dict[str, bytes | None] = {}
        self.known_first: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces of visible characters, each after a space. Joined they are a text in which
        every piece starts at a token that starts with a space, and no other token does."""
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[at : at + PIECES_AT_ONCE]
            (found,) = self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            starts = (np.flatnonzero(self.opens[ids]) * 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(part, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) + len(self.known_first) > CACHED_PIECES:
            self.known, self.known_first = {}, {}
        known, known_first = self.known, self.known_first
        split = []
        fresh: set[str] = set()
        for text in texts:
            if any(s in text for s in self.special):
                split.append(None)
                continue
            first, *rest = text.split(" ")
            split.append((first, rest))
            fresh |= set(rest).difference(known)
            if first not in known_first:
                known_first[first] = None if first[-1:].isspace() else self.whole(first)
        open_ended = {p for p in fresh if not p or p[-1].isspace()}
        known.update(dict.fromkeys(open_ended))
        self._learn(list(fresh - open_ended))
        out = []
        for text, pieces in zip(texts, split):
            try:
                first, rest = pieces
                out.append(b"".join([known_first[first], *map(known.__getitem__, rest)]))
            except TypeError:  # no pieces, or one without ids
                out.append(self.whole(text))
        return out

    def encode_rows(self, rows: Iterable[tuple]) -> Iterator[tuple[tuple, bytes]]:
        """Rows whose last value is the text as UTF-8, each with its ids."""
        rows = iter(rows)
        while group := list(islice(rows, GROUP)):
            yield from zip(group, self.encode([r[-1].decode("utf-8", "replace") for r in group]))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> TokenEncoder:
    """The encoder of this worker process; what it has learned serves the tasks that follow."""
    return TokenEncoder(tokenizer_file)
