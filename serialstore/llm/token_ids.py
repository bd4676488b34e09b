"""Token ids of texts, as a byte-level tokenizer gives them, at a fraction of its cost.

Texts repeat words, so each worker tokenises a word once and puts texts together from
the words' ids.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

# White space other than spaces and line breaks.
OTHER_SPACE = re.compile(r"[^\S \n]")
# Words a worker remembers.
CACHED_WORDS = 600_000


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next free one."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in printed]
    return {byte: chr(byte) for byte in printed} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordIds(dict):
    """Token ids, as bytes, of words that follow ``lead``; each word is tokenised once."""

    def __init__(self, encoder: TextEncoder, lead: str) -> None:
        super().__init__()
        self.encoder, self.lead = encoder, lead
        self.stops = {stop: encoder.whole(stop) for stop in ".,"}

    def __missing__(self, word: str) -> bytes:
        stop = self.stops.get(word[-1:])
        if word.isalpha():
            ids = self.encoder.letters(self.lead + word)
        elif stop and word[:-1].isalpha():  # a token never spans letters and punctuation
            ids = self[word[:-1]] + stop
        else:
            ids = self.encoder.whole(self.lead + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts like the byte-level tokenizer of ``path``, but each different word only once.

    The tokenizer never joins characters across a single line break or space between
    words, so ids of words can be put together.  Texts with other white space are encoded
    as a whole, and so are texts that name special tokens.  With ``special`` these names
    become the special ids, without it they are ordinary text.
    """

    def __init__(self, path: str, special: bool = True) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.special_names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.typecode = self.dtype.char
        self.model, self.table = self.tokenizer.model, byte_letters()
        self.space = self.table[ord(" ")]
        self.first, self.later = WordIds(self, ""), WordIds(self, " ")
        self.line_break = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def letters(self, word: str) -> bytes:
        """Ids of letters with at most a space before them, which need no splitting first."""
        if word.isascii():
            spelled = word.replace(" ", self.space)
        else:
            spelled = word.encode().decode("latin-1").translate(self.table)
        return array(self.typecode, [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def __call__(self, text: str) -> bytes:
        if any(pair in text for pair in ("  ", "\n\n", " \n", "\n ", *self.special_names)) or OTHER_SPACE.search(text):
            return self.whole(text)
        lines = []
        for line in text.split("\n"):
            words = line.split(" ")
            lines.append(self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:])))
        return self.line_break.join(lines)


@lru_cache(maxsize=2)
def text_encoder(path: str, special: bool = True) -> TextEncoder:
    """The worker's encoder, which remembers words from one task to the next."""
    return TextEncoder(path, special)
