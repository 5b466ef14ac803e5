"""Token ids of whole texts, by tokenizer files of the `tokenizers` library.

Texts repeat their words, and a tokenizer treats each word apart from the next. So every distinct
word is encoded once and remembered in the worker process; a text's ids are those of its words put
together. Texts for which that might differ from encoding them whole are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

#: Words remembered by a worker process, about 200 bytes each; then it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Longer words are encoded each time.
LONGEST_REMEMBERED = 64

_WITH_SPACE = re.compile(r"\s*\S+|\s+")
#: Control characters that are white space for Python, but not for tokenizers.
_UNLIKE_SPACE = "\x1c\x1d\x1e\x1f"
_LETTERS = ascii_lowercase + ascii_uppercase + ascii_lowercase


class WordwiseEncoder:
    """Encodes texts to unsigned 32-bit ids, exactly as the tokenizer itself would.

    Ids are in the byte order of the machine, little-endian on all that Spark is commonly run on.
    """

    def __init__(self, path: str):
        # One task uses one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Texts that hold one of these are encoded whole.
        self.special = [*_UNLIKE_SPACE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.words: dict[str, bytes] = {}
        both, a, b = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b", "a", "b"))
        self.split = str.split if both == a + b else _WITH_SPACE.findall
        self.model = self.tokenizer.model
        self.pieces = {start: self._piece_of(start) for start in ("", " ")}

    def _piece_of(self, start: str):
        """What the model is given for `start` and a word of ASCII letters: the text before it and how letters
        are changed. None if that is not a single piece."""
        normalizer, pre_tokenizer = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = start + _LETTERS
        text = normalizer.normalize_str(text) if normalizer else text
        found = [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)] if pre_tokenizer else [text]
        if len(found) == 1:
            for change in (str, str.lower):
                if found[0].endswith(change(_LETTERS)):
                    return found[0][: -len(_LETTERS)], change
        return None

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word. Words of ASCII letters go straight to the model, which takes a third of the time."""
        out, others, tokenize = {}, [], self.model.tokenize
        for word in words:
            start = " " if word[0] == " " else ""
            letters = word[1:] if start else word
            piece = self.pieces[start] if letters.isascii() and letters.isalpha() else None
            if piece:
                before, change = piece
                out[word] = array("I", [t.id for t in tokenize(before + change(letters))]).tobytes()
            else:
                others.append(word)
        out.update(zip(others, self._encode(others)))
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split = [None if any(s in t for s in self.special) else self.split(t) for t in texts]
        missing = list(set().union(*(s for s in split if s)) - self.words.keys())
        self.words.update(self._encode_words(missing))
        known = self.words.__getitem__
        out = [self._encode([t])[0] if s is None else b"".join(map(known, s)) for t, s in zip(texts, split)]
        for word in missing:
            if len(word) > LONGEST_REMEMBERED:
                del self.words[word]
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> WordwiseEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    return WordwiseEncoder(path)


def encoded(texts: list[str | None], path: str, end_id: int, run_chars: int = 1 << 20):
    """Ids of each text with `end_id` appended, as bytes; a null text has only the end id."""
    end, run, size = end_id.to_bytes(4, "little"), [], 0
    for text in texts:
        run.append(text if isinstance(text, str) else "")
        size += len(run[-1])
        if size > run_chars:
            yield from (ids + end for ids in encoder(path).encode(run))
            run, size = [], 0
    if run:
        yield from (ids + end for ids in encoder(path).encode(run))
