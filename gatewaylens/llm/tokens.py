"""Tokenizing whole texts quickly with a public BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

CACHED_WORDS = 800_000
CACHED_LENGTH = 40
TEXTS_AT_ONCE = 64
WORDS_AT_ONCE = 128
# These after a Latin letter at the end of a word always start a token of their own.
_LAST_MARKS = ".,;:!?#$%&*+=/\\@^~_-()[]{}\""
_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ")
_BETWEEN = "|"


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids of texts, for lower-casing tokenizers whose tokens never hold white space.

    Such a tokenizer gives a text the ids of its words in order, so each word is
    encoded once and looked up from then on.  Ids are little-endian unsigned
    32-bit integers in one ``bytes`` object.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, in order.

        The tokenizer takes far longer for many short texts than for one long one,
        so words go to it together, with a mark between them that none of them holds.
        """
        import numpy as np

        between, = self._tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        for at in range(0, len(words), WORDS_AT_ONCE):
            text = f" {_BETWEEN} ".join([*words[at:at + WORDS_AT_ONCE], ""])
            encoded, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.asarray(encoded.ids, "<u4")
            start, all_ids = 0, ids.tobytes()
            for end in (4 * np.flatnonzero(ids == between)).tolist():
                yield all_ids[start:end]
                start = end + 4

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words; all but very long ones are remembered."""
        import numpy as np

        known, stems = self._known, {w: _stem(w) for w in words}
        parts = {*stems.values(), *(w[len(stem):] for w, stem in stems.items())}
        new = [x for x in parts if x not in known]
        alone = [x for x in new if _BETWEEN in x]
        found = {x: np.asarray(e.ids, "<u4").tobytes() for x, e in
                 zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False))}
        together = [x for x in new if _BETWEEN not in x]
        found.update(zip(together, self._encode(together), strict=True))
        known.update((x, ids) for x, ids in found.items() if len(x) <= CACHED_LENGTH)
        ids = {w: (found[stem] if stem in found else known[stem]) + (found[end] if (end := w[len(stem):]) in found else known[end])
               for w, stem in stems.items()}
        known.update((w, x) for w, x in ids.items() if len(w) <= CACHED_LENGTH)
        return ids

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            if len(self._known) > CACHED_WORDS:
                self._known = {"": b""}
            words = [_words(text or "") for text in some]
            found = [list(map(self._known.get, each)) for each in words]
            gaps = [[i for i, ids in enumerate(each) if ids is None] for each in found]
            new = self._learn({each[i] for each, at in zip(words, gaps) for i in at})
            for each, ids, at in zip(words, found, gaps):
                for i in at:
                    ids[i] = new[each[i]]
                yield b"".join(ids)


def _stem(word: str) -> str:
    """A word without the marks at its end that are tokens of their own."""
    stem = word.rstrip(_LAST_MARKS)
    return stem if stem[-1:] in _LETTERS else word


def _words(text: str) -> list[str]:
    small = text.lower()
    # Lower-casing first changes nothing but a final sigma and marks that then join their letter.
    if "Σ" not in text and is_normalized("NFC", small):
        text = small
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of ``path``, kept by the Python worker from one task to the next."""
    return WordEncoder(path)
