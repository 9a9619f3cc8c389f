"""Token ids of whole texts, made by the ``tokenizers`` library inside Spark tasks.

The tokenizer's pre-tokeniser never joins text across white space, so a text's
ids are the ids of its words in order. Words repeat heavily; each Python worker
keeps the ids of the words it has met and calls the library for new ones only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BPE = "word_bpe_49k.json"
#: Words kept by a worker; the store starts anew when it is full (about 200 bytes a word).
KEPT_WORDS = 600_000
#: str.split() takes these for white space, the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Beyond the Latin letters, lowering a whole text may differ from lowering its characters.
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")

#: The pre-tokeniser cuts a word between its letters and the marks behind them.
_MARKS = ".,;:!?%$#&*|)"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Word -> its ids as packed little-endian integers, filled on demand.

    A lower-case Latin word is one pre-token, so it goes to the library's merge
    model directly; anything else takes the library's whole path.
    """

    def __init__(self, path: str, dtype: str, limit: int = KEPT_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer, self.dtype, self.limit = Tokenizer.from_file(path), dtype, limit
        self.model = self.tokenizer.model
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if letters != word and letters.isalpha():
            return self[letters] + self[word[len(letters):]]
        if word.isalpha() and word.islower() and not _BEYOND_LATIN.search(word):
            unit = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
            ids = np.array([t.id for t in self.model.tokenize(unit)], self.dtype).tobytes()
        else:
            ids = self.whole(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=4)
def _words(path: str, dtype: str) -> WordIds:
    return WordIds(path, dtype)


def encode_text(text: str | None, path: str, dtype: str = "<u4") -> bytes:
    """The ids of one text as packed integers; a missing text counts as empty."""
    words = _words(path, dtype)
    if not text:
        return b""
    if _SEPARATORS.search(text):
        return words.whole(text)
    if text.isascii() or not _BEYOND_LATIN.search(text):
        text = text.lower()
    return b"".join(map(words.__getitem__, text.split()))


def encoder(
    end_id: int | None = None, folder: str | None = None, name: str = WORD_BPE, dtype: str = "<u4"
) -> Callable[[str | None], bytes]:
    """A function for use in tasks: text to its packed little-endian ids, with ``end_id`` appended.

    Missing and empty texts give the end id alone. ``dtype`` may be ``<u2`` for
    vocabularies of up to 65,536 ids.
    """
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()

    def encode(text: str | None) -> bytes:
        return encode_text(text, tokenizer_file(name, folder), dtype) + end

    return encode


def token_ids(
    text: Column | str, end_id: int | None = None, folder: str | None = None,
    name: str = WORD_BPE, dtype: str = "<u4",
) -> Column:
    """Column of packed ids of ``text``, as ``encoder`` gives them."""
    encode = encoder(end_id, folder, name, dtype)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([encode(t) for t in texts.to_pylist()], pa.binary())

    return ids(text)
