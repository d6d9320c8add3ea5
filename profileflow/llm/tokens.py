"""Fast exact tokenization of many texts with one public tokenizer file.

A byte-level BPE tokenizer first cuts a text into words and never merges across
them. Words repeat, so each different word of a batch is looked up once among those
that the worker remembers, and only new ones go to the tokenizer. Texts in which white space does not come as
single blanks or line feeds go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that is not a single blank or line feed between words.
OTHER_SPACE = (r"[\t\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
               r"|[ \n][ \n]")
#: Letters, alone or before punctuation that the tokenizer always cuts off.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([,.;:!?&$%#*|][^A-Za-z]*)?")
#: Words looked up since the last turnover; the worker also keeps those from the turn before.
REMEMBERED = 250_000


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Texts to token ids, batch by batch."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.former: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    @lru_cache(maxsize=10_000)
    def _whole(self, text: str) -> bytes:
        return self._long(text)

    def _long(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _ids(self, word: str) -> bytes:
        """Ids of a word that follows a blank, or that begins with a line feed."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.former.get(word) or self._word(word)
        return ids

    def _word(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain is None:
            return self._long(word if word[:1] == "\n" else " " + word)
        letters, rest = plain.groups()
        if rest:
            return self._ids(letters) + self._whole(rest)
        spelled = (" " + letters).encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(spelled)])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids that the tokenizer gives for whole texts, each with ``end`` after it, and their numbers.

        NULL counts as an empty text.
        """
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, OTHER_SPACE).to_numpy(zero_copy_only=False)
        # One word stands for each odd text.
        plain = pc.replace_substring(pc.if_else(pa.array(odd), "", texts), "\n", " \n")
        lists = pc.split_pattern(plain, " ")
        words = lists.values.dictionary_encode()
        first = lists.offsets.to_numpy()[:-1]
        found = list(map(self._ids, words.dictionary.to_pylist()))
        codes = words.indices.to_numpy().copy()
        # No blank stands before the first word.
        begun = pc.list_element(lists, 0).to_pylist()
        for i in np.flatnonzero(odd).tolist():
            begun[i] = None
        codes[first] = np.arange(len(found), len(found) + len(first))
        found += [self._long(texts[i].as_py()) if word is None else self._whole(word) for i, word in enumerate(begun)]
        if len(self.known) > REMEMBERED:
            self.known, self.former = {}, self.known

        # A batch has far fewer ids than 32 bits can count.
        sizes = np.array([len(ids) // 4 for ids in found], np.int32)
        pool, starts = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes, dtype=np.int32) - sizes
        counts = sizes[codes]
        ends = np.cumsum(counts, dtype=np.int32)
        places = np.repeat(starts[codes] - ends + counts, counts)
        places += np.arange(len(places), dtype=np.int32)
        ids = pool[places]
        last = ends[np.append(first[1:], len(codes)) - 1] if len(first) else first
        return np.insert(ids, last, end), np.diff(last, prepend=0) + 1

    def rest(self) -> None:
        """Between tasks, keep only words met lately: other tasks need the memory."""
        self.former = {}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and worker process."""
    return Encoder(path)
