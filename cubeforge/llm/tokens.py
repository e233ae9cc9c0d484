"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import islice
from operator import itemgetter
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of words remembered per process; beyond that the later half, mostly rare ones, goes.
_REMEMBERED = 96 << 20
_BETWEEN_TASKS = 50_000  # words
_ENTRY = 180  # bytes that a remembered word takes besides its own and its ids'
#: Marks that may end a word; < and > are left out, as they enclose special tokens.
_MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
# Byte-level vocabularies write bytes without a printable sign as 256, 257, ...
_SIGNLESS = [*range(33), *range(127, 161), 173]
_SHOWN = {byte: 256 + place for place, byte in enumerate(_SIGNLESS)}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read where the job is planned and sent to the
    tasks, so that executors need no file.  ``path`` defaults to the word-level
    BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class _WordIds(dict):
    """The ids of each word as ready bytes (little-endian, four per id), found when
    the word is first asked for."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.held = 0
        self.tokenizer = Tokenizer.from_str(definition)
        self._model = self.tokenizer.model
        parts = json.dumps(json.loads(definition)["pre_tokenizer"])
        self._packed = [number.to_bytes(4, "little") for number in range(self.tokenizer.get_vocab_size())]
        self._by_bytes = '"ByteLevel"' in parts and '"add_prefix_space": true' not in parts

    def __missing__(self, word: bytes) -> bytes:
        if self._by_bytes and word.isalpha():  # A-Z and a-z only: the most frequent case
            ids = b"".join([self._packed[token.id] for token in self._model.tokenize(word.lower().decode())])
        elif (core := word.rstrip(_MARKS)) and core != word and (core.isalpha() or _ends_in_letter(core.decode())):
            ids = self[core] + self[word[len(core):]]
        elif shown := self._by_bytes and _plain(word):
            ids = b"".join([self._packed[token.id] for token in self._model.tokenize(shown)])
        else:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self.held += len(word) + len(ids) + _ENTRY
        return ids

    def forget(self, most: int) -> None:
        """Keep the ``most`` words met first: what is frequent is met early."""
        kept = dict(islice(self.items(), most))
        self.clear()
        self.update(kept)
        self.held = sum(len(word) + len(ids) + _ENTRY for word, ids in kept.items())


def _ends_in_letter(text: str) -> bool:
    """Whether the last character is a letter as the tokenizer sees it: it composes
    and lowers first, which turns some letters into a letter and a sign."""
    return normalize("NFC", text[-1]).lower()[-1].isalpha()


def _plain(word: bytes) -> str | None:
    """A word of letters as normalising and splitting leave it; None for others."""
    text = word.decode()
    lower = text.lower()
    # Python lowers a sigma by its place in the word, the tokenizer does not
    if lower.isalpha() and "\u03a3" not in text and is_normalized("NFC", text):
        return lower.encode().decode("latin-1").translate(_SHOWN)
    return None


class WordEncoder:
    """Encodes texts by way of their words.

    The tokenizer ignores case and white space and joins nothing across white
    space or between a letter and a mark, so a text's ids are those of its parts
    in a row.  Most parts occur again and again and are looked up.
    """

    def __init__(self, definition: str):
        self._ids = _WordIds(definition)

    @property
    def vocabulary(self) -> int:
        return self._ids.tokenizer.get_vocab_size(with_added_tokens=True)

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of an Arrow column; null is the empty text.

        Arrow numbers the different words first, so that each is looked up once
        however often it occurs.
        """
        self._make_room()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        if not len(words):
            return [b""] * len(texts)
        # One text cut by Python is faster than a Python object from Arrow for each word.
        different = pa.ListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int32()), words.dictionary)
        listed = pc.binary_join(different, "\n")[0].as_buffer().to_pybytes().split(b"\n")
        ids = pa.array(list(map(self._ids.__getitem__, listed)), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], "<i8")[split.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends[:-1], ends[1:])]

    def _make_room(self) -> None:
        if self._ids.held > _REMEMBERED:
            self._ids.forget(len(self._ids) // 2)

    def encode(self, text: bytes) -> bytes:
        self._make_room()
        words = text.split()
        if len(words) < 2:
            return b"".join(map(self._ids.__getitem__, words))
        return b"".join(itemgetter(*words)(self._ids))

    def rest(self) -> None:
        """Free most memory at the end of a task; the worker may wait or do other work."""
        self._ids.forget(_BETWEEN_TASKS)


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """One encoder per process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)
