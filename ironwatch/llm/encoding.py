"""Texts to token ids, a slice of texts at a time, without a store of known words.

White space ends a word in tokenizers that first pick parts of words out of the text by a pattern and drop what lies
between them, so every distinct word of a slice is encoded once, wherever it stands.  Words are cut into parts over
the whole slice at once; only the distinct parts reach the tokenizer's own model.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, pre_tokenizers

TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes of text that are encoded together; a longer text is a slice of its own.
SLICE_BYTES = 8_000_000
#: The rules that the fast way follows: normalisers, and the pattern of a part of a word.
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"}]
_PART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Kinds of characters; words with an odd one are left to the whole tokenizer.
_NEW, _LETTER, _DIGIT, _OTHER, _ODD = range(5)

#: The characters by which byte-level vocabularies spell bytes: visible ones stand for themselves, the others follow
#: from 256 on.  The space is left alone, as it separates words here.
_HIDDEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
_BYTE_LEVEL = np.arange(256, dtype=np.uint32)
_BYTE_LEVEL[_HIDDEN] = 256 + np.arange(len(_HIDDEN))
_BYTE_LEVEL[32] = 32


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that hold about ``size`` bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # or else each worker keeps what its largest slice took
        start = end


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents with ``end_id`` after each."""
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
    return out, counts + 1


def _lists(sizes: np.ndarray | list[int], values: np.ndarray | pa.Array) -> pa.ListArray:
    ends = np.cumsum(sizes, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


class Encoder:
    """Texts to token ids, the same as the tokenizer ``spec`` gives for each whole text."""

    def __init__(self, spec: str):
        self.full = Tokenizer.from_str(spec)
        rules = json.loads(spec)
        suffix = rules["model"].get("end_of_word_suffix")
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_word = bool(
            suffix and (rules["normalizer"] or {}).get("normalizers") == _NORMALIZERS and len(steps) == 2
            and (steps[0].get("pattern"), steps[0].get("behavior"), steps[0].get("invert")) ==
            ({"Regex": _PART}, "Removed", True) and (steps[1]["type"], steps[1]["use_regex"]) == ("ByteLevel", False))
        if self.by_word:
            self.special = [t["content"] for t in rules["added_tokens"]]
            self.part = Tokenizer(self.full.model)
            self.part.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.last = np.zeros(self.full.get_vocab_size(), bool)  # tokens that end a part
            self.last[[i for t, i in rules["model"]["vocab"].items() if t.endswith(suffix)]] = True
            self.kind = np.full(0x110000, _NEW, np.uint8)
            self.lower = np.arange(0x110000, dtype=np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if not self.by_word:
            table = self._whole(texts)
            return table.flatten().to_numpy(), table.value_lengths().to_numpy().astype(np.int64)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        table = self._words(words.dictionary)
        sizes = table.value_lengths().to_numpy()[words.indices.to_numpy()]
        until = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        starts = split.offsets.to_numpy()
        return table.take(words.indices).flatten().to_numpy(), np.diff(until[starts - starts[0]])

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [np.array(e.ids, np.uint32)
               for e in self.full.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return _lists(np.array([len(i) for i in ids], np.int64), np.concatenate([np.empty(0, np.uint32), *ids]))

    def _words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word."""
        text = pc.binary_join(_lists([len(words)], words), "")[0].as_py()
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self._sort_characters(characters)
        ends = np.cumsum(pc.utf8_length(words).to_numpy(), dtype=np.int64)
        kinds = self.kind[characters]
        odd = np.zeros(len(words), bool)
        odd[np.searchsorted(ends, np.flatnonzero(kinds == _ODD), "right")] = True
        for special in self.special:
            if special in text:
                odd |= pc.match_substring(words, special).to_numpy(zero_copy_only=False)
        if not odd.any():
            return self._by_part(self.lower[characters], kinds, ends)
        usual = self._words(words.filter(pa.array(~odd))) if not odd.all() else _lists([], np.empty(0, np.uint32))
        both = pa.concat_arrays([usual, self._whole(words.filter(pa.array(odd)))])
        return both.take(pa.array(np.argsort(np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)]))))

    def _sort_characters(self, characters: np.ndarray) -> None:
        """Learn the kind and the lower case of characters that have not come up before.  Odd are those that may join
        with their neighbours or change in number when normalised."""
        seen = np.zeros(0x110000, bool)
        seen[characters] = True
        split = pre_tokenizers.Split(Regex(_PART), "removed", invert=True).pre_tokenize_str
        for code in np.flatnonzero(seen & (self.kind == _NEW)).tolist():
            whole = self.full.normalizer.normalize_str(f"a{chr(code)}a")
            joins = unicodedata.category(chr(code))[0] in "MC" or 0x1100 <= code <= 0x11FF
            if joins or len(whole) != 3 or whole.isspace() or len(whole.split()) != 1:
                self.kind[code] = _ODD
                continue
            self.lower[code] = ord(whole[1])
            self.kind[code] = (_LETTER if len(split(whole)) == 1 else
                               _DIGIT if len(split(whole[1] * 2)) == 2 else _OTHER)

    def _by_part(self, characters: np.ndarray, kinds: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """The ids of words without odd characters, given in lower case one after the other."""
        first = np.zeros(len(characters) + 4, bool)
        first[np.concatenate([[0], ends])] = True  # of a word
        starts = first.copy()  # of a part: where the kind changes, and at every digit
        starts[1:len(kinds)] |= kinds[1:] != kinds[:-1]
        starts[:len(kinds)] |= kinds == _DIGIT
        # an apostrophe takes some endings with it, unless other signs come before it
        quotes = np.flatnonzero((characters == ord("'")) & starts[:len(kinds)])
        after = np.concatenate([characters, np.zeros(3, np.uint32)])
        one, two = after[quotes + 1], after[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quotes + 1]
        long = np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0) \
            & ~first[quotes + 1] & ~first[quotes + 2]
        starts[quotes[short | long] + 1] = False
        starts[quotes[short] + 2] = starts[quotes[long] + 3] = True

        width = np.ones(len(characters), np.uint8)
        for least in (0x80, 0x800, 0x10000):
            width += characters >= least
        begins = np.flatnonzero(starts[:len(kinds)])
        data = characters.tobytes().decode("utf-32-le").encode()
        lengths = np.add.reduceat(width, begins, dtype=np.int32) if len(begins) else []
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        table = self._model(parts.dictionary)
        sizes = table.value_lengths().to_numpy()[parts.indices.to_numpy()]
        until = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        of_word = np.concatenate([[0], np.searchsorted(begins, ends)])
        return _lists(np.diff(until[of_word]), table.take(parts.indices).flatten().to_numpy())

    def _model(self, parts: pa.StringArray) -> pa.ListArray:
        """The ids of each part, from the tokenizer's model."""
        runs = [min(100, len(parts) - at) for at in range(0, len(parts), 100)]
        rows = pc.binary_join(_lists(runs, parts), " ").cast(pa.binary()).to_pylist()
        rows = [_BYTE_LEVEL[np.frombuffer(row, np.uint8)].tobytes().decode("utf-32-le") for row in rows]
        found = [np.array(e.ids, np.uint32) for row in rows  # one by one, so that memory is used again
                 for e in self.part.encode_batch_fast([row], add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, np.uint32), *found])
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(parts):
            raise ValueError("the tokenizer does not end every part of a word with its suffix")
        return _lists(np.diff(ends, prepend=0), ids)


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The encoder of this Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return Encoder(spec)
