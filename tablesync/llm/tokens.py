"""Token ids of whole texts, with a memory for words that come again.

Byte-pair tokenizers split a text at white space before anything else, so a word
with the space or line break before it always gives the same ids.  Encoding each
distinct word once and looking the rest up gives the ids of the whole text
several times faster than encoding it at once.  They also part a mark from the
letter before it, and some ignore case, so "word", "word," and "Word" need only
one entry there.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KNOWN_BYTES = 5_000_000
"""Size of the remembered words at which the memory starts anew."""

JOINED_WORDS = 256
"""New words that are encoded as one text, which costs less than a call for each."""

_BLANK = (
    r"\x00-\x20\x7f-\x{a0}\x{300}-\x{36f}\x{1680}\x{180e}\x{2000}-\x{200f}"
    r"\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}"
)
_WHOLE = rf"(?s)^\n?[^{_BLANK}](?:.*[^{_BLANK}])?$"
"""A piece between two spaces that can be encoded on its own."""

_MARKED = r"[0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}][!,.:;?]$"
"""A piece that ends in one mark after a letter or digit; not U+0130, whose lower case ends in an accent."""


def _spaced(pieces: pa.Array, first: np.ndarray | bool = False) -> pa.Array:
    """Pieces with the blank that parts each from the one before; a text's first piece has none."""
    bare = pc.or_(pc.starts_with(pieces, "\n"), pa.scalar(first) if isinstance(first, bool) else pa.array(first))
    return pc.binary_join_element_wise(pc.if_else(bare, "", " "), pieces, "")


def _joined(texts: pa.Array, bounds: np.ndarray) -> list[str]:
    """The texts between consecutive bounds, each group as one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts), "").to_pylist()


class _Memory:
    """Texts numbered in the order in which they were learned, and their ids one after another.

    All of it lies in a few arrays, which take a fraction of the space of as many strings.
    """

    def __init__(self) -> None:
        self.texts = pa.array([], pa.string())
        self.flat = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def find(self, texts: pa.Array) -> np.ndarray:
        """The number of each text, -1 for unknown ones."""
        return pc.fill_null(pc.index_in(texts, value_set=self.texts), -1).to_numpy().astype(np.int64)

    def extend(self, texts: pa.Array, flat: np.ndarray, counts: np.ndarray) -> None:
        self.texts = pa.concat_arrays([self.texts, texts])
        self.flat = np.concatenate([self.flat, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])


class TextEncoder:
    """Encodes batches of texts with a tokenizer file, as the tokenizer itself would.

    Make one for each task, so that its memory goes when the task ends.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)  # bytes of text behind each id
        for token, i in vocabulary.items():
            self.widths[i] = len(token.removesuffix("</w>"))
        self.blank = int(self.widths[self._encode([" a"])[0]].sum()) - 1  # 0 if blanks leave no ids
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        read = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.ignores_case = read(ascii_uppercase) == ascii_lowercase
        self.line_break = " " if read("a\nb") == "a b" else " \n"
        self._forget()

    def _forget(self) -> None:
        self.words, self.runs = _Memory(), _Memory()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in found]

    def _learn_words(self, fresh: pa.Array) -> None:
        """Encode new words in joined texts, cut where the bytes behind the ids reach a word's end."""
        words = _spaced(fresh)
        bounds = np.append(np.arange(0, len(words), JOINED_WORDS), len(words))
        sizes = pc.binary_length(words).to_numpy().astype(np.int64) - 1 + self.blank
        flat, counts = [], []
        for a, b, ids in zip(bounds[:-1], bounds[1:], self._encode(_joined(words, bounds))):
            ends, reached = np.cumsum(sizes[a:b]), np.cumsum(self.widths[ids])
            cuts = np.searchsorted(reached, ends)
            if len(reached) == 0 or reached[-1] != ends[-1] or (reached[cuts] != ends).any():
                alone = self._encode(words[a:b].to_pylist())  # the tokenizer changed the length of some word
                ids, cuts = np.concatenate(alone), np.cumsum([len(i) for i in alone]) - 1
            flat.append(ids)
            counts.append(np.diff(cuts, prepend=-1))
        self.words.extend(fresh, np.concatenate(flat), np.concatenate(counts))

    def _word_numbers(self, pieces: pa.Array) -> np.ndarray:
        """Number of each distinct piece with its blank; pieces that need their neighbours get -1."""
        numbers = self.words.find(pieces)
        fresh = np.flatnonzero(numbers < 0)
        fresh = fresh[pc.match_substring_regex(pieces.take(pa.array(fresh)), _WHOLE).to_numpy(zero_copy_only=False)]
        if len(fresh):
            numbers[fresh] = len(self.words.texts) + np.arange(len(fresh))
            self._learn_words(pieces.take(pa.array(fresh)))
        return numbers

    def _run_numbers(self, runs: pa.Array) -> np.ndarray:
        """Number of each text that is encoded exactly as it is."""
        coded = runs.dictionary_encode()
        fresh = coded.dictionary.filter(pa.array(self.runs.find(coded.dictionary) < 0))
        if len(fresh):
            found = self._encode(fresh.to_pylist())
            self.runs.extend(fresh, np.concatenate(found), np.array([len(f) for f in found]))
        return self.runs.find(coded.dictionary)[coded.indices.to_numpy()]

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, pa.LargeListArray]:
        """Whether each distinct piece can be encoded on its own, and the ids of those that can."""
        lower = pc.ascii_lower(pieces)
        usual = pa.scalar(True)  # added tokens are not parted, and count as such in one case only
        for token in self.added:
            usual = pc.and_not(usual, pc.match_substring(lower, token))
        marked = pc.and_(usual, pc.match_substring_regex(pieces, _MARKED))
        if self.ignores_case:  # beyond ASCII, a letter may merge with the accent after it in one case only
            pieces = pc.if_else(pc.and_(usual, pc.string_is_ascii(pieces)), lower, pieces)
        words = pc.if_else(marked, pc.utf8_slice_codeunits(pieces, 0, -1), pieces).dictionary_encode()
        numbers = self._word_numbers(words.dictionary)[words.indices.to_numpy()]
        marks = self._run_numbers(pc.if_else(marked, pc.utf8_slice_codeunits(pieces, -1), ""))
        starts = np.concatenate([self.words.ends, self.runs.ends[1:] + self.words.ends[-1]])
        known = pa.LargeListArray.from_arrays(starts, np.concatenate([self.words.flat, self.runs.flat]))
        found = known.take(pa.array(np.stack([np.maximum(numbers, 0), marks + len(self.words.texts)], axis=1).ravel()))
        return numbers >= 0, pa.LargeListArray.from_arrays(found.offsets[::2], found.flatten())

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and each text's end points in them; null reads as empty."""
        if self.words.texts.nbytes + self.runs.texts.nbytes > KNOWN_BYTES:
            self._forget()
        if not len(texts):
            return np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", self.line_break), " ")
        bounds = pieces.offsets.to_numpy().astype(np.int64)
        coded = pieces.flatten().dictionary_encode()
        alone, known = self._piece_ids(coded.dictionary)
        numbers = coded.indices.to_numpy().astype(np.int64)

        # A token may reach over a blank next to a piece that is not whole, so those
        # pieces are encoded with their neighbours, and so is a text's first one.
        whole = alone[numbers]
        heads = whole.copy()
        heads[1:] &= whole[:-1]
        heads[bounds[:-1]] = True
        at = np.append(np.flatnonzero(heads), len(numbers))
        first = np.zeros(len(numbers), dtype=bool)
        first[bounds[:-1]] = True
        numbers, sizes = numbers[at[:-1]], np.diff(at)
        own = first[at[:-1]] | (sizes > 1) | ~whole[at[:-1]]
        held = np.flatnonzero(np.repeat(own, sizes))  # pieces of those runs
        parts = _spaced(coded.dictionary.take(coded.indices.take(pa.array(held))), first[held])
        runs = _joined(parts, np.append(0, np.cumsum(sizes[own])))
        numbers[own] = self._run_numbers(pa.array(runs, pa.string())) + len(known)  # runs come after all pieces

        starts = np.concatenate([known.offsets.to_numpy(), self.runs.ends[1:] + len(known.values)])
        known = pa.LargeListArray.from_arrays(starts, np.concatenate([known.values.to_numpy(), self.runs.flat]))
        found = known.take(pa.array(numbers))
        return found.flatten().to_numpy(), found.offsets.to_numpy()[np.searchsorted(at, bounds)]


def encode_documents(tool: TextEncoder, texts: pa.Array, end_id: int, size: int = 1_000_000):
    """Yield ``ids, ends`` for runs of about ``size`` bytes of texts, each closed by ``end_id``."""
    first = 0
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held + sizes[last] <= size):
            held += sizes[last]
            last += 1
        ids, ends = tool.encode(texts.slice(first, last - first))
        yield np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
        first = last
