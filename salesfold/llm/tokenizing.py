"""Token ids of whole texts, encoding each distinct stretch of text once.

Texts are cut where the tokenizer provably cannot join tokens, equal stretches are found
in Arrow's hash table, and only new ones go to the tokenizer library. A worker process
keeps what it has encoded, up to ``KEPT_STRETCHES``.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from salesfold.llm.textbytes import Block

KEPT_STRETCHES = 1_000_000
#: Text that is encoded at once: the more, the fewer stretches are looked up twice.
ENCODED_BYTES = 6 << 20
AT_ONCE = 200
#: Stands for the separating space in front of a stretch; no UTF-8 text holds it.
MARK = 0xFF

#: Stretches that every normaliser leaves as long as they are: printable ASCII and Latin letters of two bytes.
_STEADY = re.compile(rb" ?(?:[!-~]|\xc3[\x80-\xbf])+")

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Punctuation that no special token, contraction or combining character is made with.
_STOP = np.zeros(256, bool)
_STOP[list(b",.!%$#&*")] = True


def space_cuts(block: Block) -> np.ndarray:
    """Spaces that follow a character other than white space and are not a text's last byte."""
    data = block.data
    at = np.flatnonzero(data == 0x20)
    at = at[at > 2]
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    plain = (last > 0x20) & (last < 0x7F)
    # Letters of two bytes from U+00C0 on, and characters of three bytes from U+4000 on, are never white space.
    wide = (last >= 0x80) & ((second >= 0xC3) & (second <= 0xDF) | (second >= 0x80) & (second < 0xC0) & (third >= 0xE4))
    at = at[plain | wide]
    edge = np.zeros(len(data) + 1, bool)
    edge[block.offsets] = True
    return at[~edge[at] & ~edge[at + 1]]


def punctuation_cuts(block: Block) -> np.ndarray:
    """Places between an ASCII letter and common punctuation after it."""
    return np.flatnonzero(_LETTER[block.data[:-1]] & _STOP[block.data[1:]]) + 1


class TextEncoder:
    """Encodes blocks with one tokenizer file; ``.json`` and ``.model`` files are understood."""

    def __init__(self, path: str) -> None:
        self.pieces = path.endswith(".model")
        if self.pieces:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.size = model.get_piece_size()
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            vocabulary = model.get_vocab()
            self.size = max(vocabulary.values()) + 1
            self.width = np.zeros(self.size, np.int64)
            for token, number in vocabulary.items():
                self.width[number] = len(token.removesuffix("</w>"))
            self.keeps_space = self.width[self.encode([" a"])[0]].sum() == 2
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def stretches(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """For each stretch of the block, its number among the known ones; and where each text's stretches begin."""
        data, cuts = block.data, space_cuts(block)
        if self.pieces:
            data = data.copy()
            data[cuts] = MARK
        else:
            cuts = np.concatenate([cuts, punctuation_cuts(block)])
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[cuts] = True
        is_edge[block.offsets] = True
        edges = np.flatnonzero(is_edge)
        if len(edges) < 2:
            return np.empty(0, np.int64), np.zeros(len(block) + 1, np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        return self.numbers(found.dictionary.to_pylist())[found.indices.to_numpy()], np.searchsorted(edges, block.offsets)

    def numbers(self, values: list[bytes]) -> np.ndarray:
        if len(self.known) > KEPT_STRETCHES:
            self.forget()
        known, new = self.known, [x for x in values if x not in self.known]
        if not self.pieces:
            joined = [x for x in new if _STEADY.fullmatch(x) and b"<|" not in x and (x[0] == 0x20 or not self.keeps_space)]
            for k in range(0, len(joined), AT_ONCE):
                self.add_joined(joined[k : k + AT_ONCE])
            new = [x for x in new if x not in known]
        for k in range(0, len(new), AT_ONCE):
            some = new[k : k + AT_ONCE]
            texts = [(x[1:] if x[0] == MARK else x).decode() for x in some]
            for value, ids in zip(some, self.encode(texts), strict=True):
                known[value] = len(self.ends) - 1
                self.ids.extend(ids)
                self.ends.append(len(self.ids))
        return np.fromiter(map(known.__getitem__, values), np.int64, len(values))

    def add_joined(self, values: list[bytes]) -> None:
        """Encode many stretches as one text and part the ids by the bytes they stand for.

        Nothing is added if the ids don't end where the stretches do.
        """
        ids = np.array(self.encode([b"".join(x if x[0] == 0x20 else b" " + x for x in values).decode()])[0], np.uint32)
        ends = np.cumsum([len(x) - (x[0] == 0x20 and not self.keeps_space) for x in values])
        reached = np.cumsum(self.width[ids])
        last = np.searchsorted(reached, ends)
        if len(ids) and reached[-1] == ends[-1] and (reached[last] == ends).all():
            self.known.update(zip(values, range(len(self.ends) - 1, len(self.ends) - 1 + len(values)), strict=True))
            self.ends.extend((last + 1 + len(self.ids)).tolist())
            self.ids.frombytes(ids.tobytes())

    def counts(self, block: Block) -> np.ndarray:
        """Tokens of each text."""
        numbers, begins = self.stretches(block)
        ends = np.array(self.ends)
        total = np.concatenate([[0], np.cumsum((ends[1:] - ends[:-1])[numbers])])
        return total[begins[1:]] - total[begins[:-1]]

    def tokens(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin (with the end)."""
        numbers, begins = self.stretches(block)
        ends, ids = np.array(self.ends), np.array(self.ids, np.uint32)
        first, size = ends[:-1][numbers], (ends[1:] - ends[:-1])[numbers]
        total = np.concatenate([[0], np.cumsum(size)])
        return ids[np.repeat(first - total[:-1], size) + np.arange(total[-1])], total[begins]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file."""
    return TextEncoder(path)


def release_encoders() -> None:
    """Free what encoders have kept in this worker process, which later jobs use again."""
    encoder.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
