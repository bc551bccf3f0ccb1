"""Token ids of many texts at once, for vocabularies of byte-pair merges with word ends.

Such a vocabulary (a ``tokenizers`` file) splits a text at white space before
anything else, so every distinct word of a slice of texts needs to be encoded
only once. Words of Latin letters, digits and ASCII signs go through tiktoken
with the same merges, which gives the same ids some ten times faster; all other
words go through the tokenizers library itself.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from basketminer.llm.text_arrays import AS_IS, SPACED, Texts, words

# Characters whose lower case and normal form do not depend on their neighbours.
_OTHER = re.compile(r"[^\n!-~À-ÖØ-öø-ÿ]|<\|")
# The vocabulary's own splitting pattern for those characters; "\n" separates the words here.
_PIECES = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
_WORD_END, _END = "</w>", "\0"


def _byte_of_character() -> dict[str, int]:
    """The printable characters that stand for bytes in such files: printable bytes for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordEncoder:
    """Encodes slices of texts with the vocabulary in ``file``, the text of a tokenizers JSON file."""

    def __init__(self, file: str) -> None:
        self.full = Tokenizer.from_str(file)
        byte = _byte_of_character()
        ranks = {}
        for token, number in json.loads(file)["model"]["vocab"].items():
            stem = token.removesuffix(_WORD_END)
            if all(c in byte for c in stem) and not token.startswith("<|"):
                ranks.setdefault(bytes(byte[c] for c in stem) + (_END.encode() if stem != token else b""), number)
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.separator = self.fast.encode_ordinary("\n" + _END)
        if len(self.separator) != 1:
            raise ValueError("the vocabulary has no token for a single line feed")

    def _encode_words(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and the number of ids of each."""
        joined = "\n".join(found)
        slow = {}
        if _OTHER.search(joined):
            slow = {k: self.full.encode(w, add_special_tokens=False).ids for k, w in enumerate(found) if _OTHER.search(w)}
            joined = "\n".join("" if k in slow else w for k, w in enumerate(found))
        pieces = _PIECES.findall(joined.lower())
        ids = np.array(self.fast.encode_ordinary(_END.join(pieces) + _END) if pieces else [], np.int64)
        ends = np.append(np.flatnonzero(ids == self.separator[0]), len(ids))
        counts = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != self.separator[0]]
        if slow:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for k, own in slow.items():
                parts[k], counts[k] = np.array(own, np.int64), len(own)
            ids = np.concatenate(parts)
        return ids, counts

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, without special tokens, and each text's bounds in it."""
        found = words(texts, SPACED, AS_IS)
        if not len(found.hash):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        _, first, number = np.unique(found.hash, return_index=True, return_inverse=True)
        raw = texts.data.tobytes()
        spans = zip(found.start[first].tolist(), found.end[first].tolist())
        ids, counts = self._encode_words([raw[a:b].decode() for a, b in spans])
        begin = np.cumsum(counts) - counts
        times = counts[number]
        ends = np.cumsum(times)
        places = np.arange(ends[-1]) + np.repeat(begin[number] - (ends - times), times)
        return ids[places], np.append(0, ends)[found.bounds]


@functools.lru_cache(maxsize=2)
def word_encoder(file: str) -> WordEncoder:
    """The encoder for a vocabulary, kept by the Python worker."""
    return WordEncoder(file)
