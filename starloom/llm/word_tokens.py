"""Token ids of whole texts, tokenizing each distinct word once.

The tokenizer of ``word_bpe_49k.json`` never joins text across white space, so the ids of
a text are those of its words in order. Words repeat a lot; each distinct one is encoded
once and kept in a cache of bounded size.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_WORDS = 400_000
_PLAIN = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
_encoders: dict[str, WordEncoder] = {}


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes Arrow string columns with the tokenizer read from ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c).lower())[0][0] for c in range(0xC0, 0x100) if chr(c).isalpha()}
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.last_in_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last_in_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.cache: dict[str, bytes] = {"": b""}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The process's encoder for ``path``."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as bytes.

        Letters and the punctuation after them are separate tokens, so each part is looked
        up on its own. Runs of letters need only the merge rules: all new ones are encoded
        in one call and cut where a token ends a word.
        """
        parts, letters = [], {}
        for word in words:
            if word in self.cache:
                parts.append((word, ""))
                continue
            m = _PLAIN.fullmatch(word)
            if m is None or "<|" in word:
                self.cache[word] = self._encode(word)
                parts.append((word, ""))
                continue
            if m[1] not in self.cache:
                letters[m[1]] = None
            if m[2] not in self.cache:
                self.cache[m[2]] = self._encode(m[2])
            parts.append(m.groups())
        if letters:
            text = " ".join(letters).translate(self.letters)
            ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = (np.flatnonzero(self.last_in_word[ids]) + 1) * 4
            raw, start = ids.tobytes(), 0
            for word, end in zip(letters, ends.tolist(), strict=True):
                self.cache[word] = raw[start:end]
                start = end
        cache = self.cache
        return [cache[first] + cache[rest] if rest else cache[first] for first, rest in parts]

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the n + 1 offsets of the texts.

        A null counts as an empty text, which has no ids.
        """
        texts = pc.fill_null(texts, "")
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = pc.ascii_split_whitespace(texts if special else pc.ascii_lower(texts))
        bounds = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        if len(self.cache) > CACHE_WORDS:
            self.cache = {"": b""}
        each = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        table = np.frombuffer(b"".join(each), np.uint32)
        firsts = np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        take = np.repeat(firsts[which] - ends[:-1], counts) + np.arange(ends[-1])
        return table[take], ends[bounds - bounds[0]]
