"""Token ids of texts, computed once per distinct chunk.

Byte-level BPE vocabularies split a text into pieces before merging, and no
piece crosses from a non-space character over a single space into the next
word. So a text can be cut before every space that precedes a non-space
character, and the chunks encoded on their own: words recur, and most chunks
have been encoded before. A new chunk is mostly a word with punctuation behind
it, which the tokenizer never joins to letters either; the word then goes
straight to the tokenizer's model.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Collection
from functools import lru_cache
from itertools import filterfalse
from operator import attrgetter

#: Distinct chunks that one worker process remembers.
REMEMBERED = 400_000
#: What may stand behind a word, and is encoded apart from it.
ENDS = ".,;:!?\n"
#: A space at which a text is not cut.
UNCUT = re.compile(r" (?:\s|\Z)")
#: A character behind a word or number that is never joined to it, unlike an apostrophe.
END = re.compile(r"[\n!-&(-/:-@\[-`{-~](?<=[^\W_].)", re.DOTALL)
#: A single line end before a word or number.
LINE = re.compile(r"\n(?<=\S\n)(?=[^\W_])")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def load_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content, to be handed to tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def chunks(text: str) -> list[str]:
    """Cut a text where the tokenizer never joins characters; the parts add up to the text."""
    parts = text.split(" ")
    out = [parts[0]]
    for part in parts[1:]:
        # Runs of white space must stay together with what precedes them. So must the space before a
        # special token, which does not take it in.
        if part and part[0] != "<" and not part[0].isspace():
            out.append(" " + part)
        else:
            out[-1] += " " + part
    return out


def pieces(text: str) -> list[str]:
    """Like :func:`chunks`, but most texts are also cut behind words and between lines, so that fewer parts are distinct."""
    if "\0" in text or "<" in text or UNCUT.search(text):  # A special token may hold any character.
        return chunks(text)
    return END.sub("\0\\g<0>", LINE.sub("\n\0", text)).replace(" ", "\0 ").split("\0")


def _is_word(part: str) -> bool:
    """Whether a part is letters only, but for a space before them."""
    return part[1:].isalpha() and (part[0] == " " or part[0].isalpha())


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering chunks.

    Special tokens in a text get their own ids; they must begin with ``<`` and
    hold no spaces.
    """

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model, self._letters = self._tokenizer.model, byte_letters()
        self._ids: dict[str, bytes] = {}
        self._remembered = remembered

    def _forget(self) -> None:
        """Forget half of the parts: frequent words turn up early, so the later half is the rarer one."""
        for part in list(self._ids)[self._remembered // 2 :]:
            del self._ids[part]

    def _learn(self, new: set[str]) -> None:
        """Encode parts that are not known yet."""
        self._learn_words({word for part in new if _is_word(word := part.rstrip(ENDS))}.difference(self._ids))
        for part in new.difference(self._ids):
            self._chunk(part)

    def _learn_words(self, words: Collection[str]) -> None:
        """Encode letters, with or without a space before them; the work around the model is shared by all words."""
        tokenize, token_id, ids, ends = self._model.tokenize, attrgetter("id"), [], []
        for word in "\n".join(words).encode().decode("latin-1").translate(self._letters).split(self._letters[10]):
            ids.extend(map(token_id, tokenize(word)))
            ends.append(4 * len(ids))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        for word, begin, end in zip(words, [0, *ends], ends):
            self._ids[word] = packed[begin:end]

    def _chunk(self, part: str) -> bytes:
        """Ids of a chunk, put together from a word and what stands behind it where possible."""
        known = self._ids.get(part)
        if known is None:
            word, line = part.rstrip(ENDS), part.find("\n") + 1
            if _is_word(word):
                end = part[len(word) :]
                known = self._word(word) + (self._whole(end) if end else b"")
            elif 1 < line < len(part) and part[line].isalpha() and not part[line - 2].isspace():
                # A single line end between other characters is never joined to them.
                known = self._chunk(part[:line]) + self._chunk(part[line:])
            else:
                known = self._whole(part)
            self._ids[part] = known
        return known

    def _word(self, word: str) -> bytes:
        """Ids of letters, with or without a space before them."""
        if word not in self._ids:
            self._learn_words([word])
        return self._ids[word]

    def _whole(self, part: str) -> bytes:
        """Ids of any text."""
        known = self._ids.get(part)
        if known is None:
            ids = self._tokenizer.encode(part, add_special_tokens=False).ids
            known = self._ids[part] = struct.pack(f"<{len(ids)}I", *ids)
        return known

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        parts = pieces(text)
        if len(self._ids) + len(parts) > self._remembered:
            self._forget()
        new = set(filterfalse(self._ids.__contains__, parts))
        if new:
            self._learn(new)
        return b"".join(map(self._ids.__getitem__, parts))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder of this worker process, which keeps what earlier tasks encoded."""
    return ChunkEncoder(vocabulary)
