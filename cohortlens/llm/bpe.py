"""BPE encoding of a corpus that encodes repeated stretches of text once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

BLANKS = b" \t\n\x0b\f\r"
# Letters of Latin-1, digits and ASCII marks but ' and <, which may start a contraction or a special token.
_MARKS = re.escape("!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~")
PIECES = re.compile(f"[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[{_MARKS}]+")
PLAIN = re.compile(f"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff0-9{_MARKS} \t\n\x0b\f\r]*")
# Byte-level BPE writes bytes without a printable Latin-1 character as characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
#: Mean chunk length in bytes, a power of two, and how many chunks and pieces a task remembers.
CHUNK, CHUNKS, RUNS = 256, 20_000, 500_000


def load_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer's definition, read by Spark's own file access or locally.

    ``path`` defaults to word_bpe_49k.json in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


class _Memory(dict):
    """Remembers what ``make`` returned; when full, keeps only what is asked for again."""

    def __init__(self, make, size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value = self.older[key] if key in self.older else self.make(key)
        return value


class ChunkEncoder:
    """Encodes texts as the tokenizer does, chunk by chunk.

    A rolling hash over eight bytes cuts a text into chunks, so that equal
    passages give equal chunks wherever they stand. A chunk is encoded once.
    A cut may fall inside a word. Then the ids on both sides of the join are wrong
    up to the next blank, where the encoding of a chunk and that of the whole text agree
    again; the stretch between those blanks is encoded anew, over as many chunks as it spans.

    This needs a tokenizer that never joins text across a blank, such as one
    that drops white space. Others (``splits`` is false) encode whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = "a b.\n1\tc"
        self.splits = self._ids(probe) == b"".join(map(self._ids, probe.split()))
        self.runs = _Memory(self._run, RUNS)
        self.chunks = _Memory(self._chunk, CHUNKS)
        # Where this holds, the pieces of plain text are separate to the tokenizer, and
        # its model alone encodes them, several times as fast as its whole chain.
        self.direct = self.splits and all(
            self._ids(text) == b"".join(map(self._run, PIECES.findall(text.lower())))
            for text in ("Then. AND,then.., abcdefghijklmnopqrstuvwxyz", "x.y,Z\u00e9bras (42).", "\u00c9COLE #$% \u00fcber_all!",
                         "".join(map(chr, range(0xDF, 0xF7))) + " " + "".join(map(chr, range(0xF8, 0x100)))))
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _run(self, run: str) -> bytes:
        # Pieces hold no blanks, so their ASCII bytes stand for themselves.
        letters = run if run.isascii() else run.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(letters)])

    def _words(self, data: bytes) -> bytes:
        """The ids of text that starts and ends between words."""
        text = data.decode("utf-8")
        if self.direct and PLAIN.fullmatch(text):
            return b"".join(map(self.runs.__getitem__, PIECES.findall(text.lower())))
        words = data.split()
        return b"".join(map(self._words, words)) if len(words) > 1 else self._ids(text)

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """The part before the first blank, the ids up to the last one, the part after it."""
        words = chunk.split(maxsplit=1)
        head = b"" if chunk[:1] in BLANKS else words[0]
        if len(head) == len(chunk):
            return None
        tail = b"" if chunk[-1:] in BLANKS else chunk.rsplit(maxsplit=1)[-1]
        return head, self._words(chunk[len(head):len(chunk) - len(tail)]), tail

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; null and empty texts have none."""
        if not text:
            return np.zeros(0, "<u4")
        if not self.splits:
            return np.frombuffer(self._ids(text), "<u4")
        data, ids, open_word = text.encode("utf-8"), [], b""
        for chunk in cut(data):
            parts = self.chunks[chunk]
            if parts is None:  # no blank: the word goes on
                open_word += chunk
                continue
            head, inner, tail = parts
            if open_word or head:
                ids.append(self._words(open_word + head))
            ids.append(inner)
            open_word = tail
        if open_word:
            ids.append(self._words(open_word))
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """As the tokenizer decodes, special tokens included."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def cut(data: bytes) -> Iterator[bytes]:
    """Chunks of ``data``, cut where the hash of the last eight bytes says so."""
    if len(data) < 16:
        yield data
        return
    raw = np.frombuffer(data, np.uint8)
    last = np.lib.stride_tricks.sliding_window_view(raw, 8)
    rolled = np.ascontiguousarray(last).view("<u8")[:, 0] * np.uint64(0x9E3779B97F4A7C15)
    start = 0
    for end in (np.flatnonzero(rolled >> np.uint64(64 - CHUNK.bit_length() + 1) == 0) + 8).tolist():
        yield data[start:end]
        start = end
    if start < len(data):
        yield data[start:]


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(definition: str) -> ChunkEncoder:
    """One encoder per worker process, so that its memories last across tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = ChunkEncoder(definition)
    return _ENCODERS[definition]
