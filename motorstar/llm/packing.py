"""Packing tokenised documents into sequences of a fixed length.

Each partition keeps a fixed number of open windows. A piece goes to the window
it fills best. When it fits none, the fullest window takes as much of it as it has
room for and is emitted. What is left at the end of a partition is merged into full
sequences and a rest, which is cut into sequences whose lengths are powers of
two, as those need no padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.llm.common import table, text_or_empty

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
#: A gap shorter than this is padded and not filled with a fragment.
LEAST_FRAGMENT = 8
END_OF_TEXT = 0
WIDTH = 4
#: The units that a byte-level tokenizer splits a text into.
UNITS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], bytes]:
    """A function that gives a text's ids as unsigned 32-bit integers.

    ``definition`` is a tokenizer file's JSON. A byte-level vocabulary whose ids follow
    the order of its merges is read into tiktoken, which gives the same ids in far less time.
    """
    parts = json.loads(definition)
    vocabulary, split = parts["model"].get("vocab"), parts["pre_tokenizer"] or {}
    merges = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in parts["model"].get("merges", ())]
    plain = (parts["model"]["type"] == "BPE" and not parts["normalizer"] and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split.get("add_prefix_space") and merges == sorted(merges))
    if not plain:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    # Byte-level files write a printable character for itself and the others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"]: x["id"] for x in parts["added_tokens"]}
    ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("packing", pat_str=UNITS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class Packer:
    """Places pieces (document, start, document's tokens, ids) into windows; ``done`` collects full sequences."""

    def __init__(self, size: int, windows: int):
        self.size = size
        self.open: list[list] = [[size, []] for _ in range(windows)]
        self.done: list[list] = []

    def add(self, doc: int, ids: bytes) -> None:
        total, start = len(ids) // WIDTH, 0
        while start < total:
            left = total - start
            cut = lambda n: (doc, start, total, ids[start * WIDTH:(start + n) * WIDTH])
            if left >= self.size:
                self.done.append([cut(self.size)])
                start += self.size
                continue
            window = min((w for w in self.open if w[0] >= left), key=lambda w: w[0], default=None)
            if window:
                taken = left
                window[1].append(cut(taken))
                window[0] -= taken
            else:
                window = min(self.open, key=lambda w: w[0])
                taken = window[0] if window[0] >= LEAST_FRAGMENT else 0
                if taken:
                    window[1].append(cut(taken))
                window[0] = 0
            start += taken
            if not window[0]:
                self.done.append(window[1])
                window[:] = [self.size, []]

    def finish(self) -> None:
        """Merge what the open windows hold into full sequences and some of power-of-two lengths."""
        rest = [p for w in sorted(self.open, key=lambda w: w[0]) for p in w[1]]
        left = sum(len(p[3]) for p in rest) // WIDTH
        while left:
            room = min(self.size, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                doc, start, total, ids = rest.pop(0)
                taken = min(room, len(ids) // WIDTH)
                sequence.append((doc, start, total, ids[:taken * WIDTH]))
                if taken * WIDTH < len(ids):
                    rest.insert(0, (doc, start + taken, total, ids[taken * WIDTH:]))
                room -= taken
            self.done.append(sequence)


def packed(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id",
           size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack all documents; one row per piece of a document in a sequence.

    Columns: the document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``,
    little-endian unsigned 32-bit integers. A document ends with id 0. A null or
    empty text has only that id, and a null doc_id stays null. ``size`` must be a
    power of two.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    source = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    kind = pa.schema([(n, pa.binary() if n == "ids" else pa.int64())
                      for n in ("start", "length", "doc_tokens", "sequence_id", "offset", "ids")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(definition), Packer(size, windows)
        sequence = TaskContext.get().partitionId() << 33
        id_type = pa.int64()

        def emitted() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in packer.done:
                offset = 0
                for doc, start, total, ids in pieces:
                    n = len(ids) // WIDTH
                    rows.append((doc, start, n, total, sequence, offset, ids))
                    offset += n
                sequence += 1
            packer.done = []
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, f.type) for c, f in zip(columns[1:], kind, strict=True))],
                names=["doc_id", *kind.names])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    packer.add(doc, encode(text) + END_OF_TEXT.to_bytes(WIDTH, "little"))
                yield emitted()
        packer.finish()
        yield emitted()

    return source.mapInArrow(pack, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECES}").select(
        F.col("doc_id").alias(doc_id), "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return packed(table(spark, folder, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
