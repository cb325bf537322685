"""Pack tokenized documents into fixed-length training sequences.

Sum-of-squares packing: each piece goes where the squared counts of open
sequences per residual gap become smallest, which keeps many different gaps at
hand for the pieces to come. The longest pieces go first, and a sequence is
opened only when no open one has room.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from frostline.llm.text import load

TEXTS = 1_000  # tokenized at a time

# How byte-level BPE cuts a text before merging: English contractions, then letters, digits and other signs,
# each with the space before them, then white space.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class TextEncoder:
    """Token ids of whole texts by a tokenizers JSON file.

    The merges of a plain byte-level BPE run in tiktoken, which gives the same ids in a
    fraction of the time; other tokenizers run as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        plain = (model["type"] == "BPE" and BYTE_LEVEL.items() <= split.items()
                 and not (spec["normalizer"] or model.get("ignore_merges") or model.get("dropout")))
        self.merges = self._merges(model) if plain else None

    def _merges(self, model: dict):
        """The model's merges by rank, and the token id of each rank."""
        import tiktoken
        # Tokens are spelled with a letter for each byte: printable ones stand for themselves, the others follow from 256 on.
        hidden = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
        byte = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + n): b for n, b in enumerate(hidden)}
        tokens = [letter for letter in model["vocab"] if letter in byte]
        tokens += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.ids = np.array([model["vocab"][t] for t in tokens], "<u4")
        ranks = {bytes(byte[letter] for letter in t): rank for rank, t in enumerate(tokens)}
        return tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_as_is(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if not self.merges:
            return self.encode_as_is(texts)
        return [self.ids[self.merges.encode_to_numpy(text, disallowed_special=())].tobytes() for text in texts]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
    return TextEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 2,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as token ids in pieces of at most ``capacity``.

    Columns: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit). ``tokenizer`` is the path of a tokenizers
    JSON file that every executor can read. A text ends with ``end_id``; a null
    text has nothing else. Only longer documents are cut, all pieces but the
    first being full.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in (b.iloc[i:i + TEXTS] for b in batches for i in range(0, len(b), TEXTS)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode([t or "" for t in batch["text"]])):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc_id, n, a, b - a, ids[4 * a:4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece, lengths being 1 to ``capacity``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened, never = 0, np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        here = count[size:]
        # Moving one sequence from gap g to gap g - size changes the sum of squares by this.
        change = np.where(here > 0, 2 * (count[:len(here)] - here) + 2, never)
        if here[0]:
            change[0] -= 1  # a full sequence no longer counts
        best = int(change.argmin())
        if change[best] == never:
            gap, at, opened = capacity, opened, opened + 1
        else:
            gap = best + size
            at = open_[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_[gap - size].append(at)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, groups: int, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one lies.

    Rows are dealt evenly over ``groups`` by a hash of all their columns; each
    group is packed on its own in one task, so size groups for a task's memory
    (tens of thousands of rows). What a group leaves open is a few sequences.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_group")]
    fields = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in kept)

    def pack_group(rows: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(rows[length].to_numpy(), capacity)
        first = rows["_group"][0].as_py() << 32
        return (rows.select(kept).append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.select(*kept, F.pmod(F.xxhash64(*kept), F.lit(groups)).alias("_group"))
    return dealt.groupBy("_group").applyInArrow(pack_group, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, group_rows: int = 20_000,
                   group_bytes: int = 12 << 20) -> DataFrame:
    """Tokenize and pack all documents.

    A row for each piece, with its token ids (``ids``) and its place; the pieces
    of a sequence in the order of their offsets are its tokens. A group has
    about ``group_rows`` documents, or ``group_bytes`` of text if that is less.
    """
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return pack(token_pieces(docs, tokenizer, capacity), capacity, max(1, -(-rows // group_rows), -(-size // group_bytes)))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece lies when all documents are packed into sequences of at most 1024 tokens, ids as their CRC-32."""
    packed = pack_documents(load(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
