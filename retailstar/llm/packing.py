"""Vector bin packing of training examples into fixed-length sequences.

Each example has a demand in several dimensions at once: tokens, segments and
tokens that bear loss. A sequence has a limit in each. Sequences are filled
one at a time; the next example is the one that fits and has the largest dot
product with what is left of the limits, so examples go where their shape
matches the remaining room (the dot-product heuristic for vector packing).

Examples are dealt in turn into groups of about ``GROUP`` rows that are packed
independently; memory per task does not grow with the input.

Documents are tokenised whole and cut into pieces of at most one sequence.
A special token that is written out in a text becomes its own id, as the
tokenizer has it. Missing texts count as empty ones and still have their end token; missing or
repeated ids are separate documents; other columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.rows import id_and_text, restore_id

# Examples that one task packs together.
GROUP = 20_000
# Sequences that one group can number.
SEQUENCES = 1 << 32

# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A cut before white space that follows other characters never crosses a token.
_CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")


class ChunkTokens(dict):
    """Token ids, as little-endian 32-bit integers, of text chunks seen before."""

    LIMIT = 400_000

    def __init__(self, ranks_file: str, special: dict[str, int]):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._special = {token: np.array([number], dtype="<u4").tobytes() for token, number in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self._parts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if special else None

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = np.array(self._encoding.encode_ordinary(chunk), dtype="<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if self._parts is None or not self._parts.search(text):
            return self._ordinary(text)
        # Every second part is a special token; nothing merges across it.
        return b"".join(self._special[part] if i % 2 else self._ordinary(part)
                        for i, part in enumerate(self._parts.split(text)))

    def _ordinary(self, text: str) -> bytes:
        if _OTHER_SPACE.search(text):
            return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, _CHUNKS.findall(text)))


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document's ids: ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and ``ids`` if asked for.

    ``end_id`` closes each document. ``ranks_file`` is the vocabulary as base64 tokens with ranks; the tokenizer's
    JSON file of the same name beside it has the special tokens.
    """
    special = special_tokens(ranks_file)
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = ChunkTokens(ranks_file, special)
        for batch in batches:
            rows = []
            for key, text in zip(batch["_id"], batch["_text"]):
                ids = tokens.encode(text or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    row = (key, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, np.frombuffer(piece, dtype="<u4").astype("int32")) if with_ids else row)
            yield pd.DataFrame(rows, columns=names)

    schema = "_id string, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return restore_id(id_and_text(docs, id_col, text_col).mapInPandas(run, schema), docs, id_col)


def fill_sequences(demands: np.ndarray, limits: Sequence[int]) -> np.ndarray:
    """The sequence of each example (row of ``demands``, one column per dimension)."""
    limits = np.asarray(limits, dtype=np.int64)
    if len(demands) and (demands > limits).any():
        raise ValueError("an example is larger than an empty sequence")
    kinds, kind, left = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    kind = kind.reshape(-1)
    members = np.argsort(kind, kind="stable")
    following = np.concatenate([[0], np.cumsum(left)])[:-1]
    scaled = kinds / limits
    out = np.empty(len(demands), dtype=np.int64)
    sequence, room = 0, limits.copy()
    while len(kinds):
        fits = (left > 0) & (kinds <= room).all(axis=1)
        if fits.any():
            best = int(np.argmax(np.where(fits, scaled @ (room / limits), -1.0)))
            out[members[following[best]]] = sequence
            following[best] += 1
            left[best] -= 1
            room -= kinds[best]
        elif left.any():
            sequence, room = sequence + 1, limits.copy()
        else:
            break
    return out


def pack(examples: DataFrame, demands: Sequence[str], limits: Sequence[int], length: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the tokens before the example in its sequence).

    ``demands`` names one non-negative integer column per limit, ``length`` the column that offsets count.
    """
    demands, limits = list(demands), list(limits)
    examples = examples.checkpoint()  # counted and dealt from one written copy
    groups = max(1, -(-examples.count() // GROUP))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sequence = fill_sequences(group[demands].to_numpy(np.int64), limits)
        group = group.assign(sequence_id=sequence + group["_group"] * SEQUENCES)
        before = group.groupby("sequence_id")[length].cumsum() - group[length]
        return group.assign(offset=before).drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema)
    dealt = examples.withColumn("_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("_group").applyInPandas(run, f"{schema}, sequence_id long, offset long")


def assemble(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """The packed sequences themselves: ``sequence_id, input_ids, lengths`` (of its segments in order)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(ids).alias("ids"))))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten(F.col("parts.ids")).alias("input_ids"),
        F.transform("parts", lambda p: F.size(p["ids"])).alias("lengths"))


def special_tokens(ranks_file: str) -> dict[str, int]:
    """Ids of the tokens that the tokenizer takes out of a text before it splits the rest."""
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a tokenizer folder, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
