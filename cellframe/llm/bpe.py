"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel pieces.

A tokenizer first splits a text (a word never joins the next), so long texts are cut where it certainly splits. What it
doesn't split, such as a line of a million letters, is cut anywhere: halves are encoded apart and put together in a
tree. At each join, a window of tokens is encoded anew and grows until it starts and ends with the tokens of both
sides. Neighbours in an encoding depend on each other alone, so the result is then exactly that of the whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cellframe.llm.hashing import text_column
from cellframe.sources.tables import read_table

#: Bytes above which a text is encoded in pieces, and characters of a piece.
LONG, PIECE = 1 << 16, 1 << 14
#: Token ids of short texts handed on at a time.
_BATCH = 1 << 18
#: The pattern by which byte-level tokenizers split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How a piece is encoded: as text, as the start of something unsplit, or as its continuation.
TEXT, UNSPLIT, CONTINUED = 0, 1, 2


def byte_characters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b if b in visible else 256 + hidden.index(b)) for b in range(256))


class ByteBpe:
    """A tokenizer of the ``tokenizers`` library, read from its JSON, with the steps that joining pieces needs.

    Texts are encoded by ``tiktoken``, with the same result several times faster. That needs token ids in merge order.
    """

    def __init__(self, model: str):
        told = json.loads(model)
        added = told["added_tokens"]
        if told["normalizer"] or told["pre_tokenizer"]["type"] != "ByteLevel" or told["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers without a normalizer or an added first space can join pieces")
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"] or "\n" in x["content"] for x in added):
            raise ValueError("added tokens must not depend on the white space around them")
        merges = [x.split(" ") if isinstance(x, str) else x for x in told["model"]["merges"]]
        if any(told["model"]["vocab"]["".join(x)] != 256 + i for i, x in enumerate(merges)):
            raise ValueError("token ids must follow the order of the merges")
        self.added = [x["content"] for x in added]
        self.split = Tokenizer.from_str(model).pre_tokenizer
        self.merges = Tokenizer.from_str(json.dumps(told | {
            "added_tokens": [], "pre_tokenizer": None, "post_processor": None, "truncation": None, "padding": None}))
        self.characters = byte_characters()
        byte = {c: b for b, c in enumerate(self.characters)}
        names = told["model"]["vocab"] | {x["content"]: x["id"] for x in added}
        self.bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes[i] = name.encode() if name in self.added else bytes(byte[c] for c in name)
        ranks = {self.bytes[i]: i for i in range(256 + len(merges))}
        self.texts = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={x["content"]: x["id"] for x in added})

    def encode(self, text: str) -> np.ndarray:
        return self.texts.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def merge(self, data: bytes) -> np.ndarray:
        """Encode bytes that are not split."""
        named = data.decode("latin-1").translate(self.characters)
        return np.array(self.merges.encode(named, add_special_tokens=False).ids, np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray, width: int = 4) -> np.ndarray:
        """The encoding of two neighbouring unsplit pieces as one."""
        while True:
            a, b = left[-width:], right[:width]
            window = self.merge(b"".join([self.bytes[i] for i in np.append(a, b).tolist()]))
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return np.concatenate([left[: len(left) - len(a)], window, right[len(b) :]])
            width *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        if len(parts) == 1:
            return parts[0]
        half = len(parts) // 2
        return self.join(self.join_all(parts[:half]), self.join_all(parts[half:]))

    def pieces(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        """Cut a text into pieces of about ``size`` characters, each with how to encode it."""
        start = 0
        while start < len(text):
            end = len(text)
            if end - start > size:
                end = _split(text, start + 1, start + size, last=True) or _split(text, start + size, end) or end
            if end - start <= size:
                yield TEXT, text[start:end]
            else:
                yield from self._unsplit(text[start:end], size)
            start = end

    def _unsplit(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        """Pieces of a text without a plain word end: cut where the tokenizer splits it, else anywhere."""
        for token in self.added:
            before, found, after = text.partition(token)
            if found:
                if before:
                    yield from self._unsplit(before, size)
                yield TEXT, token
                if after:
                    yield from self._unsplit(after, size)
                return
        begin = 0
        for _, (a, b) in self.split.pre_tokenize_str(text):
            # split alone, white space before the end of a piece may be split differently
            if b - begin > size or text[a:b].isspace():
                if a > begin:
                    yield TEXT, text[begin:a]
                for at in range(a, b, size):
                    yield CONTINUED if at > a else UNSPLIT, text[at : min(at + size, b)]
                begin = b
        if begin < len(text):
            yield TEXT, text[begin:]


def _split(text: str, start: int, end: int, last: bool = False) -> int | None:
    """A place from ``start`` to ``end`` where a space or line end follows a letter, digit or ASCII sign."""
    places = range(end - 1, start - 1, -1) if last else range(start, end)
    for i in places:
        if text[i] in " \n" and (text[i - 1].isalnum() or "!" <= text[i - 1] <= "~"):
            return i
    return None


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> ByteBpe:
    return ByteBpe(model)


def _lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))


def encode_texts(
    documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", long: int = LONG, piece: int = PIECE
) -> DataFrame:
    """Per row: its id and the token ids of its whole text, as the tokenizer in the JSON file gives them.

    Strings of added tokens are encoded as those tokens; nothing is truncated or padded. Null and empty texts have no
    tokens. Texts of more than ``long`` bytes are encoded in pieces by several tasks, equal ones once; a text's token
    ids must fit a task. Repeated rows and null ids give a row each; other columns are ignored.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    docs = documents.select(F.col(id_col).alias("id"), text_column(F.col(text_col)).alias("text"))
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("ids array<int>")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(model.value)
        for batch in batches:
            ids, first, size = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                ids.append(bpe.encode(text.as_py().decode()))
                size += len(ids[-1])
                if size > _BATCH or i == len(batch) - 1:
                    yield pa.record_batch([batch.column(0).slice(first, len(ids)), _lists(ids)], schema.names)
                    ids, first, size = [], i + 1, 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(model.value)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                kinds, parts = zip(*bpe.pieces(text.as_py().decode(), piece), strict=True)
                yield pa.record_batch([
                    pa.array([name] * len(parts)), pa.array(np.arange(len(parts))), pa.array(kinds, pa.int32()), pa.array(parts)],
                    ["hash", "piece", "kind", "part"])

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(model.value)
        for batch in batches:
            ids = [bpe.encode(x) if kind == TEXT else bpe.merge(x.encode())
                   for kind, x in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), _lists(ids)], ["hash", "piece", "kind", "ids"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, kind, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                yield name, kind, ids.values.to_numpy()

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(model.value)
        for name, parts in groupby(rows(batches), key=lambda x: x[0]):
            runs: list[list[np.ndarray]] = []
            for _, kind, ids in parts:
                if kind == CONTINUED:
                    runs[-1].append(ids)
                else:
                    runs.append([ids])
            yield pa.record_batch([pa.array([name]), _lists([np.concatenate([bpe.join_all(x) for x in runs])])], ["hash", "ids"])

    size = F.octet_length("text")
    hashed = docs.where(size > long).withColumn("hash", F.sha2("text", 256))
    pieces = hashed.select("hash", "text").mapInArrow(cut, "hash string, piece bigint, kind int, part string")
    pieces = pieces.dropDuplicates(["hash", "piece"]).mapInArrow(encode_pieces, "hash string, piece bigint, kind int, ids array<int>")
    joined = pieces.repartition("hash").sortWithinPartitions("hash", "piece").mapInArrow(put_together, "hash string, ids array<int>")
    short = docs.where(size <= long).mapInArrow(encode, schema)
    return short.unionByName(hashed.select("id", "hash").join(joined, "hash").select("id", "ids")).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, added tokens included; null ids are read as none.

    Bytes that are no valid UTF-8 become replacement characters. An existing column ``text_col`` is replaced.
    """
    model = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    kept = encoded.drop(text_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(text_col, T.StringType())])
    at = kept.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(model.value)
        for batch in batches:
            texts = [bpe.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(at)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of each document, with hashes of its token ids and of the text decoded from them, to check a copy by."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, base, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
