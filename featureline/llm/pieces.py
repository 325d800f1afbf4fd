"""Encoding texts into sentencepiece ids without losing track of the original bytes.

1. A model's compiled character map lists strings and their replacements. Going through a
   text, the longest listed string that begins at a place is replaced, and every byte of the
   normalised text records the byte of the source it came from.
2. The normalised text is encoded by the sentencepiece library with a copy of the model that
   leaves its input alone.
3. A piece covers as many normalised bytes as it is long, so running sums of the lengths,
   looked up in the record of step 1, give the bytes of the source behind every piece.

In most models no piece spans the border between a word and the space after it. Words are
then independent, and each different word is encoded once and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.llm.batches import slices

#: How models write a space.
SPACE = "▁"
WORD = re.compile(" *[^ ]+| +$")
#: Words whose ids a Python worker remembers, and the longest of them in characters.
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 64
BYTE_PAIR = 2  # the model type of byte-pair encodings


def read_character_map(compiled: bytes) -> dict[str, str]:
    """Strings and their replacements, from the compiled form inside a model.

    The form is a byte trie in a double array, preceded by its size, and then the
    replacements, each closed by a zero byte. A trie unit holds a label in its lowest byte,
    whether a string ends there in bit 8, and the way to its children above that.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    children = lambda at: at ^ ((units[at] >> 10) << ((units[at] & 512) >> 6))
    labels = np.arange(1, 256)
    found, open_nodes = {}, [(b"", int(children(0)))]
    while open_nodes:
        key, node = open_nodes.pop()
        places = node ^ labels
        inside = places < len(units)
        fits = labels[inside][(units[places[inside]] & 0x800000FF) == labels[inside]]
        for label in fits.tolist():
            below, child = key + bytes([label]), int(children(node ^ label))
            if units[node ^ label] & 256:
                start = int(units[child] & 0x7FFFFFFF)
                found[below.decode()] = texts[start : texts.index(b"\0", start)].decode()
            open_nodes.append((below, child))
    return found


class Normaliser:
    """Replaces the longest listed strings and keeps the source of every byte."""

    def __init__(self, replacements: dict[str, str], single_spaces: bool, prefix: bool):
        self.replacements = {SPACE: " "} | replacements
        self.single_spaces, self.prefix = single_spaces, prefix
        self.lengths: dict[str, list[int]] = {}
        for key in sorted(self.replacements, key=len, reverse=True):
            sizes = self.lengths.setdefault(key[0], [])
            if len(key) not in sizes:
                sizes.append(len(key))
        self.first = re.compile("[" + "".join(map(re.escape, self.lengths)) + "]")

    def replaced(self, text: str) -> tuple[bytes, np.ndarray]:
        parts, sources, done, byte = [], [], 0, 0
        match = self.first.search(text)
        while match:
            start = match.start()
            size = next((n for n in self.lengths[text[start]] if text[start : start + n] in self.replacements), 0)
            if size:
                before, new = text[done:start].encode(), self.replacements[text[start : start + size]].encode()
                parts += [before, new]
                sources += [np.arange(byte, byte + len(before)), np.full(len(new), byte + len(before))]
                done = start + size
                byte += len(before) + len(text[start:done].encode())
            match = self.first.search(text, start + max(size, 1))
        rest = text[done:].encode()
        return b"".join([*parts, rest]), np.concatenate([*sources, np.arange(byte, byte + len(rest) + 1)])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the place in the source."""
        new, source = self.replaced(text)
        if self.single_spaces:
            space = np.frombuffer(new, np.uint8) == 32
            keep = ~space | np.append(False, ~space[:-1]) if len(space) else space
            if keep.any() and space[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            new, source = np.frombuffer(new, np.uint8)[keep].tobytes(), np.append(source[:-1][keep], source[-1])
        if self.prefix and new:
            new, source = b" " + new, np.append(source[0], source)
        return new.decode(), source


class PieceEncoder:
    """Ids of texts under a model, and where in the source each piece ends."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model.serialized_model_proto())
        spec = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("models must write a space as a mark before the word")
        self.normalise = Normaliser(read_character_map(spec.precompiled_charsmap), spec.remove_extra_whitespaces, spec.add_dummy_prefix)
        spec.name, spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", b"", False, False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [p.piece for p in proto.pieces]
        given = any(p.type == p.USER_DEFINED for p in proto.pieces)
        self.by_word = proto.trainer_spec.model_type == BYTE_PAIR and not given and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        # Pieces of single bytes are written <0x00> to <0xFF>.
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces])
        self.unknown = self.model.unk_id()
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of normalised texts."""
        if not self.by_word:
            yield from (np.array(ids, np.int32) for ids in self.plain.encode(texts, num_threads=1))
            return
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split, known = [WORD.findall(t) for t in texts], self.known
        new = list({w for words in split for w in words if w not in known})
        known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.plain.encode(new, num_threads=1)))
        for words in split:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]

    def lengths(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Normalised bytes that each piece covers. An unknown piece covers what the library says."""
        if (ids == self.unknown).any():
            return np.array([len(p.replace(SPACE, " ").encode()) for p in self.plain.encode(text, out_type=str)], np.int64)
        return self.sizes[ids]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and the byte of the source behind each piece's last."""
        normal = [self.normalise(t) for t in texts]
        for (text, source), ids in zip(normal, self.ids([t for t, _ in normal])):
            yield ids, source[np.cumsum(self.lengths(text, ids))]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(
    docs: DataFrame, model: str, decode: bool = False, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = 1_000_000
) -> DataFrame:
    """One row per document: id, ``ids`` (as the library gives them) and ``ends``.

    The pieces cover the text's UTF-8 bytes without gaps: piece i reaches from ``ends[i-1]``
    (0 for the first) up to, not including, ``ends[i]``. Characters that normalisation drops
    belong to a piece beside them. A piece that stands for the added space at the start of a
    text covers no bytes. No begin or end ids are added. With ``decode``, a column ``decoded``
    holds the text that the ids stand for, to see what a model's normalisation loses.

    Null and empty texts have no pieces. Repeated rows and null identifiers are encoded like
    any other row; other columns of ``docs`` play no part. ``model`` is the path of a file
    that every executor can read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    columns = ["ids", "ends", *(["decoded"] if decode else [])]
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string("ids array<int>, ends array<long>, decoded string").fields[: len(columns)]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for part in slices(batches, slice_bytes):
            ids, ends = zip(*own.encode(part.column(1).to_pylist()))
            at = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            values = [pa.ListArray.from_arrays(at, pa.array(np.concatenate(v))) for v in (ids, ends)]
            if decode:
                values.append(pa.array(own.model.decode([x.tolist() for x in ids], num_threads=1), pa.string()))
            yield pa.RecordBatch.from_arrays([part.column(0), *values], names=schema.names)

    return rows.mapInArrow(encode, schema).select(F.col("id").alias(id_col), *columns)


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ids: id and the ``decoded`` text. Null ids stand for no text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce(F.col(ids_col), F.array()).cast("array<int>").alias("ids"))
    schema = T.StructType([rows.schema["id"], T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = encoder(model).model.decode(part.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(decode, schema).select(F.col("id").alias(id_col), "decoded")
