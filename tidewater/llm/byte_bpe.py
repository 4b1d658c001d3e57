"""Byte-level byte-pair encoding by replaying the merges over a whole set of words, and decoding.

Each slice of documents is cut into pieces.  The pieces not met before form a
corpus of their own, over which the merges are replayed in rank order; pieces
met before are looked up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.merging import MergeReplay, split_and_merge
from tidewater.llm.pieces import PieceTable, ragged
from tidewater.llm.tables import held
from tidewater.llm.textbytes import TextSlice, text_slices
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

# White space as the Unicode property has it; the beyond-ASCII part is also needed on its own.
_WIDE_SPACE = r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_SPACE = r"\t-\r " + regex.sub(r"\\x\{(\w+)\}", lambda m: chr(int(m[1], 16)), _WIDE_SPACE)
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"

def _chunks(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the stretches that the split pattern never joins, and where each text's stretches begin.

    A word takes one blank before it along; white space before that is a
    stretch of its own, and so is a last character other than a blank.
    """
    starts, ends = part.word_bounds
    rows = part.word_rows
    gap = np.concatenate([[0], ends[:-1]])
    firsts = rows[:-1][np.diff(rows) > 0]
    gap[firsts] = part.offsets[:-1][np.diff(rows) > 0]
    last = np.maximum(starts - 1, 0)
    has_gap = starts > gap
    joins = has_gap & (part.data[last] == 0x20)
    tails = np.where(np.diff(rows) > 0, ends[np.maximum(rows[1:] - 1, 0)] if len(ends) else 0, part.offsets[:-1])
    a = np.concatenate([gap, np.where(has_gap, last, starts), starts - joins, tails])
    b = np.concatenate([np.where(has_gap, last, gap), np.where(joins, last, starts), ends, part.offsets[1:]])
    some = np.flatnonzero(b > a)
    some = some[np.argsort(a[some], kind="stable")]
    return a[some], b[some], np.searchsorted(a[some], part.offsets)


class Encoder:
    """Encodes and decodes columns of texts by a rank file."""

    def __init__(self, content: bytes) -> None:
        pairs = [line.split() for line in content.splitlines() if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(merges).T
        self.ranks, self.replay = ranks, MergeReplay(left, right, merged, merged)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces = PieceTable(self._encode_stretches)
        self.token_table = _table(tokens)
        self.digit_table = _table([b" %d" % i for i in range(len(tokens))])

    def _first_tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The byte tokens of every piece, or its own token if it has one."""
        words = [p.encode() for p in pieces]
        whole = np.fromiter((self.ranks.get(w, -1) for w in words), np.int64, len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens, starts = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)], np.cumsum(sizes) - sizes
        known = np.flatnonzero(whole >= 0)
        tokens[starts[known]] = whole[known]
        sizes[known] = 1
        return tokens[ragged(starts, sizes)], sizes

    def _encode_stretches(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return split_and_merge([self.split.findall(s.decode()) for s in stretches], self._first_tokens, self.replay)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slice by slice: the ids of its texts, and where each text's ids begin."""
        wide = pc.match_substring_regex(column, f"[{_WIDE_SPACE}]").fill_null(False).to_numpy(zero_copy_only=False)
        for part in text_slices(column):
            starts, ends, rows = _chunks(part)
            ids, sizes = self.pieces.look_up(part, starts, ends)
            rows = np.concatenate([[0], np.cumsum(sizes)])[rows]
            apart = np.flatnonzero(wide[part.first : part.first + len(part)])
            if len(apart):  # rare white space may join stretches, so these texts are cut as a whole
                own, sizes = self._encode_stretches([part.data[part.offsets[i] : part.offsets[i + 1]].tobytes() for i in apart])
                starts, ends = rows[:-1].copy(), rows[1:].copy()
                ends[apart] = len(ids) + np.cumsum(sizes)
                starts[apart] = ends[apart] - sizes
                ids = np.concatenate([ids, own.astype(np.uint32)])[ragged(starts, ends - starts)]
                rows = np.concatenate([[0], np.cumsum(ends - starts)])
            yield ids, rows

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        return _joined(self.token_table, ids, rows)

    def digits(self, ids: np.ndarray, rows: np.ndarray) -> list[bytes]:
        """Each text's ids as decimal numbers joined by blanks."""
        return [x[1:] for x in _joined(self.digit_table, ids, rows)]


def _table(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, items), np.int64, len(items))
    return np.frombuffer(b"".join(items), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def _joined(table: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, rows: np.ndarray) -> list[bytes]:
    data, starts, sizes = table
    flat = data[ragged(starts[ids], sizes[ids])].tobytes()
    cuts = np.concatenate([[0], np.cumsum(sizes[ids])])[rows].tolist()
    return [flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def encode_documents(spark: SparkSession, docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every text by the rank file at local path ``ranks``, as digests with the decoded text's digest.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.  A null text
    counts as empty; rows stay where they are read and nothing is shuffled.
    """
    ship_library(spark)
    with open(ranks, "rb") as file:
        content = file.read()
    name, shared = hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(name, lambda: Encoder(shared.value))
        for batch in batches:
            first = 0
            for ids, rows in encoder.encode(batch.column("text")):
                n = len(rows) - 1
                sums = [[hashlib.sha256(x).hexdigest() for x in f(ids, rows)] for f in (encoder.digits, encoder.decode)]
                columns = [batch.column("doc_id")[first : first + n], pa.array(np.diff(rows)), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                first += n

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode all documents; the rank file defaults to the one in the folder ``TOKENIZER_DIR``."""
    ranks = ranks or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return encode_documents(spark, read_table(spark, base, "documents", ("doc_id", "text")), ranks)
