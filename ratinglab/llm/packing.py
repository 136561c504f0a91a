"""Packing tokenised documents into sequences by vector best-fit.

A sequence has room for tokens, for documents and for attention cost (the
sum of the squares of its documents' lengths).  Longest pieces go first, each
into the open sequence that it fits best under every limit.  Pieces of one
length are alike, and so are sequences with the same room left: the plan is
made once for each such group from the counts of lengths.  Its size depends
on the sequence length, not on the corpus; Spark then places every piece by
its rank among the pieces of its length.
"""

from __future__ import annotations

import math
import os
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tables import running_total, saved

MAX_TOKENS = 4096
END_ID = 1
CACHED_WORDS = 500_000
BYTES_AT_ONCE = 1_000_000  # of text, encoded together


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; by default only the tokens bind."""
    tokens: int = MAX_TOKENS
    documents: int | None = None
    attention: int | None = None

    def room(self) -> tuple[int, int, int]:
        documents = min(self.documents or self.tokens, self.tokens)
        attention = min(self.attention or self.tokens ** 2, self.tokens ** 2)
        if min(self.tokens, documents, attention) < 1:
            raise ValueError("every limit must be at least 1")
        return self.tokens, documents, attention

    def piece_tokens(self) -> int:
        """Longest piece that fits an empty sequence."""
        return min(self.tokens, math.isqrt(self.room()[2]))


def plan_sequences(counts: dict[int, int], limits: Limits = Limits(), fit: str = "norm",
                   weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> np.ndarray:
    """Where pieces go, as rows (length, first rank, per sequence, first sequence, offset), ranks ascending.

    ``fit`` picks among the sequences with room: "norm" leaves the smallest
    weighted norm of what remains, "dot" has the largest weighted dot product
    of the piece and the room.  Both are measured in shares of an empty
    sequence.  Limits that can't bind are left out of the choice.
    """
    if fit not in ("norm", "dot"):
        raise ValueError("fit must be 'norm' or 'dot'")
    empty = limits.room()
    binds = np.array([1, empty[1] < empty[0], empty[2] < empty[0] ** 2], float)
    scale = np.array(weights) * binds / np.array(empty, float) ** (2 if fit == "dot" else 1)
    open_rooms: dict[tuple[int, int, int], list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    plan, sequences = [], 0

    def use(room: tuple[int, int, int], first: int, n: int, each: int, length: int, rank: int) -> None:
        plan.append((length, rank, each, first, empty[0] - room[0]))
        left = (room[0] - each * length, room[1] - each if binds[1] else room[1],
                room[2] - each * length * length if binds[2] else room[2])
        if min(left) > 0:
            open_rooms.setdefault(left, []).append((first, n))

    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length])
        rank, todo = 0, counts[length]
        while todo:
            rooms = np.array(list(open_rooms), np.int64).reshape(-1, 3)
            fits = np.flatnonzero((rooms >= need).all(1))
            if len(fits):
                left = rooms[fits]
                score = (((left - need) * scale) ** 2).sum(1) if fit == "norm" else -(left * need * scale).sum(1)
                room = tuple(map(int, left[np.argmin(score)]))
                first, n = open_rooms[room].pop()
                if not open_rooms[room]:
                    del open_rooms[room]
            else:
                room, first, n = empty, sequences, -1
            most = min(room[0] // length, room[1], room[2] // (length * length))
            each = min(most, todo)
            full = todo // each if n < 0 else min(n, todo // each)
            if n < 0:
                sequences += full
            elif full < n:
                open_rooms.setdefault(room, []).append((first + full, n - full))
            use(room, first, full, each, length, rank)
            rank, todo = rank + full * each, todo - full * each
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


class _WordIds:
    """Token ids of words as little-endian bytes, remembered within a Python worker."""
    path, ids, tokenizer, any_case = None, {}, None, False

    @classmethod
    def load(cls, path: str) -> None:
        if cls.path != path:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            cls.path, cls.ids, cls.tokenizer = path, {"": b""}, Tokenizer.from_file(path)
            normal = cls.tokenizer.normalizer
            cls.any_case = normal is not None and normal.normalize_str(string.ascii_uppercase) == string.ascii_lowercase

    @classmethod
    def get(cls, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in cls.ids]
        if len(cls.ids) + len(new) > CACHED_WORDS:
            cls.ids, new = {"": b""}, [w for w in words if w]
        plain, other = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
        for i in range(0, len(plain), 10_000):
            other += cls._encode_lines(plain[i:i + 10_000])
        for i in range(0, len(other), 10_000):
            part = other[i:i + 10_000]
            for word, e in zip(part, cls.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                cls.ids[word] = np.array(e.ids, "<u4").tobytes()
        return [cls.ids[w] for w in words]

    @classmethod
    def _encode_lines(cls, words: list[str]) -> list[str]:
        """Encode words of letters a hundred at a time; returns those that the tokenizer cuts further.

        Letters never vanish, so a line with as many parts as words has one part for each.
        """
        lines, cut = [words[i:i + 100] for i in range(0, len(words), 100)], []
        for line, e in zip(lines, cls.tokenizer.encode_batch([" ".join(w) for w in lines], add_special_tokens=False)):
            part = np.array(e.word_ids, float)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            if len(starts) != len(line):
                cut += line
                continue
            ids, at = np.array(e.ids, "<u4").tobytes(), [*(4 * starts).tolist(), 4 * len(part)]
            cls.ids.update((word, ids[low:high]) for word, low, high in zip(line, at, at[1:]))
        return cut


def _token_ids(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each text closed by ``end_id``, and where each text ends.

    Punctuation after a word's letters is looked up by itself, and plain Latin
    letters in lower case if the tokenizer ignores case, so that one entry
    serves a word wherever it stands in a sentence.
    """
    _WordIds.load(path)
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    cut = pc.extract_regex(coded.dictionary, r"^(?P<head>\pL+)(?P<tail>[!-/:-@\[-`{-~]*)$")
    head, tail = pc.struct_field(cut, "head"), pc.struct_field(cut, "tail")
    if _WordIds.any_case:
        head = pc.if_else(pc.string_is_ascii(head), pc.ascii_lower(head), head)
    parts = pa.concat_arrays([pc.coalesce(head, coded.dictionary), pc.fill_null(tail, "")]).dictionary_encode()
    known = _WordIds.get(parts.dictionary.to_pylist())
    # the head and tail of every distinct word, and of the end
    pairs = np.vstack([parts.indices.to_numpy().reshape(2, -1).T, [[len(known), len(known) + 1]]])
    known += [np.array([end_id], "<u4").tobytes(), b""]
    last = np.cumsum(words.value_lengths().to_numpy())
    part = pairs[np.insert(coded.indices.to_numpy(), last, len(pairs) - 1)].ravel()
    size = np.fromiter(map(len, known), np.int64, len(known)) // 4
    upto = np.cumsum(size[part])
    # from each part's place in the result to its place among the distinct parts
    shift = np.repeat((np.cumsum(size) - size)[part] - (upto - size[part]), size[part])
    ids = np.frombuffer(b"".join(known), "<u4")[shift + np.arange(len(shift))]
    return ids, upto[2 * (last + np.arange(len(last))) + 1]


def _small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``BYTES_AT_ONCE`` of text.

    Encoding takes many times a part's size.  Arrow would keep that memory for
    the worker's next tasks, beside an executor that needs it.
    """
    size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // BYTES_AT_ONCE)) + 1).tolist(), len(batch)]
    for low, high in zip(cuts, cuts[1:]):
        if low < high:
            yield batch.slice(low, high - low)
            pa.default_memory_pool().release_unused()


def token_pieces(docs: DataFrame, tokenizer_path: str, piece_tokens: int = MAX_TOKENS,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and the end id, cut into pieces: doc_id, piece, start, length, ids_crc32.

    ``ids_crc32`` is over the ids as little-endian 32-bit integers;
    ``with_ids`` adds them as the array ``ids``.  A null or empty text is the
    end id alone.  The tokenizer must never join characters across a blank or
    line feed, nor letters with the punctuation after them: texts are encoded
    word by word, each distinct word once.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def encoded(texts: pa.Array, doc_ids: pa.Array) -> pa.RecordBatch:
        ids, ends = _token_ids(texts, tokenizer_path, end_id)
        rows, first = [], 0
        for doc, last in zip(doc_ids.to_pylist(), ends.tolist()):
            for piece, at in enumerate(range(first, last, piece_tokens)):
                part = ids[at:min(at + piece_tokens, last)]
                rows.append((doc, piece, at - first, len(part), zlib.crc32(part)) + ((part.view("<i4"),) if with_ids else ()))
            first = last
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _small_parts(batch):
                yield encoded(pc.fill_null(part["text"], ""), part["doc_id"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, limits: Limits = Limits(), fit: str = "norm") -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and length.

    No piece may be longer than ``limits.piece_tokens()``.  Sequences are
    filled without gaps from offset 0.  An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, limits, fit)
    lengths = sorted(counts)
    before = dict(zip(lengths, np.cumsum([0] + [counts[n] for n in lengths]).tolist()))
    start = np.array([before[n] for n in plan[:, 0].tolist()], np.int64) + plan[:, 1]  # rank over all lengths

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "before"))
            ordinal = rank + np.array([before[n] for n in length.tolist()], np.int64)
            row = plan[np.searchsorted(start, ordinal, "right") - 1]
            nth = rank - row[:, 1]
            columns = {n: batch[n] for n in batch.schema.names if n != "before"}
            columns["sequence_id"] = pa.array(row[:, 3] + nth // row[:, 2])
            columns["offset"] = pa.array(row[:, 4] + nth % row[:, 2] * length)
            yield pa.RecordBatch.from_pydict(columns)

    ranked = running_total(pieces.withColumn("_order", F.xxhash64("doc_id", "piece")).withColumn("_one", F.lit(1)),
                           "length", "_order", ["doc_id", "piece"], "_one").select(*pieces.columns, "before")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kept}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), fit: str = "norm",
                   with_ids: bool = False) -> DataFrame:
    """Tokenise whole documents and pack their pieces into as few sequences as best-fit finds.

    Only documents longer than a sequence are cut.  Rows that repeat a doc_id
    are packed each by itself.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, limits.piece_tokens(), with_ids=with_ids), "token-pieces")
    return pack_pieces(pieces, limits, fit)
