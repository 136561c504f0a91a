"""Language identification by cross-parsing against automata of labelled text.

For each language a suffix automaton accepts every substring of a reference
text.  A document is parsed greedily into the longest phrases that occur in
the reference; the language that needs the fewest phrases, each priced at the
logarithm of its reference's length, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REFERENCE_CHARS = 30_000      # letters and word gaps of reference text per language
SAMPLE_DOCS = 60              # labelled rows per language the reference is drawn from
SAMPLE_DOC_CHARS = (100, 4000)  # rows of such length are drawn first
MAX_TOTAL_CHARS = 600_000     # over all languages; more languages get shorter references
SEGMENT = 256                 # symbols parsed side by side; a phrase ends with its segment
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """By code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _plain(text: str) -> str:
    """Lower-case letters with single blanks for everything between them."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def reference_texts(labelled: DataFrame) -> dict[str, str]:
    """Bounded reference text per language from rows with ``text`` and ``lang``.

    At most ``SAMPLE_DOCS`` different texts a language are drawn, whole and in
    hash order.  Where too few are of fitting length, the longest others follow, cut.
    """
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    other = F.when(~F.length("text").between(*SAMPLE_DOC_CHARS), F.length("text"))
    order = Window.partitionBy("lang").orderBy(F.desc("letters"), F.desc_nulls_first("other"), "hash")
    # Copies fall together by their hash, so the draw shuffles no text.
    drawn = (rows.select("lang", "hash", F.col("text").rlike(r"\p{L}").alias("letters"), other.alias("other")).distinct()
             .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS).select("lang", "hash", "n"))
    rows = (rows.join(F.broadcast(drawn), ["lang", "hash"]).groupBy("lang", "n")
            .agg(F.min(F.substring("text", 1, SAMPLE_DOC_CHARS[1])).alias("text")).orderBy("lang", "n").collect())
    texts: dict[str, str] = {}
    for row in rows:
        texts[row["lang"]] = f"{texts.get(row['lang'], '')} {_plain(row['text'])}"
    texts = {k: v.strip() for k, v in texts.items() if v.strip()}
    most = min(REFERENCE_CHARS, MAX_TOTAL_CHARS // max(1, len(texts)))
    return {k: v[:most] for k, v in sorted(texts.items())}


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton: for each state, the next one by symbol."""
    go, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        new = len(go)
        go.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and s not in go[p]:
            go[p][s] = new
            p = link[p]
        if p != -1:
            q = go[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(go)
                go.append(dict(go[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and go[p].get(s) == q:
                    go[p][s] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return go


def _packed(go: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All states' transitions in one array, their rows laid over each other where they leave gaps.

    State s has its transition by symbol c at place ``base[s] + c``, if the
    upper half of the entry there is s; the lower half is the next state.  An
    automaton has at most three transitions for each letter of its text, so
    the array doesn't grow with the alphabet.
    """
    base, entries, free = np.zeros(len(go), np.int32), {}, 0
    for state in sorted(range(len(go)), key=lambda s: -len(go[s])):
        if not go[state]:
            continue
        first, at, tries = min(go[state]), free, 0
        while any(at - first + c in entries for c in go[state]) or at < first:
            at, tries = at + 1, tries + 1
        # the places passed over are mostly taken; later rows start behind them
        free = at if tries > 30 or len(go[state]) == 1 else free
        base[state] = at - first
        for c, to in go[state].items():
            entries[at - first + c] = state << 32 | to
    table = np.full(max(entries, default=0) + width + 1, -1, np.int64)
    table[np.fromiter(entries, np.int64, len(entries))] = np.fromiter(entries.values(), np.int64, len(entries))
    return base, table


class _Model:
    """Parsing tables for all languages over one alphabet: 0 is a gap, 1 an unseen letter, last is padding."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in references]
        alphabet = sorted({c for _, text in references for c in text if c != " "})
        self.width = len(alphabet) + 3
        self.symbol = np.where(_letters(), 1, 0).astype(np.uint16)
        for i, c in enumerate(alphabet):
            self.symbol[ord(c)] = i + 2
        self.cost = [math.log2(len(text) + 1) for _, text in references]
        self.tables = []
        for _, text in references:
            go = _automaton(self.symbol[_code_points(text)].tolist())
            start = np.zeros(self.width, np.int64)  # a new phrase's first state
            start[list(go[0])] = list(go[0].values())
            self.tables.append((*_packed(go, self.width), start))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: symbols, and phrases by language."""
        count = np.zeros(len(texts), np.int64)
        rows, owner = [], []
        for i, text in enumerate(texts):
            s = self.symbol[_code_points(text.lower())]
            s = s[(s != 0) | (np.concatenate(([1], s[:-1])) != 0)]
            if not s.any():
                continue
            count[i] = len(s)
            padded = np.full(-(-len(s) // SEGMENT) * SEGMENT, self.width - 1, np.uint16)
            padded[:len(s)] = s
            rows.append(padded.reshape(-1, SEGMENT))
            owner.append(np.full(len(rows[-1]), i))
        found = np.zeros((len(texts), len(self.names)), np.int64)
        if not rows:
            return count, found
        grid, owner = np.ascontiguousarray(np.concatenate(rows).T), np.concatenate(owner)
        text_ends = grid == self.width - 1
        for k, (base, table, start) in enumerate(self.tables):
            state = np.zeros(grid.shape[1], np.int64)
            new = np.ones(grid.shape[1], np.int32)
            for symbols, ended in zip(grid, text_ends):
                entry = table[base[state] + symbols]
                breaks = entry >> 32 != state
                state = np.where(breaks, start[symbols], entry & 0xFFFFFFFF)
                new += breaks & ~ended
            found[:, k] = np.bincount(owner, new, len(texts))
        return count, found

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        if not self.names:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        count, found = self.phrases(texts)
        bits = found * np.array(self.cost) / np.maximum(count, 1)[:, None]
        order = np.argsort(bits, axis=1, kind="stable")
        best = np.take_along_axis(bits, order, 1)
        lead = 1 - best[:, 0] / np.maximum(best[:, 1], 1e-9) if len(self.names) > 1 else np.ones(len(texts))
        return ([self.names[order[i, 0]] if count[i] else UNKNOWN for i in range(len(texts))],
                [float(min(1.0, max(0.0, lead[i]))) if count[i] else 0.0 for i in range(len(texts))])


@lru_cache(2)
def _model(references: tuple[tuple[str, str], ...]) -> _Model:
    """Built once in each Python worker."""
    return _Model(references)


def identify_languages(docs: DataFrame, references: dict[str, str]) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    ``lang_pred`` is "und" and the score 0 for a null text, a text without
    letters, or if there is no reference.  The score is how much cheaper the
    winner is than the runner-up: 0 for a tie, which the first language in
    code-point order wins, up to 1.  Each row is read by itself, whole however
    long it is, so rows that repeat agree.  An empty table gives no rows.
    """
    fixed = tuple(references.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(fixed)
        for batch in batches:
            size, start = 0, 0
            texts = [t.as_py() or "" for t in batch["text"]]
            for i, text in enumerate(texts):
                size += len(text)
                if size > 4_000_000 or i == len(texts) - 1:
                    lang, score = model.predict(texts[start:i + 1])
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][start:i + 1], pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                        names=["doc_id", "lang_pred", "score"])
                    size, start = 0, i + 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, lang_pred string, score double")
