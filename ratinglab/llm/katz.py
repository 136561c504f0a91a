"""Text scores by a Katz backoff model of word pairs.

    p(w | v) = d(c(vw)) c(vw) / (c(v) + 1)      if the pair vw was seen
             = a(v) p(w)                         otherwise

d is the Good-Turing discount of counts up to 5, and a(v) the exact weight
that makes p( . | v) sum to 1; p(w) is the additive unigram estimate, which
leaves room for one unseen word.  The 1 added to c(v) keeps some mass for
unseen successors whatever the counts are.

All tokens are shuffled once, with the word before each, to the bucket of
their word, so the counts c(w) and c(vw) meet there.  Words and pairs that
would fill a set part of a bucket are found in a sample and counted first; such
a word's pairs are spread over all buckets, and such a pair's documents too, so
no bucket grows with the corpus.  A document's score is a sum of
logarithms, each known in one bucket, so buckets return partial sums; only
pairs not seen in training need a second look-up, that of a(v).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tables import saved, saved_compactly

DISCOUNTED = 5             # counts up to this one are discounted
SMOOTHING = 0.1
BUCKET_TOKENS = 1_000_000
COMMON_PART = 1 / 20       # of a bucket; words and pairs with more tokens are spread
SALTED_DOCS = 256          # neighbouring documents whose common pairs stay together
CHUNK_TOKENS = 700_000

START, END = np.uint64(0), np.uint64(1)
CONTEXT = np.uint64((1 << 48) - 1)  # of a word's hash, the bits that name it as a context
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_COUNTS = [f"n{r}" for r in range(1, DISCOUNTED + 2)]

_ENTRIES = "bucket int, docs array<long>, train array<boolean>, doc array<short>, word array<long>, low array<int>, high array<short>, times array<int>"
# What a bucket returns, by kind:
# 0  a document's part: tokens, known tokens (known), logarithms (x: unigram, y: pairs), pairs by count, unseen pairs (n6)
# 1  what followed the word id: different words (tokens), their own counts (x), pairs by count; known: the word's own count
# 2  a pair not seen in training: id is the word before
# 3  totals: different words (known), pairs by count
_SUMS = ("kind int, id long, doc_id long, tokens long, known long, x double, y double, "
         + ", ".join(f"{c} int" for c in _COUNTS))
_TYPES = {"kind": pa.int32(), "id": pa.int64(), "doc_id": pa.int64(), "tokens": pa.int64(), "known": pa.int64(),
          "x": pa.float64(), "y": pa.float64(), **{c: pa.int32() for c in _COUNTS}}


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of whole documents: ids, training flags, and each token's document and word; END closes a text."""
    def chunk(ids, train, codes):
        size = np.array([len(c) for c in codes])
        return np.array(ids, np.int64), np.array(train, bool), np.repeat(np.arange(len(ids)), size), np.concatenate(codes)

    for batch in batches:
        ids, train, codes, size = [], [], [], 0
        for doc, learn, text in zip(batch["doc_id"].to_pylist(), batch["train"].to_pylist(), batch["text"]):
            words = (text.as_py() or "").encode().translate(_LOWER).split()
            codes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
            codes[-1] = np.append(np.maximum(codes[-1], np.uint64(2)), END)
            ids.append(doc)
            train.append(learn)
            size += len(codes[-1])
            if size > CHUNK_TOKENS or len(ids) == 30_000:
                yield chunk(ids, train, codes)
                ids, train, codes, size = [], [], [], 0
        if ids:
            yield chunk(ids, train, codes)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _before(word: np.ndarray) -> np.ndarray:
    """The context of each token: the word before it, or START."""
    before = np.append(START, word[:-1] & CONTEXT)
    before[before == END] = START
    return before


def _pair(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return _mix(word) ^ (before * np.uint64(0xD6E8FEB86659FD93))


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` are in the sorted array ``known``, and their places there."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def _sampled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk: tokens of each pair, weighted.  In place of its id, a document has its weight in thousandths."""
    for weight, _, doc, word in _tokens(batches):
        before = _before(word)
        _, first, p = np.unique(_pair(word, before), return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(word[first].view(np.int64)), pa.array(before[first].view(np.int64)),
                                          pa.array(np.bincount(p, weight[doc] / 1000))], names=["word", "before", "n"])


def _exact_counts(common: np.ndarray, pairs: np.ndarray):
    """Training tokens of each common word, then of each common pair, then of all; last, all tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(common) + len(pairs) + 2, np.int64)
        for _, train, doc, word in _tokens(batches):
            learnt = train[doc]
            often, at = _among(word, common)
            often &= learnt
            n[:len(common)] += np.bincount(at[often], minlength=len(common))
            hot, at = _among(_pair(word[often], _before(word)[often]), pairs)
            n[len(common):-2] += np.bincount(at[hot], minlength=len(pairs))
            n[-2:] += learnt.sum(), len(word)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["at", "n"])
    return run


def _entries(common: np.ndarray, pairs: np.ndarray, buckets: int):
    """Tokens with the word before them, a row for each chunk and bucket, repeats in a document counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for chunk, (ids, train, doc, word) in enumerate(_tokens(batches)):
            before = _before(word)
            often = np.flatnonzero(_among(word, common)[0])
            spread = np.zeros(len(word), np.uint64)
            spread[often] = _mix(before[often])
            hot = often[_among(_pair(word[often], before[often]), pairs)[0]]
            part = (doc[hot] // SALTED_DOCS + (chunk << 8) + (task << 32) + 1).astype(np.uint64)
            spread[hot] ^= _mix(_mix(part) ^ before[hot])
            bucket = (_mix(word ^ spread) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((doc, before, word, bucket))
            bucket, word, before, doc = bucket[order], word[order], before[order], doc[order]
            new = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])
                                                 | (doc[1:] != doc[:-1]) | (bucket[1:] != bucket[:-1]))))
            times = np.diff(np.append(new, len(word))).astype(np.int32)
            bucket, word, before, doc = bucket[new], word[new], before[new], doc[new]
            edge = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
            rows = []
            for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
                there, local = np.unique(doc[a:b], return_inverse=True)
                rows.append((int(bucket[a]), ids[there], train[there], local.astype(np.int16),
                             word[a:b].view(np.int64), before[a:b].astype(np.uint32).view(np.int32),
                             (before[a:b] >> np.uint64(32)).astype(np.uint16).view(np.int16), times[a:b]))
            types = (pa.int32(), *map(pa.list_, (pa.int64(), pa.bool_(), pa.int16(), pa.int64(), pa.int32(), pa.int16(), pa.int32())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["bucket", "docs", "train", "doc", "word", "low", "high", "times"])
    return run


def _bucket_sums(common: np.ndarray, common_counts: np.ndarray, common_pairs: np.ndarray, pair_counts: np.ndarray):
    """Count one bucket's words and pairs, and return what they add to documents and to backoff weights."""
    def run(table: pa.Table) -> pa.Table:
        flat = lambda c: np.concatenate([x.values.to_numpy(zero_copy_only=False) for x in table[c]])
        word, times = flat("word").view(np.uint64), flat("times")
        before = flat("low").view(np.uint32) + (flat("high").view(np.uint16).astype(np.uint64) << np.uint64(32))
        docs = flat("docs")
        size = np.array([len(x) for x in table["docs"]])
        at = np.repeat(np.cumsum(size) - size, [len(x) for x in table["doc"]]) + flat("doc")
        learnt = np.where(flat("train")[at], times, 0)

        words, w = np.unique(word, return_inverse=True)
        count = np.bincount(w, learnt, len(words)).astype(np.int64)
        often = np.isin(words, common)
        count[often] = common_counts[np.searchsorted(common, words[often])]
        pair, first, p = np.unique(_pair(word, before), return_index=True, return_inverse=True)
        pairs = np.bincount(p, learnt, len(pair)).astype(np.int64)
        hot, place = _among(pair, common_pairs)
        pairs[hot] = pair_counts[place[hot]]

        c, cv = count[w], pairs[p]
        context = np.where((word != END) & (c > 0), -np.log10(c + 1.0), 0.0)  # the word as its successor's context
        score = np.where(cv > 0, np.log10(np.maximum(cv, 1)), np.log10(c + SMOOTHING)) + context
        n = len(docs)

        def part(kind: int, length: int, **columns: np.ndarray) -> pa.Table:
            columns["kind"] = np.full(length, kind)
            return pa.table({name: pa.array(columns[name].astype(t.to_pandas_dtype())) if name in columns
                             else pa.nulls(length, t) for name, t in _TYPES.items()})

        by_count = lambda rows, times, of, n: {
            f"n{r}": np.bincount(rows, times * (of == r), n) for r in range(1, DISCOUNTED + 1)}
        new = cv == 0
        parts = [part(0, n, doc_id=docs, tokens=np.bincount(at, times, n), known=np.bincount(at, times * (c > 0), n),
                      x=np.bincount(at, times * np.log10(c + SMOOTHING), n), y=np.bincount(at, times * score, n),
                      **by_count(at, times, cv, n) | {f"n{DISCOUNTED + 1}": np.bincount(at, times * new, n)}),
                 part(2, int(new.sum()), id=before[new].view(np.int64), doc_id=docs[at[new]], tokens=times[new])]
        own = (count > 0) & ~often
        parts.append(part(1, int(own.sum()), id=(words[own] & CONTEXT).view(np.int64), known=count[own]))
        seen = (pairs > 0) & ~hot
        contexts, v = np.unique(before[first][seen], return_inverse=True)
        follower, pairs = c[first][seen], pairs[seen]
        parts.append(part(1, len(contexts), id=contexts.view(np.int64), tokens=np.bincount(v, minlength=len(contexts)),
                          x=np.bincount(v, follower, len(contexts)), **by_count(v, 1, pairs, len(contexts))))
        parts.append(part(3, 1, known=np.array([own.sum()]),
                          **{f"n{r}": np.array([(pairs == r).sum()]) for r in range(1, DISCOUNTED + 2)}))
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(parts)
    return run


def discounts(counts: list[int]) -> list[float]:
    """Katz's Good-Turing discounts of counts 1 to 5, from how many pairs have each count from 1 to 6.

    Where the counts of counts are too few to give a value between 0 and 1,
    half a count is taken off.
    """
    out = []
    tail = (DISCOUNTED + 1) * counts[DISCOUNTED] / counts[0] if counts[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * counts[r] / (r * counts[r - 1]) - tail) / (1 - tail) if counts[r - 1] and tail != 1 else 0.0
        out.append(d if 0 < d < 1 else (r - 0.5) / r)
    return out


def _common(rows: DataFrame, bucket_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, and pairs as words and contexts, with more than ``COMMON_PART`` of a bucket's tokens, by estimate.

    A document is drawn with a chance that grows with its length, so that long
    ones, which can add much at once, are not missed.
    """
    chance = F.least(F.lit(1.0), (F.coalesce(F.length("text"), F.lit(0)) + 20) * 5 / bucket_tokens)
    drawn = rows.withColumn("chance", chance).where(F.rand(7) < F.col("chance")).select(
        (1000 / F.col("chance")).cast("long").alias("doc_id"), "text", "train")
    counted = saved(drawn.mapInArrow(_sampled_counts, "word long, before long, n double")
                    .groupBy("word", "before").agg(F.sum("n").alias("n")), "common-words")
    least = bucket_tokens * COMMON_PART
    words = [r["word"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > least).collect()]
    pairs = counted.where(F.col("n") > least).select("word", "before").collect()
    as_words = lambda values: np.array(values, np.int64).view(np.uint64)
    word, before = as_words([r["word"] for r in pairs]), as_words([r["before"] for r in pairs])
    order = np.argsort(_pair(word, before))
    return np.unique(as_words([*words, *(r["word"] for r in pairs), 1])), word[order], before[order]


def score_texts(docs: DataFrame, train: Column, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """Learn from the documents where ``train`` is true and score all of them.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (the additive
    unigram model alone) and score, both log10 probabilities of the whole
    text.  Null texts are empty: their only token is the end.  Rows that
    repeat a doc_id are summed.  Without training documents every token has
    the probability of an unseen word, which is then 1.  Long texts are scored
    whole.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    common, pair_words, pair_contexts = _common(rows, bucket_tokens)
    pairs = _pair(pair_words, pair_contexts)
    exact = np.zeros(len(common) + len(pairs) + 2, np.int64)
    for r in rows.mapInArrow(_exact_counts(common, pairs), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        exact[r["at"]] = r["n"]
    common_counts, pair_counts, (learnt, tokens) = exact[:len(common)], exact[len(common):-2], exact[-2:].tolist()
    texts = int(common_counts[np.searchsorted(common, END)])

    buckets = max(1, -(-tokens // bucket_tokens))
    sums = saved_compactly(rows.mapInArrow(_entries(common, pairs, buckets), _ENTRIES).groupBy("bucket")
                 .applyInArrow(_bucket_sums(common, common_counts, pairs, pair_counts), _SUMS), "pair-sums")
    totals = sums.where("kind = 3").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*_COUNTS, "known"]]).first()
    words = totals["known"] + int((common_counts > 0).sum())
    cut = discounts([totals[c] + int((pair_counts == r).sum()) for r, c in enumerate(_COUNTS, 1)])
    unit = learnt + SMOOTHING * (words + 1)
    log_unit = float(np.log10(unit))
    by_count = lambda values: sum((F.coalesce(f"n{r}", F.lit(0)) * float(x) for r, x in enumerate(values, 1)), F.lit(0.0))

    # log10 of a(v) (c(v) + 1): the division by c(v) + 1 is already in the document's sum
    follow = sums.where("kind = 1").select(
        "id", "known", by_count([r * (1 - d) for r, d in enumerate(cut, 1)]).alias("left"),
        (F.coalesce("x", F.lit(0.0)) + F.coalesce("tokens", F.lit(0)) * SMOOTHING).alias("taken"))
    seen = pair_counts > 0
    kept_off = np.array([0, *(r * (1 - d) for r, d in enumerate(cut, 1)), 0])[np.minimum(pair_counts, DISCOUNTED + 1)]
    taken = common_counts[np.searchsorted(common, pair_words)] + SMOOTHING
    follow = follow.unionByName(_context_counts(docs, common, common_counts, texts), True).unionByName(
        _pair_weights(docs, pair_contexts[seen], kept_off[seen], taken[seen]), True).groupBy("id").agg(
        F.sum("known").alias("known"), F.sum("left").alias("left"), F.sum("taken").alias("taken"))
    weights = follow.where("known > 0").select("id", F.log10(
        (1 + F.coalesce("left", F.lit(0.0))) / (1 - F.coalesce("taken", F.lit(0.0)) / unit)).alias("weight"))
    backoff = (sums.where("kind = 2").select("id", F.col("doc_id").alias("_id"), "tokens").join(weights, "id")
               .groupBy("_id").agg(F.sum(F.col("tokens") * F.col("weight")).alias("backoff")))

    start = float(np.log10(texts + 1.0)) if texts else 0.0
    starts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(-start).alias("y"))
    by_doc = (sums.where("kind = 0").select("doc_id", "tokens", "known", "x", (
        F.col("y") + by_count([*np.log10(cut), -log_unit])).alias("y")).unionByName(starts, True)
        .groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("tokens", "known", "x", "y")]))
    return by_doc.join(backoff, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(learnt).cast("long").alias("train_tokens"),
        (F.col("x") - F.col("tokens") * log_unit).alias("base_score"),
        (F.col("y") + F.coalesce("backoff", F.lit(0.0))).alias("score"))


def _context_counts(docs: DataFrame, common: np.ndarray, counts: np.ndarray, texts: int) -> DataFrame:
    """How often common words, and the start of a text, were a context in training."""
    rows = [(int(w & CONTEXT), int(n)) for w, n in zip(common, counts) if w != END] + [(0, texts)]
    return docs.sparkSession.createDataFrame(rows, "id long, known long")


def _pair_weights(docs: DataFrame, contexts: np.ndarray, left: np.ndarray, taken: np.ndarray) -> DataFrame:
    """What common pairs add to the backoff weights of their contexts."""
    rows = list(zip(contexts.view(np.int64).tolist(), left.tolist(), taken.tolist()))
    return docs.sparkSession.createDataFrame(rows, "id long, left double, taken double")
