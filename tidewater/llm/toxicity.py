"""Toxicity: undo disguises by a noisy-channel decoder, then score the restored text.

Writers hide words by look-alike characters (``1d10t``), by spacing letters out
and by repeating them.  A lattice holds every reading of such a passage with
the cost of its disguise; the Viterbi path under a letter model of ordinary
text is the restored passage.  Words and word beginnings that labelled toxic
texts use far more often than clean ones then carry the score.

Every token with a look-alike beside a letter or with a doubled letter is
decoded, whatever its length, and so are three or more letters set apart.  A
token counts as written or as restored, whichever says more.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import held, stored
from tidewater.llm.textbytes import TextSlice, mix, text_slices
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

#: Labelled texts of each class, chosen by a hash of their id, from which words are learnt.
SAMPLE_PER_CLASS = 5_000
#: Beginnings of words that count as features besides the whole word, in bytes.
PREFIXES = (4, 5, 6, 7, 8)
LEAST_DOCUMENTS = 3
LEAST_LOG_ODDS = 1.5

# Characters that stand for letters in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
_DISGUISE_COST, _REPEAT_COST, _GAP_COST = 1.5, 1.0, 1.0
_GAPS = " ._*-"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALIKE = np.zeros(256, dtype=bool)
_ALIKE[[ord(c) for c in LOOKALIKES if ord(c) < 128]] = True
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ ._*-][^\W_]){2,}(?![^\W_])")
#: Different tokens and passages whose reading a worker remembers.
REMEMBERED = 200_000
# Letters fall into 155 classes for counting: the blank, a to z, and each byte of other letters.
_CLASSES = np.concatenate([[0x20], np.arange(97, 123), np.arange(128, 256)])
_CLASS = np.zeros(256, dtype=np.int32)
_CLASS[_CLASSES] = np.arange(len(_CLASSES))


class LetterModel:
    """Bytes of lower-case words given the two before; a blank stands at word ends."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.counts = dict(zip(grams.tolist(), counts.tolist(), strict=True))
        self.contexts: dict[int, int] = {}
        for gram, n in self.counts.items():
            self.contexts[gram >> 8] = self.contexts.get(gram >> 8, 0) + n
        self.costs: dict[int, float] = {}
        self.restored: dict[str, str] = {}

    def cost(self, context: int, byte: int) -> float:
        gram = context << 8 | byte
        if (known := self.costs.get(gram)) is None:
            known = -math.log((self.counts.get(gram, 0) + 0.02) / (self.contexts.get(context, 0) + 5.12))
            self.costs[gram] = known
        return known

    def readings(self, char: str, n: int) -> list[tuple[bytes, float]]:
        """What ``n`` equal characters may stand for, with the price of the disguise."""
        if char in _GAPS:
            return [(b" ", 0.0), (b"", _GAP_COST / 4 if n == 1 else 4.0)]
        found = [((c * k).encode(), _DISGUISE_COST * n) for c in LOOKALIKES.get(char, "") for k in range(1, min(n, 2) + 1)]
        if char.isalpha():
            found += [((char * k).encode(), _REPEAT_COST * (k < n)) for k in {min(n, 1), min(n, 2), min(n, 6)}]
        elif not char.isdigit() or not found:
            found.append((b" ", _DISGUISE_COST + n))  # a mark that ends a word
        return found

    def restore(self, passage: str) -> str:
        """The likeliest plain reading of a passage, in time that grows with its length."""
        if (known := self.restored.get(passage)) is not None:
            return known
        # A path is its cost and its letters, kept as a chain back to the start.
        paths: dict[int, tuple[float, tuple | None]] = {0x2020: (0.0, None)}
        for char, run in groupby(passage.lower()):
            following: dict[int, tuple[float, tuple | None]] = {}
            readings = self.readings(char, len(list(run)))
            for context, (total, chain) in paths.items():
                for letters, price in readings:
                    state, cost = context, total + price
                    for byte in letters:
                        if byte != 0x20 or state & 0xFF != 0x20:
                            cost += self.cost(state, byte)
                            state = (state << 8 | byte) & 0xFFFF
                    if state not in following or cost < following[state][0]:
                        following[state] = cost, (chain, letters)
            paths = following
        _, _, chain = min((total + (self.cost(state, 0x20) if state & 0xFF != 0x20 else 0), state, chain) for state, (total, chain) in paths.items())
        letters = []
        while chain:
            chain, last = chain
            letters.append(last)
        plain = b"".join(reversed(letters)).decode(errors="replace")
        if len(passage) <= 64:
            if len(self.restored) >= REMEMBERED:
                self.restored.clear()
            self.restored[passage] = plain
        return plain

    def join_spaced(self, text: str) -> str:
        """The text with letters that were set apart joined to words."""
        return _SPACED.sub(lambda m: self.restore(m[0]), text)


def _spaced(part: TextSlice) -> np.ndarray:
    """Texts that may hold three letters set apart."""
    alone = _LETTER[part.data] | _ALIKE[part.data]
    inside = alone.copy()
    alone[1:] &= ~inside[:-1]
    alone[:-1] &= ~inside[1:]
    found = np.zeros(len(alone), dtype=bool)
    found[:-4] = alone[:-4] & alone[2:-2] & alone[4:]
    return np.flatnonzero(part.count(found))


def _odd_tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the tokens of letters and look-alikes that may be disguised."""
    data, letter, alike = part.data, _LETTER[part.data], _ALIKE[part.data]
    tokens = TextSlice(part.first, data, part.offsets)
    tokens.in_word = letter | alike
    starts, ends = tokens.word_bounds
    odd = np.zeros(len(data) + 1, dtype=np.int64)
    odd[1:-1] = (alike[:-1] & letter[1:]) | (letter[:-1] & alike[1:]) | (letter[:-1] & (data[:-1] < 128) & (data[:-1] == data[1:]))
    odd[1:-3] |= (data[:-3] >= 0xC0) & (data[:-3] == data[2:-1]) & (data[1:-2] == data[3:])  # a doubled letter of two bytes
    sums = np.cumsum(odd)
    some = np.flatnonzero(sums[ends - 1] > sums[starts]) if len(starts) else starts
    return starts[some], ends[some], tokens.hashes(starts[some], ends[some])


def _letters(column: pa.Array) -> Iterator[TextSlice]:
    """Slices in lower case whose words are runs of letters."""
    for part in text_slices(column):
        part.data = _LOWER[part.data]
        part.in_word = _LETTER[part.data]
        yield part


def _word_features(part: TextSlice) -> Iterator[np.ndarray]:
    """For every word its hash, then the hashes of its beginnings."""
    starts, ends = part.word_bounds
    yield part.words
    for size in PREFIXES:
        yield mix(part.hashes(starts, np.minimum(starts + size, ends)) + np.uint64(size))


def _learn(batches: Iterator[pa.RecordBatch], toxic: np.ndarray, clean: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents of each class by word feature over the sampled texts, and letters by their context over all texts."""
    letters = np.zeros(len(_CLASSES) ** 3, dtype=np.int64)
    for batch in batches:
        ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
        for part in _letters(batch.column("text")):
            last = np.where(part.in_word, _CLASS[part.data], 0)
            before = np.concatenate([[0], last[:-1]])
            two_before = np.where(before == 0, 0, np.concatenate([[0], before[:-1]]))
            grams = (two_before * len(_CLASSES) + before) * len(_CLASSES) + last
            letters += np.bincount(grams[(before > 0) | (last > 0)], minlength=len(letters))
        for ours, kind in ((toxic, "toxic"), (clean, "clean")):
            for part in _letters(batch.column("text").filter(pa.array(np.isin(ids, ours)))):
                rows = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(part.word_rows))
                features = []
                for hashes in _word_features(part):
                    _, first = np.unique(mix(hashes) + rows, return_index=True)
                    features.append(hashes[first])
                keys, counts = np.unique(np.concatenate(features), return_counts=True)
                yield _counted(kind, keys, counts)
    seen = np.flatnonzero(letters)
    first, second, third = (_CLASSES[seen // len(_CLASSES) ** k % len(_CLASSES)] for k in (2, 1, 0))
    yield _counted("letters", (first << 16 | second << 8 | third).astype(np.uint64), letters[seen])


def _counted(kind: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])


class Scorer:
    """Sums the weights of a text's words, disguised ones as they read when restored."""

    def __init__(self, letters: np.ndarray, keys: np.ndarray, weights: np.ndarray) -> None:
        self.model, self.keys, self.weights = LetterModel(*letters.T), keys, weights
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[keys & np.uint64((1 << 20) - 1)] = True
        self.tokens: dict[int, float] = {}

    def word_weights(self, part: TextSlice) -> np.ndarray:
        words = np.zeros(len(part.words))
        for hashes in _word_features(part) if len(self.keys) else ():
            some = np.flatnonzero(self.likely[hashes & np.uint64((1 << 20) - 1)])
            at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
            hit = self.keys[at] == hashes[some]
            words[some[hit]] = np.maximum(words[some[hit]], self.weights[at[hit]])
        return words

    def sums(self, column: pa.Array) -> Iterator[tuple[TextSlice, np.ndarray, np.ndarray]]:
        """Slices of a column with the summed word weights of each text, and the sum before each word."""
        for part in _letters(column):
            so_far = np.concatenate([[0], np.cumsum(self.word_weights(part))])
            yield part, np.diff(so_far[part.word_rows]), so_far

    def restored_sums(self, column: pa.Array) -> Iterator[tuple[TextSlice, np.ndarray]]:
        """As ``sums``, but a disguised token counts as its plain reading where that weighs more."""
        for part, sums, so_far in self.sums(column):
            starts, ends, hashes = _odd_tokens(part)
            if len(starts):
                distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                plain = self._token_weights(part, distinct.tolist(), starts[first], ends[first])
                word_starts = part.word_bounds[0]
                written = so_far[np.searchsorted(word_starts, ends)] - so_far[np.searchsorted(word_starts, starts)]
                rows = np.searchsorted(part.offsets, starts, side="right") - 1
                sums = sums + np.bincount(rows, np.maximum(plain[which] - written, 0), len(part))
            yield part, sums

    def _token_weights(self, part: TextSlice, hashes: list[int], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.tokens) >= REMEMBERED:
            self.tokens.clear()
        new = [i for i, h in enumerate(hashes) if h not in self.tokens]
        plain = [self.model.restore(part.data[starts[i] : ends[i]].tobytes().decode(errors="replace")) for i in new]
        found = np.concatenate([sums for _, sums, _ in self.sums(pa.array(plain, pa.large_string()))]) if new else ()
        self.tokens.update(zip((hashes[i] for i in new), found, strict=True))
        return np.array([self.tokens[h] for h in hashes])


def _evidence(batches: Iterator[pa.RecordBatch], scorer: Scorer) -> Iterator[pa.RecordBatch]:
    """Summed word weights of every restored text, per word."""
    for batch in batches:
        texts = batch.column("text")
        apart = [part.first + i for part in text_slices(texts) for i in _spaced(part)]
        if apart:
            mask = np.zeros(len(texts), dtype=bool)
            mask[apart] = True
            plain = [scorer.model.join_spaced(t) for t in texts.filter(pa.array(mask)).to_pylist()]
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(plain, texts.type))
        for part, sums in scorer.restored_sums(texts):
            ids = batch.column("doc_id")[part.first : part.first + len(part)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sums / (5 + np.diff(part.word_rows)))], ["doc_id", "evidence"])


def _logistic(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through counted labels, by Newton steps with a weak prior."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (n * (label - p)) - 0.01 * beta
        beta += np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient).clip(-5, 5)
    return float(beta[0]), float(beta[1])


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text from 0 to 1; a null or empty text gets the score of a text without evidence.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0, null ignored).  Rows whose
    ``held_out`` is true, a fifth chosen by a checksum of the id, teach nothing.
    """
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = {
        c: np.array([r[0] for r in labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).select("doc_id").limit(SAMPLE_PER_CLASS).collect()], dtype=np.int64)
        for c in (0, 1)
    }
    learnt = docs.mapInArrow(lambda batches: _learn(batches, sample[1], sample[0]), "kind string, key long, n long")
    count = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind)
    learnt = stored(spark, learnt.groupBy("key", (F.col("kind") == "letters").alias("letter")).agg(*map(count, ("toxic", "clean", "letters"))), "toxicity")
    share = (F.col("toxic") - F.sqrt("toxic") + 0.5) / max(1, len(sample[1]))
    odds = F.log(share / ((F.col("clean") + 0.5) / max(1, len(sample[0]))))
    words = learnt.where(f"not letter and toxic >= {LEAST_DOCUMENTS}").select("key", odds.alias("odds")).where(F.col("odds") > LEAST_LOG_ODDS).toPandas()
    letters = learnt.where("letter").select("key", "letters").toPandas()
    keys = words["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = spark.sparkContext.broadcast((letters.to_numpy(np.int64), keys[order], words["odds"].to_numpy(float)[order]))

    name = f"toxicity {uuid.uuid4().hex}"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _evidence(batches, held(name, lambda: Scorer(*model.value)))

    scored = stored(spark, docs.mapInArrow(weigh, "doc_id long, evidence double"), "toxicity")
    level = F.log1p(50 * F.col("evidence"))
    bins = scored.join(labels, "doc_id").groupBy(F.round(level, 2).alias("level"), "toxic").count().toPandas()
    slope, base = _logistic(bins["level"].to_numpy(float), bins["toxic"].to_numpy(float), bins["count"].to_numpy(float))
    score = 1 / (1 + F.exp(-(slope * level + base)))
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents, learnt from the table ``labels``."""
    return score_toxicity(spark, read_table(spark, base, "documents", ("doc_id", "text")), read_table(spark, base, "labels", ("doc_id", "toxic")))
