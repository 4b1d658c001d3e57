"""How text filters interact: what each removes, in every order in which they may run.

Five filters judge every text by itself, so the outcome of any order follows
from the number of documents for each set of failing filters.  Copies are
found in radix tries: equal texts end at one node, which holds the smallest
document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.session import ship_library
from tidewater.sources.tables import read_table

FILTERS = "ABCDE"
#: A: fewer words; B: a smaller percentage of distinct words; C: a greater percentage of capitals; D: any of these.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 200, 50, 2, b"#$%&*|"
_CAPITALS = bytes(range(0x41, 0x5B))
#: Bytes of text a task holds in one trie before it begins another.
TRIE_BYTES = 32 << 20
_PREFIX = 64


def failing_rules(text: str) -> str:
    """The letters of the filters A to D that ``text`` fails; words end at blanks, tabs and line breaks."""
    data = text.encode()
    words = data.split()
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * (len(data) - len(data.translate(None, _CAPITALS))) > MOST_CAPITALS * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return "".join(letter for letter, failed in zip(FILTERS, fails, strict=False) if failed)


class TextTrie:
    """A radix trie of byte strings; the node where a string ends holds the smallest number given with it."""

    def __init__(self) -> None:
        self.root = [b"", {}, None]  # label of the edge above, nodes below by first byte, smallest number

    def insert(self, text: bytes, number: int) -> list:
        """Add ``text`` and return its last node."""
        node, at = self.root, 0
        while at < len(text):
            below = node[1].get(text[at])
            if below is None:
                below = [text[at:], {}, None]
                node[1][text[at]] = below
            elif not text.startswith(below[0], at):
                label, same = below[0], _common(below[0], text, at)
                upper = [label[:same], {label[same]: below}, None]
                below[0], node[1][text[at]] = label[same:], upper
                below = upper
            node, at = below, at + len(below[0])
        if node[2] is None or number < node[2]:
            node[2] = number
        return node


def _common(label: bytes, text: bytes, at: int) -> int:
    """Length of the common beginning of ``label`` and ``text[at:]``, which differ within it."""
    low, high = 1, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failing filters of each text.  Only the copies with the smallest id of a batch still need their text."""
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
        least, rules = {}, {}
        for n, text in zip(ids, texts, strict=True):
            if text not in rules:
                rules[text] = failing_rules(text)
            if n is not None and n < least.get(text, n + 1):
                least[text] = n
        copies = [n is not None and n > least[text] for n, text in zip(ids, texts, strict=True)]
        failing = [rules[text] + "E" * copy for text, copy in zip(texts, copies, strict=True)]
        open_texts = [None if copy or n is None else text for n, text, copy in zip(ids, texts, copies, strict=True)]
        columns = [batch.column("doc_id"), batch.column("part"), pa.array(failing, pa.string()), pa.array(open_texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failing", "text"])


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the letter E where a smaller id has the same text.  Equal texts come together."""

    def finish() -> pa.RecordBatch:
        failing = [f + "E" * (end[2] < n) for n, _, f, end in rows]
        columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()), pa.array(failing, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failing"])

    trie, rows, held, last = TextTrie(), [], 0, None
    for batch in batches:
        for n, part, failing, text, code in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held > TRIE_BYTES and code != last:
                yield finish()
                trie, rows, held = TextTrie(), [], 0
            data = text.encode()
            rows.append((n, part, failing, trie.insert(data, n)))
            held, last = held + len(data), code
    yield finish()


def failing_filters(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document with the letters of all filters it fails: ``doc_id, part, failing``.

    ``part`` is the source, and a null text or source counts as empty.  Filter
    E fails where a smaller ``doc_id`` has the same text; a document without
    an id neither fails it nor makes others fail.  Texts are dealt to tasks
    by ranges of their beginnings; where many begin alike, a hash tells them apart.
    """
    ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    judged = stored(spark, docs.mapInArrow(_judge, "doc_id long, part string, failing string, text string"), "filter_audit")
    place = F.substring("text", 1, _PREFIX), F.col("code")
    asked = judged.where("text is not null").withColumn("code", F.xxhash64("text"))
    asked = asked.repartitionByRange(*place).sortWithinPartitions(*place)
    found = asked.mapInArrow(_find_copies, "doc_id long, part string, failing string")
    return judged.where("text is null").drop("text").union(found)


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, by part.

    Rows are ``part, filter_order, step``; counts are ``kept`` after the step,
    ``removed`` by it, ``redundant`` (it would remove them, but they are gone),
    ``unique_fails`` (no other filter removes them), ``good_lost`` and
    ``toxic_lost`` (removed with that label) and ``shapley`` (removed by the
    filter, summed over all orders).  Of several labels of a document the
    greatest counts.  An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    is_set = lambda name: F.count_if(F.col(name) == 1).alias(name)
    sets = failing_filters(spark, docs).join(marks, "doc_id", "left")
    sets = stored(spark, sets.groupBy("part", "failing").agg(F.count("*").alias("n"), is_set("good"), is_set("toxic")), "filter_audit")
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = sets.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumns({"letter": F.expr("substring(filter_order, step, 1)"), "earlier": F.expr("substring(filter_order, 1, step - 1)")})
    fails, gone = F.expr("instr(failing, letter) > 0"), F.expr("translate(failing, earlier, '') <> failing")
    total = lambda rows, amount="n": F.sum(F.when(rows, F.col(amount)).otherwise(0)).cast("long")
    # The filter is the first of those a document fails in an equal share of all orders.
    share = F.sum(F.when(fails, F.col("n") * F.expr("120 div length(failing)")).otherwise(0)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failing") == F.col("letter")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        share.alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The filter audit of all documents by source."""
    docs = read_table(spark, base, "documents", ("doc_id", "text", "source"))
    return audit_filters(spark, docs, read_table(spark, base, "labels", ("doc_id", "quality", "toxic")))
