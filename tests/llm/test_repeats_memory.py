"""Memory that one worker needs while it looks for repeated passages, on made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from tidewater.llm import repeats


def peak_bytes(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def surroundings(n: int) -> list[bytes]:
    chance = random.Random(5)
    words = [bytes(chance.choices(b"abcdefghij", k=chance.randint(2, 9))) + b" " for _ in range(300)]
    text = lambda: b"".join(chance.choices(words, k=60))[:100]
    return [text() + b"\xff" + text() for _ in range(n)]


def test_sorting_many_surroundings_takes_little_memory():
    texts = surroundings(1000)
    texts[7] = texts[3]
    found = []
    peak = peak_bytes(lambda: found.extend(repeats.shared_windows(texts, [101] * len(texts))))
    assert [i for i, starts in enumerate(found) if starts == list(range(101))] == [3, 7]
    assert peak < 100 * sum(map(len, texts))


def test_windows_of_a_large_batch_are_listed_in_portions():
    texts = surroundings(2500)
    n = len(texts)
    columns = {"anchor": [1] * n, "text": texts, "alone": [True] * n, "key": list(range(n)), "first": [0] * n, "windows": [101] * n}
    batch = pa.RecordBatch.from_pydict(columns)
    counts = []
    peak = peak_bytes(lambda: counts.extend(len(b) for b in repeats._single_windows(iter([batch]))))
    assert sum(counts) == 101 * n
    assert peak < 30 << 20
