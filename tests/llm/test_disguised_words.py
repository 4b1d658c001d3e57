"""Disguised words: each kind is restored and scored.  All texts and disguises are made up."""

from __future__ import annotations

import random
import time
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm.textbytes import text_slices
from tidewater.llm.toxicity import LetterModel, Scorer, score_toxicity

PLAIN = ["idiot", "ass", "die", "hate", "stupid", "moron", "letter", "hello", "morning", "all", "good", "summer", "river"]


@pytest.fixture(scope="module")
def letters() -> np.ndarray:
    grams = Counter()
    for word in PLAIN:
        text = b"  " + word.encode() + b" "
        grams.update(text[i] << 16 | text[i + 1] << 8 | text[i + 2] for i in range(len(text) - 2))
    return np.array([(g, 100 * n) for g, n in grams.items()])


@pytest.mark.parametrize(
    "hidden, plain",
    [("id107", "idiot"), ("a55", "ass"), ("di3", "die"), ("hat3", "hate"), ("stuupid", "stupid"), ("d i e", "die"), ("m0r0nnnn", "moron"),
     ("letter", "letter"), ("hello!", "hello "), ("summer", "summer")],
)
def test_readings(letters, hidden, plain):
    assert LetterModel(*letters.T).restore(hidden) == plain


def test_reading_is_the_cheapest_of_all(letters):
    """Against a search through every combination of readings."""
    model, chance = LetterModel(*letters.T), random.Random(4)
    for _ in range(40):
        passage = "".join(chance.choice("idotase1057!") for _ in range(6))
        runs = [(c, len(list(g))) for c, g in groupby(passage)]

        def cost(choice):
            total, state = 0.0, 0x2020
            for text, price in choice:
                total += price
                for byte in text:
                    if byte != 0x20 or state & 0xFF != 0x20:
                        total, state = total + model.cost(state, byte), (state << 8 | byte) & 0xFFFF
            return total + (model.cost(state, 0x20) if state & 0xFF != 0x20 else 0)

        best = {}
        for choice in product(*(model.readings(c, n) for c, n in runs)):
            text = b"".join(t for t, _ in choice).decode()
            best[text] = min(best.get(text, 1e9), cost(choice))
        assert best[model.restore(passage)] == pytest.approx(min(best.values()))


def test_chains_and_very_long_tokens(letters):
    """Words joined by marks and a token of a million characters are decoded whole."""
    [part] = text_slices(pa.array(["idiot moron"]))
    keys = np.sort(np.unique(part.words))
    scorer = Scorer(letters, keys, np.ones(len(keys)))
    sums = lambda *texts: np.concatenate([s for _, s in scorer.restored_sums(pa.array(texts))]).tolist()
    assert sums("id107", "", "-".join(["1d10t"] * 50), "_".join(["m0r0n", "river"] * 20), "good morning", "idiot", None) == [1, 0, 50, 20, 0, 1, 0]
    began = time.monotonic()
    assert sums("ab1" * 100_000 + " m0ron")[0] >= 1
    assert time.monotonic() - began < 60


def test_empty_table_clashing_columns_and_null_ids(spark):
    schema = "doc_id long, text string, evidence string, key long, toxic string, held_out int"
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    assert score_toxicity(spark, spark.createDataFrame([], schema), labels).count() == 0
    rows = [(1, "you idiot", "e", 1, "t", 0), (2, "good morning", "e", 1, "t", 0), (None, "river", "e", 1, "t", 0), (4, None, None, None, None, None)]
    got = score_toxicity(spark, spark.createDataFrame(rows, schema), labels).collect()
    assert len(got) == 4 and all(0 <= r["score"] <= 1 for r in got)
    assert got[0].asDict().keys() == {"doc_id", "held_out", "score", "predicted"}
