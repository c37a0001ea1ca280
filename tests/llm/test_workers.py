"""What steps leave behind in the Python workers that run them."""

import os
import re

from gatewaylens.llm import decontamination
from gatewaylens.llm.tokens import tokenizer_path, word_encoder
from gatewaylens.llm.workers import lean


def held_mb():
    with open("/proc/self/smaps_rollup") as f:
        return int(re.search(r"Anonymous:\s+(\d+)", f.read())[1]) / 1024


def test_a_step_gives_its_memory_back():
    @lean
    def step(batches):
        for size in batches:
            held = [os.urandom(1000) for _ in range(size)]
            pin.append(os.urandom(1000))  # stands above the rest, which the system then can't take back by itself
            yield held_mb()
            del held

    pin = []
    before = held_mb()
    assert max(step([150_000])) > before + 100
    assert held_mb() < before + 50


def test_a_step_starts_without_the_words_of_another():
    word_encoder(tokenizer_path())
    list(lean(iter)([]))
    assert word_encoder.cache_info().currsize == 0


def test_packing_keeps_its_own_words_only():
    encoder = word_encoder(tokenizer_path())
    decontamination.word_hashes(b"some words")
    list(lean(iter, "packing")([]))
    assert not decontamination._known
    assert word_encoder(tokenizer_path()) is encoder


def test_decontamination_runs_one_worker_per_task(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three four five six")], "item_id long, text string")
    leaks = decontamination.find_leaks(docs, items)
    assert leaks._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(1, 7)]
