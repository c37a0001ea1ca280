"""Finding licence notices in texts with a positional index of rare words.

Every licence template is stored as the places of those of its words that are
rarest in the corpus, enough of them that some are in place in every text that
matches.  Each place of such a word in a text, less the word's place in the
template, says where the template would start.  Where several rare words agree on
a start, the template's words are compared there, and its key phrase must stand
in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short licence references whose every place is counted.
REFERENCES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Template(NamedTuple):
    label: str
    key_phrase: str
    words: str


# Standard notices of common licences, as words.
TEMPLATES = [
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files the software to deal in the software without restriction"),
    Template("mit", "mit license", "released under the mit license"),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("gpl-3", "gnu general public license version 3",
             "licensed under the gnu general public license version 3"),
    Template("gpl", "gnu general public license",
             "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("mpl-2", "mozilla public license",
             "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
]
LEAST_AGREEING = 2    # rare words that must point to the same start
LEAST_SCORE = 0.7     # share of a template's words found in their places

# Bytes that part words: everything in ASCII but digits and lower-case letters.
_PARTING = bytes(32 if b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F else b for b in range(256))
REPORT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def text_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text after lower-casing A-Z: runs of letters, digits and non-ASCII characters."""
    return (text or b"").lower().translate(_PARTING).split()


def _phrase_places(words: list[bytes], phrase: list[bytes], rare: int) -> list[int]:
    """Starts of a phrase, found through its word number ``rare``."""
    out, at = [], rare - 1
    try:
        while True:
            at = words.index(phrase[rare], at + 1)
            if at >= rare and words[at - rare:at - rare + len(phrase)] == phrase:
                out.append(at - rare)
    except ValueError:
        return out


class LicenceIndex:
    """Postings of each template's rarest words.

    A match may miss some of a template's words.  As many words as that, and
    ``LEAST_AGREEING`` more, have postings, so every match is found.
    """

    def __init__(self, templates: list[Template], texts_with: dict[bytes, int], texts: int):
        self.templates = [(t.label, t.key_phrase.encode().split(), t.words.encode().split()) for t in templates]
        self.idf = {w: math.log((1 + texts) / (1 + texts_with.get(w, 0))) for _, _, words in self.templates for w in words}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, _, words) in enumerate(self.templates):
            missed = sum((len(words) - m) / len(words) >= LEAST_SCORE for m in range(1, len(words)))
            rare = set(sorted(set(words), key=lambda w: (-self.idf[w], w))[:missed + LEAST_AGREEING])
            for at, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((n, at))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """The labels of templates that stand in a text, each with its best score."""
        if len(self.postings.keys() & set(words)) < LEAST_AGREEING:
            return {}
        starts: Counter[tuple[int, int]] = Counter()
        for at, word in enumerate(words):
            if word in self.postings:
                starts.update((n, at - place) for n, place in self.postings[word])
        best: dict[str, float] = {}
        for (n, start), agreeing in starts.items():
            label, key, template = self.templates[n]
            if agreeing < LEAST_AGREEING:
                continue
            there = words[max(0, start):start + len(template)]
            score = sum(a == b for a, b in zip(template[max(0, -start):], there)) / len(template)
            if score >= LEAST_SCORE and _phrase_places(there, key, 0):
                best[label] = max(score, best.get(label, 0.0))
        return best


def _texts_with(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many texts each licence word occurs; the vocabulary bounds the result."""
    def count(batches):
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"]:
                seen.update(vocabulary.intersection(text_words(text)))
            yield pd.DataFrame({"word": list(seen), "texts": list(seen.values())})

    counted = texts.mapInPandas(count, "word binary, texts long")
    return {bytes(r.word): r.texts for r in counted.groupBy("word").agg(F.sum("texts").alias("texts")).collect()}


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """Per document: its words, the places of the short references, and all licence labels.

    ``score`` is 1 where a reference stands, else the best template's share of
    words in place, else 0.  Null and empty texts have no words and no labels;
    repeated rows are scanned one by one.
    """
    templates = TEMPLATES if templates is None else templates
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    vocabulary = {w for t in templates for w in t.words.encode().split()}
    index = LicenceIndex(templates, _texts_with(texts, vocabulary), docs.count())
    references = []
    for phrase, label in REFERENCES.items():
        words = phrase.encode().split()
        rare = max(range(len(words)), key=lambda i: index.idf.get(words[i], math.inf))
        references.append((words, label, rare))

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text_words(text)
                found = {}
                for phrase, label, rare in references:
                    if places := _phrase_places(words, phrase, rare):
                        found[label] = places
                places = [p for each in found.values() for p in each]
                others = index.matches(words)
                score = 1.0 if places else max(others.values(), default=0.0)
                rows.append((doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(found)), ",".join(sorted({*found, *others})), score))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInPandas(scan, REPORT)
