"""Secrets against plain regular expressions and entropies counted anew; all credentials are made up for the tests."""

import hashlib
import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from gatewaylens.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""".replace("password", "(?i:password").replace("key)", "key))"))
DOCS = "doc_id long, text string, secrets string"  # the last one clashes with a name used inside


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]


def highest_entropy(found, window=20):
    def bits(part):
        return -sum(n / window * math.log2(n / window) for n in Counter(part).values())
    return max(bits(found[i:i + window]) for i in range(len(found) - window + 1))


def test_base_spans(spark):
    draw = random.Random(8)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "'", '"', "é", "AKIA", "0123456789abcdef", "ABCDEFGH1234", "x", "hunter22", "\n", "."]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(400)]
    got = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()}
    for i, text in enumerate(texts):
        spans = base_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [got[i][f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]


def test_entropy(spark):
    draw = random.Random(9)
    found = ["".join(draw.choice(secrets.KEY_CHARACTERS[:draw.choice([1, 3, 16, 67])]) for _ in range(draw.randrange(20, 90))) for _ in range(300)]
    got = spark.createDataFrame([(f,) for f in found], "f string").select("f", secrets.highest_entropy(F.col("f")).alias("bits")).collect()
    assert all(math.isclose(r.bits, highest_entropy(r.f), abs_tol=1e-9) for r in got)


def test_redaction_keeps_every_other_character(spark):
    texts = ["\ufeffsecret=abcdefgh \ufeff😀", "é secret=abcdefgh\ufeff", "secret=abcdefghsecret=abcdefgh", "none \ufeff"]
    docs = secrets.find_secrets(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS))
    got = [r[0] for r in docs.orderBy("doc_id").select(secrets.redact(F.col("text"), F.col("secrets"))).collect()]
    assert got == ["\ufeff[redacted] \ufeff😀", "é [redacted]\ufeff", "[redacted]", "none \ufeff"]


def test_long_strings_and_many_matches(spark):
    draw = random.Random(10)
    image = "".join(draw.choice(secrets.KEY_CHARACTERS) for _ in range(200_000))
    many = "é token=abcdefgh1 and more text between the two\n" * 10_000
    docs = spark.createDataFrame([(1, image, "x"), (2, many, "x")], DOCS)
    began = time.monotonic()
    found = secrets.find_secrets(docs)
    got = {r.doc_id: r for r in found.select("doc_id", F.size("secrets").alias("n"), secrets.redact(F.col("text"), F.col("secrets")).alias("clean")).collect()}
    assert (got[1].n, got[1].clean) == (1, "[redacted]")
    assert (got[2].n, got[2].clean) == (10_000, many.replace("token=abcdefgh1", "[redacted]"))
    assert time.monotonic() - began < 60
