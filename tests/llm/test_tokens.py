"""Ids of whole texts, put together from those of their words."""

import numpy as np
from tokenizers import Tokenizer

from gatewaylens.llm.tokens import WordEncoder, tokenizer_path

TEXTS = ["One, two;  (three)\tfour—it's", None, "", "a|b | c<|endoftext|>.", "Été!!! ### x### 漢字́ ̸ ΣΑΣ", "'s ' \"ll\" re="]


def test_ids_are_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    wanted = [np.asarray(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]
    assert list(WordEncoder(tokenizer_path())(TEXTS)) == wanted


def test_new_words_are_encoded_together():
    class Counting:
        texts = 0

        def encode(self, *args, **options):
            return tokenizer.encode(*args, **options)

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder = WordEncoder(tokenizer_path())
    tokenizer, encoder._tokenizer = encoder._tokenizer, Counting()
    list(encoder([" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))]))
    assert 0 < encoder._tokenizer.texts < 10
