"""Very long texts: time in proportion to their length, and counts without a limit."""

import re
import time

import numpy as np

from transitlake.llm import language, secrets

ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----(.*?)-----END \1-----", re.DOTALL)


def test_armours_are_those_of_a_plain_search():
    rng = np.random.default_rng(5)
    # Made up for the test: lines around keys, without any key.
    pieces = [f"-----{word} {label}PRIVATE KEY-----" for word in ("BEGIN", "END") for label in ("", "RSA ", "EC ")] + ["abc\n", "-----", "\n", "BEGIN PRIVATE KEY-----", "END RSA PRIVATE KEY-----"]
    for _ in range(2000):
        text = "".join(rng.choice(pieces, rng.integers(1, 14)))
        assert list(secrets.armours(text)) == [(m.start(), m.end(), m[2]) for m in ARMOUR.finditer(text)], text


def test_unclosed_keys_take_time_in_proportion():
    text = "-----BEGIN PRIVATE KEY-----\n" * 350_000 + "-----END RSA PRIVATE KEY-----"  # made up: 10 MB of opening lines
    start = time.process_time()
    assert secrets.find_secrets(text) == []
    assert time.process_time() - start < 30


def test_frequent_ngrams_of_a_long_text_rank_by_their_full_count():
    text = b"b " * 400_000 + b"a " * 300_000 + b"c " * 500_000
    _, gram, rank = language.ranked(*language.gram_counts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
    single = {int(g) & 255: r for g, r in zip(gram, rank) if int(g) >> 8 == 1}
    assert sorted(single, key=single.get) == [int(language._FOLD[ord(x)]) for x in "cba"]
