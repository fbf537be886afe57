"""Test winnowing fingerprints against a pure Python rolling hash and sliding window."""

import pytest
import xxhash
from pyspark.sql import functions as F

from dockpulse.llm.winnowing import fingerprint_documents, jaccard_similarity, winnow
from tests.llm.texts import documents, generate_text
from tests.rows import collect_records

SPARK_HASH_SEED = 42


def rotate_right(value, bits):
    return (value >> bits | value << (32 - bits)) % 2**32


def rolling_hashes(text, k):
    words = (text or "").lower().split()
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) % 2**32 for word in words
    ]
    initial_hash = 0
    for pos, value in enumerate(word_hashes[:k]):
        initial_hash ^= rotate_right(value, pos)
    kgram_hashes = [initial_hash] * bool(word_hashes)
    for outgoing, incoming in zip(word_hashes, word_hashes[k:]):
        kgram_hashes.append(
            rotate_right(kgram_hashes[-1] ^ outgoing, 31)
            ^ rotate_right(incoming, k - 1)
        )
    return [value - 2**32 * (value >> 31) for value in kgram_hashes]


def brute_force_fingerprints(text, k, window):
    hashes = rolling_hashes(text, k)
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [
        {"hash": hashes[pos], "position": pos} for pos in sorted(selected_positions)
    ]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 3), (3, 1)])
def test_selects_rightmost_minimum_hash_per_window(spark, k, window):
    texts = [
        None,
        "",
        " \n",
        "One  TWO",
        "tie " * 30,
        "a b " * 20,
        generate_text(30_000, 0),
    ]
    texts += [generate_text(count, count) for count in range(3, 20)]
    input_df = documents(
        spark, [*enumerate(texts), (None, texts[3])], fingerprint="old"
    )
    for row in collect_records(fingerprint_documents(input_df, k, window)):
        assert row["fingerprint"] == brute_force_fingerprints(row["text"], k, window)


def test_detects_and_locates_shared_passages_at_guarantee_threshold(spark):
    rows = [
        (
            seed,
            f"{generate_text(prefix_len, 100 * prefix_len + seed)} {generate_text(12, seed)} {generate_text(9, 99 + prefix_len)}",
        )
        for seed in range(50)
        for prefix_len in (10, 17)
    ]
    fingerprints_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", F.inline("fingerprint")
    )
    shifts_df = fingerprints_df.groupBy("doc_id", "hash").agg(
        F.expr("max(position) - min(position) AS shift")
    )
    assert shifts_df.filter("shift = 7").select("doc_id").distinct().count() == 50


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(2000, 1)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    pairs = [
        (text, text.upper()),
        (None, ""),
        (text, ""),
        (text, generate_text(2000, 2)),
        (text, f"{generate_text(1000, 1)} {generate_text(1000, 3)}"),
        (cjk_text, cjk_text[3:]),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarities = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(winnow("one"), winnow("other"))
        ).collect()
    ]
    assert similarities == pytest.approx([1, 1, 0, 0, 1 / 3, 1], abs=0.04)


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
