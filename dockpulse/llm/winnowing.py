"""Document fingerprinting by winnowing, using built-in Spark functions and no shuffle.

Each k-gram of words is hashed, and the minimum of every window of w consecutive hashes is selected,
with ties going to the rightmost (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for
document fingerprinting", 2003). Two texts that share w + k - 1 consecutive words are guaranteed to
share a hash, whose positions locate the matching passage in both.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.columns import ColumnOrName

GRAM_WORDS = 5
WINDOW = 8

# Thai, Lao, Chinese and Japanese are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

_HASH_BITS = 32
_MAX_POSITION = 2**31 - 1


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), func)[0]


def _word_hashes(text: ColumnOrName) -> Column:
    """Hash each word to 32 bits, stored in both halves of a long so a shift rotates the hash."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    high_bits = F.transform(
        words, lambda word: F.shiftleft(F.xxhash64(word), _HASH_BITS)
    )
    return F.transform(
        high_bits, lambda bits: bits.bitwiseOR(F.shiftrightunsigned(bits, _HASH_BITS))
    )


def _window_starts(values: Column, width: int) -> Column:
    """Return 0-based sliding window offsets. A non-empty array shorter than ``width`` has one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - width, F.lit(0)))
    return F.when(F.size(values) > 0, starts).otherwise(F.array().cast("array<int>"))


def _gram_keys(hashes: Column, gram_words: int) -> Column:
    """Encode each k-gram as a long that sorts by hash, then by descending position.

    Uses a cyclic-polynomial rolling hash: each word hash is rotated by its offset in the k-gram,
    and the results are combined with XOR.
    """

    def build_sort_key(start: Column) -> Column:
        rotated = (
            F.shiftrightunsigned(
                F.coalesce(F.get(hashes, start + offset), F.lit(0)), offset
            )
            for offset in range(1, gram_words)
        )
        gram_hash = reduce(
            lambda left, right: left.bitwiseXOR(right), rotated, F.get(hashes, start)
        )
        return F.shiftleft(gram_hash, _HASH_BITS).bitwiseOR(_MAX_POSITION - start)

    return F.transform(_window_starts(hashes, gram_words), build_sort_key)


def _window_minima(keys: Column, window: int) -> Column:
    minima = F.transform(
        _window_starts(keys, window),
        lambda start: F.array_min(F.slice(keys, start + 1, window)),
    )
    return F.array_distinct(minima)


def winnow(
    text: ColumnOrName, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> Column:
    """Fingerprint a text as the ``hash`` and word ``position`` of each selected k-gram, in order.

    Case and whitespace differences are ignored. A text with fewer than ``gram_words`` words is a
    single k-gram. A text that is null or has no words yields an empty fingerprint.
    """
    if not 1 <= gram_words <= _HASH_BITS or window < 1:
        raise ValueError(
            f"gram_words must be from 1 to {_HASH_BITS}, and window positive"
        )
    keys = _bind_once(_word_hashes(text), lambda hashes: _gram_keys(hashes, gram_words))
    return F.transform(
        _bind_once(keys, lambda all_keys: _window_minima(all_keys, window)),
        lambda key: F.struct(
            F.shiftright(key, _HASH_BITS).cast("int").alias("hash"),
            (_MAX_POSITION - key.bitwiseAND(_MAX_POSITION))
            .cast("int")
            .alias("position"),
        ),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``hash@position`` entries."""
    entries = F.transform(
        fingerprint, lambda gram: F.concat_ws("@", gram["hash"], gram["position"])
    )
    return F.array_join(entries, " ")


def fingerprint_documents(
    documents: DataFrame, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's ``text``.

    Rows are processed independently, regardless of id, in time linear in the text length.
    """
    return documents.withColumn("fingerprint", winnow("text", gram_words, window))
