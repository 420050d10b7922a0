"""Fingerprints of documents that add up over their paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each number modulo a power of two. So the order of
paragraphs doesn't matter, and a paragraph is added or taken away without reading
the others. The first ``EXACT`` numbers are hashes of whole paragraphs and tell any
difference. The others count, for each bit of a hash, in how many more of the
paragraph's word pairs it is set than not; such counts of two documents point the
same way as far as the documents share word pairs.

Everything is a column expression; no step leaves the JVM or moves rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, EXACT_BITS = 8, 32
SIGNS, SIGN_BITS = 64, 24
WORD_BREAK = r"[\x20\x09-\x0D]+"

# One bit in each byte of a number: the sum of up to 127 such numbers counts eight bits at once.
EVERY_BYTE = 0x0101010101010101
AT_ONCE = 127


def _modulo(value: Column, bits: int) -> Column:
    return value.bitwiseAND((1 << bits) - 1)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def word_pair_hashes(paragraph: Column) -> Column:
    """Hashes of each two words that follow each other; a single word is a pair by itself."""
    return _bind(F.filter(F.split(paragraph, WORD_BREAK), lambda word: word != ""), lambda words: F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))), F.slice(words, 2, F.size(words)),
        lambda word, following: F.xxhash64(word, following)))


def total_of(items: Column, value: Callable[[Column], Column]) -> Column:
    """The sum of ``value`` over the items of an array."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, one: total + value(one))


def bit_counts(hashes: Column) -> Column:
    """For each of the 64 bits, in how many of at most ``AT_ONCE`` hashes it is set."""
    def packed(first: int) -> Column:
        return total_of(hashes, lambda one: F.shiftrightunsigned(one, first).bitwiseAND(EVERY_BYTE))

    return F.flatten(F.transform(F.array(*map(packed, range(8))), lambda eight: F.array(*[
        F.shiftrightunsigned(eight, 8 * byte).bitwiseAND(255) for byte in range(8)])))


def paragraph_sums(paragraphs: Column) -> Column:
    """The hashes of whole paragraphs, summed."""
    def exact(seed: int) -> Column:
        return _modulo(total_of(paragraphs, lambda p: _modulo(F.xxhash64(F.lit(seed), p), EXACT_BITS)), EXACT_BITS)

    return F.array(*map(exact, range(EXACT)))


def sign_sums(pairs: Column) -> Column:
    """For each bit, how many more of the hashes have it set than not."""
    starts = F.when(F.size(pairs) > 0, F.sequence(F.lit(1), F.size(pairs), F.lit(AT_ONCE))).otherwise(
        F.array().cast("array<int>"))
    counts = F.aggregate(starts, F.array_repeat(F.lit(0).cast("long"), SIGNS), lambda total, start: F.zip_with(
        total, _bind(F.slice(pairs, start, F.lit(AT_ONCE)), bit_counts), lambda a, b: a + b))
    return F.transform(counts, lambda count: _modulo(2 * count - F.size(pairs), SIGN_BITS))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers; null counts as empty.

    Paragraphs end at line feeds; those without words count as none.
    """
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p.rlike(r"[^\x20\x09-\x0D]"))
    return _bind(paragraphs, lambda found: F.concat(
        paragraph_sums(found), _bind(F.flatten(F.transform(found, word_pair_hashes)), sign_sums)))


def _each(a: Column, b: Column, sign: int) -> Column:
    numbers = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(numbers, lambda value, k: F.when(k < EXACT, _modulo(value, EXACT_BITS)).otherwise(
        _modulo(value, SIGN_BITS)))


def add_paragraphs(whole: Column, part: Column) -> Column:
    """The fingerprint after adding the paragraphs that ``part`` is the fingerprint of."""
    return _each(whole, part, 1)


def remove_paragraphs(whole: Column, part: Column) -> Column:
    """The fingerprint after taking away the paragraphs that ``part`` is the fingerprint of."""
    return _each(whole, part, -1)


def fingerprint_text(numbers: Column) -> Column:
    """A fingerprint as hexadecimal text of fixed length."""
    return F.array_join(F.transform(numbers, lambda value, k: F.lower(F.lpad(
        F.hex(value), F.when(k < EXACT, EXACT_BITS // 4).otherwise(SIGN_BITS // 4), F.lit("0")))), "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are by their fingerprints, from 0 to 1 (equal ones)."""
    def signed(numbers: Column) -> Column:
        half = 1 << (SIGN_BITS - 1)
        return F.transform(F.slice(numbers, EXACT + 1, SIGNS), lambda v: (
            (v + half).bitwiseAND((1 << SIGN_BITS) - 1) - half).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, one: total + one)

    x, y = signed(a), signed(b)
    sizes = F.sqrt(product(x, x) * product(y, y))
    return F.when(a == b, 1.0).when(sizes == 0, 0.0).otherwise(
        F.least(F.greatest(product(x, y) / sizes, F.lit(0.0)), F.lit(1.0)))


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each text as column ``name``, which must be new; all rows stay."""
    return docs.withColumn(name, fingerprint(F.col(text)))
