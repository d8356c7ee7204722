"""Document fingerprints by consistent weighted sampling of words.

Every sample picks one word of a document and a step of its weight, in such a
way that two documents pick the same with a probability equal to their
generalised Jaccard similarity: the sum of the lesser weights of all words
over the sum of the greater. A word's weight is how often it occurs. The
random draws come from hashes of the word, so equal texts have equal
fingerprints and no state is shared.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
AT_ONCE = 4              # samples computed side by side
DIGITS = 4               # hexadecimal digits of a sample in a fingerprint
TABLE_BITS = 12          # of a word's hash that choose one of the quantiles of a distribution
ORDER_SCALE = 1 << 25    # steps of one unit of a logarithm in the order of samples
ORDER_SHIFT = 80.0       # no sample's logarithm is below minus this
IDENTITY_BITS = 31
SPACES = r"[\x20\x09-\x0D]+"


def _gamma_quantiles() -> np.ndarray:
    """Evenly spaced quantiles of Gamma(2, 1), whose distribution is 1 - (1 + x) / e**x."""
    x = np.linspace(0, 40, 400_001)
    share = (np.arange(1 << TABLE_BITS) + 0.5) / (1 << TABLE_BITS)
    return np.interp(share, 1 - (1 + x) * np.exp(-x), x)


def sample_code(word: Column, log_weight: Column, i: Column, r_table: Column, log_c_table: Column) -> Column:
    """A word's entry for sample i as one bigint: its order in front, behind it what identifies word and step.

    With r and c drawn from Gamma(2, 1) and b from between 0 and 1, all by the
    word's hash, the step is t = floor(log w / r + b) and the order
    log c - r * (t - b + 1); the least entry of a document is its sample.
    """
    h, entries = F.xxhash64(word, i), (1 << TABLE_BITS) - 1
    r = F.get(r_table, h.bitwiseAND(entries).cast("int"))
    log_c = F.get(log_c_table, F.shiftright(h, TABLE_BITS).bitwiseAND(entries).cast("int"))
    b = F.shiftrightunsigned(h, 2 * TABLE_BITS) / float(1 << (64 - 2 * TABLE_BITS))
    step = F.floor(log_weight / r + b)
    order = ((log_c - r * (step - b + 1) + ORDER_SHIFT) * ORDER_SCALE).cast("long")
    identity = (h.bitwiseXOR(F.shiftright(h, 32)) + step * 7_919).bitwiseAND((1 << IDENTITY_BITS) - 1)
    return F.shiftleft(order, IDENTITY_BITS).bitwiseOR(identity)


def fingerprints(docs: DataFrame, key: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """(key..., fingerprint): four hexadecimal digits a sample; rows that share a key are taken as one text.

    A null text and one without a word have the fingerprint of zeros. Where
    docs are already partitioned by columns of the key, nothing is shuffled.
    """
    words = docs.select(*key, F.explode(F.split(F.coalesce(text, F.lit("")), SPACES)).alias("_word"))
    # An empty word keeps the document in the table; its weight is null, and so are its entries, which no minimum takes.
    weights = words.groupBy(*key, F.when(F.col("_word") != "", F.xxhash64("_word")).alias("_word")).agg(
        F.count("*").alias("_n")).select(*key, "_word", F.when(F.col("_word").isNotNull(), F.log("_n")).alias("_log"))
    r = _gamma_quantiles()
    tables = [F.array(*map(F.lit, x.tolist())) for x in (r, np.log(r))]
    # A few samples a row: one aggregation of all samples would be too long a method for the JVM to compile.
    rows = weights.select("*", F.explode(F.array(*map(F.lit, range(0, samples, AT_ONCE)))).alias("_first"))
    # As columns of their own and free of conditions, entries have their repeated parts (the hash, the step) computed once.
    entries = rows.select(*key, "_first", *[sample_code(F.col("_word"), F.col("_log"), F.col("_first") + i, *tables).alias(f"_entry{i}")
                                            for i in range(AT_ONCE)])
    codes = [F.min(f"_entry{i}") for i in range(AT_ONCE)]
    mask = (1 << 4 * DIGITS) - 1
    parts = [F.lpad(F.lower(F.hex(F.coalesce(c.bitwiseAND(mask), F.lit(0)))), DIGITS, "0") for c in codes]
    found = entries.groupBy(*key, "_first").agg(F.concat(*parts).alias("_part"))
    sorted_parts = F.array_sort(F.collect_list(F.struct("_first", "_part")))
    return found.groupBy(*key).agg(F.array_join(F.transform(sorted_parts, lambda p: p["_part"]), "").alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints, an estimate of the generalised Jaccard similarity."""
    same = [F.when(F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS), 1).otherwise(0) for i in range(samples)]
    return sum(same[1:], same[0]) / float(samples)


def standard_error(similarity: float, samples: int = SAMPLES) -> float:
    """Expected error of a likeness."""
    return math.sqrt(similarity * (1 - similarity) / samples)
