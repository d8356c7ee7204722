"""Mix sources to target weights by packing their words into blocks and drawing blocks.

Each source's documents form one stream of words that is packed into blocks
of a fixed length. A source gets as many slots as its target needs, and its
slots are thrown into the output shards at random: the counts are a
multinomial draw whose totals meet the targets exactly. A source's slots read
its blocks through a pseudorandom permutation of the block numbers, a new one
for each pass over the source, and slots and blocks meet in a join on the
block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 512
SHARD_SLOTS = 1024
MOST_PASSES = 2
# Primes used as multipliers of the permutations i -> (i * prime + shift) mod n; no n below 2**58 divides by both.
PRIMES = (536_870_909, 536_870_879)


def permuted(i: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0..n-1 for n below 2**33, chosen by seed."""
    factor = F.when(n % PRIMES[0] != 0, F.lit(PRIMES[0])).otherwise(F.lit(PRIMES[1]))
    return F.when(n > 0, (i * factor + F.pmod(F.xxhash64(seed), n)) % n)


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """sizes (source, source_size) with a double ``target``: the words the mix takes of each source.

    Sources in code point order, null last, have the given weights in turn.
    They share ``share`` times all words by weight; a target stops at
    ``most_passes`` times its source's size and the excess is shared again by
    weight until none is above. Equivalently, every target is the lesser of
    its limit and ``level * weight`` for one level, which is found here from
    running sums in order of limit / weight instead of by repetition.
    """
    # One row a source: windows without a key see the list of sources, not documents.
    order = W.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("_i", F.row_number().over(order) - 1).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_i") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("_limit", F.col("source_size") * F.lit(float(most_passes))).withColumn(
        "_full_at", F.col("_limit") / F.col("_weight"))
    filling = W.orderBy("_full_at", "_i")
    level = ((F.sum("source_size").over(W.partitionBy()) * F.lit(float(share))
              - F.coalesce(F.sum("_limit").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("_weight").over(filling.rowsBetween(0, W.unboundedFollowing)))
    # The first source that is not full at the level left to it and the later ones sets the level for all of them.
    ranked = ranked.withColumn("_level", level)
    common = F.min(F.when(F.col("_level") < F.col("_full_at"), F.struct("_full_at", "_i", "_level"))).over(W.partitionBy())
    return ranked.withColumn("_common", common["_level"]).select(
        *sizes.columns, F.when(F.col("_common").isNull(), F.col("_limit"))
        .otherwise(F.least("_limit", F.col("_common") * F.col("_weight"))).alias("target"))


def word_offsets(rows: DataFrame, per_range: int = 4096) -> DataFrame:
    """rows (row_id, key, source, size, ...) with ``start``: the words of the source's stream before the document.

    A source's documents are in order of ``key``, a hash of what names them. The running sum is
    taken in two levels, within ranges of the source and over the ranges, so a
    source that holds most of the documents is spread over many tasks.
    """
    ranges = max(1, rows.count() // per_range)
    rows = rows.withColumn("_range", F.pmod("key", F.lit(ranges)))
    sums = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    before = F.sum("_sum").over(W.partitionBy("source").orderBy("_range")) - F.col("_sum")
    sums = sums.select(F.col("source").alias("_source"), F.col("_range").alias("_r"), before.alias("_before"))
    within = F.sum("size").over(W.partitionBy("source", "_range").orderBy("key", "row_id")) - F.col("size")
    return (rows.withColumn("_within", within)
            .join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
            .withColumn("start", F.col("_before") + F.col("_within"))
            .drop("_range", "_r", "_source", "_before", "_within"))


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
               seed: int = 0) -> DataFrame:
    """The mix as slots (shard, source, pass, block, words) that meet every target to the word.

    A source's slots go through its full blocks in a pseudorandom order, then
    its shorter last block, and start again in another order; the last slot
    takes only the words that are still wanted.
    """
    full = F.floor(F.col("source_size") / block_words)
    wanted = F.round("target").cast("long")
    of = targets.where("source_size > 0 and target >= 0.5").select(
        "source", full.alias("_full"), F.ceil(F.col("source_size") / block_words).alias("_blocks"),
        (wanted % F.col("source_size")).alias("_rest"), F.floor(wanted / F.col("source_size")).alias("_passes"))
    of = of.withColumn("_slots", F.col("_passes") * F.col("_blocks") + F.ceil(F.col("_rest") / block_words))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("_slots").over(W.partitionBy()) / shard_slots))
    # Counted up in two steps with a shuffle between, so the slots of one large source are made by many tasks.
    chunk = 8192
    of = of.withColumn("_shards", shards).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_slots") - 1) / chunk))))
    slots = of.repartition("source", "_chunk").withColumn("_j", F.explode(F.sequence(
        F.col("_chunk") * chunk, F.least(F.col("_slots"), (F.col("_chunk") + 1) * chunk) - 1)))
    slots = slots.withColumn("pass", F.floor(F.col("_j") / F.col("_blocks"))).withColumn("_k", F.col("_j") % F.col("_blocks"))
    order = F.xxhash64(F.lit(seed), "source", "pass")
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "source", "_j"), F.col("_shards")).alias("shard"), "source", "pass",
        F.when(F.col("_k") < F.col("_full"), permuted(F.col("_k"), F.col("_full"), order)).otherwise(F.col("_full")).alias("block"),
        F.when(F.col("pass") == F.col("_passes"), F.least(F.lit(block_words), F.col("_rest") - F.col("_k") * block_words))
        .otherwise(F.lit(block_words)).cast("long").alias("words"))


def mix(rows: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
        seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(placed, taken) for stored rows with columns row_id (unique), key, source and size.

    ``placed`` has the rows with source_size, target and start. ``taken`` has
    one row (row_id, shard, pass, first, last) for each run of a document's
    words, numbered from 0, that a slot takes.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, share, weights), "mix_targets")
    placed = word_offsets(rows).join(
        targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    placed = materialize(placed, "mix_rows")
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").select("row_id", "size", "start", F.col("source").alias("_s"),
                                             F.explode(F.sequence(first, last)).alias("_b"))
    slots = draw_slots(targets, block_words, seed=seed)
    begin = F.col("block") * block_words - F.col("start")
    taken = (pieces.join(slots, F.col("_s").eqNullSafe(F.col("source")) & (F.col("_b") == F.col("block")))
             .select("row_id", "shard", "pass", F.greatest(begin, F.lit(0)).alias("first"),
                     (F.least(begin + F.col("words"), F.col("size")) - 1).alias("last")).where("first <= last"))
    return placed, taken


def n_words(text: Column) -> Column:
    """Words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_taken(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """(id, source, size, source_size, target, taken): how many words the mix takes of every document.

    Words taken more than once count as often. Needs columns text and source;
    a null text has no words, a null source is a source of its own, and
    repeated rows are documents of their own. An empty table gives an empty
    result.
    """
    rows = materialize(docs.select(F.col(id_column).alias("_id"), "source", n_words(F.col("text")).alias("size"))
                       .withColumns({"row_id": F.monotonically_increasing_id(), "key": F.xxhash64("_id", "size")}), "mix_sizes")
    placed, taken = mix(rows, **options)
    sums = taken.groupBy("row_id").agg(F.sum(F.col("last") - F.col("first") + 1).alias("taken"))
    return placed.join(sums, "row_id", "left").select(
        F.col("_id").alias(id_column), "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix as documents: the columns of docs, one row per document and pass that takes words of it.

    A document taken whole keeps its text; of another, the words that are
    taken stay in order with the white space behind them. A column n_chars is
    brought up to date.
    """
    columns = docs.columns
    rows = materialize(docs.select(F.struct(*columns).alias("_doc"), "source", n_words(F.col("text")).alias("size"))
                       .withColumns({"row_id": F.monotonically_increasing_id(), "key": F.xxhash64(f"_doc.`{id_column}`", "size")}),
                       "mix_documents")
    _, taken = mix(rows.select("row_id", "key", "source", "size"), **options)
    runs = taken.groupBy("row_id", "pass").agg(F.collect_list(F.struct("first", "last")).alias("_runs"),
                                               F.sum(F.col("last") - F.col("first") + 1).alias("_taken"))
    words = F.regexp_extract_all("_doc.text", F.lit(r"(?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    kept = F.filter(words, lambda w, i: F.exists("_runs", lambda r: i.between(r["first"], r["last"])))
    text = F.when(F.col("_taken") == F.col("size"), F.col("_doc.text")).otherwise(F.array_join(kept, ""))
    mixed = rows.join(runs, "row_id").withColumn("_text", text)
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return mixed.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in columns])
