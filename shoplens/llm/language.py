"""Identify a text's language by fusing all evidence there is in Bayes' rule.

Likelihoods of the text come from byte trigrams, counted over the whole corpus
by the language that documents declare. A first guess from the text alone is
then counted by host, domain, address suffix and declared language. Those
counts give each document a prior from its host, smoothed towards its domain
and that towards the corpus, and the likelihood of what it declares and of its
suffix. A document's own guess is left out of its host's and domain's counts.
A text unlike all languages with enough text to learn from is in the rarer
language that it or its host declares, if there is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import content_key
from shoplens.session import materialize

BUCKET_BITS = 15
UNDETERMINED = "und"
TRIGRAM_WEIGHT = 1 / 3     # each byte is in three trigrams
LEAST_DOCUMENTS = 20       # that declare a language, for its trigrams to be more than one text's
LEAST_TRIGRAMS = 2_000
PRIOR_DOCUMENTS = 20.0     # weight of the level above in a smoothed share
LEAST_CONFIDENCE = 0.5
SUFFIX = r"\.([a-z]{2,})$"
BYTES_AT_ONCE = 1 << 20


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the lower-cased text's byte trigrams, in blocks; digits and ASCII signs count as white space."""
    raw = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS)
    raw = b" " + b" ".join(raw.split()) + b" "
    for at in range(0, len(raw) - 2, BYTES_AT_ONCE):
        b = np.frombuffer(raw, dtype=np.uint8, offset=at, count=min(len(raw) - at, BYTES_AT_ONCE + 2)).astype(np.uint32)
        yield ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2_654_435_769)) >> np.uint32(32 - BUCKET_BITS)


_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _declared(column: str) -> Column:
    """The main language of a declaration such as ``en-GB``."""
    return F.lower(F.regexp_extract(F.coalesce(column, F.lit("")), r"^\s*([A-Za-z]{2,3})", 1))


def trigram_model(docs: DataFrame, text: str, declared: str) -> tuple[list[str], np.ndarray]:
    """(languages, log-likelihood by bucket and language), the last language being any other text."""
    docs = docs.select(F.col(text).alias("text"), _declared(declared).alias("language"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, n = {}, {}
        for batch in batches:
            for t, language in zip(batch["text"], batch["language"]):
                n[language] = n.get(language, 0) + 1
                for found in trigrams(t):
                    if language not in sums:
                        sums[language] = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
                    np.add.at(sums[language], found, 1) if len(found) < 4096 else sums[language].__iadd__(
                        np.bincount(found, minlength=1 << BUCKET_BITS))
        for language in n:
            yield pd.DataFrame({"language": [language], "bucket": [-1], "n": [n[language]]})
        for language, s in sums.items():
            at = np.flatnonzero(s)
            yield pd.DataFrame({"language": language, "bucket": at, "n": s[at]})

    counts = materialize(docs.mapInPandas(count, "language string, bucket long, n long").groupBy("language", "bucket")
                         .agg(F.sum("n").alias("n")), "language_trigrams")
    sizes = counts.where(~F.col("language").isin("", UNDETERMINED)).groupBy("language").agg(
        F.sum(F.when(F.col("bucket") < 0, F.col("n"))).alias("documents"), F.sum(F.when(F.col("bucket") >= 0, F.col("n"))).alias("trigrams"))
    languages = sorted(r["language"] for r in sizes.where((F.col("documents") >= LEAST_DOCUMENTS) & (F.col("trigrams") >= LEAST_TRIGRAMS)).collect())
    place = F.array_position(F.array(*map(F.lit, [*languages, UNDETERMINED])), F.col("language")).cast("int") - 1
    rows = counts.where((F.col("bucket") >= 0) & F.col("language").isin(languages)).select("bucket", place.alias("place"), "n").toPandas()
    table = np.full((1 << BUCKET_BITS, len(languages) + 1), 0.0)
    table[rows["bucket"].to_numpy(np.int64), rows["place"].to_numpy(np.int64)] = rows["n"]
    table += 0.1
    table /= table.sum(axis=0)
    return [*languages, UNDETERMINED], np.log(table).astype(np.float32)


def _smoothed(counts: Column, i: int, own: Column, above: Column) -> Column:
    """Share of language i in counts without the document's own guess, drawn towards the share above."""
    n = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    mine = F.when(own == i, 1.0).otherwise(0.0)
    return (F.greatest(counts[i] - mine, F.lit(0.0)) + PRIOR_DOCUMENTS * above) / (F.greatest(n - 1, F.lit(0.0)) + PRIOR_DOCUMENTS)


def identify(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source",
             keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """keep's columns with ``language``, ``confidence`` and ``accepted`` for every row of docs.

    ``declared`` is the language that the markup names and ``host`` the name
    of the site; either may be null. A text without a letter is ``und`` and not
    accepted. So is one that fits no language better than random letters do,
    unless it or its host declares a language too rare to know its texts; then
    it is in that one. One whose language stays in doubt isn't accepted either.
    """
    languages, table = trigram_model(docs, text, declared)
    shared, n = docs.sparkSession.sparkContext.broadcast(table), len(languages)

    @F.pandas_udf("array<float>")
    def likelihood(texts: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series([sum((model[found].sum(axis=0, dtype=np.float64) for found in trigrams(t)), np.zeros(model.shape[1]))
                          .astype(np.float32) for t in texts], dtype=object)

    host_name = F.lower(F.coalesce(F.col(host).cast("string"), F.lit("")))
    rows = docs.select(*keep, _declared(declared).alias("_declared"), host_name.alias("_host"),
                       F.regexp_extract(host_name, r"([^.]*\.[^.]*)$", 1).alias("_domain"),
                       F.regexp_extract(host_name, SUFFIX, 1).alias("_suffix"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"), likelihood(F.col(text)).alias("_text"))
    # The first guess: the text's best language; a text without letters has none and counts for nothing.
    rows = rows.withColumn("_guess", F.when(F.col("_letters"), F.array_position("_text", F.array_max("_text")) - 1))
    rows = materialize(rows, "language_texts")

    counted = F.array(*[F.sum(F.when(F.col("_guess") == i, 1.0).otherwise(0.0)) for i in range(n)])
    overall = [(x or 0.0) + 1 for x in rows.agg(counted.alias("c")).first()["c"]]
    shares = [x / sum(overall) for x in overall]
    rare = F.when(~F.col("_declared").isin("", *languages), F.col("_declared"))
    of_host = rows.where((F.col("_guess") == n - 1) & (F.col("_host") != "")).groupBy("_host").agg(F.mode(rare, True).alias("_host_rare"))
    rows = rows.withColumn("_rare", rare).join(of_host, "_host", "left")
    for level in ("_host", "_domain", "_suffix", "_declared"):
        rows = rows.join(rows.groupBy(level).agg(counted.alias(f"{level}_n"), F.count("*").alias(f"{level}_rows")), level)

    def said(level: str, i: int) -> Column:
        """Log-likelihood that a document in language i has this value; nothing where the value is missing."""
        common = F.col(f"{level}_rows") / F.lit(sum(overall))
        return F.when(F.col(level) == "", 0.0).otherwise(
            F.log((F.col(f"{level}_n")[i] + PRIOR_DOCUMENTS * common) / (overall[i] + PRIOR_DOCUMENTS)))

    own = F.col("_guess")
    scores = []
    for i in range(n):
        domain = F.when(F.col("_domain") == "", F.lit(shares[i])).otherwise(_smoothed(F.col("_domain_n"), i, own, F.lit(shares[i])))
        site = F.when(F.col("_host") == "", domain).otherwise(_smoothed(F.col("_host_n"), i, own, domain))
        scores.append(F.col("_text")[i] * TRIGRAM_WEIGHT + F.log(site) + said("_suffix", i) + said("_declared", i))
    rows = rows.withColumn("_scores", F.array(*scores)).withColumn("_best", F.array_max("_scores"))
    names = F.array(*map(F.lit, languages))
    known = F.element_at(names, F.array_position("_scores", F.col("_best")).cast("int"))
    unlike = F.when(F.col("_declared").isin("", UNDETERMINED), F.col("_host_rare")).otherwise(F.col("_rare"))
    language = F.when(~F.col("_letters"), UNDETERMINED).when(known == UNDETERMINED, F.coalesce(unlike, known)).otherwise(known)
    confidence = 1 / F.aggregate("_scores", F.lit(0.0), lambda a, s: a + F.exp(s - F.col("_best")))
    return rows.select(*keep, language.alias("language"), F.when(F.col("_letters"), confidence).otherwise(0.0).alias("confidence")).withColumn(
        "accepted", (F.col("language") != UNDETERMINED) & (F.col("confidence") >= LEAST_CONFIDENCE))


def accepted_documents(docs: DataFrame, **columns) -> DataFrame:
    """docs without those whose language is not accepted; columns stay as they are."""
    keyed = docs.withColumn("_key", content_key(docs))
    rejected = identify(keyed, keep=("_key",), **columns).where(~F.col("accepted")).select("_key").distinct()
    return keyed.join(rejected, "_key", "left_anti").select(*docs.columns)
