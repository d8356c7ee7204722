"""Find credentials in text and tell live ones from examples by who owns them.

Patterns find candidates with their places in the text. Over the whole corpus
the hash of each candidate's value is counted by distinct owners and
repositories: a value that many owners carry was copied from documentation, a
value that stays with few owners looks live. Bare random-looking tokens are
too common to report by their form alone and count as secrets only if
ownership says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import content_key
from shoplens.session import materialize

# kind: pattern, group that holds the value, least characters of that group
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = {
    "assign": (ASSIGN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
BARE = ("bare", "[A-Za-z0-9_-]{24,}", 0, 24)
KINDS = [*BASE_KINDS, BARE[0]]
EXAMPLE = r"(?i)example|sample|placeholder|changeme|your_?|dummy|(.)\1{5}"
MASK = "[SECRET]"
SPAN = "struct<start:int,rank:int,end:int,value:bigint,live_form:boolean>"


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of SPAN for the leftmost non-overlapping matches whose value is long enough; places in code points.

    The text between matches and the matches themselves take turns, so the
    running length of both gives every match's place.
    """
    between, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole

    def add(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["b"])
        end = start + F.length(m["w"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.xxhash64(m["v"]).alias("value"), (~m["v"].rlike(EXAMPLE)).alias("live_form")).cast(SPAN)
        good = F.length(m["v"]) >= least
        if kind == BARE[0]:  # looks random: all three sorts of characters
            good = good & m["v"].rlike("[0-9].*[0-9]") & m["v"].rlike("[a-z]") & m["v"].rlike("[A-Z]")
        return F.struct(end.alias("at"), F.when(good, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    # The piece behind the last match has no match of its own.
    matches = F.filter(F.arrays_zip(between.alias("b"), whole.alias("w"), value.alias("v")), lambda m: m["w"].isNotNull())
    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def with_candidates(rows: DataFrame, text: Column) -> DataFrame:
    """rows with ``base``, the base kinds' spans, and ``bare``, further candidates that overlap none of them."""
    base = F.concat(*[find_spans(text, kind, *how) for kind, how in BASE_KINDS.items()])
    rows = rows.withColumn("base", base).withColumn("bare", find_spans(text, *BARE))
    return rows.withColumn("bare", F.filter("bare", lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))


def ownership(found: DataFrame) -> DataFrame:
    """(value, n_owners, n_repositories) from rows (owner, repository, base, bare); nulls count as one owner.

    Counted in steps that each combine before their shuffle, so a value found
    everywhere never meets in one task.
    """
    each = found.select("owner", "repository", F.explode(F.array_distinct(F.transform(F.concat("base", "bare"), lambda s: s["value"])))
                        .alias("value"))
    by_owner = each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("_one")).groupBy("value", "owner").agg(
        F.count("*").alias("_repositories"))
    return by_owner.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("_repositories").alias("n_repositories"))


def verdicts(found: DataFrame, max_owners: int) -> DataFrame:
    """(row_id, spans) of stored rows with candidates; each span gets ``live`` and bare ones stay only if live."""
    spans = found.select("row_id", F.explode(F.concat("base", "bare")).alias("s")).select("row_id", "s.*")
    judged = spans.join(ownership(found), "value").withColumn("live", F.col("live_form") & (F.col("n_owners") <= max_owners))
    return (judged.where(F.col("live") | (F.col("rank") < len(BASE_KINDS))).groupBy("row_id")
            .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "live", "n_owners", "n_repositories"))).alias("spans")))


def _text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id", text: str = "text", id_column: str = "doc_id",
         max_owners: int = 3) -> DataFrame:
    """(id, spans) for every row: each secret's kind rank, place, whether it looks live and who carries it.

    A value carried by more than ``max_owners`` owners is an example, as is
    one with a placeholder's form. A null text holds nothing; repeated rows
    give repeated results and count once per repository.
    """
    found = docs.select(F.col(id_column).alias("_id"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                        F.coalesce(text, F.lit("")).alias("_text"))
    found = with_candidates(found, F.col("_text")).drop("_text").withColumn("row_id", F.monotonically_increasing_id())
    found = materialize(found, "secret_candidates")
    out = found.select("row_id", "_id").join(verdicts(found, max_owners), "row_id", "left")
    return out.select(F.col("_id").alias(id_column), F.coalesce("spans", F.array()).alias("spans"))


def span_digest(scanned: DataFrame) -> DataFrame:
    """Counts by kind and the places of all spans as text ``kind:start:end,...`` in text order."""
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))

    def of_kind(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    return scanned.select("*", *[of_kind(r).alias(f"n_{k}") for r, k in enumerate(BASE_KINDS)],
                          F.sha2(_text(base), 256).alias("base_sha256"), _text(F.col("spans")).alias("places"),
                          F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def masked(text: Column, spans: Column) -> Column:
    """text with each stretch that sorted spans cover replaced by a mask."""
    def step(acc: Column, s: Column) -> Column:
        at, start = acc["at"], s["start"]
        gap = F.when(start >= at, F.concat(F.substring(text, at + 1, start - at), F.lit(MASK))).otherwise(F.lit(""))
        return F.struct(F.greatest(at, s["end"]).alias("at"), F.concat(acc["out"], gap).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def mask_live_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 3) -> DataFrame:
    """docs with live-looking secrets masked in ``text``; every row stays, and widely copied examples do too.

    A column n_chars is brought up to date where the text changes.
    """
    keyed = docs.withColumn("_key", content_key(docs))
    found = keyed.select(F.col("_key").alias("row_id"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                         F.coalesce("text", F.lit("")).alias("_text"))
    found = with_candidates(found, F.col("_text")).drop("_text").where(F.size("base") + F.size("bare") > 0)
    found = materialize(found.dropDuplicates(["row_id"]), "secret_candidates")
    live = verdicts(found, max_owners).select(F.col("row_id").alias("_key"), F.filter("spans", lambda s: s["live"]).alias("_spans"))
    joined = keyed.join(live.where(F.size("_spans") > 0), "_key", "left")
    joined = joined.withColumn("_new", F.when(F.col("_spans").isNotNull(), masked(F.col("text"), F.col("_spans"))))
    new = {"text": F.coalesce("_new", "text").alias("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("_new").cast(docs.schema["n_chars"].dataType), "n_chars").alias("n_chars")
    return joined.select(*[new.get(c, F.col(f"`{c}`")) for c in docs.columns])
