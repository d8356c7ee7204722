"""Judge texts by a cascade of quality rules that stops at the first one that fails.

What a rule costs and how many texts it rejects is measured on a sample of the
corpus; rules then run in order of rejections per second. The order changes
only the work that is done, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
SAMPLE = 0.01    # share of documents on which rules are timed
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Measures:
    """Measures of one text, each taken when first asked for. Words are separated by ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if x.strip(" \t\v\f\r")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that are in a window of five words found twice or more in the text."""
        n = self.n_words - WINDOW_WORDS + 1
        if n < 2:
            return 0
        numbers: dict[bytes, int] = {}
        one = np.array([numbers.setdefault(w, len(numbers)) for w in self.words], dtype=np.int64)
        if len(numbers) == self.n_words:
            return 0
        # Equal numbers stand for equal words, then pairs, then windows.
        pair = np.unique(one[:-1] * len(numbers) + one[1:], return_inverse=True)[1]
        four = np.unique(pair[:-2] * len(pair) + pair[2:], return_inverse=True)[1]
        _, of, times = np.unique(four[:n] * len(numbers) + one[4:], return_inverse=True, return_counts=True)
        inside = np.zeros(self.n_words + 1, dtype=np.int64)
        starts = np.flatnonzero(times[of] > 1)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + WINDOW_WORDS, -1)
        return int(np.count_nonzero(np.cumsum(inside[:-1])))

    @cached_property
    def n_upper(self) -> int:
        return len(re.findall("[A-ZÀ-ÖØ-Þ]", self.text))


Rule = Callable[[Measures], bool]
# Each tells whether a text fails.
RULES: dict[str, Rule] = {
    "too few words": lambda m: m.n_words < 10,
    "repeated phrases": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "repeated lines": lambda m: 10 * m.n_dup_lines > 3 * len(m.lines),
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "capitals": lambda m: 10 * m.n_upper > 3 * m.word_chars,
    "odd word length": lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
}
BASE_RULES = ("too few words", "repeated phrases")


def rule_order(docs: DataFrame, text: str = "text", share: float = SAMPLE, rules: dict[str, Rule] | None = None) -> list[str]:
    """Names of the rules by rejections per second on a sample, best first; the sample never leaves its tasks."""
    rules = RULES if rules is None else rules

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {name: [0.0, 0] for name in rules}
        for batch in batches:
            for t in batch["text"]:
                for name, fails in rules.items():
                    began = time.perf_counter()
                    failed = fails(Measures(t))
                    sums[name][0] += time.perf_counter() - began
                    sums[name][1] += bool(failed)
        yield pd.DataFrame([(name, *s) for name, s in sums.items()], columns=["rule", "seconds", "rejected"])

    sample = docs.select(F.col(text).alias("text")).sample(share, seed=0)
    found = (sample.mapInPandas(measure, "rule string, seconds double, rejected long").groupBy("rule")
             .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    value = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found}
    return sorted(rules, key=lambda name: -value.get(name, 0.0))


def judged(docs: DataFrame, text: str = "text", report: tuple[str, ...] = (), rules: dict[str, Rule] | None = None) -> DataFrame:
    """docs with ``quality``: a struct of ``kept`` and the measures to report (bigint each).

    A text is kept if no rule fails. Rules behind the first that fails don't
    run, so only measures that are reported are taken of every text. A null
    text is an empty one; every row is kept in the table.
    """
    rules = RULES if rules is None else rules
    order = rule_order(docs, text, rules=rules)

    @F.pandas_udf(", ".join(["kept boolean", *[f"{name} long" for name in report]]))
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            m = Measures(t)
            kept = not any(rules[name](m) for name in order)
            out.append((kept, *[getattr(m, name) for name in report]))
        return pd.DataFrame(out, columns=["kept", *report])

    return docs.withColumn("quality", judge(F.col(text)))
