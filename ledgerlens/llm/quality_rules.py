"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects a document when one of its measures reaches a cutoff. Cutoffs are not
set by hand: for every stratum (language) and rule, labelled good documents show how many
a cutoff would reject wrongly, and an exact binomial bound decides whether its true rate
of false rejection can be trusted to stay below the limit. The error probability is shared
out over all strata and rules (Bonferroni); along one rule's cutoffs, from loose to strict,
tests run in a fixed order and stop at the first failure, which needs no further share.
Of the cutoffs that pass, the one that separates bad from good labels best is used; a rule
with none stays off in that stratum.

Odd input: a null or empty text has no words and fails the base rule. A null stratum is a
stratum of its own. Labels that are null, or whose document is missing, count for nothing.
Repeated rows are judged row by row. Without labels only the base rule holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, words_of

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Reject where `part` / `whole` >= a cutoff; cutoffs run from loose to strict."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols", "n_words", (2.0, 1.5, 1.0, 0.75, 0.5, 0.3, 0.2, 0.1)),
    Rule("capitals", "n_capitals", "word_chars", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("repeated_words", "n_repeat_words", "n_words", (0.2, 0.15, 0.1, 0.05)),
)


def _count(text: Column, other_than: str) -> Column:
    return F.length(F.regexp_replace(text, other_than, "")).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of `docs` as struct `doc`, beside the measures of its whole text.

    `n_repeat_words` counts the words that lie in a window of five words found at least
    twice in the text. Windows are compared by hash; sorting the hashes with their places
    finds the repeated ones without comparing every pair.
    """
    body = F.coalesce(F.col(f"doc.{text}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        words_of(body).alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        _count(body, r"[^#*$%&|<>]+").alias("n_symbols"),
        _count(body, r"[^A-Z]+").alias("n_capitals"),
    )
    rows = rows.select(
        "doc", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    measures = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    rows = rows.select(
        "doc", *measures,
        F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)])).alias("windows"),
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    rows = rows.select(
        "doc", *measures,
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"),
    )
    again = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i + 1)["h"]) | (
        (i > 0) & (x["h"] == F.get("placed", i - 1)["h"])))
    rows = rows.select("doc", *measures, F.sort_array(F.transform(again, lambda x: x["at"])).alias("found"))
    covered = F.transform("found", lambda at, i: F.coalesce(F.least(F.get("found", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.select(
        "doc", *measures,
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, moved up by eight steps where it is exact to double precision."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    steps = n + 1.0
    for k in range(2, 9):
        steps = steps * (n + float(k))
    return series - F.log(steps)


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with n draws of chance `rate`; 1 where k is not below the mean.

    Starts at P(X = k) and adds the terms below it, which shrink from there; the sum stops
    twelve standard deviations down, where the rest is far below double precision.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    reach = F.least(k, F.ceil(12 * F.sqrt(n * rate)) + 50).cast("int")
    ratio = (1 - rate) / rate
    below = F.aggregate(
        F.sequence(F.lit(1), F.greatest(reach, F.lit(1))),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * (k - i + 1) / (n - k + i) * ratio).alias("term"),
            (a["sum"] + a["term"] * (k - i + 1) / (n - k + i) * ratio).alias("sum"),
        ),
        lambda a: a["sum"],
    )
    return F.when(k < n * rate, top * below).otherwise(1.0)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                   false_rejection: float = 0.02, error: float = 0.05, good_weight: float = 10.0) -> DataFrame:
    """One row per stratum and rule with a proven cutoff: stratum, rule, cutoff.

    With probability 1 - `error`, no stratum's good documents are rejected at a rate above
    `false_rejection` by all rules together. `good_weight` is how many bad documents a
    wrongly rejected good one outweighs when a cutoff is chosen among the proven ones.
    """
    reached = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(c).alias("cutoff"), (F.col(r.part) >= c * F.col(r.whole)).alias("rejected"))
        for r in RULES for c in r.cutoffs
    ])
    counted = stored(
        measured.where(~base_failed())
        .select(F.col(f"doc.{key}").alias("key"), F.col(f"doc.{stratum}").cast("string").alias("stratum"), reached.alias("reached"))
        .join(labels.select(labels[key].alias("key"), labels["quality"].alias("quality")).where("quality is not null"), "key")
        .select("stratum", "quality", F.inline("reached"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.count_if(F.col("quality") == 1).alias("good"),
             F.count_if((F.col("quality") == 1) & F.col("rejected")).alias("good_rejected"),
             F.count_if((F.col("quality") == 0) & F.col("rejected")).alias("bad_rejected")),
        "rule-cutoffs",
    )
    tests = max(1, counted.select("stratum", "rule").distinct().count())
    gain = F.col("bad_rejected") - good_weight * F.col("good_rejected")
    proven = binomial_tail(F.col("good_rejected"), F.col("good"), false_rejection / len(RULES)) <= error / tests
    return (
        counted.where(proven & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """`measured` with `base_failed` and `kept`: false where the base or a proven rule rejects."""
    by_stratum = stored(
        cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")),
        "rule-limits",
    )
    rejected = F.lit(False)
    for rule in RULES:
        limit = F.element_at("limits", F.lit(rule.name)) * F.col(rule.whole)
        rejected = rejected | F.coalesce(F.col(rule.part) >= limit, F.lit(False))
    joined = measured.join(by_stratum, F.col(f"doc.{stratum}").cast("string").eqNullSafe(F.col("stratum")), "left")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & ~rejected).drop("stratum", "limits")
