"""Quality rules per document, tightened on hosts whose documents often fail them.

Each document is measured with SQL functions only.  Failures are counted per host; the failure
rate of a host is shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so a host with two documents is not condemned by one of them.  Documents of suspect
hosts must meet strict limits, all others lenient ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.rows import keyed, without
from marketstar.session import materialize

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
STRICT = {"symbols": 0.1, "dup_lines": 0.3}
LENIENT = {"symbols": 0.3, "dup_lines": 0.5}
SUSPECT_RATE = 0.3

_GAPS = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than blank and the control characters 9 to 13."""
    return F.array_remove(F.split(F.translate(text, _GAPS, " " * len(_GAPS)), " "), "")


def measure(docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Word, symbol, line and repetition counts of every row, read from the whole text.

    Returns doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.
    A null text counts as empty.  Other columns are dropped, so their names don't matter.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), body.alias("body"))
    split = base.select(
        "doc_id", "host", words(F.col("body")).alias("w"),
        F.length(F.translate("body", " " + _GAPS, "")).alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).alias("n_symbols"),
        F.filter(F.split("body", "\n"), lambda x: F.length(F.translate(x, " " + _GAPS, "")) > 0).alias("lines"))
    grams = split.select(
        "doc_id", "host", F.size("w").alias("n_words"), "word_chars", "n_symbols", F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("w") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("w") - WINDOW + 1),
                                                  lambda i: F.xxhash64(F.slice("w", i, WINDOW)))).alias("g"))
    placed = grams.withColumn("g", F.when(
        F.size(F.array_distinct("g")) < F.size("g"),
        F.array_sort(F.transform("g", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = placed.withColumn("g", F.array_sort(F.transform(
        F.filter("g", lambda x, i: (x["h"] == F.get("g", i + 1)["h"]) | (x["h"] == F.get("g", i - 1)["h"])),
        lambda x: x["i"])))
    covered = F.aggregate(F.transform("g", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("g", i + 1) - s, F.lit(WINDOW)))),
                          F.lit(0), lambda total, x: total + x)
    return starts.select("doc_id", "host", *(F.col(c).cast("long") for c in (
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _fails(limits: dict[str, float]) -> Column:
    return ((F.col("n_symbols") > limits["symbols"] * F.col("n_words"))
            | (F.col("n_dup_lines") > limits["dup_lines"] * F.col("n_lines")))


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior's mean and strength are fitted by moments to the rates of all hosts.  Only that one
    row of sums reaches the driver.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum((F.col("base_failed") | _fails(STRICT)).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    all_docs, failed, spread, noise = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.var_pop(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = (failed or 0) / all_docs if all_docs else 0.0
    within = mean * (1 - mean)
    between = max((spread or 0.0) - within * (noise or 0.0), 0.0)
    strength = min(max(within / between - 1, 1.0), 1000.0) if between else 1000.0
    return hosts.withColumn("fail_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id",
          suspect_rate: float = SUSPECT_RATE) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``base_failed`` marks fewer than 10 words, or over a fifth of the words in repeated 5-word
    windows.  Of the others, those over the limits for symbols or repeated lines go; the limits
    are strict on hosts whose shrunk failure rate exceeds ``suspect_rate``.  Documents without a
    host form one host.  Repeated rows are judged each; an empty table gives no rows.
    """
    measured = materialize(measure(docs, text, host, doc_id).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))), "quality-measures")
    rates = host_rates(measured).select(F.col("host").alias("rated"), "fail_rate")
    joined = measured.join(rates, F.col("host").eqNullSafe(F.col("rated")))
    suspect = F.col("fail_rate") > suspect_rate
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.when(suspect, _fails(STRICT)).otherwise(_fails(LENIENT))).alias("kept"),
        F.col("host"), "fail_rate")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.  Each row stands for itself, also where ids repeat or are missing."""
    return without(docs, judge(keyed(docs)).filter(~F.col("kept")).select("doc_id"))
