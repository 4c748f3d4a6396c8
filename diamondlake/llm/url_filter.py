"""Allow or block web addresses by rules, and by character language models beyond them.

Addresses that a rule judges teach two Markov models over characters, one of allowed and
one of blocked addresses. Each mixes contexts of every length up to ``order``: a longer
context counts for more the more often it was seen and the fewer characters followed it.
An address that no rule judges is allowed if its mean log-likelihood ratio per character
reaches a threshold, calibrated on a fifth of the judged addresses that the models do not see.

Only DataFrame expressions are used. A model has one row per possible run of
``order + 1`` characters of a fixed alphabet, so its size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondlake.session import cut_lineage

LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789-._~/%:@!$&'()*+,;= "
# Stands for any character that is not among the letters.
OTHER = "^"
ALPHABET = LETTERS + OTHER
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
# Score bins per unit when the threshold is calibrated.
BINS = 1000


def split_url(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.when(
        F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")
    ).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[F.Column, F.Column]:
    """Text and verdict of the longest rule that fits columns ``host`` and ``path``, else null.

    A rule is (verdict, text), the text a host and the start of a path such as
    ``example.org/news/``; it also fits subdomains of its host.
    """
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    texts, verdicts = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for verdict, text in ordered:
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith(
            "path", F.lit(slash + start)
        )
        texts.insert(-1, F.when(fits, text))
        verdicts.insert(-1, F.when(fits, verdict))
    return F.coalesce(*texts), F.coalesce(*verdicts)


def _runs(texts: DataFrame, order: int) -> DataFrame:
    """One row per character of ``modelled``: the run of characters that ends with it."""
    padded = F.concat(F.lit(OTHER * order), "modelled")
    positions = texts.where(F.length("modelled") > 0).withColumn("padded", padded).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("modelled")))
    )
    return positions.withColumn("run", F.expr(f"substring(padded, at, {order + 1})"))


def log_ratios(judged: DataFrame, order: int) -> DataFrame:
    """The log-likelihood ratio (allow over block) of the last character of every possible run.

    ``judged`` has columns ``modelled`` (text) and ``verdict``. Without any judged text the
    ratio is 0 everywhere.
    """
    count = [F.sum((F.col("verdict") == name).cast("double")).alias(name) for name in (ALLOW, BLOCK)]
    # These counts and all tables below have at most one row per possible run.
    counts = cut_lineage(_runs(judged, order).groupBy("run").agg(*count).coalesce(1))
    letters = F.explode(F.split(F.lit(ALPHABET), ""))
    model = judged.sparkSession.range(1).select(
        F.lit("").alias("run"), *[F.lit(1 / len(ALPHABET)).alias(f"p_{c}") for c in (ALLOW, BLOCK)]
    )
    for length in range(order + 1):
        seen = counts.groupBy(F.substring("run", order + 1 - length, length + 1).alias("run")).agg(
            *[F.sum(c).alias(c) for c in (ALLOW, BLOCK)]
        )
        contexts = seen.groupBy(F.expr(f"substring(run, 1, {length})").alias("context")).agg(
            *[F.sum(c).alias(f"n_{c}") for c in (ALLOW, BLOCK)],
            *[F.sum((F.col(c) > 0).cast("double")).alias(f"d_{c}") for c in (ALLOW, BLOCK)],
        )
        # Each run one longer starts from the probability of its shorter end.
        if length == 0:
            longer = model.withColumn("run", letters)
        else:
            longer = model.withColumn("letter", letters).withColumn("run", F.concat("letter", "run"))
        joined = (
            longer.withColumn("context", F.expr(f"substring(run, 1, {length})"))
            .join(F.broadcast(seen), "run", "left").join(F.broadcast(contexts), "context", "left")
            .fillna(0.0)
        )
        model = joined.select("run", *[
            F.when(
                F.col(f"n_{c}") > 0,
                (F.col(c) + F.col(f"d_{c}") * F.col(f"p_{c}")) / (F.col(f"n_{c}") + F.col(f"d_{c}")),
            ).otherwise(F.col(f"p_{c}")).alias(f"p_{c}")
            for c in (ALLOW, BLOCK)
        ])
    return model.select("run", F.log(F.col(f"p_{ALLOW}") / F.col(f"p_{BLOCK}")).alias("ratio"))


def score_texts(texts: DataFrame, ratios: DataFrame, order: int) -> DataFrame:
    """Mean log-likelihood ratio per character of every distinct ``modelled`` text."""
    return (
        _runs(texts.select("modelled").distinct(), order).select("modelled", "run")
        .join(F.broadcast(ratios), "run").groupBy("modelled").agg(F.avg("ratio").alias("score"))
    )


def _threshold(scores: DataFrame) -> float:
    """The score that separates allowed from blocked texts with the highest balanced accuracy."""
    bins = scores.groupBy(F.floor(F.col("score") * BINS).alias("bin")).agg(
        *[F.sum((F.col("verdict") == c).cast("long")).alias(c) for c in (ALLOW, BLOCK)]
    )
    # Ratios of smoothed probabilities lie within a few units of 0, so bins are few.
    rows = sorted(bins.collect())
    allowed, blocked = sum(r[ALLOW] for r in rows), sum(r[BLOCK] for r in rows)
    if not allowed or not blocked:
        return 0.0
    best, at, above, below, previous = -1.0, 0.0, allowed, 0, rows[0].bin
    for row in rows:
        accuracy = above / allowed + below / blocked
        if accuracy > best:
            # Halfway between the scores on either side.
            best, at = accuracy, (previous + row.bin + 1) / 2 / BINS
        previous = row.bin
        above, below = above - row[ALLOW], below + row[BLOCK]
    return at


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", order: int = 2
) -> DataFrame:
    """Add host, path, rule, verdict and score to every page.

    ``rule`` is the text of the longest rule that fits, else null. ``verdict`` is that
    rule's, else the models'. ``score`` is the mean log-likelihood ratio per character of
    host and path, 0 where both are empty. All rows pass through, repeated ones and null
    addresses included; columns with the names of the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "score", "modelled")
    host, path = split_url(url)
    parted = pages.withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(rules)
    text = F.regexp_replace(
        F.translate(F.concat("host", "path"), UPPER, LOWER), f"[^{LETTERS.replace('-', '')}-]", OTHER
    )
    parted = parted.withColumns({"rule": rule, "verdict": verdict, "modelled": text})
    # Each judged address teaches once, however many pages have it.
    texts = cut_lineage(parted.select("modelled", "verdict").distinct())
    judged = texts.where(F.col("verdict").isNotNull())
    fold = F.pmod(F.crc32("modelled"), F.lit(5)) == 0
    ratios = cut_lineage(log_ratios(judged.where(~fold), order))
    scores = cut_lineage(score_texts(texts, ratios, order))
    at = _threshold(judged.where(fold).join(scores, "modelled"))
    kept = [c for c in pages.columns if c not in new]
    score = F.coalesce("score", F.lit(0.0))
    return parted.join(scores, "modelled", "left").select(
        *kept, "host", "path", "rule",
        F.coalesce("verdict", F.when(score >= at, ALLOW).otherwise(BLOCK)).alias("verdict"),
        score.alias("score"),
    )
