"""Accepting or rejecting web pages by their URL: rules first, then a character language model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters of context at most.
ORDER = 4
START = "\u0002"
# One in so many URLs that a rule judges sets the threshold instead of training the models.
CALIBRATION_ONE_IN = 5


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path, and all that follows the first ``://``; without one, two empty strings and the url."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER), F.coalesce(path, F.lit("")), F.coalesce(rest, url)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a host or a domain above it and starts the path."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _windows(texts: DataFrame) -> DataFrame:
    """Each character of ``text`` with its full context, as one string; short contexts start with marks."""
    characters = texts.withColumn("_c", F.split(F.concat(F.lit(START * ORDER), "text"), ""))
    starts = f"sequence(1, size(_c) - {ORDER})"
    return characters.where(F.expr(f"size(_c) > {ORDER} AND text != ''")).select(
        "*", F.expr(f"explode(transform({starts}, i -> array_join(slice(_c, i, {ORDER + 1}), '')))").alias("window")
    ).drop("_c")


def log_ratios(windows: DataFrame) -> DataFrame:
    """log P(character | context) for accepted minus rejected URLs, by window.

    ``windows`` has each distinct window with its counts in ``accepted`` and
    ``rejected``. Each order is smoothed by the next lower one, with a weight
    given by the number of different characters seen after the context.
    """
    classes = ("accepted", "rejected")
    grams = windows.withColumnRenamed("window", "gram")
    lower = None
    for order in range(ORDER + 1):
        level = grams.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(*[F.sum(c).alias(c) for c in classes])
        context = F.expr(f"left(gram, {order})")
        totals = level.groupBy(context.alias("context")).agg(
            *[F.sum(c).alias(f"{c}_n") for c in classes],
            *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes],
            F.count(F.lit(1)).alias("kinds"),
        )
        level = level.withColumn("context", context).join(totals, "context")
        if lower is None:
            known = [((F.col(c) + 1) / (F.col(f"{c}_n") + F.col("kinds"))).alias(f"p_{c}") for c in classes]
        else:
            level = level.withColumn("shorter", F.expr(f"right(gram, {order})")).join(lower, "shorter")
            known = [
                F.when(F.col(f"{c}_n") == 0, F.col(f"p_{c}"))
                .otherwise((F.col(c) + F.col(f"{c}_kinds") * F.col(f"p_{c}")) / (F.col(f"{c}_n") + F.col(f"{c}_kinds")))
                .alias(f"p_{c}")
                for c in classes
            ]
        lower = level.select(F.col("gram").alias("shorter"), *known)
    return lower.select(F.col("shorter").alias("window"), (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))


def best_threshold(scores: DataFrame) -> float:
    """The score that best separates ``accepted`` from other URLs (0 if either is missing).

    Both kinds weigh the same, whatever their numbers; among equals the threshold nearest to 0 wins.
    """
    bins = scores.groupBy(F.round("score", 2).alias("at")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    below = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    share = {c: F.coalesce(F.sum(c).over(below), F.lit(0)) / F.nullif(F.sum(c).over(everywhere), F.lit(0)) for c in ("good", "bad")}
    # Halfway between the scores on either side.
    middle = F.coalesce((F.col("at") + F.lag("at").over(Window.orderBy("at"))) / 2, "at").alias("at")
    best = bins.select(middle, (share["bad"] - share["good"]).alias("gain")).where("gain IS NOT NULL")
    found = best.orderBy(F.desc("gain"), F.abs("at"), "at").first()
    return found["at"] if found else 0.0


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every page (page_id, url) by its URL: page_id, host, path, rule, verdict and score.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that
    fits decides. URLs judged by a rule train one character model for accepted
    and one for rejected URLs, each distinct URL once. All other URLs get the
    mean difference of their characters' log-likelihoods as score, and are
    allowed if it reaches a threshold fitted on URLs kept out of training.
    Null and empty URLs score 0. Page ids and urls may repeat.
    """
    host, path, rest = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.translate(rest, UPPER, LOWER).alias("text"))
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = judged.withColumn("by_rule", verdict)

    calibrates = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_ONE_IN)) == 0
    texts = stored(
        judged.groupBy("text", "by_rule").agg(F.lit(1).alias("_")).drop("_").withColumn("held_out", calibrates), "url-texts"
    )
    windows = _windows(texts)
    trains = F.col("by_rule").isNotNull() & ~F.col("held_out")
    counts = windows.groupBy("window").agg(
        F.count_if(trains & (F.col("by_rule") == "allow")).alias("accepted"),
        F.count_if(trains & (F.col("by_rule") == "block")).alias("rejected"),
    )
    ratios = stored(log_ratios(stored(counts, "url-windows")), "url-ratios")
    scores = stored(
        windows.where(~trains)
        .join(ratios, "window")
        .groupBy("text", "by_rule")
        .agg(F.avg("ratio").alias("score")),
        "url-scores",
    )
    threshold = best_threshold(scores.where("by_rule IS NOT NULL").withColumn("accepted", F.col("by_rule") == "allow"))
    own = scores.where("by_rule IS NULL").select("text", "score")
    score = F.when(F.col("rule").isNull(), F.coalesce("score", F.lit(0.0)))
    return judged.join(own, "text", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("by_rule", F.when(score >= threshold, "allow").otherwise("block")).alias("verdict"),
        score.alias("score"),
    )
