"""URL filtering by host and path rules, and by character language models where no rule fits.

URLs that rules accept or reject train two Markov models over characters. A character's
probability after the three characters before it is smoothed with its probability after two, one
and none. The log-likelihood ratio of the two models is a sum of weights of the character
sequences in a URL. Sequences and weights are a table that grows with what is learnt; every
distinct URL's sequences are joined with it, and those never learnt weigh nothing, which leaves
the decision to the shorter ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.session import stored

# Host and path prefix, as one string, and what it decides. The longest rule that fits wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
CONTEXT = 3
# Weight of the shorter context, in observations of the longer one.
SMOOTHING = 2.0
# One in so many ruled URLs does not train the models but calibrates the threshold.
CALIBRATION = 4
SCORE_STEP = 0.02
# Weights are whole multiples of this, so that their sums do not depend on the order of rows.
WEIGHT_UNIT = 1e-9


def host(url: Column | str) -> Column:
    """What follows the first '://' up to '/', '?' or '#', with A-Z lower-cased; '' without one."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column | str) -> Column:
    """What follows the host up to '?' or '#'; '' without a host or path."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path starts the URL's."""
    cases = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _padded(host: Column, path: Column) -> Column:
    """Host and path with an end mark, after padding that gives the first characters a context."""
    return F.concat(F.lit("^" * CONTEXT), host, path, F.lit("$"))


def _weight(ratio: Column) -> Column:
    return F.round(F.log(ratio) / WEIGHT_UNIT).cast("long")


def learn_weights(urls: DataFrame) -> DataFrame:
    """(gram, own, context) from (text, accepted, pages): padded texts, booleans and how often each counts.

    ``own`` says how much a sequence of characters favours accepted URLs beyond what all but the
    first of them do, and ``context`` how much its being followed by any character does. So a
    sequence never learnt has the weights 0. Both are in units of ``WEIGHT_UNIT``.
    """
    ends = urls.select("text", "accepted", "pages", F.explode(F.expr(f"sequence({CONTEXT + 1}, length(text))")).alias("end"))
    counts = (
        ends.groupBy(F.expr(f"substring(text, end - {CONTEXT}, {CONTEXT + 1})").alias("gram"))
        .agg(F.expr("sum(if(accepted, pages, 0))").alias("yes"), F.expr("sum(if(accepted, 0, pages))").alias("no"))
    )
    counts = stored(counts, "grams")
    # Before anything is known, each of 256 characters is equally likely.
    level = urls.sparkSession.range(0, 1, 1, 1).select(
        F.lit("").alias("gram"), F.lit(1 / 256).alias("p_yes"), F.lit(1 / 256).alias("p_no")
    )
    weights = []
    for size in range(1, CONTEXT + 2):
        grams = counts.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        contexts = grams.groupBy(F.expr(f"left(gram, {size - 1})").alias("context")).agg(
            F.sum("yes").alias("context_yes"), F.sum("no").alias("context_no")
        )
        shorter = level.select(F.col("gram").alias("tail"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
        joined = grams.join(contexts, F.expr(f"left(gram, {size - 1})") == F.col("context")).join(
            shorter, F.expr(f"right(gram, {size - 1})") == F.col("tail")
        )
        yes, no = F.col("yes") + SMOOTHING * F.col("q_yes"), F.col("no") + SMOOTHING * F.col("q_no")
        level = stored(
            joined.select(
                "gram",
                (yes / (F.col("context_yes") + SMOOTHING)).alias("p_yes"),
                (no / (F.col("context_no") + SMOOTHING)).alias("p_no"),
                _weight(yes / no * F.col("q_no") / F.col("q_yes")).alias("own"),
            ),
            "grams",
        )
        followed = _weight((F.col("context_no") + SMOOTHING) / (F.col("context_yes") + SMOOTHING))
        weights.append(level.select("gram", "own", F.lit(0).cast("long").alias("context")))
        weights.append(contexts.select(F.col("context").alias("gram"), F.lit(0).cast("long").alias("own"), followed.alias("context")))
    table = reduce(DataFrame.union, weights).groupBy("gram").agg(F.sum("own").alias("own"), F.sum("context").alias("context"))
    return stored(table, "weights")


def score_texts(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """(text_id, score) of (text_id, text), padded texts with distinct ids.

    The score is the mean log-likelihood ratio per character; above 0 favours accepted URLs.
    """
    ends = texts.select("text_id", "text", F.explode(F.expr(f"sequence({CONTEXT}, length(text))")).alias("end"))
    sizes = range(1, CONTEXT + 2)
    grams = ends.select(
        "text_id",
        (F.col("end") > CONTEXT).alias("counts"),  # the padding itself is only a context
        (F.col("end") < F.length("text")).alias("followed"),
        F.explode(F.array(*(F.expr(f"substring(text, end - {size - 1}, {size})") for size in sizes))).alias("gram"),
    )
    total = F.expr("sum(if(counts, coalesce(own, 0), 0) + if(followed, coalesce(context, 0), 0))")
    characters = F.count_if("counts") / len(sizes)
    # Every character follows the empty context.
    empty = weights.where("gram = ''").first()
    sums = grams.join(weights, "gram", "left").groupBy("text_id").agg(total.alias("total"), characters.alias("characters"))
    return sums.select("text_id", ((F.col("total") / F.col("characters") + (empty["context"] if empty else 0)) * WEIGHT_UNIT).alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score from which URLs are accepted: it errs least on (score, accepted, pages), both kinds counting alike."""
    steps = scored.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(
        F.expr("sum(if(accepted, pages, 0))").alias("yes"), F.expr("sum(if(accepted, 0, pages))").alias("no")
    )
    rows = sorted(steps.collect())
    yes, no = sum(row["yes"] for row in rows), sum(row["no"] for row in rows)
    if not yes or not no:
        return 0.0
    best, threshold, missed, stopped = 1.0, 0.0, 0, 0
    for step, accepted, rejected in rows:
        # Accept from this step on: earlier accepted ones are missed, later rejected ones pass.
        error = missed / yes + (no - stopped) / no
        if error < best:
            best, threshold = error, step * SCORE_STEP
        missed, stopped = missed + accepted, stopped + rejected
    return threshold


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """(id, host, path, rule, verdict, score) for every row.

    ``verdict`` is that of the longest fitting rule; without one, URLs whose score reaches the
    calibrated threshold are allowed. If the rules accept or reject no URL at all, there is
    nothing to learn, scores are near 0 and such URLs are judged by the little there is. Null
    URLs and those without '://' have an empty host and path. Repeated rows stay.
    """
    parts = pages.select(F.col(id_col), host(url_col).alias("host"), path(url_col).alias("path"))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    texts = (
        parts.groupBy("host", "path")
        .agg(F.count("*").alias("pages"))
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("accepted", by_rule == "allow")
        .withColumn("text", _padded(F.col("host"), F.col("path")))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    texts = stored(texts, "urls")
    held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0
    weights = learn_weights(texts.where(F.col("accepted").isNotNull() & ~held_out))
    scored = stored(texts.join(score_texts(texts, weights), "text_id"), "urls")
    threshold = calibrate(scored.where(F.col("accepted").isNotNull() & held_out))
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    judged = scored.select("host", "path", "rule", verdict.alias("verdict"), "score")
    return parts.join(judged, ["host", "path"]).select(id_col, "host", "path", "rule", "verdict", "score")
