"""URL filtering by host and path rules, and by a character model where no rule fits."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import read_table, store

ALLOW, BLOCK = "allow", "block"
#: Rule (host, then path) and verdict. A rule covers its host and all subdomains.
RULES: dict[str, str] = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Longest context, in characters, that the model conditions on.
CONTEXT = 3
#: Weight of the next shorter context, in observations.
BACKOFF = 2.0
#: One in so many labelled URLs is left out of training and used to calibrate.
CALIBRATION_FOLDS = 5
_START, _END = "\x02", "\x03"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a URL, or null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        fitting.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting)


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of each URL: the character after its ``CONTEXT`` predecessors."""
    padded = F.concat(F.lit(_START * CONTEXT), F.lower("url"), F.lit(_END))
    places = F.sequence(F.lit(1), F.length("url") + 1)
    return urls.withColumn("_text", padded).withColumn("_at", F.explode(places)).select(
        "url", "label", "fold", F.substr(F.col("_text"), F.col("_at"), F.lit(CONTEXT + 1)).alias("gram")
    )


def _log_ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log of accepted over rejected likelihood of its last character.

    Each class has a variable-order Markov model.  The probability after a
    context is its observed share, mixed with the probability after the next
    shorter context in proportion to how rarely the context was seen.
    """
    training = F.col("fold") > 0
    counts, _ = store(
        grams.groupBy("gram").agg(
            F.sum((training & (F.col("label") == ALLOW)).cast("long")).alias("n_allow"),
            F.sum((training & (F.col("label") == BLOCK)).cast("long")).alias("n_block"),
        ).na.fill(0),
        "url_grams",
    )
    scored = counts.select("gram", F.lit(1 / 256).alias("p_allow"), F.lit(1 / 256).alias("p_block"))
    for length in range(CONTEXT + 1):
        # The gram's last length + 1 characters, and the same without the last one.
        tail = F.substring("gram", CONTEXT + 1 - length, length + 1)
        context = F.substring("gram", CONTEXT + 1 - length, length)
        for key, suffix in ((tail, "seen"), (context, "total")):
            sums = counts.groupBy(key.alias("_key")).agg(
                F.sum("n_allow").alias(f"allow_{suffix}"), F.sum("n_block").alias(f"block_{suffix}")
            )
            scored = scored.withColumn("_key", key).join(sums, "_key").drop("_key")
        mixed = {
            f"p_{c}": (F.col(f"{c}_seen") + BACKOFF * F.col(f"p_{c}")) / (F.col(f"{c}_total") + BACKOFF) for c in (ALLOW, BLOCK)
        }
        scored = scored.withColumns(mixed).select("gram", "p_allow", "p_block")
    return scored.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def _calibrated_cut(judged: DataFrame) -> float:
    """The score that best separates held-out accepted from rejected URLs.

    Scores are counted in steps of 0.01, so the table read here is small
    whatever the number of URLs.
    """
    steps = judged.groupBy(F.round("score", 2).alias("step")).agg(
        F.count_if(F.col("label") == ALLOW).alias("good"), F.count_if(F.col("label") == BLOCK).alias("bad")
    )
    rows = sorted(tuple(r) for r in steps.collect())
    good, bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not good or not bad:
        return 0.0
    # Errors when everything up to a step is rejected; the cut lies halfway to the next one.
    best, cut, lost, caught = 1.0, rows[0][0] - 0.005, 0, 0
    for (step, accepted, rejected), (following, _, _) in pairwise([*rows, rows[-1]]):
        lost, caught = lost + accepted, caught + rejected
        errors = lost / good + 1 - caught / bad
        if errors < best:
            best, cut = errors, (step + following) / 2
    return cut


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Judge every URL: ``page_id``, ``host``, ``path``, ``rule``, ``score``, ``verdict``.

    The longest fitting rule decides.  URLs that no rule fits are judged by two
    character models, trained on the URLs that rules accept and reject: the
    log-likelihood difference per character must reach a cut calibrated on
    URLs left out of training.  Copies of a URL are scored once.

    Null and empty URLs fit no rule, score 0 and are allowed, as is everything
    else while the rules have not both accepted and rejected something.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", "url", host.alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules or RULES))
    by_rule = F.create_map(*[F.lit(x) for pair in (rules or RULES).items() for x in pair])[F.col("rule")]
    fold = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS))
    urls = parsed.where("url <> ''").select("url", by_rule.alias("label"), fold.alias("fold")).distinct()
    grams, _ = store(_grams(urls), "url_characters")
    scored = grams.join(_log_ratios(grams), "gram").groupBy("url").agg(
        F.avg("ratio").alias("score"), F.first("label").alias("label"), F.first("fold").alias("fold")
    )
    scores, _ = store(scored, "url_scores")
    both = scores.where("label is not null").select("label").distinct().count() == 2
    cut = _calibrated_cut(scores.where("fold = 0 and label is not null")) if both else float("-inf")
    judged = parsed.join(scores.select("url", "score"), "url", "left")
    verdict = F.when(F.col("rule").isNotNull(), by_rule).when(F.col("score") < cut, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("score", F.lit(0.0)).alias("score"), verdict.alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page URL."""
    return filter_urls(read_table(spark, data_dir, "pages"))
