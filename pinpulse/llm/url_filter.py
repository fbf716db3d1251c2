"""URL filter: host rules, and a character language-model ratio where none fits.

Two character models, one of the URLs that the rules allow and one of those
they block, give every address the difference of its log-likelihoods per
character.  The models are variable-order: a character is predicted from up
to three before it, and each order falls back on the next shorter one in
proportion to how many different characters followed the context
(Witten-Bell smoothing).  The cut between allow and block is calibrated on
rule-judged addresses kept out of the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.common import ascii_lower
from pinpulse.session import durable

#: Characters the models tell apart; all digits count as 0 and the rest as *.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./_:~%+=@,-"
ORDER = 4
CALIBRATION_SHARE = 10
BIN = 0.01


@dataclass(frozen=True)
class HostRule:
    """Allow or block a host with its subdomains, below one path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty without a scheme."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(ascii_lower(rest), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[HostRule], host: Column, path: Column, field: str) -> Column:
    """``field`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        found = F.when(rule.fits(host, path), F.lit(getattr(rule, field))).otherwise(found)
    return found


def _characters(address: Column) -> Column:
    """The address as an array of characters, with start and end marks."""
    plain = F.regexp_replace(F.translate(ascii_lower(address), "123456789", "0" * 9), f"[^{SYMBOLS}]", "*")
    return F.split(F.concat(F.lit("^" * (ORDER - 1)), plain, F.lit("$")), "")


def _runs(chars: Column) -> Column:
    """Every run of ``ORDER`` neighbouring characters."""
    spots = F.sequence(F.lit(1), F.size(chars) - (ORDER - 1))
    return F.transform(spots, lambda i: F.concat(*[F.element_at(chars, i + k) for k in range(ORDER)]))


def _character_ratio(counts: DataFrame) -> DataFrame:
    """Log-probability ratio (allowed over blocked) of every run in ``counts``.

    ``counts`` (gram, allowed, blocked) has at most (symbols + 3) ** ORDER
    rows, however many addresses there are.
    """
    vocabulary = float(len(SYMBOLS) + 3)
    shorter = None
    for k in range(1, ORDER + 1):
        level = counts.groupBy(F.substring("gram", ORDER - k + 1, k).alias("gram")).agg(
            F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")
        )
        level = level.withColumns({"context": F.substring("gram", 1, k - 1), "tail": F.substring("gram", 2, k - 1)})
        seen = level.groupBy("context").agg(
            *[F.sum(c).alias(f"{c}_all") for c in ("allowed", "blocked")],
            *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("allowed", "blocked")],
        )
        level = level.join(seen, "context")
        if shorter is None:
            level = level.withColumns({f"{c}_p0": F.lit(1 / vocabulary) for c in ("allowed", "blocked")})
        else:
            level = level.join(shorter, "tail")
        p = {}
        for c in ("allowed", "blocked"):
            total = F.col(f"{c}_all") + F.col(f"{c}_kinds")
            mixed = (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_p0")) / total
            p[c] = F.when(total > 0, mixed).otherwise(F.col(f"{c}_p0"))
        shorter = level.select(F.col("gram").alias("tail"), *[p[c].alias(f"{c}_p0") for c in p])
    return shorter.select(F.col("tail").alias("gram"), (F.log("allowed_p0") - F.log("blocked_p0")).alias("ratio"))


def _calibrated_cut(judged: DataFrame) -> float:
    """Score at which the two classes' error rates sum to the least (0 without both)."""
    bins = judged.groupBy(F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)) / BIN).cast("int").alias("bin")).agg(
        F.count_if(F.col("rule_verdict") == "allow").alias("allow"), F.count_if(F.col("rule_verdict") == "block").alias("block")
    )
    rows = sorted((r["bin"], r["allow"], r["block"]) for r in bins.collect())
    allow, block = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not allow or not block:
        return 0.0
    missed, kept, best, cut = 0, block, 1.0, rows[0][0] - 1.0
    for (spot, a, b), (after, _, _) in zip(rows, [*rows[1:], (rows[-1][0] + 2, 0, 0)]):
        missed, kept = missed + a, kept - b
        if missed / allow + kept / block < best:
            best, cut = missed / allow + kept / block, (spot + after) / 2
    return cut * BIN


def judge_urls(pages: DataFrame, rules: list[HostRule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, score.

    The longest fitting rule decides; without one, an address is allowed if its
    ``score`` reaches the calibrated cut.  A null URL, or one without a scheme,
    has an empty host and path and is scored as the empty address.  Repeated
    rows are judged alike and kept; an empty table gives an empty result.  If
    the rules judge no address, every score is 0 and the verdict is allow.

    Counting and scoring read runs of characters map-side; only sums per run
    and per distinct address are shuffled.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "address", F.xxhash64("host", F.lit("/"), "path")
    )
    rule = matching_rule(rules, F.col("host"), F.col("path"), "verdict")
    withheld = F.pmod("address", F.lit(CALIBRATION_SHARE)) == 0
    runs = (
        addresses.select("address", F.when(~withheld, rule).alias("label"), _characters(F.concat("host", "path")).alias("chars"))
        .select("address", "label", _runs(F.col("chars")).alias("grams"))
        # The outer form keeps Spark from filtering on the runs first, which would compute them twice.
        .select("address", "label", F.explode_outer("grams").alias("gram"))
    )
    counts = durable(
        runs.groupBy("gram").agg(
            F.count_if(F.col("label") == "allow").alias("allowed"), F.count_if(F.col("label") == "block").alias("blocked")
        )
    )
    model = durable(_character_ratio(counts))
    # At most (symbols + 3) ** ORDER rows, so every executor can hold the model.
    scores = runs.join(F.broadcast(model), "gram").groupBy("address").agg(F.avg("ratio").alias("score"))
    judged = durable(
        addresses.join(scores, "address")
        .withColumns({"rule": matching_rule(rules, F.col("host"), F.col("path"), "text"), "rule_verdict": rule})
        .drop("address")
        .withColumn("withheld", F.pmod(F.xxhash64("host", F.lit("/"), "path"), F.lit(CALIBRATION_SHARE)) == 0)
    )
    cut = _calibrated_cut(judged.where("withheld and rule_verdict is not null"))
    verdict = F.coalesce("rule_verdict", F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
