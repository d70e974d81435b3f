"""URL filtering by host reputation, implemented entirely in Spark SQL.

The model is a hierarchical beta-binomial: a host's bad-page rate is drawn from a beta distribution
centred on its registered domain's rate, the domain's on its suffix's, and the suffix's on the
global rate. The dispersion at each level is estimated from the labelled pages by the method of
moments. Hosts with few labels are therefore shrunk towards the rate of related hosts, while hosts
with many labels stay close to their observed rate.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.llm import urls
from pledgecast.llm.frames import unique_column_name, join_lookup
from pledgecast.operators.lookup import LookupTable
from pledgecast.workspace import materialize

MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95

# Prior strength is a pseudo-count: the prior's equivalent sample size in pages.
_WEAKEST_PRIOR = 1.0
_UNINFORMED_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[urls.Rule] = (),
    url: str = "url",
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add a ``verdict`` from the longest matching rule, falling back to host reputation.

    ``labels`` holds each labelled page's ``url`` and ``bad`` flag. A host is blocked if its
    bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``. The output columns
    ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` overwrite existing
    columns of the same name.

    Returns one row per input row. URLs that are null or lack ``://`` map to the empty host. Null
    labels are ignored and duplicates each count. With no labels, no host is blocked by reputation.
    """
    host = urls.extract_host(F.col(url))
    path = urls.path_of(F.col(url))
    rate_cols = ["bad_rate", "bad_rate_low"]
    hosts = compute_host_reputation(
        pages.select(F.col(url).alias("url")), labels, confidence
    )
    lookup = LookupTable.build(
        hosts.select("host", "n_pages", *rate_cols), "host", "n_pages"
    )
    temp_col = unique_column_name(pages)
    reputation = F.col(temp_col)
    rule = urls.match_longest_rule(F.col("host"), F.col("path"), rules)
    host_verdict = F.when(
        reputation["bad_rate_low"] > max_bad_rate, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return (
        join_lookup(pages, urls.normalize_host(host), lookup, rate_cols, temp_col)
        .withColumns({"host": host, "path": path})
        .withColumns(
            {"rule": rule["rule"], "verdict": F.coalesce(rule["verdict"], host_verdict)}
        )
        .withColumns({name: reputation[name] for name in rate_cols})
        .drop(temp_col)
    )


def compute_host_reputation(
    pages: DataFrame, labels: DataFrame, confidence: float = CONFIDENCE
) -> DataFrame:
    """Estimate the posterior bad-page rate for each ``host`` in either input.

    ``bad_rate`` is the posterior mean and ``bad_rate_low`` is the lower credible bound at the given
    ``confidence``. Each host gets a leave-one-out prior, so no label is counted twice.
    """
    hosts = materialize(_count_pages_by_host(pages, labels))
    host_strength = _estimate_prior_strength(hosts, "domain")
    domains = materialize(
        _aggregate_group_counts(hosts, host_strength, "domain", "suffix")
    )
    domain_strength = _estimate_prior_strength(domains, "suffix")
    suffixes = materialize(_aggregate_group_counts(domains, domain_strength, "suffix"))
    suffix_strength = _estimate_prior_strength(suffixes)
    global_counts = (
        _aggregate_group_counts(suffixes, suffix_strength).na.fill(0).first()
    )

    global_rate = (global_counts["bad"] + 0.5) / (global_counts["n"] + 1)
    suffixes = suffixes.withColumns(
        {"prior_rate": F.lit(global_rate), "prior_n": F.lit(suffix_strength)}
    )
    domains = materialize(
        _with_group_prior(domains, suffixes, "suffix", domain_strength)
    )
    rate, concentration = _posterior(F.col("bad"), F.col("n"))
    return _with_group_prior(hosts, domains, "domain", host_strength).select(
        "host",
        "domain",
        "suffix",
        "n_pages",
        F.col("n").alias("n_labelled"),
        F.col("bad").alias("n_bad"),
        rate.alias("bad_rate"),
        _lower_bound(rate, concentration, confidence).alias("bad_rate_low"),
    )


def _count_pages_by_host(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each host's input pages (``n_pages``), labels (``n``) and bad labels (``bad``)."""
    labelled = labels.filter(F.col("bad").isNotNull()).select(
        "url", F.col("bad").cast("boolean")
    )
    host = F.col("host")
    return (
        labelled.unionByName(pages.select("url"), allowMissingColumns=True)
        .groupBy(urls.normalize_host(urls.extract_host(F.col("url"))).alias("host"))
        .agg(
            F.count_if(F.col("bad").isNull()).alias("n_pages"),
            F.count("bad").alias("n"),
            F.count_if("bad").alias("bad"),
        )
        .withColumns(
            {"domain": urls.registered_domain(host), "suffix": urls.public_suffix(host)}
        )
    )


def _estimate_prior_strength(members: DataFrame, *group_cols: str) -> float:
    """Estimate prior strength from within-group overdispersion relative to a binomial model."""
    n = F.col("n").cast("double")
    bad = F.col("bad").cast("double")
    rate = F.sum(bad) / F.sum(n)
    variance = rate * (1 - rate)
    dof = F.count("*") - 1
    group_stats = (
        members.filter(n > 0)
        .groupBy(*group_cols)
        .agg(
            (F.sum(bad * bad / n) - F.sum(bad) * rate - variance * dof).alias("excess"),
            (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("possible"),
        )
    )
    excess, max_excess = (
        group_stats.agg(F.sum("excess"), F.sum("possible")).na.fill(0).first()
    )
    if max_excess < 1e-6:
        return _UNINFORMED_PRIOR
    correlation = max(excess / max_excess, 1 / (1 + _STRONGEST_PRIOR))
    return max(1 / correlation - 1, _WEAKEST_PRIOR)


def _effective_count(count_col: str, strength: float) -> Column:
    """Divide a count by the design effect, since even a large member is one draw from its group."""
    return F.col(count_col) * (strength + 1) / (strength + F.col("n"))


def _aggregate_group_counts(
    members: DataFrame, strength: float, *group_cols: str
) -> DataFrame:
    counts = (
        F.sum(_effective_count(name, strength)).alias(name) for name in ("n", "bad")
    )
    return members.groupBy(*group_cols).agg(*counts, F.count("*").alias("n_members"))


def _with_group_prior(
    members: DataFrame, groups: DataFrame, group_col: str, strength: float
) -> DataFrame:
    """Add each member's prior: the leave-one-out group posterior, widened by member dispersion."""
    pooled = groups.withColumnsRenamed({"n": "family_n", "bad": "family_bad"})
    joined = LookupTable.measure(pooled, group_col, "n_members").attach(
        members,
        ["family_n", "family_bad", "prior_rate", "prior_n"],
        unknown_are_rare=True,
    )
    sibling_counts = (
        F.col(f"family_{name}") - _effective_count(name, strength)
        for name in ("bad", "n")
    )
    rate, concentration = _posterior(*sibling_counts)
    prior_n = strength * concentration / (strength + concentration + 1)
    return joined.select(
        *members.columns, rate.alias("prior_rate"), prior_n.alias("prior_n")
    )


def _posterior(bad: Column, n: Column) -> tuple[Column, Column]:
    """Return the beta posterior's mean and concentration after observing ``bad`` of ``n`` pages."""
    concentration = F.col("prior_n") + n
    return (F.col("prior_n") * F.col("prior_rate") + bad) / concentration, concentration


def _lower_bound(rate: Column, concentration: Column, confidence: float) -> Column:
    """Return the lower beta quantile, using a normal approximation on the arcsine scale."""
    z = NormalDist().inv_cdf(confidence)
    angle = F.asin(F.sqrt(F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))))
    return (
        F.sin(F.greatest(angle - z / (2 * F.sqrt(concentration + 1)), F.lit(0.0))) ** 2
    )
