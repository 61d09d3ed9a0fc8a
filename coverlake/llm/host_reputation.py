"""Score host reputation with hierarchical empirical Bayes, using only built-in DataFrame operations.

Each host has an unknown bad-page rate. A beta prior shrinks its observed rate towards that of its
registered domain; the domain is shrunk towards its public suffix, and the suffix towards the whole
crawl. Each level's prior strength is estimated from the variance among its members. A single bad
page thus has limited effect on a host, while a new host on a bad domain starts with a high rate.

Counts are first aggregated bottom-up and discounted for that same variance, since a domain with a
million pages is still only one domain under its suffix. Posteriors are then propagated top-down as
the priors for the next level.
"""

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import join_lookup
from coverlake.sources.scratch import materialize

# The most common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMMON_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "edu.au",
        "net.au",
        "org.au",
        "co.nz",
    ),
    *(
        "ac.jp",
        "co.jp",
        "ne.jp",
        "or.jp",
        "com.cn",
        "com.hk",
        "com.tw",
        "co.kr",
        "co.in",
        "co.id",
    ),
    *(
        "com.ar",
        "com.br",
        "com.mx",
        "com.tr",
        "com.ua",
        "co.za",
        "blogspot.com",
        "github.io",
    ),
)

# Maximum number of labels in a DNS name.
MAX_LABELS = 127

_LEVELS = ["crawl", "suffix", "domain", "name"]

# Prior strength bounds, in page pseudo-counts. The default applies when it can't be estimated.
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0


def expand_parent_domains(host: Column) -> Column:
    """Return an array of the host and all its parent domains, shortest first."""
    num_labels = F.least(F.size(F.split(host, r"\.")), F.lit(MAX_LABELS))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


def score_hosts(
    host_counts: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Score each ``host`` from its counts of labelled ``pages`` and ``bad`` pages, which may be 0.

    Returns the registered ``domain``, the posterior mean ``bad_share``, and the lower credible
    bound ``bad_share_at_least`` at the given ``confidence``. User names, ports and a trailing dot
    are ignored when grouping hosts, and an IP address is treated as its own domain.
    """
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    parents = expand_parent_domains(F.col("name"))
    matched_depths = F.transform(
        parents, lambda parent, i: F.when(parent.isin(*suffixes), i + 1)
    )
    suffix_depth = F.nvl(F.array_max(matched_depths), F.lit(1))
    is_ip_address = F.col("name").rlike(r"\A([0-9.]*|\[.*)\z")
    level_columns = {
        "crawl": F.lit(""),
        "suffix": F.when(is_ip_address, "").otherwise(
            F.element_at(parents, suffix_depth)
        ),
        "domain": F.nvl(
            F.when(~is_ip_address, F.get(parents, suffix_depth)), F.col("name")
        ),
    }
    hosts = materialize(
        host_counts.withColumn("name", hostname).withColumns(level_columns)
    )

    level_counts = _totals(hosts, _LEVELS, F.lit(1))
    child_levels = []
    for depth in range(len(_LEVELS) - 1, 0, -1):
        parent_keys = _LEVELS[:depth]
        strength = _estimate_prior_strength(level_counts, parent_keys)
        child_levels.append((level_counts, parent_keys, strength))
        level_counts = _totals(
            level_counts, parent_keys, (strength + 1) / (strength + F.col("pages"))
        )

    posteriors = _with_posterior(
        level_counts.withColumns({"prior": F.lit(0.5), "strength": F.lit(1)})
    )
    for level_counts, parent_keys, strength in reversed(child_levels):
        # Weaken the children's prior to account for uncertainty in the parent's own rate.
        concentration = F.col("alpha") + F.col("beta")
        effective_strength = (
            strength * concentration / (strength + concentration + 1)
        ).alias("strength")
        priors = materialize(
            posteriors.select(
                *parent_keys, F.col("bad_share").alias("prior"), effective_strength
            )
        )
        posteriors = _with_posterior(join_lookup(level_counts, priors, parent_keys))

    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    scores = materialize(
        posteriors.select("name", "bad_share", lower_bound.alias("bad_share_at_least"))
    )
    return join_lookup(hosts.select("host", "domain", "name"), scores, ["name"]).drop(
        "name"
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta variable's one-sided lower bound at a ``confidence`` of 0.5 or more.

    Uses Paulson's approximation: the odds are a ratio of two gamma variables whose cube roots are
    nearly normal, which gives a quadratic equation. If it has no positive root, the bound is 0.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha_var = 1 / (9 * alpha)
    beta_var = 1 / (9 * beta)
    alpha_mean = F.greatest(1 - alpha_var, F.lit(0.0))
    beta_mean = F.greatest(1 - beta_var, F.lit(0.0))
    discriminant = (
        alpha_mean**2 * beta_var
        + beta_mean**2 * alpha_var
        - z**2 * alpha_var * beta_var
    )
    numerator = F.greatest(alpha_mean**2 - z**2 * alpha_var, F.lit(0.0))
    denominator = alpha_mean * beta_mean + z * F.sqrt(
        F.greatest(discriminant, F.lit(0.0))
    )
    return F.nvl(
        F.try_divide(
            alpha * numerator**3, alpha * numerator**3 + beta * denominator**3
        ),
        F.lit(0.0),
    )


def _totals(df: DataFrame, keys: list[str], discount: Column) -> DataFrame:
    sums = (
        F.sum(F.col(column) * discount).alias(column) for column in ("pages", "bad")
    )
    return materialize(df.groupBy(keys).agg(*sums))


def _estimate_prior_strength(level_counts: DataFrame, parent_keys: list[str]) -> float:
    """Estimate a level's prior strength, in page pseudo-counts, by the method of moments.

    Under a beta-binomial with mean m, the rate over n pages has variance m (1 - m) (1 / n + (1 -
    1 / n) / (strength + 1)). This is matched to the variance among siblings, pooled over parents.
    """
    bad_rate = F.col("bad") / F.col("pages")
    dof = F.count("*") - 1
    scale = dof * F.avg(bad_rate) * (1 - F.avg(bad_rate))
    sampling_noise = F.avg(1 / F.col("pages"))
    excess_variance = F.count("*") * F.var_pop(bad_rate) - scale * sampling_noise
    correlation = (
        level_counts.filter(F.col("pages") > 0)
        .groupBy(parent_keys)
        .agg(
            excess_variance.alias("excess"),
            (scale * (1 - sampling_noise)).alias("most"),
        )
        .agg(F.try_divide(F.sum("excess"), F.sum("most")))
        .first()[0]
    )
    if correlation is None:
        return _DEFAULT_PRIOR
    return max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)


def _with_posterior(df: DataFrame) -> DataFrame:
    """Add the posterior's ``alpha``, ``beta`` and mean to rows with counts and a prior."""
    alpha = F.col("strength") * F.col("prior") + F.col("bad")
    beta = F.col("strength") * (1 - F.col("prior")) + (F.col("pages") - F.col("bad"))
    mean = F.least(F.greatest(alpha / (alpha + beta), F.lit(1e-6)), F.lit(1 - 1e-6))
    return df.withColumns({"alpha": alpha, "beta": beta, "bad_share": mean})
