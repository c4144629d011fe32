"""Filter URLs using static rules and host reputation learned from labelled pages.

Reputation follows a hierarchical beta-binomial model. A host's bad-page rate has a beta prior
centred on its registered domain's rate, the domain's on its suffix's, and the suffix's on the
global rate. Each level's dispersion is estimated from the labels. Hosts with few or no labels
shrink towards related hosts, while hosts with many labels are rated mostly on their own pages.
"""

from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import unique_column_name
from hoplake.llm.batches import as_strings
from hoplake.llm.columns import ascii_lower, let
from hoplake.llm.recurrent import sigmoid
from hoplake.operators.joins import join_materialized, join_summary
from hoplake.scratch import materialize

# Common multi-label public suffixes. Any top-level domain is also treated as a suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)
RATING_COLUMNS = ("labelled_pages", "bad_share", "bad_share_bound")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HIDDEN_MARKUP_PATTERN = r"(?is)<!--.*?-->|<(script|style|title)[\s>].*?</\1\s*>"
_ARTICLE_PATTERN = r"(?is)<article(?:\s[^<>]*)?>(.*(?=</article\s*>)|.*)"
_BOILERPLATE_PATTERN = r"(?is)<(nav|aside|footer)[\s>].*?</\1\s*>"
_HEADLINE_PATTERN = r"(?is)\A(.*?)<h1[\s>].*?</h1\s*>"
_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*>"
_HOST_LEVELS = ("everywhere", "suffix", "domain", "site")
# Prior strength bounds: no weaker than a uniform prior, and capped so that hosts can still differ.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2, 1000
_INTEGRATION_GRID = np.sinh(np.linspace(-7, 7, 513))
_COUNT_COLUMNS = ("bad", "pages")


class UrlRule(NamedTuple):
    """Rule that applies ``verdict`` to paths prefixed by ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Host and path are both empty if the URL is null or has no ``://``.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    page_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the ``rate_hosts`` columns and a ``verdict`` to each page.

    The longest matching ``rule`` takes precedence, with ties broken by list order. If none matches,
    the verdict is ``block`` when the host's lower bound exceeds ``max_bad_share``, else ``allow``.
    """
    parsed = pages.withColumns(
        {"host": extract_host(F.col(url)), "path": extract_path(F.col(url))}
    )
    rating = unique_column_name("rating", parsed)
    ratings = rate_hosts(parsed, page_labels, confidence, public_suffixes)
    ratings = ratings.select("host", F.struct(*RATING_COLUMNS).alias(rating))
    rated = join_summary(parsed, ratings, ["host"])

    matched_rule = F.coalesce(
        *map(
            _match_url_rule, sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
    host_verdict = F.when(
        F.col(rating)["bad_share_bound"] > max_bad_share, "block"
    ).otherwise("allow")
    decision = {
        "rule": matched_rule["name"],
        "verdict": F.coalesce(matched_rule["verdict"], host_verdict),
    }
    return rated.withColumns(
        decision | {name: F.col(rating)[name] for name in RATING_COLUMNS}
    ).drop(rating)


def rate_hosts(
    hosts: DataFrame,
    page_labels: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Rate each distinct ``host`` from the ``url`` and ``is_bad`` columns of ``page_labels``.

    Returns each host's ``labelled_pages`` count, posterior mean ``bad_share``, and lower credible
    bound ``bad_share_bound`` at the given ``confidence``. Null labels are ignored. Hosts that
    differ only in user info, port or a trailing dot are rated as the same host.
    """
    host_counts = page_labels.groupBy(extract_host(F.col("url")).alias("host")).agg(
        F.count_if("is_bad").alias("bad"), F.count("is_bad").alias("pages")
    )
    observations = _with_host_levels(host_counts.filter("pages > 0"), public_suffixes)
    rated = _with_host_levels(hosts.select("host").distinct(), public_suffixes)
    dispersions = {}

    # Bottom-up pass. Pages on one host are correlated, so the effective sample size they contribute
    # to its domain is at most 1 / dispersion. The same applies at higher levels.
    for depth in range(len(_HOST_LEVELS) - 1, 0, -1):
        parent, level = _HOST_LEVELS[depth - 1 : depth + 1]
        sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        counts = materialize(
            observations.groupBy(*_HOST_LEVELS[: depth + 1]).agg(*sums)
        )
        dispersions[level] = _estimate_overdispersion(counts, parent)
        design_effect = 1 + (F.col("pages") - 1) * dispersions[level]
        effective_counts = {
            name: F.col(name) / design_effect for name in _COUNT_COLUMNS
        }
        observations = counts.withColumns(effective_counts)
        level_cols = [F.col(name).alias(f"{level}_{name}") for name in _COUNT_COLUMNS]
        effective_cols = [
            effective_counts[name].alias(f"{name}_from_{level}")
            for name in _COUNT_COLUMNS
        ]
        rated = join_materialized(
            rated, counts.select(level, *level_cols, *effective_cols), [level], "left"
        )
    total_bad, total_pages = (
        observations.agg(*map(F.sum, _COUNT_COLUMNS)).fillna(0).first()
    )

    # Top-down pass. Each level excludes its child's contribution to avoid double counting.
    # The ``doubt`` column is the variance of the rate divided by mean * (1 - mean).
    prior = {
        "mean": F.lit((total_bad + 1) / (total_pages + 2)),
        "doubt": F.lit(1 / (total_pages + 3)),
    }
    rated = rated.fillna(0).withColumns(prior)
    for level, child in zip(_HOST_LEVELS[1:], (*_HOST_LEVELS[2:], None), strict=True):
        bad, pages = (
            F.col(f"{level}_{name}") - (F.col(f"{name}_from_{child}") if child else 0)
            for name in _COUNT_COLUMNS
        )
        concentration = (
            1 / (dispersions[level] + (1 - dispersions[level]) * F.col("doubt")) - 1
        )
        mean = (concentration * F.col("mean") + bad) / (concentration + pages)
        rated = rated.withColumns(
            {"mean": mean, "doubt": 1 / (concentration + pages + 1)}
        )

    mean = F.col("mean")
    concentration = 1 / F.col("doubt") - 1
    lower_bound = _beta_lower_bound(
        mean * concentration, (1 - mean) * concentration, 1 - confidence
    )
    return rated.select("host", "site_pages", "mean", lower_bound).toDF(
        "host", *RATING_COLUMNS
    )


def join_page_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Map document labels (``doc_id``, ``is_bad``) to page labels (``url``, ``is_bad``).

    Labels apply to extracted text, which has no URL, so the join is on content. A page matches
    documents whose full text equals its article text, first with the headline and then without.
    Markup and whitespace are ignored. Conflicting labels on duplicate texts are resolved by
    majority vote, and a tie yields no label.
    """
    vote_margin = 2 * F.count_if("is_bad") - F.count("is_bad")
    text_labels = materialize(
        docs.select("doc_id", _text_join_key(F.col("text")).alias("text_key"))
        .join(labels.select("doc_id", "is_bad").distinct(), "doc_id")
        .groupBy("text_key")
        .agg(F.when(vote_margin != 0, vote_margin > 0).alias("is_bad"))
        .dropna()
    )
    article = F.col("article")
    variants = {
        "headed": article,
        "headless": F.regexp_replace(article, _HEADLINE_PATTERN, "$1"),
    }
    join_keys = (
        _text_join_key(_strip_markup(markup)).alias(name)
        for name, markup in variants.items()
    )
    articles = pages.select("url", _extract_article(F.col("html")).alias("article"))
    labelled = materialize(articles.select("url", *join_keys))
    for name in variants:
        labelled = join_materialized(
            labelled, text_labels.toDF(name, f"{name}_is_bad"), [name], "left"
        )
    is_bad = F.coalesce(*(f"{name}_is_bad" for name in variants))
    return labelled.select("url", is_bad.alias("is_bad")).dropna(subset="is_bad")


def beta_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute each beta distribution's quantile at ``probability``, accurate to about 0.001.

    The log-odds density is unimodal and is integrated on a grid that coarsens away from the mode.
    """
    alpha, beta = alpha[:, None], beta[:, None]
    edges = np.log(alpha / beta) + np.sqrt(1 / alpha + 1 / beta) * _INTEGRATION_GRID
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(1, keepdims=True)) * np.diff(edges)
    remaining_mass = probability * masses.sum(1, keepdims=True) - (
        masses.cumsum(1) - masses
    )
    bin_fractions = np.clip(remaining_mass, 0, masses + 1e-300) / (masses + 1e-300)
    return sigmoid(edges[:, 0] + (bin_fractions * np.diff(edges)).sum(1))


def _extract_article(html: Column) -> Column:
    """Extract the ``<article>`` markup, falling back to the page with boilerplate removed."""

    def extract_content(visible_html: Column) -> Column:
        article = F.nullif(
            F.regexp_extract(visible_html, _ARTICLE_PATTERN, 1), F.lit("")
        )
        return F.coalesce(
            article, F.regexp_replace(visible_html, _BOILERPLATE_PATTERN, "")
        )

    return let(F.regexp_replace(html, _HIDDEN_MARKUP_PATTERN, ""), extract_content)


def _strip_markup(markup: Column) -> Column:
    @F.arrow_udf("string")
    def unescape_html(texts: pa.Array) -> pa.Array:
        return pa.array(map(unescape, as_strings(texts)), pa.string())

    return unescape_html(F.regexp_replace(markup, _TAG_PATTERN, ""))


def _text_join_key(text: Column) -> Column:
    """Hash the text with all whitespace removed, or return null if it is blank."""
    stripped = F.regexp_replace(text, r"[\h\v]+", "")
    return let(stripped, lambda stripped: F.when(stripped != "", F.xxhash64(stripped)))


def _beta_lower_bound(alpha: Column, beta: Column, tail_probability: float) -> Column:
    @F.arrow_udf("double")
    def compute_quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        chunks = np.array_split(
            np.column_stack([alphas, betas]), len(alphas) // 256 + 1
        )
        return pa.array(
            np.concatenate(
                [beta_quantiles(*chunk.T, tail_probability) for chunk in chunks]
            )
        )

    return compute_quantiles(alpha, beta)


def _match_url_rule(rule: UrlRule) -> Column:
    host, path = F.col("host"), F.col("path")
    is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
        rule.path
    )
    name = F.lit(rule.host + rule.path)
    verdict = F.lit(rule.verdict)
    return F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))


def _with_host_levels(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add the ``_HOST_LEVELS`` columns for each host. An IP address is its own domain and suffix."""
    site = F.col("site")
    lengths = sorted(
        {suffix.count(".") + 1 for suffix in public_suffixes}, reverse=True
    )
    matched_lengths = (
        F.when(F.substring_index(site, ".", -n).isin(*public_suffixes), n)
        for n in lengths
    )
    suffix_length = F.coalesce(*matched_lengths, F.lit(1))
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)$")

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                take_last_labels(suffix_length + 1)
            ),
            "suffix": F.when(is_ip_address, site).otherwise(
                take_last_labels(suffix_length)
            ),
            "everywhere": F.lit(True),
        }
    )


def _estimate_overdispersion(counts: DataFrame, parent: str) -> float:
    """Estimate overdispersion among groups with the same parent, using the method of moments.

    Returns the beta-binomial intraclass correlation, 1 / (prior strength in pages + 1).
    """
    bad = F.col("bad").cast("double")
    pages = F.col("pages").cast("double")
    bad_share = F.sum(bad) / F.sum(pages)
    dof = F.count("*") - 1
    variance = (
        bad_share * (1 - bad_share) * F.try_divide(F.sum(pages), F.sum(pages) - 1)
    )
    parent_stats = counts.groupBy(parent).agg(
        (F.sum(bad * bad / pages) - bad_share * F.sum(bad) - variance * dof).alias(
            "excess"
        ),
        (variance * (F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof)).alias(
            "scale"
        ),
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    estimate = excess / scale if scale and scale > 1e-9 else 1.0
    return min(max(estimate, 1 / (_STRONGEST_PRIOR + 1)), 1 / (_WEAKEST_PRIOR + 1))
