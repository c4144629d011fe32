"""Tests for URL rules and host reputation. All hosts and their outcomes are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from hoplake.llm import expected_sql, queries
from hoplake.llm.reputation import (
    UrlRule,
    beta_quantiles,
    filter_urls,
    join_page_labels,
    rate_hosts,
)
from tests.llm.corpus import (
    assert_columns_match_sql,
    collect_by_id,
    read_parquet_rows,
    table,
    create_texts_df,
    add_conflicting_columns,
)
from tests.rows import collect_multiset, write_parquet

OUTCOME_SCHEMA = "url string, is_bad boolean"


def make_host_outcomes(host, bad_count, page_count):
    return [
        (f"https://{host}/{page}", bool(page < bad_count)) for page in range(page_count)
    ]


def collect_page_outcomes(spark, labelled_texts, html_pages):
    texts, labels = zip(*labelled_texts, strict=True)
    labels_df = table(spark, enumerate(labels), "doc_id long, is_bad boolean")
    pages_df = table(
        spark,
        [(str(n), html) for n, html in enumerate(html_pages)],
        "url string, html string",
    )
    outcomes = join_page_labels(
        pages_df, create_texts_df(spark, texts), labels_df
    ).collect()
    return sorted((int(url), is_bad) for url, is_bad in outcomes)


def test_url_verdicts_query_matches_sql_and_rates_hosts_by_labelled_pages(
    spark, sample_dir
):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert_columns_match_sql(rows, expected_sql.FITTING_URL_RULES, sample_dir)
    assert any(row.labelled_pages for row in rows)
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in rows)


def test_handles_edge_case_urls_duplicates_and_conflicting_columns_without_labels(
    spark, tmp_path
):
    urls = [None, "", "example.com/en/", "://", "http://example.com", "http://COM/"]
    urls += [
        "http://WWW.Example.com/en/a?b#c",
        "http://badexample.com/en/",
        "a://a.net/ES/",
    ]
    urls += [
        "a://a.net?/es/",
        "a://a.net:80/es/",
        "a?u=b://a.net/fr/\n://x",
        "x://É.NET/es/",
    ]
    urls += ["a://net/fr/" + "x" * 10**6]
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls * 2)]
    write_parquet(tmp_path / "pages.parquet", rows)
    pages_df = spark.read.parquet(f"{tmp_path}/pages.parquet")
    pages_df = add_conflicting_columns(pages_df, "host", "rating", "verdict")
    actual = filter_urls(
        pages_df, table(spark, [], OUTCOME_SCHEMA), queries.URL_RULES
    ).collect()
    assert_columns_match_sql(actual, expected_sql.FITTING_URL_RULES, tmp_path)
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    } | {None: "allow"}
    assert all(
        row.verdict == verdict_by_rule[row.rule] and row.rating == "mine"
        for row in actual
    )


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark, as_if_large):
    host_stats = [(f"h{n}.site{n % 8}.co.uk", n % 3, 20) for n in range(40)]
    host_stats += [(f"h{n}.spam.co.uk", 19, 20) for n in range(8)]
    host_stats += [
        ("once.site1.co.uk", 1, 1),
        ("fine.spam.co.uk", 3, 300),
        ("10.0.0.1", 50, 50),
    ]
    outcomes = [row for stats in host_stats for row in make_host_outcomes(*stats)]
    outcomes += [(None, True), ("a://b", None)]
    expected = {
        "once.site1.co.uk": "allow",
        "fine.spam.co.uk": "allow",
        "unheard-of.co.uk": "allow",
        "11.0.0.1": "allow",
        "h1.spam.co.uk": "block",
        "new.spam.co.uk": "block",
        "kim@10.0.0.1:8080": "block",
        "h2.spam.co.uk": "allow",
    }
    pages_df = table(spark, [(f"http://{host}/",) for host in expected], "url string")
    rules = [UrlRule("allow", "h2.spam.co.uk"), UrlRule("block", "h2.spam.co.uk")]
    thresholds = {"max_bad_share": 0.15, "confidence": 0.9}
    result_df = filter_urls(
        pages_df, table(spark, outcomes, OUTCOME_SCHEMA), rules, **thresholds
    )
    assert dict(set(collect_multiset(result_df, "host", "verdict"))) == expected


def test_shrinkage_reduces_error_and_lower_bound_holds_on_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain in range(120):
        domain_mean = rng.beta(*[(2, 8), (6, 4)][domain % 2])
        for i in range(8):
            host, page_count = (
                f"h{i}.d{domain}.{['org', 'biz'][domain % 2]}",
                rng.integers(1, 12),
            )
            true_rates[host] = rng.beta(20 * domain_mean, 20 * (1 - domain_mean))
            bad_count = rng.binomial(page_count, true_rates[host])
            raw_rates[host] = bad_count / page_count
            outcomes += make_host_outcomes(host, bad_count, page_count)
    hosts_df = table(spark, [(host,) for host in true_rates], "host string")
    ratings = collect_by_id(
        rate_hosts(hosts_df, table(spark, outcomes, OUTCOME_SCHEMA)), "host"
    )
    errors = [
        (ratings[x].bad_share - rate, raw_rates[x] - rate)
        for x, rate in true_rates.items()
    ]
    shrinkage_mse, raw_mse = np.square(errors).mean(0)
    assert shrinkage_mse < raw_mse / 3
    assert (
        np.mean(
            [ratings[host].bad_share_bound <= rate for host, rate in true_rates.items()]
        )
        >= 0.95
    )
    assert sum(row.bad_share_bound > 0.5 for row in ratings.values()) > 20


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5])
def test_beta_quantiles_match_closed_forms_and_simulation(probability):
    shape_params = np.array([0.01, 0.3, 1, 7, 5000])
    ones = np.ones(5)
    expected = [
        *probability ** (1 / shape_params),
        *(1 - (1 - probability) ** (1 / shape_params)),
    ]
    actual = beta_quantiles(
        np.append(shape_params, ones), np.append(ones, shape_params), probability
    )
    assert actual == pytest.approx(expected, abs=1e-3)
    alpha, beta = np.array([[3, 9], [40, 2], [3e8, 7e8]], float).T
    simulated = np.quantile(
        np.random.default_rng(0).beta(alpha, beta, (400_000, 3)), probability, 0
    )
    assert beta_quantiles(alpha, beta, probability) == pytest.approx(
        simulated, abs=2e-3
    )


def test_joins_labels_to_pages_by_document_text(spark):
    texts = ["Hops & malt\nmore", "Disputed", "Disputed", "", None, "Unlabelled"]
    labelled_texts = zip(texts, [True, True, False, True, True, None], strict=True)
    headline = "<H1 id=a>Hops &amp; malt</H1>"
    html_pages = [
        f"{headline}<p>more",
        "<h1>Disputed</h1>",
        "<h1>Unlabelled",
        "",
        None,
        headline,
    ]
    assert collect_page_outcomes(spark, labelled_texts, html_pages) == [(0, True)]


def test_labels_pages_with_long_or_shared_first_lines(spark, as_if_large):
    def render_page(text):
        headline = text.split("\n")[0][:60]
        body = text.replace("\n", "<br><p>")
        return f"<div>Advert</div><article><h1>{headline}</h1><p><b>{body}</article>Imprint"

    labelled_texts = [
        ("A long opening. " * 9, True),
        ("Welcome\nHops", False),
        ("Welcome\nSpam", True),
    ]
    html_pages = [
        *(render_page(text) for text, _ in labelled_texts),
        render_page("Welcome\nHops and more"),
    ]
    assert collect_page_outcomes(spark, labelled_texts, html_pages) == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_label_join_handles_entities_hidden_markup_symbols_and_conflicting_labels(
    spark,
):
    labelled_texts = [
        ("Café <b> &amp;", False),
        ("$$$ !!!", True),
        ("Top Body", True),
        ("Body", False),
    ]
    labelled_texts += [("Copied", True), ("Copied", True), ("Copied", False)]
    html_pages = [
        "<!-- <article> --><article>Caf&eacute;&nbsp;&lt;b&#62;<script>a</script> &amp;amp;",
        "<title>Junk</title><nav>Home</nav><p>$$$ !!!</p><footer>Imprint</footer>",
        "<h1>Top</h1>Body",
        "<h1>Other</h1><h1>Top</h1>Body",
        "Copied",
    ]
    assert collect_page_outcomes(spark, labelled_texts, html_pages) == list(
        enumerate([False, *[True] * 4])
    )


def test_host_counts_include_all_pages_of_labelled_documents(spark, sample_dir):
    labelled_ids = {row["doc_id"] for row in read_parquet_rows(sample_dir, "labels")}
    rows = queries.url_verdicts(spark, sample_dir).collect()
    # Sample URL paths contain the doc_id. These are lower bounds: labelled duplicates can add pages.
    min_counts = Counter(
        x.host for x in rows if int(re.search(r"\d+", x.path)[0]) in labelled_ids
    )
    assert min_counts and all(
        row.labelled_pages >= min_counts[row.host] for row in rows
    )


@pytest.mark.parametrize("outcomes", [[], make_host_outcomes("a.org", 1, 2)])
def test_handles_empty_input(spark, outcomes):
    pages_df = table(spark, [], "url string")
    assert filter_urls(pages_df, table(spark, outcomes, OUTCOME_SCHEMA)).collect() == []
