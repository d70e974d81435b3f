"""Test URL rules and host reputation. All hosts and outcomes are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgecast.llm import queries, reputation, urls
from pledgecast.sources.tables import create_small_dataframe, table_path
from tests.support.frames import evaluate_column_function


def make_host_outcomes(spark, hosts):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n) in hosts.items()
        for i in range(n)
    ]
    return create_small_dataframe(spark, "url string, bad boolean", rows)


def get_verdicts_by_host(spark, extra_hosts, query_hosts):
    hosts = {
        f"h{h}.good{d}.org": ((h + d) % 4, 30) for d in range(12) for h in range(4)
    }
    hosts |= {f"h{h}.spam.org": (29 - h, 30) for h in range(6)}
    hosts |= {f"h{h}.cheap{d}.biz": (30 - h, 30) for d in range(12) for h in range(2)}
    pages = create_small_dataframe(
        spark, "url string", [(f"https://{host}/",) for host in query_hosts]
    )
    rules = [urls.Rule(urls.ALLOW, "ruled.spam.org")]
    verdicts_df = reputation.filter_urls(
        pages, make_host_outcomes(spark, hosts | extra_hosts), rules
    )
    return {row.host: row for row in verdicts_df.collect()}


@pytest.mark.usefixtures("as_if_large")
def test_hosts_with_few_labels_shrink_to_domain_and_suffix_priors(spark):
    blocked = {"h0.spam.org", "new.spam.org", "me@h1.spam.org.:80", "lucky.spam.org"}
    allowed = {
        "unlucky.good0.org",
        "new.good1.org",
        "ruled.spam.org",
        "new.org",
        "new.biz",
    }
    single_label_hosts = {"unlucky.good0.org": (1, 1), "lucky.spam.org": (0, 1)}
    verdicts = get_verdicts_by_host(spark, single_label_hosts, blocked | allowed)
    assert {host for host, row in verdicts.items() if row.verdict == "block"} == blocked
    # The suffix shifts the estimate, but variance across domains is too high to block on it alone.
    assert verdicts["new.org"].bad_rate < 0.25 and verdicts["new.biz"].bad_rate > 0.75


def test_many_host_labels_outweigh_domain_prior(spark):
    outliers = {"honest.spam.org": (0, 60), "huge.good1.org": (3800, 4000)}
    verdicts = get_verdicts_by_host(spark, outliers, [*outliers, "new.good1.org"])
    assert {host for host, row in verdicts.items() if row.verdict == "block"} == {
        "huge.good1.org"
    }
    assert verdicts["new.good1.org"].bad_rate < 0.3


def test_posteriors_reduce_mse_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    hosts = {}
    for domain in range(150):
        domain_rate = rng.beta(2, 4)
        for host_index in range(8):
            host = f"h{host_index}.d{domain}.org"
            n = int(rng.integers(1, 25))
            true_rates[host] = rng.beta(20 * domain_rate, 20 * (1 - domain_rate))
            hosts[host] = int(rng.binomial(n, true_rates[host])), n
    outcomes = make_host_outcomes(spark, hosts)
    rows = reputation.compute_host_reputation(outcomes, outcomes).collect()
    posterior_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in rows]
    )
    raw_mse = np.mean(
        [(row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in rows]
    )
    assert posterior_mse < raw_mse / 3
    assert (
        0.92
        < np.mean([row.bad_rate_low <= true_rates[row.host] for row in rows])
        < 0.98
    )


def test_url_verdicts_blocks_host_with_documents_labelled_bad(spark, tmp_path):
    pages = [
        (i, f"http://h{i % 5}.example.org/en/{i + 100}.html?a=1") for i in range(200)
    ]
    labels = [(i + 100, int(i % 10 != 0), int(i % 10 == 5)) for i in range(100)]
    for name, schema, rows in (
        ("pages", "page_id int, url string", pages),
        ("labels", "doc_id bigint, quality int, toxic int", labels),
    ):
        create_small_dataframe(spark, schema, rows).write.parquet(
            table_path(str(tmp_path), name)
        )
    blocked_df = queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'")
    assert sorted(row.page_id for row in blocked_df.collect()) == list(range(0, 200, 5))


def test_allows_all_urls_without_labels_or_rules(spark):
    pages = create_small_dataframe(
        spark, "url string, bad boolean", [("http://a.org/", None), (None, None)]
    )
    assert [row.verdict for row in reputation.filter_urls(pages, pages).collect()] == [
        "allow"
    ] * 2


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "www.example.co.uk": ("example.co.uk", "co.uk"),
        "taco.uk": ("taco.uk", "uk"),
        "localhost": ("localhost", "localhost"),
        "10.0.0.1": ("10.0.0.1", "ip"),
        "": ("", ""),
    }

    def parse_host(host):
        return F.struct(urls.registered_domain(host), urls.public_suffix(host))

    assert evaluate_column_function(
        spark, parse_host, "name string", zip(expected)
    ) == list(expected.values())
