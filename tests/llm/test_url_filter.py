"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from tallygrove.llm.boosting import BoostedTrees, BoostingSettings, Tree
from tallygrove.llm.corpus import create_literal_table, read_corpus_table
from tallygrove.llm.queries import URL_RULES, get_url_verdicts
from tallygrove.llm.url_filter import (
    UrlClassifier,
    UrlRule,
    extract_url_features,
    classify_urls,
    label_by_host_words,
    split_by_host,
)
from tests.llm.made_up import (
    assert_columns_preserved,
    generate_words,
    with_conflicting_columns,
)


def pages(spark, urls):
    return create_literal_table(
        spark,
        ({"page_id": n, "url": url} for n, url in enumerate(urls)),
        "page_id long, url string",
    )


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "x://a.com/de/\n://b.org/": ("a.com", "/de/\n://b.org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_classifier = UrlClassifier.fit(
        spark.createDataFrame(
            [(None, True), ("a", None)], "url string, blocked boolean"
        )
    )
    rules = (*URL_RULES, UrlRule("allow", "tie.net"), UrlRule("block", "tie.net"))
    source_df = with_conflicting_columns(pages(spark, cases))
    rows = (
        classify_urls(source_df.union(source_df), untrained_classifier, rules)
        .orderBy("page_id")
        .collect()
    )
    assert (
        [row[1:5] for row in rows[::2]]
        == [row[1:5] for row in rows[1::2]]
        == list(cases.values())
    )
    assert len(
        assert_columns_preserved(
            untrained_classifier.score(source_df).drop("block_probability"), source_df
        )
    ) == len(cases)
    assert classify_urls(source_df.limit(0), untrained_classifier).collect() == []


def test_extracts_url_features(spark):
    row = extract_url_features(
        pages(spark, ["http://a-1.aa/x/y.html?p=1&q=2#f"])
    ).first()
    assert (
        row.url_length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.extension_length,
    ) == (32, 2, 2, 2, 4)
    assert (row.host_digit_ratio, row.host_entropy) == pytest.approx(
        (1 / 6, 0.5 + math.log2(6) / 2)
    )


def test_first_tree_leaf_values_are_newton_steps(spark):
    train_df = spark.range(40).selectExpr(
        "id % 3 AS noise", "id DIV 20 AS x", "id >= 20 AS label"
    )
    (tree,) = BoostedTrees.fit(
        train_df, ["noise", "x"], BoostingSettings(trees=1)
    ).trees
    assert tree.splits == {1: ("x", 0.0)}
    assert tree.values == pytest.approx({2: -0.5 * 10 / 6, 3: 0.5 * 10 / 6})


def reference_boosting(features, labels, settings):
    """Return fitted probabilities, using an exact split search over every threshold of every feature."""

    def compute_updates(node_mask, depth, gradient, hessian):
        def leaf_score(mask):
            return (
                gradient[mask].sum() ** 2 / (hessian[mask].sum() + settings.penalty) / 2
            )

        candidate_masks = [
            node_mask & (column <= threshold)
            for column in features.T
            for threshold in np.unique(column[node_mask])
        ]
        left = max(
            candidate_masks,
            key=lambda mask: leaf_score(mask) + leaf_score(node_mask & ~mask),
        )
        if (
            depth < settings.depth
            and leaf_score(left) + leaf_score(node_mask & ~left) - leaf_score(node_mask)
            > settings.min_gain
        ):
            return sum(
                compute_updates(child_mask, depth + 1, gradient, hessian)
                for child_mask in (left, node_mask & ~left)
            )
        return (
            node_mask
            * -settings.learning_rate
            * gradient[node_mask].sum()
            / (hessian[node_mask].sum() + settings.penalty)
        )

    log_odds = np.full(
        len(labels), math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    for _ in range(settings.trees):
        probability = 1 / (1 + np.exp(-log_odds))
        log_odds += compute_updates(
            np.ones(len(labels), bool),
            0,
            probability - labels,
            probability * (1 - probability),
        )
    return 1 / (1 + np.exp(-log_odds))


def test_boosting_matches_reference(spark):
    rng = np.random.default_rng(2)
    settings = BoostingSettings(trees=4, depth=2)
    features = rng.integers(0, 8, (400, 3))
    labels = (
        features[:, 0] * features[:, 1] - 3 * features[:, 2] + rng.normal(0, 6, 400) > 0
    )
    train_df = spark.createDataFrame(
        zip(*features.T.tolist(), labels.tolist()), "a int, b int, c int, label boolean"
    )
    predictions_df = train_df.select(
        BoostedTrees.fit(train_df.checkpoint(), ["a", "b", "c"], settings).probability()
    )
    assert [
        probability for (probability,) in predictions_df.collect()
    ] == pytest.approx(reference_boosting(features, labels, settings), 1e-5)


def test_learned_feature_interaction_generalizes_to_unseen_urls(spark):
    def make_example(seed):
        rng = random.Random(seed)
        digits = rng.choice(["", "48151"])
        suffix = rng.choice(["com", "org", "zzz"])
        num_params = rng.randrange(6)
        url = (
            f"http://{''.join(generate_words(seed, 2))}{digits}.{suffix}/page?"
            + "&".join(generate_words(seed, num_params))
        )
        return {
            "url": url,
            "blocked": bool(digits) and suffix == "zzz" or num_params == 5,
        }

    train_df = create_literal_table(
        spark, map(make_example, range(900)), "url string, blocked boolean"
    )
    classifier = UrlClassifier.fit(
        train_df, max_examples=600, settings=BoostingSettings(trees=4)
    )
    holdout = [make_example(seed) for seed in range(1000, 1300)]
    verdicts = classify_urls(
        pages(spark, [case["url"] for case in holdout]), classifier
    ).collect()
    assert sum(
        (row.verdict == "block") == holdout[row.page_id]["blocked"] for row in verdicts
    ) >= 0.98 * len(holdout)


def test_precision_and_recall_use_disjoint_holdout_hosts(spark):
    cases = [(host, page) for host in range(60) for page in range(3)]
    records = (
        {"url": f"http://H{host}.test/{'a/' * page}", "blocked": (host + page) % 4 > 1}
        for host, page in cases
    )
    train_df, holdout_df = split_by_host(
        create_literal_table(spark, records, "url string, blocked boolean")
    )
    hosts = [
        {row.url.split("/")[2] for row in split_df.collect()}
        for split_df in (train_df, holdout_df)
    ]
    assert (
        not hosts[0] & hosts[1]
        and 5 < len(hosts[1]) < 20
        and sum(map(len, hosts)) == 60
    )

    path_depth_model = BoostedTrees(
        0.0, (Tree({1: ("path_depth", 0.0)}, {2: -1.0, 3: 1.0}),)
    )
    metrics = (
        replace(UrlClassifier.fit(train_df.limit(0)), trees=path_depth_model)
        .assess(holdout_df)
        .first()
    )
    predictions, labels = np.array(
        [(row.url.endswith("a/"), row.blocked) for row in holdout_df.collect()]
    ).T
    assert metrics == pytest.approx(
        (
            len(predictions),
            len(hosts[1]),
            labels[predictions].mean(),
            predictions[labels].mean(),
        )
    )


def test_blocks_only_spam_hosts_in_sample_crawl_when_no_rule_matches(spark, medium_dir):
    crawl_df = read_corpus_table(spark, medium_dir, "pages").select("page_id", "url")
    labels_df = label_by_host_words(crawl_df)
    unseen_urls = ["http://my-school.example.net/", "http://casino.example.net/"]
    unmatched_rows = (
        get_url_verdicts(crawl_df.union(pages(spark, unseen_urls)), labels_df)
        .filter("rule IS NULL")
        .collect()
    )
    spam_words = ("casino", "pills", "bets", "ads-", "adult", "spam")
    assert all(
        (row.verdict == "block") == any(word in row.host for word in spam_words)
        for row in unmatched_rows
    )
