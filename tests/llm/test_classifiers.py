"""Tests for the language, quality, toxicity and URL classifiers. The languages, insults and URLs are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lidowatch.llm import toxicity
from lidowatch.llm.convnet import ByteConvNet
from lidowatch.llm.corpus import is_held_out, read_corpus_table
from lidowatch.llm.language import LanguageModel, fit_language_model, identify_language
from lidowatch.llm.learning import LogisticModel, sigmoid, softmax
from lidowatch.llm.quality import fit_quality_model, score_quality
from lidowatch.llm.queries import document_languages, document_quality
from lidowatch.llm.texts import Texts
from lidowatch.llm.toxicity import drop_toxic, fit_toxicity_chain, score_toxicity
from lidowatch.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
    label_by_rules,
)
from tests.comparing import data_dir, rows
from tests.llm.building import (
    make_corpus,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

OTHER_SYLLABLES = "zür gho wäk bly xst"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "com", "/a/"),
    UrlRule(BLOCK, "x.com"),
]


def share(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_language_accuracy_on_held_out_documents(spark):
    directory = data_dir("sf0.01")
    labeled_df = document_languages(spark, directory).join(
        read_corpus_table(spark, directory, "documents"), "doc_id"
    )
    assert (
        share(
            labeled_df.filter("held_out"), "lang_pred = lang and score between 0 and 1"
        )
        >= 0.98
    )


def test_language_identification_handles_edge_cases(spark):
    rng = Random(0)
    examples = [
        (
            n,
            (
                generate_text(rng, 40, OTHER_SYLLABLES)
                if n % 2
                else generate_text(rng, 40)
            ),
            "ab"[n % 2],
        )
        for n in range(60)
    ]
    edge_cases = [
        (None, "ta ne", "c"),
        (60, None, "c"),
        (61, "", "c"),
        (62, "ta ne", None),
        examples[0],
    ]
    train_df = add_conflicting_columns(
        make_dataframe(
            spark, examples + edge_cases, "doc_id bigint, text string, lang string"
        )
    )
    model = fit_language_model(train_df, steps=80)
    long_text = (
        generate_text(rng, 20_000) + " " + generate_text(rng, 180_000, OTHER_SYLLABLES)
    )
    docs = make_corpus(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 € …"),
            (4, long_text),
            (None, "ghozür"),
            (None, "ghozür"),
        ],
    )

    result_df = identify_language(docs, model)
    assert [language for _, language in rows(result_df, "doc_id", "lang_pred")] == [
        "b",
        "b",
        "und",
        "und",
        "und",
        "b",
    ]
    assert [score for _, score in rows(result_df, "doc_id", "score")[2:]] == [
        0,
        0,
        0,
        pytest.approx(0.93, abs=0.03),
    ]
    assert identify_language(docs.limit(0), model).isEmpty()
    assert set(
        rows(
            identify_language(docs, fit_language_model(train_df.limit(0))), "lang_pred"
        )
    ) == {("und",)}


def test_quality_recall_on_held_out_documents(spark):
    directory = data_dir("sf0.1")
    labeled_df = (
        document_quality(spark, directory)
        .filter("held_out")
        .join(read_corpus_table(spark, directory, "labels"), "doc_id")
    )
    recalls = dict(
        rows(
            labeled_df.groupBy("quality").agg(F.avg(F.expr("int(predicted = quality)")))
        )
    )
    assert min(recalls[0], recalls[1]) >= 0.95


def test_quality_scoring_handles_edge_cases(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, 60).replace(" ", " " if doc_id % 2 else "$$$ ")
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 7),
        (99, 0),
    ]
    labels = make_dataframe(spark, labels, "doc_id bigint, quality int")
    net = fit_quality_model(make_corpus(spark, texts), labels, steps=80)
    text_with_noisy_suffix = generate_text(rng, 5000) + generate_text(
        rng, 200_000
    ).replace(" ", "$$$ ")
    docs = make_corpus(
        spark,
        [
            (1, None),
            (2, ""),
            (3, text_with_noisy_suffix),
            (None, texts[1]),
            (None, texts[1]),
        ],
    )

    assert rows(score_quality(docs, net), "doc_id", "predicted") == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert score_quality(docs.limit(0), net).isEmpty()
    untrained_scores_df = score_quality(
        docs, fit_quality_model(docs, labels.limit(0)), threshold=0.5
    )
    assert set(rows(untrained_scores_df, "score", "predicted")) == {(0, 0), (0.5, 1)}


def test_boolean_and_integer_quality_labels_train_the_same_model(spark):
    docs = make_corpus(spark, ["$$$", "ta ne"])
    labels = make_dataframe(spark, [(0, 0), (1, 1)], "doc_id bigint, quality int")
    bool_labels = labels.withColumn("quality", F.col("quality") == 1)
    int_model, bool_model = (
        fit_quality_model(docs, labels_df, steps=5)
        for labels_df in (labels, bool_labels)
    )
    assert bool_model.output.any() and np.array_equal(
        bool_model.output, int_model.output
    )


@pytest.fixture(scope="module")
def moderated(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    return (
        docs,
        labels,
        fit_toxicity_chain(docs, labels.filter(~is_held_out()), ["toxic"]),
    )


def test_keeps_clean_long_documents_and_detects_a_single_toxic_passage(moderated):
    docs, labels, chain = moderated
    held_out = rows(docs.filter(is_held_out()).join(labels, "doc_id"), "text", "toxic")
    rng = Random(0)
    clean, toxic = (
        [text for text, label in held_out if label == target] for target in (0, 1)
    )
    clean_docs = ["\n".join(rng.sample(clean, 500)) for _ in range(20)]
    toxic_docs = [
        f"{doc[:500_000]}\n{rng.choice(toxic)}\n{doc[500_000:]}" for doc in clean_docs
    ]
    rejection_rates = [
        np.mean(chain.probabilities(pa.array(texts)) > 0.5)
        for texts in (clean_docs, toxic_docs)
    ]
    assert (
        min(map(len, clean_docs)) > 900_000
        and rejection_rates[0] <= 0.05
        and rejection_rates[1] >= 0.7
    )


def test_toxicity_rejection_rates_on_held_out_documents(moderated):
    docs, labels, chain = moderated
    labeled_df = score_toxicity(docs.filter(is_held_out()), chain).join(
        labels, "doc_id"
    )
    rejection_rates = dict(
        rows(labeled_df.groupBy("toxic").agg(F.avg(F.col("rejected").cast("int"))))
    )
    assert rejection_rates[1] >= 0.88 and rejection_rates[0] <= 0.01


@pytest.fixture(scope="module")
def insults(spark):
    """Return documents and labels for texts with an insult, a threat, both or neither; either counts as toxic."""
    rng = Random(0)
    base_labels = [
        (doc_id, int(doc_id % 4 == 0), int(doc_id % 6 == 0)) for doc_id in range(240)
    ]
    texts = [
        generate_text(rng, 30) + " Grobnik" * insult + " zappow" * threat
        for _, insult, threat in base_labels
    ]
    labels = [(*row, max(row[1:])) for row in base_labels] + [
        (None, 1, 1, 1),
        (1, None, 0, None),
        (2, None, None, None),
    ]
    return make_corpus(spark, texts), make_dataframe(
        spark, labels, "doc_id bigint, insult int, threat int, toxic int"
    )


def test_later_chain_links_train_on_out_of_fold_probabilities(insults, monkeypatch):
    calls, fit_link = [], toxicity._fit_link

    def spy_fit_link(passages, upstream_probs, labels, *args):
        calls.append(
            (
                fit_link(passages, upstream_probs, labels, *args),
                passages,
                upstream_probs.copy(),
                labels,
            )
        )
        return calls[-1][0]

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    chain = fit_toxicity_chain(
        insults[0], insults[1].dropna(), ["insult", "toxic"], folds=3
    )
    oof_probs = calls[-1][2][:, 0]
    assert sum(np.isnan(labels).sum() for *_, labels in calls[:3]) == len(oof_probs)
    for link, passages, upstream_probs, labels in calls[:3]:
        np.testing.assert_allclose(
            oof_probs[np.isnan(labels)],
            sigmoid(link.log_odds(passages, upstream_probs))[np.isnan(labels)],
        )
    assert chain.links[1].regression.weights[-1] > 0


def test_toxicity_scoring_handles_edge_cases(spark, insults):
    chain = fit_toxicity_chain(*insults, ["insult", "threat", "toxic"])
    long_text = generate_text(Random(1), 250_000)
    texts = [
        None,
        "",
        long_text,
        long_text + " grobniks!",
        (None, "ZAPPOW"),
        (None, "ZAPPOW"),
    ]
    docs = make_corpus(spark, texts).withColumn("rejected", F.lit("extra"))

    scored_df = score_toxicity(docs, chain).selectExpr(
        "doc_id", "round(insult_score)", "round(threat_score)", "rejected"
    )
    assert rows(scored_df) == [
        *[(None, 0, 1, True)] * 2,
        *[(n, 0, 0, False) for n in range(3)],
        (3, 1, 0, True),
    ]
    filtered_df = drop_toxic(docs, chain, reject=["threat"])
    assert filtered_df.columns == docs.columns and rows(
        filtered_df, "doc_id", "rejected"
    ) == [(n, "extra") for n in range(4)]
    assert score_toxicity(docs.limit(0), chain).isEmpty()
    assert drop_toxic(
        docs, fit_toxicity_chain(docs, insults[1].limit(0), ["insult", "toxic"])
    ).count() == len(texts)


def hash_token(token: bytes) -> int:
    return int(
        Texts.of(pa.array([token]))
        .hashes(np.array([0]), np.array([len(token)]))
        .view(np.int64)[0]
    )


def test_toxicity_scores_match_reference_implementation(spark, insults):
    def reference_scores(text: bytes) -> list[float]:
        terms = [
            (match.start(), hash_token(match[0]))
            for match in re.finditer(rb"[a-z]+|[^a-z\s]+", text)
        ]
        words = list(re.finditer(rb"[a-z]+", text))
        terms += [
            (word.start(), ~hash_token(word[0][:n]))
            for word in words
            for n in range(4, min(8, len(word[0])))
        ]
        passage_log_odds = []
        length_norm = min(1 + len(text) / 1500, 2)
        for offset in range(0, max(len(text) - 1500, 1), 1500):
            counts, log_odds = (
                Counter(
                    term for start, term in terms if offset <= start < offset + 3000
                ),
                [],
            )
            for vocabulary, (weights, bias), _ in chain.links:
                densities = [
                    min((counts[term] / length_norm) ** 0.5, 2)
                    for term in vocabulary.tolist()
                ]
                log_odds.append(
                    np.dot([*densities, *map(sigmoid, log_odds)], weights) + bias
                )
            passage_log_odds.append(log_odds)
        return sigmoid(
            np.max(passage_log_odds, axis=0) - 0.5 * np.log(len(passage_log_odds))
        )

    chain = fit_toxicity_chain(*insults, ["insult", "toxic"])
    chain = chain._replace(
        links=[link._replace(tail=toxicity.Tail(scale=0.5)) for link in chain.links]
    )
    texts = [
        generate_text(
            Random(num_words), num_words, "ta ne ri " * 80 + "Grobnik zappow !?"
        )
        for num_words in (3, 200, 600, 3000)
    ]
    scores = rows(
        score_toxicity(make_corpus(spark, texts), chain),
        "doc_id",
        "insult_score",
        "toxic_score",
    )
    np.testing.assert_allclose(
        np.array(scores)[:, 1:],
        [reference_scores(text.lower().encode()) for text in texts],
        atol=1e-6,
    )


def test_language_and_quality_scores_match_reference_implementation(spark):
    def logits(text: bytes, overlap: int) -> np.ndarray:
        last_start = max(len(text) - 16, 0)
        window_logits = []
        for start in [*range(0, last_start, 16 - overlap), last_start]:
            token_ids = [*text[start : start + 16], *[256] * 16]
            activations = [
                net.kernels @ net.embedding[token_ids[pos : pos + 3]].ravel()
                for pos in range(14)
            ]
            window_logits.append(
                np.maximum(np.max(activations, axis=0) + net.kernel_bias, 0)
                @ net.output
                + net.output_bias
            )
        return np.array(window_logits)

    rng = np.random.default_rng(0)
    net = ByteConvNet(
        16, *[rng.normal(0, 0.4, shape) for shape in [(257, 8), (5, 24), 5, (5, 2), 2]]
    )
    texts = [
        generate_text(Random(num_words), num_words, OTHER_SYLLABLES)
        for num_words in (1, 3, 50)
    ]
    docs, texts = make_corpus(spark, texts), [text.encode() for text in texts]
    language_scores = [
        score
        for _, score in rows(
            identify_language(docs, LanguageModel(net, ["a", "b"])), "doc_id", "score"
        )
    ]
    quality_scores = [
        score for _, score in rows(score_quality(docs, net), "doc_id", "score")
    ]
    np.testing.assert_allclose(
        language_scores,
        [softmax(logits(text, 4)).mean(axis=0).max() for text in texts],
        atol=1e-6,
    )
    np.testing.assert_allclose(
        quality_scores,
        [softmax(logits(text, 8).mean(axis=0))[1] for text in texts],
        atol=1e-6,
    )


def test_url_scores_match_reference_and_rules_use_no_python_udfs(spark, capsys):
    def log_odds(part_index: int, text: bytes) -> float:
        ngrams_by_size = [
            [text[start : start + n] for start in range(max(len(text) - n + 1, 1))]
            for n in (3, 4, 5)
        ]
        weights = model.weights[part_index * 2**16 :]
        return sum(
            weights[hash_token(ngram) % 2**16] / len(ngrams) ** 0.5
            for ngrams in ngrams_by_size
            for ngram in ngrams
        )

    model = LogisticModel(np.random.default_rng(0).normal(0, 0.3, 2**17), 0.1)
    pages_df = create_pages_df(spark, ["http://Shop.example/a/b/c?d", "ftp://é/", None])
    for row in filter_urls(pages_df, RULES, model).collect():
        expected = sigmoid(
            log_odds(0, row.host.encode()) + log_odds(1, row.path.encode()) + model.bias
        )
        assert row.block_score == pytest.approx(expected, abs=1e-6)
    label_by_rules(pages_df, RULES).explain()
    assert "Python" not in capsys.readouterr().out


def create_pages_df(spark, urls):
    return add_conflicting_columns(
        make_dataframe(
            spark, [(url, "extra") for url in urls], "url string, host string"
        )
    )


def test_url_model_generalizes_to_unseen_hosts_and_paths(spark):
    rng = Random(0)

    def generate_example() -> tuple[str, bool]:
        host = rng.choice(["news", "shop", "wiki", "casino"])
        section = rng.choice(["docs", "blog", "adult"])
        url = f"https://{generate_text(rng, 1)}{host}.example/{section}/{rng.randrange(10**6)}"
        return url, host == "casino" or section == "adult"

    train_examples = [generate_example() for _ in range(500)] + [
        (None, True),
        ("http://a.example/", None),
    ]
    model = fit_url_model(
        make_dataframe(spark, train_examples, "url string, blocked boolean")
    )
    held_out = dict(generate_example() for _ in range(200))
    verdicts = rows(
        filter_urls(create_pages_df(spark, held_out), [], model), "url", "verdict"
    )
    assert (
        np.mean([(verdict == BLOCK) == held_out[url] for url, verdict in verdicts])
        >= 0.98
    )


def test_url_filter_applies_longest_matching_rule_and_handles_edge_cases(spark):
    expected = {
        "HTTP://Blog.EXAMPLE.org/es/1?x=/#y": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://org?to=http://x.com/": ("org", "", None, ALLOW),
        "http://x.com/a/\nb": ("x.com", "/a/\nb", "x.com/", BLOCK),
        "://É.com:80/a/": ("É.com:80", "/a/", None, ALLOW),
        "http://x.com/"
        + "long/" * 50_000: ("x.com", "/" + "long/" * 50_000, "x.com/", BLOCK),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, ALLOW)),
    }
    pages_df = create_pages_df(spark, [*expected] * 2)
    untrained_model = fit_url_model(label_by_rules(pages_df.limit(0), RULES))
    actual = rows(
        filter_urls(pages_df, RULES, untrained_model),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert (
        len(actual) == 2 * len(expected)
        and {row[0]: row[1:] for row in actual} == expected
    )
    assert dict(rows(label_by_rules(pages_df, RULES))) == {
        url: row[3] == BLOCK for url, row in expected.items() if row[2]
    }
    assert filter_urls(pages_df.limit(0), RULES, untrained_model).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages_df, [UrlRule("maybe", "org")], untrained_model)
