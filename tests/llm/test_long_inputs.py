"""Very long, very deep and unusual texts come through whole, in reasonable time."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from acctlake.llm import language_mixture, main_text, packing, personal_data


def test_texts_without_letters_have_no_language():
    models = language_mixture.LanguageModels(["aa", "bb"], np.zeros((language_mixture.BUCKETS, 2)))
    assert all(models.shares(text) == [] for text in (None, "", "½ ² ① Ⅷ", "12 %", "٣"))
    assert models.shares("a")


def test_mixture_of_a_long_text_is_that_of_a_short_one():
    rng = np.random.default_rng(1)
    models = language_mixture.LanguageModels(["aa", "bb", "cc"], np.log(rng.dirichlet(np.ones(language_mixture.BUCKETS), 3).T))
    text = "several words of one language and varias palabras de otra "
    start = time.perf_counter()
    long = dict(models.shares(text * 100_000))
    assert time.perf_counter() - start < 30
    # The same by plain expectation-maximisation over every trigram.
    log = models.log_likelihood[language_mixture.trigrams(text * 50)]
    shares = np.full(3, 1 / 3)
    for _ in range(language_mixture.EM_ROUNDS):
        weights = np.exp(log) * shares
        shares = (weights / weights.sum(axis=1, keepdims=True)).mean(axis=0)
    assert len(long) == 3 and np.allclose([long[name] for name in models.names], shares, atol=1e-3)


def test_many_candidates_in_one_text():
    # Invented numbers and addresses.
    text = " ".join(f"call 555-{i:07d} or user{i} at host{i} dot com, 999.1.{i % 300}.4" for i in range(50_000))
    start = time.perf_counter()
    exact = personal_data.exact_spans(text)
    free = personal_data.loose_spans(text, exact)
    assert time.perf_counter() - start < 30
    spans = sorted((a, b) for _, a, b in exact + free)
    assert len(free) > 50_000 and all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_long_white_space_is_encoded():
    tokenizer = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    text = "a" + " " * 3_000_000 + "b"
    ids = tokenizer.ids(text)
    assert tokenizer.exact.decode(ids.tolist()) == text


@pytest.fixture(scope="module")
def pages(spark):
    """Pages of one host: articles, an empty one, one nested very deeply, and reader comments."""

    def page(i, article):
        return (
            i, f"http://host.example/{i}",
            f"<html><body class='has-sidebar'><div class='site-nav'>Home News {i}</div><div>Our standing notice to all readers</div>"
            f"<article>{article}</article><div class='comment-list'><p>reader {i} says hello</p></div></body></html>",
        )

    rows = [page(i, f"<p>Article number {i} tells something of its own.</p>") for i in range(12)]
    rows += [page(12, ""), page(13, "<div>" * 5_000 + "deep text" + "</div>" * 5_000)]
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, text string, host int").coalesce(1)


def test_pages_of_one_host(pages):
    found = {row.page_id: row.text for row in main_text.extract_main_text(pages).collect()}
    assert found == {i: f"Article number {i} tells something of its own." for i in range(12)} | {12: "", 13: "deep text"}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
