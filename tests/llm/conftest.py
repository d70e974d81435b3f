"""Corpus directory fixture covering the sample, edge-case and empty datasets."""

import pytest


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
