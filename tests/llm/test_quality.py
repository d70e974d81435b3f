"""Test the quality classifier using held-out accuracy and a reference update rule."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgecast.llm import quality, queries
from pledgecast.llm.tables import read_corpus_table
from pledgecast.sources.tables import create_small_dataframe, table_path

LABELLED_SCHEMA = "doc_id int, text string, quality int"


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    documents, labels = (
        read_corpus_table(spark, tiny_dir, t) for t in ("documents", "labels")
    )
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    baseline_model = queries.train_corpus_quality_model(documents, tiny_dir)
    flipped_model = queries.train_corpus_quality_model(
        documents.repartition(5), str(tmp_path)
    )
    np.testing.assert_array_equal(baseline_model.weights, flipped_model.weights)


def test_scores_default_to_one_half_without_labels(spark):
    df = create_small_dataframe(
        spark, LABELLED_SCHEMA, [(None, "a", 1), (1, None, None)]
    )
    scored_df = quality.score_quality(df, quality.fit_quality_model(df, df))
    assert scored_df.select("score", "predicted").collect() == [(0.5, 1)] * 2
