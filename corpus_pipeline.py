"""Pipeline that converts crawled documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
directory and read back, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

import argparse
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from pledgecast.llm.boilerplate import remove_boilerplate
from pledgecast.llm.decontamination import drop_contaminated
from pledgecast.llm.frames import unique_column_name
from pledgecast.llm.packing import assemble_sequences, pack_documents
from pledgecast.llm.quality import drop_low_quality
from pledgecast.llm.queries import (
    load_corpus_encoder,
    train_corpus_quality_model,
    with_length,
)
from pledgecast.llm.simhash import drop_near_duplicates
from pledgecast.llm.tables import read_corpus_table, read_corpus_texts
from pledgecast.session import build_session
from pledgecast.sources.outputs import replace_parquet
from pledgecast.workspace import new_temp_path, scratch_table

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Null texts are scored as empty strings, and duplicate rows get the same score. If there are no
    labels, all documents are kept.
    """
    _set_default_batch_size(spark)
    return drop_low_quality(docs, train_corpus_quality_model(docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. No documents are dropped, and null texts stay null.

    Documents duplicated in full across many sources are left for the next stage to deduplicate.
    """
    stripped_df = remove_boilerplate(
        docs, removed=unique_column_name(docs), spare_copies=True
    )
    return with_length(stripped_df).to(docs.schema)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null texts and texts with no words form a single group. Duplicate rows are reduced to one copy,
    and documents without an id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null texts and texts with no words have no overlap and are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ids a position in a sequence.

    A null or empty text produces only the end token.
    """
    _set_default_batch_size(spark)
    return pack_documents(docs, load_corpus_encoder())


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the user has already configured it.

    Spark holds several off-heap copies of each batch it sends to Python.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def _restore_batch_size(spark: SparkSession) -> Iterator[None]:
    was_unset = spark.conf.get(_BATCH_SETTING, None) is None
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_SETTING)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Extra columns pass through every stage except the last. Empty input produces empty output.
    """
    *filter_stages, (final_name, final_stage) = STAGES
    docs = read_corpus_texts(spark, sf_dir)
    output_path = new_temp_path(spark, final_name)
    with _restore_batch_size(spark), ExitStack() as stack:
        for _, stage in filter_stages:
            # Release each stage's input as soon as its output is written.
            with stack.pop_all():
                docs = stack.enter_context(scratch_table(stage(spark, docs, sf_dir)))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    """Run the pipeline on a corpus directory and write one row of token ids per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus pipeline"), args.corpus)
    replace_parquet(assemble_sequences(chunks_df), args.output)


if __name__ == "__main__":
    main()
