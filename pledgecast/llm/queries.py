"""Queries that run each operator with production settings, given a session and a corpus directory.

The directory contains these Parquet tables:

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality, toxic, each 0 or 1, for a subset of the documents
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.llm import pii_candidates, secret_scan
from pledgecast.llm.boilerplate import remove_boilerplate
from pledgecast.llm.decontamination import mark_contamination
from pledgecast.llm.embedding_dedup import find_near_duplicate_vectors
from pledgecast.llm.main_text import extract_main_text
from pledgecast.llm.packing import pack_documents
from pledgecast.llm.pii import find_pii, fit_pii_model
from pledgecast.llm.pii_examples import generate_synthetic_examples
from pledgecast.llm.quality import QualityModel, fit_quality_model, score_quality
from pledgecast.llm.reputation import filter_urls
from pledgecast.llm.simhash import find_near_duplicate_groups
from pledgecast.llm.spans import format_spans
from pledgecast.llm.tables import read_corpus_table, read_corpus_texts
from pledgecast.llm.tokenizing import Encoder
from pledgecast.llm.urls import ALLOW, BLOCK, Rule, path_of
from pledgecast.operators.lookup import LookupTable

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# A page's URL path ends with the ID of its document, as in /en/7817.html.
_DOCUMENT_NUMBER = r"/([0-9]+)(?:\.html|/)?\z"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_texts(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    model = train_corpus_quality_model(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored = score_quality(read_corpus_texts(spark, data_dir), model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources and count the lines removed from each document."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return with_length(cleaned)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarise the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    pieces = pack_documents(read_corpus_texts(spark, data_dir), load_corpus_encoder())
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, _label_pages(pages, data_dir), URL_RULES).drop("url")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans found in each document."""
    findings = secret_scan.find_secrets(read_corpus_texts(spark, data_dir))
    return _build_span_report(findings, list(secret_scan.KNOWN_FORMATS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_texts(spark, data_dir, "pages"))
    return with_length(extracted.select("page_id", "url", "text"))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans found in each document, using a model trained on this corpus."""
    model = fit_pii_model(
        generate_synthetic_examples(read_corpus_table(spark, data_dir, "documents"))
    )
    return _build_span_report(
        find_pii(read_corpus_texts(spark, data_dir), model), pii_candidates.KINDS
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def train_corpus_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus labels, excluding the 20% holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def load_corpus_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the packing tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Encoder.from_file(path, EOS_TOKEN_ID, by_word=True)


def with_length(documents: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of ``text`` in code points."""
    return documents.withColumn("n_chars", F.length("text").cast("bigint"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _label_pages(pages: DataFrame, data_dir: str) -> DataFrame:
    """Label a page as bad if its document is labelled low quality or toxic."""
    doc_id = F.regexp_extract(path_of(F.col("url")), _DOCUMENT_NUMBER, 1).try_cast(
        "bigint"
    )
    labels = read_corpus_table(pages.sparkSession, data_dir, "labels")
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    doc_labels = labels.groupBy("doc_id").agg(
        is_bad.alias("bad"), F.count("*").alias("count")
    )
    page_doc_ids = pages.select("url", doc_id.alias("doc_id")).distinct()
    return LookupTable.build(doc_labels, "doc_id", "count").attach(
        page_doc_ids, ["bad"]
    )


def _build_span_report(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def count_known_spans(kind: str) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return findings.select(
        "doc_id",
        *(count_known_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(F.col("known")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
