"""Detect PII with high-recall candidate generation and a gradient-boosted tree classifier.

Strict patterns miss local phone numbers, obfuscated addresses and adjacent numbers. To catch these,
every plausible span becomes a candidate, MLlib's GBT classifier scores it on format and context
features, and thresholds calibrated on a holdout set select the spans to redact.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgecast.llm.frames import hash_sample
from pledgecast.llm.pii_candidates import KINDS, find_strict_spans
from pledgecast.llm.pii_features import (
    CANDIDATES_SCHEMA,
    feature_vector,
    extract_candidates,
)
from pledgecast.llm.spans import SPANS_SCHEMA, Span, sort_spans
from pledgecast.llm.texts import map_texts, to_utf8_bytes
from pledgecast.sources import folders
from pledgecast.workspace import materialize

_N_BINS = 20
_HOLDOUT_MODULUS = 4
_CANDIDATES_PER_TASK = 50_000
_CANDIDATES_PER_BATCH = 10_000
_FINDINGS_SCHEMA = f"known {SPANS_SCHEMA}, candidates {CANDIDATES_SCHEMA}"


@dataclass(frozen=True)
class PiiModel:
    """A calibrated GBT classifier with a redaction probability threshold for each PII kind."""

    pipeline: PipelineModel
    thresholds: Mapping[str, float]

    def accept(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidates to redact, with their calibrated PII probability in ``chance``."""
        threshold_map = F.map_from_arrays(
            F.lit(list(KINDS)), F.lit([self.thresholds[k] for k in KINDS])
        )
        scored_df = self.pipeline.transform(_with_features(candidates_df))
        return scored_df.where(F.col("chance") >= threshold_map[F.col("kind")])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(f"{path}/pipeline")
        folders.write_text(
            spark, f"{path}/thresholds.json", json.dumps(self.thresholds)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiModel":
        """Load a model written by ``save``."""
        thresholds = json.loads(folders.read_text(spark, f"{path}/thresholds.json"))
        return cls(PipelineModel.load(f"{path}/pipeline"), thresholds)


def fit_pii_model(
    examples_df: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 12,
    max_depth: int = 8,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train on at most ``max_examples`` rows, each a ``text`` with all its ground-truth ``spans``.

    Three quarters of the texts train the classifier. The rest calibrate its scores with isotonic
    regression and select the minimum-cost threshold for each kind, where ``false_negative_cost``
    is relative to one false positive. Raises ``ValueError`` if either split has no candidates.
    """
    sample_df = hash_sample(materialize(examples_df), "text", max_examples)
    candidates = map_texts(
        F.col("text"), lambda text: list(extract_candidates(text)), CANDIDATES_SCHEMA
    )
    span = F.struct(*Span._fields)
    labelled_df = materialize(
        _with_features(sample_df.select("*", F.inline(candidates)))
        .withColumn(
            "label", F.zeroifnull(F.array_contains("spans", span).cast("double"))
        )
        .withColumn("held_out", F.pmod(F.hash("text"), _HOLDOUT_MODULUS) == 0)
        .select(
            "kind",
            "features",
            "label",
            "held_out",
            F.xxhash64("text", span).alias("order"),
        )
    )
    split_counts = dict(labelled_df.groupBy("held_out").count().collect())
    if len(split_counts) < 2:
        raise ValueError(
            "too few examples hold a candidate to fit and to calibrate a model"
        )
    train_df = labelled_df.where("NOT held_out").repartition(
        split_counts[False] // _CANDIDATES_PER_TASK + 1
    )
    holdout_df = labelled_df.where("held_out")
    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, minInstancesPerNode=4, seed=0
    ).fit(train_df.sortWithinPartitions("order"))
    calibrator = IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, predictionCol="chance"
    )
    pipeline = Pipeline(stages=[gbt_model, calibrator]).fit(holdout_df)
    return PiiModel(
        pipeline,
        _select_min_cost_thresholds(
            pipeline.transform(holdout_df), false_negative_cost
        ),
    )


def find_pii(
    documents_df: DataFrame,
    model: PiiModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``key_col``, strict pattern matches (``known``) and all PII ``spans``.

    ``spans`` is the union of the strict matches and the spans the model accepts. Overlapping
    accepted spans are merged and take the kind of the most probable one. Both arrays are sorted by
    position and can be passed to ``spans.redact``. Null and empty texts have no spans. Each input
    row produces one output row, including duplicates and null keys. Other columns are ignored.
    """
    texts_df = documents_df.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key_col).alias("id"),
        to_utf8_bytes(F.col(text_col)).alias("text"),
    )
    key_type = texts_df.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(f"row bigint, id {key_type}, {_FINDINGS_SCHEMA}")
    scanned_df = materialize(
        texts_df.mapInArrow(partial(_scan_batches, to_arrow_schema(schema)), schema)
    )
    accepted_df = _merge_overlaps(
        model.accept(scanned_df.select("row", F.inline("candidates")))
    )
    strict_spans = F.col("known")
    all_spans = F.array_union(strict_spans, F.coalesce("accepted", F.array()))
    return (
        scanned_df.where(strict_spans.isNotNull())
        .join(accepted_df.hint("merge"), "row", "left")
        .select(
            F.col("id").alias(key_col),
            sort_spans(strict_spans, KINDS).alias("known"),
            sort_spans(all_spans, KINDS).alias("spans"),
        )
    )


def _scan_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row of strict matches per text, followed by rows of candidates.

    Candidates are chunked because a text containing a numeric table can produce millions.
    """
    for batch in batches:
        records, n_candidates = [], 0
        for row_id, key, text_bytes in zip(*batch.columns):
            text = text_bytes.as_py().decode(errors="replace")
            records.append({"row": row_id, "id": key, "known": find_strict_spans(text)})
            candidates = extract_candidates(text)
            while chunk := list(islice(candidates, _CANDIDATES_PER_BATCH)):
                records.append({"row": row_id, "candidates": chunk})
                n_candidates += len(chunk)
                if n_candidates >= _CANDIDATES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, n_candidates = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def _with_features(candidates_df: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, so downstream filters don't recompute the features.
    return candidates_df.withColumn("features", F.explode(F.array(feature_vector())))


def _select_min_cost_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Select the threshold that minimizes misclassification cost for each PII kind.

    Ties (e.g. for a kind with no examples) go to the threshold closest to the theoretical optimum,
    ``1 / (1 + false_negative_cost)``.
    """
    probability_bin = F.least(F.floor(F.col("chance") * _N_BINS), F.lit(_N_BINS - 1))
    counts = np.zeros((len(KINDS), 2, _N_BINS))
    for kind, label, bin_idx, count in (
        scored_df.groupBy("kind", "label", probability_bin).count().collect()
    ):
        counts[KINDS.index(kind), int(label), bin_idx] = count

    def select_threshold(negatives: np.ndarray, positives: np.ndarray) -> float:
        def compute_cost(bin_idx: int) -> tuple[float, float]:
            error_cost = (
                false_negative_cost * positives[:bin_idx].sum()
                + negatives[bin_idx:].sum()
            )
            return error_cost, abs(bin_idx / _N_BINS - 1 / (1 + false_negative_cost))

        return min(range(1, _N_BINS), key=compute_cost) / _N_BINS

    return {
        kind: select_threshold(*label_counts)
        for kind, label_counts in zip(KINDS, counts)
    }


def _merge_overlaps(accepted_df: DataFrame) -> DataFrame:
    """Merge overlapping spans into one ``accepted`` array per ``row``.

    Each window partition holds the spans of a single text.
    """
    window = Window.partitionBy("row").orderBy("start", "end", "kind")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        accepted_df.select("row", "chance", *Span._fields)
        .withColumn("is_first", F.coalesce(F.col("start") >= prev_max_end, F.lit(True)))
        .withColumn("run", F.count_if("is_first").over(window))
        .groupBy("row", "run")
        .agg(
            F.max_by("kind", F.struct("chance", "kind")).alias("kind"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .groupBy("row")
        .agg(F.collect_list(F.struct(*Span._fields)).alias("accepted"))
    )
