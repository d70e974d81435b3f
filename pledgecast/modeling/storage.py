"""Save and load classifiers.

A model folder has one subfolder per version, and the latest committed version is current. Each
version contains everything needed for scoring: the vocabulary and category codes as Parquet tables,
the regression model and its decision threshold in MLlib format, and ``model.json``.
"""

import json
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from pledgecast.concurrency import run_concurrently
from pledgecast.modeling.classifier import Classifier
from pledgecast.modeling.features import CATEGORY_FEATURES, FeatureSpace
from pledgecast.operators.categories import read_codes
from pledgecast.sources import folders, versions
from pledgecast.sources.tables import create_small_dataframe

_MANIFEST = "model.json"
_TERMS_SCHEMA = "position int, term string, df bigint"


def require_no_model(spark: SparkSession, folder: str) -> None:
    """Raise if a classifier has been saved in ``folder``."""
    if folders.exists(spark, f"{_resolve_model_path(spark, folder)}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a model")


def save_classifier(
    spark: SparkSession,
    classifier: Classifier,
    folder: str,
    replace: bool = True,
    stop_words: DataFrame | None = None,
) -> str:
    """Save the classifier and its excluded ``stop_words`` as a new version, and return the path.

    Readers of ``folder`` see the previous model until the new version is committed.
    """
    if not replace:
        require_no_model(spark, folder)
    folders.reserve_folder(spark, folder, "saved models")
    base_version = versions.get_latest_version(spark, folder)
    space = classifier.space
    part = versions.Part(base_version.new_name())
    path = base_version.path_of(part.name)
    tables = {f"codes/{codes.key}": codes.table for codes in space.codes}
    term_rows = (
        (position, *entry) for position, entry in enumerate(space.terms.items())
    )
    tables["terms"] = create_small_dataframe(spark, _TERMS_SCHEMA, term_rows).coalesce(
        1
    )
    if stop_words is not None:
        tables["stop_words"] = stop_words
    writes = [
        partial(table.write.parquet, f"{path}/{name}") for name, table in tables.items()
    ]
    run_concurrently(
        spark, [partial(classifier.regression.save, f"{path}/regression"), *writes]
    )

    manifest = {"n_campaigns": space.n_campaigns, "objective": classifier.objective}
    folders.write_text(spark, f"{path}/{_MANIFEST}", json.dumps(manifest))
    base_version.commit(spark, [part])
    return path


def get_current_model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current model version in ``folder``. Later saves do not modify it."""
    path = _resolve_model_path(spark, folder)
    if not folders.exists(spark, f"{path}/{_MANIFEST}"):
        raise FileNotFoundError(f"no model has been saved in {folder}")
    return path


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load the current classifier from a model folder, or a specific version from its subfolder."""
    path = get_current_model_path(spark, folder)
    manifest = json.loads(folders.read_text(spark, f"{path}/{_MANIFEST}"))
    regression, terms, *codes = run_concurrently(
        spark,
        [
            partial(LogisticRegressionModel.load, f"{path}/regression"),
            partial(_read_terms, spark, f"{path}/terms"),
            *(
                partial(read_codes, spark, f"{path}/codes/{key}", key)
                for key in CATEGORY_FEATURES
            ),
        ],
    )
    space = FeatureSpace(manifest["n_campaigns"], terms, codes)
    return Classifier(space, regression, manifest["objective"])


def _resolve_model_path(spark: SparkSession, folder: str) -> str:
    return (versions.get_latest_version(spark, folder).paths or [folder])[-1]


def _read_terms(spark: SparkSession, path: str) -> dict[str, int]:
    terms = (
        spark.read.schema(_TERMS_SCHEMA)
        .parquet(path)
        .toArrow()
        .sort_by("position")
        .to_pydict()
    )
    return dict(zip(terms["term"], terms["df"]))
