"""Export a fitted classifier as a standard MLlib pipeline that any Spark application can load."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import RegexTokenizer, SQLTransformer, StringIndexerModel
from pyspark.sql import SparkSession

from pledgecast.functions.numbers import MISSING_NUMBER
from pledgecast.functions.text import TOKEN_PATTERN
from pledgecast.modeling.classifier import Classifier
from pledgecast.modeling.features import CATEGORY_FEATURES
from pledgecast.operators.cleaning import NUMERIC_FEATURES
from pledgecast.operators.lookup import LookupTable


def as_pipeline(classifier: Classifier) -> PipelineModel:
    """Build a pipeline that adds a ``probability`` vector and ``prediction`` to cleaned campaigns.

    Pipelines hold their category codes in memory, so this raises ``ValueError`` if a column's codes
    exceed ``spark.driver.maxResultSize``. Use ``Classifier.score`` in that case.
    """
    numeric_exprs = (
        f"nanvl(coalesce({name}, {MISSING_NUMBER}), {MISSING_NUMBER}) AS {name}"
        for name in NUMERIC_FEATURES
    )
    imputation_sql = (
        f"SELECT * EXCEPT (text, {', '.join(NUMERIC_FEATURES)}), "
        f"coalesce(text, '') AS text, {', '.join(numeric_exprs)} FROM __THIS__"
    )
    return PipelineModel(
        [
            SQLTransformer(statement=imputation_sql),
            RegexTokenizer(
                pattern=TOKEN_PATTERN, gaps=False, inputCol="text", outputCol="tokens"
            ),
            *map(_build_string_indexer, classifier.space.codes),
            *classifier.space.stages,
            classifier.regression,
        ]
    )


def _build_string_indexer(codes: LookupTable) -> StringIndexerModel:
    if 0 < _get_max_result_size(codes.table.sparkSession) < codes.n_bytes:
        raise ValueError(
            f"{codes.key} has too many values for a pipeline: {codes.n_rows}"
        )
    labels = [row[codes.key] for row in codes.table.orderBy("code").collect()]
    output_col = CATEGORY_FEATURES[codes.key]
    return StringIndexerModel.from_labels(
        labels, codes.key, output_col, handleInvalid="keep"
    )


def _get_max_result_size(spark: SparkSession) -> int:
    return (
        spark.sparkContext._jsc.sc()
        .conf()
        .getSizeAsBytes("spark.driver.maxResultSize", "1g")
    )
