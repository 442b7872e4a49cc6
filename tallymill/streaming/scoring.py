"""Streaming inference on wide-format feature rows with a persisted classifier."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, isnan, lit, when

from tallymill.classify.features import examples, feature_columns
from tallymill.classify.models import (
    LOGISTIC,
    Params,
    TrainingSet,
    missing_model_error,
    save_model,
    score_rows,
)
from tallymill.sources.folders import Folder
from tallymill.streaming.live_tables import AppendOnlyTable


class ClassifierScores(AppendOnlyTable):
    """One logistic regression score per input row, or null if any feature is null.

    The model is trained and persisted on the first run. Every run loads the persisted model, so a restart
    neither retrains nor changes the scores. If no model is available, a row with complete features fails the
    query before any output is committed for it.
    """

    schema = "row_id bigint, score double, prediction int"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        train: DataFrame,
        params: Params | None = None,
    ):
        super().__init__(spark, folder)
        self._columns = feature_columns(train)
        model_dir = Folder(spark, f"{folder}/model")
        if not model_dir.exists():
            save_model(
                spark,
                TrainingSet(examples(train), train.count()).fit(LOGISTIC, params),
                model_dir.path,
            )
        self.model = (
            LogisticRegressionModel.load(model_dir.path) if model_dir.exists() else None
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # VectorAssembler converts nulls to NaN. Spark sorts NaN above every number, so array_max detects it.
        assembler = VectorAssembler(
            inputCols=self._columns, outputCol="features", handleInvalid="keep"
        )
        is_complete = ~isnan(array_max(vector_to_array("features")))
        vectors = assembler.transform(stream).select(
            "row_id", "features", is_complete.alias("is_complete")
        )
        if self.model is None:
            score = when(col("is_complete"), missing_model_error())
            return vectors.select(
                "row_id",
                score.alias("score"),
                lit(None).cast("int").alias("prediction"),
            )
        output_cols = [
            when(col("is_complete"), col(name)).alias(name)
            for name in ("score", "prediction")
        ]
        return score_rows(self.model, vectors).select("row_id", *output_cols)
