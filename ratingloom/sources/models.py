"""Model persistence.

A model is a directory containing the ``user_factors`` and ``item_factors`` tables. Each row holds a key,
its numeric id and its factor vector, so the id dictionaries always stay in sync with the factors.
"""

from functools import partial

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from ratingloom.cluster import run_concurrently
from ratingloom.operators.model import FactorModel
from ratingloom.sources.filesystem import exists, read_text, write_text
from ratingloom.sources.tables import read_table, table_path
from ratingloom.sources.versions import VersionedFolder, resolve_current_path

_FACTOR_TABLES = ("user_factors", "item_factors")
_POINTER_FILE = "model_folder.txt"


def write_model(model: FactorModel, model_dir: str) -> FactorModel:
    """Write a model to a directory that does not already contain one, and return the reloaded model."""
    spark = model.users.sparkSession
    tables = zip(_FACTOR_TABLES, (model.users, model.items))
    run_concurrently(
        spark,
        *(
            partial(factors.write.parquet, table_path(model_dir, name))
            for name, factors in tables
        ),
    )
    return _read_model(spark, model_dir)


def save_model(model: FactorModel, location: str) -> None:
    """Replace the model at ``location``. The previous version stays current until the new one is committed."""
    with VersionedFolder(model.users.sparkSession, location).publish(
        "model"
    ) as version_dir:
        write_model(model, version_dir)


def load_model(spark: SparkSession, location: str) -> FactorModel:
    """Load a model from a plain directory, a versioned directory or a serving location."""
    return _read_model(spark, resolve_model_path(spark, location))


def load_mllib_model(path: str, dictionaries: DataFrame) -> FactorModel:
    """Import a saved MLlib ``ALSModel`` using the id dictionaries it was trained with."""
    als_model = ALSModel.load(path)
    return FactorModel.from_ids(
        als_model.userFactors, als_model.itemFactors, dictionaries
    )


def publish_model(
    spark: SparkSession, model_location: str, serving_location: str
) -> None:
    """Atomically point ``serving_location`` to the current model at ``model_location``."""
    model_dir = resolve_model_path(spark, model_location)
    with VersionedFolder(spark, serving_location).publish("served") as version_dir:
        write_text(spark, f"{version_dir}/{_POINTER_FILE}", model_dir)


def resolve_model_path(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to the directory containing the model's factor tables."""
    model_dir = resolve_current_path(spark, str(location))
    if exists(spark, f"{model_dir}/{_POINTER_FILE}"):
        model_dir = read_text(spark, f"{model_dir}/{_POINTER_FILE}")
    if not all(exists(spark, table_path(model_dir, name)) for name in _FACTOR_TABLES):
        raise FileNotFoundError(f"There is no model at {location}. Train one first.")
    return model_dir


def _read_model(spark: SparkSession, model_dir: str) -> FactorModel:
    return FactorModel(*(read_table(spark, model_dir, name) for name in _FACTOR_TABLES))
