"""JSON persistence for fitted scalers and models, which are dataclasses of numbers and arrays."""

import json
from dataclasses import asdict, fields, is_dataclass
from typing import TypeVar, get_args

import numpy as np
from pyspark.sql import SparkSession

from statloom.sources.outputs import current, publish
from statloom.sources.tables import small_table

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model as JSON, replacing any previous model at ``path``."""
    model_json = json.dumps(asdict(model), default=lambda array: array.tolist())
    publish(spark, path, small_table(spark, [(model_json,)], "value string").write.text)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the model most recently saved at ``path``."""
    return _deserialize_field(
        model_class, json.loads(spark.read.text(current(spark, path)).first()[0])
    )


def _deserialize_field(target_type, value):
    if isinstance(value, dict):
        target_type = next(filter(is_dataclass, (target_type, *get_args(target_type))))
        return target_type(
            **{
                f.name: _deserialize_field(f.type, value[f.name])
                for f in fields(target_type)
            }
        )
    return np.array(value) if target_type is np.ndarray else value
