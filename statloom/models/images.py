"""Batch inference on a DataFrame of images with a pretrained ONNX model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from statloom.functions.arrow import from_matrix

# Input size and RGB normalisation statistics expected by models trained on ImageNet.
IMAGE_SIZE = 224
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

INFERENCE_BATCH_SIZE = 32
MAX_MODEL_BYTES = 1 << 30


def preprocess_image(
    height: int, width: int, channels: int, data: bytes, side: int = IMAGE_SIZE
) -> np.ndarray:
    """Centre-crop, resize and normalise a greyscale, BGR or BGRA image into a ``(3, side, side)`` RGB array."""
    pixels = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    rgb = pixels.transpose(2, 0, 1)[[2, 1, 0] if channels >= 3 else [0, 0, 0]]
    means, stds = (
        np.float32(values)[:, None, None] for values in (CHANNEL_MEANS, CHANNEL_STDS)
    )
    normalised = (rgb / np.float32(255) - means) / stds
    crop_size = min(height, width)
    return (
        _resampling_matrix(height, crop_size, side)
        @ normalised
        @ _resampling_matrix(width, crop_size, side).T
    )


def run_image_inference(
    spark: SparkSession, model_path: str, image_col: Column | str
) -> Column:
    """Return the model output for each image: class scores, or the embedding from a frozen feature extractor.

    ``image_col`` is a struct column from Spark's ``image`` data source. Images that failed to decode yield null.
    """
    model_df = spark.read.format("binaryFile").load(model_path)
    model_row = (
        model_df.filter(col("length") <= MAX_MODEL_BYTES).select("content").first()
    )
    if model_row is None:
        raise ValueError(
            f"{model_path} holds no network of at most {MAX_MODEL_BYTES} bytes"
        )
    model_bc = spark.sparkContext.broadcast(bytes(model_row["content"]))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        session = _create_inference_session(model_bc.value)
        input_name = session.get_inputs()[0].name
        for batch in batches:
            outputs = []
            for start in range(0, len(batch), INFERENCE_BATCH_SIZE):
                images = batch[start : start + INFERENCE_BATCH_SIZE].to_pylist()
                is_valid = np.array([_is_decoded(image) for image in images])
                inputs = np.zeros(
                    (len(images), 3, IMAGE_SIZE, IMAGE_SIZE), dtype=np.float32
                )
                for i in np.flatnonzero(is_valid):
                    inputs[i] = preprocess_image(
                        *(
                            images[i][name]
                            for name in ("height", "width", "nChannels", "data")
                        )
                    )
                scores = session.run(None, {input_name: inputs})[0].reshape(
                    len(images), -1
                )
                outputs.append(
                    from_matrix(scores).take(
                        pa.array(np.arange(len(images)), mask=~is_valid)
                    )
                )
            yield pa.concat_arrays(outputs)

    return arrow_udf(predict_batches, "array<float>").asNondeterministic()(image_col)


def _create_inference_session(model_bytes: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def _is_decoded(image: dict | None) -> bool:
    return (
        bool(image and image["data"])
        and len(image["data"]) == image["height"] * image["width"] * image["nChannels"]
    )


def _resampling_matrix(input_size: int, crop_size: int, side: int) -> np.ndarray:
    """Build a triangle-filter matrix that resamples the central ``crop_size`` of ``input_size`` pixels to ``side``."""
    scale = crop_size / side
    centres = (input_size - crop_size) / 2 + (np.arange(side) + 0.5) * scale
    weights = np.maximum(
        1 - np.abs(centres[:, None] - (np.arange(input_size) + 0.5)) / max(scale, 1), 0
    )
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
