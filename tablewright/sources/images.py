"""Read labelled images from a directory with Spark's image data source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.runtime import broadcast_if_small, get_partition_count

CHANNELS = ("red", "green", "blue")

# Spark assigns at most 32 files to a task, however small they are.
_SCAN_COALESCE_FACTOR = 32


def _split_colour_channels(data: pa.Array, channel_counts: pa.Array) -> pa.Array:
    """Split Spark's BGR, BGRA or greyscale bytes into one array per colour channel."""
    planes = {name: [] for name in CHANNELS}
    for pixels, num_channels in zip(data.to_pylist(), channel_counts.to_pylist()):
        values = np.frombuffer(pixels or b"", np.uint8).astype(np.int16)
        for name, offset in zip(CHANNELS, (2, 1, 0)):
            planes[name].append(
                values[offset::num_channels] if (num_channels or 0) > 1 else values
            )
    return pa.StructArray.from_arrays(
        [pa.array(plane, pa.list_(pa.int16())) for plane in planes.values()], CHANNELS
    )


def split_colour_channels(image: Column) -> Column:
    """Return a struct of ``red``, ``green`` and ``blue`` arrays, row-major from the top left."""
    schema = ", ".join(f"{name} array<smallint>" for name in CHANNELS)
    return F.arrow_udf(_split_colour_channels, schema)(
        image["data"], image["nChannels"]
    )


def _scan_files(spark: SparkSession, directory: str, file_format: str) -> DataFrame:
    """Read a directory, coalescing to at most about 1,000 files per task to limit output files."""
    files_df = spark.read.format(file_format).load(directory)
    num_partitions = get_partition_count(files_df) // _SCAN_COALESCE_FACTOR
    return files_df.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))


def _file_name(uri: Column) -> Column:
    # A plus sign is literal in a URI, so escape it before URL decoding.
    encoded = F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")


def read_images(image_dir: str, manifest_df: DataFrame) -> DataFrame:
    """Return manifest rows with a decodable image, adding ``height``, ``width`` and RGB channels.

    The manifest's ``file_name`` refers to a file directly inside ``image_dir``.
    """
    image = F.col("image")
    return (
        _scan_files(manifest_df.sparkSession, image_dir, "image")
        .filter(image["height"] >= 0)
        .select(_file_name(image["origin"]), image)
        .join(broadcast_if_small(manifest_df), "file_name")
        .withColumn("planes", split_colour_channels(image))
        .select(*manifest_df.columns, "image.height", "image.width", "planes.*")
    )


def find_invalid_images(
    image_dir: str, manifest_df: DataFrame, decoded_df: DataFrame
) -> DataFrame:
    """Return undecoded manifest rows, with ``problem`` set to ``missing`` or ``undecodable``."""
    listing_df = _scan_files(manifest_df.sparkSession, image_dir, "binaryFile")
    existing_df = listing_df.select(_file_name(F.col("_metadata.file_path")), "length")
    problem = F.when(F.col("length").isNull(), "missing").otherwise("undecodable")
    return (
        manifest_df.join(decoded_df.select("file_name"), "file_name", "left_anti")
        .join(existing_df, "file_name", "left")
        .select(*manifest_df.columns, problem.alias("problem"))
    )
