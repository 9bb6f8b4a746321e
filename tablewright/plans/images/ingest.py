"""Ingest a directory of labelled images into a table of pixel values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import array_mean
from tablewright.plans import job
from tablewright.sources.images import CHANNELS, read_images, find_invalid_images
from tablewright.sources.outputs import OutputFolder


@job
def ingest_images(
    spark: SparkSession,
    image_dir: str,
    manifest_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Decode the files in a manifest into the ``images`` table and return a summary per image.

    The manifest is a Parquet table with a ``file_name`` and any other columns, such as a label.
    Missing and undecodable files are quarantined. The channel means and the top-right pixel
    provide a sanity check of channel and row order.
    """
    output = OutputFolder(spark, output_dir)
    manifest = spark.read.parquet(manifest_path)
    images = output.table("images", read_images(image_dir, manifest))
    output.set_aside("images", find_invalid_images(image_dir, manifest, images))
    return images.select(
        *manifest.drop("file_name").columns,
        "height",
        "width",
        *[array_mean(channel).alias(f"mean_{channel}") for channel in CHANNELS],
        F.element_at("red", F.col("width")).cast("int").alias("top_right_red"),
    )
