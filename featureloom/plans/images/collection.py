"""Image loading and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, when

from featureloom.catalog import job
from featureloom.functions.images import convert_image_layout, is_whole
from featureloom.learning.training_set import MAX_CLASSES
from featureloom.operators.joins import decode_labels
from featureloom.runtime import collect_bounded, create_local_df, repartition_if_small
from featureloom.sources.image_files import scan_image_batches
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import IMAGES, IMAGE_CLASSES, DataLocation


def split_from_filename() -> Column:
    """Derive the predefined split: "test" if the batch file name starts with "test", otherwise "train"."""
    return (
        when(col("batch_file").startswith("test"), "test")
        .otherwise("train")
        .alias("side")
    )


def read_valid_images(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the images with the expected byte length, labelled or not, and add their split as ``side``."""
    return repartition_if_small(
        IMAGES.read(spark, data).where(is_whole("pixels")), "image_id"
    ).select("*", split_from_filename())


def read_labelled_images(
    spark: SparkSession, data: DataLocation, outputs: Outputs | None = None
) -> DataFrame:
    """Read the valid images of a known class, adding ``class_name`` and ``label`` (the zero-based rank of the class id).

    If ``outputs`` is given, rejected images are quarantined there with a reason. Reruns skip that write.
    """
    class_rows = sorted(
        collect_bounded(IMAGE_CLASSES.read(spark, data), MAX_CLASSES, "image classes")
    )
    indexed_rows = [(*row, label) for label, row in enumerate(class_rows)]
    classes = broadcast(
        create_local_df(
            spark, indexed_rows, "class_id bigint, class_name string, label int"
        )
    )
    if outputs:
        images = IMAGES.read(spark, data)
        reason = (
            when(~is_whole("pixels"), "malformed")
            .when(col("label").isNull(), "unlabelled")
            .alias("reason")
        )
        validated_df = images.join(classes, "class_id", "left").select(
            *images.columns, reason
        )
        outputs.step(
            "set_aside",
            lambda step_outputs: step_outputs.write(
                "unusable_images", validated_df.dropna(subset=["reason"])
            ),
        )
    return read_valid_images(spark, data).join(classes, "class_id")


@job
def load_image_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load a directory of pickled batch files into one table, with channels-last pixels and class names."""
    images = scan_image_batches(spark, IMAGES.locate(spark, data))
    decoded_df = decode_labels(images, IMAGE_CLASSES.read(spark, data), "class_id")
    pixels = convert_image_layout("pixels", to="channels_last").alias("pixels_last")
    output_df = decoded_df.select(
        "batch_file",
        "batch_offset",
        split_from_filename(),
        "class_id",
        "class_name",
        pixels,
    )
    return Outputs.of(spark, output).write("images", output_df)
