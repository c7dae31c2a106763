"""Post and image embeddings from pretrained ONNX model files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featureloom.catalog import job
from featureloom.functions.images import is_whole
from featureloom.functions.inference import OnnxModel, embed_images, embed_text
from featureloom.functions.subwords import MAX_POSITIONS, PADDING, subword_encode
from featureloom.operators.ordering import union_batches
from featureloom.plans.images.collection import read_valid_images
from featureloom.plans.posts.corpus import read_texts
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import IMAGES, DataLocation
from featureloom.sources.tensors import read_vocabulary


@job
def embed_with_network_files(
    spark: SparkSession,
    data: DataLocation,
    text_network: str,
    vocabulary: str,
    image_network: str,
    output: str | None = None,
    text_output: str | None = None,
    image_output: str | None = None,
    max_pieces: int = MAX_POSITIONS,
) -> DataFrame:
    """Write the embedding and label of every post and image, using two ONNX models and a vocabulary file.

    Each model's last output is used as the embedding unless another is named. All three files are validated before
    any rows are written, and an unreadable or incompatible file raises an error.
    """
    piece_ids = read_vocabulary(spark, vocabulary)
    text_model = OnnxModel.for_text(
        spark, text_network, piece_ids, text_output or -1, max_pieces
    )
    image_model = OnnxModel.for_images(spark, image_network, image_output or -1)
    text_embedding = embed_text(
        subword_encode("text", piece_ids, max_pieces), text_model, piece_ids[PADDING]
    )
    image_embedding = embed_images("pixels", image_model)
    tables = {
        "post": read_texts(spark, data).select(
            "post_id", "sentiment", text_embedding.alias("embedding")
        ),
        "image": read_valid_images(spark, data).select(
            "image_id", "class_id", image_embedding.alias("embedding")
        ),
    }

    outputs = Outputs.of(spark, output)
    outputs.write(
        "malformed_images", IMAGES.read(spark, data).where(~is_whole("pixels"))
    )
    saved_tables = {
        kind: outputs.write(f"{kind}_embeddings", df) for kind, df in tables.items()
    }
    return union_batches(
        [
            df.select(
                lit(kind).alias("kind"), col(f"{kind}_id").alias("item_id"), "embedding"
            )
            for kind, df in saved_tables.items()
        ]
    )
