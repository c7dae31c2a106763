"""Input table definitions: declared schemas, path resolution and readers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from featureloom.functions.clock import ISO_TIMESTAMP_FORMATS, parse_timestamps
from featureloom.functions.values import nan_to_null
from featureloom.operators.columns import require_columns
from featureloom.sources import files
from featureloom.sources.csv_files import scan_csv
from featureloom.sources.image_files import scan_class_names, scan_image_batches

# Either a directory containing the tables by name, or a mapping from table name to path.
DataLocation = str | Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """An input table definition, including its CSV read options."""

    name: str
    columns: str
    encoding: str = "UTF-8"
    multiline: bool = True

    def schema(self, column_names: Sequence[str] = ()) -> StructType:
        """Return the declared schema, optionally restricted to ``column_names``."""
        full_schema = StructType.fromDDL(self.columns)
        return (
            StructType([full_schema[name] for name in column_names])
            if column_names
            else full_schema
        )

    def locate(self, spark: SparkSession, location: DataLocation) -> str:
        """Resolve this table's path from a job's input location."""
        if isinstance(location, Mapping):
            if self.name not in location:
                raise FileNotFoundError(
                    f"no location was given for the table {self.name}"
                )
            return str(location[self.name])
        for suffix in (".parquet", ".csv", ""):
            if files.exists(spark, path := f"{location}/{self.name}{suffix}"):
                return path
        raise FileNotFoundError(f"no table {self.name} in {location}")

    def read(
        self,
        spark: SparkSession,
        location: DataLocation,
        column_names: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table, or a subset of its columns, from Parquet, CSV or image batch files.

        A missing column raises an error. Values are cast to their declared types, and NaN becomes null.
        """
        path = self.locate(spark, location)
        schema = self.schema(column_names)
        source_df = self._scan(spark, path, schema)
        require_columns(source_df, schema.names, path)
        return _conform_to_schema(source_df, schema)

    def read_stream(
        self,
        spark: SparkSession,
        location: DataLocation,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the table as a stream of the Parquet files arriving in its directory."""
        reader = spark.readStream.schema(self.schema())
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _conform_to_schema(
            reader.parquet(self.locate(spark, location)), self.schema()
        )

    def _scan(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        file_name = (
            path
            if path.endswith((".parquet", ".csv"))
            else files.find_data_file_name(spark, path)
        )
        if file_name.endswith(".parquet"):
            return spark.read.parquet(path)
        if ".csv" in file_name:
            csv_fields = [
                (
                    StructField(f.name, StringType())
                    if f.dataType == TimestampType()
                    else f
                )
                for f in schema
            ]
            return scan_csv(
                spark, path, StructType(csv_fields), self.encoding, self.multiline
            )
        if self is IMAGES:
            # Batch files have no IDs, so generate deterministic ones that increase within each file.
            image_id = shiftrightunsigned(xxhash64("batch_file"), 2) + col(
                "batch_offset"
            )
            return scan_image_batches(spark, path).withColumn("image_id", image_id)
        if self is IMAGE_CLASSES:
            return scan_class_names(spark, path)
        raise ValueError(f"{path} holds neither Parquet nor CSV files")


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    def conform_column(field: StructField) -> Column:
        column = col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            is_timestamp = field.dataType == TimestampType()
            column = (
                parse_timestamps(column.cast("string"), ISO_TIMESTAMP_FORMATS)
                if is_timestamp
                else column.cast(field.dataType)
            )
        return nan_to_null(column) if field.dataType == DoubleType() else column

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


CASES = Table(
    "clinic_cases",
    """case_id bigint, diagnosis string, age double, sex string, risk_factors string,
    diarrhea string, fever string, coughing string, sore_throat string, nausea_vomiting string,
    fatigue string, ground_glass_opacity string, ct_scan_results string, initial_pcr_diagnosis string,
    temperature double, white_cells double, neutrophils double, lymphocytes double, crp double""",
)
DEFENDANTS = Table(
    "defendants",
    """defendant_id bigint, sex string, age int, race string, juv_fel_count int, juv_misd_count int,
    juv_other_count int, priors_count int, c_charge_degree string, c_charge_desc string,
    days_to_screening int, risk_score double, two_year_recid int""",
)
POSTS = Table("airline_posts", "post_id bigint, text string, sentiment string")
STOP_WORDS = Table("stop_words", "word string")
WORD_PIECES = Table(
    "word_pieces", "piece string, piece_id bigint, piece_vector array<float>"
)
NET_WEIGHTS = Table(
    "net_weights", "tensor_name string, dims array<int>, weights array<float>"
)
IMAGES = Table(
    "image_batches",
    "image_id bigint, batch_file string, class_id bigint, pixels binary",
)
IMAGE_CLASSES = Table("image_classes", "class_id bigint, class_name string")
PRICE_BARS = Table(
    "price_bars",
    "bar_id bigint, symbol string, bar_ts timestamp, close_price double, volume double",
    multiline=False,
)
MENTIONS = Table(
    "stock_mentions",
    "tweet_unique_id bigint, symbol string, date_tweeted string, author_verified boolean, body string",
    encoding="ISO-8859-1",
)
