"""Test that fitting a text classifier tokenizes each text only once. The posts are synthetic."""

from pyspark.sql.functions import col, udf

from featureloom.tuning.terms import TextPipelineConfig
from tests.support import collect_sorted_rows


def test_fit_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_text(label):
        read_count.add(1)
        return "loved flying today" if label else "delayed flights again"

    posts = (
        spark.range(40, numPartitions=2)
        .withColumn("label", col("id") % 2)
        .withColumn("text", make_text("label"))
    )
    model = TextPipelineConfig("label", "id", stem=True, max_words=2).fit(posts)
    assert read_count.value == 40
    assert collect_sorted_rows(model.transform(posts), "id", "predicted") == [
        (n, n % 2) for n in range(40)
    ]
