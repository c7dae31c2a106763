"""Test the CSV and batch file readers, shared checkpoint directories and output handling."""

import csv
import os
import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from featureloom.plans.images.sql import LOADED_IMAGES
from featureloom.plans.posts.corpus import load_post_files
from featureloom.plans.posts.sql import LOADED_POSTS
from featureloom.runtime import TooLargeError, collect_bounded, get_checkpoint_dir
from featureloom.sources import files
from featureloom.sources.csv_files import scan_csv
from featureloom.sources.image_files import scan_image_batches
from featureloom.sources.outputs import Outputs
from featureloom.sources.tables import DEFENDANTS, POSTS
from tests.odd_tables import make_punctuation_posts
from tests.support import read_records, collect_sorted_rows, write_csv, write_table


def export_csv_dir(data, table, output_dir) -> dict:
    output_dir.mkdir()
    for part in range(2):
        write_csv(
            output_dir / f"part-{part}.csv",
            read_records(data, table)[part::2],
            table.encoding,
        )
    return {table.name: output_dir}


def test_csv_round_trips_quotes_commas_and_line_breaks(spark, tmp_path):
    data = export_csv_dir(
        write_table(tmp_path, POSTS, make_punctuation_posts()), POSTS, tmp_path / "in"
    )
    assert collect_sorted_rows(load_post_files(spark, data)) == make_punctuation_posts()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_embedded_line_breaks_for_any_line_terminator(
    spark, tmp_path, line_end
):
    rows = [
        (1, "a\r\nb", "x"),
        (2, "a\nb\rc\r", "y\r\n"),
        (3, "", "z\r"),
        (4, "plain", "w"),
    ]
    with open(tmp_path / "posts.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("post_id", "text", "sentiment"), *rows]
        )
    actual = collect_sorted_rows(
        POSTS.read(spark, {POSTS.name: tmp_path / "posts.csv"})
    )
    assert actual == [
        (post_id, text or None, sentiment) for post_id, text, sentiment in rows
    ]


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    lines = [
        "a,b,c.d,e,f,g",
        "1,1.5,True,x,NA,007",
        'NA,"N/A",false,2,,8',
        "9007199254740993,2,null,,,9",
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    df = scan_csv(spark, str(tmp_path / "t.csv"), text_columns=["g"])
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert df.collect()[::2] == [
        (1, 1.5, True, "x", None, "007"),
        (2**53 + 1, 2.0, None, None, None, "9"),
    ]


def test_read_accepts_any_column_order_and_enforces_schema(spark, tmp_path):
    def read_csv_content(content):
        (path := tmp_path / f"{len(content)}.csv").write_text(content)
        return DEFENDANTS.read(
            spark, {"defendants": path}, ["defendant_id", "age"]
        ).collect()

    assert read_csv_content("extra,age,defendant_id\nx,31.0,1\n") == [(1, 31)]
    with pytest.raises(ValueError, match="lacks the columns age"):
        read_csv_content("defendant_id\n1\n")
    with pytest.raises(PySparkException, match="age is not of type int: old"):
        read_csv_content("defendant_id,age\n1,old\n")


def test_rejects_header_mismatch_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("post_id,text,sentiment\n" + "1,fine,neutral\n" * 9)
    (tmp_path / "b.csv").write_text("post_id,body,sentiment\n2,other,neutral\n")
    with pytest.raises(Exception, match="does not conform|lacks the columns"):
        POSTS.read(spark, {POSTS.name: tmp_path}).collect()


def test_rejects_unsafe_and_malformed_batch_files(spark, tmp_path):
    # Simulated malicious payload: unrestricted unpickling would create a directory.
    class MaliciousPayload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "sprung"),)

    batches = {
        "would run": {b"data": MaliciousPayload(), b"labels": []},
        "2 pixel rows but 1 labels": {
            b"data": np.zeros((2, 3072), np.uint8),
            b"labels": [1],
        },
        "not 3072 bytes long": {b"data": np.zeros((1, 3072), np.int64), b"labels": [1]},
        "not allowed": {b"data": np.array([[None]]), b"labels": [1]},
    }
    for index, (expected_error, batch) in enumerate(batches.items()):
        (tmp_path / str(index)).write_bytes(pickle.dumps(batch))
        with pytest.raises(
            PySparkException, match=f"refused batch file {index}: .*{expected_error}"
        ):
            scan_image_batches(spark, str(tmp_path / str(index))).collect()
    assert not (tmp_path / "sprung").exists()


def test_outputs_are_never_overwritten(spark, tmp_path):
    outputs = Outputs.of(spark, tmp_path)
    outputs.write("table", spark.range(3))
    files.write_json(spark, outputs.path("note"), 1)
    with pytest.raises(PySparkException, match="already exists"):
        outputs.write("table", spark.range(1))
    with pytest.raises(FileExistsError):
        files.write_json(spark, outputs.path("note"), 2)
    assert (
        outputs.read("table").count() == 3
        and files.read_json(spark, outputs.path("note")) == 1
    )


def test_step_reruns_after_interruption_and_is_skipped_once_complete(spark, tmp_path):
    def write_then_interrupt(step_outputs):
        step_outputs.write("table", spark.range(1))
        raise KeyboardInterrupt

    outputs = Outputs.of(spark, tmp_path)
    with pytest.raises(KeyboardInterrupt):
        outputs.step("step", write_then_interrupt)
    outputs.step(
        "step", lambda step_outputs: step_outputs.write("table", spark.range(2))
    )
    assert outputs.step("step", write_then_interrupt).read("table").count() == 2


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_session(conf, checkpoint_dirs):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    assert (
        get_checkpoint_dir(
            make_fake_session(
                {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}, checkpoint_dirs))
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooLargeError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")
