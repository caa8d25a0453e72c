"""Write one named file per row from the executors, which Spark's built-in writers cannot do."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.storage.files import resolve_arrow_path, make_folder, qualify_path


def write_text_files(df: DataFrame, path_col: str, text_col: str, folder: str) -> None:
    """Write each row's `text_col` verbatim as UTF-8 to its `path_col`, relative to `folder`.

    Files are staged in `_attempts` and then moved into place, so failed, retried or speculative
    tasks leave no truncated or duplicate output. Other files in the folder are left untouched.
    """
    root = qualify_path(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), created_dirs = resolve_arrow_path(root), set()
        for batch in batches:
            for path, content in zip(
                batch[path_col].to_pylist(), batch[text_col], strict=True
            ):
                if not {"", ".", ".."}.isdisjoint(path.split("/")):
                    raise ValueError(f"{path!r} is no plain relative path")
                if (
                    parent := f"{base_path}/{path}".rpartition("/")[0]
                ) not in created_dirs:
                    fs.create_dir(parent)
                    created_dirs.add(parent)
                temp_path = f"{base_path}/_attempts/{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{base_path}/{path}")
            yield pa.record_batch({"files": [len(batch)]})

    make_folder(df.sparkSession, f"{folder}/_attempts")
    df.select(path_col, text_col).mapInArrow(write_partition, "files long").write.save(
        format="noop", mode="append"
    )
